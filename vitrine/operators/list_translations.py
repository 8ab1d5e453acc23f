"""Translated lists: finding those whose items were merged, split or lost, and rebuilding them item by item."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.translate import pack_col, unpack_col


def list_texts(product_fields: DataFrame) -> DataFrame:
    """The distinct packed lists of products (``details``, ``materials``) and how many product fields hold each."""
    lists = F.array(pack_col(F.col("details")), pack_col(F.col("materials")))
    return product_fields.select(F.explode(lists).alias("text")).where(F.col("text").isNotNull()).groupBy("text").agg(F.count(F.lit(1)).alias("n_uses"))


def _lookup(translations: DataFrame, src: str, dst: str) -> DataFrame:
    return translations.where((F.col("src_lang") == src) & (F.col("dst_lang") == dst)).select("text", "translated")


def _n_items(packed: str) -> Column:
    return F.size(unpack_col(F.col(packed))).cast("int")


def damaged_translations(texts: DataFrame, translations: DataFrame, src: str = "en", dst: str = "ru") -> DataFrame:
    """``list_texts`` whose translation has another number of items."""
    found = texts.join(_lookup(translations, src, dst), "text").select(
        "text", "translated", _n_items("text").alias("n_items"), _n_items("translated").alias("n_items_translated"), "n_uses"
    )
    return found.where("n_items <> n_items_translated")


def item_translations(translations: DataFrame, src: str = "en", dst: str = "ru") -> DataFrame:
    """The most frequent translation of each list item, from all lists whose translation has as many items.

    Of equally frequent ones the first in code point order wins.
    """
    sound = _lookup(translations, src, dst).where(_n_items("text") == _n_items("translated"))
    pairs = F.arrays_zip(unpack_col(F.col("text")).alias("item"), unpack_col(F.col("translated")).alias("answer"))
    counted = sound.select(F.inline(pairs)).groupBy("item", "answer").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("item").agg(F.min_by("answer", F.struct(-F.col("n"), "answer")).alias("answer"))


def repair_translations(texts: DataFrame, translations: DataFrame, src: str = "en", dst: str = "ru") -> DataFrame:
    """``list_texts`` without a translation, or with a damaged one, rebuilt from the translations of their items.

    ``repaired`` keeps items that no list translates as they are; ``n_unknown`` counts them.
    """
    problem = F.when(F.col("translated").isNull(), "untranslated").when(_n_items("text") != _n_items("translated"), "damaged")
    broken = texts.join(_lookup(translations, src, dst), "text", "left").withColumn("problem", problem).where(F.col("problem").isNotNull() & (F.col("text") != ""))
    items = broken.select("text", "problem", "n_uses", F.posexplode(unpack_col(F.col("text"))).alias("at", "item"))
    answered = items.join(item_translations(translations, src, dst), "item", "left")
    rebuilt = answered.groupBy("text", "problem", "n_uses").agg(
        F.array_sort(F.collect_list(F.struct("at", F.coalesce("answer", "item").alias("item")))).alias("items"), F.count_if(F.col("answer").isNull()).cast("int").alias("n_unknown")
    )
    return rebuilt.select("text", "problem", F.transform("items", lambda x: x["item"]).alias("repaired"), F.size("items").cast("int").alias("n_items"), "n_unknown", "n_uses")
