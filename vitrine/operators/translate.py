"""Translation by lookup in captured translator pages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.page_rules import PageRules
from vitrine.functions.page_udfs import answer_text_col
from vitrine.operators.latest import latest_by_key
from vitrine.session import spread

# Separator of list items packed into one text for translation and exchange.
PACK_SEP = ",,,"


def answered_captures(translation_captures: DataFrame, rules: PageRules = PageRules(), only: DataFrame | None = None) -> DataFrame:
    """Every translator capture with its answer (NULL when the page has no result).

    ``only``: a table of ``text``; captures of other texts are neither parsed nor returned.
    """
    captures = spread(translation_captures)
    if only is not None:
        captures = captures.join(only, "text", "left_semi")
    return captures.select(
        "capture_id", "src_lang", "dst_lang", "text", "fetched_at", answer_text_col("html", rules).alias("translated")
    )


def build_translations(translation_captures: DataFrame, rules: PageRules = PageRules(), only: DataFrame | None = None) -> DataFrame:
    """One answer per (src_lang, dst_lang, text): the newest capture that has a result.

    Blocked pages (no result) never hide an answer. The reduction pre-aggregates
    per map task, so a text requested a great many times stays cheap. ``only`` is
    that of ``answered_captures``.
    """
    answered = answered_captures(translation_captures, rules, only).where(F.col("translated").isNotNull())
    return latest_by_key(
        answered, ["src_lang", "dst_lang", "text"], order=("fetched_at", "capture_id"), values=["translated"]
    )


def pack_col(items: Column, sep: str = PACK_SEP) -> Column:
    """List items joined with ``sep``; NULL stays NULL."""
    return F.array_join(items, sep)


def unpack_col(packed: Column, sep: str = PACK_SEP) -> Column:
    """Inverse of ``pack_col``: the empty string gives an empty list."""
    return F.when(packed == "", F.array().cast("array<string>")).otherwise(F.split(packed, _literal(sep)))


def _literal(text: str) -> str:
    """``text`` as a Java regular expression that matches it literally."""
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def translate_texts(
    df: DataFrame,
    translations: DataFrame,
    keys: Sequence[str],
    texts: Mapping[str, Column],
    src: str = "en",
    dst: str = "ru",
) -> DataFrame:
    """Add one translated column per entry of ``texts``; a text without answer stays as it is.

    All texts of a row are looked up with a single join: they are unpivoted to
    ``(keys, field, text)``, joined once on the text and pivoted back by ``keys``
    (which must identify a row of ``df``). NULL texts stay NULL.
    """
    lookup = translations.where((F.col("src_lang") == src) & (F.col("dst_lang") == dst)).select(
        "text", "translated"
    )
    fields = list(texts)
    wanted = df.select(
        *keys,
        F.explode(F.array(*[F.struct(F.lit(name).alias("field"), texts[name].alias("text")) for name in fields])).alias("t"),
    ).select(*keys, "t.field", "t.text").where(F.col("text").isNotNull())
    answered = wanted.join(lookup, "text", "left").select(
        *keys, "field", F.coalesce("translated", "text").alias("value")
    )
    pivoted = answered.groupBy(*keys).pivot("field", fields).agg(F.first("value"))
    return df.join(pivoted, list(keys), "left")
