"""From raw documents to training tokens: filter, clean, deduplicate, mix and encode.

Each stage is a function ``(spark, docs, tables_dir) -> DataFrame``. Its result
is written, and read back as the next one's documents, so that a lost machine
never takes the work back beyond the running stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import line_dedup, piece_codec, quality, sentence_pieces, shingle_join, source_mix
from vitrine.llm.joins import small_side
from vitrine.session import run_dir


def _row_key(docs: DataFrame) -> Column:
    """128 bits that differ, never null, for rows that differ in any column."""
    values = [docs[name] for name in docs.columns] + [docs[name].isNull() for name in docs.columns]
    return F.struct(F.xxhash64(*values).alias("high"), F.xxhash64(F.lit(1), *values).alias("low"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, whose cutoffs come from the labelled documents among them.

    Each row is judged by its own text, also without an id or with a repeated one.
    """
    labels, folder = spark.read.parquet(f"{tables_dir}/labels.parquet"), run_dir(spark, "quality")
    keyed = docs.withColumn("row_key", _row_key(docs))
    measured = quality.measure(keyed.withColumn("named", F.struct("doc_id", "row_key")), doc_id="named")
    measured.withColumns({"row_key": F.col("doc_id.row_key"), "doc_id": F.col("doc_id.doc_id")}).write.parquet(f"{folder}/measured")
    measured = spark.read.parquet(f"{folder}/measured")
    quality.certified_cutoffs(measured, labels).write.parquet(f"{folder}/cutoffs")
    judged = quality.judge(measured, spark.read.parquet(f"{folder}/cutoffs"))
    return keyed.join(small_side(judged.where("NOT kept").select("row_key"), 32), "row_key", "left_anti").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that a later document repeats, once three hold them."""
    index = line_dedup.LineIndex(spark, run_dir(spark, "line_index"))
    index.insert(docs)
    kept = line_dedup.drop_repeated_lines(docs, index)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group that shares 80 percent of its runs of five words.

    Rows with the same id are one document; rows without an id all stay.
    """
    linked = shingle_join.link_similar(docs, run_dir(spark, "shingle_join"), length=5, percent=80)
    others = linked.where("component_id < doc_id").select("doc_id")
    return docs.join(small_side(others, 32), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix of sources takes, each as often as it takes it.

    Rows count one by one, also without an id or with a repeated one.
    """
    keyed = docs.withColumn("row_key", _row_key(docs))
    mixed = source_mix.mix_sources(keyed, run_dir(spark, "source_mix"), doc_id="row_key")
    copies = mixed.groupBy(F.col("doc_id").alias("row_key")).agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("n_rows"))
    taken = keyed.join(small_side(copies.where("copies > 0"), 48), "row_key")
    # Of rows equal in all columns one stands for all, with the copies of all.
    taken = taken.where("n_rows = 1").unionByName(taken.where("n_rows > 1").dropDuplicates(["row_key"]))
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id`` and the SentencePiece ``ids`` of each document, with an end id."""
    return piece_codec.encode_documents(docs, sentence_pieces.default_model()).select("doc_id", "ids")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``tables_dir``; returns the last one's result."""
    folder, docs = run_dir(spark, "corpus"), spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
