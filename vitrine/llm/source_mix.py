"""Mixing document sources to target weights.

The words of each source lie on a line, its documents in shuffled order, and
the line is cut into blocks of equal size. The mix is a schedule of slots, one
block each: slot j goes to the source in whose share of the slots j falls, and
stands in the schedule at the van der Corput point of j. These points spread
evenly, so any stretch of the schedule holds the sources in nearly their target
weights. A source's slots, in the order of the schedule, take its blocks from
first to last and begin anew when all have been taken.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.ranking import rank_within

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
# No source gives more than this many times its words.
MAX_REPEATS = 3
BLOCK_WORDS = 4096
# Shuffled documents of a source are laid out in so many parts, each by a task of its own.
_PARTS_BITS = 12
# Slots that one row is unfolded into at once.
_SLOTS_PER_ROW = 1 << 16


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Words to take from each source, for ``sizes`` with one row per document: ``source``, ``size``.

    Sources in ascending order, null last, have the ``weights``, which repeat.
    Together they take as many words as there are. A source stops at
    ``max_repeats`` times its own words and the others share what it leaves, by
    weight: each takes min(its stop, level * weight), where the level is the
    highest of those that result when the sources that stop first are set aside
    one after the other. Returns ``source``, ``source_no``, ``source_size``,
    ``target``.
    """
    in_order, all_rows = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    by_stop = Window.orderBy(F.col("stop") / F.col("weight"), "source_no")
    others = by_stop.rowsBetween(0, Window.unboundedFollowing)
    earlier = by_stop.rowsBetween(Window.unboundedPreceding, -1)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("source_no", F.row_number().over(in_order) - 1)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = sources.withColumn("weight", F.get(cycle, F.col("source_no") % len(weights))).withColumn("stop", F.col("source_size") * float(max_repeats))
    left = F.sum("source_size").over(all_rows) - F.coalesce(F.sum("stop").over(earlier), F.lit(0.0))
    sources = sources.withColumn("level", left / F.sum("weight").over(others))
    target = F.least("stop", F.max("level").over(all_rows) * F.col("weight"))
    return sources.select("source", "source_no", "source_size", target.alias("target"))


def _bits_reversed(number: Column, bits: int) -> Column:
    """The van der Corput point of ``number``, times two to the power of ``bits``."""
    return F.conv(F.reverse(F.lpad(F.bin(number), bits, "0")), 2, 10).cast("long")


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix, for ``targets`` as ``source_targets`` gives them.

    Each slot has its place ``at`` in the schedule, the source's number, the
    ``block`` it takes and the ``words`` it takes of it from the start: all, but
    for the last slot of a source, which ends where the target is met.
    """
    size, words = F.col("source_size"), F.round("target").cast("long")
    per_pass = F.ceil(size / block_words)
    rounds, rest = F.floor(words / size), words % size
    slots = F.when(size > 0, rounds * per_pass + F.ceil(rest / block_words)).otherwise(0).cast("long")
    shares = targets.withColumn("slots", slots).withColumn("taken", words).where("slots > 0")
    shares = shares.withColumn("before", F.sum("slots").over(Window.orderBy("source_no")) - F.col("slots"))
    total = shares.agg(F.sum("slots")).first()[0] or 0
    bits = max(1, total.bit_length())
    runs = shares.withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / _SLOTS_PER_ROW))))
    first = F.col("run") * _SLOTS_PER_ROW
    own = F.explode(F.sequence(first, F.least(first + _SLOTS_PER_ROW, F.col("slots")) - 1))
    placed = runs.withColumn("own", own).withColumn("at", _bits_reversed(F.col("before") + F.col("own"), bits))
    ranked = rank_within(placed, ["source_no"], "at", "slot")
    ranked = ranked.withColumn("block", (F.col("slot") % per_pass).cast("long")).withColumn("round", F.floor(F.col("slot") / per_pass))
    start = F.col("round") * size + F.col("block") * block_words
    end = F.least(start + block_words, (F.col("round") + 1) * size, F.col("taken"))
    return ranked.select("at", "source_no", "block", (end - start).alias("words"))


def lay_out(documents: DataFrame) -> DataFrame:
    """Add ``begin``: the words of a source's documents that come before a document in shuffled order.

    Needs ``source_no``, ``doc_id`` and ``size``. The order follows a hash of
    the id, whose first bits name the part that a task orders.
    """
    shuffled = documents.withColumn("place", F.xxhash64("doc_id")).withColumn("part", F.shiftrightunsigned("place", 64 - _PARTS_BITS))
    parts = shuffled.groupBy("source_no", "part").agg(F.sum("size").alias("part_size"))
    before = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source_no", "part", F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("part_begin"))
    inside = Window.partitionBy("source_no", "part").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    laid = shuffled.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(parts, ["source_no", "part"])
    return laid.withColumn("begin", F.col("part_begin") + F.col("inside")).drop("place", "part", "inside", "part_begin")


def mix_sources(
    docs: DataFrame,
    folder: str,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    weights: Sequence[float] = WEIGHTS,
    max_repeats: float = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """How much of each document a mix of the sources by ``weights`` takes.

    One row per input row: ``doc_id``, ``size`` (its words; 0 for a null or
    empty text), ``source_size``, ``target`` (of its source, null being a source
    too), ``taken`` (words that the mix takes, repeats counted) and ``copies``
    (how often it takes the document's first word). Rows that are equal in id
    and size share one place in the order, so they may be exchanged for each
    other. The same documents always give the same mix. The documents' sizes are
    stored in ``folder``.
    """
    size = F.regexp_count(F.coalesce(docs[text], F.lit("")), F.lit(WORD)).cast("long")
    docs.select(docs[doc_id].alias("doc_id"), docs[source].alias("source"), size.alias("size")).write.parquet(f"{folder}/sizes")
    sizes = docs.sparkSession.read.parquet(f"{folder}/sizes")
    source_targets(sizes, weights, max_repeats).write.parquet(f"{folder}/targets")
    targets = docs.sparkSession.read.parquet(f"{folder}/targets")

    whole = F.least(F.lit(block_words), F.col("source_size") - F.col("block") * block_words)
    takes = schedule(targets, block_words).join(targets.select("source_no", "source_size"), "source_no")
    blocks = takes.groupBy("source_no", "block").agg(
        F.count_if(F.col("words") == whole).alias("times"), F.coalesce(F.max(F.when(F.col("words") < whole, F.col("words"))), F.lit(0)).alias("cut")
    )

    named = targets.withColumnRenamed("source", "its_source")
    laid = lay_out(sizes.join(named, sizes["source"].eqNullSafe(named["its_source"])).drop("its_source"))
    end = F.col("begin") + F.col("size")
    held = F.sequence(F.floor(F.col("begin") / block_words), F.floor((F.greatest(end, F.col("begin") + 1) - 1) / block_words))
    pieces = laid.withColumn("block", F.explode(held)).join(blocks, ["source_no", "block"], "left")
    left = F.greatest("begin", F.col("block") * block_words)
    overlap = F.least(end, (F.col("block") + 1) * block_words) - left
    in_cut = F.greatest(F.lit(0), F.least(end, F.col("block") * block_words + F.col("cut")) - left)
    is_first = (F.col("size") > 0) & (left == F.col("begin"))
    pieces = pieces.withColumn("words", F.coalesce(F.col("times") * overlap + in_cut, F.lit(0))).withColumn(
        "starts", F.when(is_first, F.coalesce(F.col("times") + (in_cut > 0).cast("long"), F.lit(0))).otherwise(0)
    )
    one_block = F.floor(F.col("begin") / block_words) == F.floor((F.greatest(end, F.col("begin") + 1) - 1) / block_words)
    columns = ["doc_id", "size", "source_size", "target"]
    whole_docs = pieces.where(one_block).select(*columns, F.col("words").alias("taken"), F.col("starts").alias("copies"))
    cut_docs = pieces.where(~one_block).groupBy(*columns, "source_no", "begin").agg(F.sum("words").alias("taken"), F.sum("starts").alias("copies"))
    return whole_docs.unionByName(cut_docs.drop("source_no", "begin"))
