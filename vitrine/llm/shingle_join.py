"""Linking documents whose sets of word shingles are nearly equal, by exact Jaccard similarity.

Two sets that are similar enough share a shingle among the first few of each,
in any order that holds for all sets. The order here puts shingles that many
documents hold last, so the first ones are rare. Documents with the same number
of shingles and the same first ones form a group, and groups are compared:

1. Every member meets the smallest member of its own group and that of the best
   placed group of each shared first shingle.
2. Groups with a member that is not yet connected to that best group meet all
   others of the shingle, unless all members of both are connected. Pairs that
   share too few of their first shingles are left out, and so are members that
   are connected by now. After that no pair of documents that could be similar
   is left unverified, except inside a component.

Before texts are compared, short sketches of the two sets tell most pairs apart.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components
from vitrine.llm.joins import small_side
from vitrine.llm.word_arrays import find_words, in_slices, mix, shingles, slices
from vitrine.session import ship_package, spread

SHINGLE_WORDS = 4
# Documents link when 100 * common shingles >= PERCENT * all shingles of the two.
PERCENT = 85

# Shingles are counted in a table of fixed size, so several share a count; it only decides their order.
_COUNTERS = 1 << 20
_CHUNKS = 16
# Bits of a shingle below its level.
_LEVEL_AT = 58
_MIN_SKETCH_BITS = 64
# Bytes of text whose shingles are held at once; arrays of them take over twenty times as much.
_HELD_BYTES = 1 << 20


def shingle_sets(texts: pa.Array, length: int, levels: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, A-Z as a-z, ascending, with the bounds of each text in them.

    With ``levels``, one for each counter, shingles of higher levels are larger.
    """
    words = find_words(texts, lower_ascii=True)
    found, bounds = shingles(words, words.hashes(), length)
    if levels is not None:
        found = levels[(found & np.uint64(_COUNTERS - 1)).astype(np.int64)].astype(np.uint64) << np.uint64(_LEVEL_AT) | found >> np.uint64(64 - _LEVEL_AT)
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        found[begin:end].sort()
    new = np.ones(len(found), bool)
    new[1:] = found[1:] != found[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    total = np.concatenate([[0], np.cumsum(new)])
    return found[new], total[bounds]


def shingle_counts(docs: DataFrame, length: int) -> np.ndarray:
    """How often the texts hold the shingles of each counter; a table of 8 MB at any size of the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_COUNTERS, np.int64)
        for batch in slices(batches, limit=_HELD_BYTES):
            words = find_words(batch.column("text"), lower_ascii=True)
            found, _ = shingles(words, words.hashes(), length)
            total += np.bincount((found & np.uint64(_COUNTERS - 1)).astype(np.int64), minlength=_COUNTERS)
        parts = [zlib.compress(part.astype("<i8").tobytes(), 1) for part in np.split(total, _CHUNKS)]
        yield pa.RecordBatch.from_pydict({"chunk": pa.array(range(_CHUNKS), pa.int32()), "counts": parts})

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(zlib.decompress(part.as_py()), "<i8") for part in group["counts"])
        return pa.table({"chunk": group["chunk"][:1], "counts": [zlib.compress(total.tobytes(), 1)]})

    counted = docs.mapInArrow(count, "chunk int, counts binary")
    some = counted.withColumn("some", F.spark_partition_id() % 256).groupBy("chunk", "some").applyInArrow(add, "chunk int, counts binary")
    rows = some.groupBy("chunk").applyInArrow(add, "chunk int, counts binary").orderBy("chunk").collect()
    return np.concatenate([np.frombuffer(zlib.decompress(bytes(row.counts)), "<i8") for row in rows]) if rows else np.zeros(_COUNTERS, np.int64)


def set_sketches(found: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """For each set, whether an odd number of its shingles falls on each of two to four bits a shingle.

    Two sets differ in at least as many shingles as their sketches do in bits.
    The number of bits is a power of two, so a sketch folds to the size of a smaller one.
    """
    n = np.diff(bounds)
    sizes = np.maximum(_MIN_SKETCH_BITS, 1 << np.ceil(np.log2(np.maximum(2 * n, 1))).astype(np.int64))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    at = (mix(found) & np.repeat(sizes - 1, n).astype(np.uint64)).astype(np.int64) + np.repeat(starts[:-1], n)
    packed = np.packbits((np.bincount(at, minlength=starts[-1]) & 1).astype(np.uint8), bitorder="little")
    offsets = pa.py_buffer((starts // 8).astype(np.int32).tobytes())
    return pa.Array.from_buffers(pa.binary(), len(n), [None, offsets, pa.py_buffer(packed.tobytes())])


def sketch_difference(one: bytes, other: bytes) -> int:
    """In how many shingles, at least, the sets of two sketches differ."""
    size = 8 * min(len(one), len(other))
    folded = []
    for sketch in (one, other):
        bits, width = int.from_bytes(sketch, "little"), 8 * len(sketch)
        while width > size:
            width //= 2
            bits = (bits >> width) ^ (bits & ((1 << width) - 1))
        folded.append(bits)
    return (folded[0] ^ folded[1]).bit_count()


def first_shingles(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit ``digest`` and a ``sketch`` of the set and its ``first`` shingles in the common order."""
    counts = shingle_counts(docs, length)
    # What a counter holds beyond the usual, in units well above chance, is due to frequent shingles.
    usual = max(1.0, float(np.median(counts)))
    levels = docs.sparkSession.sparkContext.broadcast(np.log2(np.maximum(counts - usual, 0) / (4 * usual**0.5) + 1).astype(np.uint8))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=_HELD_BYTES):
            found, bounds = shingle_sets(batch.column("text"), length, levels.value)
            n = np.diff(bounds)
            sums = [np.concatenate([[0], np.cumsum(x, dtype=np.uint64)]) for x in (mix(found), mix(~found))]
            digest = np.stack([x[bounds[1:]] - x[bounds[:-1]] for x in sums], axis=1)
            n_first = np.where(n > 0, n - (percent * n + 99) // 100 + 1, 0)
            chosen = np.arange(len(found)) - np.repeat(bounds[:-1], n) < np.repeat(n_first, n)
            first = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n_first)]), pa.int32()), pa.array(found[chosen].view(np.int64)))
            digests = pa.array([row.tobytes() for row in digest], pa.binary())
            columns = [batch.column("doc_id"), pa.array(n, pa.int64()), digests, set_sketches(found, bounds), first]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "sketch", "first"])

    return docs.mapInArrow(choose, "doc_id long, n_shingles long, digest binary, sketch binary, first array<long>")


def _may_share(common: Column, percent: int) -> Column:
    """Whether sets of ``n`` and ``other_n`` shingles can be similar with at most ``common`` ones in common."""
    return (100 + percent) * common >= percent * (F.col("n") + F.col("other_n"))


def _may_link(percent: int) -> Column:
    """Whether two sets can be similar whose first common shingle has the places ``at`` and ``other_at``."""
    return _may_share(F.least(F.col("n") - F.col("at"), F.col("other_n") - F.col("other_at")), percent)


def _close(shared: DataFrame, heads: DataFrame, percent: int) -> DataFrame:
    """Pairs of groups whose first shingles have enough in common; ``shared`` has a row for each common one.

    Up to where the first shingles of one set end, those of the other are known
    too, so what they do not share there is missing in one of the sets.
    """
    pairs = shared.groupBy("group", "n", "other", "other_n").agg(F.count(F.lit(1)).alias("common"))
    ends = heads.select("group", "n", F.size("first").alias("n_first"), F.element_at("first", -1).alias("last")).distinct()
    joined = pairs.join(ends, ["group", "n"]).join(ends.toDF("other", "other_n", "other_n_first", "other_last"), ["other", "other_n"])
    rest = F.when(F.col("last") <= F.col("other_last"), F.col("n") - F.col("n_first")).otherwise(F.col("other_n") - F.col("other_n_first"))
    return joined.where(_may_share(F.col("common") + rest, percent)).select("group", "other")


def _alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (``a``, ``b``) of document ids whose sketches do not rule out that they are similar."""

    @F.arrow_udf("long")
    def difference(ours: pa.Array, theirs: pa.Array) -> pa.Array:
        return pa.array([sketch_difference(one.as_py(), other.as_py()) for one, other in zip(ours, theirs)], pa.int64())

    one = sets.select(F.col("doc_id").alias("a"), F.col("n_shingles").alias("n"), "sketch")
    other = sets.select(F.col("doc_id").alias("b"), F.col("n_shingles").alias("other_n"), F.col("sketch").alias("other_sketch"))
    joined = small_side(pairs, 32).join(one, "a").join(other, "b").where(_may_share(F.least("n", "other_n"), percent))
    common = (F.col("n") + F.col("other_n") - difference("sketch", "other_sketch")) / 2
    return joined.where(_may_share(common, percent)).select("a", "b").distinct()


def _verified(pairs: DataFrame, docs: DataFrame, length: int, percent: int, folder: str) -> DataFrame:
    """Those pairs (``a``, ``b``) of document ids whose texts are similar."""
    spark = pairs.sparkSession
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    docs.join(small_side(ids, 32), "doc_id", "left_semi").write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    @F.arrow_udf("boolean")
    def similar(ours: pa.Array, theirs: pa.Array) -> pa.Array:
        return in_slices(lambda a, b: _similar_rows(*shingle_sets(a, length), *shingle_sets(b, length), percent), ours, theirs)

    sides = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("a_text")), "a")
    sides = sides.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("b_text")), "b")
    return sides.where(similar("a_text", "b_text")).select("a", "b")


def _similar_rows(one: np.ndarray, of_one: np.ndarray, other: np.ndarray, of_other: np.ndarray, percent: int) -> pa.Array:
    out = []
    for k in range(len(of_one) - 1):
        ours, theirs = one[of_one[k] : of_one[k + 1]], other[of_other[k] : of_other[k + 1]]
        common = len(np.intersect1d(ours, theirs, assume_unique=True))
        out.append(common > 0 and 100 * common >= percent * (len(ours) + len(theirs) - common))
    return pa.array(out, pa.bool_())


def link_similar(
    docs: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text", length: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """The component of similar documents that each document belongs to.

    One row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest id reachable over links. Texts with fewer words than a shingle have
    one of all their words; null texts and those without words have none and
    link with nothing. Rows with the same id are one document, which links as any
    of its texts does; rows without an id link with nothing and have no
    component. Steps are stored in ``folder``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = spread(docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text")))
    prefix = F.struct(F.xxhash64("first"), F.xxhash64(F.lit(1), "first"))
    first_shingles(texts, length, percent).withColumn("prefix", prefix).write.parquet(f"{folder}/first")
    sets = spark.read.parquet(f"{folder}/first")

    # Documents with equal sets are one, named by the smallest id; those with equal first shingles are a group.
    named = sets.where("n_shingles > 0 and doc_id is not null")
    distinct = named.groupBy("digest", "n_shingles", "prefix").agg(F.min("doc_id").alias("node"))
    distinct.write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    heads = distinct.groupBy("n_shingles", "prefix").agg(F.min("node").alias("group"))
    distinct.join(heads, ["n_shingles", "prefix"]).select("group", F.col("node").alias("doc_id")).write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    heads = named.join(small_side(members.select(F.col("group").alias("doc_id")).distinct(), 32), "doc_id", "left_semi")
    heads = heads.select(F.col("doc_id").alias("group"), F.col("n_shingles").alias("n"), "first")
    # Dealt by shingle once, for the best group of each and for all of them.
    placed = heads.select("group", "n", F.posexplode("first").alias("at", "shingle")).repartition("shingle")

    best = placed.groupBy("shingle").agg(F.count(F.lit(1)).alias("held"), F.min(F.struct("at", "n", "group")).alias("best")).where("held > 1")
    shared = placed.join(best.select("shingle", "best"), "shingle")
    shared.write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")

    with_best = shared.where("group != best.group").selectExpr("group", "n", "at", "best.group AS other", "best.n AS other_n", "best.at AS other_at")
    near_best = with_best.where(_may_link(percent)).select("group", "other").distinct()
    near_best = near_best.join(members, "group").select(F.col("doc_id").alias("a"), F.col("other").alias("b"))
    to_heads = near_best.unionByName(members.select(F.col("doc_id").alias("a"), F.col("group").alias("b"))).where("a != b")
    to_heads.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().write.parquet(f"{folder}/to_heads")
    candidates = _alike(spark.read.parquet(f"{folder}/to_heads"), named, percent)
    _verified(candidates, texts, length, percent, f"{folder}/verified-1").write.parquet(f"{folder}/links-1")
    links = spark.read.parquet(f"{folder}/links-1")
    found = connected_components(links, f"{folder}/components-1")

    # The members of a group may be in several components; the lowest and the highest say whether they are.
    labelled = members.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    labelled.select("group", "doc_id", F.coalesce("component", "doc_id").alias("component")).write.parquet(f"{folder}/labelled")
    labelled = spark.read.parquet(f"{folder}/labelled")
    spans = labelled.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    of_best = spans.select(F.col("group").alias("best_group"), F.col("low").alias("best_low"))
    held = shared.withColumn("best_group", F.col("best.group")).join(spans, "group").join(of_best, "best_group")
    held = held.select("shingle", "group", "n", "low", "high", F.expr("low != best_low or high != best_low").alias("apart"))
    others = held.toDF("shingle", "other", "other_n", "other_low", "other_high", "other_apart")
    connected = F.least("low", "other_low") == F.greatest("high", "other_high")
    once = ~F.col("other_apart") | (F.col("group") > F.col("other"))
    met = held.where("apart").join(others, "shingle").where((F.col("group") != F.col("other")) & once & ~connected)
    # A pair may come either way round from each of its shingles.
    sides = F.struct("group", "n"), F.struct(F.col("other").alias("group"), F.col("other_n").alias("n"))
    met = met.where(_may_share(F.least("n", "other_n"), percent)).select(F.greatest(*sides).alias("one"), F.least(*sides).alias("two"))
    met = met.selectExpr("one.group", "one.n", "two.group AS other", "two.n AS other_n")
    _close(met, heads, percent).write.parquet(f"{folder}/left")

    split = spans.where("low != high").select("group", F.col("group").alias("other"))
    ours = labelled.select("group", F.col("doc_id").alias("a"), F.col("component").alias("of_a"))
    theirs = labelled.select(F.col("group").alias("other"), F.col("doc_id").alias("b"), F.col("component").alias("of_b"))
    left = spark.read.parquet(f"{folder}/left").unionByName(split).distinct().join(ours, "group").join(theirs, "other").where("of_a != of_b")
    left = left.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    left.join(spark.read.parquet(f"{folder}/to_heads"), ["a", "b"], "left_anti").write.parquet(f"{folder}/left_members")
    left = _alike(spark.read.parquet(f"{folder}/left_members"), named, percent)
    more = _verified(left, texts, length, percent, f"{folder}/verified-2")
    more.write.parquet(f"{folder}/links-2")
    every = connected_components(links.unionByName(spark.read.parquet(f"{folder}/links-2")), f"{folder}/components-2")

    nodes = distinct.join(every, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    out = sets.join(nodes, "digest", "left")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", own.alias("component_id"))
