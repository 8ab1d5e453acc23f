"""MinHash fingerprints of texts, and the pairs of documents whose fingerprints say they are alike.

Every text is a set of shingles, runs of five words. Each of 128 universal hash
functions orders all shingles anew and keeps the lowest of the text; two texts
keep the same one with the chance of their Jaccard similarity, so the share of
equal places estimates it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components
from vitrine.llm.word_arrays import find_words, shingles, slices
from vitrine.session import run_dir, ship_package, spread

SHINGLE_WORDS = 5
PERMUTATIONS = 128
# Bands of so many places each; two texts with a band in common are compared.
BAND_PLACES = 8
SIMILARITY = 0.8
# Text that one ordered block of documents covers, about.
BLOCK_BYTES = 8 << 20
MOST_BLOCKS = 20_000

_RANDOM = np.random.default_rng(20240229)
_FACTORS = _RANDOM.integers(1, 1 << 63, PERMUTATIONS, dtype=np.uint64) | np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64)


def signatures(texts: pa.Array) -> np.ndarray:
    """For each text the lowest value of its shingles under each hash function, 16 bits of it.

    A shingle x, cut to 32 bits, gets the upper half of factor * x + shift in
    64-bit arithmetic. A text without words has its own signature, all ones.
    """
    words = find_words(texts)
    found, bounds = shingles(words, words.hashes(), SHINGLE_WORDS)
    found = found >> np.uint64(32)
    out = np.full((len(texts), PERMUTATIONS), 0xFFFF, np.uint16)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        for k in range(PERMUTATIONS):
            lowest = np.minimum.reduceat((_FACTORS[k] * found + _SHIFTS[k]) >> np.uint64(32), bounds[filled])
            out[filled, k] = lowest & np.uint64(0xFFFF)
    return out


def likeness(ours: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    """The share of places in which signatures agree."""
    return (ours == theirs).mean(axis=1)


def _hex(values: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in values.astype(">u2")]


def fingerprint(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (four hexadecimal digits for each hash function) of every row.

    A null text counts as an empty one; equal texts have equal fingerprints.
    """
    ship_package(docs.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_hex(signatures(batch.column("text"))), pa.string())], ["doc_id", "fingerprint"])

    columns = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    kind = columns.schema["doc_id"].dataType.simpleString()
    return spread(columns).mapInArrow(sign, f"doc_id {kind}, fingerprint string")


def edit_with_next(text: str, following: str) -> str:
    """The text with its last half replaced by as many characters from the start of another."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def in_blocks(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents in blocks that are cut at ids, each with the document after the block as an added row.

    Returns ``block``, ``place`` (the id, null below all others), ``doc_id``,
    ``text`` and ``is_next``, true for the added row: the first document of the
    next block, or of the first block after the last. Blocks hold about
    ``block_bytes`` of text, or more where there would be over ``MOST_BLOCKS``.
    """
    columns = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    columns = columns.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("place"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    held = columns.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = min(int(held // block_bytes) + 1, MOST_BLOCKS)
    shares = [k / n_blocks for k in range(1, n_blocks)]
    cuts = np.unique(np.array(columns.approxQuantile("place", shares, 0.1 / n_blocks) if shares else [], np.int64))

    @F.arrow_udf("long")
    def block_of(places: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, places.to_numpy(), side="right"), pa.int64())

    blocks = columns.withColumn("block", block_of("place"))
    lowest = columns.select("place", block_of("place").alias("its_block")).groupBy("its_block").agg(F.min("place").alias("place"))
    # At most MOST_BLOCKS rows, so they go to every task and the texts stay where they are.
    firsts = columns.join(F.broadcast(lowest), "place").groupBy("its_block", "place", "doc_id").agg(F.min("text").alias("text"))
    order, every = Window.orderBy("its_block"), Window.orderBy("its_block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.lag("its_block").over(order), F.last("its_block").over(every))
    added = firsts.select(before.alias("block"), "place", "doc_id", "text", F.lit(True).alias("is_next"))
    return blocks.select("block", "place", "doc_id", "text", F.lit(False).alias("is_next")).unionByName(added)


def fingerprint_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Fingerprints of every text and of an edited text, half of which is from the next document.

    One row per input row: ``doc_id``, ``n_chars``, ``edited`` (see
    ``edit_with_next``), ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``, the likeness of the text's fingerprint to
    that of the edited text and of the next document. Documents follow each
    other by ascending id, null ids first, equal ids by text; the first follows
    the last. A null text counts as an empty one.
    """
    ship_package(docs.sparkSession)
    names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple[list, list, list] = ([], [], [])
        for batch in slices(batches):
            ids, texts, added = (old + batch.column(name).to_pylist() for old, name in zip(last, ("doc_id", "text", "is_next")))
            last = (ids[-1:], texts[-1:], added[-1:])
            own = np.array([k for k in range(len(ids) - 1) if not added[k]], np.int64)
            edited = pa.array([edit_with_next(texts[k], texts[k + 1]) for k in own.tolist()], pa.string())
            of_texts, of_edited = signatures(pa.array(texts, pa.string())), signatures(edited)
            columns = [
                pa.array([ids[k] for k in own.tolist()], pa.int64()),
                pa.array([len(texts[k]) for k in own.tolist()], pa.int64()),
                edited,
                pa.array(_hex(of_texts[own]), pa.string()),
                pa.array(_hex(of_edited), pa.string()),
                pa.array(likeness(of_texts[own], of_edited), pa.float64()),
                pa.array(likeness(of_texts[own], of_texts[own + 1]), pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    ordered = in_blocks(docs, doc_id, text, block_bytes).repartition("block").sortWithinPartitions("block", "is_next", "place", "text")
    schema = "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return ordered.select("doc_id", "text", "is_next").mapInArrow(sign, schema)


def _band(number: int) -> Column:
    digits = 4 * BAND_PLACES
    return F.struct(F.lit(number).alias("band"), F.substring("fingerprint", 1 + number * digits, digits).alias("places"))


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Documents that resemble an earlier one: ``doc_id``, ``first_id`` and their exact ``similarity``.

    Fingerprints are cut into bands. Each document is compared with the first
    document, by id, of every band it shares, so a large group of copies gives
    one pair per copy and band, not a pair for any two of them. Documents that
    this leaves without an earlier one, or unconnected to others of a band, are
    then compared with those too. So every document that resembles an earlier
    one of its bands is listed, and the pairs connect all that are alike; many
    texts of one template that are not similar enough make this step grow. Rows
    without an id, and texts without words, resemble nothing; repeated rows
    count once. Steps are stored in a new folder under the shared one.
    """
    folder = run_dir(docs.sparkSession, "similar_documents")
    read = docs.sparkSession.read.parquet
    texts = docs.where(docs[doc_id].isNotNull()).select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    texts = texts.groupBy("doc_id").agg(F.min("text").alias("text"))
    # The last band is the whole fingerprint: it brings each exact copy to the first one.
    whole = F.struct(F.lit(-1).alias("band"), F.md5("fingerprint").alias("places"))
    bands = F.inline(F.array(*[_band(k) for k in range(PERMUTATIONS // BAND_PLACES)], whole))
    signed = fingerprint(texts).where(F.col("fingerprint") != "f" * 4 * PERMUTATIONS).select("doc_id", bands)
    signed.write.parquet(f"{folder}/bands")
    signed = read(f"{folder}/bands")
    firsts = signed.groupBy("band", "places").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("held")).where("held > 1").drop("held")
    with_first = signed.join(firsts, ["band", "places"])
    with_first.where("first_id < doc_id").select("doc_id", "first_id").distinct().write.parquet(f"{folder}/pairs")
    pairs = read(f"{folder}/pairs")

    @F.arrow_udf("double")
    def jaccard(ours: pa.Array, theirs: pa.Array) -> pa.Array:
        out = []
        for pair in zip(ours, theirs):
            words = find_words(pa.array([x.as_py() for x in pair], pa.string()))
            found, bounds = shingles(words, words.hashes(), SHINGLE_WORDS)
            one, other = np.unique(found[: bounds[1]]), np.unique(found[bounds[1] :])
            common = len(np.intersect1d(one, other, assume_unique=True))
            out.append(common / max(1, len(one) + len(other) - common))
        return pa.array(out, pa.float64())

    def compare(pairs: DataFrame) -> DataFrame:
        first_texts = texts.select(F.col("doc_id").alias("first_id"), F.col("text").alias("first_text"))
        compared = pairs.join(texts, "doc_id").join(first_texts, "first_id").select("doc_id", "first_id", jaccard("text", "first_text").alias("similarity"))
        return compared.where(F.col("similarity") >= similarity)

    compare(pairs).write.parquet(f"{folder}/similar")
    similar = read(f"{folder}/similar")
    component = connected_components(similar.select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")), f"{folder}/components")
    listed = similar.groupBy("doc_id").agg((F.max("similarity") == 1).alias("is_copy"))
    # What an exact copy resembles, the first of the copies does too.
    states = signed.select("doc_id").distinct().join(listed, "doc_id", "left").where("is_copy IS NOT TRUE")
    states = states.join(component.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    states = states.select("doc_id", F.col("is_copy").isNotNull().alias("listed"), F.coalesce("component", "doc_id").alias("component"))
    states.write.parquet(f"{folder}/states")
    states = read(f"{folder}/states")

    held = with_first.join(states, "doc_id")
    lowest = held.groupBy("band", "places").agg(F.min_by("component", "doc_id").alias("usual"))
    apart = held.join(lowest, ["band", "places"]).where("NOT listed OR component != usual").select("band", "places", "doc_id", "listed", "component")
    others = held.select("band", "places", F.col("doc_id").alias("other"), F.col("listed").alias("other_listed"), F.col("component").alias("other_component"))
    later_listed = F.when(F.col("doc_id") > F.col("other"), F.col("listed")).otherwise(F.col("other_listed"))
    left = apart.join(others, ["band", "places"]).where((F.col("doc_id") != F.col("other")) & (~later_listed | (F.col("component") != F.col("other_component"))))
    left = left.select(F.greatest("doc_id", "other").alias("doc_id"), F.least("doc_id", "other").alias("first_id")).distinct()
    return similar.unionByName(compare(left.join(pairs, ["doc_id", "first_id"], "left_anti")))
