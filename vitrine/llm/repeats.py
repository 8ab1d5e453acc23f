"""Runs of tokens that also start in an earlier document.

A window is a run of ``length`` tokens (bytes, or words). Comparing all windows
of a corpus with each other takes several times its size, so windows are ruled
out in rounds, as in prefix doubling: each round gives the same name to equal
runs that are longer than in the round before, and only windows whose run some
other place shares go on.

In a round with runs of ``k`` tokens, each window is named after the smallest
of the ``k``-token runs inside it. Neighbouring windows mostly have the same one
and form a stretch. Stretches with the same name are then compared:

- all equal: each window of the stretch starts where the first of them does;
- different ones: those that come first go on to the next round, the others
  are copies of one that does.

The last round has ``k`` equal to ``length``, so its names stand for windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.joins import SENT_BYTES, small_side
from vitrine.llm.word_arrays import mix, slices

# Text whose stretches are gathered before equal ones are sent as one row.
_TEXT_AT_ONCE = 1 << 19
_ODD = np.uint64(0x9E3779B97F4A7C15)
_NAME_BITS = np.uint64((1 << 48) - 1)

Tokens = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def run_names(tokens: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """Names for the runs of each of the ascending ``lengths`` from each token on.

    A run's name is made from the names of two shorter runs that cover it, so
    all lengths share the steps below them. ``tokens`` are random-looking.
    """
    names, size, out = tokens, 1, []
    for length in lengths:
        while size < length:
            step = min(size, length - size)
            if len(names) <= step:
                names = names[:0]
            else:
                joined = names[:-step] * _ODD
                joined += names[step:]
                joined ^= joined >> np.uint64(31)
                names = joined
            size += step
        out.append(names)
    return out


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


def stretches(tokens: np.ndarray, bounds: np.ndarray, length: int, k: int, is_open: np.ndarray | None) -> tuple[np.ndarray, ...]:
    """Text, first window in the text, number of windows, name and content of each stretch of windows.

    ``is_open`` marks the windows to look at, by their first token; None means all.
    """
    n = len(tokens) - length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    whole = text[:n] == text[length - 1 :]
    if is_open is not None:
        whole &= is_open[:n]
    short, windows = run_names(tokens, k, length)
    names = _lowest(mix(short), length - k + 1)
    at = np.flatnonzero(whole)
    new = np.ones(len(at), bool)
    if k < length:  # else each window is a stretch, also where neighbours are equal
        new[1:] = (names[at[1:]] != names[at[:-1]]) | (at[1:] != at[:-1] + 1) | (text[at[1:]] != text[at[:-1]])
    begin = np.flatnonzero(new)
    # Two windows tell all that a stretch holds only while they touch, so longer ones are cut.
    size = np.diff(np.append(begin, len(at)))
    pieces = (size + length - 1) // length
    part = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin, size = np.repeat(begin, pieces) + part * length, np.minimum(np.repeat(size, pieces) - part * length, length)
    first = at[begin]
    content = mix(windows[first] * _ODD + windows[first + size - 1] + size.astype(np.uint64))
    return text[first], first - bounds[text[first]], size, names[first] & _NAME_BITS, content


def marked(spans: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """For each token whether a window that a text's spans (``start``, ``n``) hold starts there."""
    total = np.zeros(int(bounds[-1]) + 1, np.int64)
    counts = np.diff(spans.offsets.to_numpy()) if len(spans) else np.zeros(0, np.int64)
    flat = spans.flatten()
    begin = np.repeat(bounds[:-1], counts) + flat.field("start").to_numpy()
    np.add.at(total, begin, 1)
    np.add.at(total, begin + flat.field("n").to_numpy(), -1)
    return np.cumsum(total)[:-1] > 0


def _with_spans(docs: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Documents with their spans; a small table of spans is sent to the documents, not the other way round."""
    by_row = spans.groupBy("row").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    return docs.join(small_side(by_row, F.lit(64) + 32 * F.size("spans")), "row", how)


def with_earlier_windows(docs: DataFrame, tokens: Tokens, length: int, rounds: Sequence[int], folder: str) -> DataFrame:
    """Add ``spans`` to ``docs`` (``doc_id``, ``text``): windows that also start in a document with a smaller id.

    ``spans`` is a list of ``start`` (a token's number in the text) and ``n``,
    the windows from there on, or null; spans may overlap. ``rounds`` are the
    lengths of runs, ascending up to ``length``. A null id counts as the largest;
    rows with the same id are not earlier than each other. Steps are stored in
    ``folder``.
    """
    spark = docs.sparkSession
    docs = docs.withColumns({"doc_id": F.coalesce("doc_id", F.lit((1 << 63) - 1)), "row": F.xxhash64("doc_id", "text")})
    looked_at, found = docs, []

    for number, k in enumerate(rounds):

        def cut(batch: pa.RecordBatch, k: int = k) -> tuple[np.ndarray, ...]:
            values, bounds = tokens(batch.column("text"))
            is_open = marked(batch.column("spans"), bounds) if "spans" in batch.schema.names else None
            return stretches(values, bounds, length, k, is_open)

        def names(batches: Iterator[pa.RecordBatch], cut=cut) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, limit=_TEXT_AT_ONCE):
                text, _, _, name, content = cut(batch)
                ids = batch.column("doc_id").to_numpy()[text]
                order = np.lexsort((ids, content, name))
                name, content, ids = name[order], content[order], ids[order]
                first = np.ones(len(name), bool)
                first[1:] = (name[1:] != name[:-1]) | (content[1:] != content[:-1])
                begin = np.flatnonzero(first)
                last = ids[np.append(begin[1:], len(ids))[: len(begin)] - 1]
                columns = [name[begin].view(np.int64), content[begin].view(np.int64), ids[begin], last != ids[begin]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["name", "content", "doc_id", "again"])

        named = looked_at.mapInArrow(names, "name long, content long, doc_id long, again boolean").repartition("name")
        firsts = named.groupBy("name", "content").agg(
            F.min("doc_id").alias("first_id"), (F.max("again") | (F.min("doc_id") != F.max("doc_id"))).alias("again")
        )
        of_name = "OVER (PARTITION BY name)"
        firsts = firsts.withColumn("differs", F.expr(f"min(content) {of_name} != max(content) {of_name}"))
        path = f"{folder}/shared-{number}"
        firsts.where("again OR differs").select("name", "content", "first_id", "differs").write.parquet(path)
        shared = spark.read.parquet(path)
        small = 8 * shared.count() < 2 * SENT_BYTES
        sent = spark.sparkContext.broadcast(np.sort(shared.select("content").toArrow()["content"].to_numpy())) if small else None

        def places(batches: Iterator[pa.RecordBatch], cut=cut, sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, limit=_TEXT_AT_ONCE):
                text, start, n, name, content = cut(batch)
                content = content.view(np.int64)
                if sent is not None and len(sent.value):
                    near = np.minimum(np.searchsorted(sent.value, content), len(sent.value) - 1)
                    kept = sent.value[near] == content
                    text, start, n, name, content = (x[kept] for x in (text, start, n, name, content))
                own = [batch.column(x).to_numpy()[text] for x in ("doc_id", "row")]
                columns = [name.view(np.int64), content, *own, start, n]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["name", "content", "doc_id", "row", "start", "n"])

        placed = looked_at.mapInArrow(places, "name long, content long, doc_id long, row long, start long, n long")
        met = placed.join(shared, ["name", "content"]).where("first_id < doc_id OR differs")
        met.select("row", "start", "n", (F.col("first_id") == F.col("doc_id")).alias("goes_on")).write.parquet(f"{folder}/met-{number}")
        met = spark.read.parquet(f"{folder}/met-{number}")
        found.append(met.where("NOT goes_on").select("row", "start", "n"))
        looked_at = _with_spans(docs, met.where("goes_on"), "inner")

    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return _with_spans(docs, every, "left")


def covered(spans: pa.Array, bounds: np.ndarray, length: int) -> np.ndarray:
    """For each token whether a window of ``spans`` covers it."""
    return spread_windows(marked(spans, bounds), length)


def spread_windows(starts: np.ndarray, length: int) -> np.ndarray:
    """For each token whether one of the windows that start at the marked tokens covers it."""
    total = np.concatenate([np.zeros(length, np.int64), np.cumsum(starts, dtype=np.int64)])
    return total[length:] > total[:-length]
