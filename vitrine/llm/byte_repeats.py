"""Removing byte strings that an earlier document holds too, found by distributed prefix doubling."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.repeats import covered, with_earlier_windows
from vitrine.llm.word_arrays import in_slices, text_bytes
from vitrine.session import ship_package, spread

LENGTH = 50
# Lengths of the strings that are named in each round.
ROUNDS = (16, 40, 50)

_VALUES = np.random.default_rng(50).integers(1, 1 << 63, 256, dtype=np.uint64)


def byte_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = text_bytes(texts)
    return _VALUES[data], bounds


def remove_repeated_bytes(docs: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts without the bytes covered by a string of ``LENGTH`` bytes that also starts in an earlier document.

    One row per input row: ``doc_id``, ``n_bytes``, ``removed`` (maximal runs of
    removed bytes, as ``start`` and ``n``) and ``kept``, the other bytes in a
    row, which need not be valid UTF-8. Strings lie within one document and are
    judged on the texts as given; earlier means a smaller id, null ids come last
    and rows with the same id keep what they share. A null text counts as an
    empty one.
    """
    ship_package(docs.sparkSession)

    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        data, bounds = text_bytes(texts)
        gone = covered(spans, bounds, LENGTH)
        removed, kept = [], []
        for begin, end in zip(bounds[:-1], bounds[1:]):
            own = gone[begin:end]
            edges = np.flatnonzero(np.diff(np.concatenate([[0], own, [0]])))
            removed.append([{"start": a, "n": b - a} for a, b in edges.reshape(-1, 2).tolist()])
            kept.append(data[begin:end][~own].tobytes())
        kind = pa.list_(pa.struct([("start", pa.int64()), ("n", pa.int64())]))
        columns = [pa.array(np.diff(bounds)), pa.array(removed, kind), pa.array(kept, pa.binary())]
        return pa.StructArray.from_arrays(columns, ["n_bytes", "removed", "kept"])

    @F.arrow_udf("struct<n_bytes: long, removed: array<struct<start: long, n: long>>, kept: binary>")
    def removed(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return in_slices(remove, texts, spans)

    columns = spread(docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text")))
    spans = with_earlier_windows(columns, byte_tokens, LENGTH, ROUNDS, folder)
    known = F.when(F.col("doc_id") < (1 << 63) - 1, F.col("doc_id"))
    return spans.select(known.alias("doc_id"), removed("text", "spans").alias("done")).select("doc_id", "done.*")
