"""Removing passages that were written before, by finding what each document copies from earlier text.

All earlier documents form the reference. Each run of ``LENGTH`` words that also
starts there, or before in the document itself, belongs to a factor, a copied
stretch; where one factor meets the next, the runs across the border are looked
up on their own. Words in factors are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.repeats import marked, run_names, spread_windows, with_earlier_windows
from vitrine.llm.word_arrays import find_words, in_slices, mix
from vitrine.session import ship_package, spread

LENGTH = 20
ROUNDS = (6, 20)


def word_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(texts)
    return words.hashes(), words.first


def repeated_inside(tokens: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    """For each token whether the window from it on also starts earlier in the same text."""
    out = np.zeros(len(tokens), bool)
    (names,) = run_names(tokens, length)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    at = np.flatnonzero(text[: len(names)] == text[length - 1 :]) if len(names) else np.zeros(0, np.int64)
    _, firsts = np.unique(mix(names[at] ^ mix(text[at].astype(np.uint64))), return_index=True)
    out[at] = True
    out[at[firsts]] = False
    return out


def remove_repeated_passages(docs: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts without the words covered by a run of ``LENGTH`` words that also starts earlier.

    One row per input row: ``doc_id``, ``n_words``, ``removed`` (maximal runs of
    removed words, as ``start`` and ``n``) and ``kept``, the other words joined
    by one space. Earlier means in a document with a smaller id, or before in
    the same text. Runs lie within one document and are judged on the texts as
    given. Null ids come last, and rows with the same id keep what they share. A
    null text has no words.
    """
    ship_package(docs.sparkSession)

    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        words = find_words(texts)
        starts = marked(spans, words.first) | repeated_inside(words.hashes(), words.first, LENGTH)
        gone, data = spread_windows(starts, LENGTH), words.data.tobytes()
        removed, kept = [], []
        for begin, end in zip(words.first[:-1], words.first[1:]):
            own = gone[begin:end]
            edges = np.flatnonzero(np.diff(np.concatenate([[0], own, [0]])))
            removed.append([{"start": a, "n": b - a} for a, b in edges.reshape(-1, 2).tolist()])
            left = begin + np.flatnonzero(~own)
            kept.append(b" ".join([data[a:b] for a, b in zip(words.start[left].tolist(), words.end[left].tolist())]))
        kind = pa.list_(pa.struct([("start", pa.int64()), ("n", pa.int64())]))
        columns = [pa.array(np.diff(words.first)), pa.array(removed, kind), pa.array(kept, pa.binary()).cast(pa.string())]
        return pa.StructArray.from_arrays(columns, ["n_words", "removed", "kept"])

    @F.arrow_udf("struct<n_words: long, removed: array<struct<start: long, n: long>>, kept: string>")
    def removed(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return in_slices(remove, texts, spans)

    columns = spread(docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text")))
    spans = with_earlier_windows(columns, word_tokens, LENGTH, ROUNDS, folder)
    known = F.when(F.col("doc_id") < (1 << 63) - 1, F.col("doc_id"))
    return spans.select(known.alias("doc_id"), removed("text", "spans").alias("done")).select("doc_id", "done.*")
