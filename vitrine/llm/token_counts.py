"""Counting the tokens of texts without making them.

A merge-type tokenizer joins the adjacent pair of symbols with the lowest rank
until no pair is left that its vocabulary holds. Each join takes one symbol
away, so the number of tokens is the number of symbols at the start less the
number of joins; no identifier is looked up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from vitrine.llm.sentence_pieces import SPACE, PieceVocabulary, model_bytes
from vitrine.session import ship_package, spread

# Words whose counts a Python worker remembers; all are forgotten when there are more.
REMEMBERED = 400_000


def count_joins(text: str, ranks: dict[str, float]) -> int:
    """How often two adjacent symbols are joined, lowest rank first and leftmost among equals.

    Symbols form a doubly linked list: symbol i starts at character i and is
    ``size[i]`` characters long, 0 once it has been joined to the one before it.
    """
    n, joins = len(text), 0
    heap = [(ranks[text[i : i + 2]], i, 2) for i in range(n - 1) if text[i : i + 2] in ranks]
    heapify(heap)
    size, before, after = [1] * n, list(range(-1, n - 1)), list(range(1, n + 1))
    while heap:
        _, i, length = heappop(heap)
        j = after[i]
        if not size[i] or j >= n or size[i] + size[j] != length:
            continue  # one of the two has been joined to another symbol since
        size[i], size[j] = length, 0
        joins += 1
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            joined = text[i : k + size[k]]
            if joined in ranks:
                heappush(heap, (ranks[joined], i, len(joined)))
        h = before[i]
        if h >= 0:
            joined = text[h : i + length]
            if joined in ranks:
                heappush(heap, (ranks[joined], h, len(joined)))
    return joins


class WordCounts(dict):
    """Tokens by word, counted when a word is first asked for."""

    def __init__(self, vocabulary: PieceVocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.ranks = {piece: -score for piece, score in vocabulary.scores.items()}
        self.parts: dict[str, int] = {}

    def __missing__(self, word: str) -> int:
        total = 0
        for part in self.vocabulary.parts(SPACE + word):
            count = self.parts.get(part)
            if count is None:
                # A character that is no piece stands for the bytes of its UTF-8 form.
                symbols = sum(1 if c in self.ranks else len(c.encode()) for c in part)
                count = symbols - count_joins(part, self.ranks)
                if len(part) < 64:
                    self.parts[part] = count
            total += count
        if len(word) < 64:
            self[word] = total
        return total

    def forget(self) -> None:
        if len(self) > REMEMBERED:
            self.clear()
        if len(self.parts) > REMEMBERED:
            self.parts.clear()


@lru_cache(maxsize=2)
def _word_counts(model: bytes) -> WordCounts:
    return WordCounts(PieceVocabulary(model))


def count_tokens(docs: DataFrame, model: str, limit: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The number of tokens of each whole text under the SentencePiece model in file ``model``.

    One row per input row: the id as it is (null ids and repeated rows stay),
    ``n_bytes`` (of the UTF-8 text), ``n_tokens`` (without begin or end tokens)
    and ``over_limit`` (more than ``limit`` tokens). A null text counts as an
    empty one, which has no tokens. Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast(model_bytes(model))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _word_counts(sent.value)
        for batch in batches:
            texts, tokens = batch.column(1), []
            for value in texts:
                tokens.append(sum(map(counts.__getitem__, counts.vocabulary.words(value.as_py() or ""))))
                counts.forget()
            n_tokens = pa.array(tokens, pa.int64())
            n_bytes = pc.binary_length(texts).fill_null(0).cast(pa.int64())
            over = pc.greater(n_tokens, limit)
            yield pa.RecordBatch.from_arrays([batch.column(0), n_bytes, n_tokens, over], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    columns = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    kind = columns.schema["doc_id"].dataType.simpleString()
    return spread(columns).mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
