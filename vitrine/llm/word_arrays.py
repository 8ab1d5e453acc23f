"""Words of many texts as numpy arrays, straight from Arrow string columns.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``. Those six
bytes never occur inside a multi-byte UTF-8 character, so words are found on
the raw bytes and no Python string is made.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text turned into arrays at once; a longer single text is taken alone.
SLICE_BYTES = 4 << 20

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_FIRST_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [0xFFFFFFFFFFFFFFFF], np.uint64)
_SEED = np.uint64(0x243F6A8885A308D3)
_ODD_1 = np.uint64(0x9E3779B97F4A7C15)
_ODD_2 = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one-to-one, so that equal inputs alone give equal outputs."""
    x = (x ^ (x >> np.uint64(32))) * _ODD_2
    x = (x ^ (x >> np.uint64(29))) * _ODD_1
    return x ^ (x >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the bounds of each text in them; a null text is empty."""
    texts = column.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows that hold about ``limit`` bytes of ``column`` at most."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        begin, held = 0, 0
        for row, size in enumerate(sizes.tolist()):
            if held and held + size > limit:
                yield batch.slice(begin, row - begin)
                begin, held = row, 0
            held += size
        if begin < batch.num_rows:
            yield batch.slice(begin)


def in_slices(function: Callable[..., pa.Array], texts: pa.Array, *others: pa.Array) -> pa.Array:
    """``function`` of texts and columns beside them, called for runs of rows that ``slices`` cuts."""
    batch = pa.RecordBatch.from_arrays([texts, *others], ["text", *map(str, range(len(others)))])
    return pa.concat_arrays([function(*part.columns) for part in slices([batch])] or [function(texts, *others)])


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each ``start`` to its ``end``, taken eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    length = end - start
    out = _SEED ^ length.astype(np.uint64)
    todo, at = np.arange(len(length)), 0
    while len(todo):
        left = length[todo] - at
        piece = eights[start[todo] + at] & _FIRST_BYTES[np.clip(left, 0, 8)]
        out[todo] = mix(out[todo] ^ piece)
        todo, at = todo[left > 8], at + 8
    return out


@dataclass
class WordArrays:
    """``start`` and ``end`` are byte positions; the words of text i are ``first[i]:first[i + 1]``."""

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return span_hashes(self.data, self.start, self.end)


def find_words(column: pa.Array, lower_ascii: bool = False) -> WordArrays:
    """The words of every text of a string column; ``lower_ascii`` lower-cases A-Z first."""
    data, bounds = text_bytes(column)
    if lower_ascii:
        data = np.where((data >= 65) & (data <= 90), data | 0x20, data).astype(np.uint8)
    inside = ~_BLANK[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    before = np.concatenate([[False], inside[:-1]])[: len(inside)]
    start = np.flatnonzero(inside & (~before | cut[:-1]))
    after = np.concatenate([inside[1:], [False]])[: len(inside)]
    end = np.flatnonzero(inside & (~after | cut[1:])) + 1
    return WordArrays(data, bounds, start, end, np.searchsorted(start, bounds))


def runs_hash(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive values; run i starts at value i."""
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, _SEED ^ np.uint64(length), np.uint64)
    for k in range(length):
        out = mix(out ^ values[k : k + n])
    return out


def shingles(words: WordArrays, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``length`` words, with the bounds of each text in them.

    A text with fewer words, but at least one, has one shingle: all its words.
    """
    counts = np.diff(words.first)
    n = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(n)])
    whole = runs_hash(hashes, length)
    at = np.arange(bounds[-1]) - np.repeat(bounds[:-1], n) + np.repeat(words.first[:-1], n)
    out = np.zeros(len(at), np.uint64)
    full = np.repeat(counts >= length, n)
    out[full] = whole[at[full]]
    for text in np.flatnonzero((counts > 0) & (counts < length)):
        own = hashes[words.first[text] : words.first[text + 1]]
        out[bounds[text]] = runs_hash(own, len(own))[0]
    return out, bounds
