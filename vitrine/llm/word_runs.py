"""Stretches of a text that repeat with a fixed period, as loops and pasted blocks leave them.

A run of period q and n words, n at least 2q, holds a stretch of n - q words
that stands again q words further on. So it has a seed: a gram of words at two
places whose distance is the period. Grams are indexed at doubling lengths,
each for the periods that guarantee a shared stretch of that length, and pairs
of places are extended along their diagonal (equal distance between places).

A place pair whose words to the left agree too lies on a diagonal that its
start has covered already, and is left out before it is made. So a text of one
repeated word gives one seed for each period, not one for each pair of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from vitrine.llm.word_arrays import slices
from vitrine.session import ship_package, spread

# A run has at least this many words; those of a period up to half of it share SEED words or more.
SHORTEST = 12
SEED = SHORTEST // 2


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, and the bounds of each text in them; a null text has none."""
    lists = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    words, bounds = lists.flatten(), np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
    filled = pc.not_equal(words, "")
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    return words.filter(filled), before[bounds]


@dataclass
class Grams:
    """Grams of one length that a text holds twice: places by gram and place, and a number by place, -1 elsewhere."""

    length: int
    places: np.ndarray
    number: np.ndarray

    @classmethod
    def index(cls, length: int, keys: np.ndarray, places: np.ndarray, n: int) -> Grams:
        order = np.argsort(keys, kind="stable")
        keys, places = keys[order], places[order]
        new = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool)
        again = ~(new & np.concatenate([new[1:], [True]])) if len(keys) else new
        number = np.full(n + 1, -1, np.int64)
        number[places[again]] = np.cumsum(new)[again]
        return cls(length, places[again], number)

    def lengthen(self, other: Grams) -> Grams:
        """Grams made of one of these and one of ``other`` right behind it."""
        n = len(self.number) - 1
        places = np.sort(self.places)
        behind = other.number[np.minimum(places + self.length, n)]
        places, behind = places[behind >= 0], behind[behind >= 0]
        return self.index(self.length + other.length, self.number[places] * (n + 1) + behind, places, n)


def ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every whole number from ``first`` to before ``last``, range by range, and the range each belongs to."""
    sizes = np.maximum(last - first, 0)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[owner], owner


def seeds(grams: Grams, left: np.ndarray, nearest: int, furthest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of equal grams, ``nearest`` to ``furthest`` words apart, with different words to their left."""
    at = grams.places
    if not len(at):
        return at, at
    number, left = grams.number[at], left[at]
    key = number * (len(grams.number) + furthest + 1) + at
    low, high = np.searchsorted(key, key + nearest), np.searchsorted(key, key + furthest, "right")
    # Neighbouring places with one word to their left are taken or left out together.
    new = np.concatenate([[True], (number[1:] != number[:-1]) | (left[1:] != left[:-1])])
    block, begins = np.cumsum(new) - 1, np.append(np.flatnonzero(new), len(at))
    some = np.flatnonzero(low < high)
    blocks, owner = ranges(block[low[some]], block[high[some] - 1] + 1)
    owner = some[owner]
    differs = left[begins[blocks]] != left[owner]
    blocks, owner = blocks[differs], owner[differs]
    second, pair = ranges(np.maximum(begins[blocks], low[owner]), np.minimum(begins[blocks + 1], high[owner]))
    return at[owner[pair]], at[second]


def find_runs(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Start, length and smallest period of every run, by start and period; ``codes`` number the words of all texts."""
    n = len(codes)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    # Numbers differ between texts, so no gram across a border is ever found again.
    one = Grams.index(1, text * (n + 1) + codes, np.arange(n), n)
    two = one.lengthen(one)
    three = two.lengthen(one)
    levels = [one, two, three, three.lengthen(three)]
    while len(levels[-1].places):
        levels.append(levels[-1].lengthen(levels[-1]))
    left = np.concatenate([[-1], codes[:-1]])[:n]
    left[bounds[:-1][np.diff(bounds) > 0]] = -1
    found = [seeds(grams, left, grams.length if grams.length > SEED else 1, 2 * grams.length - 1) for grams in levels[3:]]
    start, again = (np.concatenate(side) for side in zip(*found))
    period, end = again - start, again.copy()
    for grams in reversed(levels):
        here, there = grams.number[end - period], grams.number[end]
        end += np.where((here == there) & (here >= 0), grams.length, 0)
    length = end - start
    runs = np.stack([start, length, period], 1)[length >= np.maximum(SHORTEST, 2 * period)]
    # Multiples of a period cover the same words; the smallest stays.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def collapse_texts(texts: pa.Array) -> list[pa.Array]:
    """Number of words, runs and collapsed text of each text."""
    words, bounds = split_words(texts)
    codes = pc.dictionary_encode(words).indices.to_numpy(zero_copy_only=False).astype(np.int64)
    runs = find_runs(codes, bounds)
    text = np.searchsorted(bounds, runs[:, 0], "right") - 1
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    kept_bounds = np.concatenate([[0], np.cumsum(kept)])[bounds]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(kept_bounds.astype(np.int32), words.filter(pa.array(kept))), " ")
    columns = [pa.array(runs[:, 0] - bounds[text]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
    of_text = pa.array(np.searchsorted(text, np.arange(len(bounds))).astype(np.int32))
    return [pa.array(np.diff(bounds)), pa.ListArray.from_arrays(of_text, pa.StructArray.from_arrays(columns, fields=list(RUN))), collapsed]


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find every periodic run of words in each whole text, and leave one period of each.

    Words are what stands between spaces, tabs, line feeds, vertical tabs, form
    feeds and carriage returns. A run is a stretch of ``SHORTEST`` words or more
    that holds its smallest period twice or more, and that no neighbouring word
    continues. One row per input row: the id as it is (null ids and repeated
    rows stay), ``n_words``, ``runs`` (``start``, counted from 0, ``length`` and
    ``period``, in words, by start and period) and ``collapsed``: the words that
    no run holds behind its first period, joined by single spaces. A null, empty
    or blank text has no words, no runs and an empty ``collapsed``. Other
    columns are not read. A task holds a few megabytes of text at a time, or one
    longer text, with about 8 bytes for each word and each doubling of the
    longest stretch that a text repeats.
    """
    ship_package(docs.sparkSession)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *collapse_texts(batch.column("text"))], ["doc_id", "n_words", "runs", "collapsed"])

    columns = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    kind = columns.schema["doc_id"].dataType.simpleString()
    found = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return spread(columns).mapInArrow(collapse, f"doc_id {kind}, {found}")
