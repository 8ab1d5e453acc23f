"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers say where in the text a token lies: the one with byte-level
entries by character, the SentencePiece one by byte. Those spans are coarse: a
character of several bytes that is cut into several tokens gives them all the
same span, or an empty one. There the bytes that the tokens decode to tell
where each ends. Two tokens are linked if they share a byte, and the places
where tokens of both end cut a text into groups.

How many documents link a pair of ids is counted over the whole table. Tasks
count the pairs of some megabytes of text at a time, a block, so the counts
travel back to the documents once for each block and not for each link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyspark
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.sentence_pieces import SPACE, PieceVocabulary, model_bytes
from vitrine.llm.word_arrays import slices, text_bytes
from vitrine.session import ship_package, spread

# Words that are encoded as one text, and such texts whose tokens are Python objects at a time.
WORDS_AT_ONCE = 100
TEXTS_AT_ONCE = 40
# Ids fit into this many bits.
ID_BITS = 31
# First two bytes of spaces beyond ASCII (and of some visible characters, before which words are then not cut).
WIDE_SPACES = (b"\xc2\x85", b"\xc2\xa0", b"\xe1\x9a", b"\xe2\x80", b"\xe2\x81", b"\xe3\x80")


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level entry stands for: itself if it is visible, else 256 and on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [value for value in range(256) if value not in set(visible)]
    return {chr(value): value for value in visible} | {chr(256 + k): value for k, value in enumerate(hidden)}


def token_ends(coarse: np.ndarray, certain: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where tokens end: at ``coarse`` where that is certain, else as many decoded bytes behind the last certain end."""
    decoded = np.cumsum(sizes)
    last = np.maximum.accumulate(np.where(certain, np.arange(len(coarse)), -1))
    known = last >= 0
    return decoded + np.where(known, coarse[last] - decoded[last], 0)


def split_spaced(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of texts that begin with a space, each with all space before it, and the bounds of each text in them.

    Both tokenizers always cut before a lone space that a visible character follows, so such words can be aligned by
    themselves.
    """
    data, bounds = text_bytes(texts)
    if not len(data):
        return pa.array([], pa.string()), np.zeros(len(bounds), np.int64)
    ahead = np.concatenate([data[1:], np.zeros(2, np.uint8)])
    visible = ahead[:-1] > 0x20
    for first, second in WIDE_SPACES:
        visible &= (ahead[:-1] != first) | (ahead[1:] != second)
    space = data == 0x20
    begins = space & visible
    begins[1:] &= ~space[:-1]
    begins[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(begins)
    offsets = np.append(starts, len(data)).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return words, np.searchsorted(starts, bounds)


def join_lists(values: pa.Array, bounds: np.ndarray, separator: str) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), values), separator)


class Aligner:
    """Both tokenizers, with the bytes that their tokens decode to."""

    def __init__(self, byte_level: str, pieces: bytes):
        from tokenizers import Tokenizer

        vocabulary = PieceVocabulary(pieces)
        if not vocabulary.spaces_start_words:
            raise ValueError("pieces must hold spaces at their beginning only")
        self.first, self.second = Tokenizer.from_str(byte_level), vocabulary.processor
        self.first.encode_special_tokens = True  # their strings in a text are plain text
        self.first.no_truncation()
        self.first.no_padding()
        values, special = byte_values(), self.first.get_added_tokens_decoder()
        first = {i: entry.encode() if i in special else bytes(map(values.__getitem__, entry)) for entry, i in self.first.get_vocab().items()}
        pieces_in_order = [(i, self.second.id_to_piece(i)) for i in range(self.second.get_piece_size())]
        second = [bytes([int(piece[1:-1], 16)]) if self.second.is_byte(i) else piece.replace(SPACE, " ").encode() for i, piece in pieces_in_order]
        self.bytes_of = [first.get(i, b"") for i in range(max(first) + 1)], second
        self.sizes = [np.array(list(map(len, table)), np.int64) for table in self.bytes_of]

    def first_ends(self, data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the byte-level tokens of the texts between ``cuts``, and the byte where each ends."""
        whole = data.tobytes()
        found = self.first.encode_batch([whole[i:j].decode() for i, j in zip(cuts[:-1], cuts[1:])], add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(text.ids for text in found), np.int64)
        spans = np.fromiter(chain.from_iterable(chain.from_iterable(text.offsets for text in found)), np.int64).reshape(-1, 2)
        text = np.repeat(np.arange(len(found)), list(map(len, found)))
        characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        ends = characters[np.searchsorted(characters, cuts[:-1])[text] + spans[:, 1]]
        certain = np.ones(len(ids), bool)  # the next token does not begin within this one's last character
        certain[:-1] = (spans[1:, 0] >= spans[:-1, 1]) | (text[1:] != text[:-1])
        return ids, token_ends(ends, certain, self.sizes[0][ids])

    def second_ends(self, data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same of the SentencePiece tokens; the library itself puts the space before each text."""
        whole = data.tobytes()
        found = self.second.encode([whole[i + 1 : j] for i, j in zip(cuts[:-1], cuts[1:])], return_type="offset_mapping", num_threads=1)
        ids = np.fromiter(chain.from_iterable(text["ids"] for text in found), np.int64)
        spans = np.fromiter(chain.from_iterable(chain.from_iterable(text["offsets"] for text in found)), np.int64).reshape(-1, 2)
        ends = np.repeat(cuts[:-1] + 1, [len(text["ids"]) for text in found]) + spans[:, 1]
        # All bytes of a character but the last have empty spans.
        return ids, token_ends(ends, spans[:, 1] > spans[:, 0], self.sizes[1][ids])

    def tokens(self, which: int, data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and ends of all tokens of the first (0) or second (1) tokenizer, which must decode to ``data``."""
        ids, ends = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for k in range(0, len(cuts) - 1, TEXTS_AT_ONCE):
            own = cuts[k : k + TEXTS_AT_ONCE + 1]
            part = data[own[0] : own[-1]]
            found, until = (self.first_ends, self.second_ends)[which](part, own - own[0])
            if b"".join(map(self.bytes_of[which].__getitem__, found.tolist())) != part.tobytes():
                raise ValueError("a tokenizer changes texts in other ways than by space marks")
            ids.append(found)
            ends.append(until + own[0])
        return np.concatenate(ids), np.concatenate(ends)

    def align_words(self, words: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """For each word its tokens of both, groups and links; its groups as text; and all links, as pairs of ids."""
        data, bounds = text_bytes(words)
        # Spaces at a word's end would join those before the next word, so such words are encoded alone.
        alone = data[bounds[1:] - 1] == 0x20 if len(words) else np.zeros(0, bool)
        single = np.concatenate([alone, [True]]) | np.concatenate([[True], alone])
        single[::WORDS_AT_ONCE] = True
        cuts = bounds[single]
        (a, a_end), (b, b_end) = self.tokens(0, data, cuts), self.tokens(1, data, cuts)
        a_start, b_start = np.concatenate([[0], a_end])[:-1], np.concatenate([[0], b_end])[:-1]
        from_b, to_b = np.searchsorted(b_end, a_start, "right"), np.searchsorted(b_start, a_end, "left")
        n_links = to_b - from_b
        owner = np.repeat(np.arange(len(a)), n_links)
        linked = np.arange(len(owner)) - np.repeat(np.cumsum(n_links) - n_links, n_links) + from_b[owner]
        common = np.intersect1d(a_end, b_end, assume_unique=True)
        until = [np.searchsorted(end, bounds, "right") for end in (a_end, b_end, common)]
        totals = np.stack([*until, np.concatenate([[0], np.cumsum(n_links)])[until[0]]], 1)
        sides = [join_lists(pa.array(ids).cast(pa.string()), np.searchsorted(end, np.concatenate([[0], common]), "right"), ",") for ids, end in ((a, a_end), (b, b_end))]
        groups = join_lists(pc.binary_join_element_wise(*sides, "|"), until[2], ";")
        return np.diff(totals, axis=0), groups, (a[owner] << ID_BITS) | b[linked]

    def align(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray, list[np.ndarray]]:
        """Tokens of both, groups and links of each text; its groups; all pairs of ids; and text, pair and number of links."""
        texts = pc.if_else(pc.match_substring(texts, SPACE), "", texts).fill_null("")  # pieces give the mark back as a space
        spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
        words, bounds = split_spaced(spaced)
        encoded = pc.dictionary_encode(words)
        counts, groups, codes = self.align_words(encoded.dictionary)
        pairs, links = np.unique(codes, return_inverse=True)
        word = encoded.indices.to_numpy()
        totals = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(counts[word], axis=0)])
        n_links = counts[word, 3]
        begins = np.cumsum(counts[:, 3]) - counts[:, 3]
        at = np.arange(totals[-1, 3]) - np.repeat(totals[:-1, 3] - begins[word], n_links)
        of_text = np.diff(totals[bounds], axis=0)
        keys = np.repeat(np.arange(len(texts)), of_text[:, 3]) * len(pairs) + links[at]
        keys, times = np.unique(keys, return_counts=True)
        return of_text, join_lists(groups.take(encoded.indices), bounds, ";"), pairs, [*np.divmod(keys, max(len(pairs), 1)), times]


@lru_cache(maxsize=1)
def load_aligner(byte_level: str, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def _lists(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values, kind))


STORED = "n_a long, n_b long, n_groups long, n_links long, groups string, block long, slots array<int>, times array<int>, pairs array<long>, holders array<int>"


def _align_blocks(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Each document's links as slots in its block's list of pairs; a block's first document carries the list."""
    sent = docs.sparkSession.sparkContext.broadcast((model_bytes(byte_level).decode(), model_bytes(pieces)))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, task = load_aligner(*sent.value), pyspark.TaskContext.get().partitionId()
        for number, batch in enumerate(slices(batches)):
            counts, groups, pairs, (text, slots, times) = aligner.align(batch.column("text"))
            n = batch.num_rows
            of_text, all_first = np.searchsorted(text, np.arange(n + 1)), np.array([0] + [len(pairs)] * n)
            columns = [*map(pa.array, counts.T), groups, pa.array(np.full(n, task << 32 | number, np.int64))]
            columns += [_lists(slots, of_text, pa.int32()), _lists(times, of_text, pa.int32())]
            columns += [_lists(pairs, all_first, pa.int64()), _lists(np.bincount(slots, minlength=len(pairs)), all_first, pa.int32())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *(field.split()[0] for field in STORED.split(", "))])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return spread(docs).mapInArrow(align, f"doc_id {kind}, {STORED}")


def _add_up(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """Sum the counts of the pairs that the documents of one block link."""
    slot = pairs.column("slot").to_numpy()
    total, best = np.zeros(len(slot), np.int64), np.zeros(len(slot), np.int64)
    total[slot], best[slot] = pairs.column("n_docs").to_numpy(), pairs.column("is_best").to_numpy()
    slots, times = (docs.column(name).combine_chunks() for name in ("slots", "times"))
    bounds = np.concatenate([[0], np.cumsum(slots.value_lengths().to_numpy())]).astype(np.int64)
    at, weight = slots.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
    sums = [np.diff(np.concatenate([[0], np.cumsum(value[at] * weight)])[bounds]) for value in (best, total)]
    kept = docs.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"]).columns
    return pa.Table.from_arrays([*kept, *map(pa.array, sums), docs.column("groups")], names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, folder: str, digest: bool = False, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Align the tokens that two tokenizers make of each whole text, and say how usual the links are.

    ``byte_level`` is a tokenizers file with byte-level entries and ``pieces`` a
    SentencePiece model with byte fallback. Both get the text with one space
    before it and no special tokens. ``folder`` is a new folder on shared storage.

    One row per input row: the id as it is (null ids and repeated rows stay, and
    count one by one), ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``
    (pairs of tokens that share a byte), ``count_sum`` (over the links: how many
    documents link these two ids), ``n_best`` (links that no other link of the
    same first id beats in that number) and ``groups``, the ids of both in each
    group, such as ``17,4|230;9|8,8``, or its SHA-256 in hex if ``digest`` is
    set. A text that is null or empty, or that the tokens do not decode to, as
    with the space mark itself in it, has zeros and empty ``groups``. Other
    columns are not read. A task holds a few megabytes of text, or one longer text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    columns = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    aligned = _align_blocks(columns, byte_level, pieces)
    if digest:
        aligned = aligned.withColumn("groups", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)))
    aligned.write.parquet(f"{folder}/documents")
    lists = spark.read.parquet(f"{folder}/documents").where(F.size("pairs") > 0)
    held = lists.select(F.explode(F.arrays_zip("pairs", "holders")).alias("pair"))
    held.groupBy(F.col("pair.pairs").alias("pair")).agg(F.sum("pair.holders").alias("n_docs")).write.parquet(f"{folder}/pairs")
    counted = spark.read.parquet(f"{folder}/pairs").withColumn("a", F.shiftright("pair", ID_BITS))
    highest = counted.groupBy("a").agg(F.max("n_docs").alias("highest"))
    rated = counted.join(highest, "a").select("pair", "n_docs", (F.col("n_docs") == F.col("highest")).cast("int").alias("is_best"))
    slots = lists.select("block", F.posexplode("pairs").alias("slot", "pair")).join(rated, "pair").select("block", "slot", "n_docs", "is_best")
    links = spark.read.parquet(f"{folder}/documents").drop("pairs", "holders")
    kind = columns.schema["doc_id"].dataType.simpleString()
    totals = f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    return links.groupBy("block").cogroup(slots.groupBy("block")).applyInArrow(_add_up, totals)
