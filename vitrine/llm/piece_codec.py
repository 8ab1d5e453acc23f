"""Encoding texts into SentencePiece ids and back, checked against the sentencepiece library.

Symbols that stand side by side and form a piece are joined, the best-scored
pair of a word first. New words are joined together, one pair of each word at a
time; in long parts the pairs wait in an agenda ordered by score instead. Words
repeat a lot, so each Python worker remembers the ids of the words it has seen;
every word is compared with the library's own answer before it is first used.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitrine.llm.sentence_pieces import SPACE, PieceVocabulary, model_bytes
from vitrine.llm.word_arrays import slices
from vitrine.session import ship_package, spread

# Characters of the words whose ids a Python worker remembers; beyond that, and when a task ends, all are forgotten.
REMEMBERED = 1_000_000
# Bytes of text encoded at once.
TEXT_AT_ONCE = 1 << 19
# New words joined at once.
WORDS_AT_ONCE = 8192
# Parts of words with more characters are joined one by one.
LONG_PART = 48

_NO_PAIR = np.int64((1 << 63) - 1)


class PieceMismatch(ValueError):
    """The sentencepiece library encodes a word in another way."""


def join_symbols(text: str, costs: dict[str, float]) -> list[str]:
    """The symbols left when the best-scored adjacent pairs have been joined, leftmost first among equals.

    ``costs`` are the pieces' scores, negated.
    """
    symbols: list[str] = list(text)
    left, right = list(range(-1, len(text) - 1)), [*range(1, len(text)), -1]
    agenda = [(costs[pair], i, pair) for i in range(len(text) - 1) if (pair := text[i : i + 2]) in costs]
    heapify(agenda)
    while agenda:
        _, i, joined = heappop(agenda)
        j = right[i]
        if j < 0 or not symbols[i] or symbols[i] + symbols[j] != joined:
            continue
        symbols[i], symbols[j] = joined, ""
        right[i] = right[j]
        if right[i] >= 0:
            left[right[i]] = i
        for a, b in ((left[i], i), (i, right[i])):
            if a >= 0 and b >= 0 and (pair := symbols[a] + symbols[b]) in costs:
                heappush(agenda, (costs[pair], a, pair))
    return [symbol for symbol in symbols if symbol]


class PairTable:
    """Which two neighbouring symbols form a piece, for many words at once. Symbols are piece ids, -1 where there is none."""

    def __init__(self, vocabulary: PieceVocabulary):
        ids, scores = vocabulary.ids, vocabulary.scores
        order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs = sorted(
            ((ids[piece[:k]] << 32) + ids[piece[k:]], order[scores[piece]], i)
            for piece, i in ids.items()
            for k in range(1, len(piece))
            if piece[:k] in ids and piece[k:] in ids
        )
        self.pairs, self.ranks, self.joined = np.array([*pairs, (_NO_PAIR, 0, 0)], np.int64).T.copy()
        self.characters = np.full(max(ord(piece) for piece in ids if len(piece) == 1) + 2, -1, np.int64)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        self.neighbours = np.array(sorted((ord(a) << 32) + ord(b) for a, b in vocabulary.neighbours) + [_NO_PAIR], np.int64)

    def symbols(self, codes: np.ndarray) -> np.ndarray:
        return self.characters[np.minimum(codes, len(self.characters) - 1)]

    def are_neighbours(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether some piece holds the two characters side by side."""
        pair = (left << 32) + right
        return self.neighbours[np.searchsorted(self.neighbours, pair)] == pair

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank, best first, and id of the piece that two symbols form; the rank is -1 where they form none."""
        pair = np.where((left < 0) | (right < 0), -1, (left << 32) + right)
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.ranks[at], -1), self.joined[at]

    def join(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Join symbols within the parts that begin at ``starts``, best pair first, leftmost among equals.

        Returns the symbols where they begin, and -2 in the places that joined ones cover.
        """
        out, place = symbols.copy(), np.arange(len(symbols))
        ends = np.zeros(len(symbols), bool)
        ends[np.append(starts[1:], len(symbols)) - 1] = True
        rank, joined = self.find(symbols, np.append(symbols[1:], -1))
        rank[ends] = -1
        while len(symbols):
            # The lowest of rank and position tells each part's next pair.
            best = np.minimum.reduceat(np.where(rank < 0, _NO_PAIR, (rank << 32) + np.arange(len(rank))), starts)
            going = best != _NO_PAIR
            at = best[going] & 0xFFFFFFFF
            symbols[at] = joined[at]
            out[place[at]], out[place[at + 1]] = joined[at], -2
            ends[at] = ends[at + 1]
            sizes = np.diff(np.append(starts, len(symbols)))
            kept = np.repeat(going, sizes)
            kept[at + 1] = False
            at = (np.cumsum(kept) - 1)[at]
            symbols, place, ends, rank, joined = (x[kept] for x in (symbols, place, ends, rank, joined))
            sizes = sizes[going] - 1
            starts = np.cumsum(sizes) - sizes
            # Only pairs with a joined symbol have changed.
            changed = np.concatenate([at, at[at > 0] - 1])
            rank[changed], joined[changed] = self.find(symbols[changed], symbols[np.minimum(changed + 1, len(symbols) - 1)])
            rank[changed[ends[changed]]] = -1
        return out


class PieceCodec:
    """Encoder and decoder for one model; texts get no begin token."""

    def __init__(self, model: bytes):
        self.vocabulary = PieceVocabulary(model)
        self.library = self.vocabulary.processor
        self.end_id = self.library.eos_id()
        ids = range(self.library.get_piece_size())
        self.bytes_of = {i: self.library.id_to_piece(i).replace(SPACE, " ").encode() for i in self.vocabulary.ids.values()}
        self.bytes_of |= {i: bytes([value]) for value, i in self.vocabulary.byte_ids.items()}
        self.bytes_of |= {i: b"" for i in ids if self.library.is_control(i)}
        self.bytes_of |= {i: " ⁇ ".encode() for i in ids if self.library.is_unknown(i)}
        self.costs = {piece: -score for piece, score in self.vocabulary.scores.items()}
        self.pairs = PairTable(self.vocabulary)
        self.byte_ids = np.array([self.vocabulary.byte_ids[value] for value in range(256)])
        self.forget()

    def forget(self) -> None:
        self.words: dict[str, bytes] = {}
        self.remembered = 0

    def words_ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word, before which a space mark is put."""
        if not words:
            return []
        marked = SPACE + SPACE.join(words)
        codes = np.frombuffer(marked.encode("utf-32-le"), "<u4").astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        begins = np.cumsum(sizes) - sizes
        # Parts: nothing is joined between characters that no piece holds side by side.
        cut = np.ones(len(codes), bool)
        cut[1:] = ~self.pairs.are_neighbours(codes[:-1], codes[1:])
        cut[begins] = True
        starts = np.flatnonzero(cut)
        lengths = np.diff(np.append(starts, len(codes)))
        symbols = self.pairs.symbols(codes)
        short = (lengths > 1) & (lengths <= LONG_PART)
        inside = np.repeat(short, lengths)
        symbols[inside] = self.pairs.join(symbols[inside], np.cumsum(lengths[short]) - lengths[short])
        for start, length in zip(starts[lengths > LONG_PART].tolist(), lengths[lengths > LONG_PART].tolist()):
            joined = join_symbols(marked[start : start + length], self.costs)
            at = start + np.cumsum([0, *map(len, joined[:-1])])
            symbols[start : start + length] = -2
            symbols[at] = [self.vocabulary.ids.get(symbol, -1) for symbol in joined]
        # Characters without a piece are written as the ids of their bytes.
        unknown = codes[symbols == -1]
        widths = (symbols != -2).astype(np.int64)
        widths[symbols == -1] += (unknown >= 0x80).astype(np.int64) + (unknown >= 0x800) + (unknown >= 0x10000)
        ids = np.repeat(symbols, widths)
        ids[ids == -1] = self.byte_ids[np.frombuffer("".join(map(chr, unknown.tolist())).encode(), np.uint8)]
        packed, ends = ids.astype("<i4").tobytes(), (4 * np.cumsum(np.add.reduceat(widths, begins))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def learn(self, words: set[str]) -> None:
        """Encode words not seen before and compare them with the library's ids."""
        new = [word for word in words if word not in self.words]
        for k in range(0, len(new), WORDS_AT_ONCE):
            self._learn(new[k : k + WORDS_AT_ONCE])

    def _learn(self, new: list[str]) -> None:
        ours = self.words_ids(new)
        self.words.update(zip(new, ours))
        self.remembered += sum(map(len, new))
        # The library gives no ids for an empty text, so the lone space is not compared.
        checked = [(word, ids) for word, ids in zip(new, ours) if word]
        theirs = self.library.encode([word.replace(SPACE, " ") for word, _ in checked], num_threads=1) if checked else []
        same_lengths = [len(ids) // 4 for _, ids in checked] == list(map(len, theirs))
        if not same_lengths or np.fromiter(chain.from_iterable(theirs), "<i4").tobytes() != b"".join([ids for _, ids in checked]):
            word = next(word for (word, ids), other in zip(checked, theirs) if pack(f"<{len(other)}i", *other) != ids)
            raise PieceMismatch(f"{word[:80]!r}")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, with the end id."""
        split = [self.vocabulary.words(text) for text in texts]
        if self.remembered > REMEMBERED:
            self.forget()
        self.learn(set().union(*split))
        end = np.array([self.end_id], "<i4").tobytes()
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)) + end, "<i4") for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of encoded ids; the space that encoding puts first goes again."""
        joined = b"".join(map(self.bytes_of.__getitem__, ids.tolist()))
        return joined.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_documents(docs: DataFrame, model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The SentencePiece ids of each whole text under the model in file ``model``, and the text they decode to.

    One row per input row: the id as it is (null ids and repeated rows stay),
    ``ids`` (no begin id, one end id last) and ``decoded``. A null text counts
    as an empty one and gives the end id alone. Other columns are not read.
    Raises ``PieceMismatch`` where the sentencepiece library disagrees.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast(model_bytes(model))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(sent.value)
        for batch in slices(batches, limit=TEXT_AT_ONCE):
            encoded = codec.encode([text or "" for text in batch.column("text").to_pylist()])
            bounds = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(encoded)))
            decoded = pa.array([codec.decode(own) for own in encoded], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, decoded], ["doc_id", "ids", "decoded"])
        codec.forget()  # the worker may serve other steps next

    columns = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    kind = columns.schema["doc_id"].dataType.simpleString()
    return spread(columns).mapInArrow(encode, f"doc_id {kind}, ids array<int>, decoded string")
