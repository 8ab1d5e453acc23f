"""Token files: the ids of many documents, each document a zstandard frame of its own.

A file follows the public seekable format of zstandard. It holds, in order:

- one frame per document, its ids as little-endian unsigned 32-bit integers;
- a skippable frame with the documents' ids (see ``_id_frame``);
- a skippable frame with the seek table: of every frame before it, the packed
  size, the plain size and the low half of the plain bytes' XXH64.

A reader takes the end of the file, finds the frames it wants and unpacks
those alone; any zstandard tool unpacks the whole file.
"""

from __future__ import annotations

import json
import os
import string
import struct
import uuid
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.word_arrays import SLICE_BYTES, slices
from vitrine.session import ship_package
from vitrine.sources.files import filesystem_for

# When a Python worker has met so many words, it forgets those not met since the last time.
REMEMBERED = 200_000
# Bytes of text encoded at once, and words that the library gets as one text.
TEXT_AT_ONCE, WORDS_AT_ONCE = 1 << 20, 64
# Text that one file covers, about.
FILE_BYTES = 32 << 20

# Marks that may follow a word.
_MARKS = string.punctuation

_IDS_MAGIC, _TABLE_MAGIC, _TABLE_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("check", "<u4")])


class DamagedFrame(ValueError):
    """A frame's bytes do not match their checksum."""


class WordTokenizer:
    """A tokenizer of the tokenizers library that drops white space, applied word by word.

    Such a tokenizer joins nothing across white space, so a text's ids are
    those of its words in a row, and words repeat a lot.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        if any(self._ids([first + marks]) != [b"".join(self._ids([first, marks]))] for first, marks in (("a B.,\n ", "c"), ("ab", _MARKS), *(("s", mark) for mark in _MARKS))):
            raise ValueError("the tokenizer must drop white space and take marks apart from letters")
        if self._ids(["a B"]) != [b"".join(self._ids(["a", "b"]))]:
            raise ValueError("the tokenizer must ignore case")
        # Tokens that end a run of letters, if the vocabulary tells them apart.
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        self.ends = np.zeros(self.library.get_vocab_size(), bool)
        self.ends[[i for token, i in self.library.get_vocab().items() if suffix and token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        """The library's ids of each text."""
        ids = [x.ids for x in self.library.encode_batch_fast(texts, add_special_tokens=False)]
        packed = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
        ends = [4 * n for n in accumulate(map(len, ids))]
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def _letters_ids(self, words: list[str]) -> list[bytes]:
        """The library's ids of words of letters, many of which it gets as one text."""
        packed = b"".join(self._ids([" ".join(words[k : k + WORDS_AT_ONCE]) for k in range(0, len(words), WORDS_AT_ONCE)]))
        ends = (4 * np.flatnonzero(self.ends[np.frombuffer(packed, "<u4")]) + 4).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)] if len(ends) == len(words) else self._ids(words)

    def _missing(self, words: set[str]) -> list[str]:
        """Words not known yet; those known before the last forgetting are kept for longer."""
        missing = words.difference(self.known)
        self.known.update({word: self.older[word] for word in missing & self.older.keys()})
        return list(missing.difference(self.older))

    def _learn(self, words: set[str]) -> None:
        """Ask the library for new words, those of letters without the marks after them and, if ASCII, in lower case."""
        whole, first, marks, others = [], [], [], set()
        for word in self._missing(words):
            letters = word.rstrip(_MARKS)
            if letters.isalpha():
                whole.append(word)
                first.append(letters.lower() if letters.isascii() else letters)
                marks.append(word[len(letters) :])
            else:
                others.add(word)
        others.update(self._missing(set(marks)))
        self.known.update(zip(others, self._ids(list(others))))
        new = self._missing(set(first))
        self.known.update(zip(new, self._letters_ids(new)))
        ids = self.known.__getitem__
        self.known.update(zip(whole, map(bytes.__add__, map(ids, first), map(ids, marks))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        self._learn(set().union(*split))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    # Tasks already keep all cores busy; more threads in each only wait for one another.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(definition)


def _id_frame(ids: Sequence[int | None]) -> bytes:
    """Documents' ids: how many are null, as those come first, then the others; 64-bit integers."""
    known = [i for i in ids if i is not None]
    body = np.array([len(ids) - len(known), *known], "<i8").tobytes()
    return struct.pack("<II", _IDS_MAGIC, len(body)) + body


class TokenFileWriter:
    """Writes documents' ids to an open stream, one frame each, and the seek table at the end."""

    def __init__(self, stream, level: int = 3):
        self.stream, self.packer = stream, zstandard.ZstdCompressor(level=level)
        self.entries: list[tuple[int, int, int]] = []
        self.ids: list[int | None] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.packer.compress(ids)
        self.stream.write(frame)
        self.entries.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self.ids.append(doc_id)

    def finish(self) -> None:
        frame = _id_frame(self.ids)
        self.stream.write(frame)
        table = np.array([*self.entries, (len(frame), 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF)], _ENTRY).tobytes()
        foot = struct.pack("<IBI", len(table) // _ENTRY.itemsize, 0x80, _TABLE_END)
        self.stream.write(struct.pack("<II", _TABLE_MAGIC, len(table) + len(foot)) + table + foot)


class TokenFile:
    """Reads single documents from an open token file."""

    def __init__(self, file):
        self.file, size = file, file.size()
        count, flags, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != _TABLE_END or flags != 0x80:
            raise DamagedFrame("no seek table at the end of the file")
        self.entries = np.frombuffer(file.read_at(count * _ENTRY.itemsize, size - 9 - count * _ENTRY.itemsize), _ENTRY)
        self.offsets = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        known = np.frombuffer(file.read_at(int(self.entries["packed"][-1]) - 8, int(self.offsets[-2]) + 8), "<i8")
        self.doc_ids: list[int | None] = [None] * int(known[0]) + known[1:].tolist()

    def tokens(self, k: int) -> bytes:
        """The k-th document's ids as they were written; only its frame is read and unpacked."""
        packed, plain, check = self.entries[k].tolist()
        ids = zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, int(self.offsets[k])), max_output_size=plain)
        if len(ids) != plain or xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != check:
            raise DamagedFrame(f"document {self.doc_ids[k]}")
        return ids


def write_token_files(
    docs: DataFrame, tokenizer: str, end_id: int, folder: str, doc_id: str = "doc_id", text: str = "text", file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Encode every whole text and write the ids, each document's ending in ``end_id``, to files in ``folder``.

    Documents are in ascending order of their id within and across the files,
    whose names ascend too; null ids come first, and rows with the same id are
    in the order of their texts. A null text counts as an empty one. Returns
    the stored list of files: ``file``, ``n_docs``, ``n_tokens``. ``tokenizer``
    is a file of the tokenizers library that drops white space.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer, encoding="utf-8") as file:
        sent = spark.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()
    columns = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    held = columns.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, (files, base) = _tokenizer(sent.value), filesystem_for(folder)
        name = f"part-{TaskContext.get().partitionId():08d}.ids.zst"
        hidden, stream, writer, n_tokens = f"{base}/.{name}.{uuid.uuid4().hex}", None, None, 0
        for batch in slices(batches, limit=TEXT_AT_ONCE):
            if stream is None:
                files.create_dir(base, recursive=True)
                stream = files.open_output_stream(hidden, compression=None)
                writer = TokenFileWriter(stream)
            for own, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode([t or "" for t in batch.column("text").to_pylist()])):
                writer.add(own, ids + end)
                n_tokens += len(ids) // 4 + 1
        if stream is not None:
            writer.finish()
            stream.close()
            files.move(hidden, f"{base}/{name}")
            yield pa.RecordBatch.from_pydict({"file": [name], "n_docs": [len(writer.ids)], "n_tokens": [n_tokens]})

    ordered = columns.repartitionByRange(int(held // file_bytes) + 1, "doc_id").sortWithinPartitions("doc_id", "text")
    written = ordered.mapInArrow(write, "file string, n_docs long, n_tokens long")
    written.write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files in ``folder``: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` are the bytes of little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    files = spark.read.parquet(f"{folder}/files")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = filesystem_for(folder)
        for batch in batches:
            for name, start in zip(*batch.to_pydict().values()):
                with store.open_input_file(f"{base}/{name}") as opened:
                    held, rows, size = TokenFile(opened), [], 0
                    for k, doc_id in enumerate(held.doc_ids):
                        ids = held.tokens(k)
                        rows.append((doc_id, start, ids))
                        start, size = start + len(ids) // 4, size + len(ids)
                        if size > SLICE_BYTES:
                            yield _as_batch(rows)
                            rows, size = [], 0
                    yield _as_batch(rows)

    # Given a number, Spark keeps the parts apart, small as the list of files is.
    return starts.repartition(max(files.count(), 1), "file").mapInArrow(read, "doc_id long, start long, ids binary")


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    doc_ids, starts, ids = zip(*rows) if rows else ((), (), ())
    columns = [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])
