"""Removing lines that many documents share, with an index to which documents can be added and taken from.

The index is a log of references: which document holds which line. Counting
them gives, exactly, the lines that enough documents hold and the last document
that holds each. Cuckoo filters over those lines, one per shard of the keys,
tell most lines apart without a look at the exact table. Taking a document out
lowers the counts again, so every removal of a line can be undone.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.cuckoo import CuckooFilter
from vitrine.llm.word_arrays import slices
from vitrine.session import ship_package, spread

MIN_DOCS = 3
MIN_LENGTH = 20
# Lines that enough documents hold, per filter, about.
KEYS_PER_SHARD = 100_000
# Filters larger than this together are not sent to the tasks; the exact table then answers for every line.
SENT_BYTES = 64 << 20

_BLANKS = b" \t\n\v\f\r"


def line_key(line: bytes, min_length: int = MIN_LENGTH) -> bytes | None:
    """16 bytes that stand for a line stripped of blanks, A-Z as a-z; None for lines of fewer characters."""
    text = line.strip(_BLANKS).lower()
    if len(text) < min_length or len(text) < 4 * min_length and len(text.decode()) < min_length:
        return None
    return blake2b(text, digest_size=16).digest()


class LineIndex:
    """An index in ``folder``, which lies on storage that all machines share.

    Each call of ``insert`` or ``delete`` writes one batch; ``batch`` is the
    last one that ended, so a call that failed can simply be made again.
    """

    def __init__(self, spark: SparkSession, folder: str, batch: int = 0, min_docs: int = MIN_DOCS, min_length: int = MIN_LENGTH):
        self.spark, self.folder, self.batch = spark, folder, batch
        self.min_docs, self.min_length = min_docs, min_length
        ship_package(spark)

    def _path(self, table: str, batch: int) -> str:
        return f"{self.folder}/{table}/batch-{batch:06d}"

    def references(self, docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
        """``key`` and ``doc_id`` of every line that counts, once for each row of ``docs``."""
        min_length = self.min_length

        def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                own, ids = [], []
                for value, i in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("doc_id").to_pylist()):
                    found = {line_key(line, min_length) for line in set((value or b"").split(b"\n"))} - {None}
                    own += found
                    ids += [i] * len(found)
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.binary()), pa.array(ids, pa.int64())], ["key", "doc_id"])

        columns = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
        return spread(columns).mapInArrow(keys, "key binary, doc_id long")

    def insert(self, docs: DataFrame, **columns: str) -> None:
        """Add the lines of documents."""
        self._change(docs, 1, columns)

    def delete(self, docs: DataFrame, **columns: str) -> None:
        """Take out the lines of documents that were added before, with the same texts."""
        self._change(docs, -1, columns)

    def _change(self, docs: DataFrame, by: int, columns: dict[str, str]) -> None:
        new = self.batch + 1
        self.references(docs, **columns).withColumn("change", F.lit(by)).write.mode("overwrite").parquet(self._path("references", new))
        log = self.spark.read.parquet(*[self._path("references", k) for k in range(1, new + 1)])
        held = log.groupBy("key", "doc_id").agg(F.sum("change").alias("copies")).where("copies > 0")
        counts = held.groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))
        counts.where(F.col("n_docs") >= self.min_docs).write.mode("overwrite").parquet(self._path("repeated", new))
        self._update_filters(new)
        self.batch = new

    def repeated_lines(self, batch: int | None = None) -> DataFrame:
        """Exactly the lines that enough documents hold: ``key``, ``n_docs``, ``last_doc``."""
        return self.spark.read.parquet(self._path("repeated", self.batch if batch is None else batch))

    def _update_filters(self, new: int) -> None:
        """Insert the keys that are now repeated, delete those that no longer are; a full filter is made anew."""
        now = self.repeated_lines(new).select("key")
        shards = now.count() // KEYS_PER_SHARD + 1
        old = self.spark.read.parquet(self._path("filters", self.batch)) if self.batch else None
        if old is not None and old.count() == shards:
            before = self.repeated_lines(self.batch).select("key")
            changes = now.withColumn("held", F.lit(2)).unionAll(before.withColumn("held", F.lit(1))).groupBy("key").agg(F.sum("held").alias("held"))
        else:
            old, changes = None, now.withColumn("held", F.lit(2))

        def build(key: tuple, filters: pa.Table, lines: pa.Table) -> pa.Table:
            by_change = defaultdict(list)
            for line, held in zip(lines["key"].to_pylist(), lines["held"].to_pylist()):
                by_change[held].append(line)
            now_held = by_change[2] + by_change[3]
            stored = filters["table"][0].as_py()
            kept, room = CuckooFilter.from_bytes(stored) if stored else CuckooFilter.sized_for(len(now_held)), len(now_held)
            kept.delete(by_change[1])
            added = kept.insert(by_change[2])
            while not added:
                room = 2 * room
                kept = CuckooFilter.sized_for(room)
                added = kept.insert(now_held)
            return pa.table({"shard": pa.array([key[0].as_py()], pa.int64()), "table": pa.array([kept.to_bytes()], pa.binary())})

        every = self.spark.range(shards).select(F.col("id").alias("shard"))
        filters = every.withColumn("table", F.lit(None).cast("binary")) if old is None else old
        sharded = changes.withColumn("shard", F.conv(F.hex(F.substring("key", 1, 4)), 16, 10).cast("long") % shards)
        built = filters.groupBy("shard").cogroup(sharded.groupBy("shard")).applyInArrow(build, "shard long, table binary")
        built.write.mode("overwrite").parquet(self._path("filters", new))

    def _sent_filters(self):
        """The filters by shard, for use in tasks; None if they are too large to send."""
        filters = self.spark.read.parquet(self._path("filters", self.batch))
        if (filters.agg(F.sum(F.octet_length("table"))).first()[0] or 0) > SENT_BYTES:
            return None
        return self.spark.sparkContext.broadcast({row.shard: bytes(row.table) for row in filters.collect()})

    def lines_to_drop(self, docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
        """``doc_id`` and ``keys`` of the lines that each document loses: repeated ones that a later document holds."""
        held, sent = self.references(docs, text, doc_id), self._sent_filters()

        def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filters = {shard: CuckooFilter.from_bytes(table) for shard, table in sent.value.items()}
            for batch in batches:
                by_shard = defaultdict(list)
                keys = batch.column("key").to_pylist()
                for row, key in enumerate(keys):
                    by_shard[int.from_bytes(key[:4], "big") % len(filters)].append(row)
                passed = [np.array(rows)[filters[shard].may_hold([keys[r] for r in rows])] for shard, rows in by_shard.items()]
                yield batch.take(pa.array(np.sort(np.concatenate(passed)) if passed else [], pa.int64()))

        if sent is not None:
            held = held.mapInArrow(sift, held.schema)
        lost = held.join(self.repeated_lines(), "key").where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
        return lost.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))


def drop_repeated_lines(docs: DataFrame, index: LineIndex, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Documents without the lines that the index finds in enough documents, but for the last document of each.

    A line counts if it has ``index.min_length`` characters after blanks are
    stripped; A-Z equal a-z, and documents are told apart by their id. All rows
    and columns of ``docs`` stay; ``text`` holds the remaining lines, and
    ``n_lines`` (lines before; a null or empty text has one) and ``n_dropped``
    are added, in place of columns of these names. A null text stays null. Rows
    with a null id count as one document that is never the last, unless it is
    the only one.
    """
    min_length = index.min_length

    @F.arrow_udf("struct<text: string, n_lines: long, n_dropped: long>")
    def keep(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        kept, counts, gone = [], [], []
        for value, keys in zip(texts.cast(pa.binary()).to_pylist(), dropped.to_pylist()):
            lines = (value or b"").split(b"\n")
            rest = [line for line in lines if line_key(line, min_length) not in keys] if (keys := set(keys or ())) else lines
            kept.append(value if value is None else b"\n".join(rest))
            counts.append(len(lines))
            gone.append(len(lines) - len(rest))
        columns = [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(gone, pa.int64())]
        return pa.StructArray.from_arrays(columns, ["text", "n_lines", "n_dropped"])

    lost = index.lines_to_drop(docs, text, doc_id).select(F.col("doc_id").alias("_lost_from"), F.col("keys").alias("_lost_keys"))
    joined = docs.join(lost, docs[doc_id].eqNullSafe(F.col("_lost_from")), "left")
    done = joined.withColumn("_kept", keep(docs[text], F.col("_lost_keys")))
    done = done.withColumns({text: F.col("_kept.text"), "n_lines": F.col("_kept.n_lines"), "n_dropped": F.col("_kept.n_dropped")})
    return done.drop("_lost_from", "_lost_keys", "_kept")
