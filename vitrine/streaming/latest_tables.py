"""Restart-safe upkeep of "newest capture wins" tables from streams of captures.

Each micro-batch is reduced to its newest capture per key and appended to the
table's state log (``state_log``). A replayed batch replaces its own folder,
so a restart adds no duplicates. The current table is the log's newest capture
per key (``read_latest``), read from the latest snapshot and the batches after
it; late rows, older than rows already seen, therefore never replace a newer
answer. Spark's state store holds nothing, however many keys there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions.page_rules import PageRules
from vitrine.functions.page_udfs import answer_text_col
from vitrine.operators.latest import latest_by_key
from vitrine.schemas import PAGE_CAPTURES, TRANSLATION_CAPTURES
from vitrine.streaming.state_log import COMPACT_EVERY, append_batch, read_log


CAPTURE_ORDER = ("fetched_at", "capture_id")


def maintain_latest(
    stream: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    table: str,
    checkpoint: str,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Start a query that keeps the newest ``values`` per ``keys`` of ``stream`` in ``table``.

    Runs until the input present at start is consumed (``availableNow``);
    start it again with the same ``checkpoint`` to take up new input.
    """
    cols = list(dict.fromkeys([*values, *order]))

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(latest_by_key(batch, keys, order, cols), batch_id, table, keys, compact_every, order)

    return (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def read_latest(spark: SparkSession, table: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The current table: the newest capture per key in the log."""
    return read_log(spark, table, keys, order=CAPTURE_ORDER).select(*columns)


def capture_stream(spark: SparkSession, schema, folder: str, files_per_batch: int | None) -> DataFrame:
    """Parquet files arriving in ``folder``; ``files_per_batch`` caps a micro-batch (all new files by default)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def page_capture_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Page captures arriving as Parquet files in ``folder``."""
    return capture_stream(spark, PAGE_CAPTURES, folder, files_per_batch)


def translation_capture_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Translator captures arriving as Parquet files in ``folder``."""
    return capture_stream(spark, TRANSLATION_CAPTURES, folder, files_per_batch)


CURRENT_PAGE_COLUMNS = ("url", "capture_id", "fetched_at", "status", "html")
TRANSLATION_COLUMNS = ("src_lang", "dst_lang", "text", "translated")


def maintain_current_pages(
    spark: SparkSession, incoming: str, table: str, checkpoint: str, compact_every: int = COMPACT_EVERY
) -> StreamingQuery:
    """Keep the current-page table (newest capture per URL, any status) up to date."""
    return maintain_latest(
        page_capture_stream(spark, incoming),
        ["url"],
        CAPTURE_ORDER,
        ("capture_id", "fetched_at", "status", "html"),
        table,
        checkpoint,
        compact_every,
    )


def read_current_pages(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(spark, table, ["url"], CURRENT_PAGE_COLUMNS)


def maintain_translations(
    spark: SparkSession,
    incoming: str,
    table: str,
    checkpoint: str,
    compact_every: int = COMPACT_EVERY,
    rules: PageRules = PageRules(),
) -> StreamingQuery:
    """Keep the translation lookup up to date; captures without an answer never remove one."""
    captures = translation_capture_stream(spark, incoming)
    answered = captures.select(
        "src_lang", "dst_lang", "text", "fetched_at", "capture_id", answer_text_col("html", rules).alias("translated")
    ).where(F.col("translated").isNotNull())
    return maintain_latest(
        answered, ["src_lang", "dst_lang", "text"], CAPTURE_ORDER, ("translated",), table, checkpoint, compact_every
    )


def read_translations(spark: SparkSession, table: str) -> DataFrame:
    return read_latest(spark, table, ["src_lang", "dst_lang", "text"], TRANSLATION_COLUMNS)
