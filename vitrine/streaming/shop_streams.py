"""Continuous upkeep of a shop's products and rejects while captures stream in.

All captures a shop's job reads arrive as one stream of events ``(kind, key,
...)``: each input stream is projected to the event shape and the streams are
unioned, so one query with one checkpoint owns the job's state. Pages are kept
as their parsed facts, not their markup. Each micro-batch

1. appends its newest capture per key to the state log (``state_log``; a replayed
   batch replaces its own folder; snapshots keep reads short),
2. finds the categories those keys feed (a listing page, a product page, a
   text, a search response, a detail, a gallery page), and
3. recomputes just those categories with the batch job over the current
   tables, replacing their partitions of the outcomes table (dynamic
   partition overwrite; a category left without listed rows gets a marker).

Recomputing from the current tables makes a replayed batch harmless, so a
restart at any point converges to the batch job's result over all input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vitrine.functions.page_udfs import FACTS_TYPE, answer_text_col, with_page_facts
from vitrine.operators.chunks import seed_categories
from vitrine.operators.details import join_details, parse_detail_responses
from vitrine.operators.extract import category_from_url_col, listing_links, page_fields
from vitrine.operators.latest import latest_by_key
from vitrine.operators.translate import pack_col
from vitrine.plans.html_shop import collect_html_source, concatenate_listings
from vitrine.plans.json_shop import GALLERY_BASE_URL, article_keys, collect_json_source
from vitrine.schemas import DETAIL_RESPONSES, PAGE_CAPTURES, PRODUCT_COLUMNS, PRODUCTS, REJECT_COLUMNS, SEARCH_RESPONSES, TRANSLATION_CAPTURES
from vitrine.sources.product_tables import replace_categories
from vitrine.streaming.latest_tables import CAPTURE_ORDER, capture_stream
from vitrine.streaming.state_log import COMPACT_EVERY, append_batch, batch_rows, read_log

_S = T.StringType()
EVENT_KEYS = ("kind", "key", "src_lang", "dst_lang")
OUTCOMES = T.StructType([*PRODUCTS.fields, T.StructField("key", _S), T.StructField("reason", _S)])
EVENT_VALUES = ("capture_id", "fetched_at", "status", "facts", "translated", "body")


def _event(df: DataFrame, kind: str, key: str, **given) -> DataFrame:
    defaults = {
        "src_lang": F.lit(None).cast(_S),
        "dst_lang": F.lit(None).cast(_S),
        "capture_id": F.col("capture_id"),
        "fetched_at": F.col("fetched_at"),
        "status": F.lit(None).cast("int"),
        "facts": F.lit(None).cast(FACTS_TYPE),
        "translated": F.lit(None).cast(_S),
        "body": F.lit(None).cast(_S),
    }
    defaults.update(given)
    return df.select(F.lit(kind).alias("kind"), F.col(key).alias("key"), *[v.alias(k) for k, v in defaults.items()])


def page_events(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    pages = capture_stream(spark, PAGE_CAPTURES, folder, files_per_batch)
    return _event(with_page_facts(pages), "page", "url", status=F.col("status"), facts=F.col("facts"))


def text_events(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    captures = capture_stream(spark, TRANSLATION_CAPTURES, folder, files_per_batch)
    answered = captures.withColumn("translated", answer_text_col("html")).where(F.col("translated").isNotNull())
    return _event(answered, "text", "text", src_lang=F.col("src_lang"), dst_lang=F.col("dst_lang"), translated=F.col("translated"))


def search_events(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    responses = capture_stream(spark, SEARCH_RESPONSES, folder, files_per_batch)
    return _event(responses, "search", "category", capture_id=F.col("response_id"), body=F.col("body"))


def detail_events(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    responses = capture_stream(spark, DETAIL_RESPONSES, folder, files_per_batch)
    return _event(responses, "detail", "article", capture_id=F.col("response_id"), body=F.col("body"))


def read_state(spark: SparkSession, log: str) -> DataFrame:
    """Newest event per key of the state log."""
    return read_log(spark, log, EVENT_KEYS, order=CAPTURE_ORDER).select(*EVENT_KEYS, *EVENT_VALUES)


def current_pages_of(state: DataFrame) -> DataFrame:
    return state.where(F.col("kind") == "page").select(F.col("key").alias("url"), "capture_id", "fetched_at", "status", "facts")


def translations_of(state: DataFrame) -> DataFrame:
    return state.where(F.col("kind") == "text").select("src_lang", "dst_lang", F.col("key").alias("text"), "translated")


def _responses_of(state: DataFrame, kind: str, key: str) -> DataFrame:
    return state.where(F.col("kind") == kind).select(
        F.col("capture_id").alias("response_id"), F.col("key").alias(key), "fetched_at", "body"
    )


def _write_outcomes(outcomes: DataFrame, affected: DataFrame, table: str) -> None:
    """Replace the affected categories' partitions; a category without rows gets a marker row."""
    rows = outcomes.select(*PRODUCT_COLUMNS, "key", "reason").persist()  # else collected once more for the markers
    present = rows.select("source", "category").distinct()
    gone = affected.join(present, affected["category"].eqNullSafe(present["category"]), "left_anti")
    nulls = {c: F.lit(None).cast(rows.schema[c].dataType) for c in rows.columns if c not in ("source", "category")}
    markers = gone.select("source", "category", *[v.alias(k) for k, v in nulls.items()]).select(*rows.columns)
    replace_categories(rows.unionByName(markers), table)
    rows.unpersist()


def read_outcomes(spark: SparkSession, table: str) -> tuple[DataFrame, DataFrame]:
    """(products, rejects) of a maintained outcomes table."""
    rows = spark.read.schema(OUTCOMES).parquet(table).where(F.col("pos").isNotNull())
    products = rows.where(F.col("reason").isNull()).select(*PRODUCT_COLUMNS)
    rejects = rows.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    return products, rejects


def _run(events: DataFrame, log: str, checkpoint: str, on_batch, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = latest_by_key(batch, EVENT_KEYS, CAPTURE_ORDER, EVENT_VALUES)
        append_batch(newest, batch_id, log, EVENT_KEYS, compact_every, CAPTURE_ORDER)
        # the logged keys, read back: the micro-batch (and its page parse) runs once
        state = read_state(spark, log).persist()
        try:
            on_batch(batch_rows(spark, log, batch_id), state)
        finally:
            state.unpersist()

    return (
        events.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )


def _union(*frames: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _keys(batch: DataFrame, kind: str, name: str) -> DataFrame:
    return batch.where(F.col("kind") == kind).select(F.col("key").alias(name)).distinct()


def maintain_html_shop(
    spark: SparkSession,
    seeds: DataFrame,
    pages_in: str,
    texts_in: str,
    log: str,
    table: str,
    checkpoint: str,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Keep the HTML shop's outcomes (products and rejects) current while captures arrive."""
    html_seeds = seeds.where(F.col("source") == "html").withColumn("_category", category_from_url_col(F.col("url")))

    def on_batch(batch: DataFrame, state: DataFrame) -> None:
        pages, translations = current_pages_of(state), translations_of(state)
        changed_urls = _keys(batch, "page", "url")
        changed_texts = batch.where((F.col("kind") == "text") & (F.col("src_lang") == "en") & (F.col("dst_lang") == "ru")).select(
            F.col("key").alias("text")
        )
        listed = concatenate_listings(listing_links(seeds, pages))
        by_listing = html_seeds.join(changed_urls, html_seeds["url"] == changed_urls["url"], "left_semi").select(
            F.col("_category").alias("category")
        )
        by_page = listed.join(changed_urls, listed["href"] == changed_urls["url"], "left_semi").select("category")
        page_texts = page_fields(pages).select(
            "url", F.explode(F.array("title", "subtitle", pack_col(F.col("details")), pack_col(F.col("materials")))).alias("text")
        )
        hit_urls = page_texts.join(changed_texts, "text", "left_semi").select("url").distinct()
        by_text = listed.join(hit_urls, listed["href"] == hit_urls["url"], "left_semi").select("category")
        affected = _union(by_listing, by_page, by_text).distinct().withColumn("source", F.lit("html")).persist()
        chosen = html_seeds.join(affected, html_seeds["_category"].eqNullSafe(affected["category"]), "left_semi").drop("_category")
        outcomes = collect_html_source(chosen, pages, translations).outcomes
        _write_outcomes(outcomes, affected.select("source", "category"), table)
        affected.unpersist()

    events = _union(page_events(spark, pages_in), text_events(spark, texts_in))
    return _run(events, log, checkpoint, on_batch, compact_every)


def maintain_json_shop(
    spark: SparkSession,
    seeds: DataFrame,
    search_in: str,
    details_in: str,
    pages_in: str,
    log: str,
    table: str,
    checkpoint: str,
    base_url: str = GALLERY_BASE_URL,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Keep the JSON shop's outcomes current; a new search response replaces its whole category."""

    def on_batch(batch: DataFrame, state: DataFrame) -> None:
        search = _responses_of(state, "search", "category")
        details = _responses_of(state, "detail", "article")
        pages = current_pages_of(state)
        hits = article_keys(search, seeds).persist()
        keyed = join_details(hits, parse_detail_responses(details))
        changed_urls = _keys(batch, "page", "url")
        by_search = _keys(batch, "search", "category")
        by_detail = keyed.join(_keys(batch, "detail", "article"), "article", "left_semi").select("category")
        gallery = keyed.select(
            "category",
            F.explode(F.array(F.concat(F.lit(base_url), F.col("url")), F.concat(F.lit(base_url), F.lit("/"), F.col("code")))).alias("url"),
        )
        by_page = gallery.join(changed_urls, "url", "left_semi").select("category")
        affected = _union(by_search, by_detail, by_page).distinct().persist()
        collected = seed_categories(seeds).where(F.col("source") == "json").join(affected, "category", "left_semi")
        chosen = hits.join(affected, "category", "left_semi")
        outcomes = collect_json_source(chosen, details, pages, base_url).outcomes
        _write_outcomes(outcomes, collected.select("source", "category"), table)
        affected.unpersist()
        hits.unpersist()

    events = _union(search_events(spark, search_in), detail_events(spark, details_in), page_events(spark, pages_in))
    return _run(events, log, checkpoint, on_batch, compact_every)
