"""Run reports: progress totals, summaries, duplicates, re-crawl queues and checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.page_udfs import answer_text_col
from vitrine.operators.latest import latest_by_key
from vitrine.operators.search import parsed_body
from vitrine.operators.translate import pack_col
from vitrine.session import spread

# Repeated ids up to this number are sent to all tasks; more are joined by a shuffle.
SENT_IDS = 1 << 20


def count_listed(html_links: DataFrame, json_hits: DataFrame) -> DataFrame:
    """Listed rows per category, per shop and overall (``level`` category/source/all), duplicates included."""
    listed = html_links.select(F.lit("html").alias("source"), "category").unionByName(
        json_hits.select(F.lit("json").alias("source"), "category")
    )
    rolled = listed.rollup("source", "category").agg(
        F.count(F.lit(1)).alias("n_listed"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, "category").when(F.col("_g") == 1, "source").otherwise("all")
    return rolled.select(level.alias("level"), "source", "category", "n_listed")


def run_summary(outcomes: DataFrame, seed_categories: DataFrame, seeds: DataFrame) -> DataFrame:
    """Per shop with seeds: listed, written and skipped rows, and its seeds' distinct categories."""
    counts = outcomes.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_listed"),
        F.count_if(F.col("reason").isNull()).alias("n_products"),
        F.count_if(F.col("reason").isNotNull()).alias("n_rejects"),
    )
    cats = seed_categories.groupBy("source").agg(F.count_distinct("category").alias("n_categories"))
    shops = seeds.select("source").where(F.col("source").isin("html", "json")).distinct()
    out = shops.join(counts, "source", "left").join(cats, "source", "left")
    return out.select(
        "source",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_listed", "n_products", "n_rejects", "n_categories")],
    )


def reject_reason_counts(rejects: DataFrame) -> DataFrame:
    """Skipped products per shop, category and reason."""
    return rejects.groupBy("source", "category", "reason").agg(F.count(F.lit(1)).alias("n_rejects"))


def duplicate_listings(links: DataFrame) -> DataFrame:
    """Links a listing page shows more than once, with how often and where."""
    return (
        links.where(F.col("href").isNotNull())
        .groupBy("seed_url", "href")
        .agg(
            F.first("category").alias("category"),
            F.count(F.lit(1)).alias("n_listed"),
            F.min("pos").alias("first_pos"),
            F.max("pos").alias("last_pos"),
        )
        .where(F.col("n_listed") > 1)
        .select("seed_url", "category", "href", "n_listed", "first_pos", "last_pos")
    )


def duplicate_articles(products: DataFrame, missing: str = "--") -> DataFrame:
    """Articles carried by two or more products of one shop, with their categories."""
    rows = products.where(F.col("article").isNotNull() & (F.col("article") != missing))
    counts = rows.groupBy("source", "article").agg(F.count(F.lit(1)).alias("n_products")).where(F.col("n_products") >= 2)
    cats = (
        rows.where(F.col("category").isNotNull())
        .select("source", "article", "category")
        .distinct()
        .groupBy("source", "article")
        .agg(F.array_sort(F.collect_list("category")).alias("categories"))
    )
    out = counts.join(cats, ["source", "article"], "left")
    return out.select(
        "source", "article", "n_products", F.coalesce("categories", F.array().cast("array<string>")).alias("categories")
    )


def texts_col() -> Column:
    """The texts a page sends to translation: title, subtitle and packed lists."""
    return F.array(F.col("title"), F.col("subtitle"), pack_col(F.col("details")), pack_col(F.col("materials")))


def source_texts(fields: DataFrame) -> DataFrame:
    """The texts that pages send to translation, one row each, NULLs left out."""
    return fields.select(F.explode(texts_col()).alias("text")).where(F.col("text").isNotNull())


def translation_coverage(product_fields: DataFrame, translations: DataFrame, src: str = "en", dst: str = "ru") -> DataFrame:
    """Per category: products, the source texts they send to translation, and how many have an answer."""
    known = (
        translations.where((F.col("src_lang") == src) & (F.col("dst_lang") == dst))
        .select("text")
        .withColumn("_known", F.lit(True))
    )
    needed = product_fields.select("category", "pos", F.explode(texts_col()).alias("text")).where(F.col("text").isNotNull())
    answered = needed.join(known, "text", "left")
    per_category = answered.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_texts"), F.count_if(F.col("_known").isNotNull()).alias("n_translated")
    )
    products = product_fields.groupBy("category").agg(F.count(F.lit(1)).alias("n_products"))
    out = products.join(per_category, products["category"].eqNullSafe(per_category["category"]), "left").drop(
        per_category["category"]
    )
    return out.select(
        "category",
        "n_products",
        F.coalesce("n_texts", F.lit(0)).alias("n_texts"),
        F.coalesce("n_translated", F.lit(0)).alias("n_translated"),
    )


def shared_photos(products: DataFrame) -> DataFrame:
    """Photo URLs shown by two or more products of a shop (placeholders, reused shots)."""
    refs = products.select("source", "category", "pos", F.explode(F.array_distinct("photos")).alias("url"))
    return (
        refs.groupBy("source", "url")
        .agg(F.count(F.lit(1)).alias("n_refs"), F.count_distinct("category").alias("n_categories"))
        .where(F.col("n_refs") >= 2)
    )


def untranslated_texts(product_fields: DataFrame, translations: DataFrame, src: str = "en", dst: str = "ru") -> DataFrame:
    """Texts products needed that no translation answers, with how many product fields use each."""
    known = translations.where((F.col("src_lang") == src) & (F.col("dst_lang") == dst)).select("text")
    needed = source_texts(product_fields)
    return needed.join(known, "text", "left_anti").groupBy("text").agg(F.count(F.lit(1)).alias("n_uses"))


def refetch_queue(needed: DataFrame, current_pages: DataFrame, image_captures: DataFrame) -> DataFrame:
    """Needed (url, kind) references whose capture is missing or, for pages, an error page.

    ``needed`` has one row per reference: url, kind ('listing', 'product_page',
    'gallery_page' or 'image').
    """
    refs = needed.where(F.col("url").isNotNull()).groupBy("url", "kind").agg(F.count(F.lit(1)).alias("n_refs"))
    status = current_pages.select("url", F.col("status").alias("_status"))
    images = image_captures.select("url").distinct().withColumn("_image", F.lit(True))
    joined = refs.join(status, "url", "left").join(images, "url", "left")
    is_image = F.col("kind") == "image"
    reason = (
        F.when(is_image & F.col("_image").isNull(), "missing")
        .when(~is_image & F.col("_status").isNull(), "missing")
        .when(~is_image & (F.col("_status") >= 400), "error_status")
    )
    return joined.select("url", "kind", reason.alias("reason"), "n_refs").where(F.col("reason").isNotNull())


def approx_distinct_photos(products: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Photo references and an HLL estimate of distinct photo URLs per shop and category."""
    refs = products.select("source", "category", F.explode_outer("photos").alias("url"))
    return refs.groupBy("source", "category").agg(
        F.count("url").alias("n_photo_refs"),
        F.approx_count_distinct("url", rsd).cast("double").alias("est_distinct_photos"),
    )


def capture_freshness(outcomes: DataFrame) -> DataFrame:
    """Age span of the pages behind each category's products."""
    products = outcomes.where(F.col("reason").isNull())
    return products.groupBy("source", "category").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.min("page_fetched_at").alias("oldest_at"),
        F.max("page_fetched_at").alias("newest_at"),
    )


def top_requested_texts(captures: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most requested (src_lang, dst_lang, text), answered or not, ranked.

    Requests are counted without their pages; only pages of the top texts are parsed.
    """
    keys = ["src_lang", "dst_lang", "text"]
    order = [F.col("n_captures").desc(), F.col("src_lang"), F.col("dst_lang"), F.col("text")]
    top = captures.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_captures")).orderBy(*order).limit(k)
    pages, wanted = spread(captures).alias("pages"), F.broadcast(top).alias("top")
    same = reduce(lambda a, b: a & b, [F.col(f"pages.{c}").eqNullSafe(F.col(f"top.{c}")) for c in keys])
    answered = pages.join(wanted, same).select("top.*", answer_text_col("html").alias("translated"))
    counted = answered.groupBy(*keys, "n_captures").agg(F.count("translated").alias("n_answered"))
    return counted.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "src_lang",
        "dst_lang",
        "text",
        "n_captures",
        "n_answered",
    )


def two_newest(captures: DataFrame) -> DataFrame:
    """Ids of each URL's two newest captures; pages are not read."""
    marks = captures.select("url", "capture_id", F.struct("fetched_at", "capture_id").alias("mark"))
    newest = marks.groupBy("url").agg(F.max("mark").alias("newest"))
    second = marks.join(newest, "url").where("mark < newest").groupBy("url").agg(F.max("mark").alias("newest"))
    return newest.unionByName(second).select("newest.capture_id")


def product_page_changes(fields_per_capture: DataFrame, fields: list[str]) -> DataFrame:
    """Fields that changed between the two newest captures of each URL.

    ``fields_per_capture`` has url, capture_id, fetched_at and ``fields`` for
    every capture. The newest capture comes from one reduction; the second
    newest from a second one over the other captures, so no URL's captures are
    ever gathered in one place.
    """
    newest = latest_by_key(fields_per_capture, ["url"], values=["capture_id", "fetched_at", *fields])
    marks = newest.select("url", F.col("capture_id").alias("_l_id"), F.col("fetched_at").alias("_l_at"))
    older = fields_per_capture.join(marks, "url").where(
        (F.col("fetched_at") < F.col("_l_at")) | ((F.col("fetched_at") == F.col("_l_at")) & (F.col("capture_id") < F.col("_l_id")))
    )
    second = latest_by_key(older.drop("_l_id", "_l_at"), ["url"], values=["capture_id", "fetched_at", *fields])
    l = newest.alias("l")
    p = second.alias("p")
    joined = l.join(p, "url")
    flags = [F.when(~F.col(f"l.{f}").eqNullSafe(F.col(f"p.{f}")), F.lit(f)) for f in sorted(fields)]
    changed = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return joined.select(
        "url", F.col("l.capture_id").alias("latest_id"), F.col("p.capture_id").alias("previous_id"), changed.alias("changed")
    ).where(F.size("changed") > 0)


def quarantine_bad_responses(search_responses: DataFrame, detail_responses: DataFrame) -> DataFrame:
    """Every captured JSON response later jobs cannot use, with the reason."""
    s_v = parsed_body(F.col("body"))
    search = search_responses.select(
        F.lit("search_responses").alias("source_table"),
        "response_id",
        F.col("category").alias("key"),
        "fetched_at",
        F.when(s_v.isNull(), "invalid_json")
        .when(F.try_variant_get(s_v, "$.results[0].hits", "array<variant>").isNull(), "no_hits")
        .alias("reason"),
    )
    d_v = parsed_body(F.col("body"))
    detail = detail_responses.select(
        F.lit("detail_responses").alias("source_table"),
        "response_id",
        F.col("article").alias("key"),
        "fetched_at",
        F.when(d_v.isNull(), "invalid_json")
        .when(F.try_variant_get(d_v, "$.data.product", "map<string,variant>").isNull(), "no_product")
        .alias("reason"),
    )
    return search.unionByName(detail).where(F.col("reason").isNotNull())


def flag_bad_rows(table: DataFrame, id_col: str, required: tuple[str, ...], extra: Column | None = None) -> DataFrame:
    """``table`` with ``_bad``: NULL or repeated id, a NULL required column, or ``extra`` not true."""
    repeated = (
        table.groupBy(id_col)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where((F.col("_n") > 1) & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("_repeated_id"))
    )
    if repeated.count() <= SENT_IDS:  # the table, with its pages and images, then stays where it is
        repeated = F.broadcast(repeated)
    flagged = table.join(repeated, F.col(id_col) == F.col("_repeated_id"), "left")
    rule = F.col(id_col).isNull() | F.col("_repeated_id").isNotNull()
    rule = reduce(lambda acc, c: acc | F.col(c).isNull(), required, rule)
    if extra is not None:
        rule = rule | ~F.coalesce(extra, F.lit(False))
    return flagged.withColumn("_bad", rule).drop("_repeated_id")


def unique_products(outcomes: DataFrame) -> DataFrame:
    """One record per product, found by its ``key``, however often it is listed.

    All fields come from the first listed row, by category (none last), then ``pos``.
    """
    fields = ["article", "title", "subtitle", "more_details", "materials", "size_and_fit", "colours", "photos"]
    place = F.struct(F.col("category").isNull(), "category", "pos")
    merged = outcomes.where(F.col("reason").isNull()).groupBy("source", F.col("key").alias("product_key")).agg(
        F.count(F.lit(1)).alias("n_listed"), F.array_sort(F.collect_set("category")).alias("categories"), F.min_by(F.struct(*fields), place).alias("first")
    )
    return merged.select("source", "product_key", "n_listed", "categories", "first.*")


def extraction_gaps(captures: DataFrame) -> DataFrame:
    """Per site and day: captures of product pages, error pages, and how many good pages fail to give each field.

    ``captures``: url, fetched_at, status and the product fields of every capture.
    """
    site = F.regexp_extract("url", r"(?s)^.*?://([^/]*)", 1)
    good = F.coalesce(F.col("status") < 400, F.lit(True))

    def gaps(missing: Column) -> Column:
        return F.count_if(good & missing)

    named = captures.withColumns({"site": F.when(F.contains("url", F.lit("://")), site), "day": F.to_date("fetched_at")})
    return named.groupBy("site", "day").agg(
        F.count(F.lit(1)).alias("n_captures"),
        F.count_if(~good).alias("n_errors"),
        *[gaps(F.col(name).isNull()).alias(f"no_{name}") for name in ("title", "subtitle", "details", "materials", "article")],
        gaps((F.size("photos") == 0) & ~F.col("missing_src")).alias("no_photos"),
        gaps(F.col("missing_src")).alias("photo_without_src"),
    )
