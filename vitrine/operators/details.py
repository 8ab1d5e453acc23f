"""The JSON shop's product detail responses and the gallery pages they point to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.operators.latest import latest_by_key
from vitrine.operators.search import MISSING, parsed_body

# Sentence the shop appends to every size text; it points to a chart the catalogue does not print.
SIZE_CHART_SENTENCE = "Подробную информацию см. в размерной сетке."


def parse_detail_responses(detail_responses: DataFrame) -> DataFrame:
    """Current detail per article: code, url, size text; nothing for a bad current answer.

    The current answer is the newest (ties by greatest ``response_id``); when it
    is not JSON or has no product object, the article has no detail even if an
    older answer was good.
    """
    current = latest_by_key(
        detail_responses, ["article"], order=("fetched_at", "response_id"), values=["body"]
    )
    product = F.try_variant_get(parsed_body(F.col("body")), "$.data.product", "variant")
    parsed = current.select("article", product.alias("p")).where(
        F.try_variant_get(F.col("p"), "$", "map<string,variant>").isNotNull()
    )
    p = F.col("p")
    return parsed.select(
        "article",
        F.try_variant_get(p, "$.code", "string").alias("code"),
        F.try_variant_get(p, "$.url", "string").alias("url"),
        F.try_variant_get(p, "$.sizeAndFit", "string").alias("size_and_fit"),
        F.try_variant_get(p, "$.sizeAndFit", "variant").isNull().alias("size_absent"),
    )


def clean_size_col(size: Column, sentence: str = SIZE_CHART_SENTENCE) -> Column:
    """Drop ``<br />`` and the chart sentence, newlines to spaces, no trim; NULL gives '--'."""
    cleaned = F.replace(F.replace(F.replace(size, F.lit("<br />"), F.lit("")), F.lit(sentence), F.lit("")), F.lit("\n"), F.lit(" "))
    return F.coalesce(cleaned, F.lit(MISSING))


def join_details(listed: DataFrame, details: DataFrame) -> DataFrame:
    """Every listed hit with its detail fields (NULL without one) and ``has_detail``."""
    d = details.select(
        "article", "code", "url", "size_and_fit", "size_absent", F.lit(True).alias("has_detail")
    )
    return listed.join(d, "article", "left").withColumn("has_detail", F.coalesce("has_detail", F.lit(False)))


def spread_nulls(key: str, *others: str) -> Column:
    """``key`` for a left join; rows without one get different texts that match nothing, not one hot key."""
    return F.coalesce(F.col(key), F.concat(F.lit("\u0000"), F.xxhash64(*others).cast("string")))


def resolve_gallery(with_details: DataFrame, current_pages: DataFrame, base_url: str) -> DataFrame:
    """Photos from the gallery page at ``base_url + url``, else from ``base_url + '/' + code``.

    ``current_pages`` holds one row per URL with its page ``facts``. The
    fallback key is NULL unless the primary page exists and shows no gallery
    image, so the second lookup only touches the rows that need it. Adds
    ``outcome`` ('primary', 'fallback', 'no_page'), ``photos``, ``missing_src``
    and ``page_fetched_at`` (the capture time of the page used).
    """
    pages = current_pages.select(
        F.col("url").alias("page_url"),
        F.col("fetched_at").alias("page_at"),
        F.col("facts")["gallery"].alias("g_photos"),
        F.col("facts")["gallery_missing_src"].alias("g_missing"),
        F.col("facts")["gallery_n"].alias("g_n"),
    )
    primary = pages.select(*[F.col(c).alias("p_" + c) for c in pages.columns])
    fallback = pages.select(*[F.col(c).alias("f_" + c) for c in pages.columns])
    step1 = with_details.withColumn("primary_url", F.concat(F.lit(base_url), F.col("url"))).join(
        primary, F.col("primary_url") == F.col("p_page_url"), "left"
    )
    needs_fallback = F.col("p_page_url").isNotNull() & (F.col("p_g_n") == 0)
    step2 = step1.withColumn(
        "fallback_url", F.when(needs_fallback, F.concat(F.lit(base_url), F.lit("/"), F.col("code")))
    ).join(fallback, spread_nulls("fallback_url", "url", "code") == F.col("f_page_url"), "left")
    outcome = (
        F.when(F.col("p_page_url").isNull(), "no_page")
        .when(F.col("p_g_n") > 0, "primary")
        .when(F.col("f_page_url").isNotNull(), "fallback")
        .otherwise("no_page")
    )
    use_primary = outcome == "primary"
    use_fallback = outcome == "fallback"
    return step2.select(
        *with_details.columns,
        outcome.alias("outcome"),
        F.when(use_primary, F.col("p_g_photos")).when(use_fallback, F.col("f_g_photos")).alias("photos"),
        F.when(use_primary, F.col("p_g_missing")).when(use_fallback, F.col("f_g_missing")).alias("missing_src"),
        F.when(use_primary, F.col("p_page_at")).when(use_fallback, F.col("f_page_at")).alias("page_fetched_at"),
    )
