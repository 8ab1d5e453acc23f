"""Runnable jobs: each takes a session and the folder of captured tables.

Every job reads the captured tables from ``root`` (``<root>/<table>.parquet``)
and returns a DataFrame. Jobs that publish tables or files write them under
a new folder of the cluster's shared folder (``spark.checkpoint.dir``) and
return what they wrote, read back; intermediate tables that several steps
reuse are written there too, which also cuts their lineage.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import chunks, details, embed, extract, history, list_translations, render, reports, search, translate
from vitrine.operators.latest import latest_with_payload
from vitrine.plans import catalog
from vitrine.plans.html_shop import ShopRun, collect_html_source
from vitrine.plans.json_shop import GALLERY_BASE_URL, article_keys as _article_keys, collect_json_source
from vitrine.schemas import CAPTURE_TABLES, REQUIRED_COLUMNS
from vitrine.session import run_dir, ship_package
from vitrine.sources.captures import read_captures
from vitrine.sources.html_files import write_catalog_html as write_pages
from vitrine.sources.product_tables import PARTITIONS, cluster_for_partitioned_write, with_category_key


def materialize(spark: SparkSession, df: DataFrame, folder: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet to ``folder`` and return it read back."""
    if partition_by:
        df = cluster_for_partitioned_write(df, partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)  # else partition values such as "007" become numbers


@dataclass
class Run:
    """The tables of one run over ``root``; each shared step is computed once and written once."""

    spark: SparkSession
    root: str
    name: str = "run"
    _tables: dict = field(default_factory=dict)

    def __post_init__(self):
        ship_package(self.spark)
        self.folder = run_dir(self.spark, self.name)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_captures(self.spark, self.root, name)
        return self._tables[name]

    def path(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def keep(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        return materialize(self.spark, df, self.path(name), partition_by)

    @cached_property
    def current_pages(self) -> DataFrame:
        """The current-page table: page facts of each URL's current capture."""
        return self.keep(extract.current_page_facts(self.table("page_captures")), "current_pages")

    @cached_property
    def translations(self) -> DataFrame:
        return self.keep(translate.build_translations(self.table("translation_captures")), "translations")

    @cached_property
    def links(self) -> DataFrame:
        return extract.listing_links(self.table("seeds"), self.current_pages)

    @cached_property
    def html_run(self) -> ShopRun:
        run = collect_html_source(self.table("seeds"), self.current_pages, self.translations)
        return self._stored(run, "html_outcomes")

    @cached_property
    def gallery_pages(self) -> DataFrame:
        """Current pages below the JSON shop's origin, the only ones its gallery lookups can hit.

        Reuses the whole current-page table when this run already wrote it;
        otherwise parses only those captures (the prefix filter reaches the scan).
        """
        below = F.col("url").startswith(GALLERY_BASE_URL)
        if "current_pages" in self.__dict__:
            return self.current_pages.where(below)
        pages = self.table("page_captures").where(below)
        return self.keep(extract.current_page_facts(pages), "gallery_pages")

    @cached_property
    def keyed_hits(self) -> DataFrame:
        """The JSON shop's listed hits; stored, since a response is read whole by one task each time."""
        return self.keep(_article_keys(self.table("search_responses"), self.table("seeds")), "keyed_hits")

    @cached_property
    def json_run(self) -> ShopRun:
        run = collect_json_source(self.keyed_hits, self.table("detail_responses"), self.gallery_pages)
        return self._stored(run, "json_outcomes")

    def _stored(self, run: ShopRun, name: str) -> ShopRun:
        """A shop's products and rejects, written once as one table by source and category."""
        return ShopRun(self.keep(with_category_key(run.outcomes), name, PARTITIONS))

    def products_of(self, site: str) -> DataFrame:
        """Products of the shops that ``site`` names; the others are not collected."""
        shops = catalog.shops_of(site)
        return catalog.union_catalogs(*[(self.html_run if s == "html" else self.json_run).products for s in shops])

    @cached_property
    def outcomes(self) -> DataFrame:
        return catalog.union_catalogs(self.html_run.outcomes, self.json_run.outcomes)

    @cached_property
    def products(self) -> DataFrame:
        return self.products_of("all")

    @cached_property
    def catalogued(self) -> DataFrame:
        """Products that belong to a category, the ones catalogue pages show."""
        return self.products.where(F.col("category").isNotNull())


# -- extraction ------------------------------------------------------------------


def _fields(spark: SparkSession, root: str) -> DataFrame:
    return extract.page_fields(extract.current_page_facts(read_captures(spark, root, "page_captures")))


def latest_page_captures(spark: SparkSession, root: str) -> DataFrame:
    """Current capture per URL with its body and how often the URL was captured; written as a table."""
    pages = read_captures(spark, root, "page_captures")
    current = latest_with_payload(pages, ["url"], ["html"], values=["capture_id", "fetched_at", "status"], count_as="n_captures")
    current = current.select("url", "capture_id", "fetched_at", "status", "html", "n_captures")
    return materialize(spark, current, os.path.join(run_dir(spark, "current_pages"), "current_pages"))


def extract_titles(spark: SparkSession, root: str) -> DataFrame:
    """Title of each URL's current page."""
    return _fields(spark, root).select("url", "title")


def extract_subtitles(spark: SparkSession, root: str) -> DataFrame:
    """Subtitle (first element child of the short description) of each URL's current page."""
    return _fields(spark, root).select("url", "subtitle")


def extract_details(spark: SparkSession, root: str) -> DataFrame:
    """Details list of each URL's current page, its last two layout nodes dropped."""
    return _fields(spark, root).select("url", "details")


def extract_materials(spark: SparkSession, root: str) -> DataFrame:
    """Materials of each URL's current page, from the list or else the paragraph."""
    return _fields(spark, root).select("url", "materials")


def extract_articles(spark: SparkSession, root: str) -> DataFrame:
    """Article line of each URL's current page, by the shop's reference patterns."""
    return _fields(spark, root).select("url", "article")


def recover_articles(spark: SparkSession, root: str) -> DataFrame:
    """Article of each current page, falling back to the details list's layout when the patterns find none."""
    current = extract.current_page_facts(read_captures(spark, root, "page_captures"))
    f = F.col("facts")
    found, recovered = extract.article_col(f), extract.recovered_article_col(f)
    return current.select(
        "url",
        F.coalesce(found, recovered).alias("article"),
        (found.isNull() & recovered.isNotNull()).alias("recovered"),
    )


def extract_product_photos(spark: SparkSession, root: str) -> DataFrame:
    """Ordered product photo URLs of each current page and whether an image lacks a source."""
    return _fields(spark, root).select("url", "photos", "missing_src")


def extract_gallery_photos(spark: SparkSession, root: str) -> DataFrame:
    """Ordered gallery image URLs of each current page, whether one lacks a source, and the match count."""
    current = extract.current_page_facts(read_captures(spark, root, "page_captures"))
    f = F.col("facts")
    return current.select(
        "url",
        f["gallery"].alias("photos"),
        f["gallery_missing_src"].alias("missing_src"),
        f["gallery_n"].alias("n_matches"),
    )


def fill_html_defaults(spark: SparkSession, root: str) -> DataFrame:
    """HTML-shop fields of each current page with the shop's defaults for missing ones."""
    fields = _fields(spark, root)
    miss = F.lit(search.MISSING)
    return fields.select(
        "url",
        F.coalesce("title", miss).alias("title"),
        F.coalesce("subtitle", miss).alias("subtitle"),
        F.coalesce("details", F.array(miss)).alias("more_details"),
        F.coalesce("materials", F.array(miss)).alias("materials"),
        F.lit("-").alias("colours"),
    )


def build_translations(spark: SparkSession, root: str) -> DataFrame:
    """The translation lookup; written as a table."""
    table = translate.build_translations(read_captures(spark, root, "translation_captures"))
    return materialize(spark, table, os.path.join(run_dir(spark, "translations"), "translations"))


def translate_columns(spark: SparkSession, root: str) -> DataFrame:
    """Title, subtitle, details and materials of each current page translated by lookup."""
    from vitrine.plans.html_shop import translated_page_fields

    run = Run(spark, root, "translate_columns")
    fields = extract.page_fields(run.current_pages)
    out = translated_page_fields(fields, run.translations)
    return out.select("url", "title_ru", "subtitle_ru", "details_ru", "materials_ru")


def category_from_url(spark: SparkSession, root: str) -> DataFrame:
    """Category of every seed: from the listing URL (HTML shop) or as stored (JSON shop)."""
    seeds = read_captures(spark, root, "seeds")
    category = F.when(F.col("source") == "html", extract.category_from_url_col(F.col("url"))).otherwise(F.col("category"))
    return seeds.select("seed_id", "source", "url", category.alias("category"))


def extract_listing_links(spark: SparkSession, root: str) -> DataFrame:
    """Product anchors of every HTML seed's current listing page, in page order."""
    current = extract.current_page_facts(read_captures(spark, root, "page_captures"))
    return extract.listing_links(read_captures(spark, root, "seeds"), current)


def join_product_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every listed link with its current product page's capture id, status and time."""
    run = Run(spark, root, "join_product_pages")
    pages = run.current_pages.select(F.col("url").alias("href"), "capture_id", "status", "fetched_at")
    return run.links.join(pages, "href", "left").select(
        "seed_url", "category", "pos", "href", "capture_id", "status", "fetched_at"
    )


def duplicate_listings(spark: SparkSession, root: str) -> DataFrame:
    """Links a listing page shows more than once."""
    return reports.duplicate_listings(extract_listing_links(spark, root))


def product_page_changes(spark: SparkSession, root: str) -> DataFrame:
    """Fields that changed between the two newest captures of each URL."""
    run = Run(spark, root, "product_page_changes")
    pages = run.table("page_captures")
    newest = run.keep(reports.two_newest(pages), "newest")
    facts = extract.capture_facts(pages).join(newest, "capture_id", "left_semi")
    f = F.col("facts")
    per_capture = facts.select(
        "url",
        "capture_id",
        "fetched_at",
        f["title"].alias("title"),
        f["subtitle"].alias("subtitle"),
        extract.details_col(f).alias("details"),
        extract.materials_col(f).alias("materials"),
        extract.article_col(f).alias("article"),
        f["photos"].alias("photos"),
    )
    return reports.product_page_changes(run.keep(per_capture, "fields"), ["title", "subtitle", "details", "materials", "article", "photos"])


def listing_changes(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals and departures of items on every listing, capture by capture."""
    run = Run(spark, root, "listing_changes")
    items = history.listed_items(run.table("seeds"), run.table("page_captures"), run.table("search_responses"))
    return history.listing_changes(run.keep(items, "items"))


def product_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions of every HTML-shop product page."""
    run = Run(spark, root, "product_history")
    captures = run.keep(history.product_captures(run.table("page_captures")), "captures")
    versions = history.product_history(captures, lambda versions: run.keep(versions, "versions"))
    return versions.select("url", "version", *history.PRODUCT_FIELDS, "n_captures", "valid_from", "valid_to")


# -- JSON shop steps ---------------------------------------------------------------


def explode_search_hits(spark: SparkSession, root: str) -> DataFrame:
    """One row per hit of each category's current search response."""
    return search.explode_search_hits(read_captures(spark, root, "search_responses"))


def _listed(spark: SparkSession, root: str, limit):
    return search.listed_hits(read_captures(spark, root, "search_responses"), read_captures(spark, root, "seeds"), limit)


def filter_search_hits(spark: SparkSession, root: str) -> DataFrame:
    """Hits of type PRODUCT within their category's seed namespaces, ranked."""
    return _listed(spark, root, None).select("category", "orig_pos", "pos", "style_ref", "type")


def cap_hits(spark: SparkSession, root: str) -> DataFrame:
    """The first 1,000 kept hits of each category."""
    return _listed(spark, root, search.HITS_PER_PAGE).select("category", "pos", "orig_pos", "style_ref")


def collect_json_skus(spark: SparkSession, root: str) -> DataFrame:
    """Every SKU and size of the JSON shop's listed hits."""
    return search.listed_skus(_listed(spark, root, search.HITS_PER_PAGE))


def facet_counts(spark: SparkSession, root: str) -> DataFrame:
    """Kept hits per colour group and category."""
    return search.facet_counts(read_captures(spark, root, "search_responses"), read_captures(spark, root, "seeds"))


def article_keys(spark: SparkSession, root: str) -> DataFrame:
    """Article key of each listed hit."""
    keyed = _article_keys(read_captures(spark, root, "search_responses"), read_captures(spark, root, "seeds"))
    return keyed.select("category", "pos", "style_ref", "color_code", "article")


def fill_json_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Title, subtitle and colours of each listed hit with the JSON shop's defaults."""
    keyed = _article_keys(read_captures(spark, root, "search_responses"), read_captures(spark, root, "seeds"))
    return keyed.select("category", "pos", "title", "subtitle", "colours")


def parse_detail_responses(spark: SparkSession, root: str) -> DataFrame:
    """Current detail answer per article."""
    return details.parse_detail_responses(read_captures(spark, root, "detail_responses"))


def clean_size_and_fit(spark: SparkSession, root: str) -> DataFrame:
    """Size text of each current detail, cleaned for print."""
    parsed = details.parse_detail_responses(read_captures(spark, root, "detail_responses"))
    return parsed.select("article", details.clean_size_col(F.col("size_and_fit")).alias("size_clean"))


def _with_details(spark: SparkSession, root: str) -> DataFrame:
    keyed = _article_keys(read_captures(spark, root, "search_responses"), read_captures(spark, root, "seeds"))
    return details.join_details(keyed, details.parse_detail_responses(read_captures(spark, root, "detail_responses")))


def join_details(spark: SparkSession, root: str) -> DataFrame:
    """Every listed hit with its current detail."""
    return _with_details(spark, root).select(
        "category", "pos", "article", "has_detail", "code", "url", "size_and_fit", "size_absent"
    )


def _resolved(spark: SparkSession, root: str) -> DataFrame:
    galleries = read_captures(spark, root, "page_captures").where(F.col("url").startswith(GALLERY_BASE_URL))
    current = extract.current_page_facts(galleries)
    with_details = _with_details(spark, root).where(F.col("has_detail"))
    return details.resolve_gallery(with_details, current, GALLERY_BASE_URL)


def resolve_gallery(spark: SparkSession, root: str) -> DataFrame:
    """Gallery photos of each hit with a detail, from the primary or the fallback page."""
    return _resolved(spark, root).select("category", "pos", "article", "outcome", "photos", "missing_src")


def require_photos(spark: SparkSession, root: str) -> DataFrame:
    """Whether each resolved JSON product keeps its place (it has photos)."""
    resolved = _resolved(spark, root).where((F.col("outcome") != "no_page") & ~F.col("missing_src"))
    return resolved.select(
        "category", "pos", "article", F.size("photos").cast("int").alias("n_photos"), (F.size("photos") > 0).alias("keep")
    )


def quarantine_bad_responses(spark: SparkSession, root: str) -> DataFrame:
    """Unusable JSON responses with their reason; written as a quarantine table."""
    bad = reports.quarantine_bad_responses(
        read_captures(spark, root, "search_responses"), read_captures(spark, root, "detail_responses")
    )
    return materialize(spark, bad, os.path.join(run_dir(spark, "quarantine"), "bad_responses"))


# -- whole jobs --------------------------------------------------------------------


def collect_html_products(spark: SparkSession, root: str) -> DataFrame:
    """Products of the HTML shop, written as a table together with its rejects."""
    return Run(spark, root, "collect_html").html_run.products


def collect_html_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Listed HTML-shop links that give no product, with the first reason."""
    return Run(spark, root, "collect_html").html_run.rejects


def collect_json_products(spark: SparkSession, root: str) -> DataFrame:
    """Products of the JSON shop, written as a table together with its rejects."""
    return Run(spark, root, "collect_json").json_run.products


def collect_json_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Listed JSON-shop hits that give no product, with the first reason."""
    return Run(spark, root, "collect_json").json_run.rejects


def collect_all_products(spark: SparkSession, root: str) -> DataFrame:
    """Products of both shops as one table; each shop's are written by source and category."""
    return Run(spark, root, "collect_all").products


def select_sources(spark: SparkSession, root: str, site: str = "html") -> DataFrame:
    """Products of one shop (``site``), or of both for 'all'; other names fail."""
    return Run(spark, root, "select_sources").products_of(site)


def count_listed(spark: SparkSession, root: str) -> DataFrame:
    """Listed rows per category, per shop and overall."""
    run = Run(spark, root, "count_listed")
    hits = search.listed_hits(run.table("search_responses"), run.table("seeds"))
    return reports.count_listed(run.links, hits)


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Listed, written and skipped rows and seed categories per shop."""
    run = Run(spark, root, "run_summary")
    seeds = run.table("seeds")
    return reports.run_summary(run.outcomes, chunks.seed_categories(seeds), seeds)


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rejects per shop, category and reason."""
    run = Run(spark, root, "reject_reason_counts")
    return reports.reject_reason_counts(catalog.union_catalogs(run.html_run.rejects, run.json_run.rejects))


def duplicate_articles(spark: SparkSession, root: str) -> DataFrame:
    """Articles carried by two or more products of one shop."""
    return reports.duplicate_articles(Run(spark, root, "duplicate_articles").products)


def untranslated_texts(spark: SparkSession, root: str) -> DataFrame:
    """Source texts of HTML-shop products that no translation answers."""
    run = Run(spark, root, "untranslated_texts")
    return reports.untranslated_texts(html_product_fields(run), run.translations)


def html_product_fields(run: Run) -> DataFrame:
    """Source (untranslated) page fields of every HTML-shop product, with its category and pos."""
    products = run.html_run.outcomes.where(F.col("reason").isNull()).select("category", "pos", "href")
    fields = extract.page_fields(run.current_pages)
    return products.join(fields, products["href"] == fields["url"]).select(
        "category", "pos", "title", "subtitle", "details", "materials"
    )


def translation_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per HTML category: products, texts sent to translation and texts the lookup answers."""
    run = Run(spark, root, "translation_coverage")
    return reports.translation_coverage(html_product_fields(run), run.translations)


def shared_photos(spark: SparkSession, root: str) -> DataFrame:
    """Photo URLs shown by two or more products of a shop."""
    return reports.shared_photos(Run(spark, root, "shared_photos").products)


def damaged_translations(spark: SparkSession, root: str) -> DataFrame:
    """Product lists whose translation has another number of items."""
    run = Run(spark, root, "damaged_translations")
    return list_translations.damaged_translations(list_translations.list_texts(html_product_fields(run)), run.translations)


def repair_translations(spark: SparkSession, root: str) -> DataFrame:
    """Untranslated and damaged product lists, rebuilt from the translations of their items."""
    run = Run(spark, root, "repair_translations")
    return list_translations.repair_translations(list_translations.list_texts(html_product_fields(run)), run.translations)


def unique_products(spark: SparkSession, root: str) -> DataFrame:
    """One record per real product of both shops."""
    return reports.unique_products(Run(spark, root, "unique_products").outcomes)


def extraction_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Fields that captured product pages failed to give, per site and day."""
    run = Run(spark, root, "extraction_gaps")
    listed = run.links.select(F.col("href").alias("url")).where(F.col("url").isNotNull()).distinct()
    captures = extract.page_fields(extract.capture_facts(run.table("page_captures"), only=listed))
    return reports.extraction_gaps(captures)


def refetch_queue(spark: SparkSession, root: str) -> DataFrame:
    """Needed listing, product, gallery and image URLs whose capture is missing or an error page."""
    run = Run(spark, root, "refetch_queue")
    seeds = run.table("seeds")
    listing = seeds.where(F.col("source") == "html").select("url", F.lit("listing").alias("kind"))
    product_pages = run.links.select(F.col("href").alias("url"), F.lit("product_page").alias("kind"))
    with_details = details.join_details(run.keyed_hits, details.parse_detail_responses(run.table("detail_responses")))
    galleries = with_details.where(F.col("has_detail") & F.col("url").isNotNull()).select(
        F.concat(F.lit(GALLERY_BASE_URL), F.col("url")).alias("url"), F.lit("gallery_page").alias("kind")
    )
    images = run.products.select(F.explode("photos").alias("url"), F.lit("image").alias("kind"))
    needed = listing.unionByName(product_pages).unionByName(galleries).unionByName(images)
    return reports.refetch_queue(needed, run.current_pages, run.table("image_captures"))


def approx_distinct_photos(spark: SparkSession, root: str) -> DataFrame:
    """Photo references and an estimate of distinct photo URLs per shop and category."""
    return reports.approx_distinct_photos(Run(spark, root, "approx_distinct_photos").products)


def capture_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Age span of the pages behind each category's products."""
    return reports.capture_freshness(Run(spark, root, "capture_freshness").outcomes)


def top_requested_texts(spark: SparkSession, root: str) -> DataFrame:
    """The 100 most requested translation texts."""
    return reports.top_requested_texts(read_captures(spark, root, "translation_captures"))


# -- catalogue ---------------------------------------------------------------------


def assign_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Chunk (catalogue page) of every catalogued product."""
    return chunks.assign_chunks(Run(spark, root, "assign_chunks").catalogued)


def catalog_page_index(spark: SparkSession, root: str) -> DataFrame:
    """Every catalogue page of the run with its name, heading and product count."""
    run = Run(spark, root, "catalog_page_index")
    return chunks.catalog_page_index(run.catalogued, run.table("seeds"))


def embed_photos(spark: SparkSession, root: str) -> DataFrame:
    """Inline data URIs of each catalogued product's captured photos, in order."""
    run = Run(spark, root, "embed_photos")
    return embed.embed_photos(run.catalogued, run.table("image_captures"))


def missing_images_report(spark: SparkSession, root: str) -> DataFrame:
    """Every product photo without any image capture."""
    run = Run(spark, root, "missing_images_report")
    return embed.missing_images(run.products, run.table("image_captures"))


def render_cards(spark: SparkSession, root: str) -> DataFrame:
    """One escaped HTML card per catalogued product."""
    run = Run(spark, root, "render_cards")
    embedded = embed.embed_photos(run.catalogued, run.table("image_captures"))
    return render.render_cards(run.catalogued, embedded)


def latest_images(spark: SparkSession, root: str) -> DataFrame:
    """Current image per URL with its size and fetch count."""
    return embed.latest_images(read_captures(spark, root, "image_captures"))


def _published_pages(run: Run, max_rows_per_page: int | None = None) -> DataFrame:
    """Catalogue pages, stored as a table and each as its own HTML file."""
    pages = run.keep(catalog.build_catalog(run.catalogued, run.table("seeds"), run.table("image_captures"), max_rows_per_page=max_rows_per_page), "catalog_pages")
    run.keep(write_pages(pages, run.path("html")), "written")
    return pages


def build_catalog_pages(spark: SparkSession, root: str) -> DataFrame:
    """All catalogue pages; each is also written as its own HTML file."""
    return _published_pages(Run(spark, root, "build_catalog_pages")).drop("first_pos", "last_pos")


def catalog_pages_by_size(spark: SparkSession, root: str, max_rows_per_page: int = 50) -> DataFrame:
    """Catalogue pages of at most so many products each; each is also written as its own HTML file."""
    return _published_pages(Run(spark, root, "catalog_pages_by_size"), max_rows_per_page)


def write_catalog_html(spark: SparkSession, root: str) -> DataFrame:
    """Write every catalogue page, of any size, as its own HTML file; one row per file written."""
    run = Run(spark, root, "write_catalog_html")
    return run.keep(catalog.write_catalog(run.catalogued, run.table("seeds"), run.table("image_captures"), run.path("html")), "written")


def export_catalog_csv(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every category CSV; the files are written under the run folder."""
    from vitrine.sources.catalog_csv import catalog_csv_lines, write_catalog_csv

    run = Run(spark, root, "export_catalog_csv")
    lines = run.keep(catalog_csv_lines(run.catalogued), "lines")
    run.keep(write_catalog_csv(lines, run.path("csv")), "written")
    return lines


def pack_list_columns(spark: SparkSession, root: str) -> DataFrame:
    """Packed and display forms of each HTML-shop product's list fields."""
    products = Run(spark, root, "pack_list_columns").html_run.products
    return products.select(
        "category",
        "pos",
        translate.pack_col(F.col("more_details")).alias("details_packed"),
        translate.pack_col(F.col("materials")).alias("materials_packed"),
        render.lines_col(F.col("more_details")).alias("details_lines"),
        render.lines_col(F.col("materials")).alias("materials_lines"),
    )


def photo_list_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Each product's photo list as exchange text and decoded back."""
    from vitrine.functions.exchange import decode_photo_list_col, encode_photo_list_col

    products = Run(spark, root, "photo_list_round_trip").products
    encoded = products.select("source", "category", "pos", encode_photo_list_col(F.col("photos")).alias("photos_text"))
    return encoded.select("source", "category", "pos", "photos_text", decode_photo_list_col(F.col("photos_text")).alias("photos_back"))


def validate_capture_tables(spark: SparkSession, root: str) -> DataFrame:
    """Per captured table: rows and bad rows; bad rows are written to a quarantine table.

    Each table is scanned once to write its bad rows; the row count reads no
    columns and the bad-row count reads the small quarantine table.
    """
    folder = run_dir(spark, "validate")
    counts = []
    for name, schema in CAPTURE_TABLES.items():
        table = read_captures(spark, root, name)
        extra = F.col("source").isin("html", "json") if name == "seeds" else None
        flagged = reports.flag_bad_rows(table, schema.fields[0].name, REQUIRED_COLUMNS[name], extra)
        quarantine = materialize(spark, flagged.where("_bad").drop("_bad"), os.path.join(folder, "quarantine", name))
        counts.append((name, table.count(), quarantine.count()))
    return spark.createDataFrame(counts, "table_name string, n_rows bigint, n_bad bigint")
