"""Joins on hot keys, repeated captures and page files in pieces."""

from pyspark.sql import functions as F

from vitrine.operators.embed import with_uris
from vitrine.operators.heavy_keys import frequent_keys, join_heavy
from vitrine.operators.latest import latest_with_payload
from vitrine.plans import catalog, runs


def test_hot_key_is_dealt_to_several_tasks(spark):
    # A tenth of all rows has one URL, a tenth none.
    key = F.when(F.col("id") % 10 == 0, "hot").when(F.col("id") % 10 != 1, F.col("id").cast("string"))
    rows = spark.range(40_000).select("id", key.alias("url"))
    partners = rows.where("url IS NOT NULL").groupBy("url").agg(F.count(F.lit(1)).alias("n"))
    assert [r.parts for r in frequent_keys(rows, "url", 50).collect()] == [6]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = join_heavy(rows, partners, "url", tasks=50).withColumn("task", F.spark_partition_id())
        assert joined.where("url = 'hot'").select("task").distinct().count() > 1
        assert joined.where("url IS NULL").select("task").distinct().count() > 1
        found = joined.agg(F.count(F.lit(1)), F.countDistinct("id"), F.count("n"), F.max("n")).first()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert tuple(found) == (40_000, 40_000, 36_000, 4_000)


def test_captures_stored_twice_count_once(spark, tmp_path):
    image = "capture_id long, url string, fetched_at timestamp, mime string, content binary"
    rows = [(1, "u", None, "image/png", b"a"), (2, "u", None, "image/png", b"b"), (2, "u", None, "image/png", b"b")]
    spark.createDataFrame(rows, image).coalesce(1).write.parquet(str(tmp_path / "images"))
    images = spark.read.parquet(str(tmp_path / "images"))
    latest = latest_with_payload(images, ["url"], ["content"], values=["capture_id"], count_as="n").collect()
    assert [(r.url, r.capture_id, bytes(r.content), r.n) for r in latest] == [("u", 2, b"b", 3)]
    refs = spark.createDataFrame([(0, "u"), (1, "v"), (2, "u")], "pos int, photo_url string")
    assert sorted((r.pos, r.uri) for r in with_uris(refs, images).collect() if r.uri) == [(k, "data:image/png;base64,Yg==") for k in (0, 2)]


def test_payload_is_never_sorted(spark, small_tables):
    run = runs.Run(spark, small_tables, "late")
    for table, payload in (("page_captures", "html"), ("image_captures", "content")):
        plan = latest_with_payload(run.table(table), ["url"], [payload])._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_pages_written_in_pieces_equal_whole_pages(spark, small_tables, tmp_path):
    run = runs.Run(spark, small_tables, "pieces")
    inputs = run.catalogued, run.table("seeds"), run.table("image_captures")
    for most in (None, 9):
        folder = tmp_path / str(most)
        written = catalog.write_catalog(*inputs, str(folder), max_rows_per_page=most).collect()
        pages = catalog.build_catalog(*inputs, max_rows_per_page=most).collect()
        assert len(written) == len(pages)
        for page in pages:
            path = folder / page.source.upper() / page.page_name.replace("/", "%2F")
            assert path.read_bytes().decode() == page.html
            if most:
                assert 0 < page.n_products <= most and page.last_pos - page.first_pos >= page.n_products - 1
