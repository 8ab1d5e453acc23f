import random

from hypothesis import given, settings, strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from vitrine.operators.chunks import assign_chunks, catalog_page_index
from vitrine.operators.ranking import rank_within

SEEDS = "seed_id bigint, source string, category string, url string, namespaces array<string>, added_at timestamp"


def products(spark, sizes):
    rows = [("html", cat, pos * 3 + 1) for cat, n in sizes.items() for pos in range(n)]
    return spark.createDataFrame(rows, "source string, category string, pos int")


def chunk_sizes(df, category):
    rows = df.where(F.col("category") == category).groupBy("chunk").count().orderBy("chunk").collect()
    return [r["count"] for r in rows]


def test_chunk_rule(spark):
    df = assign_chunks(products(spark, {"a": 10, "b": 150, "c": 151})).cache()
    assert chunk_sizes(df, "a") == [2, 2, 2, 1, 1, 1, 1]
    assert chunk_sizes(df, "b") == [22] * 3 + [21] * 4
    assert chunk_sizes(df, "c") == [8] * 11 + [7] * 9
    ordered = df.where(F.col("category") == "c").orderBy("pos").collect()
    assert [r.chunk for r in ordered] == sorted(r.chunk for r in ordered)


def test_page_index_keeps_empty_pages(spark):
    prods = products(spark, {"tiny": 3})
    seeds = spark.createDataFrame(
        [(1, "html", None, "https://shop.example/en/9-empty", None, None), (2, "json", "bags", "u", ["n"], None)], SEEDS
    )
    pages = catalog_page_index(prods, seeds).orderBy("source", "category", "chunk").collect()
    tiny = [r for r in pages if r.category == "tiny"]
    assert [r.n_products for r in tiny] == [1, 1, 1, 0, 0, 0, 0]
    assert tiny[0].page_name == "HTML-tiny--0.html" and tiny[0].heading == "HTML - tiny"
    assert len([r for r in pages if r.category == "9-empty"]) == 7
    assert len([r for r in pages if r.source == "json"]) == 7


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=6), st.integers(1, 8))
def test_bucketed_rank_equals_a_window_rank(spark, sizes, bucket):
    rng = random.Random(len(sizes) * 31 + bucket)
    rows = []
    for g, n in enumerate(sizes):
        for pos in rng.sample(range(n * 3 + 1), n):
            rows.append((None if g == 0 else f"g{g}", pos))
    df = spark.createDataFrame(rows, "g string, pos int")
    got = {(r.g, r.pos): r.rank for r in rank_within(df, ["g"], "pos", bucket=bucket).collect()}
    expected = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy("pos")) - 1)
    assert got == {(r.g, r.pos): r.rank for r in expected.collect()}


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 5)), min_size=1, max_size=40), st.integers(1, 6))
def test_running_offsets_equal_a_window_sum(spark, rows, slices):
    from vitrine.operators.ranking import running_offsets

    data = [(g, f"u{i:03d}", n) for i, (g, n) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, k string, n int")
    got = {r.k: r.offset for r in running_offsets(df, ["g"], "k", "n", slices=slices).collect()}
    expected = {}
    for g in {r[0] for r in data}:
        total = 0
        for _, k, n in sorted((r for r in data if r[0] == g), key=lambda r: r[1]):
            expected[k] = total
            total += n
    assert got == expected
