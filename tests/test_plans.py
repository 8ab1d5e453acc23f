"""Physical plans: one Python step per page scan, none in the catalogue job, no cartesian products."""

import pytest

from vitrine.operators.extract import current_page_facts
from vitrine.plans import runs
from vitrine.plans.catalog import build_catalog
from vitrine.sources.captures import read_captures


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def run(spark, small_tables):
    return runs.Run(spark, small_tables, "plans")


def test_pages_are_parsed_once_per_scan(spark, small_tables):
    text = plan(current_page_facts(read_captures(spark, small_tables, "page_captures")))
    assert text.count("ArrowEvalPython") == 1
    assert "- Filter " not in text.split("ArrowEvalPython")[1]


def test_catalogue_job_runs_without_python_and_pairs(run):
    text = plan(build_catalog(run.catalogued, run.table("seeds"), run.table("image_captures")))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_shop_jobs_have_no_cartesian_products(run):
    for shop in (run.html_run, run.json_run):
        text = plan(shop.outcomes)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_scans_prune_columns(spark, small_tables):
    from vitrine.operators.search import explode_search_hits

    text = plan(explode_search_hits(read_captures(spark, small_tables, "search_responses")))
    assert "ReadSchema: struct<response_id:bigint,category:string,fetched_at:timestamp,body:string>" in text
    pages = plan(current_page_facts(read_captures(spark, small_tables, "page_captures")))
    assert "content_type" not in pages
