import pandas as pd
from pyspark.sql import functions as F

from vitrine.operators.extract import article_col, details_col, materials_col, recovered_article_col
from vitrine.functions.page_udfs import page_facts_col

INDENTED = """<ul class="product_infos_tabs">
  <li><a>Details</a><div><ul>
    <li>Two pockets</li>
    <li>Horn buttons</li>
    <li>Ref. ABC-123-XYZ/0001 M</li>
  </ul></div></li>
</ul>"""
MINIFIED = INDENTED.replace("\n", "").replace("  ", "")
RECOVERABLE = """<ul class="product_infos_tabs"><li><a>D</a><div><ul>
  <li>Two pockets</li>
  <li>X-1</li>
</ul></div></li></ul>"""


def facts(spark, pages):
    df = spark.createDataFrame(pd.DataFrame({"id": range(len(pages)), "html": pages}))
    return df.select("id", page_facts_col("html").alias("f")).orderBy("id")


def test_details_drop_the_last_two_nodes(spark):
    rows = facts(spark, [INDENTED, MINIFIED, "<p>none</p>"]).select(details_col(F.col("f")).alias("d")).collect()
    assert [r.d for r in rows] == [["Two pockets", "Horn buttons"], ["Two pockets"], None]


def test_materials_from_list_or_paragraph(spark):
    pages = [
        '<ul class="product_infos_tabs"><li>a</li><li><a>M</a><div><ul><li>Wool</li><li>Silk</li></ul></div></li></ul>',
        '<ul class="product_infos_tabs"><li>a</li><li><a>M</a><div><p>Leather</p></div></li></ul>',
        "<p>nothing</p>",
    ]
    rows = facts(spark, pages).select(materials_col(F.col("f")).alias("m")).collect()
    assert [r.m for r in rows] == [["Wool", "Silk"], ["Leather"], None]


def test_article_patterns_keep_the_shop_quirks(spark):
    pages = [
        "<ul><li>Reflective trim</li><li>Ref. 12</li></ul>",
        "<ul><li><b>Ref.</b> 12</li></ul>",
        "<ul><li>ABC-DEF-GHI/JKL M</li></ul>",
        "<ul><li>Ref\n</li><li>Réf.9</li></ul>",
        "<ul><li>Réf. decomposed</li></ul>",
    ]
    rows = facts(spark, pages).select(article_col(F.col("f")).alias("a")).collect()
    assert [r.a for r in rows] == ["Reflective trim", None, "ABC-DEF-GHI/JKL M", "Réf.9", None]


def test_recovered_article_from_the_details_layout(spark):
    two_nodes = '<ul class="product_infos_tabs"><li><a>D</a><div><ul><li>Ref AAA-BBB-CCC/DDD XL</li> </ul></div></li></ul>'
    rows = facts(spark, [RECOVERABLE, MINIFIED, two_nodes, "<p/>"]).select(recovered_article_col(F.col("f")).alias("a")).collect()
    assert [r.a for r in rows] == ["X-1", "Horn buttons", "AAA-BBB-CCC/DDD XL", None]
