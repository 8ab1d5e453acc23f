"""Exchange of product tables as one ``;``-separated CSV file per shop and category.

Layout: ``<root>/<source>/<category>.csv`` (``%`` and ``/`` of a category
percent-encoded in the file name), a header line with the shop's field
order, then one record per product in ``pos`` order. List fields are packed
with ``,,,``; photos are written as ``['a', 'b']``. NULL is an empty field
and the empty string is ``""``, so both survive the round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from vitrine.functions.exchange import (
    category_of_stem_col,
    csv_field_col,
    decode_photo_list_col,
    encode_photo_list_col,
    file_stem_col,
)
from vitrine.operators.ranking import rank_within
from vitrine.operators.translate import pack_col, unpack_col
from vitrine.schemas import CSV_FIELDS, PRODUCT_COLUMNS
from vitrine.sources.files import write_line_files

SEP = ";"
# Spark reads a field equal to ``nullValue`` as NULL; an empty unquoted field is NULL anyway,
# so this sentinel keeps ``""`` as the empty string.
_NO_NULL_TEXT = "\u0000"
_LIST_FIELDS = ("more_details", "materials")


def _encoded(name: str):
    if name in _LIST_FIELDS:
        return csv_field_col(pack_col(F.col(name)))
    if name == "photos":
        return csv_field_col(encode_photo_list_col(F.col(name)))
    return csv_field_col(F.col(name))


def catalog_csv_lines(products: DataFrame) -> DataFrame:
    """Lines of every category file: source, category, line_no (0 is the header), line."""
    products = products.where(F.col("category").isNotNull())
    ranked = rank_within(products, ["source", "category"], "pos", rank_as="_rank")
    record = F.when(F.col("source") == "html", F.concat_ws(SEP, *[_encoded(c) for c in CSV_FIELDS["html"]])).otherwise(
        F.concat_ws(SEP, *[_encoded(c) for c in CSV_FIELDS["json"]])
    )
    records = ranked.select("source", "category", (F.col("_rank") + 1).alias("line_no"), record.alias("line"))
    header = F.when(F.col("source") == "html", SEP.join(CSV_FIELDS["html"])).otherwise(SEP.join(CSV_FIELDS["json"]))
    headers = products.select("source", "category").distinct().select(
        "source", "category", F.lit(0).alias("line_no"), header.alias("line")
    )
    return headers.unionByName(records)


def write_catalog_csv(lines: DataFrame, root: str) -> DataFrame:
    """Write ``catalog_csv_lines`` as files; each run replaces only its own categories' files."""
    named = lines.withColumn("file_name", F.concat(file_stem_col(F.col("category")), F.lit(".csv")))
    return write_line_files(named, root, "source", "file_name", "line_no", "line")


def _stored_name(file_name):
    """The file's name on storage, without ``.csv``: Spark reports names as URI text (``%20``, ``%25``)."""
    uri_text = F.regexp_replace(file_name, "\\.csv$", "")
    return F.url_decode(F.replace(uri_text, F.lit("+"), F.lit("%2B")))


def _read_source(spark: SparkSession, root: str, source: str) -> DataFrame | None:
    fields = CSV_FIELDS[source]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in fields])
    try:
        raw = (
            spark.read.schema(schema)
            .option("sep", SEP)
            .option("header", "true")
            .option("multiLine", "true")
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("nullValue", _NO_NULL_TEXT)
            .option("mode", "FAILFAST")
            .csv(f"{root}/{source}/*.csv")
        )
    except AnalysisException:
        return None
    return raw.select(
        F.lit(source).alias("source"),
        category_of_stem_col(_stored_name(F.col("_metadata.file_name"))).alias("category"),
        F.col("_metadata.file_path").alias("_file"),
        F.monotonically_increasing_id().alias("_row"),
        *fields,
    )


def read_catalog_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every category file of both shops back as product rows, values and record order intact.

    A file with ``multiLine`` is read whole by one task, so row ids rise in
    record order within it; ``pos`` is the id minus the file's first id.
    """
    parts = [p for p in (_read_source(spark, root, s) for s in CSV_FIELDS) if p is not None]
    if not parts:
        raise FileNotFoundError(f"no catalogue CSV files under {root}")
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    first = rows.groupBy("_file").agg(F.min("_row").alias("_first"))
    rows = rows.join(first, "_file")
    out = rows.select(
        "source",
        "category",
        (F.col("_row") - F.col("_first")).cast("int").alias("pos"),
        "article",
        "title",
        "subtitle",
        *[unpack_col(F.col(c)).alias(c) for c in _LIST_FIELDS],
        "size_and_fit",
        "colours",
        decode_photo_list_col(F.col("photos")).alias("photos"),
    )
    return out.select(*PRODUCT_COLUMNS)
