"""Declared schemas of the captured inputs and of the engine's own tables."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, B, TS, BIN = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampType(), T.BinaryType()
STRINGS = T.ArrayType(S)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SEEDS = _schema(
    ("seed_id", L), ("source", S), ("category", S), ("url", S), ("namespaces", STRINGS), ("added_at", TS)
)
PAGE_CAPTURES = _schema(
    ("capture_id", L), ("url", S), ("fetched_at", TS), ("status", I), ("content_type", S), ("html", S)
)
SEARCH_RESPONSES = _schema(("response_id", L), ("category", S), ("fetched_at", TS), ("body", S))
DETAIL_RESPONSES = _schema(("response_id", L), ("article", S), ("fetched_at", TS), ("body", S))
TRANSLATION_CAPTURES = _schema(
    ("capture_id", L), ("src_lang", S), ("dst_lang", S), ("text", S), ("fetched_at", TS), ("html", S)
)
IMAGE_CAPTURES = _schema(("capture_id", L), ("url", S), ("fetched_at", TS), ("mime", S), ("content", BIN))

CAPTURE_TABLES: dict[str, T.StructType] = {
    "seeds": SEEDS,
    "page_captures": PAGE_CAPTURES,
    "search_responses": SEARCH_RESPONSES,
    "detail_responses": DETAIL_RESPONSES,
    "translation_captures": TRANSLATION_CAPTURES,
    "image_captures": IMAGE_CAPTURES,
}

# Columns that must be filled for a capture row to be usable (besides its id).
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "seeds": ("url", "source"),
    "page_captures": ("url", "fetched_at", "html"),
    "search_responses": ("category", "body"),
    "detail_responses": ("article", "body"),
    "translation_captures": ("src_lang", "dst_lang", "text", "html"),
    "image_captures": ("url", "content"),
}

PRODUCTS = _schema(
    ("source", S),
    ("category", S),
    ("pos", I),
    ("article", S),
    ("title", S),
    ("subtitle", S),
    ("more_details", STRINGS),
    ("materials", STRINGS),
    ("size_and_fit", S),
    ("colours", S),
    ("photos", STRINGS),
)
PRODUCT_COLUMNS = [f.name for f in PRODUCTS.fields]

REJECTS = _schema(("source", S), ("category", S), ("pos", I), ("key", S), ("reason", S))
REJECT_COLUMNS = [f.name for f in REJECTS.fields]

# Field order of the exchanged category CSV files, per shop.
CSV_FIELDS: dict[str, tuple[str, ...]] = {
    "html": ("article", "title", "subtitle", "more_details", "materials", "colours", "photos"),
    "json": ("article", "title", "subtitle", "size_and_fit", "colours", "photos"),
}
