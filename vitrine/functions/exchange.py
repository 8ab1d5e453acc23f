"""Text encodings of the exchanged product tables, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Options under which a bracketed photo list parses as a JSON array of single-quoted strings.
_PHOTO_LIST_JSON = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "allowUnquotedControlChars": "true",
}


def encode_photo_list_col(photos: Column) -> Column:
    """``['a', 'b']``: items single-quoted, ``\\`` and ``'`` escaped by a backslash; NULL stays NULL."""
    quoted = F.transform(
        photos,
        lambda x: F.concat(
            F.lit("'"), F.replace(F.replace(x, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("\\'")), F.lit("'")
        ),
    )
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def decode_photo_list_col(text: Column) -> Column:
    """Exact inverse of ``encode_photo_list_col``; ``[]`` gives an empty list."""
    return F.from_json(text, "array<string>", _PHOTO_LIST_JSON)


def csv_field_col(value: Column) -> Column:
    """One field of a ``;`` CSV record: NULL empty, '' as ``""``, quoted when it holds ``; " CR LF``."""
    needs_quotes = value.rlike('[;"\\r\\n]') | (value == "")
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(value)


def file_stem_col(category: Column) -> Column:
    """A category as a file name: ``%`` and ``/`` percent-encoded, so it stays one reversible name."""
    return F.replace(F.replace(category, F.lit("%"), F.lit("%25")), F.lit("/"), F.lit("%2F"))


def category_of_stem_col(stem: Column) -> Column:
    """Inverse of ``file_stem_col``."""
    return F.replace(F.replace(stem, F.lit("%2F"), F.lit("/")), F.lit("%25"), F.lit("%"))
