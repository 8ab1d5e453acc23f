"""Writing catalogue pages as individual HTML files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.chunks import page_name_col
from vitrine.sources.files import write_documents, write_line_files


def page_file_name_col(page_name):
    """A page name as a file name: ``/`` becomes ``%2F`` so every page is one file."""
    return F.replace(page_name, F.lit("/"), F.lit("%2F"))


def write_catalog_html(pages: DataFrame, root: str) -> DataFrame:
    """Write each page as ``root/<SOURCE>/<page_name>`` (UTF-8, no BOM).

    Rewriting replaces files of the same name and leaves all others. Returns
    one row per file written: source, file_name, n_bytes.
    """
    named = pages.select(
        F.upper("source").alias("folder"), page_file_name_col(F.col("page_name")).alias("file_name"), "html"
    )
    written = write_documents(named, root, "folder", "file_name", "html")
    return written.select(F.lower("folder").alias("source"), "file_name", "n_bytes")


def write_page_fragments(fragments: DataFrame, root: str) -> DataFrame:
    """Write pages given in pieces (source, category, chunk, pos, sub, frag) to the files of ``write_catalog_html``."""
    name = page_file_name_col(page_name_col(F.col("source"), F.col("category"), F.col("chunk")))
    named = fragments.select(F.upper("source").alias("folder"), name.alias("file_name"), F.struct("pos", "sub").alias("at"), "frag")
    written = write_line_files(named, root, "folder", "file_name", "at", "frag", end="")
    return written.select(F.lower("folder").alias("source"), "file_name", "n_bytes")
