"""File sinks with exact names: executors write straight to shared storage.

Spark's own writers name their part files; catalogue pages and exchanged
CSV tables need names chosen by the job. Each file is written under a
temporary hidden name and then moved into place, so a retried task simply
replaces it and readers never see half a file. Paths with a scheme
(``hdfs://``, ``s3://``, ...) go through Arrow's file systems.
"""

from __future__ import annotations

import os
import uuid

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Hadoop's names of stores that Arrow knows by another name.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}

WRITTEN = T.StructType(
    [
        T.StructField("folder", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("n_lines", T.LongType()),
        T.StructField("n_bytes", T.LongType()),
    ]
)


def filesystem_for(root: str):
    """Arrow file system and base path for a local path or a URI with a scheme."""
    from pyarrow import fs

    scheme, _, rest = root.partition(":")
    if not rest or "/" in scheme or scheme == "file":
        return fs.LocalFileSystem(), os.path.abspath("/" + rest.lstrip("/") if rest else root)
    return fs.FileSystem.from_uri(f"{ARROW_SCHEMES.get(scheme, scheme)}:{rest}")


class _Output:
    """One file being written under a hidden name, moved into place on ``close``."""

    def __init__(self, filesystem, base: str, folder: str, name: str):
        self.filesystem = filesystem
        directory = f"{base}/{folder}"
        filesystem.create_dir(directory, recursive=True)
        self.final = f"{directory}/{name}"
        self.temp = f"{directory}/.{name}.{uuid.uuid4().hex}.tmp"
        self.stream = filesystem.open_output_stream(self.temp)
        self.n_lines = 0
        self.n_bytes = 0

    def write(self, data: bytes) -> None:
        self.stream.write(data)
        self.n_bytes += len(data)

    def close(self) -> None:
        self.stream.close()
        self.filesystem.move(self.temp, self.final)


def write_documents(df: DataFrame, root: str, folder: str, name: str, content: str) -> DataFrame:
    """Write each row's ``content`` (UTF-8, no BOM) as ``root/<folder>/<name>``.

    Returns one row per file: folder, file_name, n_lines (0), n_bytes. Lazy:
    files are written when the result is computed.
    """

    def write(batches):
        filesystem, base = filesystem_for(root)
        for pdf in batches:
            rows = []
            for sub, file_name, text in zip(pdf["folder"], pdf["name"], pdf["content"]):
                out = _Output(filesystem, base, sub, file_name)
                out.write((text or "").encode("utf-8"))
                out.close()
                rows.append((sub, file_name, 0, out.n_bytes))
            yield pd.DataFrame(rows, columns=[f.name for f in WRITTEN.fields])

    return df.selectExpr(f"`{folder}` AS folder", f"`{name}` AS name", f"`{content}` AS content").mapInPandas(
        write, WRITTEN
    )


def write_line_files(df: DataFrame, root: str, folder: str, name: str, order: str, line: str, end: str = "\n") -> DataFrame:
    """Write the ``line`` values of each (folder, name) as one file, in ``order``, each followed by ``end``.

    A file's rows go to one task, which streams them batch by batch in order.
    Returns one row per file: folder, file_name, n_lines, n_bytes.
    """

    def write(batches):
        filesystem, base = filesystem_for(root)
        current = None
        key = None
        for pdf in batches:
            done = []
            for sub, file_name, text in zip(pdf["folder"], pdf["name"], pdf["line"]):
                if (sub, file_name) != key:
                    if current is not None:
                        current.close()
                        done.append((key[0], key[1], current.n_lines, current.n_bytes))
                    key = (sub, file_name)
                    current = _Output(filesystem, base, sub, file_name)
                current.write((text + end).encode("utf-8"))
                current.n_lines += 1
            if done:
                yield pd.DataFrame(done, columns=[f.name for f in WRITTEN.fields])
        if current is not None:
            current.close()
            yield pd.DataFrame([(key[0], key[1], current.n_lines, current.n_bytes)], columns=[f.name for f in WRITTEN.fields])

    rows = df.selectExpr(f"`{folder}` AS folder", f"`{name}` AS name", f"`{order}` AS ord", f"`{line}` AS line")
    ordered = rows.repartition("folder", "name").sortWithinPartitions("folder", "name", "ord")
    return ordered.select("folder", "name", "line").mapInPandas(write, WRITTEN)
