"""Session helpers: shipping the package to Python workers and shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))
_shipped: set[str] = set()


def build_session(master: str = "local[*]", app_name: str = "vitrine", shuffle_partitions: int | None = None, **conf) -> SparkSession:
    """A session tuned for the catalogue jobs; extra ``conf`` keys use dots written as ``__``."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make ``vitrine`` importable on every Python worker of this session (once)."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    folder = tempfile.mkdtemp(prefix="vitrine-pkg-")
    archive = os.path.join(folder, "vitrine.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(_PACKAGE_DIR):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(base, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(_PACKAGE_DIR)))
    sc.addPyFile(archive)
    _shipped.add(sc.applicationId)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables: ``spark.checkpoint.dir``.

    Outside local mode the setting is required; a local session without it gets
    a fresh temporary folder. A path without a scheme lies on the cluster's
    default file system, for Spark's readers and for files written by tasks.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")
        return folder if ":" in folder.split("/")[0] or default.startswith("file:") else default.rstrip("/") + folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="vitrine-shared-")
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of job ``name``."""
    folder = os.path.join(shared_dir(spark), "vitrine", name, uuid.uuid4().hex)
    return folder


def spread(df: DataFrame) -> DataFrame:
    """Give a Python-heavy step at least one input partition per core.

    A scan of a large table already has many partitions and passes through
    untouched; only an input with fewer partitions than the cluster has cores
    (a small table in one file) is spread by a round-robin repartition.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
