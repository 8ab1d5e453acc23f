"""A table kept as a log of micro-batch changes plus periodic snapshots.

Layout under ``root``: ``log/batch=<id>/`` holds the rows a micro-batch
changed (written with overwrite, so a replayed batch replaces its own
folder), ``snapshots/upto=<id>/`` holds the whole table as of batch ``id``.
The current table is the row of the greatest order per key among the latest complete
snapshot and the log batches after it, so a read touches at most
``compact_every`` batches beyond one snapshot instead of the whole history.
A snapshot without its ``_SUCCESS`` marker (a crash while writing) is never
read; the replayed batch writes it again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.latest import latest_by_key
from vitrine.sources.files import filesystem_for

BATCH = "batch"
# Micro-batches between two snapshots.
COMPACT_EVERY = 16


def _latest_snapshot(root: str, below: int | None = None) -> int | None:
    from pyarrow import fs

    filesystem, base = filesystem_for(root)
    infos = filesystem.get_file_info(fs.FileSelector(f"{base}/snapshots", allow_not_found=True))
    done = []
    for info in infos:
        name = info.base_name
        if info.type == fs.FileType.Directory and name.startswith("upto="):
            marker = filesystem.get_file_info(f"{info.path}/_SUCCESS")
            upto = int(name.removeprefix("upto="))
            if marker.type == fs.FileType.File and (below is None or upto < below):
                done.append(upto)
    return max(done) if done else None


def read_log(
    spark: SparkSession,
    root: str,
    keys: Sequence[str],
    keep_batch: bool = False,
    snapshot_below: int | None = None,
    order: Sequence[str] = (BATCH,),
) -> DataFrame:
    """The current table: per key, the row with the greatest ``order``, by default that of the newest batch.

    ``snapshot_below`` ignores snapshots from that batch on, as a replayed
    batch must when it writes its snapshot again.
    """
    log = spark.read.parquet(f"{root}/log")
    upto = _latest_snapshot(root, snapshot_below)
    if upto is not None:
        snapshot = spark.read.parquet(f"{root}/snapshots/upto={upto}")
        log = snapshot.unionByName(log.where(F.col(BATCH) > upto))
    values = [c for c in log.columns if c not in keys and c != BATCH]
    current = latest_by_key(log, list(keys), order=order, values=[*values, BATCH])
    return current if keep_batch else current.drop(BATCH)


def append_batch(
    batch: DataFrame,
    batch_id: int,
    root: str,
    keys: Sequence[str],
    compact_every: int = COMPACT_EVERY,
    order: Sequence[str] = (BATCH,),
) -> None:
    """Log one micro-batch's changed rows; every ``compact_every`` batches, write a snapshot."""
    batch.write.mode("overwrite").parquet(f"{root}/log/{BATCH}={batch_id}")
    if compact_every and batch_id > 0 and batch_id % compact_every == 0:
        current = read_log(batch.sparkSession, root, keys, keep_batch=True, snapshot_below=batch_id, order=order)
        current.write.mode("overwrite").parquet(f"{root}/snapshots/upto={batch_id}")


def batch_rows(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """The rows one micro-batch logged."""
    return spark.read.parquet(f"{root}/log/{BATCH}={batch_id}")
