import os
import tempfile

from vitrine.streaming.state_log import append_batch, read_log


def test_log_with_snapshots_reads_the_newest_row_per_key(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="vitrine-log-"), "table")
    batches = [
        [("a", 1), ("b", 1)],
        [("a", 2)],
        [("c", 3), ("b", 4)],
        [("a", 5)],
        [("d", 6)],
    ]
    expected = {}
    for batch_id, rows in enumerate(batches):
        append_batch(spark.createDataFrame(rows, "k string, v int"), batch_id, root, ["k"], compact_every=2)
        expected.update(dict(rows))
        assert {r.k: r.v for r in read_log(spark, root, ["k"]).collect()} == expected
    assert sorted(os.listdir(os.path.join(root, "snapshots"))) == ["upto=2", "upto=4"]
    # a replayed batch replaces its own rows; a snapshot left half-written is ignored
    append_batch(spark.createDataFrame([("d", 7)], "k string, v int"), 4, root, ["k"], compact_every=2)
    os.makedirs(os.path.join(root, "snapshots", "upto=9"))
    expected["d"] = 7
    assert {r.k: r.v for r in read_log(spark, root, ["k"]).collect()} == expected
