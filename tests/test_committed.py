"""Results stored with their positions count each record once, wherever a job stops; all rows are made up for the tests."""

import os

import pytest

from tests.test_streaming import _same_rows, _stream_of
from tidewater.plans import ads
from tidewater.sinks.committed import EARLIEST, CommittedTable, queue_offsets
from tidewater.streaming import drain, jobs

RECORDS = "kafka_partition int, kafka_offset long, arrived_at timestamp, line string"
DAY = 86_400_000


def _record(part, offset, day, user, ad="7"):
    return part, offset, None, f"{1777852800000 + day * DAY} north Frostgate {user} {ad}"


BATCHES = [
    [_record(0, 0, 1, "ann"), _record(1, 0, 1, "bob"), _record(0, 1, 1, "ann")],
    [_record(0, 2, 2, "ann"), (1, 1, None, "no click"), _record(1, 2, 2, "cat")],
    [_record(0, 3, 0, "cat"), _record(2, 0, 2, "bob", "8")],  # a late click makes a person new on an earlier day
]


def _files(spark, tmp_path, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, RECORDS).coalesce(1).write.mode("overwrite").parquet(str(tmp_path / "in" / f"b{i}"))
    spark.createDataFrame(sum(batches, []), RECORDS).write.mode("overwrite").parquet(
        str(tmp_path / "data" / "ad_click_lines.parquet"))
    return _stream_of(spark, str(tmp_path / "in"), spark.createDataFrame([], RECORDS).schema)


def test_reach_goes_on_from_stored_offsets_without_a_checkpoint(spark, tmp_path):
    root = str(tmp_path / "reach")
    table = jobs.reach_table(spark, root)
    assert queue_offsets(table, "clicks", 2) == {"clicks": {0: EARLIEST, 1: EARLIEST}}
    for n in (2, 3):  # the second run has a new checkpoint and reads all again
        stream = _files(spark, tmp_path, BATCHES[:n])
        drain(jobs.start_ad_reach(stream, root, available_now=True, checkpoint=str(tmp_path / f"ckpt{n}")), 600)
        _same_rows(jobs.live_ad_reach(table), ads.ad_reach(spark, str(tmp_path / "data")))
    assert queue_offsets(table, "clicks", 4) == {"clicks": {0: 4, 1: 3, 2: 1, 3: EARLIEST}}
    assert [tuple(r) for r in table.read().where("reason IS NOT NULL").select("kafka_partition", "kafka_offset").collect()] == [(1, 1)]
    days = {(r.ad_id, r.dt.day): (r.clicks, r.users, r.new_users, r.reach) for r in jobs.live_ad_reach(table).collect()}
    assert days == {("7", 4): (1, 1, 1, 1), ("7", 5): (3, 2, 2, 3), ("7", 6): (2, 2, 0, 3), ("8", 6): (1, 1, 1, 1)}


def test_results_without_positions_do_not_count(spark, tmp_path):
    table = CommittedTable(spark, str(tmp_path), "part", "place")
    batch = spark.createDataFrame([(0, 0, "a"), (0, 1, "b")], "part int, place long, word string")

    def stops(_):
        raise RuntimeError("the job stops here")

    with pytest.raises(RuntimeError):
        table.add(batch, stops)
    # Rows whose batch stopped before its positions were written.
    batch.selectExpr("word", "'stopped' AS _commit").write.parquet(os.path.join(str(tmp_path), "results"))
    assert table.read() is None
    for _ in range(2):
        table.add(batch, lambda rows: rows.select("word"))
    assert sorted(r.word for r in table.read().collect()) == ["a", "b"]
