"""Live windows, sessions, deadlines and counts equal their batch forms, also when rows come late."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.test_streaming import _replay_folder, _same_rows, _stream_of
from tidewater.plans import sensors, shop, text, traffic
from tidewater.sinks.tables import KeyedTable
from tidewater.sources.files import read_table
from tidewater.streaming import drain, jobs
from tidewater.streaming.stateful import count_windows_stream
from tidewater.streaming.waiting import late_windows_stream

LINES = "line_id long, arrived_at timestamp, line string"
START = 1777852800


def _sensor_files(spark, folder, readings):
    """Made-up lines ``(sensor, second)`` in order of arrival, each a micro-batch of its own."""
    rows = [(i, dt.datetime(2026, 5, 4), f"{sensor},{START + second},{i}.5") for i, (sensor, second) in enumerate(readings)]
    rows.insert(4, (999, dt.datetime(2026, 5, 4), "no reading"))
    for i, row in enumerate(rows):
        spark.createDataFrame([row], LINES).coalesce(1).write.parquet(os.path.join(folder, f"b{i:03d}"))
    spark.createDataFrame(rows, LINES).write.parquet(os.path.join(folder, "..", "data", "sensor_lines.parquet"))
    return _stream_of(spark, folder, spark.createDataFrame([], LINES).schema)


# On time, allowed (8, 9 under watermarks of 10 and 11), first reading of its window allowed (b), expired (1, 2); the
# last reading closes all windows.
READINGS = [("a", 1), ("a", 6), ("b", 3), ("a", 13), ("a", 8), ("b", 9), ("a", 14), ("a", 9), ("a", 9), ("a", 1),
            ("b", 2), ("a", 17), ("z", 1000)]


def _rows_of(spark, stream, name, tmp_path, mode="append"):
    drain(stream.writeStream.format("memory").queryName(name).outputMode(mode)
          .option("checkpointLocation", str(tmp_path / f"{name}_ckpt")).trigger(availableNow=True).start(), 600)
    return spark.table(name)


def test_each_allowed_reading_fires_its_window_again(spark, tmp_path):
    from tidewater.operators.ingest import parse_sensor
    stream = _sensor_files(spark, str(tmp_path / "in"), READINGS)
    got = _rows_of(spark, late_windows_stream(parse_sensor(stream).rows), "firings", tmp_path)
    closed = F.col("id") != "z"
    _same_rows(got.where("firing IS NOT NULL"), sensors.sensor_window_firings(spark, str(tmp_path / "data")).where(closed))
    _same_rows(got.where("line_id IS NOT NULL"), sensors.sensor_late_rows(spark, str(tmp_path / "data")))


def test_live_sensor_job_loses_no_reading(spark, tmp_path):
    stream, root = _sensor_files(spark, str(tmp_path / "in"), READINGS), str(tmp_path / "tables")
    for _ in range(2):  # the second run finds nothing new
        drain(jobs.start_sensor_reports(stream, root, available_now=True, checkpoint=str(tmp_path / "ckpt")), 600)
    tables = jobs.sensor_tables(spark, root)
    want = sensors.sensor_live_report(spark, str(tmp_path / "data"))
    assert want.agg(F.sum(F.col("n") + F.col("expired"))).first()[0] == len(READINGS)
    _same_rows(jobs.live_sensor_report(tables), want.where("id != 'z'"))
    assert [r.line_id for r in tables["rejects"].read().collect()] == [999]


def test_late_reading_joins_two_sessions(spark, tmp_path):
    readings = [("a", 0), ("a", 3), ("a", 12), ("a", 7), ("b", 12), ("a", 30), ("z", 1000), ("z", 2000)]
    stream = _sensor_files(spark, str(tmp_path / "in"), readings)
    got = _rows_of(spark, jobs.sensor_sessions_stream(stream, delay="10 seconds"), "sessions", tmp_path).where("id != 'z'")
    _same_rows(got, sensors.sensor_sessions(spark, str(tmp_path / "data")).where("id != 'z'"))
    assert got.where("id = 'a' AND n = 4").count() == 1


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


def _replayed(spark, folder, tmp_path, table, order_col, parts=3):
    rows = read_table(spark, folder, table)
    return _stream_of(spark, _replay_folder(rows, str(tmp_path / "in"), order_col, parts), rows.schema)


@pytest.mark.parametrize("size, slide", [(3, 3), (5, 2)])
def test_count_windows_run_on_over_batches(spark, small_dir, tmp_path, size, slide):
    from tidewater.operators.ingest import parse_sensor
    readings = parse_sensor(_replayed(spark, small_dir, tmp_path, "sensor_lines", "line_id")).rows
    got = _rows_of(spark, count_windows_stream(readings, size, slide), f"counts{size}", tmp_path)
    if size == slide:
        _same_rows(got.withColumn("group_no", (F.col("k") / size).cast("long")), sensors.sensor_count_windows(spark, small_dir))
    else:
        _same_rows(got, sensors.sensor_sliding_count_windows(spark, small_dir))


def test_unique_visitors_stream(spark, tmp_path):
    # Made-up behaviour lines in time order; the last one closes all windows.
    lines = [(i, "f", f"{i * i % 23},1,1,pv,{START + i * 60}") for i in range(200)] + [(200, "f", f"1,1,1,pv,{START + 10 ** 6}")]
    df = spark.createDataFrame(lines, "line_id long, file_name string, line string")
    df.write.parquet(str(tmp_path / "data" / "behavior_lines.parquet"))
    stream = _replayed(spark, str(tmp_path / "data"), tmp_path, "behavior_lines", "line_id")
    got = _rows_of(spark, jobs.unique_visitors_stream(stream), "visitors", tmp_path)
    want = traffic.unique_visitors(spark, str(tmp_path / "data"))
    _same_rows(got, want.where(F.unix_seconds("window_end") < START + 10 ** 6))


def test_unpaid_orders_are_reported_once(spark, small_dir, tmp_path):
    stream = _replayed(spark, small_dir, tmp_path, "binlog_entries", "seq", parts=4)
    for _ in range(2):  # a restart reports nothing again
        drain(jobs.start_payment_timeouts(stream, str(tmp_path / "unpaid"), available_now=True,
                                          checkpoint=str(tmp_path / "ckpt")), 600)
    _same_rows(KeyedTable(spark, str(tmp_path / "unpaid"), ["order_id"]).read(), shop.order_payment_timeouts(spark, small_dir))


def test_word_windows_add_up_their_batches(spark, tmp_path):
    docs = [(i, f"w{i % 7} all\nw{i % 3}") for i in range(50)]  # five batches of ten documents
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "data" / "documents.parquet"))
    stream = _replayed(spark, str(tmp_path / "data"), tmp_path, "documents", "doc_id", parts=5)
    drain(jobs.start_window_word_counts(stream, str(tmp_path / "words"), available_now=True,
                                        checkpoint=str(tmp_path / "ckpt")), 600)
    got = KeyedTable(spark, str(tmp_path / "words" / "windows"), ["window_batch", "word"], "window_batch").read()
    _same_rows(got, text.word_window_counts(spark, str(tmp_path / "data"), batch_docs=10))
