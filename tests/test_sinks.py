"""Keyed tables written per micro-batch, and the text writer."""

import pytest

from tidewater.sinks.tables import (KeyedTable, append_once, increment_counters, publish_hash,
                                    replace_snapshot, upsert_table)
from tidewater.sinks.text import write_text
from tidewater.streaming.runner import drain, per_batch

SCHEMA = "day string, k string, v long"


def _rows(table):
    df = table.read()
    return sorted(tuple(r) for r in df.select("day", "k", "v").collect()) if df is not None else []


def test_upsert_replaces_and_replay_changes_nothing(spark, tmp_path):
    t = KeyedTable(spark, str(tmp_path / "t"), ["day", "k"], "day")
    assert t.read() is None
    upsert_table(t, spark.createDataFrame([("d1", "a", 1), ("d2", "b", 2)], SCHEMA), 0)
    for _ in range(2):
        upsert_table(t, spark.createDataFrame([("d1", "a", 5)], SCHEMA), 1)
    assert _rows(t) == [("d1", "a", 5), ("d2", "b", 2)]
    assert sorted(tuple(r) for r in t.read_partitions(["d2"]).select("day", "k", "v").collect()) == [("d2", "b", 2)]


def test_append_once_keeps_the_first(spark, tmp_path):
    t = KeyedTable(spark, str(tmp_path / "t"), ["day", "k"], "day")
    append_once(t, spark.createDataFrame([("d1", "a", 1)], SCHEMA), 0)
    append_once(t, spark.createDataFrame([("d1", "a", 7), ("d1", "c", 3)], SCHEMA), 1)
    assert _rows(t) == [("d1", "a", 1), ("d1", "c", 3)]


def test_counters_add_once_per_batch(spark, tmp_path):
    t = KeyedTable(spark, str(tmp_path / "t"), ["day", "k"], "day")
    batch = spark.createDataFrame([("d1", "a", 2)], "day string, k string, n long")
    increment_counters(t, batch, 0)
    increment_counters(t, batch, 1)
    increment_counters(t, batch, 1)
    assert [tuple(r) for r in t.read().select("day", "k", "n").collect()] == [("d1", "a", 4)]


def test_hash_and_snapshot(spark, tmp_path):
    h = KeyedTable(spark, str(tmp_path / "h"), ["key", "field"])
    df = spark.createDataFrame([("top:d1", "north", "[1]")], "k string, f string, v string")
    publish_hash(h, df, 0, "k", "f", "v")
    publish_hash(h, spark.createDataFrame([("top:d1", "north", "[2]")], "k string, f string, v string"), 1,
                 "k", "f", "v")
    assert [tuple(r) for r in h.read().collect()] == [("top:d1", "north", "[2]")]
    s = KeyedTable(spark, str(tmp_path / "s"), ["day", "k"])
    replace_snapshot(s, spark.createDataFrame([("d1", "a", 1)], SCHEMA), 0)
    replace_snapshot(s, spark.createDataFrame([], SCHEMA), 1)
    assert s.read().count() == 0


def test_new_checkpoint_goes_on_with_the_table(spark, tmp_path):
    """Batch numbers start at 0 again, and both streams' rows count."""
    rows, counts = KeyedTable(spark, str(tmp_path / "rows"), ["k"]), KeyedTable(spark, str(tmp_path / "counts"), ["k"])
    schema = "k string, n long"

    def step(batch, batch_id):
        upsert_table(rows, batch, batch_id)
        increment_counters(counts, batch, batch_id)
        increment_counters(counts, batch, batch_id)  # as after a stop between writing and committing

    for run, data in enumerate([[("a", 1), ("b", 1)], [("b", 2), ("c", 2)]]):
        source = str(tmp_path / f"in{run}")
        spark.createDataFrame(data, schema).write.parquet(source)
        drain(per_batch(spark.readStream.schema(schema).parquet(source), f"run{run}", step, available_now=True,
                        checkpoint=str(tmp_path / f"ckpt{run}")), 600)
    assert {tuple(r) for r in rows.read().collect()} == {("a", 1), ("b", 2), ("c", 2)}
    assert {tuple(r) for r in counts.read().collect()} == {("a", 1), ("b", 3), ("c", 2)}


def test_failed_read_is_no_empty_table(spark, tmp_path, monkeypatch):
    t = KeyedTable(spark, str(tmp_path / "t"), ["day", "k"], "day")
    upsert_table(t, spark.createDataFrame([("d1", "a", 1)], SCHEMA), 0)
    monkeypatch.setattr(type(spark.read), "parquet", lambda *a, **b: (_ for _ in ()).throw(OSError("timed out")))
    with pytest.raises(OSError):
        t.read()


def test_reading_a_day_leaves_other_partitions_alone(spark, tmp_path):
    t = KeyedTable(spark, str(tmp_path / "t"), ["day", "k"], "day")
    upsert_table(t, spark.createDataFrame([("d1", "a", 1), ("d2", "b", 2)], SCHEMA), 0)
    plan = t.read_partitions(["d2"])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "_part" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_null_and_changing_partitions(spark, tmp_path):
    t = KeyedTable(spark, str(tmp_path / "t"), ["k"], "day")
    upsert_table(t, spark.createDataFrame([(None, "a", 1), ("d1", "b", 1)], SCHEMA), 0)
    upsert_table(t, spark.createDataFrame([("d2", "b", 2)], SCHEMA), 1)
    rows = {tuple(r) for r in t.read().select("day", "k", "v").collect()}
    assert rows == {(None, "a", 1), ("d2", "b", 2)}
    whole = KeyedTable(spark, str(tmp_path / "whole"), ["k"], "day")
    replace_snapshot(whole, spark.createDataFrame([(None, "a", 1), ("d1", "b", 1)], SCHEMA), 0)
    replace_snapshot(whole, spark.createDataFrame([("d3", "c", 3)], SCHEMA), 1)
    assert _rows(whole) == [("d3", "c", 3)]


def test_word_count_lines(spark, tmp_path):
    write_text(spark.createDataFrame([("a", 2)], "word string, n long"), str(tmp_path / "out"))
    assert [r.value for r in spark.read.text(str(tmp_path / "out")).collect()] == ["(a,2)"]
