"""Sensor jobs: parsing, event-time and arrival-time windows, sessions, late
data, timers, running and count-window aggregates, rising-level alarms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import parse_duration
from tidewater.operators.ingest import Parsed, parse_sensor
from tidewater.operators.order import chunk_of, DEFAULT_CHUNK_ROWS, running_per_key
from tidewater.operators.stateful import (arrival_watermark, keyed_timers, lateness_class,
                                          rising_alarm, window_firings)
from tidewater.operators.windows import (count_windows, pane_index, sessions,
                                         sliding_count_windows, sliding_window_agg,
                                         tumbling_window_agg)
from tidewater.sources.files import read_table

MICROS = 1_000_000


def sensor(spark: SparkSession, data_dir: str) -> Parsed:
    """Parsed sensor lines (rows and rejects)."""
    return parse_sensor(read_table(spark, data_dir, "sensor_lines"))


def ingest_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings: ``line_id, id, ts, vc, arrived_at``."""
    return sensor(spark, data_dir).rows


def ingest_sensor_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed sensor lines with line id and reason."""
    return sensor(spark, data_dir).rejects


def _window_bounds(df: DataFrame, ts_col: str, size_s: int) -> DataFrame:
    idx = pane_index(F.col(ts_col), size_s)
    return (df.withColumn("window_start", F.timestamp_micros(idx * F.lit(size_s * MICROS)))
            .withColumn("window_end", F.timestamp_micros((idx + 1) * F.lit(size_s * MICROS))))


def sensor_tumbling(spark: SparkSession, data_dir: str, size="5 seconds") -> DataFrame:
    """Readings per sensor and tumbling event-time window: ``id, window_start, window_end, n, sum_vc``."""
    return tumbling_window_agg(ingest_sensor(spark, data_dir), "id", "ts", size,
                               [F.count(F.lit(1)).alias("n"), F.sum("vc").alias("sum_vc")])


def sensor_sliding(spark: SparkSession, data_dir: str, size="5 seconds", slide="2 seconds") -> DataFrame:
    """Readings per sensor and sliding event-time window: ``id, window_start, window_end, n``."""
    return sliding_window_agg(ingest_sensor(spark, data_dir), "id", "ts", size, slide,
                              {"n": ("count", None)})


def sensor_arrival_tumbling(spark: SparkSession, data_dir: str, size="3 seconds") -> DataFrame:
    """Readings per sensor and tumbling arrival-time window: ``id, window_start, window_end, n, sum_vc``."""
    return tumbling_window_agg(ingest_sensor(spark, data_dir), "id", "arrived_at", size,
                               [F.count(F.lit(1)).alias("n"), F.sum("vc").alias("sum_vc")])


def sensor_arrival_sliding(spark: SparkSession, data_dir: str, size="5 seconds", slide="2 seconds"
                           ) -> DataFrame:
    """Readings per sensor and sliding arrival-time window: ``id, window_start, window_end, n, sum_vc``."""
    return sliding_window_agg(ingest_sensor(spark, data_dir), "id", "arrived_at", size, slide,
                              {"n": ("count", None), "sum_vc": ("sum", "vc")})


def sensor_sessions(spark: SparkSession, data_dir: str, gap="5 seconds") -> DataFrame:
    """Activity sessions per sensor: ``id, session_start, session_end, n``."""
    return sessions(ingest_sensor(spark, data_dir), "id", "ts", gap)


def _classified(spark: SparkSession, data_dir: str, size, delay, lateness) -> DataFrame:
    rows = ingest_sensor(spark, data_dir)
    marked = arrival_watermark(rows, "line_id", "ts", delay)
    windowed = _window_bounds(marked, "ts", parse_duration(size))
    return windowed.withColumn("lateness", lateness_class(F.col("window_end"), F.col("watermark"),
                                                          lateness))


def sensor_window_contents(spark: SparkSession, data_dir: str, size="5 seconds", delay="3 seconds"
                           ) -> DataFrame:
    """Every on-time reading of each sensor window, sorted: ``id, window_start, window_end, readings``.

    A reading is on time when the watermark of earlier arrivals has not
    passed its window end; later readings are dropped.  A window's list holds
    one sensor's readings of ``size`` seconds.
    """
    rows = _classified(spark, data_dir, size, delay, 0).filter(F.col("lateness") == "on_time")
    return rows.groupBy("id", "window_start", "window_end").agg(
        F.array_sort(F.collect_list(F.struct(F.unix_seconds("ts").alias("ts"), F.col("vc").alias("vc"))))
        .alias("readings"))


def sensor_window_lateness(spark: SparkSession, data_dir: str, size="5 seconds", delay="3 seconds",
                           lateness="2 seconds") -> DataFrame:
    """Window counts with allowed lateness: ``id, window_start, window_end, n_on_time, n_final``."""
    rows = _classified(spark, data_dir, size, delay, lateness).filter(F.col("lateness") != "expired")
    return rows.groupBy("id", "window_start", "window_end").agg(
        F.count(F.when(F.col("lateness") == "on_time", 1)).alias("n_on_time"),
        F.count(F.lit(1)).alias("n_final"))


def sensor_window_firings(spark: SparkSession, data_dir: str, size="5 seconds", delay="3 seconds",
                          lateness="2 seconds") -> DataFrame:
    """Every firing of each sensor window under allowed lateness.

    A window fires once when the watermark passes its end, holding its
    on-time readings, and again for each allowed late reading, each time
    with everything received so far.  Output: ``id, window_start,
    window_end, firing`` (1-based), ``n`` (readings in that firing) and
    ``late_line_id`` (the reading that caused a refire; null for the first).
    """
    rows = _classified(spark, data_dir, size, delay, lateness)
    return window_firings(rows, ["id", "window_start", "window_end"], "lateness", "line_id")


def sensor_live_report(spark: SparkSession, data_dir: str, size="5 seconds", delay="3 seconds",
                       lateness="2 seconds") -> DataFrame:
    """What the live sensor job has reported of each window in the end, and what came too late for it.

    Output: ``id, window_start, n, avg_vc, max_vc, reports, expired``.  A window is
    reported once for its on-time readings and again for each allowed late one;
    ``n`` and ``expired`` of all windows add up to the valid readings.
    """
    rows = _classified(spark, data_dir, size, delay, lateness)
    kind, level = F.col("lateness"), F.when(F.col("lateness") != "expired", F.col("vc"))
    on_time = F.max(F.when(kind == "on_time", 1).otherwise(0))
    return rows.groupBy("id", "window_start").agg(
        F.count(level).alias("n"), F.avg(level).alias("avg_vc"), F.max(level).alias("max_vc"),
        (on_time + F.count(F.when(kind == "allowed", 1))).alias("reports"),
        F.count(F.when(kind == "expired", 1)).alias("expired"))


def sensor_late_rows(spark: SparkSession, data_dir: str, size="5 seconds", delay="3 seconds",
                     lateness="2 seconds") -> DataFrame:
    """Readings that arrive after their window expired: ``line_id, id, ts, vc, window_end``."""
    rows = _classified(spark, data_dir, size, delay, lateness).filter(F.col("lateness") == "expired")
    return rows.select("line_id", "id", "ts", "vc", "window_end")


def sensor_keyed_timers(spark: SparkSession, data_dir: str, after="1 second") -> DataFrame:
    """Distinct per-sensor timers ``after`` each reading: ``id, fire_ts``."""
    return keyed_timers(ingest_sensor(spark, data_dir), "id", "ts", after)


def sensor_rising_alarm(spark: SparkSession, data_dir: str, duration="5 seconds") -> DataFrame:
    """Alarms for levels rising for ``duration``: ``id, run_start, alarm_ts``."""
    return rising_alarm(ingest_sensor(spark, data_dir), "id", "ts", "line_id", "vc", duration)


def sensor_running_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sum and maximum per sensor in arrival order: ``line_id, id, running_sum, running_max``."""
    rows = ingest_sensor(spark, data_dir)
    out = running_per_key(rows, "id", "line_id", chunk_of(F.col("line_id"), DEFAULT_CHUNK_ROWS),
                          {"running_sum": ("sum", "vc"), "running_max": ("max", "vc")})
    return out.select("line_id", "id", "running_sum", "running_max")


def sensor_count_windows(spark: SparkSession, data_dir: str, size: int = 3) -> DataFrame:
    """Tumbling count windows per sensor: ``id, group_no, last_line_id, sum_vc``."""
    return count_windows(ingest_sensor(spark, data_dir), "id", "line_id", "vc", size)


def sensor_sliding_count_windows(spark: SparkSession, data_dir: str, size: int = 5, slide: int = 2
                                 ) -> DataFrame:
    """Sliding count windows per sensor: ``id, k, n, sum_vc``."""
    return sliding_count_windows(ingest_sensor(spark, data_dir), "id", "line_id", "vc", size, slide)


def sensor_average_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean level per sensor: ``id, n, avg_vc`` (null, never NaN, without values)."""
    rows = ingest_sensor(spark, data_dir)
    return rows.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.avg("vc").alias("avg_vc"))
