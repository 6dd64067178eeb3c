"""Keyed stateful stream operators with event-time timers.

They run with ``transformWithStateInPandas`` (RocksDB state store) in
event-time mode: readings older than the watermark are dropped by Spark
before they reach the processor, and timers fire once the watermark passes
them.  Within a micro-batch a key's rows arrive unsorted and possibly in
several chunks, so each processor gathers and sorts them first; one key's
rows of one micro-batch are a bounded amount (one sensor's readings of one
trigger interval).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import (ExpiredTimerInfo, StatefulProcessor,
                                                      StatefulProcessorHandle, TimerValues)
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from tidewater.functions.time import parse_duration

ALARM_OUTPUT = "id string, run_start timestamp, alarm_ts timestamp"
TIMER_OUTPUT = "id string, fire_ts timestamp"

_RUN_STATE = StructType([
    StructField("last_vc", DoubleType()),
    StructField("run_start_ms", LongType()),
    StructField("deadline_ms", LongType()),
    StructField("armed", BooleanType()),
])


def _ms(ts: pd.Series) -> pd.Series:
    return (pd.to_datetime(ts).astype("datetime64[us]").astype("int64") // 1000).astype("int64")


def _alarm_frame(key: str, run_start_ms: int, deadline_ms: int) -> pd.DataFrame:
    return pd.DataFrame({"id": [key], "run_start": [pd.to_datetime(run_start_ms, unit="ms")],
                         "alarm_ts": [pd.to_datetime(deadline_ms, unit="ms")]})


class RisingAlarm(StatefulProcessor):
    """Alarm when a sensor's level keeps rising for ``duration`` of event time.

    A reading not above the previous one starts a new run and re-arms the
    timer at ``ts + duration``; the first reading arms it too.  When the
    timer fires (or a later reading shows the deadline has passed) the run
    alarms once; a fired run is not re-armed by further rises.
    """

    def __init__(self, duration_ms: int):
        self.duration_ms = duration_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.run = handle.getValueState("run", _RUN_STATE)

    def handleInputRows(self, key, rows, timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        data = pd.concat(list(rows), ignore_index=True).sort_values(["ts", "line_id"])
        sensor = key[0]
        last_vc, run_start, deadline, armed = (self.run.get() if self.run.exists()
                                               else (None, None, None, False))
        out = []
        for ts_ms, vc in zip(_ms(data["ts"]), data["vc"]):
            ts_ms = int(ts_ms)
            if armed and ts_ms > deadline:
                # The deadline passed before this reading: the run alarms.
                out.append(_alarm_frame(sensor, run_start, deadline))
                self.handle.deleteTimer(deadline)
                armed = False
            if last_vc is None or vc <= last_vc:
                if armed:
                    self.handle.deleteTimer(deadline)
                run_start, deadline, armed = ts_ms, ts_ms + self.duration_ms, True
                self.handle.registerTimer(deadline)
            last_vc = float(vc)
        self.run.update((last_vc, run_start, deadline, armed))
        if out:
            yield pd.concat(out, ignore_index=True)

    def handleExpiredTimer(self, key, timerValues: TimerValues,
                           expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        if not self.run.exists():
            return
        last_vc, run_start, deadline, armed = self.run.get()
        if armed and deadline == expiredTimerInfo.getExpiryTimeInMs():
            self.run.update((last_vc, run_start, deadline, False))
            yield _alarm_frame(key[0], run_start, deadline)

    def close(self) -> None:
        pass


class KeyedTimers(StatefulProcessor):
    """Set an event-time timer ``after`` each reading; equal timers of a key fire once."""

    def __init__(self, after_ms: int):
        self.after_ms = after_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle

    def handleInputRows(self, key, rows, timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        for chunk in rows:
            for ts_ms in set(int(t) for t in _ms(chunk["ts"])):
                self.handle.registerTimer(ts_ms + self.after_ms)
        return iter([])

    def handleExpiredTimer(self, key, timerValues: TimerValues,
                           expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"id": [key[0]],
                            "fire_ts": [pd.to_datetime(expiredTimerInfo.getExpiryTimeInMs(), unit="ms")]})

    def close(self) -> None:
        pass


class CountWindows(StatefulProcessor):
    """At every ``slide``-th row of a key, put out the sum of its last ``size`` rows.

    A key's rows are numbered over all batches, and its last rows stay in the state.
    """

    def __init__(self, size: int, slide: int):
        self.size, self.slide = size, slide

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", "k long, vc array<double>")

    def handleInputRows(self, key, rows, timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        data = pd.concat(list(rows), ignore_index=True).sort_values("line_id")
        k, last = self.last.get() if self.last.exists() else (0, [])
        last, out = list(last), []
        for line_id, vc in zip(data["line_id"].tolist(), data["vc"].tolist()):
            k, last = k + 1, [*last, vc][-self.size:]
            if k % self.slide == 0:
                out.append((key[0], k, len(last), sum(last), line_id))
        self.last.update((k, last))
        if out:
            yield pd.DataFrame(out, columns=["id", "k", "n", "sum_vc", "last_line_id"])

    def close(self) -> None:
        pass


def count_windows_stream(readings: DataFrame, size: int = 5, slide: int = 2) -> DataFrame:
    """Sums over each sensor's last ``size`` readings at every ``slide``-th one; equal numbers make tumbling windows.

    Output: ``id, k`` (number of the reading), ``n, sum_vc, last_line_id``.
    """
    return readings.select("line_id", "id", "vc").groupBy("id").transformWithStateInPandas(
        CountWindows(size, slide), "id string, k long, n long, sum_vc double, last_line_id long", "Append", "None")


def rising_alarm_stream(readings: DataFrame, duration="5 seconds", delay="0 seconds") -> DataFrame:
    """Streaming rising-level alarms from typed readings (``line_id, id, ts, vc``)."""
    return (readings.select("line_id", "id", "ts", "vc").withWatermark("ts", delay)
            .groupBy("id").transformWithStateInPandas(
                RisingAlarm(parse_duration(duration) * 1000), ALARM_OUTPUT, "Append", "EventTime"))


def keyed_timers_stream(readings: DataFrame, after="1 second", delay="0 seconds") -> DataFrame:
    """Streaming per-sensor timers ``after`` each reading, one output per distinct timer."""
    return (readings.select("id", "ts").withWatermark("ts", delay)
            .groupBy("id").transformWithStateInPandas(
                KeyedTimers(parse_duration(after) * 1000), TIMER_OUTPUT, "Append", "EventTime"))


def with_event_time(df: DataFrame, ts_col: str, delay="3 seconds") -> DataFrame:
    """Declare event time: the watermark trails the largest time seen by ``delay``."""
    return df.withColumn(ts_col, F.col(ts_col).cast("timestamp")).withWatermark(
        ts_col, f"{parse_duration(delay)} seconds")
