"""Keyed stream operators that also wait for late rows.

Spark drops a row that is older than the watermark before any operator sees it.
Here the declared delay is so long that none ever is; the operators take the
watermark forward again by the same time and decide themselves what is late.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import (ExpiredTimerInfo, StatefulProcessor, StatefulProcessorHandle,
                                                      TimerValues)

from tidewater.functions.time import parse_duration

HELD_DAYS = 3650
HELD = HELD_DAYS * 86_400_000


def _times(column: pd.Series) -> list[int | None]:
    """Milliseconds of a column of times."""
    times = pd.to_datetime(column)
    values = times.astype("datetime64[ms]").astype("int64").tolist()
    return [None if missing else ms for ms, missing in zip(values, times.isna())]


def _time(ms: int | None) -> pd.Timestamp | None:
    return None if ms is None else pd.Timestamp(ms, unit="ms")


class _Waiting(StatefulProcessor):
    """Timers and a watermark that trails the latest time of earlier batches by ``delay``."""

    output: list[str]

    def __init__(self, delay):
        self.delay = parse_duration(delay) * 1000

    def watermark(self, timer_values: TimerValues) -> int:
        return timer_values.getCurrentWatermarkInMs() + HELD - self.delay

    def wake_at(self, ms: int) -> None:
        """Call the timer handler once the watermark has reached ``ms``."""
        self.handle.registerTimer(ms + self.delay - HELD)

    def frame(self, rows: list[tuple]) -> Iterator[pd.DataFrame]:
        if rows:
            yield pd.DataFrame(rows, columns=self.output).astype(object)

    def close(self) -> None:
        pass


class LateWindows(_Waiting):
    """Tumbling windows that fire when the watermark passes them, and again for each allowed late reading.

    A reading that comes after its window expired is put out by itself.
    """

    output = ["id", "window_start", "window_end", "firing", "n", "sum_vc", "max_vc", "late_line_id",
              "line_id", "ts", "vc"]
    schema = ("id string, window_start timestamp, window_end timestamp, firing long, n long, sum_vc double, "
              "max_vc double, late_line_id long, line_id long, ts timestamp, vc double")

    def __init__(self, size, delay, lateness):
        super().__init__(delay)
        self.size, self.lateness = parse_duration(size) * 1000, parse_duration(lateness) * 1000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.windows = handle.getMapState("windows", "start long", "fired long, n long, sum_vc double, max_vc double")

    def _firing(self, sensor: str, start: int, held: tuple, late_line_id: int | None = None) -> tuple:
        fired, n, total, most = held
        return (sensor, _time(start), _time(start + self.size), fired, n, total, most, late_line_id, None, None, None)

    def handleInputRows(self, key, rows, timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        data = pd.concat(list(rows), ignore_index=True).sort_values("line_id")
        now, out, held = self.watermark(timerValues), [], {}
        for line_id, ms, vc in zip(data["line_id"].tolist(), _times(data["ts"]), data["vc"].tolist()):
            start = ms - ms % self.size
            end = start + self.size
            if now >= end + self.lateness:
                out.append((key[0], _time(start), _time(end), *[None] * 5, line_id, _time(ms), vc))
                continue
            if start not in held:
                if self.windows.containsKey((start,)):
                    held[start] = self.windows.getValue((start,))
                else:
                    held[start] = (0, 0, 0.0, vc)
                    self.wake_at(end)
                    self.wake_at(end + self.lateness)
            fired, n, total, most = held[start]
            if now >= end:
                if not fired and n:  # the window closed just now, before its timer was called
                    fired = 1
                    out.append(self._firing(key[0], start, (fired, n, total, most)))
                fired += 1
            held[start] = fired, n + 1, total + vc, max(most, vc)
            if now >= end:
                out.append(self._firing(key[0], start, held[start], line_id))
        for start, value in held.items():
            self.windows.updateValue((start,), value)
        yield from self.frame(out)

    def handleExpiredTimer(self, key, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        now, out = self.watermark(timerValues), []
        for (start,), (fired, n, total, most) in list(self.windows.iterator()):
            if now >= start + self.size and not fired:
                self.windows.updateValue((start,), (1, n, total, most))
                out.append(self._firing(key[0], start, (1, n, total, most)))
            if now >= start + self.size + self.lateness:
                self.windows.removeKey((start,))
        yield from self.frame(out)


class Deadlines(_Waiting):
    """Orders that are neither paid nor deleted when their deadline passes, each put out once.

    A payment that comes after that puts the order out again, with its time.
    """

    output = ["order_id", "user_id", "amount", "due_at", "paid_at"]
    schema = "order_id string, user_id string, amount decimal(18,2), due_at timestamp, paid_at timestamp"

    def __init__(self, delay, keep):
        super().__init__(delay)
        self.keep = parse_duration(keep) * 1000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.orders = handle.getValueState(
            "order", "user_id string, amount decimal(18,2), due long, paid long, deleted long, reported boolean")

    def handleInputRows(self, key, rows, timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        data = pd.concat(list(rows), ignore_index=True).sort_values(["seq", "row_no"])
        user, amount, due, paid, deleted, reported = (self.orders.get() if self.orders.exists()
                                                      else (None, None, None, None, None, False))
        out, at, dues = [], _times(data["exec_ts"]), _times(data["due_at"])
        for i, kind in enumerate(data["kind"]):
            if kind == "order" and due is None and dues[i] is not None:
                user, amount, due = data["user_id"][data.index[i]], data["amount"][data.index[i]], dues[i]
                self.wake_at(due)
                self.wake_at(due + self.keep)
            elif kind == "payment" and (paid is None or at[i] < paid):
                paid = at[i]
                if reported:
                    out.append((key[0], user, amount, _time(due), _time(paid)))
            elif kind == "deletion":
                deleted = at[i] if deleted is None else min(deleted, at[i])
        self.orders.update((user, amount, due, paid, deleted, reported))
        yield from self.frame(out)

    def handleExpiredTimer(self, key, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        if not self.orders.exists():
            return
        user, amount, due, paid, deleted, reported = self.orders.get()
        settled = min(ms for ms in (paid, deleted, due + 1) if ms is not None) <= due
        if not reported and not settled:
            self.orders.update((user, amount, due, paid, deleted, True))
            yield from self.frame([(key[0], user, amount, _time(due), _time(paid))])
        if self.watermark(timerValues) >= due + self.keep:
            self.orders.clear()


def _run(rows: DataFrame, time_column: str, key: str, processor: _Waiting) -> DataFrame:
    held = rows.withWatermark(time_column, f"{HELD_DAYS} days")
    return held.groupBy(key).transformWithStateInPandas(processor, processor.schema, "Append", "EventTime")


def late_windows_stream(readings: DataFrame, size="5 seconds", delay="3 seconds", lateness="2 seconds") -> DataFrame:
    """Firings of sensor windows, and expired readings (those with ``line_id``), from ``line_id, id, ts, vc``."""
    return _run(readings.select("line_id", "id", "ts", "vc"), "ts", "id", LateWindows(size, delay, lateness))


def payment_timeouts_stream(fates: DataFrame, delay="0 seconds", keep="7 days") -> DataFrame:
    """Unpaid orders, from orders, payments and deletions.

    ``keep`` is how long after its deadline an order may still be paid or delivered again.
    """
    return _run(fates, "exec_ts", "order_id", Deadlines(delay, keep)).withColumn("user_id", F.nullif("user_id", F.lit("")))
