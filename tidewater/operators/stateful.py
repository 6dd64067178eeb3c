"""Batch forms of the stateful stream operators.

Each function computes from a whole bounded table what the streaming job
produces after consuming it, with arrival order an explicit column.  They
are aggregations and chunked window passes (see ``operators.order``); none
gathers a key's rows into a single group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.time import parse_duration
from tidewater.operators.order import (DAY_SECONDS, prefix_max_before, step_max_before, time_chunk,
                                       with_next, with_previous)
from tidewater.operators.windows import pane_index

MICROS = 1_000_000


def micro_batch_start(arrival: Column, interval) -> Column:
    """Start of the epoch-aligned micro-batch interval an arrival time falls in."""
    secs = parse_duration(interval)
    return F.timestamp_micros(pane_index(arrival, secs) * F.lit(secs * MICROS))


def first_per_key(df: DataFrame, keys: Sequence[str] | str, order: Sequence[str],
                  cols: Sequence[str]) -> DataFrame:
    """The whole earliest row per key by ``order`` (ties broken by later order columns).

    An aggregate (``min_by``) with partial aggregation before the shuffle,
    so a hot key costs one small buffer per task rather than a sort of all its rows.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    packed = F.struct(*[F.col(c) for c in cols])
    return (df.groupBy(*keys).agg(F.min_by(packed, F.struct(*[F.col(c) for c in order])).alias("_r"))
            .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols if c not in keys]))


def latest_per_key(df: DataFrame, keys: Sequence[str] | str, order: Sequence[str],
                   cols: Sequence[str]) -> DataFrame:
    """The whole latest row per key by ``order`` (last write wins)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    packed = F.struct(*[F.col(c) for c in cols])
    return (df.groupBy(*keys).agg(F.max_by(packed, F.struct(*[F.col(c) for c in order])).alias("_r"))
            .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols if c not in keys]))


def dedup_stage_counts(rows: DataFrame, batch_col: str, keys: Sequence[str]) -> DataFrame:
    """Rows surviving each stage of a per-batch dedup against earlier batches.

    Output per batch: ``n_in`` rows, ``n_new`` rows whose key had no row in an
    earlier batch, ``n_kept`` distinct keys among those.
    """
    keys = list(keys)
    per_key_batch = rows.groupBy(*keys, batch_col).agg(F.count(F.lit(1)).alias("_c"))
    first = (per_key_batch.groupBy(*keys)
             .agg(F.min(F.struct(F.col(batch_col).alias("b"), F.col("_c").alias("c"))).alias("_f")))
    new = first.groupBy(F.col("_f.b").alias(batch_col)).agg(
        F.sum("_f.c").alias("n_new"), F.count(F.lit(1)).alias("n_kept"))
    arrivals = per_key_batch.groupBy(batch_col).agg(F.sum("_c").alias("n_in"))
    return (arrivals.join(new, batch_col, "left")
            .select(batch_col, "n_in",
                    F.coalesce("n_new", F.lit(0)).cast("long").alias("n_new"),
                    F.coalesce("n_kept", F.lit(0)).cast("long").alias("n_kept")))


def ban_batches(per_batch: DataFrame, batch_col: str, count_keys: Sequence[str], user_col: str,
                threshold: int, count_col: str = "_c") -> DataFrame:
    """The batch after which the click-fraud loop bans each offender: ``user_col, _ban_batch``.

    ``per_batch`` has one count per ``count_keys`` and batch.  Before a ban
    every click of the user is accepted, so it falls in the first batch whose
    running count for some key reaches ``threshold``.
    """
    # A key's partition holds at most one row per batch.
    w = Window.partitionBy(*count_keys).orderBy(batch_col).rowsBetween(Window.unboundedPreceding, 0)
    return (per_batch.withColumn("_run", F.sum(count_col).over(w)).filter(F.col("_run") >= threshold)
            .groupBy(user_col).agg(F.min(batch_col).alias("_ban_batch")))


def blacklist_loop(clicks: DataFrame, batch_col: str, batch_end: Column, count_keys: Sequence[str],
                   user_col: str, threshold: int) -> DataFrame:
    """Users banned by the per-batch click-fraud loop, from a bounded click table.

    Each batch drops clicks of users banned in earlier batches and adds the
    rest to counts per ``count_keys``; a user is banned once any count
    reaches ``threshold`` after a batch, and the crossing batch is accepted
    whole.  Output: ``user_col, banned_after, accepted_clicks``.
    """
    per_batch = clicks.groupBy(*count_keys, batch_col).agg(F.count(F.lit(1)).alias("_c"))
    bans = ban_batches(per_batch, batch_col, count_keys, user_col, threshold)
    accepted = (clicks.join(bans, user_col)
                .filter(F.col(batch_col) <= F.col("_ban_batch"))
                .groupBy(user_col, "_ban_batch").agg(F.count(F.lit(1)).alias("accepted_clicks")))
    return accepted.select(user_col, batch_end.alias("banned_after"), "accepted_clicks")


def arrival_watermark(df: DataFrame, arrival_col: str, ts_col: str, delay, out_col: str = "watermark",
                      batch_col: str | None = None, step=None, long_steps: bool = True) -> DataFrame:
    """Watermark seen by each row: the largest event time of earlier arrivals minus ``delay``.

    Null when nothing arrived earlier.  ``arrival_col`` is a unique integer
    giving arrival order (a line id); the maximum is computed in chunks.
    With ``batch_col`` (a micro-batch number or start time) the watermark
    advances per batch instead, as a streaming query's does: a row sees the
    largest event time of all earlier batches.

    With ``step`` the watermark is rounded down to whole steps since the epoch.
    Windows whose bounds are whole steps close at the same rows then, and the
    rows need not be sorted by arrival.  Set ``long_steps`` to false where about every
    row may begin a new step.
    """
    delay_s = parse_duration(delay)
    if step is not None:
        step_s = parse_duration(step)
        late = F.col(ts_col) - F.make_dt_interval(secs=F.lit(delay_s))
        seen = step_max_before(df.withColumn("_own", pane_index(late, step_s)), arrival_col, "_own", "_seen", rare=long_steps)
        return seen.withColumn(out_col, F.timestamp_micros(F.col("_seen") * F.lit(step_s * MICROS))).drop("_own", "_seen")
    if batch_col is not None:
        per_batch = df.groupBy(batch_col).agg(F.max(ts_col).alias("_bmax"))
        # One row per micro-batch: small next to the rows themselves.
        earlier = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
        seen = per_batch.select(batch_col, F.max("_bmax").over(earlier).alias("_seen"))
        with_max = df.join(seen, batch_col, "left")
    else:
        with_max = prefix_max_before(df, arrival_col, ts_col, "_seen")
    return with_max.withColumn(out_col, F.col("_seen") - F.make_dt_interval(secs=F.lit(delay_s))) \
        .drop("_seen")


def lateness_class(window_end: Column, watermark: Column, lateness) -> Column:
    """``on_time`` if the watermark is before the window end, ``allowed`` if
    before end + lateness, else ``expired``."""
    late_s = parse_duration(lateness)
    return (F.when(watermark.isNull() | (watermark < window_end), F.lit("on_time"))
            .when(watermark < window_end + F.make_dt_interval(secs=F.lit(late_s)), F.lit("allowed"))
            .otherwise(F.lit("expired")))


def keyed_timers(df: DataFrame, key: str, ts_col: str, after) -> DataFrame:
    """Event-time timers set ``after`` each row; equal timers of a key fire once."""
    secs = parse_duration(after)
    return (df.select(key, (F.col(ts_col) + F.make_dt_interval(secs=F.lit(secs))).alias("fire_ts"))
            .distinct())


def rising_alarm(readings: DataFrame, key: str, ts_col: str, tie_col: str, value_col: str,
                 duration, chunk_seconds: int = DAY_SECONDS) -> DataFrame:
    """Alarms for levels that keep rising for ``duration`` of event time.

    Per key in ``(ts, tie)`` order a run starts at the first reading and at
    every reading not above the previous one.  A run alarms when it is the
    key's last or when the next run starts later than ``run_start + duration``
    (the armed timer fired first).  Previous and next rows are found within
    day chunks, with chunk edges carried by a small per-chunk table.
    Output: ``key, run_start, alarm_ts``.
    """
    secs = parse_duration(duration)
    chunk = time_chunk(F.col(ts_col), chunk_seconds)
    order = [ts_col, tie_col]
    prev = with_previous(readings, key, order, chunk, [value_col], "_prev")
    starts = prev.filter(F.col("_prev").isNull() | (F.col(value_col) <= F.col(f"_prev.{value_col}")))
    runs = with_next(starts.select(key, ts_col, tie_col), key, order,
                     time_chunk(F.col(ts_col), chunk_seconds), [ts_col], "_next")
    alarm_ts = F.col(ts_col) + F.make_dt_interval(secs=F.lit(secs))
    return (runs.filter(F.col("_next").isNull() | (F.col(f"_next.{ts_col}") > alarm_ts))
            .select(key, F.col(ts_col).alias("run_start"), alarm_ts.alias("alarm_ts")))


def window_firings(rows: DataFrame, keys: Sequence[str], class_col: str, order_col: str) -> DataFrame:
    """Firings of windows with allowed lateness, from rows classified by ``lateness_class``.

    A window fires once with its on-time rows (when it has any), then again
    for each allowed late row in arrival order, each time with everything
    received so far; expired rows never count.  Output: ``*keys, firing``
    (1-based), ``n`` and ``late_<order_col>`` (null for the on-time firing).
    """
    keys = list(keys)
    kept = rows.filter(F.col(class_col) != "expired")
    on_time = kept.groupBy(*keys).agg(F.count(F.when(F.col(class_col) == "on_time", 1)).alias("_n0"))
    # One window's allowed rows: the few that arrive within its lateness.
    order = Window.partitionBy(*keys).orderBy(order_col)
    late = (kept.filter(F.col(class_col) == "allowed")
            .withColumn("_j", F.row_number().over(order))
            .join(on_time, keys)
            .select(*keys, (F.col("_j") + F.when(F.col("_n0") > 0, 1).otherwise(0)).alias("firing"),
                    (F.col("_n0") + F.col("_j")).alias("n"), F.col(order_col).alias(f"late_{order_col}")))
    first = (on_time.filter(F.col("_n0") > 0)
             .select(*keys, F.lit(1).alias("firing"), F.col("_n0").alias("n"),
                     F.lit(None).cast("long").alias(f"late_{order_col}")))
    return first.unionByName(late).withColumn("firing", F.col("firing").cast("long"))
