"""Time and count windows.

Sliding windows are computed from panes: rows are first aggregated per key
and pane (a slice of width ``gcd(size, slide)``), and only the pane totals are
copied into the ``size / slide`` windows that contain them.  Spark's own
``window(ts, size, slide)`` copies every input row into each window before
aggregating (an ``Expand`` of 12 for 1 h / 5 min, 120 for 10 min / 5 s).
Window boundaries are aligned to the epoch, ``[start, end)``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.time import parse_duration
from tidewater.operators.order import (DAY_SECONDS, DEFAULT_CHUNK_ROWS, chunk_of,
                                       running_per_key, time_chunk, with_previous)
from tidewater.operators.ranking import top_n

MICROS = 1_000_000
# Leaderboards drop rare keys early where a window has at most so many starts before it ends;
# in longer ones a single pane's counts are too small to exclude much.
PRUNED_WIDTH = 24
# In longer ones, so many successive windows are filled and ranked in one place, for each of so many groups of keys.
SLICE_WINDOWS, SLICE_GROUPS = 64, 4


def _keys(keys: Sequence[str] | str | None) -> list[str]:
    if keys is None:
        return []
    return [keys] if isinstance(keys, str) else list(keys)


def _ts_from_index(index: Column, step_seconds: int) -> Column:
    return F.timestamp_micros(index * F.lit(step_seconds * MICROS))


def pane_index(ts: Column, pane_seconds: int) -> Column:
    """Index of the epoch-aligned pane holding ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(pane_seconds * MICROS)).cast("long")


def pane_seconds(size, slide) -> int:
    """Width of the panes that make up sliding windows; all window bounds are multiples of it."""
    return math.gcd(parse_duration(size), parse_duration(slide))


def sliding_window_agg(df: DataFrame, keys: Sequence[str] | str | None, ts_col: str,
                       size, slide, aggs: dict[str, tuple[str, str | None]],
                       watermark: Column | None = None) -> DataFrame:
    """Aggregate rows per key and sliding window via panes.

    ``aggs`` maps output name -> (function, column) with function ``count``,
    ``sum``, ``max`` or ``min``.  ``watermark`` optionally gives, per row, the
    watermark in force when the row arrived: the row then counts only in
    windows whose end lies after it (windows already closed miss it).
    Output: ``*keys, window_start, window_end, *aggs``.
    """
    size_s, slide_s = parse_duration(size), parse_duration(slide)
    panes = _pane_totals(df, _keys(keys), ts_col, size_s, slide_s, aggs, watermark)
    return _window_totals(panes, _keys(keys), size_s, slide_s, aggs)


def _pane_totals(df: DataFrame, keys: list[str], ts_col: str, size_s: int, slide_s: int,
                 aggs: dict[str, tuple[str, str | None]], watermark: Column | None) -> DataFrame:
    """Totals per key and pane, with the first and last window they count in: ``*keys, _pane, _lo, _hi, *aggs``."""
    pane_s = math.gcd(size_s, slide_s)
    pane = pane_index(F.col(ts_col), pane_s)
    start_s = pane * F.lit(pane_s)
    # Window k is [k*slide, k*slide + size); the pane [start, start + pane) lies in it
    # when k*slide <= start and start + pane <= k*slide + size.
    first_k = F.ceil((start_s + F.lit(pane_s - size_s)) / F.lit(slide_s)).cast("long")
    last_k = F.floor(start_s / F.lit(slide_s)).cast("long")
    if watermark is not None:
        # The row counts only in windows ending after its watermark: k*slide + size > watermark.
        open_k = F.floor((F.unix_micros(watermark) - F.lit(size_s * MICROS))
                         / F.lit(slide_s * MICROS)).cast("long") + 1
        first_k = F.greatest(first_k, open_k)
    value_cols = sorted({c for _, c in aggs.values() if c})
    pre = df.select(*keys, pane.alias("_pane"), first_k.alias("_lo"), last_k.alias("_hi"),
                    *[F.col(c) for c in value_cols])
    partial = {"count": lambda c: F.count(F.lit(1)), "sum": F.sum, "max": F.max, "min": F.min}
    panes = pre.groupBy(*keys, "_pane", "_lo", "_hi").agg(
        *[partial[f](c).alias(n) for n, (f, c) in aggs.items()])
    return panes.filter(F.col("_lo") <= F.col("_hi"))


def _window_totals(panes: DataFrame, keys: list[str], size_s: int, slide_s: int,
                   aggs: dict[str, tuple[str, str | None]], slice_col: str | None = None) -> DataFrame:
    """Pane totals copied into their windows and merged there: ``*keys, window_start, window_end, *aggs``.

    ``slice_col`` is that of ``window_slices``, whose windows are filled without another shuffle.
    """
    final = {"count": F.sum, "sum": F.sum, "max": F.max, "min": F.min}
    # Pane totals are few compared with the (key, window) rows they expand into, so
    # adaptive execution would pack them into very few tasks.  An explicit
    # repartition (never coalesced) by key and day of pane spreads the expansion,
    # and a hot key still splits across days.
    parts = int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    day_of_pane = F.floor(F.col("_pane") / F.lit(max(1, 86400 // math.gcd(size_s, slide_s))))
    # A slice's windows are filled, merged and ranked by one task, so tasks get fewer counts there.
    spread = (panes.repartition(*([4 * parts, slice_col] if slice_col else [parts, *keys, day_of_pane]))
              .withColumn("_k", F.explode(F.sequence("_lo", "_hi"))))
    out = spread.groupBy(*keys, *_keys(slice_col), "_k").agg(*[final[f](n).alias(n) for n, (f, _) in aggs.items()])
    start = _ts_from_index(F.col("_k"), slide_s)
    return out.select(*keys, start.alias("window_start"),
                      (start + F.make_dt_interval(secs=F.lit(size_s))).alias("window_end"),
                      *aggs.keys())


def tumbling_window_agg(df: DataFrame, keys: Sequence[str] | str | None, ts_col: str, size,
                        aggs: list[Column]) -> DataFrame:
    """Aggregate per key and epoch-aligned tumbling window.

    Output: ``*keys, window_start, window_end, *aggs``.
    """
    keys = _keys(keys)
    size_s = parse_duration(size)
    idx = pane_index(F.col(ts_col), size_s)
    out = df.groupBy(*keys, idx.alias("_w")).agg(*aggs)
    names = [c for c in out.columns if c not in (*keys, "_w")]
    return out.select(*keys,
                      _ts_from_index(F.col("_w"), size_s).alias("window_start"),
                      _ts_from_index(F.col("_w") + 1, size_s).alias("window_end"),
                      *names)


def sessions(df: DataFrame, keys: Sequence[str] | str, ts_col: str, gap,
             chunk_seconds: int = DAY_SECONDS) -> DataFrame:
    """Activity sessions: a new session starts where the gap to the previous row exceeds ``gap``.

    Rows exactly ``gap`` apart share a session, and a session ends ``gap``
    after its last row.  Rows are first collapsed to distinct ``(key, ts)``
    with counts, so a key's work is bounded by its distinct times; the gap
    test then runs on day chunks with the previous day's last time carried
    across, and session ids are running sums of session starts.
    Output: ``*keys, session_start, session_end, n``.
    """
    keys = _keys(keys)
    gap_s = parse_duration(gap)
    gap_us = gap_s * MICROS
    points = df.groupBy(*keys, ts_col).agg(F.count(F.lit(1)).alias("_n"))
    chunk = time_chunk(F.col(ts_col), chunk_seconds)
    with_prev = with_previous(points, keys, ts_col, chunk, [ts_col], "_prev")
    starts = with_prev.withColumn(
        "_start", (F.col("_prev").isNull()
                   | (F.unix_micros(F.col(ts_col)) - F.unix_micros(F.col(f"_prev.{ts_col}")) > gap_us)
                   ).cast("int"))
    numbered = running_per_key(starts, keys, ts_col, time_chunk(F.col(ts_col), chunk_seconds),
                               {"_sid": ("sum", "_start")})
    out = numbered.groupBy(*keys, "_sid").agg(
        F.min(ts_col).alias("session_start"), F.max(ts_col).alias("_last"),
        F.sum("_n").alias("n"))
    return out.select(*keys, "session_start",
                      (F.col("_last") + F.make_dt_interval(secs=F.lit(gap_s))).alias("session_end"),
                      "n")


def numbered(df: DataFrame, keys: Sequence[str] | str, order_col: str, out_col: str = "k",
             chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Number each key's rows 1, 2, ... in ``order_col`` order (a unique integer)."""
    return running_per_key(df, keys, order_col, chunk_of(F.col(order_col), chunk_rows),
                           {out_col: ("count", None)})


def count_windows(df: DataFrame, keys: Sequence[str] | str, order_col: str, value_col: str,
                  size: int = 3) -> DataFrame:
    """Tumbling count windows: every ``size``-th row of a key emits the sum of its group.

    An incomplete last group never emits.
    Output: ``*keys, group_no, last_<order_col>, sum_<value_col>``.
    """
    keys = _keys(keys)
    k = numbered(df, keys, order_col, "_k")
    groups = (k.withColumn("group_no", F.floor((F.col("_k") - 1) / size).cast("long") + 1)
              .groupBy(*keys, "group_no")
              .agg(F.count(F.lit(1)).alias("_n"), F.max(order_col).alias(f"last_{order_col}"),
                   F.sum(value_col).alias(f"sum_{value_col}")))
    return groups.filter(F.col("_n") == size).drop("_n")


def sliding_count_windows(df: DataFrame, keys: Sequence[str] | str, order_col: str,
                          value_col: str, size: int = 5, slide: int = 2) -> DataFrame:
    """Sliding count windows: at every ``slide``-th row, aggregate the last ``size`` rows.

    Row number ``k`` contributes to the emissions at ``k .. k+size-1`` that are
    multiples of ``slide`` and not past the key's last row, so early windows
    are short.  Output: ``*keys, k, n, sum_<value_col>``.
    """
    keys = _keys(keys)
    num = numbered(df, keys, order_col, "_k")
    first = F.ceil(F.col("_k") / slide).cast("long") * slide
    num = num.where(first <= F.col("_k") + (size - 1))  # a slide longer than the window passes rows by
    spread = num.withColumn("_emit", F.explode(F.sequence(first, F.col("_k") + (size - 1), F.lit(slide).cast("long"))))
    windows = (spread.groupBy(*keys, F.col("_emit").alias("k"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum(value_col).alias(f"sum_{value_col}"), F.max("_k").alias("_last")))
    return windows.filter(F.col("_last") == F.col("k")).drop("_last")  # else the key ended before row k


def possible_leaders(panes: DataFrame, key: str, count_col: str, width: int, n: int) -> DataFrame:
    """Pane counts without those of keys too rare for the ``n`` most frequent of any window.

    ``panes`` has ``key, _pane, _lo, _hi, count_col``: a count in each window from
    ``_lo`` to ``_hi``, at most ``width`` of them.  Windows are taken in blocks of
    ``width``.  Where ``n`` keys reach some count in one pane, they reach it in each
    of its windows, so a key with fewer in all panes of a block leads none of its
    windows.  Blocks with a window that has no such count keep all keys.
    """
    def block(k: Column) -> Column:
        return F.floor(k / F.lit(width)).cast("long")

    # The largest counts of n groups of keys belong to n different keys.
    most = panes.groupBy("_lo", "_hi", F.pmod(F.xxhash64(key), F.lit(16 * n)).alias("_group")).agg(F.max(count_col).alias("_most"))
    reached = most.groupBy("_lo", "_hi").agg(F.get(F.sort_array(F.collect_list("_most"), asc=False), F.lit(n - 1)).alias("_least"))
    least = (reached.where("_least > 1").select("_least", F.explode(F.sequence("_lo", "_hi")).alias("_k"))
             .groupBy("_k").agg(F.max("_least").alias("_least"))
             .groupBy(block(F.col("_k")).alias("_block")).agg(F.min("_least").alias("_least"), F.count(F.lit(1)).alias("_windows"))
             .where(F.col("_windows") == width).drop("_windows"))
    blocks = panes.withColumn("_block", F.explode(F.sequence(block(F.col("_lo")), block(F.col("_hi")))))
    frequent = (blocks.groupBy(F.col(key).alias("_key"), "_block").agg(F.sum(count_col).alias("_total"))
                .join(least, "_block", "left").where(F.col("_total") >= F.coalesce("_least", F.lit(0)))
                .select("_key", F.col("_block").alias("_in")))
    kept = blocks.join(frequent, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_block") == F.col("_in")))
    first = F.col("_block") * width
    return kept.select(key, "_pane", F.greatest("_lo", first).alias("_lo"), F.least("_hi", first + (width - 1)).alias("_hi"), count_col)


def window_slices(panes: DataFrame, key: str) -> DataFrame:
    """Pane counts with ``_slice``, a number for some successive windows and a group of keys.

    A count that reaches into several slices is copied to each, with ``_lo`` and ``_hi``
    cut to it.  All counts of a key in a window are in one slice, so slices can be filled
    and ranked on their own, and few of them hold leaders of the same window.
    """
    block = lambda k: F.floor(F.col(k) / F.lit(SLICE_WINDOWS)).cast("long")
    first = F.col("_block") * SLICE_WINDOWS
    return (panes.withColumn("_block", F.explode(F.sequence(block("_lo"), block("_hi"))))
            .withColumns({"_lo": F.greatest("_lo", first), "_hi": F.least("_hi", first + (SLICE_WINDOWS - 1)),
                          "_slice": F.col("_block") * SLICE_GROUPS + F.pmod(F.xxhash64(key), F.lit(SLICE_GROUPS))})
            .drop("_block"))


def sliding_top_n(df: DataFrame, key: str, ts_col: str, size, slide, n: int = 3,
                  count_col: str = "clicks", watermark: Column | None = None) -> DataFrame:
    """The ``n`` most frequent keys per sliding window, ties by key ascending.

    Up to ``PRUNED_WIDTH``, only keys that can be among them are copied into windows and ranked there.
    In windows with more panes, counts are shuffled before they are copied.
    ``watermark`` gives each row's watermark as in ``sliding_window_agg``.
    Output: ``window_start, window_end, rn, key, count_col``.
    """
    size_s, slide_s = parse_duration(size), parse_duration(slide)
    aggs = {count_col: ("count", None)}
    panes = _pane_totals(df, [key], ts_col, size_s, slide_s, aggs, watermark)
    width = math.ceil(size_s / slide_s)
    if width <= PRUNED_WIDTH:
        counts = _window_totals(possible_leaders(panes, key, count_col, width, n), [key], size_s, slide_s, aggs)
    else:
        counts = _window_totals(window_slices(panes, key), [key], size_s, slide_s, aggs, "_slice")
    ranked = top_n(counts, "window_end", [F.col(count_col).desc(), F.col(key).asc()], n)
    return ranked.select("window_start", "window_end", "rn", key, count_col)
