"""Order-dependent computations that stay distributed.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task, and an un-partitioned window sends the whole table to one task.
The helpers here split the order axis into chunks instead:

* rows are windowed within ``(key, chunk)`` partitions, whose size is bounded
  by the chunk width when the order column is a unique integer (line ids,
  document ids) or by the span of a day when it is a time;
* a small per-chunk summary table (one row per key and chunk) carries what
  crosses chunk boundaries: prefix counts, sums, maxima, or the last row;
* the summary is joined back on ``(key, chunk)``; adaptive execution
  broadcasts it at run time when its measured size allows, and otherwise
  uses a shuffle join.

So a key holding a third of all rows still spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default chunk width for unique integer order columns (rows per chunk at most).
DEFAULT_CHUNK_ROWS = 1 << 20
# Chunk width for time order columns, in seconds.
DAY_SECONDS = 86400


def _cols(names: Sequence[str] | str) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def chunk_of(order: Column, width: int) -> Column:
    """Chunk number of an integer order value."""
    return F.floor(order / F.lit(width)).cast("long")


def time_chunk(ts: Column, seconds: int = DAY_SECONDS) -> Column:
    """Chunk number of a timestamp (days by default)."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def prefix_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
                      chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over all rows with a smaller ``order_col``.

    Null for the first row.  This is the watermark a row sees when the rows
    arrive in ``order_col`` order and the watermark is the largest event time
    seen so far.  ``order_col`` must be a unique integer (for example a line id).
    """
    chunked = df.withColumn("_chunk", chunk_of(F.col(order_col), chunk_rows))
    inside = Window.partitionBy("_chunk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    windowed = chunked.withColumn("_inside", F.max(value_col).over(inside))
    per_chunk = windowed.groupBy("_chunk").agg(F.max(value_col).alias("_cmax"))
    # One row per chunk: a small table even at large scale.
    earlier = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = per_chunk.select("_chunk", F.max("_cmax").over(earlier).alias("_before"))
    return (windowed
            .join(before, "_chunk", "left")
            .withColumn(out_col, F.greatest("_inside", "_before"))
            .drop("_chunk", "_inside", "_before"))


def step_max_before(df: DataFrame, order_col: str, step_col: str, out_col: str,
                    chunk_rows: int = 1 << 12, rare: bool = True) -> DataFrame:
    """As ``prefix_max_before``, for an integer ``step_col`` that rarely reaches a new maximum.

    The rows stay where they are: the places at which the maximum rises are found
    by aggregation and looked up for each row.  That table has a few rows per chunk
    and one per rise, for event times one per step of time at most.  Where rises are not
    ``rare``, it grows with the rows and is only broadcast if Spark finds it small.
    """
    chunked = df.withColumn("_chunk", chunk_of(F.col(order_col), chunk_rows))
    firsts = chunked.groupBy("_chunk", F.col(step_col).alias("_step")).agg(F.min(order_col).alias("_after"))
    higher = Window.partitionBy("_chunk").orderBy(F.desc("_step")).rowsBetween(Window.unboundedPreceding, -1)
    rises = (firsts.withColumn("_until", F.coalesce(F.min("_after").over(higher), F.lit((1 << 63) - 1)))
             .where(F.col("_after") < F.col("_until")))
    per_chunk = rises.groupBy("_chunk").agg(F.collect_list(F.struct("_after", "_until", "_step")).alias("_rises"),
                                            F.min("_after").alias("_first"), F.max("_step").alias("_cmax"))
    # One row per chunk: a small table even at large scale.
    earlier = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    # A chunk's first row sees only earlier chunks.
    start = F.struct(F.lit(-1 << 63).alias("_after"), F.col("_first").alias("_until"), F.lit(None).cast("long").alias("_step"))
    seen = (per_chunk.withColumn("_before", F.max("_cmax").over(earlier))
            .select("_chunk", "_before", F.inline(F.concat(F.array(start), "_rises")))
            .select(F.col("_chunk").alias("_in"), "_after", "_until", F.greatest("_before", "_step").alias(out_col)))
    place = ((F.col("_chunk") == F.col("_in")) & (F.col(order_col) > F.col("_after"))
             & (F.col(order_col) <= F.col("_until")))
    return chunked.join(F.broadcast(seen) if rare else seen, place, "left").drop("_chunk", "_in", "_after", "_until")


def running_per_key(df: DataFrame, keys: Sequence[str] | str, order_cols: Sequence[str] | str,
                    chunk: Column, aggs: dict[str, tuple[str, str | None]],
                    chunk_parts: int | None = None) -> DataFrame:
    """Running aggregates per key, up to and including each row, in ``order_cols`` order.

    ``aggs`` maps output name -> (function, input column) with function one of
    ``count``, ``sum``, ``max``, ``min`` (``count`` takes ``None``).  ``chunk``
    must be non-decreasing along the order within a key.

    Rows are shuffled by key and chunk.  Where ``df`` was made from rows that had
    been repartitioned by ``chunk`` into ``chunk_parts`` partitions, they stay there,
    and only one row per key and chunk is shuffled.
    """
    keys, order_cols = _cols(keys), _cols(order_cols)
    fn = {"count": F.count, "sum": F.sum, "max": F.max, "min": F.min}
    chunked = df.withColumn("_chunk", chunk)
    inside = (Window.partitionBy(*keys, "_chunk").orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, 0))
    summary_aggs, merge = [], []
    out = chunked
    for name, (func, col) in aggs.items():
        src = F.lit(1) if func == "count" else F.col(col)
        out = out.withColumn(f"_in_{name}", fn[func](src).over(inside))
        summary_aggs.append(fn[func](src).alias(f"_c_{name}"))
        merge.append((name, func))
    # Summarise the windowed rows: they are already partitioned by (key, chunk),
    # so this needs no second scan of the input and no extra exchange.
    per_chunk = out.groupBy(*keys, "_chunk").agg(*summary_aggs)
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix_fn = {"count": F.sum, "sum": F.sum, "max": F.max, "min": F.min}
    prefix = per_chunk.select(*keys, "_chunk", *[
        prefix_fn[func](f"_c_{name}").over(earlier).alias(f"_p_{name}") for name, func in merge])
    if chunk_parts is not None:
        return _running_in_place(chunked, prefix, keys, order_cols, aggs, chunk_parts)
    out = out.join(prefix, [*keys, "_chunk"], "left")
    for name, func in merge:
        inside_col, before_col = F.col(f"_in_{name}"), F.col(f"_p_{name}")
        if func in ("count", "sum"):
            value = F.when(before_col.isNull(), inside_col).otherwise(inside_col + before_col)
        elif func == "max":
            value = F.greatest(inside_col, before_col)
        else:
            value = F.least(inside_col, before_col)
        out = out.withColumn(name, value)
    drop = ["_chunk"] + [f"_in_{n}" for n, _ in merge] + [f"_p_{n}" for n, _ in merge]
    return out.drop(*drop)


def _running_in_place(chunked: DataFrame, prefix: DataFrame, keys: list[str], order_cols: list[str],
                      aggs: dict[str, tuple[str, str | None]], chunk_parts: int) -> DataFrame:
    """``running_per_key`` for rows that lie by chunk.

    ``prefix`` has what each key brings from earlier chunks.  It goes ahead of the
    key's rows as one more row, without a place in the order: a join would shuffle
    all rows by key and chunk.
    """
    fn = {"count": F.sum, "sum": F.sum, "max": F.max, "min": F.min}
    names = [*keys, *[c for c in chunked.columns if c not in (*keys, "_chunk")]]
    values = [(F.lit(1).cast("long") if func == "count" else F.col(col)).alias(f"_p_{name}")
              for name, (func, col) in aggs.items()]
    # With the order columns in a struct, Spark knows the partitioning by _chunk alone and keeps it over the union.
    own = chunked.select("_chunk", *[c for c in names if c not in order_cols], F.struct(*order_cols).alias("_at"), *values)
    # A key's first chunk has nothing before it; null keys equal none of earlier chunks.
    before = (prefix.dropna("all", subset=[f"_p_{name}" for name in aggs]).dropna(subset=keys)
              .repartition(chunk_parts, "_chunk"))
    inside = Window.partitionBy(*keys, "_chunk").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    rows = own.unionByName(before, allowMissingColumns=True).withColumns(
        {name: fn[func](f"_p_{name}").over(inside) for name, (func, _) in aggs.items()})
    return rows.where("_at IS NOT NULL").select(
        *[F.col(f"_at.{c}") if c in order_cols else F.col(c) for c in names], *aggs)


def with_previous(df: DataFrame, keys: Sequence[str] | str, order_cols: Sequence[str] | str,
                  chunk: Column, carry: Sequence[str], out_col: str = "prev") -> DataFrame:
    """Add ``out_col``: a struct of ``carry`` columns of the previous row of the key.

    Rows are ordered by ``order_cols``; ``chunk`` must be non-decreasing along
    that order.  Null for a key's first row.
    """
    keys, order_cols = _cols(keys), _cols(order_cols)
    chunked = df.withColumn("_chunk", chunk)
    packed = F.struct(*[F.col(c) for c in carry])
    inside = Window.partitionBy(*keys, "_chunk").orderBy(*order_cols)
    windowed = chunked.withColumn("_lag", F.lag(packed).over(inside))
    last = (windowed.groupBy(*keys, "_chunk")
            .agg(F.max_by(packed, F.struct(*order_cols)).alias("_last")))
    over_chunks = Window.partitionBy(*keys).orderBy("_chunk")
    boundary = last.select(*keys, "_chunk", F.lag("_last").over(over_chunks).alias("_edge"))
    return (windowed
            .join(boundary, [*keys, "_chunk"], "left")
            .withColumn(out_col, F.coalesce("_lag", "_edge"))
            .drop("_chunk", "_lag", "_edge"))


def with_next(df: DataFrame, keys: Sequence[str] | str, order_cols: Sequence[str] | str,
              chunk: Column, carry: Sequence[str], out_col: str = "next") -> DataFrame:
    """Add ``out_col``: a struct of ``carry`` columns of the next row of the key (null for the last)."""
    keys, order_cols = _cols(keys), _cols(order_cols)
    chunked = df.withColumn("_chunk", chunk)
    packed = F.struct(*[F.col(c) for c in carry])
    inside = Window.partitionBy(*keys, "_chunk").orderBy(*order_cols)
    windowed = chunked.withColumn("_lead", F.lead(packed).over(inside))
    first = (windowed.groupBy(*keys, "_chunk")
             .agg(F.min_by(packed, F.struct(*order_cols)).alias("_first")))
    over_chunks = Window.partitionBy(*keys).orderBy("_chunk")
    boundary = first.select(*keys, "_chunk", F.lead("_first").over(over_chunks).alias("_edge"))
    return (windowed
            .join(boundary, [*keys, "_chunk"], "left")
            .withColumn(out_col, F.coalesce("_lead", "_edge"))
            .drop("_chunk", "_lead", "_edge"))


def positions(df: DataFrame, order_col: str, out_col: str = "position",
              chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """0-based position of each row in ``order_col`` order (a unique integer column).

    Equivalent to ``row_number() - 1`` over the whole table, computed from
    per-chunk counts and their prefix sums instead of one global sort.
    """
    chunked = df.withColumn("_chunk", chunk_of(F.col(order_col), chunk_rows))
    counts = chunked.groupBy("_chunk").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_chunk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_chunk").orderBy(order_col)
    return (chunked.withColumn("_rn", F.row_number().over(inside))
            .join(offsets, "_chunk", "left")
            .withColumn(out_col, (F.col("_off") + F.col("_rn") - 1).cast("long"))
            .drop("_chunk", "_rn", "_off"))


def ranked(df: DataFrame, score_col: str, tie_col: str, out_col: str = "rn",
           buckets: int = 64) -> DataFrame:
    """1-based rank by ``score_col`` descending, ties by ``tie_col`` ascending, all distinct.

    Scores are cut into ``buckets`` ranges at approximate quantiles (a
    scalar subquery), rows are numbered inside each range, and range sizes
    give the offsets, so no single task sorts the whole table.  A score so
    frequent that it is a cut point itself is cut further by ``tie_col``.
    """
    fractions = [i / buckets for i in range(1, buckets)]
    cuts = df.select(F.struct(F.percentile_approx(score_col, fractions, 10_000).alias("score"),
                              F.percentile_approx(tie_col, fractions, 10_000).alias("tie"))).scalar()

    def cuts_below(value: str, of: str) -> Column:
        return sum(F.when(F.col(value) > F.element_at(f"_cuts.{of}", i), 1).otherwise(0) for i in range(1, buckets))

    tagged = df.withColumn("_cuts", cuts).withColumn("_tied", F.array_contains("_cuts.score", F.col(score_col)))
    tagged = (tagged.withColumn("_b", -2 * cuts_below(score_col, "score") - F.col("_tied").cast("int"))
              .withColumn("_t", F.when(F.col("_tied"), cuts_below(tie_col, "tie")).otherwise(0)).drop("_cuts", "_tied"))
    counts = tagged.groupBy("_b", "_t").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_b", "_t").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_b", "_t", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_b", "_t").orderBy(F.col(score_col).desc(), F.col(tie_col).asc())
    return (tagged.withColumn("_rn", F.row_number().over(inside))
            .join(offsets, ["_b", "_t"], "left")
            .withColumn(out_col, (F.col("_off") + F.col("_rn")).cast("long"))
            .drop("_b", "_t", "_rn", "_off"))
