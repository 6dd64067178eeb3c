"""User-function extension points, for logic that built-in expressions cannot state.

The library's own jobs use built-in expressions; these pandas (Arrow-batched)
functions exist for SQL users and custom pipelines.  A grouped-aggregate
pandas UDF has no partial aggregation, so every row of a group reaches one
Python call: use it only where groups are bounded, and prefer
``plans.products.city_remark`` in pipelines.
"""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.functions import pandas_udf

# Label of the remainder share in a city remark ("other").
OTHER_LABEL = "其他"


def _percent(ratio: float) -> str:
    return f"{Decimal(ratio * 100).quantize(Decimal('0.01'), rounding=ROUND_HALF_EVEN)}%"


def city_remark_text(cities: pd.Series, top: int = 2) -> str:
    """Remark of the ``top`` most frequent cities as ``name:12.34%``, plus the rest as 其他."""
    counts = cities.fillna("null").value_counts()
    ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    total = int(counts.sum())
    shares = [(name, n / total) for name, n in ordered[:top]]
    parts = [f"{name}:{_percent(s)}" for name, s in shares]
    if len(ordered) > top:
        parts.append(f"{OTHER_LABEL}:{_percent(1.0 - sum(s for _, s in shares))}")
    return ",".join(parts)


def city_remark_udaf():
    """Grouped-aggregate form of :func:`city_remark_text` for SQL ``GROUP BY`` queries."""
    @pandas_udf("string")
    def city_remark(cities: pd.Series) -> str:
        return city_remark_text(cities)
    return city_remark


# The same remark from counts per city, in built-in expressions.
CITY_SHARES = f"""
CREATE OR REPLACE TEMPORARY FUNCTION city_shares(cities ARRAY<STRUCT<city: STRING, n: BIGINT>>) RETURNS STRING
RETURN WITH counted AS (
    SELECT array_sort(transform(cities, c -> struct(-c.n AS below, coalesce(c.city, 'null') AS city))) AS ordered,
           aggregate(cities, 0L, (sum, c) -> sum + c.n) AS total
), shares AS (
    SELECT size(ordered) AS n, transform(slice(ordered, 1, 2), c -> struct(c.city, -c.below / total AS share)) AS top FROM counted
)
SELECT concat_ws(',', transform(top, c -> concat(c.city, ':', format_number(c.share * 100, 2), '%')),
                 CASE WHEN n > 2 THEN concat('{OTHER_LABEL}:', format_number(
                     (1 - aggregate(top, 0D, (sum, c) -> sum + c.share)) * 100, 2), '%') END)
FROM shares
"""


def register_sql_functions(spark: SparkSession) -> None:
    """Register the remark for ``spark.sql``, in two forms.

    ``city_remark(city)`` is a plain aggregate, for small groups.  For groups of
    any size count cities first, which Spark does before the shuffle, and give
    the counts to ``city_shares(collect_list(struct(city, n)))``.
    """
    spark.udf.register("city_remark", city_remark_udaf())
    spark.sql(CITY_SHARES)


def window_apply(df, keys, ts_col: str, size, fn, schema):
    """Run ``fn(pandas_frame) -> pandas_frame`` on every (key, tumbling window) group.

    The frame passed to ``fn`` holds one key's rows of one window plus
    ``window_start`` and ``window_end``; groups are bounded by a window's worth
    of one key's rows.  Use built-in aggregates where they suffice.
    """
    from pyspark.sql import functions as F

    from tidewater.functions.time import parse_duration

    secs = parse_duration(size)
    keys = [keys] if isinstance(keys, str) else list(keys)
    idx = F.floor(F.unix_micros(F.col(ts_col)) / F.lit(secs * 1_000_000)).cast("long")
    framed = (df.withColumn("window_start", F.timestamp_micros(idx * F.lit(secs * 1_000_000)))
              .withColumn("window_end", F.timestamp_micros((idx + 1) * F.lit(secs * 1_000_000))))
    return framed.groupBy(*keys, "window_start", "window_end").applyInPandas(fn, schema)


def map_partitions(df, fn, schema):
    """Run ``fn(iterator of pandas frames) -> iterator of frames`` once per partition.

    For per-partition resources, such as one client connection per task.
    """
    return df.mapInPandas(fn, schema)
