"""Top-k per group, rank filters, ranked lists as JSON, text reports.

``row_number``/``rank`` followed by a filter on the rank is planned by Spark
as a ``WindowGroupLimit``, which already drops rows beyond ``n`` before the
shuffle, so a large group never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.formats import pairs_json


def top_n(df: DataFrame, group: Sequence[str] | str, order: Sequence[Column], n: int,
          rank_col: str = "rn", ties: bool = False) -> DataFrame:
    """Rows ranked within ``group`` by ``order``, keeping ranks ``<= n``.

    With ``ties=False`` ranks are distinct (``row_number``) and the order must
    break every tie; with ``ties=True`` tied rows share a rank and leave gaps
    (``rank``), so more than ``n`` rows can be kept.
    """
    group = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*group).orderBy(*order)
    fn = F.rank() if ties else F.row_number()
    return df.withColumn(rank_col, fn.over(w).cast("int")).filter(F.col(rank_col) <= n)


def ranked_json_list(df: DataFrame, group: Sequence[str] | str, order: Sequence[Column], n: int,
                     key_col: str, value_col: str, out_col: str) -> DataFrame:
    """Per group, the first ``n`` rows by ``order`` as ``[{"key":value},...]`` in rank order."""
    group = [group] if isinstance(group, str) else list(group)
    kept = top_n(df, group, order, n, "_rn")
    # At most n rows per group reach collect_list.
    lists = kept.groupBy(*group).agg(
        F.array_sort(F.collect_list(F.struct("_rn", F.col(key_col).cast("string").alias("k"),
                                             F.col(value_col).alias("v")))).alias("_items"))
    return lists.select(*group, pairs_json(F.col("_items"), "k", "v").alias(out_col))


def render_report(df: DataFrame, group: str, rank_col: str, line: Column, title: Column,
                  out_col: str = "text") -> DataFrame:
    """One text block per group: a title line, then one line per ranked row in rank order."""
    lines = df.groupBy(group).agg(
        F.array_sort(F.collect_list(F.struct(F.col(rank_col).alias("r"), line.alias("l")))).alias("_ls"))
    return lines.select(group, F.concat_ws("\n", title,
                                           F.array_join(F.transform("_ls", lambda x: x["l"]), "\n"))
                        .alias(out_col))
