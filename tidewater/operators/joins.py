"""Joins of the commerce and ads jobs.

All are equi-joins on a key, planned by Catalyst: broadcast when a side's
measured size is under the broadcast threshold (adaptive execution checks it
at run time), sort-merge otherwise, with adaptive skew splitting for hot keys.
Only tables that never grow (fixed dimensions) are broadcast explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.time import parse_duration


def enrich_left(facts: DataFrame, dim: DataFrame, on: str | list, fixed_size: bool = False) -> DataFrame:
    """Left join a dimension; unmatched facts keep null dimension columns.

    ``fixed_size`` marks a dimension whose row count is bounded and small
    regardless of data volume (for example a city list); it is broadcast.
    """
    return facts.join(F.broadcast(dim) if fixed_size else dim, on, "left")


def drop_listed(rows: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is not in ``listed`` (an anti join; the list is not collected)."""
    return rows.join(listed.select(key).distinct(), key, "left_anti")


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_ts: str, right_ts: str, ttl) -> DataFrame:
    """Inner join on key where the two times lie within ``ttl`` of each other.

    Either side may come first.  The key equality drives a hash or
    sort-merge join; the time condition is a post-filter on each key's pairs.
    """
    ttl_s = parse_duration(ttl)
    cond = ((left[left_key] == right[right_key])
            & (F.abs(F.unix_micros(right[right_ts]) - F.unix_micros(left[left_ts]))
               <= F.lit(ttl_s * 1_000_000)))
    return left.join(right, cond, "inner")


def age_in_days_div_365(birthday: Column, as_of: Column) -> Column:
    """Whole days from birthday to ``as_of`` divided by 365, rounded down."""
    return F.floor(F.datediff(as_of, birthday) / 365).cast("int")
