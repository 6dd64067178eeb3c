"""Combining inputs: unions of same-shaped and differently shaped frames."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame


def union_all(*frames: DataFrame) -> DataFrame:
    """Union of frames with the same columns (matched by name); duplicates are kept."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def connect_map(a: DataFrame, b: DataFrame, fa: Callable[[DataFrame], DataFrame],
                fb: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Map two differently shaped inputs onto one shape, then combine them."""
    return union_all(fa(a), fb(b))
