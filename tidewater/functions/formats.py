"""Formatting expressions: masks, percentages, JSON lists of pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Phone mask: keep the first four characters and append seven asterisks.
PHONE_MASK_SUFFIX = "*******"


def mask_phone(phone: Column) -> Column:
    """First four characters followed by seven asterisks, whatever the length.

    Empty text stays empty and null stays null.
    """
    return (F.when(phone.isNull(), F.lit(None).cast("string"))
            .when(phone == "", F.lit(""))
            .otherwise(F.concat(F.substring(phone, 1, 4), F.lit(PHONE_MASK_SUFFIX))))


def percent_text(ratio: Column) -> Column:
    """A ratio as ``12.34%``, rounding half-even like ``DecimalFormat("0.00%")``."""
    return F.concat(F.format_number(ratio * 100, 2), F.lit("%"))


def pairs_json(pairs: Column, key_field: str, value_field: str) -> Column:
    """An array of structs as a JSON list of one-member objects, ``[{"k":n},...]``."""
    return F.to_json(F.transform(pairs, lambda p: F.create_map(p[key_field], p[value_field])))


def truncated_per_mille_share(part: Column, total: Column) -> Column:
    """``floor(part * 1000 / total) / 10``: a percentage truncated to one decimal."""
    return F.when(total > 0, F.floor(part * 1000 / total) / 10.0)
