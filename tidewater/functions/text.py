"""Text splitting and search tokenisation as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Search tokens: lower-cased runs of ASCII letters and digits, and every Han
# character on its own.
SEARCH_TOKEN_PATTERN = r"[a-z0-9]+|\p{IsHan}"


def jvm_split_words(line: Column) -> Column:
    """Words of one line, split on single spaces the way the JVM's ``split`` does.

    Trailing spaces are removed first, so trailing empty tokens vanish while
    leading and inner ones stay; a non-empty line of only spaces has no words,
    and an empty line has one empty word.
    """
    trimmed = F.rtrim(line)
    return (F.when((F.length(line) > 0) & (F.length(trimmed) == 0), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def lines_of(text: Column) -> Column:
    """Split a text at newline characters, keeping empty lines."""
    return F.split(text, "\n", -1)


def search_tokens(text: Column) -> Column:
    """Search tokens of a text (see ``SEARCH_TOKEN_PATTERN``); null text gives null."""
    return F.regexp_extract_all(F.lower(text), F.lit(SEARCH_TOKEN_PATTERN), 0)


def char_length(text: Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(text)
