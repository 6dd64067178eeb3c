"""Column expressions on document text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"  # the characters that count as white space
WORD = r"[^\x20\x09-\x0D]+"


def without_spaces(text: Column) -> Column:
    """The text with every white-space character deleted."""
    for space in SPACES:  # plain replacements cost half as much as one regular expression
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def count_words(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fold_ascii(text: Column) -> Column:
    """A-Z in lower case, all other characters unchanged."""
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def digest(text: Column) -> Column:
    """A 128-bit hash of the text's bytes."""
    return F.unhex(F.md5(text.cast("binary")))


def first_words(text: Column, n: Column) -> Column:
    """The text up to its ``n``-th word and the white space behind it; it must have more words than that."""
    space = r"[\x20\x09-\x0D]"
    before = text.rlike("^" + space).cast("int")  # white space at the start splits off an empty piece
    rest = F.element_at(F.split(text, space + "+", (n + 1 + before).cast("int")), -1)
    return F.left(text, F.length(text) - F.length(rest))
