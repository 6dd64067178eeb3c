"""Exact duplicates: texts that are equal apart from white space.

Documents are grouped by a 128-bit hash of their text without white space.
Only texts whose hash occurs more than once travel to be compared byte by
byte, so a hash collision never merges different texts; all other steps handle
a few dozen bytes per document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.sieve import bitmap_of, may_match
from tidewater.llm.storage import stored
from tidewater.llm.text import digest, without_spaces
from tidewater.sources.files import read_table


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     hashed: Callable[[Column], Column] = digest) -> DataFrame:
    """Each document with the one that stands for all of equal text.

    Returns one row per row of ``docs``: ``doc_id, keep_id, group_size, kept,
    text_sha256``.  The text with the most code points stays, then the smallest
    id; a null text equals an empty one, a missing id comes last, and rows that
    repeat an id are one document and share its fate.  ``text_sha256`` is that
    of the text without white space.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    bare = without_spaces(text)
    texts = docs.select(F.col(id_column).alias("doc_id"), F.length(text).alias("length"), bare.alias("bare"))
    texts = texts.withColumn("hash", hashed(F.col("bare")))
    rows = stored(texts.select("doc_id", "length", "hash", F.sha2("bare", 256).alias("text_sha256")), "texts")

    shared = rows.groupBy("hash").count().where("count > 1")
    alike = may_match(texts, "hash", bitmap_of(shared, "hash"))
    # Grouping by the text itself compares bytes, and combines copies before the shuffle.
    best = F.min(F.struct((-F.col("length")).alias("length"), F.col("doc_id").isNull().alias("no_id"), "doc_id"))
    groups = alike.groupBy("hash", "bare").agg(best.alias("best"), F.count("*").alias("group_size"))
    groups = groups.where("group_size > 1").select(
        "hash", F.sha2("bare", 256).alias("text_sha256"), F.col("best.doc_id").alias("keep_id"), "group_size")

    found = rows.join(groups, ["hash", "text_sha256"], "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select("doc_id", keep.alias("keep_id"),
                        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                        keep.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates of a data folder's ``documents``."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
