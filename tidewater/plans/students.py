"""Student document search: match, totals, class facet and BM25 ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.order import ranked
from tidewater.operators.search import bm25_scores, match_any
from tidewater.sources.files import read_table

DEFAULT_SEX = "male"
DEFAULT_QUERY = "球"


def student_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "student_docs")


def student_hits(spark: SparkSession, data_dir: str, sex=DEFAULT_SEX, query=DEFAULT_QUERY) -> DataFrame:
    """Documents with exactly ``sex`` whose hobby tokens share a token with ``query``."""
    docs = student_docs(spark, data_dir)
    return docs.filter((F.col("sex") == sex) & match_any(F.col("favo"), query))


def student_search_stats(spark: SparkSession, data_dir: str, sex=DEFAULT_SEX, query=DEFAULT_QUERY
                         ) -> DataFrame:
    """Total hits and maximum age: one row ``total, max_age``."""
    hits = student_hits(spark, data_dir, sex, query)
    return hits.agg(F.count(F.lit(1)).alias("total"), F.max("age").alias("max_age"))


def student_class_facet(spark: SparkSession, data_dir: str, sex=DEFAULT_SEX, query=DEFAULT_QUERY,
                        size: int = 2) -> DataFrame:
    """Classes with the most hits: ``class_id, n`` (ties by class id)."""
    hits = student_hits(spark, data_dir, sex, query)
    return (hits.groupBy("class_id").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("class_id").asc()).limit(size))


def student_favo_ranking(spark: SparkSession, data_dir: str, sex=DEFAULT_SEX, query=DEFAULT_QUERY
                         ) -> DataFrame:
    """BM25 score and rank of every hit: ``stu_id, score, rn``."""
    docs = student_docs(spark, data_dir)
    hits = student_hits(spark, data_dir, sex, query)
    scored = bm25_scores(docs, hits, "stu_id", "favo", query)
    return ranked(scored, "score", "stu_id")
