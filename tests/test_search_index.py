"""The stored search index gives the scores of a search over all texts, also after documents change."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tidewater.operators.search import bm25_scores, match_any
from tidewater.plans import students
from tidewater.sinks.search_index import SearchIndex


def _scores(df, key="doc_id"):
    return {row[key]: pytest.approx(row["score"]) for row in df.collect()}


def test_scores_equal_a_search_over_all_texts(spark, tmp_path):
    docs = students.student_docs(spark, os.path.join(data_root(), "sf0.01"))
    index = SearchIndex(spark, str(tmp_path))
    index.put(docs.select(F.col("stu_id").alias("doc_id"), F.col("favo").alias("text")))
    hits = docs.where(match_any(F.col("favo"), "球"))
    want = _scores(bm25_scores(docs, hits, "stu_id", "favo", "球"), "stu_id")
    assert want and _scores(index.search("球")) == want


def test_changed_documents_leave_their_old_tokens(spark, tmp_path):
    index = SearchIndex(spark, str(tmp_path), buckets=4)
    put = lambda rows: index.put(spark.createDataFrame(rows, "doc_id long, text string"))
    put([(1, "red lamp"), (2, "red red cup"), (3, None), (4, ""), (5, "old cup")])
    put([(1, "blue lamp"), (5, None), (6, "RED 茶杯")])
    now = spark.createDataFrame([(1, "blue lamp"), (2, "red red cup"), (4, ""), (6, "RED 茶杯")], "doc_id long, text string")
    for query in ("red", "lamp cup", "茶", "old", "blue red", ""):
        hits = now.where(match_any(F.col("text"), query))
        assert _scores(index.search(query)) == _scores(bm25_scores(now, hits, "doc_id", "text", query)), query


def test_a_search_reads_only_the_partitions_of_its_tokens(spark, tmp_path):
    index = SearchIndex(spark, str(tmp_path), buckets=16)
    index.put(spark.createDataFrame([(i, f"word{i}") for i in range(100)], "doc_id long, text string"))
    plan = index.search("word7")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_part" in plan or "PartitionFilters: [_part" in plan
    assert "EqualTo(token,word7)" in plan
