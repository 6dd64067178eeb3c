"""A stored search index: from each token to the documents that hold it.

A search reads the entries of its own tokens and one row of totals, but no
texts.  Replacing a document also takes it from the tokens that it has lost.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import search_tokens
from tidewater.operators.search import postings, query_tokens, search_all
from tidewater.sinks.tables import KeyedTable, upsert_table


class SearchIndex:
    """Documents by id (a column ``doc_id``), indexed by the tokens of their ``text``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark = spark
        self.buckets = buckets
        self.entries = KeyedTable(spark, os.path.join(root, "entries"), ["bucket", "token", "doc_id"], "bucket")
        self.documents = KeyedTable(spark, os.path.join(root, "documents"), ["doc_id"])
        self.totals = KeyedTable(spark, os.path.join(root, "totals"), ["name"])

    def _bucket(self, token: Column) -> Column:
        return F.pmod(F.xxhash64(token), F.lit(self.buckets)).cast("int")

    def put(self, docs: DataFrame, batch_id: int = 0) -> None:
        """Add or replace documents ``doc_id, text``, each id once; a null text takes the document out.

        A call that stopped half-way is made good by repeating it: which tokens a
        document had is replaced only after its entries are.
        """
        docs = docs.select("doc_id", "text").persist()
        entries = postings(docs, "doc_id", "text")
        stored = self.documents.read()
        if stored is not None:
            had = stored.join(docs.select("doc_id"), "doc_id", "left_semi").select("doc_id", F.explode("tokens").alias("token"))
            lost = had.join(entries, ["token", "doc_id"], "left_anti")
            entries = entries.unionByName(lost.select("token", "doc_id", F.lit(0).alias("tf"), F.lit(0).alias("dl")))
        entries = entries.withColumn("bucket", self._bucket(F.col("token")))
        upsert_table(self.entries, entries.repartition("bucket", "token"), batch_id)

        tokens = search_tokens(F.col("text"))
        upsert_table(self.documents, docs.select("doc_id", F.array_distinct(tokens).alias("tokens"),
                                                 F.when(F.col("text").isNotNull(), F.size(tokens)).alias("dl")), batch_id)
        docs.unpersist()
        totals = self.documents.read().agg(F.count("dl").alias("n_docs"), F.avg("dl").alias("avgdl"))
        upsert_table(self.totals, totals.withColumn("name", F.lit("all")), batch_id)

    def search(self, query: str) -> DataFrame:
        """BM25 score of each document that shares a token with ``query``: ``doc_id, score``."""
        asked = self.spark.range(1).select(query_tokens(query).alias("tokens"))
        tokens = asked.first()["tokens"]  # as many as the query has
        buckets = [row[0] for row in asked.select(F.explode("tokens").alias("t")).select(self._bucket(F.col("t"))).distinct().collect()]
        found = self.entries.read_partitions(buckets).where(F.col("token").isin(tokens) & (F.col("tf") > 0))
        queries = self.spark.range(1).select(F.lit(query).alias("query"))
        return search_all(found, self.totals.read(), queries, "query", "doc_id").select("doc_id", "score")
