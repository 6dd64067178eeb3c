"""Document search over tables: token matching, BM25 relevance, facets, shares.

The analyzer is ``functions.text.search_tokens``.  Corpus statistics (N,
average length, document frequency of the query's tokens) are aggregates
over the documents, fed to the scoring expression as scalar subqueries, so
nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.formats import truncated_per_mille_share
from tidewater.functions.text import search_tokens

# BM25 parameters (Robertson and Zaragoza, 2009).
BM25_K1 = 1.2
BM25_B = 0.75


def query_tokens(query: str) -> Column:
    """Distinct tokens of a query string as a literal-derived array."""
    return F.array_distinct(search_tokens(F.lit(query)))


def match_all(text: Column, query: str) -> Column:
    """True when the text's tokens include every query token (no tokens: no match)."""
    q = query_tokens(query)
    toks = search_tokens(text)
    return (F.size(q) > 0) & F.coalesce(F.forall(q, lambda t: F.array_contains(toks, t)), F.lit(False))


def match_any(text: Column, query: str) -> Column:
    """True when the text shares at least one token with the query."""
    return F.coalesce(F.arrays_overlap(search_tokens(text), query_tokens(query)), F.lit(False))


def bm25_scores(docs: DataFrame, hits: DataFrame, id_col: str, text_col: str, query: str,
                k1: float = BM25_K1, b: float = BM25_B) -> DataFrame:
    """BM25 score of each hit for ``query``, with statistics over ``docs``.

    ``docs`` is the whole collection (documents with null text are left
    out); ``hits`` the matching documents.  Each hit is paired with the
    query's distinct tokens, term frequencies are counted in its token list,
    and document frequencies come from a per-token table bounded by the
    query's length.  Output: ``id_col, score``.
    """
    corpus = docs.filter(F.col(text_col).isNotNull()).select(
        id_col, search_tokens(F.col(text_col)).alias("_toks"))
    # One scalar subquery carries both corpus statistics.
    stats = corpus.select(F.struct(F.count(F.lit(1)).alias("n"),
                                   F.avg(F.size("_toks")).alias("avgdl"))).scalar()
    n_docs, avgdl = stats.getField("n"), stats.getField("avgdl")
    q = query_tokens(query)
    doc_freq = (corpus.select(F.explode(F.array_distinct("_toks")).alias("_t"))
                .filter(F.array_contains(q, F.col("_t")))
                .groupBy("_t").agg(F.count(F.lit(1)).alias("_df")))
    terms = hits.select(id_col, search_tokens(F.col(text_col)).alias("_toks")).select(
        id_col, F.size("_toks").alias("_dl"), F.explode(q).alias("_t"),
        "_toks")
    terms = terms.select(id_col, "_dl", "_t",
                         F.size(F.filter("_toks", lambda x: x == F.col("_t"))).alias("_tf"))
    # One row per query token: small by construction.
    scored = terms.join(F.broadcast(doc_freq), "_t", "left").withColumn(
        "_df", F.coalesce("_df", F.lit(0)))
    idf = F.log(F.lit(1.0) + (n_docs - F.col("_df") + 0.5) / (F.col("_df") + 0.5))
    length_norm = F.col("_tf") + k1 * (1 - b + b * F.col("_dl") / avgdl)
    part = F.when(F.col("_tf") > 0, idf * F.col("_tf") * (k1 + 1) / length_norm).otherwise(F.lit(0.0))
    return scored.groupBy(id_col).agg(F.sum(part).alias("score"))


def terms_facet(hits: DataFrame, field: str, size: int, numeric: bool = False) -> DataFrame:
    """Most frequent non-null values of ``field``: ``key`` (text), ``n``; ties by key."""
    counts = hits.filter(F.col(field).isNotNull()).groupBy(field).agg(F.count(F.lit(1)).alias("n"))
    order_key = F.col(field) if numeric else F.col(field).cast("string")
    return (counts.orderBy(F.col("n").desc(), order_key.asc()).limit(size)
            .select(F.col(field).cast("string").alias("key"), "n"))


def share(part: Column, total: Column) -> Column:
    """Percentage truncated to one decimal, from integer per-mille."""
    return truncated_per_mille_share(part, total)


def postings(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """How often each document holds each of its tokens: ``token, id_col, tf, dl`` (``dl``: its number of tokens)."""
    tokens = docs.select(id_col, search_tokens(F.col(text_col)).alias("_tokens"))
    words = tokens.select(id_col, F.size("_tokens").alias("dl"), F.explode("_tokens").alias("token"))
    return words.groupBy("token", id_col).agg(F.count(F.lit(1)).alias("tf"), F.first("dl").alias("dl"))


def collection_size(docs: DataFrame, text_col: str) -> DataFrame:
    """One row about all documents with a text: ``n_docs`` and their mean number of tokens, ``avgdl``."""
    length = F.size(search_tokens(F.col(text_col)))
    return docs.where(F.col(text_col).isNotNull()).agg(F.count(F.lit(1)).alias("n_docs"), F.avg(length).alias("avgdl"))


def search_all(index: DataFrame, size: DataFrame, queries: DataFrame, query_col: str, id_col: str,
               k1: float = BM25_K1, b: float = BM25_B) -> DataFrame:
    """BM25 scores of all hits of many searches at once: ``query_col, id_col, score``.

    ``index`` holds :func:`postings`, ``size`` the row of :func:`collection_size`.
    Searches meet the index by token, so that no text is read, and a document
    without any of a search's tokens takes no part.
    """
    wanted = queries.select(query_col).distinct().select(
        query_col, F.explode(F.array_distinct(search_tokens(F.col(query_col)))).alias("token"))
    holders = index.groupBy("token").agg(F.count(F.lit(1)).alias("_df"))
    total = size.select(F.struct("n_docs", "avgdl")).scalar()
    idf = F.log(F.lit(1.0) + (total["n_docs"] - F.col("_df") + 0.5) / (F.col("_df") + 0.5))
    weights = wanted.join(holders, "token").select(query_col, "token", idf.alias("_idf"))
    tf = F.col("tf")
    part = F.col("_idf") * tf * (k1 + 1) / (tf + k1 * (1 - b + b * F.col("dl") / total["avgdl"]))
    return weights.join(index, "token").groupBy(query_col, id_col).agg(F.sum(part).alias("score"))
