"""Product jobs: most clicked products per area with a city-share remark, and the products that keywords find."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.formats import percent_text
from tidewater.operators.joins import enrich_left
from tidewater.operators.ranking import top_n
from tidewater.operators.search import collection_size, postings, search_all
from tidewater.sources.files import read_table

# Label of the remainder share in a city remark ("other").
OTHER_LABEL = "其他"


def city_remark(counts: DataFrame, group: list[str], city_col: str, top: int = 2) -> DataFrame:
    """Per group: total ``ct`` and a remark of the ``top`` cities' shares.

    ``counts`` holds one row per group and city with its count ``n``.  The
    remark lists the largest cities (ties by name) as ``name:12.34%`` joined
    by commas and, when the group has more than ``top`` cities, appends the
    remainder as ``其他:q``.  Each group's list holds at most ``top`` entries.
    """
    w = Window.partitionBy(*group)
    ordered = Window.partitionBy(*group).orderBy(F.col("n").desc(), F.col(city_col).asc())
    ranked = (counts.withColumn("ct", F.sum("n").over(w))
              .withColumn("_cities", F.count(F.lit(1)).over(w))
              .withColumn("_r", F.row_number().over(ordered))
              .filter(F.col("_r") <= top))
    per_group = ranked.groupBy(*group).agg(
        F.first("ct").alias("ct"), F.first("_cities").alias("_cities"),
        F.array_sort(F.collect_list(F.struct("_r", F.col(city_col).alias("c"),
                                             (F.col("n") / F.col("ct")).alias("s")))).alias("_top"))
    parts = F.transform("_top", lambda x: F.concat(x["c"], F.lit(":"), percent_text(x["s"])))
    rest = F.lit(1.0) - F.aggregate("_top", F.lit(0.0), lambda acc, x: acc + x["s"])
    remark = F.when(F.col("_cities") > top,
                    F.array_append(parts, F.concat(F.lit(OTHER_LABEL + ":"), percent_text(rest)))
                    ).otherwise(parts)
    return per_group.select(*group, F.col("ct").cast("long").alias("ct"),
                            F.array_join(remark, ",").alias("city_remark"))


def area_top3_products(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Per area, the ``n`` most clicked product names (ties share a rank) with a city remark.

    City and product tables are fixed-size dimensions and are broadcast; clicks
    are counted per (area, product, city) with partial aggregation before any
    shuffle, so a hot product does not concentrate rows.
    Output: ``area, product_name, ct, city_remark``.
    """
    actions = read_table(spark, data_dir, "visit_actions").select("city_id", "click_product_id")
    cities = read_table(spark, data_dir, "city_info").select("city_id", "city_name", "area")
    products = read_table(spark, data_dir, "product_info").select(
        F.col("product_id").alias("click_product_id"), "product_name")
    clicks = actions.filter(F.col("click_product_id") > -1)
    enriched = enrich_left(enrich_left(clicks, cities, "city_id", fixed_size=True),
                           products, "click_product_id", fixed_size=True)
    per_city = (enriched.groupBy("area", "product_name",
                                 F.coalesce(F.col("city_name"), F.lit("null")).alias("city"))
                .agg(F.count(F.lit(1)).alias("n")))
    remarks = city_remark(per_city, ["area", "product_name"], "city")
    ranked = top_n(remarks, "area", [F.col("ct").desc()], n, "rk", ties=True)
    return ranked.select("area", "product_name", "ct", "city_remark")


def clicks_after_search(actions: DataFrame) -> DataFrame:
    """Clicks on each product in sessions that had searched a keyword before: ``keyword, product_id, clicks``.

    A click at the time of a session's first such search counts as well.
    """
    searches = actions.where(F.col("search_keyword").isNotNull()).groupBy(
        "session_id", F.col("search_keyword").alias("keyword")).agg(F.min("action_time").alias("_first"))
    clicks = actions.where(F.col("click_product_id") > -1).groupBy(
        "session_id", F.col("click_product_id").alias("product_id"), "action_time").agg(F.count(F.lit(1)).alias("_n"))
    later = clicks.join(searches, "session_id").where(F.col("action_time") >= F.col("_first"))
    return later.groupBy("keyword", "product_id").agg(F.sum("_n").alias("clicks"))


def product_search(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most relevant products of every searched keyword, and how often its searchers clicked them.

    Products rank by BM25 over their names, then by clicks.  ``hits`` counts all
    products that share a token with the keyword.  ``sinks.search_index`` keeps
    the same index as a table for single searches.
    Output: ``keyword, rn, product_id, score, hits, clicks``.
    """
    actions = read_table(spark, data_dir, "visit_actions")
    names = read_table(spark, data_dir, "product_info").select("product_id", "product_name")
    keywords = actions.where(F.col("search_keyword").isNotNull()).select(F.col("search_keyword").alias("keyword"))
    scores = search_all(postings(names, "product_id", "product_name"), collection_size(names, "product_name"), keywords,
                        "keyword", "product_id")
    found = scores.join(clicks_after_search(actions), ["keyword", "product_id"], "left").fillna(0, ["clicks"])
    best = [F.round("score", 6).desc(), F.col("clicks").desc(), F.col("product_id").asc()]
    hits = scores.groupBy("keyword").agg(F.count(F.lit(1)).alias("hits"))
    return top_n(found, "keyword", best, n).join(hits, "keyword").select(
        "keyword", "rn", "product_id", "score", "hits", "clicks")
