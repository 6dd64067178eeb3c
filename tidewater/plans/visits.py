"""Shop visit jobs: popular categories with their busiest sessions, and page-to-page conversion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.order import with_next
from tidewater.operators.ranking import top_n
from tidewater.sources.files import read_table


def _ids(listed: Column) -> Column:
    """The distinct numbers of a comma list; other items are ignored."""
    numbers = F.transform(F.split(listed, ",", -1), lambda x: F.when(x.rlike(r"\A[0-9]+\z"), x.try_cast("bigint")))
    return F.coalesce(F.array_distinct(F.array_compact(numbers)), F.array().cast("array<bigint>"))


def _labelled(ids: Column, kind: str) -> Column:
    return F.transform(ids, lambda i: F.struct(i.alias("category_id"), F.lit(kind).alias("kind")))


def hot_categories(spark: SparkSession, data_dir: str, n: int = 10, sessions: int = 10) -> DataFrame:
    """The ``n`` most popular categories, each with its most active ``sessions``.

    Categories rank by clicks, then orders, then payments; a session's
    ``actions`` are its own clicks, orders and payments of the category.
    Output: ``category_rank, category_id, clicks, orders, payments, session_rank, session_id, actions``.
    """
    visits = read_table(spark, data_dir, "visit_actions")
    clicked = F.array_compact(F.array(F.when(F.col("click_category_id") > -1, F.col("click_category_id"))))
    kinds = {"clicks": clicked, "orders": _ids(F.col("order_category_ids")), "payments": _ids(F.col("pay_category_ids"))}
    actions = F.concat(*[_labelled(ids, kind) for kind, ids in kinds.items()])
    acted = visits.select("session_id", F.inline(actions))
    per_session = acted.groupBy("category_id", "session_id").agg(
        *[F.count(F.when(F.col("kind") == kind, 1)).alias(kind) for kind in kinds])

    best = [F.col(kind).desc() for kind in kinds] + [F.col("category_id").asc()]
    top = per_session.groupBy("category_id").agg(*[F.sum(kind).alias(kind) for kind in kinds]).orderBy(*best).limit(n)
    top = top.withColumn("category_rank", F.row_number().over(Window.orderBy(*best)))  # of n rows
    busy = per_session.select("category_id", "session_id", sum(F.col(kind) for kind in kinds).alias("actions"))
    ranked = top_n(busy.join(F.broadcast(top), "category_id"), ["category_id"],
                   [F.col("actions").desc(), F.col("session_id").asc_nulls_last()], sessions, "session_rank")
    return ranked.select("category_rank", "category_id", *kinds, "session_rank", "session_id", "actions")


def page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a page's views lead straight to each next page: ``from_page, to_page, jumps, views, rate``.

    A session's views are ordered within days, and days are linked by their
    first views, so a session without end is spread over many tasks.
    """
    views = read_table(spark, data_dir, "visit_actions").select(
        F.struct("session_id").alias("session"), F.coalesce("action_time", F.lit("")).alias("time"),
        F.col("page_id").alias("from_page")).distinct()
    jumps = with_next(views, "session", ["time", "from_page"], F.substring("time", 1, 10), ["from_page"], "next")
    pairs = jumps.groupBy("from_page", "next").agg(F.count(F.lit(1)).alias("jumps"))
    pairs = pairs.withColumn("views", F.sum("jumps").over(Window.partitionBy("from_page")))
    return pairs.filter(F.col("next").isNotNull()).select(
        "from_page", F.col("next.from_page").alias("to_page"), "jumps", "views", (F.col("jumps") / F.col("views")).alias("rate"))
