"""Physical plans of the batch jobs stay JVM-side and avoid all-pairs joins."""

import datetime as dt
import os
import re

import pytest

from tests.conftest import data_root
from tidewater.plans import find_job, reference_sql_names

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", reference_sql_names())
def test_no_python_or_all_pairs_operators(spark, name):
    df = find_job(name)(spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan(df)
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_scan_reads_only_needed_columns(spark):
    d = os.path.join(data_root(), "sf0.001")
    plan = _plan(find_job("area_top3_products")(spark, d))
    assert "ReadSchema: struct<click_product_id:bigint,city_id:bigint>" in plan
    assert "PushedFilters: [IsNotNull(click_product_id), GreaterThan(click_product_id,-1)]" in plan
    plan = _plan(find_job("hot_items")(spark, d))
    assert "ReadSchema: struct<line:string>" in plan


def test_top_k_limits_before_the_shuffle(spark):
    plan = _plan(find_job("hot_items")(spark, os.path.join(data_root(), "sf0.001")))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("name", ["hot_items", "hot_items_stream"])
def test_rare_items_are_dropped_before_windows_are_filled(spark, name):
    plan = find_job(name)(spark, os.path.join(data_root(), "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "coalesce(_least" in plan[plan.index("Generate explode(sequence("):]  # what the outermost copying reads


@pytest.mark.parametrize("name", ["hot_items_stream", "hot_urls"])
def test_lines_are_not_sorted_by_arrival(spark, name):
    plan = _plan(find_job(name)(spark, os.path.join(data_root(), "sf0.001")))
    assert not re.search(r"Sort \[[^\]]*line_id", plan)


def test_running_word_counts_shuffle_texts_instead_of_words(spark):
    plan = _plan(find_job("word_running_counts")(spark, os.path.join(data_root(), "sf0.001")))
    assert "Exchange" not in plan[:plan.index("Generate posexplode(")]


def test_window_word_counts_are_shuffled_once_by_word(spark):
    plan = _plan(find_job("word_window_counts")(spark, os.path.join(data_root(), "sf0.001")))
    assert re.findall(r"Exchange hashpartitioning\(([^)]*\bword)#", plan) == ["word"]


def test_urls_are_ranked_where_their_windows_are_filled(spark):
    plan = _plan(find_job("hot_urls")(spark, os.path.join(data_root(), "sf0.001")))
    assert plan[:plan.index("Generate explode(sequence(_lo")].count(" Exchange ") == 1  # for the leaders of each window


def test_watermarks_of_urls_are_broadcast_only_while_small(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were too large
    try:
        plan = _plan(find_job("hot_urls")(spark, os.path.join(data_root(), "sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "Broadcast" not in plan


def test_day_queries_prune_the_scan(spark):
    plan = _plan(find_job("dau_by_hour")(spark, os.path.join(data_root(), "sf0.001")))
    assert "GreaterThanOrEqual(received_at,2026-05-06T00:00)" in plan
    assert "(received_at#" in plan and "< 2026-05-07 00:00:00)" in plan


@pytest.mark.parametrize("name", ["sale_search_stats", "sale_search_facets", "sale_search_page"])
def test_sale_searches_choose_the_day_before_orders_are_grouped(spark, name):
    plan = find_job(name)(spark, os.path.join(data_root(), "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    branch = plan[plan.index("min_by("):]
    assert "create_time" in branch[branch.index("Filter"):].split("\n")[0]


@pytest.mark.parametrize("name, table, row, schema, call", [
    ("coupon_alerts_stream", "event_records", (1, dt.datetime(2026, 5, 4), '{"mid":"m","ts":1777852800000}'),
     "record_id long, arrived_at timestamp, value string", "concat([, value"),
    ("hot_items_report", "behavior_lines", (1, "7,8,9,pv,1777852800"), "line_id long, line string", "split("),
    ("hot_items_stream", "behavior_lines", (1, "7,8,9,pv,1777852800"), "line_id long, line string", "split("),
    ("hot_items", "behavior_lines", (1, "7,8,9,pv,1777852800"), "line_id long, line string", "split("),
])
def test_each_scan_takes_a_record_apart_once(spark, tmp_path, name, table, row, schema, call):
    spark.createDataFrame([row], schema).write.parquet(str(tmp_path / f"{table}.parquet"))
    plan = find_job(name)(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(call) == plan.count("Relation [") > 0
