"""Malformed lines go to the rejects; times and days don't depend on time zones."""

import datetime as dt
import json
import os
import time

import pytest

from tests.conftest import data_root
from tidewater.operators.ingest import parse_ad_clicks, parse_app_posts, parse_behavior, parse_sensor, route_app_logs
from tidewater.operators.windows import sliding_count_windows
from tidewater.plans.commerce import dau_total


def _kept(parsed, key="line_id"):
    return sorted(r[key] for r in parsed.rows.collect()), sorted(r[key] for r in parsed.rejects.collect())


def test_behavior_lines(spark):
    lines = ["1,2,3,pv,1777852800", "1,2,3,pv,1777852800\r", "1,2,3,pv,1777852800\r\r", "1, 2,3,pv,1777852800",
             "1,2,3,pv,1777852800000000000", "1,2,3,pv,", "1,2,3,pv,99999999999999999999"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    assert _kept(parse_behavior(df)) == ([0, 1], [2, 3, 4, 5, 6])


def test_sensor_lines(spark):
    lines = ["s,1777852800,1.5", "s,1777852800,7", "s,1777852800,NaN", "s,1777852800,Infinity", "s,1777852800, 1",
             "s,1777852800000000000,1"]
    rows = [(i, dt.datetime(2026, 5, 4), line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id long, arrived_at timestamp, line string")
    assert _kept(parse_sensor(df)) == ([0, 1], [2, 3, 4, 5])


def test_ad_click_records(spark):
    lines = ["1777852800000 n c u 7", "1777852800000000000 n c u 7", "x n c u 7", "1777852800000  n c u 7"]
    rows = [(0, i, dt.datetime(2026, 5, 4), line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, arrived_at timestamp, line string")
    assert _kept(parse_ad_clicks(df), "kafka_offset") == ([0], [1, 2, 3])


@pytest.mark.parametrize("text", [" 1", "1 ", "+1", "1.0", "1e3", "", "-", "1\t", "\u00a01", "1\u0085", ":", "0x1", "９"])
def test_numbers_in_other_forms_are_no_ids(spark, text):
    df = spark.createDataFrame([(0, f"{text},2,3,pv,1777852800"), (1, "-1,2,3,pv,1777852800")], "line_id long, line string")
    assert _kept(parse_behavior(df)) == ([1], [0])


def test_app_log_bodies(spark):
    """Made-up bodies: each valid object keeps all it holds, and gets the receive time."""
    long = "123456789012345678901234567890123456789012345"
    good = {'{"a":1,"a":2}': {"a": 2}, f'{{"n":{long},"ts":5}}': {"n": int(long)}, ' {} ': {}, '{"n":1e400}': {"n": "1e400"},
            '{ "s":"{\\"ts\\":1}" , "ts" : "x\\"," }': {"s": '{"ts":1}'}, '{"in":{"ts":7},"ts":1}': {"in": {"ts": 7}},
            '{"ts":{"a":1},"b":[1]}': {"b": [1]}, '{"ts":null}': {}, '{"in":{"ts":7}}': {"in": {"ts": 7}}}
    bad = ['{"a":1}{"b":2}', '{"a":1} x', '{"a":1}]', '{"a":1},{"b":2}', '[{"a":1}]', '1', '', '{"a":1', None]
    at = dt.datetime(2026, 5, 4, 0, 0, 1)
    rows = [(i, at, body) for i, body in enumerate([*good, *bad])]
    posts = parse_app_posts(spark.createDataFrame(rows, "post_id long, received_at timestamp, body string"))
    assert [r.post_id for r in posts.rejects.orderBy("post_id").collect()] == list(range(len(good), len(rows)))
    routed = route_app_logs(posts).orderBy("post_id").collect()
    # 1e400 is more than a double holds, so such numbers are compared as text.
    as_read = [json.loads(r.value, parse_float=lambda x: x if x == "1e400" else float(x)) for r in routed]
    assert as_read == [{**members, "ts": 1777852801000} for members in good.values()]


def test_day_does_not_depend_on_time_zones(spark, monkeypatch):
    folder = os.path.join(data_root(), "sf0.001")
    want = dau_total(spark, folder).collect()
    monkeypatch.setenv("TZ", "Asia/Shanghai")
    time.tzset()
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        assert dau_total(spark, folder).collect() == want
    finally:
        monkeypatch.undo()
        time.tzset()
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_slide_longer_than_the_window(spark):
    df = spark.createDataFrame([("a", i, float(i)) for i in range(1, 12)], "id string, n long, v double")
    rows = sliding_count_windows(df, "id", "n", "v", size=2, slide=5).orderBy("k").collect()
    assert [(r.k, r.n, r.sum_v) for r in rows] == [(5, 2, 9.0), (10, 2, 19.0)]
