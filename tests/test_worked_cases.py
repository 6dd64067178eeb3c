"""Small hand-built cases for individual operators, with expected values worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from tidewater.functions.formats import mask_phone
from tidewater.functions.text import jvm_split_words
from tidewater.operators.ingest import route_changes
from tidewater.operators.joins import age_in_days_div_365, interval_join
from tidewater.operators.order import running_per_key
from tidewater.operators.ranking import top_n
from tidewater.operators.search import share
from tidewater.operators.stateful import (arrival_watermark, blacklist_loop, lateness_class,
                                          rising_alarm, window_firings)
from tidewater.operators.windows import (count_windows, sessions, sliding_count_windows,
                                         sliding_window_agg, tumbling_window_agg)
from tidewater.plans.products import city_remark

RAMP_BASE = 1549044000


def _ts(sec):
    return dt.datetime.fromtimestamp(sec, dt.timezone.utc).replace(tzinfo=None)


def _ramp(spark):
    rows = [(i + 1, "s1", _ts(RAMP_BASE + s), float(s - 120)) for i, s in enumerate(range(122, 137))]
    rows.append((16, "s1", _ts(RAMP_BASE + 150), 36.0))
    return spark.createDataFrame(rows, "line_id long, id string, ts timestamp, vc double")


def _starts(df, col="window_start"):
    return sorted((int(r[0].replace(tzinfo=dt.timezone.utc).timestamp()) - RAMP_BASE, r[1])
                  for r in df.select(col, "n").collect())


def test_split_keeps_leading_and_inner_empty_words(spark):
    df = spark.createDataFrame([(" a  b  ",), ("   ",), ("",)], "line string")
    got = [r[0] for r in df.select(jvm_split_words(F.col("line"))).collect()]
    assert got == [["", "a", "", "b"], [], [""]]


def test_running_sum_one_output_per_row(spark):
    df = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (3, "a", 4), (4, "b", 3)],
                               "o long, k string, v long")
    out = running_per_key(df, "k", "o", F.floor(F.col("o") / 2), {"s": ("sum", "v")})
    assert sorted((r.k, r.o, r.s) for r in out.collect()) == [("a", 1, 1), ("a", 3, 5), ("b", 2, 2), ("b", 4, 5)]


def test_count_windows_seven_ones(spark):
    df = spark.createDataFrame([(i, "k", 1.0) for i in range(1, 8)], "line_id long, id string, vc double")
    tumbling = sorted(r.sum_vc for r in count_windows(df, "id", "line_id", "vc", 3).collect())
    sliding = sorted((r.k, r.sum_vc) for r in sliding_count_windows(df, "id", "line_id", "vc", 5, 2).collect())
    assert tumbling == [3.0, 3.0]
    assert sliding == [(2, 2.0), (4, 4.0), (6, 5.0)]


def test_ramp_tumbling_windows(spark):
    out = tumbling_window_agg(_ramp(spark), "id", "ts", "5 seconds", [F.count(F.lit(1)).alias("n")])
    assert _starts(out) == [(120, 3), (125, 5), (130, 5), (135, 2), (150, 1)]


def test_ramp_sliding_windows(spark):
    out = sliding_window_agg(_ramp(spark), "id", "ts", "5 seconds", "2 seconds", {"n": ("count", None)})
    expected = [(118, 1), (120, 3)] + [(s, 5) for s in range(122, 133, 2)] + [
        (134, 3), (136, 1), (146, 1), (148, 1), (150, 1)]
    assert _starts(out) == expected


def test_sessions_break_on_gap_above_five_seconds(spark):
    out = sessions(_ramp(spark), "id", "ts", "5 seconds")
    assert _starts(out, "session_start") == [(122, 15), (150, 1)]
    df = spark.createDataFrame([("k", _ts(s)) for s in (0, 5, 11)], "id string, ts timestamp")
    got = sorted((int(r.session_start.replace(tzinfo=dt.timezone.utc).timestamp()),
                  int(r.session_end.replace(tzinfo=dt.timezone.utc).timestamp()), r.n)
                 for r in sessions(df, "id", "ts", 5).collect())
    assert got == [(0, 10, 2), (11, 16, 1)]


def test_lateness_classes(spark):
    rows = [(i + 1, "k", _ts(s)) for i, s in enumerate([1, 2, 8, 3, 10, 4])]
    df = spark.createDataFrame(rows, "line_id long, id string, ts timestamp")
    marked = arrival_watermark(df, "line_id", "ts", 3).withColumn(
        "cls", lateness_class(F.lit(_ts(5)).cast("timestamp"), F.col("watermark"), 2))
    got = {int(r.ts.replace(tzinfo=dt.timezone.utc).timestamp()): r.cls
           for r in marked.filter(F.col("ts") < F.lit(_ts(5))).collect()}
    assert got == {1: "on_time", 2: "on_time", 3: "allowed", 4: "expired"}
    firings = window_firings(marked.filter(F.col("ts") < F.lit(_ts(5))).withColumn("w", F.lit(0)),
                             ["w"], "cls", "line_id")
    assert sorted((r.firing, r.n) for r in firings.collect()) == [(1, 2), (2, 3)]


def test_rising_alarm_cases(spark):
    ramp = rising_alarm(_ramp(spark), "id", "ts", "line_id", "vc", 5)
    assert [int(r.alarm_ts.replace(tzinfo=dt.timezone.utc).timestamp()) - RAMP_BASE
            for r in ramp.collect() if r.run_start < _ts(RAMP_BASE + 140)] == [127]
    rows = [(i + 1, "k", _ts(s), v) for i, (s, v) in enumerate([(1, 1.0), (3, 2.0), (4, 2.0), (8, 3.0), (9, 4.0)])]
    df = spark.createDataFrame(rows, "line_id long, id string, ts timestamp, vc double")
    got = [int(r.alarm_ts.replace(tzinfo=dt.timezone.utc).timestamp())
           for r in rising_alarm(df, "id", "ts", "line_id", "vc", 5).collect()]
    assert got == [9]


def test_blacklist_batches_of_two_two_one(spark):
    rows = [("u", "d", "7", b) for b, n in enumerate([2, 2, 1]) for _ in range(n)]
    df = spark.createDataFrame(rows, "user_id string, dt string, ad_id string, batch long")
    out = blacklist_loop(df, "batch", F.col("_ban_batch") + 1, ["dt", "user_id", "ad_id"], "user_id", 3)
    assert [(r.user_id, r.banned_after, r.accepted_clicks) for r in out.collect()] == [("u", 2, 4)]


def test_interval_join_either_side_first(spark):
    orders = spark.createDataFrame([("o1", _ts(100))], "id string, o_ts timestamp")
    details = spark.createDataFrame([("d1", "o1", _ts(50)), ("d2", "o1", _ts(350)), ("d3", "o1", _ts(500))],
                                    "did string, oid string, d_ts timestamp")
    got = sorted(r.did for r in interval_join(orders, details, "id", "oid", "o_ts", "d_ts", 300).collect())
    assert got == ["d1", "d2"]


def test_city_remark(spark):
    rows = [("g", c, n) for c, n in [("A", 5), ("B", 3), ("C", 2)]] + [("h", "A", 3), ("h", "B", 1)]
    df = spark.createDataFrame(rows, "g string, city string, n long")
    got = {r.g: r.city_remark for r in city_remark(df, ["g"], "city").collect()}
    assert got == {"g": "A:50.00%,B:30.00%,其他:20.00%", "h": "A:75.00%,B:25.00%"}


def test_top_n_with_and_without_ties(spark):
    df = spark.createDataFrame([("g", "p", 5), ("g", "q", 4), ("g", "r", 3), ("g", "s", 3)],
                               "g string, k string, n long")
    assert top_n(df, "g", [F.col("n").desc()], 3, ties=True).count() == 4
    assert top_n(df, "g", [F.col("n").desc(), F.col("k")], 3).count() == 3


def test_truncated_shares(spark):
    df = spark.createDataFrame([(2, 3), (1, 3)], "part long, total long")
    got = [r[0] for r in df.select(share(F.col("part"), F.col("total"))).collect()]
    assert got == [66.6, 33.3]
    assert round(100 - 33.3 - 33.3, 1) == 33.4


def test_phone_mask_and_age(spark):
    df = spark.createDataFrame([("12345678901",), ("12",), ("",)], "p string")
    assert [r[0] for r in df.select(mask_phone(F.col("p"))).collect()] == ["1234*******", "12*******", ""]
    ages = spark.createDataFrame([(dt.date(2000, 1, 1),)], "b date").select(
        age_in_days_div_365(F.col("b"), F.lit(dt.date(2019, 12, 28))))
    assert ages.first()[0] == 20


def test_change_routing_keeps_inserts_and_user_updates(spark):
    rows = [(1, "ROWDATA", "order_info", "INSERT", [{"id": "1"}]),
            (2, "ROWDATA", "order_info", "UPDATE", [{"id": "1"}]),
            (3, "ROWDATA", "user_info", "UPDATE", [{"id": "9"}]),
            (4, "ROWDATA", "user_info", "DELETE", [{"id": "9"}]),
            (5, "TRANSACTIONEND", None, None, None)]
    df = spark.createDataFrame(rows, "seq long, entry_type string, table_name string, op string, "
                                     "rows array<map<string,string>>")
    assert sorted(r.seq for r in route_changes(df).collect()) == [1, 3]


def test_watermark_per_batch_trails_by_one_batch(spark):
    rows = [(i + 1, _ts(s), b) for i, (s, b) in enumerate([(1, 0), (2, 0), (9, 1), (3, 2), (4, 3), (5, 3), (30, 4)])]
    df = spark.createDataFrame(rows, "line_id long, ts timestamp, batch long")
    got = {r.line_id: r.watermark for r in arrival_watermark(df, "line_id", "ts", 3, batch_col="batch").collect()}
    assert got[1] is None and got[2] is None
    assert got[3] == _ts(-1) and got[4] == _ts(6) and got[7] == _ts(6)


def test_approximate_visitors_within_bounds(spark):
    import os

    from tests.conftest import data_root
    from tidewater.plans.traffic import unique_visitors, unique_visitors_approx
    for scale in ("sf0.01", "odd"):
        d = os.path.join(data_root(), scale)
        exact = {r.window_end: r.uv for r in unique_visitors(spark, d).collect()}
        approx = {r.window_end: r.uv_approx for r in unique_visitors_approx(spark, d).collect()}
        assert exact.keys() == approx.keys()
        for w, uv in exact.items():
            if uv < 100:
                assert approx[w] == uv
            else:
                assert abs(approx[w] - uv) <= 0.05 * uv
