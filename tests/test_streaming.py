"""Streaming forms equal their batch forms when the same rows are replayed in batches."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import normalized_rows
from tests.conftest import data_root
from tidewater.plans import commerce, text
from tidewater.sinks.tables import KeyedTable
from tidewater.sources.files import read_table
from tidewater.streaming import drain
from tidewater.streaming import jobs


def _replay_folder(df, folder, order_col, parts):
    """Write ``df`` as ``parts`` files, one per range of ``order_col``, in order."""
    bounds = df.agg(F.min(order_col), F.max(order_col)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + (1 if isinstance(lo, int) else dt.timedelta(seconds=1))
    for i in range(parts):
        piece = df.filter((F.col(order_col) >= lo + i * step) & (F.col(order_col) < lo + (i + 1) * step))
        piece.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i:04d}"))
        # Files of one folder are picked up in name order, one per trigger.
    return folder


def _stream_of(spark, folder, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_daily_active_stream_equals_batch(spark, scale, tmp_path):
    small_dir = os.path.join(data_root(), scale)
    posts = read_table(spark, small_dir, "app_posts")
    folder = _replay_folder(posts, str(tmp_path / "in"), "post_id", 4)
    q = jobs.start_daily_active(_stream_of(spark, folder, posts.schema), str(tmp_path / "dau"),
                                str(tmp_path / "stages"), name="dau_test", available_now=True,
                                checkpoint=str(tmp_path / "ckpt"))
    drain(q, 600)
    stored = KeyedTable(spark, str(tmp_path / "dau"), ["log_date", "mid"], "log_date").read()
    batch = commerce.daily_active_devices(spark, small_dir)
    cols = ["log_date", "mid", "post_id", "ts"]
    got = [r.asDict() for r in stored.select(*cols).collect()]
    want = [r.asDict() for r in batch.select(*cols).collect()]
    assert normalized_rows(got, cols) == normalized_rows(want, cols)
    stages = KeyedTable(spark, str(tmp_path / "stages"), ["batch_id"]).read()
    totals = stages.agg(F.sum("n_in"), F.sum("n_kept")).first()
    assert totals[1] == batch.count()
    assert totals[0] == commerce.ingest_startup_logs(spark, small_dir).count()


def test_daily_active_restart_is_idempotent(spark, small_dir, tmp_path):
    posts = read_table(spark, small_dir, "app_posts")
    folder = _replay_folder(posts, str(tmp_path / "in"), "post_id", 2)
    args = (str(tmp_path / "dau"), str(tmp_path / "stages"))
    for _ in range(2):
        q = jobs.start_daily_active(_stream_of(spark, folder, posts.schema), *args, name="dau_restart",
                                    available_now=True, checkpoint=str(tmp_path / "ckpt"))
        drain(q, 600)
    stored = KeyedTable(spark, args[0], ["log_date", "mid"], "log_date").read()
    assert stored.count() == commerce.daily_active_devices(spark, small_dir).count()


def test_word_counts_per_batch_stream(spark, small_dir, tmp_path):
    docs = read_table(spark, small_dir, "documents").select("doc_id", "text")
    n = docs.count()
    folder = _replay_folder(docs, str(tmp_path / "in"), "doc_id", max(1, n // 100))
    q = jobs.start_batch_word_counts(_stream_of(spark, folder, docs.schema), str(tmp_path / "wc"),
                                     name="wc_test", available_now=True, checkpoint=str(tmp_path / "ckpt"))
    drain(q, 600)
    stored = KeyedTable(spark, str(tmp_path / "wc"), ["batch_id", "word"]).read()
    total = stored.agg(F.sum("n")).first()[0]
    assert total == text.word_count(spark, small_dir).agg(F.sum("n")).first()[0]


def _click_batches(spark, folder, batches):
    """A stream of made-up queue records: in each batch, (days back, number) of user u1's clicks on ad 7."""
    base = dt.datetime(2026, 5, 20)
    offset, schema = 0, "kafka_partition int, kafka_offset long, arrived_at timestamp, line string"
    for i, clicks in enumerate(batches):
        arrived, rows = base + dt.timedelta(seconds=i * 5, milliseconds=100), []
        for days_back, n in clicks:
            clicked = (base - dt.timedelta(days=days_back)).replace(tzinfo=dt.timezone.utc)
            rows += [(0, offset + k, arrived, f"{int(clicked.timestamp() * 1000)} north Aldmere u1 7") for k in range(n)]
            offset += n
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"b{i}"))
    return _stream_of(spark, folder, spark.createDataFrame([], schema).schema)


@pytest.mark.parametrize("batches, accepted", [
    ([[(0, 2)], [(0, 2)], [(0, 1)]], 4),             # the batch that reaches the threshold is accepted whole
    ([[(16, 2)], [(16, 2)], [(0, 1), (3, 1)]], 4),   # clicks of any age count
    ([[(0, 2)], [(1, 2)], [(2, 2)]], 6),             # no day reaches it
])
def test_clicks_of_banned_users_are_dropped(spark, tmp_path, batches, accepted):
    drain(jobs.start_click_fraud(_click_batches(spark, str(tmp_path / "in"), batches), str(tmp_path / "ads"), threshold=3,
                                 name="ban_case", available_now=True, checkpoint=str(tmp_path / "ckpt")), 600)
    tables = jobs.ad_tables(spark, str(tmp_path / "ads"))
    assert tables["accepted"].read().count() == accepted
    bans = [(r.user_id, r.banned_after) for r in tables["blacklist"].read().collect()]
    assert bans == ([("u1", dt.datetime(2026, 5, 20, 0, 0, 10))] if accepted == 4 else [])


def _sensor_batches(spark, folder, batches):
    schema = "line_id long, id string, ts timestamp, vc double"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"b{i:03d}"))
    return _stream_of(spark, folder, spark.createDataFrame([], schema).schema)


def _at(sec):
    return dt.datetime.fromtimestamp(sec, dt.timezone.utc).replace(tzinfo=None)


def test_rising_alarm_stream_ramp(spark, tmp_path):
    from tidewater.streaming.stateful import rising_alarm_stream
    base = 1549044000
    ramp = [(i + 1, "s1", _at(base + s), float(s - 120)) for i, s in enumerate(range(122, 137))]
    ramp.append((16, "s1", _at(base + 150), 36.0))
    # The last batch is a far-future reading of another sensor that moves the watermark on.
    stream = _sensor_batches(spark, str(tmp_path / "in"),
                             [ramp[:5], ramp[5:], [(17, "zz", _at(base + 10_000), 1.0)]])
    out = rising_alarm_stream(stream, "5 seconds")
    q = (out.writeStream.format("memory").queryName("alarm_case").outputMode("append")
         .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start())
    drain(q, 600)
    got = [(r.id, int(r.run_start.replace(tzinfo=dt.timezone.utc).timestamp()) - base)
           for r in spark.table("alarm_case").collect()]
    assert got == [("s1", 122)]


def test_keyed_timers_stream(spark, tmp_path):
    from tidewater.streaming.stateful import keyed_timers_stream
    base = 1549044000
    rows = [(1, "s1", _at(base + 1), 1.0), (2, "s1", _at(base + 1), 2.0), (3, "s1", _at(base + 3), 1.0)]
    stream = _sensor_batches(spark, str(tmp_path / "in"), [rows, [(4, "zz", _at(base + 100), 1.0)]])
    q = (keyed_timers_stream(stream).writeStream.format("memory").queryName("timer_case")
         .outputMode("append").option("checkpointLocation", str(tmp_path / "ckpt"))
         .trigger(availableNow=True).start())
    drain(q, 600)
    got = sorted((r.id, int(r.fire_ts.replace(tzinfo=dt.timezone.utc).timestamp()) - base)
                 for r in spark.table("timer_case").collect())
    assert got == [("s1", 2), ("s1", 4)]


def test_sale_detail_stream_equals_batch(spark, small_dir, tmp_path):
    entries = read_table(spark, small_dir, "binlog_entries")
    folder = _replay_folder(entries, str(tmp_path / "in"), "seq", 4)
    users = commerce.user_dimension(spark, small_dir)
    q = jobs.start_sale_detail(_stream_of(spark, folder, entries.schema), users, str(tmp_path / "sales"),
                               "2026-05-11", name="sales_test", available_now=True,
                               checkpoint=str(tmp_path / "ckpt"))
    drain(q, 600)
    stored = KeyedTable(spark, str(tmp_path / "sales"), ["doc_id"]).read()
    batch = commerce.sale_detail(spark, small_dir)
    cols = batch.columns
    got = [r.asDict() for r in stored.select(*cols).collect()]
    want = [r.asDict() for r in batch.collect()]
    assert normalized_rows(got, cols) == normalized_rows(want, cols)


def test_hot_items_stream_in_order_equals_batch(spark, tmp_path):
    from tidewater.plans import traffic
    base = 1778000000
    # Made-up behaviour lines in time order: a few items viewed over three hours.
    lines = []
    for i in range(300):
        item = [11, 12, 13, 14, 15][(i * 7) % 5 if i % 3 else 0]
        lines.append((i + 1, "f.csv", f"{100 + i % 9},{item},{item % 4},pv,{base + i * 37}"))
    lines.append((301, "f.csv", "1,1,1,cart,1"))
    schema = "line_id long, file_name string, line string"
    spark.createDataFrame(lines, schema).write.parquet(str(tmp_path / "data" / "behavior_lines.parquet"))
    batch = traffic.hot_items(spark, str(tmp_path / "data"))
    # The stream sees the same lines in four batches, then a far-future line that closes every window.
    for i in range(4):
        part = [r for r in lines if i * 75 < r[0] <= (i + 1) * 75]
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(str(tmp_path / "in" / f"b{i}"))
    spark.createDataFrame([(999, "f.csv", f"1,99,1,pv,{base + 10 ** 6}")], schema).coalesce(1).write.parquet(
        str(tmp_path / "in" / "b9"))
    q = jobs.start_hot_items(_stream_of(spark, str(tmp_path / "in"), spark.createDataFrame([], schema).schema),
                             str(tmp_path / "board"), name="hot_items_case", available_now=True,
                             checkpoint=str(tmp_path / "ckpt"))
    drain(q, 600)
    board = KeyedTable(spark, str(tmp_path / "board"), ["window_end", "rn"]).read()
    cols = ["window_end", "rn", "item_id", "clicks"]
    got = [r.asDict() for r in board.select(*cols).collect()]
    want = [r.asDict() for r in batch.select(*cols).collect()]
    assert normalized_rows(got, cols) == normalized_rows(want, cols)


def test_coupon_alert_stream_worked_case(spark, tmp_path):
    import json
    base = dt.datetime(2026, 5, 4, 10, 0, 0)
    schema = "post_id long, received_at timestamp, body string"

    def post(i, sec, mid, uid, evid):
        # Made-up app event for the test.
        body = json.dumps({"logtype": "event", "mid": mid, "uid": uid, "evid": evid, "itemid": 5})
        return (i, base + dt.timedelta(seconds=sec), body)

    rows = [post(1, 1, "m1", "u1", "coupon"), post(2, 2, "m1", "u2", "coupon"), post(3, 4, "m1", "u3", "coupon"),
            post(4, 1, "m2", "u1", "coupon"), post(5, 2, "m2", "u2", "coupon"), post(6, 3, "m2", "u3", "coupon"),
            post(7, 5, "m2", "u3", "clickItem")]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "in" / "b0"))
    spark.createDataFrame([post(8, 3600, "m9", "u9", "addCart")], schema).coalesce(1).write.parquet(
        str(tmp_path / "in" / "b1"))
    q = (jobs.coupon_alert_stream(_stream_of(spark, str(tmp_path / "in"), spark.createDataFrame([], schema).schema))
         .writeStream.format("memory").queryName("coupon_case").outputMode("append")
         .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start())
    drain(q, 600)
    alerts = spark.table("coupon_case").collect()
    assert {a.mid for a in alerts} == {"m1"}
    assert all(a.uids == ["u1", "u2", "u3"] for a in alerts)


def test_routed_posts_archived_by_day(spark, small_dir, tmp_path):
    from tidewater.sinks.text import archive_logs
    posts = read_table(spark, small_dir, "app_posts")
    folder = _replay_folder(posts, str(tmp_path / "in"), "post_id", 2)
    routed = jobs.route_posts_stream(_stream_of(spark, folder, posts.schema))
    q = archive_logs(routed, str(tmp_path / "archive"), str(tmp_path / "ckpt"))
    q.processAllAvailable()
    q.stop()
    archived = spark.read.text(str(tmp_path / "archive"))
    assert archived.count() == commerce.route_app_logs(spark, small_dir).count()
    days = {str(r.dt) for r in archived.select("dt").distinct().collect()}
    expected = {str(r[0]) for r in commerce.ingest_startup_logs(spark, small_dir).select("log_date")
                .union(commerce.ingest_event_logs(spark, small_dir).select("log_date")).distinct().collect()}
    assert days == expected


def _replayed(spark, small_dir, tmp_path, table, order_col, parts=3):
    rows = read_table(spark, small_dir, table)
    folder = _replay_folder(rows, str(tmp_path / "in"), order_col, parts)
    return lambda: _stream_of(spark, folder, rows.schema)


def _same_rows(got, want):
    cols = want.columns
    assert (normalized_rows([r.asDict() for r in got.select(*cols).collect()], cols)
            == normalized_rows([r.asDict() for r in want.collect()], cols))


@pytest.mark.parametrize("scale", ["odd"])
def test_click_fraud_job_bans_the_batch_offenders_and_replays_cleanly(spark, scale, tmp_path):
    from tidewater.plans import ads
    data_dir = os.path.join(data_root(), scale)
    stream = _replayed(spark, data_dir, tmp_path, "ad_click_lines", "arrived_at")
    for _ in range(2):  # the second run finds nothing new
        drain(jobs.start_click_fraud(stream(), str(tmp_path / "ads"), name="fraud_case", available_now=True,
                                     checkpoint=str(tmp_path / "ckpt")), 600)
    tables = {name: table.read() for name, table in jobs.ad_tables(spark, str(tmp_path / "ads")).items()}
    _same_rows(tables["blacklist"], ads.ad_offenders(spark, data_dir))
    counted = tables["daily_counts"]
    assert counted.agg(F.sum("n")).first()[0] == tables["accepted"].count() > 0
    _same_rows(counted, tables["accepted"].groupBy("dt", "area", "city", "ad_id").agg(F.count(F.lit(1)).alias("n")))
    best = {(r.dt, r.area): r.n for r in counted.groupBy("dt", "area", "ad_id").agg(F.sum("n").alias("n"))
            .groupBy("dt", "area").agg(F.max("n").alias("n")).collect()}
    published = {(r.key, r.field): r.value for r in tables["top3"].collect()}
    assert len(published) == len(best)
    for (day, area), n in best.items():
        assert f'":{n}}}' in published[f"top3_ads_per_day:{day}", area].split(",")[0] + "}"


def test_ad_trend_is_that_of_the_newest_complete_window(spark, small_dir, tmp_path):
    from tidewater.plans import ads
    stream = _replayed(spark, small_dir, tmp_path, "ad_click_lines", "arrived_at")
    drain(jobs.start_ad_trend(stream(), str(tmp_path / "trend"), available_now=True, checkpoint=str(tmp_path / "ckpt")), 600)
    trend = KeyedTable(spark, str(tmp_path / "trend"), ["ad_id"]).read()
    newest = trend.agg(F.max("window_end")).first()[0]
    _same_rows(trend, ads.ad_minute_trend(spark, small_dir).filter(F.col("window_end") == newest))


def test_user_order_and_mirror_tables_follow_the_change_feed(spark, small_dir, tmp_path):
    from tidewater.plans import shop
    stream = _replayed(spark, small_dir, tmp_path, "binlog_entries", "seq")
    kept = {"users": (jobs.start_user_table, ["id"], None), "orders": (jobs.start_order_table, ["id"], "create_date"),
            "mirror": (jobs.start_shop_mirror, shop.ROW, "table_name")}
    for name, (start, _, _) in kept.items():
        for _ in range(2):  # a restart leaves the table as it is
            drain(start(stream(), str(tmp_path / name), name=f"{name}_case", available_now=True,
                        checkpoint=str(tmp_path / f"{name}_ckpt")), 600)
    stored = {name: KeyedTable(spark, str(tmp_path / name), keys, by).read() for name, (_, keys, by) in kept.items()}
    _same_rows(stored["users"], commerce.user_dimension(spark, small_dir))
    _same_rows(stored["orders"], commerce.gmv_orders(spark, small_dir))
    _same_rows(stored["mirror"].filter("op != 'DELETE'"), shop.shop_mirror(spark, small_dir))
    # Sale details can take the stored users.
    drain(jobs.start_sale_detail(stream(), KeyedTable(spark, str(tmp_path / "users"), ["id"]), str(tmp_path / "sales"),
                                 "2026-05-11", available_now=True, checkpoint=str(tmp_path / "sales_ckpt")), 600)
    _same_rows(KeyedTable(spark, str(tmp_path / "sales"), ["doc_id"]).read(), commerce.sale_detail(spark, small_dir))


def test_redelivered_change_does_not_replace_a_newer_one(spark, tmp_path):
    from tidewater.sinks.tables import upsert_newest
    table = KeyedTable(spark, str(tmp_path / "t"), ["id"])
    for batch_id, row in enumerate([("a", 5, "old"), ("a", 9, "new"), ("a", 5, "old")]):
        upsert_newest(table, spark.createDataFrame([row], "id string, seq long, value string"), batch_id, "seq")
    assert [tuple(r) for r in table.read().collect()] == [("a", 9, "new")]


def test_routed_changes_are_published_to_their_topics(spark, small_dir, tmp_path):
    stream = _replayed(spark, small_dir, tmp_path, "binlog_entries", "seq")
    sent = str(tmp_path / "sent")
    drain(jobs.start_publishing(jobs.route_changes_stream(stream()), lambda records: records.write.mode("append").parquet(sent),
                                "publish_case", available_now=True, checkpoint=str(tmp_path / "ckpt")), 600)
    _same_rows(spark.read.parquet(sent), commerce.route_binlog(spark, small_dir).select("topic", "value"))
