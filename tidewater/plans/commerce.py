"""Commerce jobs: app-log routing, daily active devices, revenue, coupon abuse,
change-feed routing, order joins, the sale-detail index and its search."""

from __future__ import annotations

import datetime as dt_mod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.ingest import (Parsed, detail_rows, event_logs, order_rows,
                                        parse_app_posts, parse_event_records, route_app_logs as route_posts,
                                        route_changes, startup_logs, user_images)
from tidewater.functions.formats import mask_phone
from tidewater.operators.joins import age_in_days_div_365, interval_join
from tidewater.operators.search import bm25_scores, match_all, share, terms_facet
from tidewater.operators.stateful import (arrival_watermark, dedup_stage_counts, first_per_key, latest_per_key,
                                          micro_batch_start)
from tidewater.operators.windows import pane_index
from tidewater.sources.files import read_table

DEFAULT_DAY = "2026-05-06"
DEFAULT_AS_OF = "2026-05-11"
DEFAULT_KEYWORD = "red widget"
# Micro-batch interval of the daily-active-devices job.
DAU_BATCH = "5 seconds"


def _day(value) -> dt_mod.date:
    return value if isinstance(value, dt_mod.date) else dt_mod.date.fromisoformat(str(value))


# ------------------------------------------------------------------ app logs

def app_posts(spark: SparkSession, data_dir: str, days: list | None = None) -> Parsed:
    """Parsed app posts (rows with kind and variant body, and invalid bodies).

    With ``days``, only posts received on those UTC days are read: the range
    predicate on the raw receive time reaches the Parquet scan, so row groups
    of other days are skipped by their statistics.
    """
    raw = read_table(spark, data_dir, "app_posts")
    if days:
        first, last = min(days), max(days)
        kind = raw.schema["received_at"].dataType
        # Text, because Python would read a datetime in the machine's time zone.
        start, end = (F.lit(f"{day} 00:00:00").cast(kind) for day in (first, last + dt_mod.timedelta(days=1)))
        raw = raw.filter((F.col("received_at") >= start) & (F.col("received_at") < end))
    return parse_app_posts(raw)


def route_app_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stamped app logs routed to ``startup`` or ``event``: ``post_id, topic, value``."""
    return route_posts(app_posts(spark, data_dir)).select("post_id", "topic", "value")


def route_app_logs_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted logs whose body is not a JSON object, unchanged: ``post_id, received_at, body``."""
    return app_posts(spark, data_dir).rejects.select("post_id", "received_at", "body")


def ingest_startup_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed startups: ``post_id, mid, uid, appid, area, os, ch, vs, ts, log_date, log_hour``."""
    return startup_logs(app_posts(spark, data_dir))


def ingest_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed app events with numeric ids as text."""
    return event_logs(app_posts(spark, data_dir))


def daily_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's first startup per day (earliest ts, then post id)."""
    starts = ingest_startup_logs(spark, data_dir)
    cols = ["post_id", "uid", "area", "os", "ch", "vs", "ts", "log_hour"]
    return first_per_key(starts, ["log_date", "mid"], ["ts", "post_id"], cols)


def _dau_of(spark: SparkSession, data_dir: str, days: list, cols: tuple | list = ("log_hour",)) -> DataFrame:
    starts = startup_logs(app_posts(spark, data_dir, days)).filter(F.col("log_date").isin(*days))
    return first_per_key(starts, ["log_date", "mid"], ["ts", "post_id"], list(cols))


def dau_total(spark: SparkSession, data_dir: str, dt=DEFAULT_DAY) -> DataFrame:
    """Distinct devices with a startup on ``dt``: one row ``dt, dau``."""
    day = _day(dt)
    starts = startup_logs(app_posts(spark, data_dir, [day])).filter(F.col("log_date") == F.lit(day))
    return starts.agg(F.count_distinct("mid").alias("dau")).select(
        F.lit(day).alias("dt"), F.col("dau").cast("long"))


def dau_by_hour(spark: SparkSession, data_dir: str, dt=DEFAULT_DAY) -> DataFrame:
    """Devices by hour of their first startup on ``dt``: ``log_hour, n``."""
    first = _dau_of(spark, data_dir, [_day(dt)])
    return first.groupBy("log_hour").agg(F.count(F.lit(1)).alias("n"))


def dau_by_area(spark: SparkSession, data_dir: str, dt=DEFAULT_DAY) -> DataFrame:
    """Devices by area and channel of their first startup on ``dt``: ``area, ch, n``."""
    first = _dau_of(spark, data_dir, [_day(dt)], ["area", "ch"])
    return first.groupBy("area", "ch").agg(F.count(F.lit(1)).alias("n"))


def dau_hours_compare(spark: SparkSession, data_dir: str, dt=DEFAULT_DAY) -> DataFrame:
    """Hourly first-startup counts of ``dt`` and the day before: ``log_hour, today, yesterday``."""
    today = _day(dt)
    yesterday = today - dt_mod.timedelta(days=1)
    first = _dau_of(spark, data_dir, [today, yesterday])
    return first.groupBy("log_hour").agg(
        F.count(F.when(F.col("log_date") == F.lit(today), 1)).alias("_t"),
        F.count(F.when(F.col("log_date") == F.lit(yesterday), 1)).alias("_y")).select(
        "log_hour",
        F.when(F.col("_t") > 0, F.col("_t")).alias("today"),
        F.when(F.col("_y") > 0, F.col("_y")).alias("yesterday"))


def dau_stage_counts(spark: SparkSession, data_dir: str, interval=DAU_BATCH) -> DataFrame:
    """Startups per micro-batch before and after each dedup stage:
    ``batch_start, n_in, n_new, n_kept``."""
    starts = ingest_startup_logs(spark, data_dir).withColumn(
        "batch_start", micro_batch_start(F.col("ts"), interval))
    return dedup_stage_counts(starts, "batch_start", ["log_date", "mid"])


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """New devices per day and their return on later days: ``first_day, day_no, devices, share``.

    ``share`` is that of the devices new on ``first_day`` that start the app
    ``day_no`` days later.
    """
    days = ingest_startup_logs(spark, data_dir).select("mid", "log_date").distinct()
    first = F.min("log_date").over(Window.partitionBy("mid"))  # a device has one row per day
    returns = (days.withColumn("first_day", first)
               .groupBy("first_day", F.datediff("log_date", "first_day").alias("day_no"))
               .agg(F.count(F.lit(1)).alias("devices")))
    new = F.max(F.when(F.col("day_no") == 0, F.col("devices"))).over(Window.partitionBy("first_day"))
    return returns.withColumn("share", F.col("devices") / new)


def _coupon_alerts(events: DataFrame, size_s: int, slide_s: int, min_users: int,
                   watermark: Column | None = None) -> DataFrame:
    """Latest alert per device and minute, from events ``mid, uid, evid, itemid, ts``.

    An event belongs to the windows that hold it (with a ``watermark``, to those still
    open).  It is sent once to each minute in which such windows end, and spread over
    them there, so that all that follows needs no further shuffle.  Lists are built
    only for windows that have enough coupons and no click.
    """
    coupon = F.col("evid") == "coupon"
    pane = pane_index(F.col("ts"), slide_s)
    first = pane if watermark is None else F.greatest(pane, pane_index(watermark, slide_s))
    minute_of = lambda k: F.floor(k * F.lit(slide_s) / F.lit(60)).cast("long")
    held = (events.select("mid", "evid", F.when(coupon, F.col("uid")).alias("uid"), F.when(coupon, F.col("itemid")).alias("itemid"),
                          (first + 1).alias("_from"), (pane + size_s // slide_s).alias("_to")).filter("_from <= _to")
            .withColumn("_minute", F.explode(F.sequence(minute_of(F.col("_from")), minute_of(F.col("_to"))))))
    # A number of partitions that stays: the rows are few here next to those they are spread into.
    parts = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = (held.repartition(parts, "mid", "_minute")
               .groupBy("mid", "_minute", "_from", "_to", "evid", "uid", "itemid").agg(F.count(F.lit(1)).cast("int").alias("n")))
    spread = (counted.withColumn("_k", F.explode(F.sequence("_from", "_to")))
              .filter(minute_of(F.col("_k")) == F.col("_minute")))
    window = Window.partitionBy("mid", "_minute", "_k")
    hopeful = (spread.withColumn("_coupons", F.count("uid").over(window))
               .withColumn("_clicks", F.count(F.when(F.col("evid") == "clickItem", 1)).over(window))
               .filter((F.col("_coupons") >= min_users) & (F.col("_clicks") == 0)))
    windows = hopeful.groupBy("mid", "_minute", "_k").agg(
        F.array_sort(F.collect_set("uid")).alias("uids"), F.array_sort(F.collect_set("itemid")).alias("item_ids"),
        F.collect_list(F.struct("evid", "n")).alias("_e"))
    alerts = (windows.filter(F.size("uids") >= min_users)
              .withColumn("ts", F.timestamp_micros(F.col("_k") * F.lit(slide_s * 1_000_000))))
    latest = latest_per_key(alerts, ["mid", "_minute"], ["ts"], ["uids", "item_ids", "_e", "ts"])
    listed = F.flatten(F.transform("_e", lambda e: F.array_repeat(e["evid"], e["n"])))
    return latest.select("mid", F.date_trunc("minute", "ts").alias("alert_minute"), "uids", "item_ids",
                         F.array_sort(listed).alias("events"), "ts")


def coupon_alerts(spark: SparkSession, data_dir: str, size_s: int = 30, slide_s: int = 3,
                  min_users: int = 3) -> DataFrame:
    """Devices where at least ``min_users`` users take coupons in a window without any item click.

    The latest alert of each (device, minute) wins.
    Output: ``mid, alert_minute, uids, item_ids, events, ts``.
    """
    return _coupon_alerts(ingest_event_logs(spark, data_dir), size_s, slide_s, min_users)


def coupon_alerts_stream(spark: SparkSession, data_dir: str, delay="3 seconds", size_s: int = 30,
                         slide_s: int = 3, min_users: int = 3) -> DataFrame:
    """Coupon alerts as a stream in batches of ``slide_s`` seconds finally leaves them.

    An event that arrives late misses the windows that the watermark, the
    latest event time of earlier batches minus ``delay``, has closed.
    """
    events = parse_event_records(read_table(spark, data_dir, "event_records")).rows
    events = events.withColumn("_batch", pane_index(F.col("arrived_at"), slide_s))
    marked = arrival_watermark(events, "record_id", "ts", delay, batch_col="_batch")
    alerts = _coupon_alerts(marked, size_s, slide_s, min_users, F.col("watermark"))
    return alerts.withColumn("events", F.array_compact("events"))


# ------------------------------------------------------------------ change feed

def binlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "binlog_entries")


def route_binlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published after-images: ``seq, row_no, topic, value``."""
    return route_changes(binlog(spark, data_dir))


def orders(spark: SparkSession, data_dir: str, days: list | None = None) -> DataFrame:
    """Orders, of all days or of those given."""
    return order_rows(binlog(spark, data_dir), days=days)


def ingest_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order details: ``id, order_id, sku_id, sku_name, order_price, sku_num, exec_ts``."""
    return detail_rows(binlog(spark, data_dir))


def gmv_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed orders with date, hour and masked phone, one per order id."""
    return stored_orders(orders(spark, data_dir))


def stored_orders(o: DataFrame) -> DataFrame:
    """Parsed orders as they are stored, with the phone number masked."""
    return o.select("id", "user_id", "order_status",
                    F.col("amount").cast("double").alias("total_amount"),
                    "create_time", "create_date", "create_hour",
                    mask_phone(F.col("consignee_tel")).alias("consignee_tel"))


def _gmv_of(spark: SparkSession, data_dir: str, days: list) -> DataFrame:
    return orders(spark, data_dir, days)


def gmv_total(spark: SparkSession, data_dir: str, dt=DEFAULT_DAY) -> DataFrame:
    """Order amount of one day: one row ``dt, gmv`` (null without amounts)."""
    day = _day(dt)
    o = _gmv_of(spark, data_dir, [day])
    return o.agg(F.sum("amount").cast("decimal(18,2)").alias("gmv")).select(
        F.lit(day).alias("dt"), "gmv")


def gmv_by_hour(spark: SparkSession, data_dir: str, dt=DEFAULT_DAY) -> DataFrame:
    """Order amount of one day per creation hour: ``create_hour, amount``."""
    o = _gmv_of(spark, data_dir, [_day(dt)])
    return o.groupBy("create_hour").agg(F.sum("amount").cast("decimal(18,2)").alias("amount"))


def gmv_hours_compare(spark: SparkSession, data_dir: str, dt=DEFAULT_DAY) -> DataFrame:
    """Hourly amount of ``dt`` beside the day before: ``create_hour, today, yesterday``."""
    today = _day(dt)
    yesterday = today - dt_mod.timedelta(days=1)
    o = _gmv_of(spark, data_dir, [today, yesterday])
    return o.groupBy("create_hour").agg(
        F.sum(F.when(F.col("create_date") == F.lit(today), F.col("amount"))).cast("decimal(18,2)")
        .alias("today"),
        F.sum(F.when(F.col("create_date") == F.lit(yesterday), F.col("amount"))).cast("decimal(18,2)")
        .alias("yesterday"))


# Display labels of the dashboard headline metrics.
HEADLINE_LABELS = {"dau": "Daily active devices", "order_amount": "Order amount"}


def realtime_totals(spark: SparkSession, data_dir: str, dt=DEFAULT_DAY) -> DataFrame:
    """Dashboard headline: rows ``dau`` and ``order_amount`` with ``id, name, value``."""
    dau = dau_total(spark, data_dir, dt).select(
        F.lit("dau").alias("id"), F.lit(HEADLINE_LABELS["dau"]).alias("name"),
        F.col("dau").cast("double").alias("value"))
    gmv = gmv_total(spark, data_dir, dt).select(
        F.lit("order_amount").alias("id"), F.lit(HEADLINE_LABELS["order_amount"]).alias("name"),
        F.col("gmv").cast("double").alias("value"))
    return dau.unionByName(gmv)


def user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of each user (largest seq wins): ``id, login_name, user_level,
    birthday, gender, operate_time``."""
    return latest_users(binlog(spark, data_dir)).drop("seq")


def latest_users(entries: DataFrame) -> DataFrame:
    """The last version of each user in the entries, with its ``seq``."""
    return latest_per_key(user_images(entries), "id", ["seq"],
                          ["login_name", "user_level", "birthday", "gender", "operate_time", "seq"])


def order_detail_full_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and details matched on order id, unmatched rows of both sides kept."""
    o = orders(spark, data_dir).select(F.col("id").alias("order_id"), F.col("exec_ts").alias("order_ts"))
    d = ingest_order_details(spark, data_dir).select(
        "order_id", F.col("id").alias("order_detail_id"), F.col("exec_ts").alias("detail_ts"))
    return o.join(d, "order_id", "full_outer").select("order_id", "order_detail_id", "order_ts",
                                                       "detail_ts")


def _pairs(spark: SparkSession, data_dir: str, ttl, days=None) -> DataFrame:
    o = orders(spark, data_dir, days)
    d = ingest_order_details(spark, data_dir).select(
        F.col("id").alias("order_detail_id"), F.col("order_id").alias("d_order_id"),
        "sku_id", "sku_name", "order_price", F.col("exec_ts").alias("detail_ts"))
    return interval_join(o, d, "id", "d_order_id", "exec_ts", "detail_ts", ttl)


def order_detail_interval_join(spark: SparkSession, data_dir: str, ttl="300 seconds") -> DataFrame:
    """Order/detail pairs whose feed times are within ``ttl``: ``order_id, order_detail_id,
    order_ts, detail_ts``."""
    pairs = _pairs(spark, data_dir, ttl)
    return pairs.select(F.col("id").alias("order_id"), "order_detail_id",
                        F.col("exec_ts").alias("order_ts"), "detail_ts")


def sale_detail(spark: SparkSession, data_dir: str, ttl="300 seconds", as_of=DEFAULT_AS_OF, days=None
                ) -> DataFrame:
    """Wide sale rows: order/detail pairs within ``ttl`` enriched with the user's current profile.

    With ``days``, only those of orders created then, chosen before orders are grouped.

    The user join is keyed by user id; a few shared users are on most
    orders, which adaptive skew-join splitting (or a broadcast of the user
    table when its measured size is small) absorbs.
    """
    pairs = _pairs(spark, data_dir, ttl, days)
    users = user_dimension(spark, data_dir).select(
        F.col("id").alias("u_id"), "gender", "user_level", "birthday")
    joined = pairs.join(users, pairs["user_id"] == users["u_id"], "left")
    birthday = F.try_to_date(F.when(F.col("birthday") != "", F.col("birthday")), "yyyy-MM-dd")
    age = F.coalesce(age_in_days_div_365(birthday, F.lit(_day(as_of))), F.lit(0))
    return joined.select(
        "order_detail_id", F.col("id").alias("order_id"), "order_status",
        F.col("create_time_text").alias("create_time"), "user_id", "sku_id", "sku_name",
        F.col("order_price").alias("sku_price"),
        F.col("gender").alias("user_gender"), "user_level",
        age.cast("int").alias("user_age"),
        F.date_format("create_date", "yyyy-MM-dd").alias("dt"))


def sale_hits(spark: SparkSession, data_dir: str, dt=DEFAULT_DAY, keyword=DEFAULT_KEYWORD) -> DataFrame:
    """Sale rows of one day whose product name holds every keyword token."""
    return sale_detail(spark, data_dir, days=[_day(dt)]).filter(match_all(F.col("sku_name"), keyword))


def sale_search_stats(spark: SparkSession, data_dir: str, dt=DEFAULT_DAY, keyword=DEFAULT_KEYWORD
                      ) -> DataFrame:
    """Hit count with gender and age-band shares (truncated per-mille)."""
    hits = sale_hits(spark, data_dir, dt, keyword)
    agg = hits.agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(F.col("user_gender") == "F", 1)).alias("_f"),
        F.count(F.when(F.col("user_age") < 20, 1)).alias("_u20"),
        F.count(F.when((F.col("user_age") >= 20) & (F.col("user_age") <= 29), 1)).alias("_u30"))
    female = share(F.col("_f"), F.col("total"))
    under20 = share(F.col("_u20"), F.col("total"))
    age20 = share(F.col("_u30"), F.col("total"))
    return agg.select(
        F.col("total").cast("long"),
        female.alias("female_pct"), (F.lit(100.0) - female).alias("male_pct"),
        under20.alias("under20_pct"), age20.alias("age20to29_pct"),
        (F.lit(100.0) - under20 - age20).alias("age30plus_pct"))


def sale_search_facets(spark: SparkSession, data_dir: str, dt=DEFAULT_DAY, keyword=DEFAULT_KEYWORD
                       ) -> DataFrame:
    """Term facets over the hits: top 2 genders and top 100 ages: ``facet, key, n``."""
    hits = sale_hits(spark, data_dir, dt, keyword)
    gender = terms_facet(hits, "user_gender", 2).select(F.lit("gender").alias("facet"), "key", "n")
    age = terms_facet(hits, "user_age", 100, numeric=True).select(F.lit("age").alias("facet"), "key", "n")
    return gender.unionByName(age)


def sale_search_page(spark: SparkSession, data_dir: str, dt=DEFAULT_DAY, keyword=DEFAULT_KEYWORD,
                     page: int = 1, size: int = 20) -> DataFrame:
    """One page of hits in BM25 relevance order over product names (ties by detail id).

    Output: sale-detail columns plus ``score`` and ``rn`` (1-based position).
    """
    day = sale_detail(spark, data_dir, days=[_day(dt)])
    hits = day.filter(match_all(F.col("sku_name"), keyword))
    scored = hits.join(bm25_scores(day, hits, "order_detail_id", "sku_name", keyword),
                       "order_detail_id")
    offset = (page - 1) * size
    order = [F.col("score").desc(), F.col("order_detail_id").asc()]
    # A top-k (TakeOrderedAndProject): each task keeps only offset + size rows.
    top = scored.orderBy(*order).limit(offset + size)
    numbered = top.withColumn("rn", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return numbered.filter(F.col("rn") > offset)
