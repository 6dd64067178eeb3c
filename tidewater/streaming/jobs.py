"""Structured Streaming forms of the jobs.

Each function takes a streaming DataFrame of raw records with the same
columns as the corresponding table (for example read with
``sources.replay_files`` or from Kafka) and either returns the streaming
result frame or starts a query that writes idempotent tables through
``foreachBatch``.  The parsing and aggregation expressions are the batch
jobs' own operators.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import jvm_split_words, lines_of
from tidewater.operators.ingest import (detail_rows, event_logs, order_rows, parse_access_log, parse_ad_clicks,
                                        parse_app_posts, parse_behavior, parse_event_records, parse_sensor,
                                        route_app_logs, route_changes, startup_logs)
from tidewater.operators.ranking import ranked_json_list, top_n
from tidewater.operators.stateful import first_per_key
from tidewater.plans.ads import clicks_per_person, minute_trends, reach
from tidewater.plans.commerce import latest_users, stored_orders
from tidewater.plans.shop import (BOOKED, PROFILE, ROW, last_changes, next_user_versions, order_fates, profile_changes,
                                  reconciled, user_versions)
from tidewater.sinks.committed import CommittedTable
from tidewater.sinks.queues import to_topic_records
from tidewater.sinks.tables import (KeyedTable, append_once, increment_counters, publish_hash, replace_snapshot,
                                    upsert_newest, upsert_table)
from tidewater.streaming.runner import per_batch
from tidewater.streaming.waiting import late_windows_stream, payment_timeouts_stream

# ---------------------------------------------------------------- traffic


def hot_item_window_counts(lines: DataFrame, size: str = "1 hour", slide: str = "5 minutes",
                           delay: str = "0 seconds") -> DataFrame:
    """Streaming pv counts per item and sliding window, emitted once per closed window.

    Output (append mode): ``window_end, item_id, clicks``.
    """
    views = parse_behavior(lines).rows.filter(F.col("behavior") == "pv")
    counts = (views.withWatermark("ts", delay)
              .groupBy(F.window("ts", size, slide), "item_id").agg(F.count(F.lit(1)).alias("clicks")))
    return counts.select(F.col("window.end").alias("window_end"), "item_id", "clicks")


def start_hot_items(lines: DataFrame, table_root: str, name: str = "hot_items", n: int = 3,
                    available_now: bool = False, checkpoint: str | None = None):
    """Rank each closed window's counts and store the leaderboard keyed by (window_end, rn)."""
    counts = hot_item_window_counts(lines)
    table = KeyedTable(lines.sparkSession, table_root, ["window_end", "rn"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        board = top_n(batch, "window_end", [F.col("clicks").desc(), F.col("item_id").asc()], n)
        upsert_table(table, board.select("window_end", "rn", "item_id", "clicks"), batch_id)

    return per_batch(counts, name, publish, available_now=available_now, checkpoint=checkpoint)


def unique_visitors_stream(lines: DataFrame, size: str = "1 hour", delay: str = "1 minute") -> DataFrame:
    """Distinct users per window, once it is closed: ``window_end, uv``.

    Two steps with state follow each other: the first lets each user of a window
    pass once, and the second counts them, so no task holds a window's users as a set.
    """
    rows = parse_behavior(lines).rows.withWatermark("ts", delay)
    users = rows.select(F.window("ts", size).alias("window"), "user_id").dropDuplicates(["window", "user_id"])
    return users.groupBy("window").agg(F.count(F.lit(1)).alias("uv")).select(
        F.col("window.end").alias("window_end"), "uv")


def request_tables(spark: SparkSession, root: str) -> dict[str, KeyedTable]:
    """The tables that :func:`start_request_log` keeps under ``root``."""
    return {name: KeyedTable(spark, os.path.join(root, name), ["line_id"]) for name in ("requests", "rejects")}


def start_request_log(lines: DataFrame, root: str, name: str = "request_log", available_now: bool = False,
                      checkpoint: str | None = None):
    """Store the web server's requests, and invalid lines with their reason, each line once.

    ``plans.traffic.visits_of`` over the stored requests gives the visits so far:
    a late line extends a visit or joins two, however late it comes.
    """
    tables = request_tables(lines.sparkSession, root)

    def step(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_access_log(batch)
        append_once(tables["requests"], parsed.rows, batch_id)
        append_once(tables["rejects"], parsed.rejects, batch_id)

    return per_batch(lines, name, step, available_now=available_now, checkpoint=checkpoint)


# ---------------------------------------------------------------- ads

CLICK_COLUMNS = ["kafka_partition", "kafka_offset", "arrived_at", "ts", "dt", "area", "city", "user_id", "ad_id"]


def ad_tables(spark: SparkSession, root: str) -> dict[str, KeyedTable]:
    """The tables that the fraud job keeps under ``root``."""
    keys = {"accepted": (["kafka_partition", "kafka_offset"], "dt"), "blacklist": (["user_id"], None),
            "user_counts": (["dt", "user_id", "ad_id"], "dt"),
            "daily_counts": (["dt", "area", "city", "ad_id"], "dt"), "top3": (["key", "field"], None)}
    return {name: KeyedTable(spark, os.path.join(root, name), *of) for name, of in keys.items()}


def start_click_fraud(records: DataFrame, root: str, threshold: int = 100, interval_s: int = 5,
                      name: str = "click_fraud", available_now: bool = False, checkpoint: str | None = None):
    """The live ad job: ban click bots, store accepted clicks, count them and publish the top ads.

    A batch's clicks are dropped if their user was banned before it, and else
    accepted and counted.  A user whose clicks on one ad of one day reach
    ``threshold`` is banned from the next batch on, for every ad and day.  All
    counts are kept in tables by day, and only the days that a batch has clicks of
    are read back, however old they are.

    Keeps the tables of :func:`ad_tables`; ``top3`` holds hashes
    ``top3_ads_per_day:{dt}`` with one field per area.
    """
    tables = ad_tables(records.sparkSession, root)
    clicks = parse_ad_clicks(records).rows.withColumn("dt", F.to_date("ts"))

    def step(batch: DataFrame, batch_id: int) -> None:
        # A batch that is done again after a stop must not find its own bans.
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        this = f"{stream}/{batch_id}"
        banned = tables["blacklist"].read()
        if banned is not None:
            batch = batch.join(banned.where(F.col("banned_by") != this), "user_id", "left_anti")
        accepted = batch.select(*CLICK_COLUMNS).persist()
        append_once(tables["accepted"], accepted, batch_id)

        days = [day for day, in accepted.select("dt").distinct().collect()]
        by_user = accepted.groupBy("dt", "user_id", "ad_id").agg(F.count(F.lit(1)).alias("n"))
        increment_counters(tables["user_counts"], by_user, batch_id)
        many = tables["user_counts"].read_partitions(days).where(F.col("n") >= threshold).select("user_id").distinct()
        end = F.timestamp_seconds((F.floor(F.unix_seconds(F.max("arrived_at")) / interval_s) + 1) * interval_s)
        bans = accepted.join(many, "user_id").groupBy("user_id").agg(end.alias("banned_after"))
        append_once(tables["blacklist"], bans.withColumn("banned_by", F.lit(this)), batch_id)

        counts = accepted.groupBy("dt", "area", "city", "ad_id").agg(F.count(F.lit(1)).alias("n"))
        increment_counters(tables["daily_counts"], counts, batch_id)
        areas = (tables["daily_counts"].read_partitions(days).groupBy("dt", "area", "ad_id")
                 .agg(F.sum("n").alias("n")))
        top = ranked_json_list(areas, ["dt", "area"], [F.col("n").desc(), F.col("ad_id").asc()], 3, "ad_id", "n", "top3")
        named = top.withColumn("key", F.concat(F.lit("top3_ads_per_day:"), F.col("dt").cast("string")))
        publish_hash(tables["top3"], named, batch_id, "key", "area", "top3")
        accepted.unpersist()

    return per_batch(clicks, name, step, available_now=available_now, checkpoint=checkpoint)


def start_ad_trend(records: DataFrame, table_root: str, size: str = "2 minutes", slide: str = "5 seconds",
                   name: str = "ad_trend", available_now: bool = False, checkpoint: str | None = None):
    """Replace the published click trend per ad with that of the newest complete window of arrivals."""
    clicks = parse_ad_clicks(records).rows.withWatermark("arrived_at", "0 seconds")
    counts = (clicks.groupBy(F.window("arrived_at", size, slide), "ad_id", F.date_trunc("minute", "ts").alias("minute"))
              .agg(F.count(F.lit(1)).alias("n")).select(F.col("window.end").alias("window_end"), "ad_id", "minute", "n"))
    table = KeyedTable(records.sparkSession, table_root, ["ad_id"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        newest = batch.agg(F.max("window_end")).first()[0]
        if newest is not None:  # else no window was completed, and the published trend stays
            latest = batch.join(F.broadcast(batch.agg(F.max("window_end").alias("window_end"))), "window_end")
            replace_snapshot(table, minute_trends(latest), batch_id)
        batch.unpersist()

    return per_batch(counts, name, publish, available_now=available_now, checkpoint=checkpoint)


def start_ad_counters(records: DataFrame, table_root: str, name: str = "ad_daily_counts",
                      available_now: bool = False, checkpoint: str | None = None):
    """Add each batch's clicks per (day, area, city, ad) to stored counters, once per batch."""
    clicks = parse_ad_clicks(records).rows.withColumn("dt", F.to_date("ts"))
    table = KeyedTable(records.sparkSession, table_root, ["dt", "area", "city", "ad_id"], "dt")

    def add(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("dt", "area", "city", "ad_id").agg(F.count(F.lit(1)).alias("n"))
        increment_counters(table, counts, batch_id)

    return per_batch(clicks, name, add, available_now=available_now, checkpoint=checkpoint)


def start_offset_tracking(records: DataFrame, table_root: str, name: str = "offsets",
                          available_now: bool = False, checkpoint: str | None = None):
    """Record the offset range read from each partition in every micro-batch."""
    table = KeyedTable(records.sparkSession, table_root, ["batch_id", "kafka_partition"])

    def record(batch: DataFrame, batch_id: int) -> None:
        ranges = batch.groupBy("kafka_partition").agg(
            F.min("kafka_offset").alias("from_offset"), (F.max("kafka_offset") + 1).alias("until_offset"),
            F.count(F.lit(1)).alias("n")).withColumn("batch_id", F.lit(batch_id).cast("long"))
        upsert_table(table, ranges, batch_id)

    return per_batch(records, name, record, available_now=available_now, checkpoint=checkpoint)


def reach_table(spark: SparkSession, root: str) -> CommittedTable:
    """What :func:`start_ad_reach` stores: clicks per person, and malformed records with their ``reason``."""
    return CommittedTable(spark, root, "kafka_partition", "kafka_offset")


def start_ad_reach(records: DataFrame, root: str, name: str = "ad_reach", available_now: bool = False,
                   checkpoint: str | None = None):
    """Count who clicks which ad on which day, each record once, even if the checkpoint is lost.

    After such a loss, ``sinks.committed.queue_offsets`` says where to read on; a
    reader that starts earlier does no harm.  Late clicks count on their own day.
    """
    table = reach_table(records.sparkSession, root)

    def results(batch: DataFrame) -> DataFrame:
        parsed = parse_ad_clicks(batch)
        counts = clicks_per_person(parsed.rows.withColumn("dt", F.to_date("ts")))
        return counts.unionByName(parsed.rejects, allowMissingColumns=True)

    return per_batch(records, name, lambda batch, _: table.add(batch, results), available_now=available_now,
                     checkpoint=checkpoint)


def live_ad_reach(table: CommittedTable) -> DataFrame:
    """The report of ``plans.ads.ad_reach`` over all that the live job has stored so far."""
    return reach(table.read().where("reason IS NULL").select("ad_id", "dt", "user_id", "clicks"))


# ---------------------------------------------------------------- commerce

def start_daily_active(posts: DataFrame, table_root: str, stages_root: str,
                       name: str = "daily_active_devices", available_now: bool = False,
                       checkpoint: str | None = None):
    """Keep each device's first startup per day in a date-partitioned table.

    Per batch: the first startup per (day, device) within the batch, then
    only devices not stored yet for that day are added (stored rows are
    never replaced).  Stage counts of each batch go to a second table.
    """
    spark = posts.sparkSession
    starts = startup_logs(parse_app_posts(posts))
    table = KeyedTable(spark, table_root, ["log_date", "mid"], "log_date")
    stages = KeyedTable(spark, stages_root, ["batch_id"])
    cols = ["post_id", "uid", "area", "os", "ch", "vs", "ts", "log_hour"]

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        # Only the days present in this batch are read back (a handful of partitions).
        days = [r[0] for r in batch.select("log_date").distinct().collect()]
        stored = table.read_partitions(days)
        n_in = batch.count()
        fresh = batch if stored is None else batch.join(
            stored.select("log_date", "mid"), ["log_date", "mid"], "left_anti")
        firsts = first_per_key(fresh, ["log_date", "mid"], ["ts", "post_id"], cols)
        n_new, n_kept = fresh.count(), firsts.count()
        row = [(batch_id, n_in, n_new, n_kept)]
        # Counts first: a replay after a stop in between finds them stored, and the devices still missing.
        upsert_table(stages, spark.createDataFrame(row, "batch_id long, n_in long, n_new long, n_kept long"),
                     batch_id)
        append_once(table, firsts, batch_id)
        batch.unpersist()

    return per_batch(starts, name, step, available_now=available_now, checkpoint=checkpoint)


def coupon_alert_stream(posts: DataFrame, size: str = "30 seconds", slide: str = "3 seconds",
                        delay: str = "10 seconds", min_users: int = 3) -> DataFrame:
    """Streaming coupon-abuse windows per device (append mode, one row per closed window), from posted app logs."""
    return coupon_windows(event_logs(parse_app_posts(posts)), size, slide, delay, min_users)


def coupon_windows(events: DataFrame, size: str = "30 seconds", slide: str = "3 seconds", delay: str = "3 seconds",
                   min_users: int = 3) -> DataFrame:
    """Closed windows of typed app events in which ``min_users`` users take coupons on one device without a look at an item."""
    coupon = F.col("evid") == "coupon"
    windows = (events.withWatermark("ts", delay)
               .groupBy(F.window("ts", size, slide), "mid")
               .agg(F.array_sort(F.collect_set(F.when(coupon, F.col("uid")))).alias("uids"),
                    F.array_sort(F.collect_set(F.when(coupon, F.col("itemid")))).alias("item_ids"),
                    F.array_sort(F.transform(F.collect_list(F.struct("evid")), lambda x: x["evid"]))
                    .alias("events"),
                    F.max((F.col("evid") == "clickItem").cast("int")).alias("_click")))
    return (windows.filter((F.size("uids") >= min_users) & (F.coalesce("_click", F.lit(0)) == 0))
            .select("mid", F.date_trunc("minute", "window.end").alias("alert_minute"),
                    "uids", "item_ids", "events", F.col("window.end").alias("ts")))


def start_coupon_alerts(records: DataFrame, table_root: str, name: str = "coupon_alerts",
                        available_now: bool = False, checkpoint: str | None = None):
    """Upsert alert documents keyed by (device, minute) from queued event records; the latest window of a minute wins."""
    table = KeyedTable(records.sparkSession, table_root, ["mid", "alert_minute"])

    def step(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy("mid", "alert_minute").agg(
            F.max_by(F.struct("uids", "item_ids", "events", "ts"), "ts").alias("_r")).select(
            "mid", "alert_minute", "_r.*")
        upsert_newest(table, latest, batch_id, "ts")

    return per_batch(coupon_windows(parse_event_records(records).rows), name, step, available_now=available_now,
                     checkpoint=checkpoint)


def route_posts_stream(posts: DataFrame) -> DataFrame:
    """Stamped and routed app logs as a stream: ``post_id, topic, value, dt``."""
    return route_app_logs(parse_app_posts(posts))


def _each_entry_once(entries: DataFrame, delay: str) -> DataFrame:
    """Change-feed entries without redeliveries; ``delay`` bounds how late one may come."""
    typed = entries.withColumn("exec_ts", F.col("exec_ts").cast("timestamp"))
    return typed.withWatermark("exec_ts", delay).dropDuplicatesWithinWatermark(["seq"])


def route_changes_stream(entries: DataFrame, delay: str = "60 minutes") -> DataFrame:
    """Routed change-feed after-images as a stream: ``seq, row_no, topic, value``.

    With a checkpoint, a restart resumes after the last consumed entry.
    """
    return route_changes(_each_entry_once(entries, delay), dedupe=False)


def start_publishing(routed: DataFrame, publish: Callable[[DataFrame], None], name: str,
                     available_now: bool = False, checkpoint: str | None = None):
    """Send routed logs or changes (``topic, value``) to their topics, each at least once.

    ``publish`` takes a batch of records, for example
    ``functools.partial(write_kafka, bootstrap=...)``.
    """
    return per_batch(to_topic_records(routed, "topic", "value"), name, lambda records, _: publish(records),
                     available_now=available_now, checkpoint=checkpoint)


def start_user_table(entries: DataFrame, table_root: str, name: str = "users", available_now: bool = False,
                     checkpoint: str | None = None):
    """Keep the current version of each user, by id."""
    table = KeyedTable(entries.sparkSession, table_root, ["id"])
    return per_batch(entries, name, lambda batch, i: upsert_newest(table, latest_users(batch), i, "seq"),
                     available_now=available_now, checkpoint=checkpoint)


def start_order_table(entries: DataFrame, table_root: str, name: str = "orders", available_now: bool = False,
                      checkpoint: str | None = None):
    """Keep each order by id, in partitions of its creation date."""
    table = KeyedTable(entries.sparkSession, table_root, ["id"], "create_date")
    return per_batch(entries, name, lambda batch, i: upsert_table(table, stored_orders(order_rows(batch)), i),
                     available_now=available_now, checkpoint=checkpoint)


def start_shop_mirror(entries: DataFrame, table_root: str, name: str = "shop_mirror", available_now: bool = False,
                      checkpoint: str | None = None):
    """Keep a copy of every table of the shop database; deleted rows stay with ``op`` DELETE."""
    table = KeyedTable(entries.sparkSession, table_root, ROW, "table_name")
    return per_batch(entries, name, lambda batch, i: upsert_newest(table, last_changes(batch), i, "seq"),
                     available_now=available_now, checkpoint=checkpoint)


def live_order_reconciliation(mirror: KeyedTable) -> DataFrame:
    """The report of ``plans.shop.order_reconciliation`` over the tables that :func:`start_shop_mirror` keeps.

    Orders, items and payments wait there for each other, and a later change alters the finding.
    """
    rows = mirror.read_partitions(list(BOOKED))
    return reconciled(rows.withColumn("image", F.from_json("image", "map<string,string>")).withColumn("row_no", F.lit(0)))


def history_table(spark: SparkSession, root: str) -> CommittedTable:
    """Where :func:`start_user_history` stores versions of users and the last entry that it applied."""
    return CommittedTable(spark, root, "db_name", "seq")


def stored_user_history(table: CommittedTable) -> DataFrame | None:
    """Stored versions of users, with ``seq``, the entry that changed each one last."""
    rows = table.read()
    if rows is None:
        return None
    last = rows.groupBy("id", "version").agg(F.max_by(F.struct(*PROFILE, "valid_from", "valid_to", "seq"), "seq").alias("_last"))
    return last.select("id", "version", "_last.*")


def start_user_history(entries: DataFrame, root: str, name: str = "user_history", available_now: bool = False,
                       checkpoint: str | None = None):
    """Keep every version of each user: a batch ends versions and adds new ones, and no entry is applied twice."""
    table = history_table(entries.sparkSession, root)

    def results(batch: DataFrame) -> DataFrame:
        known, changes = stored_user_history(table), profile_changes(batch)
        return user_versions(changes) if known is None else next_user_versions(changes, known)

    return per_batch(entries, name, lambda batch, _: table.add(batch, results), available_now=available_now,
                     checkpoint=checkpoint)


def start_payment_timeouts(entries: DataFrame, table_root: str, delay: str = "0 seconds", name: str = "payment_timeouts",
                           available_now: bool = False, checkpoint: str | None = None):
    """Store each order that is neither paid nor deleted when its deadline passes, by order id.

    ``delay`` is how long the job waits for entries that come out of order.
    """
    table = KeyedTable(entries.sparkSession, table_root, ["order_id"])

    def step(batch: DataFrame, batch_id: int) -> None:
        last = batch.groupBy("order_id").agg(  # a payment may follow in the same batch
            F.max_by(F.struct("user_id", "amount", "due_at", "paid_at"), F.col("paid_at").isNotNull()).alias("last"))
        upsert_table(table, last.select("order_id", "last.*"), batch_id)

    return per_batch(payment_timeouts_stream(order_fates(entries), delay), name, step, available_now=available_now,
                     checkpoint=checkpoint)


def sale_pairs_stream(entries: DataFrame, ttl: str = "300 seconds", delay: str = "60 minutes") -> DataFrame:
    """Stream-stream interval join of orders and details on order id within ``ttl``.

    Redelivered entries (same seq) are dropped within the watermark declared
    on the feed's execution time, which both sides inherit, so join state is
    dropped once no partner can still arrive within ``ttl``.  ``delay`` bounds
    how late an entry may arrive behind the newest one seen.
    Output: order columns plus ``order_detail_id, sku_id, sku_name,
    order_price, detail_ts``.
    """
    unique = _each_entry_once(entries, delay)
    # Both sides inherit the watermark declared on the feed's execution time.
    orders = order_rows(unique, dedupe=False)
    details = detail_rows(unique, dedupe=False).select(
        F.col("id").alias("order_detail_id"), F.col("order_id").alias("d_order_id"), "sku_id",
        "sku_name", "order_price", F.col("exec_ts").alias("detail_ts"))
    cond = F.expr(f"d_order_id = id AND detail_ts BETWEEN exec_ts - INTERVAL {ttl} "
                  f"AND exec_ts + INTERVAL {ttl}")
    return orders.join(details, cond, "inner")


def start_sale_detail(entries: DataFrame, users: DataFrame | KeyedTable, table_root: str, as_of: str,
                      name: str = "sale_detail", available_now: bool = False,
                      checkpoint: str | None = None):
    """Index wide sale rows by ``{order_id}-{order_detail_id}``, enriched per batch.

    ``users`` is the table that :func:`start_user_table` keeps, read anew for
    each micro-batch, or a frame of users.
    """
    import datetime as _dt

    from tidewater.operators.joins import age_in_days_div_365

    table = KeyedTable(entries.sparkSession, table_root, ["doc_id"])
    day = _dt.date.fromisoformat(str(as_of))

    def step(batch: DataFrame, batch_id: int) -> None:
        known = users.read() if isinstance(users, KeyedTable) else users
        if known is None:  # no user stored yet
            known = batch.sparkSession.createDataFrame([], "id string, gender string, user_level string, birthday string")
        u = known.select(F.col("id").alias("u_id"), "gender", "user_level", "birthday")
        joined = batch.join(u, batch["user_id"] == u["u_id"], "left")
        birthday = F.try_to_date(F.when(F.col("birthday") != "", F.col("birthday")), "yyyy-MM-dd")
        docs = joined.select(
            F.concat_ws("-", "id", "order_detail_id").alias("doc_id"),
            "order_detail_id", F.col("id").alias("order_id"), "order_status",
            F.col("create_time_text").alias("create_time"), "user_id", "sku_id", "sku_name",
            F.col("order_price").alias("sku_price"), F.col("gender").alias("user_gender"), "user_level",
            F.coalesce(age_in_days_div_365(birthday, F.lit(day)), F.lit(0)).cast("int").alias("user_age"),
            F.date_format("create_date", "yyyy-MM-dd").alias("dt"))
        upsert_table(table, docs, batch_id)

    return per_batch(sale_pairs_stream(entries), name, step, available_now=available_now,
                     checkpoint=checkpoint)


# ---------------------------------------------------------------- sensors

def sensor_window_stream(lines: DataFrame, size: str = "5 seconds", delay: str = "3 seconds"
                         ) -> DataFrame:
    """Readings of each sensor window, emitted once when the watermark passes it (append mode)."""
    readings = parse_sensor(lines).rows
    return (readings.withWatermark("ts", delay)
            .groupBy("id", F.window("ts", size))
            .agg(F.array_sort(F.collect_list(F.struct(F.unix_seconds("ts").alias("ts"),
                                                      F.col("vc").alias("vc")))).alias("readings"))
            .select("id", F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "readings"))


def sensor_tables(spark: SparkSession, root: str) -> dict[str, KeyedTable]:
    """The tables that the live sensor job keeps under ``root``: one of reports, one of readings that came too
    late, and one of malformed lines."""
    keys = {"reports": ["id", "window_start"], "expired": ["line_id"], "rejects": ["line_id"]}
    return {name: KeyedTable(spark, os.path.join(root, name), of) for name, of in keys.items()}


def start_sensor_reports(lines: DataFrame, root: str, size: str = "5 seconds", delay: str = "3 seconds",
                         lateness: str = "2 seconds", name: str = "sensor_reports", available_now: bool = False,
                         checkpoint: str | None = None):
    """The live sensor job: report each window when it closes, and again for each allowed late reading.

    Keeps the tables of :func:`sensor_tables`.  Every valid reading counts in a
    report or is stored as expired, so that none is lost.
    """
    tables = sensor_tables(lines.sparkSession, root)
    parsed = parse_sensor(lines)
    results = late_windows_stream(parsed.rows, size, delay, lateness).unionByName(parsed.rejects, allowMissingColumns=True)

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        reports = batch.where("firing IS NOT NULL").groupBy("id", "window_start").agg(
            F.max_by(F.struct("window_end", "firing", "n", "sum_vc", "max_vc"), "firing").alias("last"))
        upsert_newest(tables["reports"], reports.select("id", "window_start", "last.*"), batch_id, "firing")
        others = batch.where("line_id IS NOT NULL")
        append_once(tables["expired"], others.where("reason IS NULL").select("line_id", "id", "ts", "vc", "window_start"),
                    batch_id)
        append_once(tables["rejects"], others.where("reason IS NOT NULL").select("line_id", "reason"), batch_id)
        batch.unpersist()

    return per_batch(results, name, step, available_now=available_now, checkpoint=checkpoint)


def live_sensor_report(tables: dict[str, KeyedTable]) -> DataFrame:
    """What the live sensor job has stored so far, in the columns of ``plans.sensors.sensor_live_report``."""
    expired = tables["expired"].read().groupBy("id", "window_start").agg(F.count(F.lit(1)).alias("expired"))
    both = tables["reports"].read().join(expired, ["id", "window_start"], "full")
    return both.select("id", "window_start", F.coalesce("n", F.lit(0)).alias("n"),
                       (F.col("sum_vc") / F.col("n")).alias("avg_vc"), "max_vc",
                       F.coalesce("firing", F.lit(0)).alias("reports"), F.coalesce("expired", F.lit(0)).alias("expired"))


def sensor_sessions_stream(lines: DataFrame, gap: str = "5 seconds", delay: str = "3 seconds") -> DataFrame:
    """Activity sessions per sensor, each once no reading can extend it any more.

    A late reading may still join two sessions.  Output: ``id, session_start, session_end, n``.
    """
    readings = parse_sensor(lines).rows.withWatermark("ts", delay)
    found = readings.groupBy("id", F.session_window("ts", gap)).agg(F.count(F.lit(1)).alias("n"))
    return found.select("id", F.col("session_window.start").alias("session_start"),
                        F.col("session_window.end").alias("session_end"), "n")


# ---------------------------------------------------------------- text

def stream_words(docs: DataFrame) -> DataFrame:
    """Words of a stream of documents (``doc_id, text``)."""
    lines = docs.select(F.explode(lines_of(F.col("text"))).alias("line"))
    return lines.select(F.explode(jvm_split_words(F.col("line"))).alias("word"))


def running_word_counts(docs: DataFrame) -> DataFrame:
    """Cumulative word counts; in update mode each batch emits the words it changed."""
    return stream_words(docs).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def start_batch_word_counts(docs: DataFrame, table_root: str, name: str = "word_count_per_batch",
                            available_now: bool = False, checkpoint: str | None = None):
    """Word counts that restart every micro-batch, stored under the batch id."""
    table = KeyedTable(docs.sparkSession, table_root, ["batch_id", "word"], "batch_id")

    def step(batch: DataFrame, batch_id: int) -> None:
        counts = stream_words(batch).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        upsert_table(table, counts.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)

    return per_batch(docs, name, step, available_now=available_now, checkpoint=checkpoint)


def start_window_word_counts(docs: DataFrame, root: str, window_batches: int = 3, slide_batches: int = 2,
                             name: str = "word_window_counts", available_now: bool = False,
                             checkpoint: str | None = None):
    """Word counts over the last ``window_batches`` micro-batches, after every ``slide_batches`` of them.

    Each batch is counted once.  A window adds up the stored counts of its own
    batches and reads no others, so its cost does not grow with the stream.
    Keeps ``batches`` and ``windows`` under ``root``.
    """
    batches = KeyedTable(docs.sparkSession, os.path.join(root, "batches"), ["batch_id", "word"], "batch_id")
    windows = KeyedTable(docs.sparkSession, os.path.join(root, "windows"), ["window_batch", "word"], "window_batch")

    def step(batch: DataFrame, batch_id: int) -> None:
        counts = stream_words(batch).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        upsert_table(batches, counts.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id)
        if (batch_id + 1) % slide_batches == 0:
            last = batches.read_partitions(range(max(0, batch_id - window_batches + 1), batch_id + 1))
            sums = last.groupBy("word").agg(F.sum("n").alias("n"))
            upsert_table(windows, sums.withColumn("window_batch", F.lit(batch_id).cast("long")), batch_id)

    return per_batch(docs, name, step, available_now=available_now, checkpoint=checkpoint)
