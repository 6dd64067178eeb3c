"""Advertising jobs: click parsing, fraud blacklist, daily geo counts, top ads, trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.formats import pairs_json
from tidewater.functions.time import as_timestamp, parse_duration
from tidewater.operators.ingest import Parsed, parse_ad_clicks
from tidewater.operators.joins import drop_listed
from tidewater.operators.ranking import ranked_json_list
from tidewater.operators.stateful import ban_batches, blacklist_loop, micro_batch_start
from tidewater.operators.windows import sliding_window_agg
from tidewater.sources.files import read_table

# Micro-batch interval of the ad pipeline.
AD_BATCH = "5 seconds"
# Clicks on one ad in one day at which a user counts as a click bot.
DEFAULT_THRESHOLD = 100


def ad_clicks(spark: SparkSession, data_dir: str) -> Parsed:
    """Parsed ad-click queue records (rows and rejects)."""
    return parse_ad_clicks(read_table(spark, data_dir, "ad_click_lines"))


def ingest_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed clicks, one per valid record."""
    return ad_clicks(spark, data_dir).rows


def ingest_ad_clicks_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed records with partition, offset and reason."""
    return ad_clicks(spark, data_dir).rejects


def clicks_with_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid clicks with ``dt``, the UTC date of the click time."""
    return ingest_ad_clicks(spark, data_dir).withColumn("dt", F.to_date("ts"))


def offenders(clicks: DataFrame, threshold: int) -> DataFrame:
    """Users with at least ``threshold`` clicks on one ad within one day."""
    per_day = clicks.groupBy("dt", "user_id", "ad_id").agg(F.count(F.lit(1)).alias("n"))
    return per_day.filter(F.col("n") >= threshold).select("user_id").distinct()


def ad_offenders(spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Click-fraud offenders: ``user_id``."""
    return offenders(clicks_with_day(spark, data_dir), threshold)


def ad_clean_clicks(spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Valid clicks of users not on the offender list."""
    clicks = clicks_with_day(spark, data_dir)
    kept = drop_listed(clicks, offenders(clicks, threshold), "user_id")
    return kept.select("kafka_partition", "kafka_offset", "ts", "area", "city", "user_id", "ad_id")


def ad_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per day, area, city and ad: ``dt, area, city, ad_id, n``."""
    return (clicks_with_day(spark, data_dir).groupBy("dt", "area", "city", "ad_id")
            .agg(F.count(F.lit(1)).alias("n")))


def ad_daily_counts_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts as hash entries: key ``date-area-city-ad-{dt}``, field ``{area}-{city}-{ad}``."""
    daily = ad_daily_counts(spark, data_dir)
    return daily.select(
        F.concat(F.lit("date-area-city-ad-"), F.date_format("dt", "yyyy-MM-dd")).alias("key"),
        F.concat_ws("-", "area", "city", "ad_id").alias("field"),
        F.col("n").cast("string").alias("value"))


def ad_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per day, area and ad over all cities: ``dt, area, ad_id, n``."""
    daily = ad_daily_counts(spark, data_dir)
    return daily.groupBy("dt", "area", "ad_id").agg(F.sum("n").cast("long").alias("n"))


def _per_area_list(spark: SparkSession, data_dir: str, ascending: bool, out_col: str) -> DataFrame:
    counts = ad_area_counts(spark, data_dir)
    by_n = F.col("n").asc() if ascending else F.col("n").desc()
    return ranked_json_list(counts, ["dt", "area"], [by_n, F.col("ad_id").asc()], 3,
                            "ad_id", "n", out_col)


def ad_top3_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three most-clicked ads per day and area as ``[{"ad":n},...]``: ``dt, area, top3``."""
    return _per_area_list(spark, data_dir, False, "top3")


def ad_bottom3_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three least-clicked ads (among clicked ones) per day and area: ``dt, area, bottom3``."""
    return _per_area_list(spark, data_dir, True, "bottom3")


def ad_minute_trend(spark: SparkSession, data_dir: str, size="2 minutes", slide="5 seconds"
                    ) -> DataFrame:
    """Per ad, clicks per click-minute within each sliding window of arrival time.

    Output ``window_end, ad_id, trend`` with ``trend`` a JSON list of
    ``{"HH:mm": n}`` ordered by minute.
    """
    clicks = ingest_ad_clicks(spark, data_dir).withColumn(
        "minute", F.date_trunc("minute", "ts"))
    per_minute = sliding_window_agg(clicks, ["ad_id", "minute"], "arrived_at", size, slide,
                                    {"n": ("count", None)})
    return minute_trends(per_minute)


def minute_trends(per_minute: DataFrame) -> DataFrame:
    """Counts ``window_end, ad_id, minute, n`` as one JSON list per window and ad."""
    # A window holds the minutes of clicks that arrived in it: a handful per ad.
    lists = per_minute.groupBy("window_end", "ad_id").agg(
        F.array_sort(F.collect_list(F.struct("minute", "n"))).alias("_m"))
    trend = F.to_json(F.transform("_m", lambda x: F.create_map(F.date_format(x["minute"], "HH:mm"),
                                                                 x["n"])))
    return lists.select("window_end", "ad_id", trend.alias("trend"))


def kafka_offset_ranges(spark: SparkSession, data_dir: str, interval=AD_BATCH) -> DataFrame:
    """Offsets read from each partition per micro-batch: ``batch_start, kafka_partition,
    from_offset, until_offset, n``."""
    records = read_table(spark, data_dir, "ad_click_lines")
    arrived = as_timestamp(F.col("arrived_at"))
    return (records.groupBy(micro_batch_start(arrived, interval).alias("batch_start"),
                            "kafka_partition")
            .agg(F.min("kafka_offset").alias("from_offset"),
                 (F.max("kafka_offset") + 1).alias("until_offset"),
                 F.count(F.lit(1)).alias("n")))


def ad_blacklist_loop(spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD,
                      interval=AD_BATCH) -> DataFrame:
    """Users banned by the streaming fraud loop: ``user_id, banned_after, accepted_clicks``."""
    secs = parse_duration(interval)
    clicks = clicks_with_day(spark, data_dir).withColumn(
        "batch", micro_batch_start(F.col("arrived_at"), interval))
    end = F.col("_ban_batch") + F.make_dt_interval(secs=F.lit(secs))
    return blacklist_loop(clicks, "batch", end, ["dt", "user_id", "ad_id"], "user_id", threshold)


def ad_live_report(spark: SparkSession, data_dir: str, threshold: int = DEFAULT_THRESHOLD,
                   interval=AD_BATCH) -> DataFrame:
    """What the live ad job reports per day and area: ``dt, area, accepted, dropped, top3``.

    Clicks of users that the fraud loop banned in an earlier micro-batch are
    dropped; ``top3`` lists the ads with most accepted clicks.  Clicks are
    counted per user, ad and batch first, so a bot's clicks are few rows.
    """
    clicks = clicks_with_day(spark, data_dir).withColumn("batch", micro_batch_start(F.col("arrived_at"), interval))
    keys = ["dt", "user_id", "ad_id"]
    counts = clicks.groupBy("area", *keys, "batch").agg(F.count(F.lit(1)).alias("_c"))
    per_batch = counts.groupBy(*keys, "batch").agg(F.sum("_c").alias("_c"))
    judged = counts.join(ban_batches(per_batch, "batch", keys, "user_id", threshold), "user_id", "left")
    dropped = F.coalesce(F.col("batch") > F.col("_ban_batch"), F.lit(False))
    ads = judged.groupBy("dt", "area", "ad_id").agg(F.sum(F.when(dropped, 0).otherwise(F.col("_c"))).alias("n"),
                                                    F.sum(F.when(dropped, F.col("_c")).otherwise(0)).alias("_d"))
    place = F.row_number().over(Window.partitionBy("dt", "area").orderBy(F.col("n").desc(), F.col("ad_id").asc()))
    top = F.when((F.col("_rn") <= 3) & (F.col("n") > 0), F.struct("_rn", F.col("ad_id").alias("k"), F.col("n").alias("v")))
    areas = ads.withColumn("_rn", place).groupBy("dt", "area").agg(
        F.sum("n").alias("accepted"), F.sum("_d").alias("dropped"), F.array_sort(F.collect_list(top)).alias("_items"))
    return areas.select("dt", "area", "accepted", "dropped", pairs_json(F.col("_items"), "k", "v").alias("top3"))


def clicks_per_person(clicks: DataFrame) -> DataFrame:
    """Clicks of each user on each ad and day: ``ad_id, dt, user_id, clicks``."""
    return clicks.groupBy("ad_id", "dt", "user_id").agg(F.count(F.lit(1)).alias("clicks"))


def reach(per_person: DataFrame) -> DataFrame:
    """People that each ad reaches, from rows of :func:`clicks_per_person`, also of several batches.

    A person is new to an ad on the first day with a click on it, so the sum of
    new people up to a day is the reach, and no set of people is ever held.
    Output: ``ad_id, dt, clicks, users, new_users, reach``.
    """
    days = per_person.groupBy("ad_id", "user_id", "dt").agg(F.sum("clicks").alias("clicks"))
    first = F.min("dt").over(Window.partitionBy("ad_id", "user_id"))
    per_day = days.withColumn("_new", (F.col("dt") == first).cast("long")).groupBy("ad_id", "dt").agg(
        F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("users"), F.sum("_new").alias("new_users"))
    so_far = Window.partitionBy("ad_id").orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("reach", F.sum("new_users").over(so_far))


def ad_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many different people each ad reaches per day and in all so far.

    Output: ``ad_id, dt, clicks, users, new_users, reach``.  ``streaming.jobs.start_ad_reach``
    keeps the same report up to date from the live queue.
    """
    return reach(clicks_per_person(clicks_with_day(spark, data_dir)))
