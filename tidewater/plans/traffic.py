"""Traffic jobs: hot items, hot URLs, page views, visitors and their visits, purchase funnel, activity union."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.time import parse_duration
from tidewater.operators.ingest import Parsed, parse_access_log, parse_behavior
from tidewater.operators.order import running_per_key, time_chunk, with_previous
from tidewater.operators.ranking import render_report
from tidewater.operators.sets import connect_map
from tidewater.operators.stateful import arrival_watermark
from tidewater.operators.windows import pane_seconds, sliding_top_n, tumbling_window_agg
from tidewater.sources.files import read_table


def behavior(spark: SparkSession, data_dir: str) -> Parsed:
    """Parsed behaviour lines (rows and rejects)."""
    return parse_behavior(read_table(spark, data_dir, "behavior_lines").select("line_id", "line"))


def access_log(spark: SparkSession, data_dir: str) -> Parsed:
    """Parsed access-log lines (rows and rejects)."""
    return parse_access_log(read_table(spark, data_dir, "access_lines").select("line_id", "line"))


def ingest_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed behaviour rows, one per valid line."""
    return behavior(spark, data_dir).rows


def ingest_behavior_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid behaviour lines with the reason."""
    return behavior(spark, data_dir).rejects


def ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed access-log rows, one per valid line."""
    return access_log(spark, data_dir).rows


def ingest_access_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid access-log lines with the reason."""
    return access_log(spark, data_dir).rejects


def hot_items(spark: SparkSession, data_dir: str, size="1 hour", slide="5 minutes",
              n: int = 3) -> DataFrame:
    """Most viewed items per sliding window: ``window_end, rn, item_id, clicks``.

    ``pv`` lines are counted per item and 5-minute pane, pane counts are
    spread over the 12 windows holding each pane, and the top ``n`` per
    window are kept (ties by item id).
    """
    views = ingest_behavior(spark, data_dir).filter(F.col("behavior") == "pv")
    return sliding_top_n(views, "item_id", "ts", size, slide, n).select(
        "window_end", "rn", "item_id", "clicks")


def hot_items_stream(spark: SparkSession, data_dir: str, size="1 hour", slide="5 minutes",
                     n: int = 3) -> DataFrame:
    """Hot items as the ascending-watermark stream over file order finally emits them.

    A line misses every window the watermark (largest earlier event time) has
    already passed when it arrives.
    """
    rows = ingest_behavior(spark, data_dir)
    # Watermarks come from all valid lines; only pv lines are counted.
    marked = arrival_watermark(rows, "line_id", "ts", 0, step=pane_seconds(size, slide))
    marked = marked.filter(F.col("behavior") == "pv")
    return sliding_top_n(marked, "item_id", "ts", size, slide, n, watermark=F.col("watermark")).select(
        "window_end", "rn", "item_id", "clicks")


def hot_items_report(spark: SparkSession, data_dir: str, size="1 hour", slide="5 minutes",
                     n: int = 3) -> DataFrame:
    """Each hot-items window rendered as a text block: ``window_end, text``."""
    board = hot_items(spark, data_dir, size, slide, n)
    line = F.format_string("No.%d: item=%d views=%d", "rn", "item_id", "clicks")
    title = F.concat(F.lit("window end: "), F.date_format("window_end", "yyyy-MM-dd HH:mm:ss"))
    return render_report(board, "window_end", "rn", line, title)


def hot_urls(spark: SparkSession, data_dir: str, size="10 minutes", slide="5 seconds",
             delay="1 minute", n: int = 3) -> DataFrame:
    """Most requested URLs per sliding window with delayed watermark: ``window_end, rn, url, clicks``."""
    rows = ingest_access_log(spark, data_dir)
    marked = arrival_watermark(rows, "line_id", "event_time", delay, step=pane_seconds(size, slide), long_steps=False)
    return sliding_top_n(marked, "url", "event_time", size, slide, n, watermark=F.col("watermark")).select(
        "window_end", "rn", "url", "clicks")


def page_views(spark: SparkSession, data_dir: str, size="1 hour") -> DataFrame:
    """``pv`` lines per tumbling window: ``window_end, pv``."""
    views = ingest_behavior(spark, data_dir).filter(F.col("behavior") == "pv")
    out = tumbling_window_agg(views, None, "ts", size, [F.count(F.lit(1)).alias("pv")])
    return out.select("window_end", "pv")


def unique_visitors(spark: SparkSession, data_dir: str, size="1 hour") -> DataFrame:
    """Exact distinct users per tumbling window over all behaviours: ``window_end, uv``."""
    rows = ingest_behavior(spark, data_dir)
    out = tumbling_window_agg(rows, None, "ts", size, [F.count_distinct("user_id").alias("uv")])
    return out.select("window_end", "uv")


def unique_visitors_approx(spark: SparkSession, data_dir: str, size="1 hour",
                           lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct users per tumbling window: ``window_end, uv_approx``.

    Uses mergeable HLL sketches (exact for small windows, about 0.8 %
    standard error at ``lg_config_k=14``); the sketches can be stored and
    unioned to longer periods without rescanning.
    """
    rows = ingest_behavior(spark, data_dir)
    out = tumbling_window_agg(rows, None, "ts", size,
                              [F.hll_sketch_agg("user_id", lg_config_k).alias("_sketch")])
    return out.select("window_end", F.hll_sketch_estimate("_sketch").alias("uv_approx"))


def activity_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour and access lines mapped onto one shape: ``source, line_id, actor, action, ts``."""
    def from_behavior(df: DataFrame) -> DataFrame:
        return df.select(F.lit("behavior").alias("source"), "line_id",
                         F.col("user_id").cast("string").alias("actor"),
                         F.col("behavior").alias("action"), "ts")

    def from_access(df: DataFrame) -> DataFrame:
        return df.select(F.lit("access").alias("source"), "line_id", F.col("ip").alias("actor"),
                         F.col("method").alias("action"), F.col("event_time").alias("ts"))

    return connect_map(ingest_behavior(spark, data_dir), ingest_access_log(spark, data_dir),
                       from_behavior, from_access)


def visits_of(requests: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Requests ``ip, event_time, line_id, url`` grouped into visits, which end where more than ``gap`` passes.

    Output as :func:`web_visits`.  An address without end, such as a crawler's, is
    spread over many tasks by day, and a visit's paths are counted before they meet.
    """
    order, chunk = ["event_time", "line_id"], time_chunk(F.col("event_time"))
    rows = requests.select("ip", *order, F.substring_index("url", "?", 1).alias("path"))
    rows = with_previous(rows, "ip", order, chunk, ["event_time"], "_before")
    pause = F.unix_micros("event_time") - F.unix_micros("_before.event_time")
    starts = F.coalesce(pause > parse_duration(gap) * 1_000_000, F.lit(True)).cast("int")
    rows = running_per_key(rows.withColumn("_starts", starts), "ip", order, chunk, {"_visit": ("sum", "_starts")})
    at = F.struct(*order)
    paths = rows.groupBy("ip", "_visit", "path").agg(F.count(F.lit(1)).alias("n"), F.min(at).alias("first"), F.max(at).alias("last"))
    return paths.groupBy("ip", "_visit").agg(
        F.min("first.event_time").alias("visit_start"), F.max("last.event_time").alias("visit_end"), F.sum("n").alias("requests"),
        F.count(F.lit(1)).alias("pages"), F.min_by("path", "first").alias("entry_page"),
        F.max_by("path", "last").alias("exit_page")).drop("_visit")


def web_visits(spark: SparkSession, data_dir: str, gap: str = "30 minutes") -> DataFrame:
    """Visits to the web server, from access lines in any order.

    Output: ``ip, visit_start, visit_end, requests, pages, entry_page, exit_page``;
    ``pages`` counts different paths, without their parameters.
    """
    return visits_of(access_log(spark, data_dir).rows, gap)


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, how many first looks at an item lead to the cart and to a purchase, and how soon.

    An interest is a user's first view of an item; carts and purchases before it do
    not count.  Views are reduced to the first one before the shuffle, so that only
    carts and purchases are moved row by row.
    Output: ``category_id, viewed, carted, bought, avg_seconds``.
    """
    rows = ingest_behavior(spark, data_dir).where(F.col("behavior").isin("pv", "cart", "buy"))
    item = ["user_id", "item_id", "category_id"]
    seconds = F.unix_seconds("ts")
    steps = rows.groupBy(*item, "behavior", F.when(F.col("behavior") != "pv", seconds).alias("_at")).agg(F.min(seconds).alias("at"))
    begin = F.min(F.when(F.col("behavior") == "pv", F.col("at"))).over(Window.partitionBy(*item))
    later = lambda kind: F.min(F.when((F.col("behavior") == kind) & (F.col("at") >= F.col("begin")), F.col("at")))
    interests = steps.withColumn("begin", begin).where("begin IS NOT NULL").groupBy(*item, "begin").agg(
        later("cart").alias("cart"), later("buy").alias("buy"))
    return interests.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("viewed"), F.count("cart").alias("carted"), F.count("buy").alias("bought"),
        F.avg(F.col("buy") - F.col("begin")).alias("avg_seconds"))
