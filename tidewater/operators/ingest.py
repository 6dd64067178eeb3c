"""Parsing jobs for raw inputs.

Each line parser returns ``Parsed(rows, rejects)``: typed rows of the valid
lines and, for the others, the line key plus a short reason.  Both sides are
projections of one scan, a bad line never fails a job, and everything stays
in built-in expressions so the parse fuses into the scan's codegen stage.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.time import as_timestamp, hour_text, truncate_to_millis


class Parsed(NamedTuple):
    rows: DataFrame
    rejects: DataFrame


def _reason(*checks: tuple[Column, str]) -> Column:
    """Label of the first failing check, or null when every check passes."""
    expr = F.lit(None).cast("string")
    for ok, label in reversed(checks):
        expr = F.when(~F.coalesce(ok, F.lit(False)), F.lit(label)).otherwise(expr)
    return expr


def _split(tagged: DataFrame, keys: list[str], rows: list[Column]) -> Parsed:
    good = tagged.filter(F.col("reason").isNull()).select(*rows)
    bad = tagged.filter(F.col("reason").isNotNull()).select(*keys, "reason")
    return Parsed(good, bad)


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """The rows with a new column ``name``, whose value is computed once a row.

    A plain column's expression is copied into every filter and column that uses it, so a line would be split again for
    each look at each field.  What ``explode`` gives is a value, not an expression.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def _integer(text: Column) -> Column:
    """A 64-bit integer written in digits only, else null.

    A plain cast would ignore outer white space and a plus sign, so the first and last character are looked at;
    that costs far less than a pattern.
    """
    outer = (text >= "-") & (text < ":") & F.right(text, F.lit(1)).between("0", "9")
    return F.when(outer, text.try_cast("bigint"))


def _number(text: Column) -> Column:
    """A finite decimal number, else null."""
    return F.when(text.rlike(r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,2})?\z"), text.try_cast("double"))


def _epoch(text: Column, unit: int = 1) -> Column:
    """An epoch time of ``unit`` parts a second between the years 1 and 9999, else null."""
    value = _integer(text)
    return F.when(value.between(-62135596800 * unit, 253402300800 * unit - 1), value)


# ------------------------------------------------------------- behaviour CSV

def parse_behavior(lines: DataFrame) -> Parsed:
    """``userId,itemId,categoryId,behavior,timestamp`` lines -> typed rows.

    One trailing carriage return is removed.  A line is valid with exactly
    five comma fields whose ids and epoch-second timestamp are integers; the
    behaviour is kept as written, so matching it later is case-sensitive.
    Output: ``line_id, user_id, item_id, category_id, behavior, ts``.
    """
    line = F.col("line")
    # Drop exactly one trailing carriage return.
    line = F.when(line.endswith("\r"), F.expr("substr(line, 1, length(line) - 1)")).otherwise(line)
    f = F.col("_fields")
    split = _once(lines, "_fields", F.split(line, ",", -1))
    parsed = _once(split, "_ts", _epoch(F.get(f, 4))).select(
        "line_id",
        F.size(f).alias("_n"),
        _integer(F.get(f, 0)).alias("user_id"),
        _integer(F.get(f, 1)).alias("item_id"),
        _integer(F.get(f, 2)).alias("category_id"),
        F.get(f, 3).alias("behavior"),
        "_ts",
    )
    tagged = parsed.withColumn("reason", _reason(
        (F.col("_n") == 5, "field_count"),
        (F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
         & F.col("category_id").isNotNull(), "bad_id"),
        (F.col("_ts").isNotNull(), "bad_timestamp"),
    ))
    return _split(tagged, ["line_id"], [
        "line_id", "user_id", "item_id", "category_id", "behavior",
        F.timestamp_seconds("_ts").alias("ts")])


# ------------------------------------------------------------- access log

ACCESS_TIME_PATTERNS = ("dd/MM/yyyy:HH:mm:ss", "dd/MM/yy:HH:mm:ss")


def parse_access_log(lines: DataFrame) -> Parsed:
    """``IP USER - dd/MM/yyyy:HH:mm:ss +0000 METHOD URL`` lines -> typed rows.

    Fields are separated by single spaces; fields 2 and 4 are ignored and any
    beyond the seventh too.  The time takes a four-digit year, or else a
    two-digit one read as 20yy, in UTC.
    Output: ``line_id, ip, user_id, event_time, method, url``.
    """
    f = F.split("line", " ", -1)
    raw_time = F.get(f, 3)
    event_time = F.coalesce(*[F.try_to_timestamp(raw_time, F.lit(p)) for p in ACCESS_TIME_PATTERNS])
    parsed = lines.select(
        "line_id", F.size(f).alias("_n"),
        F.get(f, 0).alias("ip"), F.get(f, 1).alias("user_id"),
        event_time.alias("event_time"),
        F.get(f, 5).alias("method"), F.get(f, 6).alias("url"))
    tagged = parsed.withColumn("reason", _reason(
        (F.col("_n") >= 7, "field_count"),
        (F.col("event_time").isNotNull(), "bad_time"),
    ))
    return _split(tagged, ["line_id"], ["line_id", "ip", "user_id", "event_time", "method", "url"])


# ------------------------------------------------------------- ad clicks

def parse_ad_clicks(records: DataFrame) -> Parsed:
    """Queue records ``timestampMs area city userId adId`` -> typed clicks.

    Exactly five fields on single spaces with an integer epoch-millisecond
    time; area, city, user and ad are kept verbatim.
    Output: ``kafka_partition, kafka_offset, ts, area, city, user_id, ad_id, arrived_at``.
    """
    f = F.split("line", " ", -1)
    parsed = records.select(
        "kafka_partition", "kafka_offset", as_timestamp(F.col("arrived_at")).alias("arrived_at"),
        F.size(f).alias("_n"),
        _epoch(F.get(f, 0), 1000).alias("_ms"),
        F.get(f, 1).alias("area"), F.get(f, 2).alias("city"),
        F.get(f, 3).alias("user_id"), F.get(f, 4).alias("ad_id"))
    tagged = parsed.withColumn("reason", _reason(
        (F.col("_n") == 5, "field_count"),
        (F.col("_ms").isNotNull(), "bad_timestamp"),
    ))
    return _split(tagged, ["kafka_partition", "kafka_offset"], [
        "kafka_partition", "kafka_offset", F.timestamp_millis("_ms").alias("ts"),
        "area", "city", "user_id", "ad_id", "arrived_at"])


# ------------------------------------------------------------- sensors

def parse_sensor(lines: DataFrame) -> Parsed:
    """``id,ts,level`` lines -> readings ``line_id, id, ts, vc, arrived_at``.

    Exactly three comma fields; the id is kept verbatim (quotes included),
    the time is integer epoch seconds and the level a double.
    """
    f = F.split("line", ",", -1)
    parsed = lines.select(
        "line_id", as_timestamp(F.col("arrived_at")).alias("arrived_at"), F.size(f).alias("_n"),
        F.get(f, 0).alias("id"),
        _epoch(F.get(f, 1)).alias("_ts"),
        _number(F.get(f, 2)).alias("vc"))
    tagged = parsed.withColumn("reason", _reason(
        (F.col("_n") == 3, "field_count"),
        (F.col("_ts").isNotNull(), "bad_timestamp"),
        (F.col("vc").isNotNull(), "bad_level"),
    ))
    return _split(tagged, ["line_id"], [
        "line_id", "id", F.timestamp_seconds("_ts").alias("ts"), "vc", "arrived_at"])


# ------------------------------------------------------------- app logs

STARTUP_FIELDS = ["mid", "uid", "appid", "area", "os", "ch", "vs"]
EVENT_FIELDS = ["mid", "uid", "appid", "area", "os", "evid", "pgid", "npgid", "itemid"]


_END = "nothing follows the object"
_OWN_TIME = r'([{,]\s*"ts"\s*:\s*)("(?:[^"\\]|\\.)*"|[^\s,"{}\[\]]+)'  # a member that is no object or list


def _member(name: str) -> Column:
    """A JSON member as text: strings as they are, numbers as decimal text."""
    return F.expr(f"try_variant_get(_v, '$.{name}', 'string')").alias(name)


def _objects(rows: DataFrame, column: str) -> DataFrame:
    """The rows with ``_v``: the variant of a text that is one JSON object and nothing else, or null.

    Spark parses the first value of a text and ignores what follows, so the text is
    parsed as a list's first element, and the list's own last element has to come
    next.  Of a member that an object repeats, the last one counts.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    listed = _once(rows, "_list", F.try_parse_json(F.concat(F.lit("["), column, F.lit(f',"{_END}"]'))))
    is_object = F.expr(f"try_variant_get(_list, '$[1]', 'string') = '{_END}'") & F.rlike(column, F.lit(r"\A\s*\{"))
    return _once(listed, "_v", F.when(is_object, F.expr("try_variant_get(_list, '$[0]', 'variant')"))).drop("_list")


def parse_app_posts(posts: DataFrame) -> Parsed:
    """Posted app-log bodies -> ``post_id, received_at, ts, kind, _v``.

    A body must be one JSON object; ``kind`` is ``startup`` when its
    ``logtype`` member (exact spelling) equals ``startup`` and ``event``
    otherwise.  ``ts`` is the receive time at millisecond precision, which
    replaces any client time in the body.  ``_v`` holds the parsed variant.
    """
    received = as_timestamp(F.col("received_at"))
    parsed = _objects(posts, "body").select("post_id", received.alias("received_at"),
                                            truncate_to_millis(received).alias("ts"), "body", "_v")
    tagged = parsed.withColumn("reason", _reason((F.col("_v").isNotNull(), "invalid_json")))
    kind = (F.when(F.expr("try_variant_get(_v, '$.logtype', 'string')") == "startup", "startup")
            .otherwise("event"))
    return _split(tagged, ["post_id", "received_at", "body"], ["post_id", "received_at", "ts", kind.alias("kind"), "_v", "body"])


def startup_logs(posts: Parsed | DataFrame) -> DataFrame:
    """Typed startups with ``log_date`` and two-digit ``log_hour``; rows without a device are dropped."""
    df = posts.rows if isinstance(posts, Parsed) else posts
    return (df.filter(F.col("kind") == "startup")
            .select("post_id", *[_member(n) for n in STARTUP_FIELDS], "ts")
            .filter(F.col("mid").isNotNull())
            .withColumn("log_date", F.to_date("ts"))
            .withColumn("log_hour", hour_text(F.col("ts"))))


def event_logs(posts: Parsed | DataFrame) -> DataFrame:
    """Typed app events with ``log_date`` and ``log_hour``; numeric ids become text."""
    df = posts.rows if isinstance(posts, Parsed) else posts
    return (df.filter(F.col("kind") == "event")
            .select("post_id", *[_member(n) for n in EVENT_FIELDS], "ts")
            .withColumn("log_date", F.to_date("ts"))
            .withColumn("log_hour", hour_text(F.col("ts"))))


def route_app_logs(posts: Parsed | DataFrame) -> DataFrame:
    """Collector routing: ``post_id, topic, value``.

    ``value`` is the posted text with ``ts`` set to the receive time in epoch
    milliseconds, so that all other members stay as posted, numbers of any
    length included.  Only an object that has a ``ts`` of its own and also
    contains objects is written anew, with numbers as Spark holds them.
    """
    df = posts.rows if isinstance(posts, Parsed) else posts
    now = F.unix_millis("ts").cast("string")
    others = F.regexp_replace(F.substring("body", F.instr("body", "{") + 1, F.length("body")), r"\A\s+", "")
    added = F.concat(F.lit('{"ts":'), now, F.when(others.startswith("}"), "").otherwise(","), others)
    replaced = F.regexp_replace("body", F.lit(_OWN_TIME), F.concat(F.lit("$1"), now))
    rewritten = F.to_json(F.map_concat(
        F.map_filter(F.expr("cast(_v as map<string,variant>)"), lambda k, v: k != F.lit("ts")),
        F.create_map(F.lit("ts"), F.unix_millis("ts").cast("variant"))))
    has_time = F.expr("try_variant_get(_v, '$.ts', 'variant')").isNotNull()
    is_flat = (F.regexp_count("body", F.lit(r"\{")) == 1) & F.rlike("body", F.lit(_OWN_TIME))
    value = F.when(~has_time, added).when(is_flat, replaced).otherwise(rewritten)
    return df.select("post_id", F.col("kind").alias("topic"), value.alias("value"), F.to_date("ts").alias("dt"))


def parse_event_records(records: DataFrame) -> Parsed:
    """Queue records of app events, JSON objects that carry their own time.

    A record needs a device and an integer ``ts`` in epoch milliseconds.
    Output: ``record_id, arrived_at, ts, mid, uid, evid, itemid``.
    """
    parsed = _objects(records, "value").select(
        "record_id", as_timestamp(F.col("arrived_at")).alias("arrived_at"), "_v")
    is_integer = F.expr("schema_of_variant(try_variant_get(_v, '$.ts', 'variant')) = 'BIGINT'")
    timed = _once(parsed, "_time", F.when(is_integer, F.expr("try_variant_get(_v, '$.ts', 'string')")))
    typed = timed.select("*", *[_member(n) for n in ("mid", "uid", "evid", "itemid")], _epoch(F.col("_time"), 1000).alias("_ms"))
    tagged = typed.withColumn("reason", _reason(
        (F.col("_v").isNotNull(), "invalid_json"),
        (F.col("mid").isNotNull(), "no_device"),
        (F.col("_ms").isNotNull(), "bad_timestamp"),
    ))
    return _split(tagged, ["record_id"], [
        "record_id", "arrived_at", F.timestamp_millis("_ms").alias("ts"), "mid", "uid", "evid", "itemid"])


# ------------------------------------------------------------- change feed

# Which row changes are published, and to which topic.
ROUTED_CHANGES = [
    ("order_info", "INSERT", "order_info"),
    ("order_detail", "INSERT", "order_detail"),
    ("user_info", "INSERT", "user_info"),
    ("user_info", "UPDATE", "user_info"),
]


def row_images(entries: DataFrame) -> DataFrame:
    """Row-data entries exploded to one row image each.

    Output: ``seq, exec_ts, db_name, table_name, op, row_no, image`` where ``image`` is
    the map of column name to string value.  Transaction markers are dropped.
    Redelivered entries (same ``seq``) are not removed here; callers that key
    by row id or take one row per ``(seq, row_no)`` handle them.
    """
    return (entries.filter(F.col("entry_type") == "ROWDATA")
            .select("seq", as_timestamp(F.col("exec_ts")).alias("exec_ts"), "db_name", "table_name", "op",
                    F.posexplode("rows").alias("row_no", "image")))


def route_changes(entries: DataFrame, dedupe: bool = True) -> DataFrame:
    """Published after-images: ``seq, row_no, topic, value`` (JSON of string values).

    ``dedupe=False`` is for streams whose entries were already deduplicated by seq.
    """
    rules = " OR ".join(f"(table_name = '{t}' AND op = '{o}')" for t, o, _ in ROUTED_CHANGES)
    topic = F.col("table_name")
    images = (entries.filter(F.col("entry_type") == "ROWDATA").filter(F.expr(rules))
              .select("seq", "table_name", "op", F.posexplode("rows").alias("row_no", "image")))
    routed = images.select("seq", F.col("row_no").cast("int").alias("row_no"),
                           topic.alias("topic"), F.to_json("image").alias("value"))
    return routed.dropDuplicates(["seq", "row_no"]) if dedupe else routed


def _value(name: str) -> Column:
    """A row-image value where the empty string means no value."""
    v = F.col("image").getItem(name)
    return F.when(v != "", v)


def _first_by_seq(images: DataFrame, key: str, cols: list[Column], dedupe: bool = True) -> DataFrame:
    """One row per ``key``: the image with the smallest seq (redeliveries are identical).

    With ``dedupe=False`` every image is kept, for streams whose entries were
    already deduplicated by seq (an aggregate cannot precede a stream join).
    """
    if not dedupe:
        return images.select(*cols)
    packed = images.select(F.col("image").getItem(key).alias("_k"), "seq",
                           F.struct(*cols).alias("_r"))
    return (packed.groupBy("_k").agg(F.min_by("_r", "seq").alias("_r"))
            .select("_r.*"))


def order_rows(entries: DataFrame, dedupe: bool = True, days: list | None = None) -> DataFrame:
    """Orders from ``order_info`` inserts, one per id; only those created on ``days`` if given.

    Repeated inserts of an order are equal, so days are chosen before repeats are removed.

    Output: ``id, user_id, order_status, consignee_tel, total_amount_text,
    amount (decimal(18,2)), create_time_text, create_time, create_date,
    create_hour, exec_ts``.
    """
    images = row_images(entries).filter((F.col("table_name") == "order_info")
                                        & (F.col("op") == "INSERT"))
    img = F.col("image")
    if days:
        created = F.try_to_timestamp(img.getItem("create_time"), F.lit("yyyy-MM-dd HH:mm:ss"))
        images = images.filter(F.to_date(created).isin(*days))
    orders = _first_by_seq(images, "id", [
        img.getItem("id").alias("id"), img.getItem("user_id").alias("user_id"),
        img.getItem("order_status").alias("order_status"),
        img.getItem("consignee_tel").alias("consignee_tel"),
        _value("total_amount").alias("total_amount_text"),
        img.getItem("create_time").alias("create_time_text"),
        F.col("exec_ts")], dedupe)
    create_time = F.try_to_timestamp("create_time_text", F.lit("yyyy-MM-dd HH:mm:ss"))
    return (orders
            .withColumn("amount", F.col("total_amount_text").try_cast("decimal(18,2)"))
            .withColumn("create_time", create_time)
            .withColumn("create_date", F.to_date("create_time"))
            .withColumn("create_hour", hour_text(F.col("create_time"))))


def detail_rows(entries: DataFrame, dedupe: bool = True) -> DataFrame:
    """Order details from ``order_detail`` inserts, one per id.

    Output: ``id, order_id, sku_id, sku_name, order_price, sku_num, exec_ts``.
    """
    images = row_images(entries).filter((F.col("table_name") == "order_detail")
                                        & (F.col("op") == "INSERT"))
    img = F.col("image")
    return _first_by_seq(images, "id", [
        img.getItem("id").alias("id"), img.getItem("order_id").alias("order_id"),
        img.getItem("sku_id").alias("sku_id"), img.getItem("sku_name").alias("sku_name"),
        _value("order_price").try_cast("double").alias("order_price"),
        _value("sku_num").try_cast("int").alias("sku_num"),
        F.col("exec_ts")], dedupe)


USER_FIELDS = ["id", "login_name", "user_level", "birthday", "gender", "operate_time"]


def user_images(entries: DataFrame) -> DataFrame:
    """User after-images from inserts and updates: ``seq, exec_ts`` plus user fields."""
    images = row_images(entries).filter((F.col("table_name") == "user_info")
                                        & F.col("op").isin("INSERT", "UPDATE"))
    return images.select("seq", "exec_ts",
                         *[F.col("image").getItem(n).alias(n) for n in USER_FIELDS])
