"""Jobs on the shop database's change feed: a copy of its tables, unpaid orders, user histories and the books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.time import as_timestamp
from tidewater.operators.ingest import row_images
from tidewater.operators.order import chunk_of, running_per_key, with_next, with_previous
from tidewater.operators.stateful import latest_per_key
from tidewater.sources.files import read_table

ROW = ["db_name", "table_name", "id"]  # what names a database row


def named_images(entries: DataFrame) -> DataFrame:
    """Changed rows of all tables: ``db_name, table_name, id, seq, row_no, op, image`` (JSON; null if deleted)."""
    images = row_images(entries).filter(F.col("op").isin("INSERT", "UPDATE", "DELETE") & F.col("table_name").isNotNull())
    content = F.when(F.col("op") != "DELETE", F.to_json("image", {"ignoreNullFields": "false"}))
    return images.select("db_name", "table_name", F.col("image").getItem("id").alias("id"), "seq", "row_no", "op",
                         content.alias("image"))


def last_changes(entries: DataFrame) -> DataFrame:
    """The last change of each database row, deletions included: ``db_name, table_name, id, seq, op, image``."""
    return latest_per_key(named_images(entries).filter(F.col("id") != ""), ROW, ["seq", "row_no"], ["seq", "op", "image"])


def shop_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current copy of every table of the shop database: ``db_name, table_name, id, seq, image``."""
    return last_changes(read_table(spark, data_dir, "binlog_entries")).filter("op != 'DELETE'").drop("op")


def shop_mirror_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row images that name no row: ``db_name, table_name, seq, row_no, op, image``."""
    images = named_images(read_table(spark, data_dir, "binlog_entries"))
    return images.filter(F.coalesce("id", F.lit("")) == "").drop("id").dropDuplicates(["seq", "row_no"])


def order_fates(entries: DataFrame) -> DataFrame:
    """Orders, payments and deletions of orders on one shape.

    Output: ``order_id, kind`` (``order``, ``payment`` or ``deletion``), ``seq, row_no, exec_ts``, and of orders
    ``user_id, amount, due_at``.
    """
    image, table, op = F.col("image"), F.col("table_name"), F.col("op")
    kind = (F.when((table == "order_info") & (op == "INSERT"), "order")
            .when((table == "payment_info") & (op == "INSERT"), "payment")
            .when((table == "order_info") & (op == "DELETE"), "deletion"))
    fates = row_images(entries).withColumn("kind", kind).filter(F.col("kind").isNotNull())
    of_order = lambda value: F.when(F.col("kind") == "order", value)
    return fates.select(
        F.when(F.col("kind") == "payment", image.getItem("order_id")).otherwise(image.getItem("id")).alias("order_id"),
        "kind", "seq", "row_no", "exec_ts", of_order(image.getItem("user_id")).alias("user_id"),
        of_order(image.getItem("total_amount").try_cast("decimal(18,2)")).alias("amount"),
        of_order(F.try_to_timestamp(image.getItem("expire_time"), F.lit("yyyy-MM-dd HH:mm:ss"))).alias("due_at"),
    ).filter(F.col("order_id") != "")


def order_payment_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders neither paid nor deleted when their deadline passed: ``order_id, user_id, amount, due_at, paid_at``.

    Orders, payments and deletions meet in one aggregate per order id, so the
    feed is shuffled once and no join is needed.  ``paid_at`` is the time of a
    payment that came too late.
    """
    entries = read_table(spark, data_dir, "binlog_entries")
    order = F.when(F.col("kind") == "order", F.struct("user_id", "amount", "due_at"))
    time_of = lambda kind: F.min(F.when(F.col("kind") == kind, F.col("exec_ts")))
    at = F.when(F.col("kind") == "order", F.struct("seq", "row_no"))
    fates = order_fates(entries).groupBy("order_id").agg(
        F.min_by(order, at).alias("_order"), time_of("payment").alias("paid_at"), time_of("deletion").alias("_deleted"))
    reached = entries.select(F.max(as_timestamp(F.col("exec_ts")))).scalar()
    due_at = F.col("_order.due_at")
    in_time = F.least("paid_at", "_deleted") <= due_at
    return (fates.filter((due_at <= reached) & ~F.coalesce(in_time, F.lit(False)))
            .select("order_id", F.when(F.col("_order.user_id") != "", F.col("_order.user_id")).alias("user_id"),
                    F.col("_order.amount").alias("amount"), due_at.alias("due_at"), "paid_at"))


PROFILE = ["login_name", "user_level", "birthday", "gender"]  # a change of these starts a new version of a user
CHUNK_ENTRIES = 1_000_000  # entries of the feed in which one task looks at a user's changes


def profile_changes(entries: DataFrame) -> DataFrame:
    """Changes of users, each once: ``id, seq, row_no, op, exec_ts`` and the columns of ``PROFILE``."""
    images = row_images(entries).where((F.col("table_name") == "user_info") & F.col("op").isin("INSERT", "UPDATE", "DELETE"))
    value = F.col("image").getItem
    changes = images.select(value("id").alias("id"), "seq", "row_no", "op", "exec_ts", *[value(c).alias(c) for c in PROFILE])
    return changes.where("id != ''").dropDuplicates(["seq", "row_no"])


def user_versions(changes: DataFrame) -> DataFrame:
    """Versions of users from :func:`profile_changes`, in the order of the feed.

    A version starts with the first image, with other values than those before,
    or after a deletion; the next version or a deletion ends it.
    Output: ``id, version``, the columns of ``PROFILE``, ``valid_from, valid_to``
    (null while it holds) and ``seq``, the entry that changed the version last.
    """
    order, chunk = ["seq", "row_no"], chunk_of(F.col("seq"), CHUNK_ENTRIES)
    rows = changes.withColumn("_values", F.struct(*PROFILE))
    rows = with_previous(rows, "id", order, chunk, ["op", "_values"], "_before")
    deleted, was_open = F.col("op") == "DELETE", F.coalesce(F.col("_before.op") != "DELETE", F.lit(False))
    same = was_open & F.col("_values").eqNullSafe(F.col("_before._values"))
    turns = rows.where(F.when(deleted, was_open).otherwise(~same)).drop("_before", "_values")
    turns = with_next(turns, "id", order, chunk, ["exec_ts", "seq"], "_end").where("op != 'DELETE'")
    numbered = running_per_key(turns, "id", order, chunk, {"version": ("count", None)})
    return numbered.select("id", F.col("version").cast("int").alias("version"), *PROFILE, F.col("exec_ts").alias("valid_from"),
                           F.col("_end.exec_ts").alias("valid_to"), F.coalesce("_end.seq", "seq").alias("seq"))


def next_user_versions(changes: DataFrame, versions: DataFrame) -> DataFrame:
    """What later ``changes`` add to known ``versions``: new versions, and known ones that they end.

    Only the last version of the changed users matters; it takes part as if it
    were the first change.
    """
    last = versions.join(changes.select("id").distinct(), "id", "left_semi").groupBy("id").agg(
        F.max_by(F.struct("version", *PROFILE, "valid_from", "valid_to", "seq"), F.struct("version", "seq")).alias("v"))
    is_open = F.col("v.valid_to").isNull()
    known = last.select("id", F.col("v.seq").alias("seq"), F.lit(-1).alias("row_no"), F.when(is_open, "INSERT").otherwise("DELETE").alias("op"),
                        F.col("v.valid_from").alias("exec_ts"), *[F.col(f"v.{c}").alias(c) for c in PROFILE])
    earlier = last.select("id", F.when(is_open, F.col("v.version") - 1).otherwise(F.col("v.version")).alias("_earlier"))
    added = user_versions(changes.unionByName(known)).join(earlier, "id", "left")
    return added.withColumn("version", F.col("version") + F.coalesce("_earlier", F.lit(0))).drop("_earlier")


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each shop user with the time it held, to read past orders with the profile of their day.

    Output: ``id, version, login_name, user_level, birthday, gender, valid_from, valid_to``.
    """
    return user_versions(profile_changes(read_table(spark, data_dir, "binlog_entries"))).drop("seq")


BOOKED = {"order_info": "id", "order_detail": "order_id", "payment_info": "order_id"}  # where each table names the order


def reconciled(images: DataFrame) -> DataFrame:
    """Each order's total against its items and payments, from changes ``table_name, id, seq, row_no, op, image`` (map).

    Only the last change of a row counts, and all rows of an order meet in one
    aggregate, whichever came first.  Output as :func:`order_reconciliation`.
    """
    value = lambda name: F.col("image").getItem(name)
    number = lambda name: value(name).try_cast("decimal(18,2)")
    table = F.col("table_name")
    rows = images.where(table.isin(list(BOOKED)) & F.col("op").isin("INSERT", "UPDATE", "DELETE") & (F.col("id") != "")).select(
        "table_name", "id", "seq", "row_no", "op", F.when(table == "order_info", F.col("id")).otherwise(value("order_id")).alias("order_id"),
        F.when(table == "order_detail", number("order_price") * number("sku_num")).otherwise(number("total_amount")).alias("amount"))
    rows = latest_per_key(rows, ["table_name", "id"], ["seq", "row_no"], ["op", "order_id", "amount"])
    of = lambda name, result: F.when(table == name, result)
    total_of = lambda name: F.try_sum(of(name, F.col("amount"))).try_cast("decimal(18,2)")
    orders = rows.where("op != 'DELETE' AND order_id != ''").groupBy("order_id").agg(
        total_of("order_info").alias("total"), total_of("order_detail").alias("items"), total_of("payment_info").alias("paid"),
        F.count(of("order_info", 1)).alias("_orders"), F.count(of("payment_info", 1)).alias("_payments"))
    finding = (F.when(F.col("_orders") == 0, "no order").when(F.col("_payments") == 0, "unpaid")
               .when(F.col("paid") == F.col("total"), "settled").otherwise("mismatch"))
    return orders.select("order_id", "total", "items", "paid", finding.alias("finding"))


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the shop's books: ``order_id, total, items, paid, finding``.

    ``finding`` is ``no order`` (items or payments only), ``unpaid``, ``settled``
    (paid what the order costs) or ``mismatch``.
    """
    images = row_images(read_table(spark, data_dir, "binlog_entries"))
    return reconciled(images.withColumn("id", F.col("image").getItem("id")))
