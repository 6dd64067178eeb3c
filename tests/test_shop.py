"""Worked cases of the jobs on the shop's change feed and visits; all rows are made up for the tests."""

import datetime as dt
import json

from tests.test_streaming import _stream_of
from tidewater.plans import shop, visits
from tidewater.sinks.tables import KeyedTable
from tidewater.streaming import drain, jobs

FEED = ("seq long, exec_ts timestamp, entry_type string, db_name string, table_name string, op string, "
        "rows array<map<string,string>>")


def _at(hour: int) -> dt.datetime:
    return dt.datetime(2026, 5, 4, hour)


def _feed(spark, folder, changes):
    rows = [(seq, _at(hour), "ROWDATA", "shop", table, op, images) for seq, hour, table, op, *images in changes]
    spark.createDataFrame(rows, FEED).write.parquet(str(folder / "binlog_entries.parquet"))
    return str(folder)


def test_mirror_applies_changes_in_order(spark, tmp_path):
    data_dir = _feed(spark, tmp_path, [
        (4, 4, "goods", "UPDATE", {"id": "1", "name": "b", "note": None}), (1, 1, "goods", "INSERT", {"id": "1", "name": "a"}),
        (2, 2, "goods", "INSERT", {"id": "2"}, {"id": "2", "name": ""}), (3, 3, "goods", "DELETE", {"id": "1"}),
        (3, 3, "goods", "DELETE", {"id": "1"}), (5, 5, "goods", "INSERT", {"id": "3"}), (6, 6, "goods", "DELETE", {"id": "3"}),
        (7, 7, "goods", "INSERT", {"name": "nameless"}, {"id": ""}), (8, 8, "goods", "insert", {"id": "9"})])
    kept = {r.id: (r.seq, json.loads(r.image)) for r in shop.shop_mirror(spark, data_dir).collect()}
    assert kept == {"1": (4, {"id": "1", "name": "b", "note": None}), "2": (2, {"id": "2", "name": ""})}
    assert sorted((r.seq, r.row_no) for r in shop.shop_mirror_rejects(spark, data_dir).collect()) == [(7, 0), (7, 1)]


def test_only_orders_without_timely_payment_or_deletion_time_out(spark, tmp_path):
    def order(i, hour):
        return {"id": i, "user_id": "u", "total_amount": "1.50", "expire_time": f"2026-05-04 {hour:02d}:00:00"}

    data_dir = _feed(spark, tmp_path, [
        (1, 1, "payment_info", "INSERT", {"id": "p1", "order_id": "early"}), (2, 2, "order_info", "INSERT", order("early", 5)),
        (3, 2, "order_info", "INSERT", order("late", 5), order("never", 5), order("deleted", 5), order("open", 12)),
        (4, 3, "order_info", "INSERT", {"id": "endless", "expire_time": ""}), (5, 5, "order_info", "DELETE", {"id": "deleted"}),
        (6, 6, "payment_info", "INSERT", {"id": "p2", "order_id": "late"}), (7, 7, "order_info", "DELETE", {"id": "never"})])
    found = {r.order_id: (str(r.amount), r.due_at, r.paid_at) for r in shop.order_payment_timeouts(spark, data_dir).collect()}
    assert found == {"late": ("1.50", _at(5), _at(6)), "never": ("1.50", _at(5), None)}


def test_page_conversion_follows_a_session_over_midnight(spark, tmp_path):
    rows = [("s", "2026-05-04 23:59:59", 1), ("s", "2026-05-05 00:00:01", 2), ("s", "2026-05-05 00:00:01", 2),
            ("s", "2026-05-07 10:00:00", 1), (None, "2026-05-04 01:00:00", 1), (None, "2026-05-05 01:00:00", 2)]
    spark.createDataFrame(rows, "session_id string, action_time string, page_id long").write.parquet(
        str(tmp_path / "visit_actions.parquet"))
    found = sorted(tuple(r) for r in visits.page_conversion(spark, str(tmp_path)).collect())
    assert found == [(1, 2, 2, 3, 2 / 3), (2, 1, 1, 2, 0.5)]


def _user(name, level="1", **more):
    return {"id": more.pop("id", "u"), "login_name": name, "user_level": level, **more}


USER_CHANGES = [
    (1, 1, "user_info", "INSERT", _user("ann"), _user("bob", id="v")), (2, 2, "user_info", "UPDATE", _user("ann", phone_num="1")),
    (3, 3, "user_info", "UPDATE", _user("ann", "2")), (4, 4, "user_info", "DELETE", _user("ann", "2")),
    (5, 5, "user_info", "DELETE", _user("ann", "2")), (6, 6, "user_info", "INSERT", _user("ann", "2")),
    (7, 7, "user_info", "UPDATE", _user("ann", "2", gender=""), _user("x", id="")), (8, 8, "goods", "INSERT", _user("no user"))]
USER_VERSIONS = [("u", 1, "ann", "1", None, 1, 3), ("u", 2, "ann", "2", None, 3, 4), ("u", 3, "ann", "2", None, 6, 7),
                 ("u", 4, "ann", "2", "", 7, None), ("v", 1, "bob", "1", None, 1, None)]


def _versions(df):
    return sorted((r.id, r.version, r.login_name, r.user_level, r.gender, r.valid_from.hour, r.valid_to and r.valid_to.hour)
                  for r in df.collect())


def test_user_versions_end_with_changes_and_deletions(spark, tmp_path):
    assert _versions(shop.user_history(spark, _feed(spark, tmp_path, USER_CHANGES))) == USER_VERSIONS


def test_stored_user_history_goes_on_after_the_last_entry(spark, tmp_path):
    table = jobs.history_table(spark, str(tmp_path / "history"))
    for i, change in enumerate(USER_CHANGES):
        _feed(spark, tmp_path / "in" / f"b{i}", [change])
    schema = spark.createDataFrame([], FEED).schema
    for run in range(2):  # the second run has a new checkpoint and reads all entries again
        stream = _stream_of(spark, str(tmp_path / "in"), schema)
        drain(jobs.start_user_history(stream, str(tmp_path / "history"), available_now=True,
                                      checkpoint=str(tmp_path / f"ckpt{run}")), 600)
        assert _versions(jobs.stored_user_history(table)) == USER_VERSIONS


BOOKS = [
    (1, 1, "payment_info", "INSERT", {"id": "p1", "order_id": "1", "total_amount": "7.50"}),
    (2, 2, "order_detail", "INSERT", {"id": "d1", "order_id": "1", "order_price": "2.50", "sku_num": "3"},
     {"id": "d2", "order_id": "2", "order_price": "many", "sku_num": "1"}, {"id": "d3", "order_id": ""}),
    (3, 3, "order_info", "INSERT", {"id": "1", "total_amount": "9.00"}, {"id": "3", "total_amount": "1.00"}),
    (4, 4, "order_info", "INSERT", {"id": "4", "total_amount": ""}), (5, 5, "payment_info", "INSERT", {"id": "p4", "order_id": "4"}),
    (6, 6, "order_info", "UPDATE", {"id": "1", "total_amount": "7.50"}), (7, 7, "order_info", "INSERT", {"id": "5"}),
    (8, 8, "order_info", "DELETE", {"id": "5"})]
FINDINGS = {"1": ("7.50", "7.50", "7.50", "settled"), "2": (None, None, None, "no order"), "3": ("1.00", None, None, "unpaid"),
            "4": (None, None, None, "mismatch")}


def _findings(df):
    text = lambda v: None if v is None else str(v)
    return {r.order_id: (text(r.total), text(r.items), text(r.paid), r.finding) for r in df.collect()}


def test_books_are_checked_whichever_row_comes_first(spark, tmp_path):
    assert _findings(shop.order_reconciliation(spark, _feed(spark, tmp_path, BOOKS))) == FINDINGS


def test_later_changes_correct_a_stored_finding(spark, tmp_path):
    root, schema = str(tmp_path / "mirror"), spark.createDataFrame([], FEED).schema
    mirror = KeyedTable(spark, root, shop.ROW, "table_name")
    for part, finding in ((BOOKS[:5], "mismatch"), (BOOKS[5:], "settled")):
        _feed(spark, tmp_path / "in" / finding, part)
        drain(jobs.start_shop_mirror(_stream_of(spark, str(tmp_path / "in"), schema), root, available_now=True,
                                     checkpoint=str(tmp_path / "ckpt")), 600)
        found = _findings(jobs.live_order_reconciliation(mirror))
        assert found["1"][3] == finding
    assert found == FINDINGS
