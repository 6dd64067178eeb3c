"""The live coupon job leaves the alerts of its batch form; all events are made up for the tests."""

import datetime as dt
import json

from tests.test_streaming import _same_rows, _stream_of
from tidewater.plans import commerce
from tidewater.sinks.tables import KeyedTable
from tidewater.streaming import drain, jobs

RECORDS = "record_id long, arrived_at timestamp, value string"
START = dt.datetime(2026, 5, 4, 12)
# Device, user, second and kind of each event: "shared" takes three coupons, "shopper" looks at an item as well.
EVENTS = [("shared", "u1", 1, "coupon"), ("shopper", "u1", 1, "coupon"), ("shared", "u2", 4, "coupon"), ("shopper", "u2", 4, "coupon"),
          ("shopper", "u2", 5, "clickItem"), ("shared", "u3", 7, "coupon"), ("shopper", "u3", 8, "coupon"), ("last", "u1", 600, "coupon")]


def test_stored_alerts_equal_the_batch_form(spark, tmp_path):
    rows = []
    for i, (mid, uid, second, evid) in enumerate(EVENTS):
        at = START + dt.timedelta(seconds=second)
        ms = int(at.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        rows.append((i, at, json.dumps({"mid": mid, "uid": uid, "evid": evid, "itemid": 5, "ts": ms})))
    for name, part in (("a", rows[:4]), ("b", rows[4:])):
        spark.createDataFrame(part, RECORDS).coalesce(1).write.parquet(str(tmp_path / "in" / name))
    spark.createDataFrame(rows, RECORDS).write.parquet(str(tmp_path / "event_records.parquet"))
    stream = _stream_of(spark, str(tmp_path / "in"), spark.createDataFrame([], RECORDS).schema)
    drain(jobs.start_coupon_alerts(stream, str(tmp_path / "alerts"), available_now=True, checkpoint=str(tmp_path / "ckpt")), 600)
    stored = KeyedTable(spark, str(tmp_path / "alerts"), ["mid", "alert_minute"]).read()
    columns = ["mid", "alert_minute", "uids", "events"]
    assert [r.mid for r in stored.collect()] == ["shared"]
    _same_rows(stored.select(*columns), commerce.coupon_alerts_stream(spark, str(tmp_path)).select(*columns))
