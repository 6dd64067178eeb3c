"""Worked cases of web visits and the purchase funnel; all lines are made up for the tests."""

from tests.test_streaming import _stream_of
from tidewater.plans import traffic
from tidewater.streaming import drain, jobs

LINES = "line_id long, line string"


def _request(line_id, ip, time, url, day="04/05/2026"):
    return line_id, f"{ip} - - {day}:{time} +0000 GET {url}"


EARLY = [_request(1, "a", "10:00:00", "/in?x=1"), _request(2, "a", "11:00:00", "/out"), (3, "no request"),
         _request(4, "b", "23:50:00", "/p?1"), _request(5, "b", "00:20:00", "/p?2", "05/05/26")]
LATE = [_request(6, "a", "10:30:00", "/middle"), _request(7, "a", "11:30:01", "/again"), _request(8, "a", "11:00:00", "/tie")]


def _visits(df):
    return sorted((r.ip, r.visit_start.strftime("%H:%M"), r.visit_end.strftime("%H:%M"), r.requests, r.pages, r.entry_page, r.exit_page)
                  for r in df.collect())


def test_late_lines_join_visits(spark, tmp_path):
    tables = jobs.request_tables(spark, str(tmp_path / "log"))
    found = []
    for name, lines in (("early", EARLY), ("late", LATE)):
        spark.createDataFrame(lines, LINES).write.parquet(str(tmp_path / "in" / name))
        stream = _stream_of(spark, str(tmp_path / "in"), spark.createDataFrame([], LINES).schema)
        drain(jobs.start_request_log(stream, str(tmp_path / "log"), available_now=True, checkpoint=str(tmp_path / "ckpt")), 600)
        found.append(_visits(traffic.visits_of(tables["requests"].read())))
    over_midnight = ("b", "23:50", "00:20", 2, 1, "/p", "/p")
    assert found[0] == [("a", "10:00", "10:00", 1, 1, "/in", "/in"), ("a", "11:00", "11:00", 1, 1, "/out", "/out"), over_midnight]
    assert found[1] == [("a", "10:00", "11:00", 4, 4, "/in", "/tie"), ("a", "11:30", "11:30", 1, 1, "/again", "/again"), over_midnight]
    assert [r.line_id for r in tables["rejects"].read().collect()] == [3]
    spark.createDataFrame(EARLY + LATE, LINES).write.parquet(str(tmp_path / "access_lines.parquet"))
    assert _visits(traffic.web_visits(spark, str(tmp_path))) == found[1]


def test_only_what_follows_the_first_view_counts(spark, tmp_path):
    steps = [(1, 1, 7, "buy", 90), (1, 1, 7, "pv", 100), (1, 1, 7, "pv", 105), (1, 1, 7, "buy", 110), (1, 1, 7, "buy", 120),
             (2, 1, 7, "pv", 100), (2, 1, 7, "cart", 100), (3, 1, 7, "cart", 100), (4, 1, 8, "pv", 100), (4, 1, 8, "Buy", 101),
             (5, 1, 9, "buy", 100)]
    lines = [(i, ",".join(map(str, step))) for i, step in enumerate(steps + steps[:4])]
    spark.createDataFrame(lines, LINES).write.parquet(str(tmp_path / "behavior_lines.parquet"))
    assert sorted(tuple(r) for r in traffic.purchase_funnel(spark, str(tmp_path)).collect()) == [
        (7, 2, 1, 1, 10.0), (8, 1, 0, 0, None)]
