"""The registered remark aggregate and other extension points."""

import os

import pandas as pd

from tests.conftest import data_root
from tidewater.functions.udf import city_remark_text, register_sql_functions
from tidewater.sources.files import read_documents


def test_remark_text_worked_cases():
    assert city_remark_text(pd.Series(["A"] * 5 + ["B"] * 3 + ["C"] * 2)) == "A:50.00%,B:30.00%,其他:20.00%"
    assert city_remark_text(pd.Series(["A"] * 3 + ["B"])) == "A:75.00%,B:25.00%"


def test_remark_as_sql_aggregate(spark):
    register_sql_functions(spark)
    got = spark.sql("""SELECT area, city_remark(city) AS remark
                       FROM VALUES ('n', 'A'), ('n', 'A'), ('n', 'B'), ('n', 'A'), ('s', 'C') AS t(area, city)
                       GROUP BY area ORDER BY area""").collect()
    assert [tuple(r) for r in got] == [("n", "A:75.00%,B:25.00%"), ("s", "C:100.00%")]


def test_remark_from_merged_counts(spark):
    register_sql_functions(spark)
    spark.sql("""SELECT if(id % 10 = 9, 's', 'n') AS area, CASE WHEN id % 10 < 5 THEN 'B' WHEN id % 10 < 7 THEN 'A' WHEN id % 10 = 7
                 THEN 'C' END AS city FROM range(1000)""").createOrReplaceTempView("city_clicks")
    merged = spark.sql("""SELECT area, city_shares(collect_list(struct(city, n))) AS remark
                          FROM (SELECT area, city, count(*) AS n FROM city_clicks GROUP BY area, city) GROUP BY area""")
    plain = spark.sql("SELECT area, city_remark(city) AS remark FROM city_clicks GROUP BY area")
    want = {("n", "B:55.56%,A:22.22%,其他:22.22%"), ("s", "null:100.00%")}
    assert {tuple(r) for r in merged.collect()} == {tuple(r) for r in plain.collect()} == want
    assert "Python" not in merged._jdf.queryExecution().executedPlan().toString()


def test_documents_carry_metadata(spark):
    docs = read_documents(spark, os.path.join(data_root(), "sf0.001"), "student_docs", "stu_id")
    row = docs.select("_index", "_type", "_id", "stu_id").first()
    assert (row._index, row._type, row._id) == ("student_docs", "_doc", str(row.stu_id))


def test_window_apply_and_map_partitions(spark):
    import datetime as dt

    from tidewater.functions.udf import map_partitions, window_apply
    base = dt.datetime(2026, 5, 4)
    rows = [("a", base + dt.timedelta(seconds=s), float(s)) for s in (0, 1, 2, 6, 7)]
    df = spark.createDataFrame(rows, "id string, ts timestamp, vc double")

    def spread(pdf):
        return pd.DataFrame({"id": [pdf["id"].iloc[0]], "window_start": [pdf["window_start"].iloc[0]],
                             "spread": [pdf["vc"].max() - pdf["vc"].min()]})

    out = window_apply(df, "id", "ts", "5 seconds", spread, "id string, window_start timestamp, spread double")
    assert sorted(r.spread for r in out.collect()) == [1.0, 2.0]

    def double(frames):
        for pdf in frames:
            yield pdf.assign(vc=pdf["vc"] * 2)

    doubled = map_partitions(df, double, df.schema)
    assert sorted(r.vc for r in doubled.collect()) == [0.0, 2.0, 4.0, 12.0, 14.0]
