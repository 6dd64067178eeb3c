"""Order-insensitive comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb

from tidewater.plans import reference_sql


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``data_dir`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict().items()}
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, str) and v[:1] == "{" and v[-1:] == "}":
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    return v


def normalized_rows(rows: list[dict], columns: list[str]) -> list[str]:
    out = [json.dumps([_norm(r[c]) for c in columns], sort_keys=True, default=str) for r in rows]
    return sorted(out)


def spark_rows(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[dict], list[str]]:
    rel = con.sql(sql)
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()], cols


def compare_with_reference(df, con, name: str) -> tuple[bool, str]:
    """Compare a job's frame with its reference SQL over the columns the SQL returns."""
    ref, cols = duck_rows(con, reference_sql(name))
    got = spark_rows(df.select(*cols))
    a, b = normalized_rows(got, cols), normalized_rows(ref, cols)
    if a == b:
        return True, f"{len(a)} rows"
    only_a = sorted(set(a) - set(b))[:5]
    only_b = sorted(set(b) - set(a))[:5]
    return False, f"spark {len(a)} rows, reference {len(b)} rows\nspark only: {only_a}\nreference only: {only_b}"
