"""Jobs: functions of ``(spark, data_dir, **params)`` returning result frames.

Each job reads the raw tables it needs from ``data_dir`` (``<name>.parquet``)
and states its result as one lazy DataFrame plan.  Reference SQL for DuckDB,
where a job's result can be stated in SQL, sits beside the job modules as
``<job>.sql`` and is loaded with :func:`reference_sql`.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    """DuckDB SQL computing the same result as job ``name`` over tables registered as views."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


FAMILIES = ("traffic", "visits", "ads", "commerce", "shop", "products", "students", "sensors", "text")


def find_job(name: str):
    """The job function called ``name`` in one of the family modules."""
    import importlib

    for family in FAMILIES:
        module = importlib.import_module(f"tidewater.plans.{family}")
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise KeyError(name)
