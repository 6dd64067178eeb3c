"""Every job with reference SQL returns the same rows as DuckDB on the same tables."""

import os

import pytest

from tests.compare import compare_with_reference, duck_connection
from tests.conftest import data_root
from tidewater.plans import find_job, reference_sql_names

SCALES = [s for s in os.environ.get("TIDEWATER_TEST_SCALES", "sf0.001,odd").split(",") if s]


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    d = os.path.join(data_root(), request.param)
    if not os.path.isdir(d):
        pytest.skip(f"no data folder {d}")
    return d, duck_connection(d)


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference(spark, scale, name):
    data_dir, con = scale
    df = find_job(name)(spark, data_dir)
    ok, detail = compare_with_reference(df, con, name)
    assert ok, f"{name} @ {data_dir}: {detail}"
