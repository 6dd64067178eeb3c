"""Whole-table properties that tie jobs to each other."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tidewater.plans import commerce, sensors


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lateness_classes_partition_the_readings(spark, scale):
    d = os.path.join(data_root(), scale)
    kept = sensors.sensor_window_lateness(spark, d).agg(F.sum("n_final")).first()[0] or 0
    late = sensors.sensor_late_rows(spark, d).count()
    assert kept + late == sensors.ingest_sensor(spark, d).count()
    firings = sensors.sensor_window_firings(spark, d)
    last = firings.groupBy("id", "window_start").agg(F.max("n").alias("n"))
    assert (last.agg(F.sum("n")).first()[0] or 0) == kept


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hourly_devices_sum_to_the_day(spark, scale):
    d = os.path.join(data_root(), scale)
    for day in ("2026-05-05", "2026-05-06", "2026-05-07"):
        hourly = commerce.dau_by_hour(spark, d, day).agg(F.sum("n")).first()[0] or 0
        assert hourly == commerce.dau_total(spark, d, day).first().dau
