"""Physical plans keep the shapes that matter at scale."""

from __future__ import annotations

import datetime as dt

from stationlake.operators.bronze import raw_to_bronze
from stationlake.plans import layers, marts


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_single_partition_exchange_or_window(spark, sf):
    for df in (layers.bronze_rows(spark, sf), layers.staging_rows(spark, sf)):
        plan = _plan(df)
        assert "SinglePartition" not in plan
        assert "Window" not in plan


def test_summary_reads_only_needed_columns(spark, sf):
    df = marts.station_summary(spark, sf)
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted")
    read = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "observation_id" not in read and "present_weather_code" not in read
    assert "wind_speed" in read and "partial_avg" in plan


def test_new_rows_are_shuffled_once(spark, sf):
    mark = dt.datetime(2022, 12, 31, tzinfo=dt.timezone.utc)
    assert _plan(layers.keyed_rows_after(spark, sf, mark)).count("Exchange") == 1


def test_removing_copies_leaves_rows_near_each_other(spark, sf):
    raw = layers.raw_month(spark, sf, "202302")
    near = raw_to_bronze(raw, near=["station", "valid"])
    assert _plan(near).count("Exchange") == 1
    assert near.exceptAll(raw_to_bronze(raw)).count() == 0 and near.count() == raw_to_bronze(raw).count()
