"""Loads that are stopped or repeated end with the same tables, and landed text survives."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationlake.operators.quality import QualityError, enforce
from stationlake.plans import loads, marts
from stationlake.schema import LANDING_COLUMNS, RAW_COLUMNS
from stationlake.sources import sinks

AS_OF = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)


def test_a_rerun_month_loses_stations_that_are_gone(spark, scratch):
    def bronze(*stations):
        rows = spark.createDataFrame([(s,) for s in stations], "station string")
        return rows.select("station", *[F.lit(None).cast("timestamp" if c == "valid" else "string").alias(c)
                                        for c in RAW_COLUMNS if c != "station"])

    sinks.write_bronze(bronze("A", "B"), scratch, "202301")
    sinks.write_bronze(bronze("C"), scratch, "202302")
    sinks.write_bronze(bronze("A"), scratch, "202301")
    stations = spark.read.parquet(scratch).select("load_month", "station").collect()
    assert sorted((str(m), s) for m, s in stations) == [("202301", "A"), ("202302", "C")]


def test_landed_text_is_kept_exactly(spark, scratch):
    # Made-up field values that a text format could alter.
    texts = [" x ", "\\N", "", None, 'a "b"', "back\\slash", "a,b", "two\nlines", "'", '"', "\\"]
    rows = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "line_no long, station string").select(
        F.lit("A_202301.csv").alias("source_file"), "line_no", "station",
        *[F.lit("1").alias(c) for c in LANDING_COLUMNS if c != "station"])
    sinks.write_landing_csv(rows, f"{scratch}/csv")
    got = sinks.read_landing_csv(spark, f"{scratch}/csv").orderBy("line_no").collect()
    assert [r.station for r in got] == texts


def test_a_backfill_stopped_while_copying_or_merging_ends_alike(spark, sf, scratch, monkeypatch):
    whole = loads.monthly_backfill(spark, sf, ["202301"], folder=f"{scratch}/whole", as_of=AS_OF)
    folder = f"{scratch}/stopped"
    spark.range(1).write.parquet(f"{folder}/silver/partition_date=2022-11-01")  # an unfinished copy has no marker
    merge = sinks.upsert_by_key

    def stop_after_merge(*args, **kwargs):
        merge(*args, **kwargs)
        raise RuntimeError("stopped")

    monkeypatch.setattr(sinks, "upsert_by_key", stop_after_merge)
    with pytest.raises(RuntimeError, match="stopped"):
        loads.monthly_backfill(spark, sf, ["202301"], folder=folder, as_of=AS_OF)
    monkeypatch.undo()
    resumed = loads.monthly_backfill(spark, sf, ["202301"], folder=folder, as_of=AS_OF)
    assert whole.exceptAll(resumed).isEmpty() and resumed.exceptAll(whole).isEmpty()


def test_two_appends_to_a_named_table_double_its_rows(spark, sf):
    once = loads.bronze_table_append(spark, sf, ["202301"], table="bronze_appended", as_of=AS_OF).count()
    assert loads.bronze_table_append(spark, sf, ["202301"], table="bronze_appended", as_of=AS_OF).count() == 2 * once > 0
    spark.sql("DROP TABLE bronze_appended")


def test_marts_can_be_read_by_name(spark, sf):
    for mart in (marts.station_means, marts.dim_station, marts.dim_weather_code, marts.weather_code_counts):
        assert mart(spark, sf).count() == spark.table(mart.__name__).count() > 0


def test_an_error_raises_and_a_warning_does_not(spark):
    report = spark.createDataFrame([("unique", "id", "warn")], "test string, column_name string, status string")
    assert enforce(report).count() == 1
    with pytest.raises(QualityError, match="unique"):
        enforce(report.withColumn("status", F.lit("error")))
