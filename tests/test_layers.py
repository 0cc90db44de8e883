"""Cleaning, keys, repair and imputation on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stationlake.functions.columns import repair_direction, sunday_week, is_weekend
from stationlake.operators import bronze as b
from stationlake.operators.marts import dim_date, station_summary
from stationlake.operators.silver import batch_station_means, repair_and_impute
from stationlake.sources.sinks import read_observations, write_observations, write_partitioned
from stationlake.operators.staging import newer_than, require_keys, stage
from stationlake.schema import LANDING_COLUMNS, OBSERVATION_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from stationlake.sources import sinks

UTC = dt.timezone.utc
AS_OF = dt.datetime(2023, 4, 1, tzinfo=UTC)


def raw_row(**fields):
    row = {c: "M" for c in RAW_COLUMNS}
    row.update(fields)
    return tuple(row[c] for c in RAW_COLUMNS)


def raw_df(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_markers_types_and_dedup(spark):
    rows = [
        raw_row(station="TEST1", valid="2023-01-01 12:00", tmpf="10", skyc1="CLR", skyc2="",
                wxcodes="RA"),
        raw_row(station="TEST1", valid="2023-01-01 12:00", tmpf="10.0", skyc1="CLR", skyc2="",
                wxcodes="RA"),
        raw_row(station="TEST1", valid="2023-01-01 12:00"),
        raw_row(station="000004", valid="2023-01-01T12:00", tmpf="T", drct="VRB", p01i=""),
        raw_row(station="M", valid="junk", tmpf="NaN", relh="1e5"),
    ]
    out = b.raw_to_bronze(raw_df(spark, rows), AS_OF).collect()
    assert len(out) == 4  # '10' and '10.0' are one value
    first = [r for r in out if r.station == "TEST1" and r.tmpf == 10.0][0]
    assert first.valid == dt.datetime(2023, 1, 1, 12, 0)
    assert first.skyc1 == "CLR" and first.skyc2 == "" and first.wxcodes == "RA"
    missing = [r for r in out if r.station == "TEST1" and r.tmpf is None][0]
    assert missing.dwpf is None and missing.skyc1 is None
    odd = [r for r in out if r.station == "000004"][0]
    assert odd.valid is None and odd.tmpf is None and odd.drct is None and odd.p01i is None
    junk = [r for r in out if r.station is None][0]
    assert junk.valid is None and junk.tmpf is None and junk.relh is None


def test_future_times_are_nulled_after_dedup(spark):
    rows = [
        raw_row(station="A", valid="2023-04-01 00:00"),  # equal to as_of: kept
        raw_row(station="A", valid="2023-04-01 00:01"),  # a minute later: nulled
        raw_row(station="A", valid="2999-01-01 00:00"),  # also nulled, now equal to the one above
    ]
    out = b.raw_to_bronze(raw_df(spark, rows), AS_OF).collect()
    times = sorted((r.valid is None, r.valid) for r in out)
    assert len(out) == 3
    assert times[0][1] == dt.datetime(2023, 4, 1, 0, 0)
    assert times[1][1] is None and times[2][1] is None


def test_staging_ids_unique_and_stable(spark):
    rows = [raw_row(station="A", valid="2999-01-01 00:00"),
            raw_row(station="A", valid="2998-01-01 00:00"),
            raw_row(station="A", valid="2023-01-01 00:00", tmpf="1"),
            raw_row(station="B", valid="2023-01-01 00:00", tmpf="1")]
    bronze = b.raw_to_bronze(raw_df(spark, rows), AS_OF)
    one = stage(bronze).select("observation_id").collect()
    two = stage(bronze.repartition(3).orderBy(F.rand(7))).select("observation_id").collect()
    ids = [r[0] for r in one]
    assert len(ids) == 4 and len(set(ids)) == 4
    assert all(len(i) == 32 and i == i.lower() for i in ids)
    assert sorted(ids) == sorted(r[0] for r in two)


def test_staging_names_and_partition(spark):
    rows = [raw_row(station="A", valid="2023-02-13 05:53", tmpf="50", wxcodes="-RA BR")]
    st = stage(b.raw_to_bronze(raw_df(spark, rows), AS_OF))
    assert st.columns == [f.name for f in OBSERVATION_SCHEMA.fields]
    r = st.first()
    assert r.partition_date == dt.date(2023, 2, 1)
    assert r.air_temperature == 50.0 and r.present_weather_code == "-RA BR"


def test_repair_direction_cases(spark):
    df = spark.createDataFrame([(0.0,), (360.0,), (10.0,), (-1.0,), (361.0,), (None,)], "d double")
    got = [r[0] for r in df.select(repair_direction("d", F.lit(200.0))).collect()]
    assert got == [360.0, 360.0, 10.0, 200.0, 200.0, 200.0]


def test_batch_means_and_imputation(spark, scratch):
    rows = [
        raw_row(station="A", valid="2023-01-01 00:00", tmpf="10", drct="0", skyc1="CLR",
                skyc2="FEW", skyc3="few"),
        raw_row(station="A", valid="2023-01-01 01:00", tmpf="20", drct="370"),
        raw_row(station="A", valid="2023-01-01 02:00", drct="90"),
        raw_row(station="B", valid="2023-01-01 02:00"),
        raw_row(station="M", valid="2023-01-01 02:00", tmpf="99"),  # no station: dropped
    ]
    write_observations(stage(b.raw_to_bronze(raw_df(spark, rows), AS_OF)), f"{scratch}/staging")
    staged = require_keys(read_observations(spark, f"{scratch}/staging"))
    silver = repair_and_impute(staged, batch_station_means(staged))
    got = {(r.station, r.observation_time.hour): r for r in silver.collect()}
    assert len(got) == 4
    # mean tmpf of A is 15; bearings 0 -> 360 and 370 left out: mean (360 + 90) / 2
    assert got[("A", 2)].air_temperature == 15.0
    assert got[("A", 0)].wind_direction == 360.0
    assert got[("A", 1)].wind_direction == 225.0
    assert got[("A", 0)].sky_level_1_coverage is None
    assert got[("A", 0)].sky_level_2_coverage == "FEW"
    assert got[("A", 0)].sky_level_3_coverage is None
    assert got[("B", 2)].air_temperature is None  # no mean for B


def test_high_water_filter(spark):
    base = dt.datetime(2023, 1, 1, 12, 0)
    df = spark.createDataFrame(
        [(base - dt.timedelta(hours=1),), (base,), (base + dt.timedelta(hours=1),), (None,)],
        "observation_time timestamp",
    )
    out = newer_than(df, dt.datetime(2023, 1, 1, 12, 0, tzinfo=UTC)).collect()
    assert [r[0] for r in out] == [base + dt.timedelta(hours=1)]


def test_calendar_weeks(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 1),), (dt.date(2024, 1, 1),)], "d date")
    got = df.select(sunday_week("d"), is_weekend("d")).collect()
    assert [tuple(r) for r in got] == [(1, True), (0, False)]


def test_dim_date_bounds(spark):
    empty = spark.createDataFrame([], "observation_time timestamp")
    assert dim_date(empty).count() == 0
    early = spark.createDataFrame([(dt.datetime(2022, 12, 31, 23, 0),)], "observation_time timestamp")
    assert dim_date(early).count() == 0
    late = spark.createDataFrame([(dt.datetime(2023, 1, 3, 1, 0),)], "observation_time timestamp")
    assert [r.date_day.day for r in dim_date(late).collect()] == [1, 2, 3]


def test_summary_dew_point_both_ways(spark):
    schema = "station string, lat double, lon double, wind_speed double, dew_point_temperature double, " \
             "air_temperature double, visibility double, wind_direction double, wind_gust double"
    df = spark.createDataFrame([("A", 1.0, 2.0, 5.0, 50.0, 50.0, 10.0, 90.0, None)], schema)
    assert station_summary(df).first().avg_dew_point == 10.0
    assert station_summary(df, legacy_dew_point_formula=True).first().avg_dew_point == 32.22


def test_bronze_round_trip_keeps_station_text(spark, scratch):
    rows = [raw_row(station="000004", valid="2023-01-01 00:00"), raw_row(station="", valid="2023-01-01 00:00")]
    raw = raw_df(spark, rows).withColumn("source_month", F.lit("202301"))
    sinks.write_bronze(b.raw_to_bronze(raw, AS_OF), f"{scratch}/bronze")
    back = sorted(r.station for r in sinks.read_bronze(spark, f"{scratch}/bronze").collect())
    assert back == ["", "000004"]


def test_landing_columns_include_report_text():
    assert LANDING_COLUMNS[-1] == "metar" and len(LANDING_COLUMNS) == 32


def test_copies_without_a_time_are_numbered_alone(spark):
    # Made-up times: the two far ones become null and their rows equal.
    times = ("2023-01-01 00:00", "2023-01-01 01:00", "2099-01-01 00:00", "2099-01-02 00:00")
    raw = spark.createDataFrame([("X", t, *["M"] * (len(RAW_COLUMNS) - 2)) for t in times], ", ".join(f"{c} string" for c in RAW_COLUMNS))
    bronze = b.raw_to_bronze(raw, AS_OF)
    ids = [r.observation_id for r in stage(bronze, deduplicated=True).collect()]
    assert len(set(ids)) == 4
    assert sorted(ids) == sorted(r.observation_id for r in stage(bronze).collect())


def test_gathered_rows_are_written_where_they_are(spark, scratch):
    rows = spark.range(8, numPartitions=2).select("id", F.lit("202301").alias("month"))
    write_partitioned(rows, f"{scratch}/a", ["month"], gathered=True)
    assert spark.read.parquet(f"{scratch}/a").groupBy(F.input_file_name()).count().select("count").collect() == [(4,), (4,)]


def test_rows_in_order_are_not_sorted_again(spark, scratch):
    rows = spark.range(8, numPartitions=1).select((8 - F.col("id")).alias("id"), (F.col("id") % 2).cast("string").alias("month"))
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    write_partitioned(rows, f"{scratch}/a", ["month"], ["id"], in_order=True)
    assert [r.id for r in spark.read.parquet(f"{scratch}/a").where("month = '0'").collect()] == [8, 6, 4, 2]
    assert spark.conf.get(name) == before
