"""Streams give the batch result, across batches and restarts."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from stationlake.plans import layers
from stationlake.schema import LANDING_COLUMNS
from stationlake.streaming import bronze_stream, landing_stream
from tests.compare import assert_same_rows

AS_OF = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)

def test_bronze_stream_restart_equals_batch(spark, data_root, scratch):
    sf = f"{data_root}/sf0.001"
    raw = spark.read.parquet(f"{sf}/raw_observations.parquet")
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=3)
    src = f"{scratch}/raw"
    parts[0].write.mode("append").parquet(src)
    query = bronze_stream.start_bronze_stream(
        spark, src, f"{scratch}/bronze", f"{scratch}/ck", AS_OF, max_files_per_trigger=1)
    query.awaitTermination()
    # Land the rest, including copies of rows already seen, then restart.
    parts[1].write.mode("append").parquet(src)
    parts[2].unionByName(parts[0].limit(50)).write.mode("append").parquet(src)
    query = bronze_stream.start_bronze_stream(
        spark, src, f"{scratch}/bronze", f"{scratch}/ck", AS_OF, max_files_per_trigger=2)
    query.awaitTermination()
    got = bronze_stream.read_stream_bronze(spark, f"{scratch}/bronze")
    want = layers.bronze_rows(spark, sf, AS_OF)
    assert_same_rows(got, want.toPandas())

    hourly = bronze_stream.start_hourly_stream(
        spark, f"{scratch}/bronze", f"{scratch}/hourly", f"{scratch}/ck_hourly")
    hourly.awaitTermination()
    counts = spark.read.parquet(f"{scratch}/hourly").drop("day")
    expected = bronze_stream.hourly_counts(want)
    assert_same_rows(counts.select(*expected.columns), expected.toPandas())

def test_landing_stream_keeps_newest_answer(spark, scratch):
    t0 = dt.datetime(2023, 4, 1, 4, 0)
    schema = landing_stream.ANSWER_SCHEMA
    newer = [(2, "A", "202301", "u", 200, t0, "#c\nstation,valid\nA,new\n", None),
             (3, "B", "202301", "u", 500, t0, "boom", "HTTP 500")]
    older = [(1, "A", "202301", "u", 200, t0 - dt.timedelta(hours=1), "#c\nstation,valid\nA,old\n", None)]
    src = f"{scratch}/answers"
    spark.createDataFrame(newer, schema).write.mode("append").parquet(src)
    q = landing_stream.start_landing_stream(spark, src, f"{scratch}/out")
    q.awaitTermination()
    spark.createDataFrame(older, schema).write.mode("append").parquet(src)
    q = landing_stream.start_landing_stream(spark, src, f"{scratch}/out")
    q.awaitTermination()
    landed = landing_stream.read_landed(spark, f"{scratch}/out").collect()
    assert [(r.source_file, r.line_no, r.valid) for r in landed] == [("A_202301_chunk0.csv", 1, "new")]
    rejects = spark.read.parquet(f"{scratch}/out/_rejects").select("request_id", "reason").collect()
    assert [tuple(r) for r in rejects] == [(3, "http_error")]

def test_signed_zeros_are_one_value_in_both_ways(spark, scratch):
    # Made-up reports that differ only in how zero is written.
    reports = [["X", "2023-01-01 00:00", *["M"] * (len(LANDING_COLUMNS) - 2)] for _ in range(2)]
    for report, zero in zip(reports, ("0.00", "-0.00")):
        report[LANDING_COLUMNS.index("tmpf")] = zero
    columns = "source_file string, " + ", ".join(f"{c} string" for c in LANDING_COLUMNS)
    spark.createDataFrame([("X_202301_chunk0.parquet", *r) for r in reports], columns).write.parquet(f"{scratch}/raw_observations.parquet")
    assert layers.bronze_rows(spark, scratch, AS_OF).count() == 1
    assert bronze_stream.stream_raw_to_bronze(spark, scratch, f"{scratch}/out", AS_OF).count() == 1


def test_a_batch_adds_one_file_to_each_folder(spark, scratch):
    # Made-up reports: two stations over four days, an hour apart.
    columns = "source_file string, " + ", ".join(f"{c} string" for c in LANDING_COLUMNS)
    reports = [(f"{s}_202301_chunk0.parquet", s, f"2023-01-0{day} {hour:02}:00", *["M"] * (len(LANDING_COLUMNS) - 2))
               for s in ("X", "Y") for day in range(1, 5) for hour in range(24)]
    spark.createDataFrame(reports, columns).write.parquet(f"{scratch}/raw_observations.parquet")
    hours = bronze_stream.stream_hourly_observation_counts(spark, scratch, f"{scratch}/out", AS_OF)
    assert hours.count() == len(reports)
    for folder in ("bronze/load_month=202301/station_key=X", "bronze/load_month=202301/station_key=Y",
                   *(f"hourly/day=2023-01-0{day}" for day in range(1, 5))):
        assert len(list(Path(scratch, "out", folder).glob("*.parquet"))) == 1, folder
    state = Path(scratch, "out", "_checkpoints/bronze/offsets/0").read_text()
    assert "RocksDBStateStoreProvider" in state
