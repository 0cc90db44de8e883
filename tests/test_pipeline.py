"""Fact-table loads over the sf0.01 tables, checked against brute force."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from stationlake.plans import layers, loads, reports
from stationlake.plans.layers import BRONZE_ROWS_SQL
from stationlake.schema import (
    COVERAGES,
    DIRECTIONS,
    IMPUTED_MEASURES,
    MEASURES,
    OBSERVATION_COLUMNS,
    STAGING_NAMES,
)
from tests.compare import assert_same_rows

AS_OF = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
NO_ID = [c for c in OBSERVATION_COLUMNS if c != "observation_id"]


def _staged_sql() -> str:
    renamed = ", ".join(f"{k} AS {v}" for k, v in STAGING_NAMES.items())
    return (f"SELECT {renamed}, CAST(date_trunc('month', valid) AS DATE) AS partition_date "
            f"FROM ({BRONZE_ROWS_SQL}) WHERE station IS NOT NULL AND valid IS NOT NULL")


def _silver_sql(rows_sql: str, means_sql: str) -> str:
    codes = "('FEW', 'OVC', 'SCT', 'BKN', 'NSC', 'VV')"
    cols = []
    for c in NO_ID:
        if c in IMPUTED_MEASURES:
            cols.append(f"coalesce(r.{c}, m.avg_{c}) AS {c}")
        elif c in DIRECTIONS:
            cols.append(f"CASE WHEN r.{c} = 0 THEN 360.0 WHEN r.{c} > 0 AND r.{c} <= 360 THEN r.{c} "
                        f"ELSE m.avg_{c} END AS {c}")
        elif c in COVERAGES:
            cols.append(f"CASE WHEN r.{c} IN {codes} THEN r.{c} END AS {c}")
        else:
            cols.append(f"r.{c}")
    return (f"WITH r AS ({rows_sql}), m AS ({means_sql}) SELECT {', '.join(cols)} "
            f"FROM r LEFT JOIN m ON r.station = m.station")


def test_silver_first_build_matches_brute_force(spark, sf, duck):
    means = ", ".join(
        (f"avg(CASE WHEN {m} = 0 THEN 360.0 WHEN {m} > 0 AND {m} <= 360 THEN {m} END) AS avg_{m}"
         if m in DIRECTIONS else f"avg({m}) AS avg_{m}") for m in MEASURES)
    sql = _silver_sql(_staged_sql(), f"SELECT station, {means} FROM ({_staged_sql()}) GROUP BY station")
    got = loads.silver_build(spark, sf, AS_OF)
    assert got.select("observation_id").distinct().count() == got.count()
    assert_same_rows(got.select(*NO_ID), duck.execute(sql).df(), digits=6)


def test_silver_incremental_matches_brute_force(spark, sf, duck):
    means = ", ".join(f"avg({m}) AS avg_{m}" for m in MEASURES)
    rows = (f"SELECT * FROM ({_staged_sql()}) WHERE observation_time > "
            f"(SELECT max(timezone('UTC', observation_time)) FROM silver_history)")
    sql = _silver_sql(rows, f"SELECT station, {means} FROM silver_history GROUP BY station")
    got = loads.silver_incremental(spark, sf, AS_OF)
    assert_same_rows(got.select(*NO_ID), duck.execute(sql).df(), digits=6)


def test_incremental_load_is_idempotent(spark, sf, scratch):
    first = loads.silver_incremental(spark, sf, AS_OF, out=scratch)
    assert first.count() > 0
    after_one = loads.sinks.read_observations(spark, f"{scratch}/silver")
    n_one = after_one.count()
    second = loads.silver_incremental(spark, sf, AS_OF, out=scratch)
    assert second.count() == 0
    assert loads.sinks.read_observations(spark, f"{scratch}/silver").count() == n_one
    history = spark.read.parquet(f"{sf}/silver_history.parquet").count()
    assert n_one == history + first.count()


def test_upsert_replaces_matches(spark, scratch, sf):
    fact = spark.read.parquet(f"{sf}/silver_history.parquet").select(*OBSERVATION_COLUMNS)
    path = loads.copy_fact(spark, fact, f"{scratch}/silver")
    batch = fact.orderBy("observation_id").limit(5).withColumn("air_temperature", F.lit(-99.0))
    touched = loads.sinks.upsert_by_key(spark, batch, path)
    after = loads.sinks.read_observations(spark, path)
    assert after.count() == fact.count()
    assert after.where(F.col("air_temperature") == -99.0).count() == 5
    loads.sinks.upsert_by_key(spark, batch, path)
    assert loads.sinks.read_observations(spark, path).count() == fact.count()
    assert touched


def test_upsert_into_old_and_new_months(spark, scratch, sf):
    fact = spark.read.parquet(f"{sf}/silver_history.parquet").select(*OBSERVATION_COLUMNS)
    path = loads.copy_fact(spark, fact, f"{scratch}/silver")
    december = fact.where("partition_date = '2022-12-01'").orderBy("observation_id").limit(3)
    moved = december.limit(1).withColumn("partition_date", F.lit("2023-01-01").cast("date"))
    batch = december.join(moved.select("observation_id"), "observation_id", "left_anti").unionByName(moved)
    loads.sinks.write_observations(batch, f"{scratch}/batch")
    stored = loads.sinks.read_observations(spark, f"{scratch}/batch")
    old = {f.name for f in Path(scratch, "silver").glob("partition_date=2022-11-01/*.parquet")}
    for _ in range(2):
        touched = loads.sinks.upsert_by_key(spark, stored, path, batch_is_fixed=True)
        assert sorted(map(str, touched)) == ["2022-12-01", "2023-01-01"]
        after = loads.sinks.read_observations(spark, path)
        assert after.count() == after.select("observation_id").distinct().count() == fact.count()
        assert after.where("partition_date = '2023-01-01'").count() == 1
    assert {f.name for f in Path(scratch, "silver").glob("partition_date=2022-11-01/*.parquet")} == old


def test_backfill_resumes_and_reruns_unchanged(spark, sf, scratch):
    months = ["202301", "202302", "202303"]
    loads.monthly_backfill(spark, sf, months[:1], folder=scratch, as_of=AS_OF)
    full = loads.monthly_backfill(spark, sf, months, folder=scratch, as_of=AS_OF)
    ids = sorted(r[0] for r in full.select("observation_id").collect())
    again = loads.monthly_backfill(spark, sf, months, folder=scratch, as_of=AS_OF)
    assert sorted(r[0] for r in again.select("observation_id").collect()) == ids
    assert len(ids) == len(set(ids))
    history = spark.read.parquet(f"{sf}/silver_history.parquet")
    kept = full.join(history.select("observation_id"), "observation_id", "left_semi")
    assert kept.count() == history.count()


def test_approx_percentiles_within_rank_bounds(spark, sf):
    approx = {r.station: r for r in reports.approx_station_percentiles(spark, sf).collect()}
    rows = layers.bronze_rows(spark, sf).where("station IS NOT NULL AND tmpf IS NOT NULL")
    exact = rows.groupBy("station").agg(F.sort_array(F.collect_list("tmpf")).alias("v")).collect()
    for r in exact:
        vals, a = r.v, approx[r.station]
        n = len(vals)
        assert a.n == n
        for q, got in ((0.5, a.p50_tmpf), (0.9, a.p90_tmpf)):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert any(abs(k - target) <= 0.01 * n + 1e-9 for k in ranks) or (
                min(ranks) <= target <= max(ranks))


def test_approx_distinct_within_five_percent(spark, sf):
    approx = reports.approx_distinct_weather_codes(spark, sf)
    rows = layers.bronze_rows(spark, sf).where("station IS NOT NULL AND wxcodes IS NOT NULL")
    exact = rows.groupBy("station").agg(F.count_distinct("wxcodes").alias("d"), F.count("*").alias("n"))
    for r in approx.join(exact, "station").collect():
        assert abs(r.approx_codes - r.d) <= 0.05 * r.d
        assert r.exact_rows == r.n


def test_backfill_from_routed_folder_equals_table(spark, data_root, scratch):
    from stationlake.plans import ingest

    small = f"{data_root}/sf0.001"
    ingest.write_routed(spark.read.parquet(f"{small}/raw_observations.parquet"), f"{scratch}/raw")
    months = ["202301", "202302", "202303"]
    a = loads.monthly_backfill(spark, small, months, folder=f"{scratch}/a", as_of=AS_OF)
    b = loads.monthly_backfill(spark, small, months, folder=f"{scratch}/b", as_of=AS_OF,
                               raw_folder=f"{scratch}/raw")
    assert_same_rows(a, b.toPandas())
