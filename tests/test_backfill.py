"""Monthly loads against rows computed one month after the other in SQL, stops included."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from stationlake.plans import ingest, loads, marts, refresh
from stationlake.schema import MEASURES
from stationlake.sources import sinks, versions
from tests.compare import assert_same_rows
from tests.conftest import PROJECT_TABLES
from tests.test_pipeline import NO_ID, _silver_sql, _staged_sql

AS_OF = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
MONTHS = ("202301", "202302", "202303")


@pytest.fixture(scope="module")
def tables(sf):
    """The fact table as each month leaves it: tables ``fact_0`` to ``fact_3``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf}/{name}.parquet')")
    con.execute(f"CREATE TABLE fact_0 AS SELECT {', '.join(NO_ID)} FROM (SELECT * REPLACE "
                "(timezone('UTC', observation_time) AS observation_time) FROM silver_history)")
    for n, month in enumerate(MONTHS):
        staged = _staged_sql().replace("FROM raw_observations WHERE", f"FROM raw_observations WHERE source_file LIKE '%\\_{month}%' ESCAPE '\\' AND")
        newer = f"SELECT * FROM ({staged}) WHERE observation_time > (SELECT max(observation_time) FROM fact_{n})"
        means = f"SELECT station, {', '.join(f'avg({m}) AS avg_{m}' for m in MEASURES)} FROM fact_{n} GROUP BY station"
        con.execute(f"CREATE TABLE fact_{n + 1} AS SELECT * FROM fact_{n} UNION ALL ({_silver_sql(newer, means)})")
    yield con
    con.close()


def test_backfill_equals_months_loaded_in_sql(spark, sf, tables):
    fact = loads.monthly_backfill(spark, sf, as_of=AS_OF)
    assert_same_rows(fact.select(*NO_ID), tables.execute("SELECT * FROM fact_3").df(), digits=6)


def test_versions_hold_the_table_as_each_month_left_it(spark, sf, tables, scratch, monkeypatch):
    publish = versions.publish

    def stop_before_the_second(spark, root, number, *rest):
        if number == 2:
            raise RuntimeError("stopped")
        return publish(spark, root, number, *rest)

    monkeypatch.setattr(versions, "publish", stop_before_the_second)
    with pytest.raises(RuntimeError, match="stopped"):
        loads.versioned_backfill(spark, sf, folder=scratch, as_of=AS_OF)
    monkeypatch.undo()
    assert [v.number for v in versions.published(spark, scratch)] == [0, 1]
    got = loads.versioned_backfill(spark, sf, folder=scratch, as_of=AS_OF)
    means = ", ".join(f"avg({m}) AS avg_{m}" for m in MEASURES)
    want = " UNION ALL ".join(
        f"SELECT {n} AS version, {f"'{MONTHS[n - 1]}'" if n else 'NULL'} AS loaded_month, station, count(*) AS observations, {means} "
        f"FROM fact_{n} GROUP BY station" for n in range(4))
    assert_same_rows(got, tables.execute(want).df(), digits=6)

    other = spark.newSession()  # knows nothing of this one's views
    for n in range(4):
        assert versions.read_version(other, scratch, "silver", n).count() == tables.execute(f"SELECT count(*) FROM fact_{n}").fetchone()[0]
    files = {f.path for f in spark.read.format("binaryFile").option("recursiveFileLookup", True).load(f"{scratch}/base").select("path").collect()}
    loads.versioned_backfill(spark, sf, folder=scratch, as_of=AS_OF)
    assert len(versions.published(spark, scratch)) == 4 and files
    with pytest.raises(ValueError, match="no version 9"):
        versions.read_version(spark, scratch, "silver", 9)


def test_refresh_loads_the_answers_and_survives_stops(spark, sf, scratch, monkeypatch):
    # The same rows, laid down as a raw table and loaded by the backfill alone.
    root = f"{scratch}/tables"
    for name in ("silver_history", "backfill_runs"):
        spark.read.parquet(f"{sf}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    ingest.landing_to_raw(spark, sf).write.parquet(f"{root}/raw_observations.parquet")
    want = marts.m.station_summary(loads.monthly_backfill(spark, root, as_of=AS_OF)).toPandas()

    folder, build = f"{scratch}/refresh", marts.build_marts

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(marts, "build_marts", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        refresh.archive_refresh(spark, sf, folder, AS_OF)
    monkeypatch.setattr(marts, "build_marts", build)
    assert_same_rows(refresh.archive_refresh(spark, sf, folder, AS_OF), want, digits=6)
    fact = sinks.read_observations(spark, f"{folder}/silver").count()
    monkeypatch.setattr(ingest, "landing_to_raw", stop)  # finished steps don't run again
    monkeypatch.setattr(marts, "build_marts", stop)
    assert_same_rows(refresh.archive_refresh(spark, sf, folder, AS_OF), want, digits=6)
    assert sinks.read_observations(spark, f"{folder}/silver").count() == fact
    assert spark.read.parquet(f"{folder}/landing/_rejects").count() > 0
    assert sinks.subfolders(spark, f"{folder}/checks") == [f"load_month={m}" for m in MONTHS]
    assert spark.read.parquet(f"{folder}/marts/dim_station").count() > 0


def test_a_month_without_rows_changes_nothing(spark, sf, scratch):
    before = spark.read.parquet(f"{sf}/silver_history.parquet").count()
    assert loads.monthly_backfill(spark, sf, ["209901"], folder=scratch, as_of=AS_OF, checked=True).count() == before


def test_a_rebuilt_month_is_replaced_even_by_nothing(spark, sf, scratch):
    first = loads.silver_month_rebuild(spark, sf, "2023-02", AS_OF, f"{scratch}/a").toPandas()
    assert len(first) > 0
    assert_same_rows(loads.silver_month_rebuild(spark, sf, "2023-02", AS_OF, f"{scratch}/a"), first)
    # No raw row is of November, which the stored table has.
    assert loads.silver_month_rebuild(spark, sf, "2022-11", AS_OF, f"{scratch}/b").count() == 0
    left = sinks.read_observations(spark, f"{scratch}/b/silver")
    assert left.count() == spark.read.parquet(f"{sf}/silver_history.parquet").where(F.col("partition_date") != "2022-11-01").count() > 0
