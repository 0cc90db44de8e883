"""Marts over the fact table: dimensions, station means and per-station views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators import marts as m
from stationlake.session import run_folder
from stationlake.sources.tables import read_fact


def store_mart(mart: DataFrame, name: str) -> DataFrame:
    """Write a mart as Parquet, make it readable as ``name`` in the session, and return it."""
    spark, path = mart.sparkSession, run_folder(mart.sparkSession, name)
    mart.write.parquet(path)
    spark.read.schema(mart.schema).parquet(path).createOrReplaceTempView(name)
    return spark.table(name)


def expose_mart(mart: DataFrame, name: str) -> DataFrame:
    """Make a mart readable as the view ``name``, computed when read, and return it."""
    mart.createOrReplaceTempView(name)
    return mart


def station_means(spark: SparkSession, root: str) -> DataFrame:
    return store_mart(m.station_means(read_fact(spark, root)), "station_means")


def station_summary(spark: SparkSession, root: str) -> DataFrame:
    return m.station_summary(read_fact(spark, root))


def station_summary_legacy(spark: SparkSession, root: str) -> DataFrame:
    return m.station_summary(read_fact(spark, root), legacy_dew_point_formula=True)


def weather_code_counts(spark: SparkSession, root: str) -> DataFrame:
    return expose_mart(m.weather_code_counts(read_fact(spark, root)), "weather_code_counts")


def wind_direction_counts(spark: SparkSession, root: str) -> DataFrame:
    return expose_mart(m.wind_direction_counts(read_fact(spark, root)), "wind_direction_counts")


def sky_coverage_counts(spark: SparkSession, root: str) -> DataFrame:
    return expose_mart(m.sky_coverage_counts(read_fact(spark, root)), "sky_coverage_counts")


def dim_station(spark: SparkSession, root: str) -> DataFrame:
    return store_mart(m.dim_station(read_fact(spark, root)), "dim_station")


def dim_weather_code(spark: SparkSession, root: str) -> DataFrame:
    return store_mart(m.dim_weather_code(read_fact(spark, root)), "dim_weather_code")


def silver_sample(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The ``n`` fact rows with the smallest ids: a small, repeatable test sample.

    A top-n by id: each task keeps its own ``n`` smallest before one final
    merge, so no task sees more than ``n`` rows per input partition.
    """
    return read_fact(spark, root).orderBy("observation_id").limit(n)


def mart_tables(fact: DataFrame, calendar_start: dt.date = m.CALENDAR_START) -> dict[str, DataFrame]:
    """The marts that are kept as tables, by name."""
    return {
        "station_means": m.station_means(fact),
        "dim_station": m.dim_station(fact),
        "dim_weather_code": m.dim_weather_code(fact),
        "dim_sky_coverage": m.dim_sky_coverage(fact.sparkSession),
        "dim_date": m.dim_date(fact, calendar_start),
    }


def mart_views(fact: DataFrame) -> dict[str, DataFrame]:
    """The marts that are computed when read, by name."""
    return {
        "station_summary": m.station_summary(fact),
        "weather_code_counts": m.weather_code_counts(fact),
        "wind_direction_counts": m.wind_direction_counts(fact),
        "sky_coverage_counts": m.sky_coverage_counts(fact),
    }


def build_marts(
    spark: SparkSession,
    fact: DataFrame,
    out: str,
    calendar_start: dt.date = m.CALENDAR_START,
    view_prefix: str = "",
) -> DataFrame:
    """Write the means and the four dimensions as tables, expose the rest as views.

    Station means, station, weather-code, sky-cover and date dimensions are
    written as Parquet under ``out``; the station summary and the three
    frequency aggregates become temporary views over the fact table.
    Returns (table_name, row_count) for all nine, counted from what was
    written or from the views.
    """
    tables, views = mart_tables(fact, calendar_start), mart_views(fact)
    counts = []
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        counts.append(spark.read.parquet(f"{out}/{name}").agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    for name, df in views.items():
        df.createOrReplaceTempView(f"{view_prefix}{name}")
        counts.append(spark.table(f"{view_prefix}{name}").agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    report = counts[0]
    for c in counts[1:]:
        report = report.unionByName(c)
    return report.select("table_name", F.col("row_count").cast("bigint"))


def build_marts_from_history(spark: SparkSession, root: str) -> DataFrame:
    """Marts rebuilt from the stored fact table, with the row count of each."""
    return build_marts(spark, read_fact(spark, root), run_folder(spark, "marts"))


# DuckDB statements of what the mart jobs return, over the input tables
# registered as views under their names.
_MEASURES_SQL = [
    "air_temperature", "dew_point_temperature", "relative_humidity", "wind_direction",
    "wind_speed", "precipitation", "pressure_altimeter", "sea_level_pressure", "visibility",
    "wind_gust", "sky_level_1_altitude", "sky_level_2_altitude", "sky_level_3_altitude",
    "sky_level_4_altitude", "ice_accretion_1hr", "ice_accretion_3hr", "ice_accretion_6hr",
    "peak_wind_gust", "peak_wind_drct", "peak_wind_time", "apparent_temperature", "snow_depth",
]
STATION_MEANS_SQL = (
    "SELECT station, "
    + ", ".join(f"avg({m}) AS avg_{m}" for m in _MEASURES_SQL)
    + " FROM silver_history GROUP BY station"
)


def _summary_sql(dew: str) -> str:
    return (
        "SELECT station, lat, lon, "
        "round(avg(wind_speed), 2) AS avg_wind_speed, "
        f"round(avg({dew}), 2) AS avg_dew_point, "
        "round(avg((air_temperature - 32.0) / 1.8), 2) AS avg_air_temperature, "
        "round(max((air_temperature - 32.0) / 1.8), 2) AS max_air_temperature, "
        "round(min((air_temperature - 32.0) / 1.8), 2) AS min_air_temperature, "
        "round(avg(visibility), 2) AS avg_visibility, "
        "round(avg(wind_direction), 0) AS avg_wind_direction, "
        "round(max(wind_gust), 0) AS max_gust, "
        "round(avg(wind_gust), 2) AS avg_gust "
        "FROM silver_history GROUP BY station, lat, lon"
    )


STATION_SUMMARY_SQL = _summary_sql("(dew_point_temperature - 32.0) / 1.8")
STATION_SUMMARY_LEGACY_SQL = _summary_sql("dew_point_temperature - 32.0 / 1.8")


def _counts_sql(column: str) -> str:
    return (
        f"SELECT station, {column}, count(*) AS cnt FROM silver_history "
        f"WHERE station IS NOT NULL AND observation_time IS NOT NULL AND {column} IS NOT NULL "
        f"GROUP BY station, {column} ORDER BY station, cnt DESC, {column}"
    )


WEATHER_CODE_COUNTS_SQL = _counts_sql("present_weather_code")
WIND_DIRECTION_COUNTS_SQL = _counts_sql("wind_direction")
SKY_COVERAGE_COUNTS_SQL = _counts_sql("sky_level_1_coverage")
DIM_STATION_SQL = "SELECT DISTINCT station, lat, lon FROM silver_history ORDER BY station"
DIM_WEATHER_CODE_SQL = (
    "SELECT DISTINCT present_weather_code AS weather_code FROM silver_history "
    "WHERE station IS NOT NULL AND observation_time IS NOT NULL "
    "AND present_weather_code IS NOT NULL"
)
SILVER_SAMPLE_SQL = (
    "SELECT * REPLACE (timezone('UTC', observation_time) AS observation_time) "
    "FROM silver_history ORDER BY observation_id LIMIT 100"
)
BUILD_MARTS_SQL = (
    "SELECT 'station_means' AS table_name, count(*) AS row_count "
    "FROM (SELECT DISTINCT station FROM silver_history) "
    f"UNION ALL SELECT 'dim_station', count(*) FROM ({DIM_STATION_SQL}) "
    f"UNION ALL SELECT 'dim_weather_code', count(*) FROM ({DIM_WEATHER_CODE_SQL}) "
    "UNION ALL SELECT 'dim_sky_coverage', 6 "
    "UNION ALL SELECT 'dim_date', coalesce(greatest(date_diff('day', DATE '2023-01-01', "
    "max(CAST(timezone('UTC', observation_time) AS DATE))) + 1, 0), 0) FROM silver_history "
    f"UNION ALL SELECT 'station_summary', count(*) FROM ({STATION_SUMMARY_SQL}) "
    f"UNION ALL SELECT 'weather_code_counts', count(*) FROM ({WEATHER_CODE_COUNTS_SQL}) "
    f"UNION ALL SELECT 'wind_direction_counts', count(*) FROM ({WIND_DIRECTION_COUNTS_SQL}) "
    f"UNION ALL SELECT 'sky_coverage_counts', count(*) FROM ({SKY_COVERAGE_COUNTS_SQL})"
)
