"""Dimensions and per-station aggregates built from the fact table.

Every aggregate groups by station (plus one value), so Spark computes it as
a partial aggregate per task followed by a small final one: a station with
a large share of the rows only adds rows to the partial step.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.columns import (
    is_weekend,
    legacy_dew_point,
    sunday_week,
    to_celsius,
)
from stationlake.operators.silver import fact_station_means
from stationlake.operators.staging import require_keys
from stationlake.schema import ACCEPTED_SKY_CODES

# First day of the calendar dimension unless a caller names another.
CALENDAR_START = dt.date(2023, 1, 1)


def station_means(silver: DataFrame) -> DataFrame:
    """Plain per-station means of the 22 measures: the next load's imputation source."""
    return fact_station_means(silver)


def station_summary(silver: DataFrame, legacy_dew_point_formula: bool = False) -> DataFrame:
    """Wind, temperature (°C), dew point, visibility and gust per station and position.

    One row per distinct (station, lat, lon); null coordinates form their
    own group. Two decimals, halves away from zero, except the mean
    bearing and the highest gust, which are whole numbers.

    ``legacy_dew_point_formula`` reproduces earlier reports, which
    subtracted 32/1.8 from the Fahrenheit value instead of converting it.
    """
    dew = (
        legacy_dew_point("dew_point_temperature")
        if legacy_dew_point_formula
        else to_celsius("dew_point_temperature")
    )
    celsius = to_celsius("air_temperature")
    return silver.groupBy("station", "lat", "lon").agg(
        F.round(F.avg("wind_speed"), 2).alias("avg_wind_speed"),
        F.round(F.avg(dew), 2).alias("avg_dew_point"),
        F.round(F.avg(celsius), 2).alias("avg_air_temperature"),
        F.round(F.max(celsius), 2).alias("max_air_temperature"),
        F.round(F.min(celsius), 2).alias("min_air_temperature"),
        F.round(F.avg("visibility"), 2).alias("avg_visibility"),
        F.round(F.avg("wind_direction"), 0).alias("avg_wind_direction"),
        F.round(F.max("wind_gust"), 0).alias("max_gust"),
        F.round(F.avg("wind_gust"), 2).alias("avg_gust"),
    )


def value_counts(silver: DataFrame, column: str) -> DataFrame:
    """Rows per station and value of ``column``, busiest first within a station.

    Only rows with a station, a time and a value count; repeats count.
    """
    return (
        require_keys(silver)
        .where(F.col(column).isNotNull())
        .groupBy("station", column)
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.col("station").asc_nulls_last(), F.col("cnt").desc(), F.col(column))
    )


def weather_code_counts(silver: DataFrame) -> DataFrame:
    """Rows per station and weather code string (the string is one value)."""
    return value_counts(silver, "present_weather_code")


def wind_direction_counts(silver: DataFrame) -> DataFrame:
    """Rows per station and exact wind bearing."""
    return value_counts(silver, "wind_direction")


def sky_coverage_counts(silver: DataFrame) -> DataFrame:
    """Rows per station and lowest-layer sky cover code."""
    return value_counts(silver, "sky_level_1_coverage")


def dim_station(silver: DataFrame) -> DataFrame:
    """Each distinct (station, lat, lon); a moved station has several rows."""
    return (
        silver.select("station", "lat", "lon")
        .distinct()
        .orderBy(F.col("station").asc_nulls_last(), "lat", "lon")
    )


def dim_weather_code(silver: DataFrame) -> DataFrame:
    """Each distinct non-null weather code string of rows with station and time."""
    return (
        require_keys(silver)
        .where(F.col("present_weather_code").isNotNull())
        .select(F.col("present_weather_code").alias("weather_code"))
        .distinct()
        .orderBy("weather_code")
    )


def dim_sky_coverage(spark: SparkSession, codes: Iterable[str] = ACCEPTED_SKY_CODES) -> DataFrame:
    """The accepted sky cover codes, one row each."""
    rows = [(c,) for c in codes]
    return spark.createDataFrame(rows, "sky_level_coverage string").orderBy("sky_level_coverage")


def dim_date(silver: DataFrame, start: dt.date = CALENDAR_START) -> DataFrame:
    """One row per day from ``start`` to the latest observation date, inclusive.

    No rows when the fact table is empty or ends before ``start``. The span
    comes from one aggregate over the fact table; the days are generated
    from it without passing through the driver.
    """
    start_lit = F.lit(start).cast("date")
    bounds = silver.agg(F.max(F.to_date("observation_time")).alias("last_day"))
    days = bounds.where(F.col("last_day") >= start_lit).select(
        F.explode(F.sequence(start_lit, F.col("last_day"), F.expr("INTERVAL 1 DAY"))).alias(
            "date_day"
        )
    )
    return days.select(
        "date_day",
        F.year("date_day").cast("bigint").alias("year"),
        F.month("date_day").cast("bigint").alias("month"),
        sunday_week("date_day").alias("week_of_year"),
        is_weekend("date_day").alias("is_weekend"),
    )
