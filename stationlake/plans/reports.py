"""Feed-quality reports over raw and bronze rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.columns import missing_to_null, month_start
from stationlake.operators import bronze as b
from stationlake.plans.layers import (
    AS_OF_SQL,
    BRONZE_ROWS_SQL,
    ROUTED_RAW_SQL,
    _typed_select_sql,
    bronze_rows,
    routed_raw,
)
from stationlake.schema import RAW_COLUMNS


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact and near-repeated observations per station.

    ``raw_rows`` counts routed raw rows, ``removed_copies`` those removed
    by bronze deduplication, and ``shared_time_groups`` the distinct times
    with more than one different row left afterwards. Stations compare
    after the ``M`` marker becomes null, so all missing stations form one
    group.
    """
    raw = routed_raw(spark, root).drop(b.SOURCE_MONTH)
    raw_counts = raw.groupBy(missing_to_null("station").alias("station")).agg(
        F.count(F.lit(1)).alias("raw_rows")
    )
    deduped = b.deduplicate(b.type_raw(raw))
    per_time = (
        deduped.groupBy("station", "valid")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    per_station = per_time.groupBy("station").agg(
        F.sum("_rows").alias("bronze_rows"),
        F.count_if(F.col("valid").isNotNull() & (F.col("_rows") > 1)).alias("shared_time_groups"),
    )
    joined = raw_counts.join(per_station, raw_counts["station"].eqNullSafe(per_station["station"]),
                             "left")
    return joined.select(
        raw_counts["station"],
        F.col("raw_rows").cast("bigint"),
        (F.col("raw_rows") - F.coalesce(F.col("bronze_rows"), F.lit(0))).cast("bigint")
        .alias("removed_copies"),
        F.coalesce(F.col("shared_time_groups"), F.lit(0)).cast("bigint").alias("shared_time_groups"),
    )


def station_month_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per station and month: reports, distinct reporting hours and coverage of the month."""
    rows = bronze_rows(spark, root).where(
        F.col("station").isNotNull() & F.col("valid").isNotNull()
    )
    first = month_start("valid")
    hours_in_month = (
        F.unix_seconds(F.add_months(F.col("month_start"), 1).cast("timestamp"))
        - F.unix_seconds(F.col("month_start").cast("timestamp"))
    ) / F.lit(3600)
    agg = rows.groupBy("station", first.alias("month_start")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct(F.date_trunc("hour", "valid")).alias("hours_reported"),
        F.min("valid").alias("first_time"),
        F.max("valid").alias("last_time"),
    )
    return agg.select(
        "station",
        "month_start",
        F.col("reports").cast("bigint"),
        F.col("hours_reported").cast("bigint"),
        hours_in_month.cast("bigint").alias("hours_in_month"),
        (F.col("hours_reported") / hours_in_month).alias("coverage"),
        "first_time",
        "last_time",
    )


def bronze_reconciliation(
    spark: SparkSession, root: str, as_of: dt.datetime | Column | None = None
) -> DataFrame:
    """Per landing month: raw rows, bronze rows of that month alone, and keys lost.

    ``null_station`` and ``null_time`` count bronze rows without a station
    or a time (future times nulled included); ``future_time`` counts raw
    rows whose time parses and lies after ``as_of``.
    """
    cutoff = b.as_of_literal(as_of)
    raw = routed_raw(spark, root)
    typed = b.type_raw(raw)
    raw_counts = typed.groupBy(b.SOURCE_MONTH).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("valid") > cutoff).alias("future_time"),
    )
    # Deduplicate within each month: the month is part of the row's identity.
    per_month = typed.groupBy(b.SOURCE_MONTH, *[c for c in typed.columns if c != b.SOURCE_MONTH]
                              ).agg(F.count(F.lit(1)).alias("_n"))
    per_month = per_month.withColumn("valid", F.when(F.col("valid") <= cutoff, F.col("valid")))
    bronze_counts = per_month.groupBy(b.SOURCE_MONTH).agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(F.col("station").isNull()).alias("null_station"),
        F.count_if(F.col("valid").isNull()).alias("null_time"),
    )
    return raw_counts.join(bronze_counts, b.SOURCE_MONTH, "left").select(
        b.SOURCE_MONTH,
        F.col("raw_rows").cast("bigint"),
        F.coalesce(F.col("bronze_rows"), F.lit(0)).cast("bigint").alias("bronze_rows"),
        F.coalesce(F.col("null_station"), F.lit(0)).cast("bigint").alias("null_station"),
        F.coalesce(F.col("null_time"), F.lit(0)).cast("bigint").alias("null_time"),
        F.col("future_time").cast("bigint"),
    )


def approx_station_percentiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per station: exact row count and approximate median and 90th percentile of tmpf.

    ``percentile_approx`` keeps a bounded sketch per task and merges them,
    so a busy station costs no more memory than a quiet one; with the
    default accuracy the rank error is at most 1/10,000 of the rows.
    """
    rows = bronze_rows(spark, root).where(
        F.col("station").isNotNull() & F.col("tmpf").isNotNull()
    )
    return rows.groupBy("station").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("tmpf", 0.5, accuracy).alias("p50_tmpf"),
        F.percentile_approx("tmpf", 0.9, accuracy).alias("p90_tmpf"),
    )


def approx_distinct_weather_codes(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per station: estimated distinct weather-code strings (HyperLogLog++) and exact rows."""
    rows = bronze_rows(spark, root).where(
        F.col("station").isNotNull() & F.col("wxcodes").isNotNull()
    )
    return rows.groupBy("station").agg(
        F.approx_count_distinct("wxcodes", rsd).cast("bigint").alias("approx_codes"),
        F.count(F.lit(1)).cast("bigint").alias("exact_rows"),
    )


# DuckDB statements of what the report jobs return, over the input tables
# registered as views under their names.
_TYPED = _typed_select_sql("routed", ", source_month")
DUPLICATE_REPORT_SQL = (
    f"WITH routed AS ({ROUTED_RAW_SQL}), typed AS ({_TYPED}), "
    "raw_n AS (SELECT NULLIF(station, 'M') AS station, count(*) AS raw_rows FROM routed GROUP BY 1), "
    f"d AS (SELECT DISTINCT {', '.join(RAW_COLUMNS)} FROM typed), "
    "per_time AS (SELECT station, valid, count(*) AS n FROM d GROUP BY ALL), "
    "per_station AS (SELECT station, sum(n) AS bronze_rows, "
    "count(*) FILTER (WHERE valid IS NOT NULL AND n > 1) AS shared FROM per_time GROUP BY station) "
    "SELECT r.station, r.raw_rows, r.raw_rows - coalesce(p.bronze_rows, 0) AS removed_copies, "
    "coalesce(p.shared, 0) AS shared_time_groups FROM raw_n r "
    "LEFT JOIN per_station p ON r.station IS NOT DISTINCT FROM p.station"
)
STATION_MONTH_COVERAGE_SQL = (
    f"WITH b AS ({BRONZE_ROWS_SQL}) "
    "SELECT station, CAST(date_trunc('month', valid) AS DATE) AS month_start, count(*) AS reports, "
    "count(DISTINCT date_trunc('hour', valid)) AS hours_reported, "
    "date_diff('hour', date_trunc('month', valid), date_trunc('month', valid) + INTERVAL 1 MONTH) "
    "AS hours_in_month, count(DISTINCT date_trunc('hour', valid)) / date_diff('hour', "
    "date_trunc('month', valid), date_trunc('month', valid) + INTERVAL 1 MONTH) AS coverage, "
    "min(valid) AS first_time, max(valid) AS last_time FROM b "
    "WHERE station IS NOT NULL AND valid IS NOT NULL GROUP BY station, date_trunc('month', valid)"
)
BRONZE_RECONCILIATION_SQL = (
    f"WITH routed AS ({ROUTED_RAW_SQL}), typed AS ({_TYPED}), "
    "raw_n AS (SELECT source_month, count(*) AS raw_rows, "
    f"count(*) FILTER (WHERE valid > {AS_OF_SQL}) AS future_time FROM typed GROUP BY 1), "
    "per_month AS (SELECT DISTINCT * FROM typed), "
    "b AS (SELECT source_month, count(*) AS bronze_rows, "
    "count(*) FILTER (WHERE station IS NULL) AS null_station, "
    f"count(*) FILTER (WHERE valid IS NULL OR valid > {AS_OF_SQL}) AS null_time "
    "FROM per_month GROUP BY 1) "
    "SELECT r.source_month, r.raw_rows, b.bronze_rows, b.null_station, b.null_time, r.future_time "
    "FROM raw_n r JOIN b USING (source_month)"
)
