"""Quality jobs: raw folder audit, bronze checks, staging and fact-table tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession

from stationlake.operators import audit
from stationlake.operators import marts
from stationlake.operators import quality as q
from stationlake.plans.layers import BRONZE_ROWS_SQL, bronze_rows, staging_rows
from stationlake.plans.loads import stored_staging
from stationlake.plans.marts import mart_tables, mart_views
from stationlake.schema import ACCEPTED_SKY_CODES, RAW_COLUMNS
from stationlake.sources.catalog import station_ids
from stationlake.session import run_folder
from stationlake.sources.tables import read_fact, read_table


def file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Status of every Parquet file in the raw landing listing."""
    return audit.file_audit(read_table(spark, root, "raw_files"))


def file_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every readable raw file, flagging files without rows."""
    return audit.file_row_counts(file_audit(spark, root), read_table(spark, root, "raw_observations"))


def missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values (null or the ``M`` marker) per raw file and column."""
    return audit.missing_profile(
        file_row_counts(spark, root), read_table(spark, root, "raw_observations")
    )


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Column differences of each raw file against the reference file."""
    return audit.schema_drift(file_row_counts(spark, root), read_table(spark, root, "raw_files"))


def check_schema_contract(spark: SparkSession, root: str) -> DataFrame:
    """Readable raw files whose columns miss or mistype the 31-column text contract."""
    listing = read_table(spark, root, "raw_files")
    return audit.check_schema_contract(audit.file_audit(listing), listing)


def validate_raw_files(spark: SparkSession, root: str) -> DataFrame:
    """Every raw-folder finding: bad files, empty files, missing ratios, schema drift."""
    listing = read_table(spark, root, "raw_files")
    rows = read_table(spark, root, "raw_observations")
    audited = audit.file_audit(listing)
    counts = audit.file_row_counts(audited, rows)
    return audit.validate_raw_files(
        audited,
        counts,
        audit.missing_profile(counts, rows),
        audit.schema_drift(counts, listing),
    )


def bronze_quality_checks(
    spark: SparkSession, root: str, as_of: dt.datetime | Column | None = None
) -> DataFrame:
    """Bronze checks: not empty, repeated rows, schema contract, null ratios."""
    return q.bronze_checks(bronze_rows(spark, root, as_of))


def model_test_report(
    spark: SparkSession, root: str, as_of: dt.datetime | Column | None = None
) -> DataFrame:
    """The declared tests of staging, dimensions and station aggregates. Failures are warnings and never raise."""
    fact = read_fact(spark, root)
    models = {"staging_build": stored_staging(spark, root, as_of)} | mart_tables(fact) | mart_views(fact)
    return q.run_model_tests(models)


def check_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Total and distinct bronze rows."""
    return q.check_duplicates(bronze_rows(spark, root))


def check_null_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Share of null station ids and times in bronze."""
    return q.check_null_ratio(bronze_rows(spark, root), ["station", "valid"])


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows missing an id, station or time."""
    return q.check_not_null(
        staging_rows(spark, root), ["observation_id", "station", "observation_time"]
    )


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Stations with more than one row in the station dimension."""
    return q.check_unique(marts.dim_station(read_fact(spark, root)), "station")


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Lowest-layer sky codes in staging outside the accepted list."""
    return q.check_accepted_values(
        staging_rows(spark, root), "sky_level_1_coverage", ACCEPTED_SKY_CODES
    )


def check_relationship(spark: SparkSession, root: str) -> DataFrame:
    """Fact-table stations the station catalog does not list."""
    parent = station_ids(read_table(spark, root, "station_catalog"))
    return q.check_relationship(read_fact(spark, root), "station", parent, "station")


def check_expression(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows whose wind or peak wind bearing lies outside 0-360."""
    return q.check_directions(staging_rows(spark, root))


def quality_report(spark: SparkSession, root: str, raise_on_error: bool = True) -> DataFrame:
    """The fact table's declared tests, one row per rule with severity and status.

    Raises ``QualityError`` when an error-severity rule fails.
    """
    fact = read_fact(spark, root)
    report = q.fact_rules_report(
        fact,
        marts.dim_station(fact),
        marts.dim_sky_coverage(spark),
        marts.dim_weather_code(fact),
    )
    # Stored first, so that the rules run once for the check and for the caller.
    path = run_folder(spark, "quality_report")
    report.write.parquet(path)
    report = spark.read.schema(report.schema).parquet(path)
    return q.enforce(report) if raise_on_error else report



# DuckDB statements of what the check jobs return, over the input tables
# registered as views under their names.

FILE_AUDIT_SQL = (
    "SELECT file_name, size_bytes, CASE WHEN size_bytes = 0 THEN 'empty' "
    "WHEN footer IS NULL THEN 'unreadable' ELSE 'ok' END AS status "
    "FROM raw_files WHERE suffix(file_name, '.parquet') "
    "UNION ALL SELECT NULL, NULL, 'no_files' "
    "WHERE NOT EXISTS (SELECT 1 FROM raw_files WHERE suffix(file_name, '.parquet'))"
)
FILE_ROW_COUNTS_SQL = (
    f"SELECT a.file_name, coalesce(c.n, 0) AS row_count, coalesce(c.n, 0) = 0 AS is_empty "
    f"FROM ({FILE_AUDIT_SQL}) a LEFT JOIN (SELECT source_file, count(*) AS n "
    f"FROM raw_observations GROUP BY source_file) c ON a.file_name = c.source_file "
    f"WHERE a.status = 'ok'"
)
RAW_COLUMN_NAMES_SQL = (
    "SELECT unnest([" + ", ".join(f"'{c}'" for c in RAW_COLUMNS) + "]) AS column_name"
)
MISSING_PROFILE_SQL = (
    f"WITH files AS ({FILE_ROW_COUNTS_SQL}), "
    "long0 AS (SELECT source_file, unnest(["
    + ", ".join(f"struct_pack(column_name := '{c}', v := {c})" for c in RAW_COLUMNS)
    + "]) AS p FROM raw_observations), "
    "long AS (SELECT source_file, p.column_name AS column_name, p.v AS v FROM long0) "
    "SELECT f.file_name, l.column_name, count(*) FILTER (WHERE l.v IS NULL OR l.v = 'M') "
    "AS missing, f.row_count AS total, "
    "count(*) FILTER (WHERE l.v IS NULL OR l.v = 'M') / f.row_count AS ratio "
    "FROM files f JOIN long l ON l.source_file = f.file_name "
    "WHERE f.row_count > 0 GROUP BY f.file_name, l.column_name, f.row_count"
)
CHECK_SCHEMA_CONTRACT_SQL = (
    "WITH files AS (SELECT file_name, footer FROM raw_files WHERE suffix(file_name, '.parquet') "
    "AND size_bytes <> 0 AND footer IS NOT NULL), "
    f"cols AS ({RAW_COLUMN_NAMES_SQL}), "
    "pairs AS (SELECT f.file_name, c.column_name, "
    "list_filter(f.footer, lambda x: x.name = c.column_name) AS hit FROM files f, cols c) "
    "SELECT file_name, column_name, CASE WHEN len(hit) = 0 THEN 'missing' ELSE 'mistyped' END "
    "AS finding, CASE WHEN len(hit) > 0 THEN hit[1].type END AS actual_type FROM pairs "
    "WHERE len(hit) = 0 OR hit[1].type <> 'string'"
)
CHECK_DUPLICATES_SQL = (
    f"SELECT count(*) AS total, (SELECT count(*) FROM (SELECT DISTINCT * FROM ({BRONZE_ROWS_SQL}))) "
    f"AS distinct_rows, CASE WHEN count(*) <> (SELECT count(*) FROM (SELECT DISTINCT * FROM "
    f"({BRONZE_ROWS_SQL}))) THEN 'warn' ELSE 'pass' END AS status FROM ({BRONZE_ROWS_SQL})"
)
CHECK_NULL_RATIO_SQL = (
    f"WITH b AS ({BRONZE_ROWS_SQL}) "
    "SELECT 'station' AS column_name, count(*) FILTER (WHERE station IS NULL) AS nulls, "
    "count(*) AS total, (count(*) FILTER (WHERE station IS NULL)) / nullif(count(*), 0) AS ratio, "
    "CASE WHEN (count(*) FILTER (WHERE station IS NULL)) / nullif(count(*), 0) > 0.2 "
    "THEN 'warn' ELSE 'pass' END AS status FROM b "
    "UNION ALL SELECT 'valid', count(*) FILTER (WHERE valid IS NULL), count(*), "
    "(count(*) FILTER (WHERE valid IS NULL)) / nullif(count(*), 0), "
    "CASE WHEN (count(*) FILTER (WHERE valid IS NULL)) / nullif(count(*), 0) > 0.2 "
    "THEN 'warn' ELSE 'pass' END FROM b"
)
BRONZE_QUALITY_CHECKS_SQL = (
    f"WITH b AS ({BRONZE_ROWS_SQL}), n AS (SELECT count(*) AS total, "
    "count(*) FILTER (WHERE station IS NULL) AS ns, count(*) FILTER (WHERE valid IS NULL) AS nv "
    "FROM b), d AS (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM b)) "
    "SELECT 'row_count' AS check, NULL AS column_name, CAST(total AS DOUBLE) AS value, "
    "CASE WHEN total > 0 THEN 'pass' ELSE 'error' END AS status FROM n "
    "UNION ALL SELECT 'duplicates', NULL, CAST(total - distinct_rows AS DOUBLE), "
    "CASE WHEN total > distinct_rows THEN 'warn' ELSE 'pass' END FROM n, d WHERE total > 0 "
    "UNION ALL SELECT 'schema', NULL, 0.0, 'pass' FROM n WHERE total > 0 "
    "UNION ALL SELECT 'null_ratio', 'station', ns / total, CASE WHEN ns / total > 0.2 "
    "THEN 'warn' ELSE 'pass' END FROM n WHERE total > 0 "
    "UNION ALL SELECT 'null_ratio', 'valid', nv / total, CASE WHEN nv / total > 0.2 "
    "THEN 'warn' ELSE 'pass' END FROM n WHERE total > 0"
)
CHECK_NOT_NULL_SQL = (
    f"WITH b AS ({BRONZE_ROWS_SQL}) "
    "SELECT 'observation_id' AS column_name, 0 AS failures "
    "UNION ALL SELECT 'station', count(*) FILTER (WHERE station IS NULL) FROM b "
    "UNION ALL SELECT 'observation_time', count(*) FILTER (WHERE valid IS NULL) FROM b"
)
CHECK_UNIQUE_SQL = (
    "SELECT station, count(*) AS cnt FROM (SELECT DISTINCT station, lat, lon FROM silver_history) "
    "WHERE station IS NOT NULL GROUP BY station HAVING count(*) > 1"
)
CHECK_ACCEPTED_VALUES_SQL = (
    f"SELECT skyc1 AS value, count(*) AS cnt FROM ({BRONZE_ROWS_SQL}) WHERE skyc1 IS NOT NULL "
    "AND skyc1 NOT IN ('FEW', 'OVC', 'SCT', 'BKN', 'NSC', 'VV') GROUP BY skyc1"
)
CHECK_EXPRESSION_SQL = (
    f"WITH b AS ({BRONZE_ROWS_SQL}) "
    "SELECT 'wind_direction' AS column_name, count(*) FILTER (WHERE drct < 0 OR drct > 360) "
    "AS failures FROM b UNION ALL SELECT 'peak_wind_drct', "
    "count(*) FILTER (WHERE peak_wind_drct < 0 OR peak_wind_drct > 360) FROM b"
)
QUALITY_REPORT_SQL = (
    "WITH s AS (SELECT * FROM silver_history), rules AS ("
    "SELECT 'unique' AS test, 'observation_id' AS column_name, NULL AS condition, "
    "(SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM s WHERE observation_id IS NOT NULL "
    "GROUP BY observation_id HAVING count(*) > 1)) AS failures "
    "UNION ALL SELECT 'not_null', 'observation_id', NULL, count(*) FILTER (WHERE observation_id IS NULL) FROM s "
    "UNION ALL SELECT 'not_null', 'station', NULL, count(*) FILTER (WHERE station IS NULL) FROM s "
    "UNION ALL SELECT 'not_null', 'observation_time', NULL, count(*) FILTER (WHERE observation_time IS NULL) FROM s "
    + "".join(
        f"UNION ALL SELECT 'expression', '{c}', '> 0', count(*) FILTER (WHERE NOT ({c} > 0)) FROM s "
        f"UNION ALL SELECT 'expression', '{c}', '<= 360', count(*) FILTER (WHERE NOT ({c} <= 360)) FROM s "
        for c in ("wind_direction", "peak_wind_drct")
    )
    + "".join(
        f"UNION ALL SELECT 'accepted_values', 'sky_level_{i}_coverage', 'FEW,OVC,SCT,BKN,NSC,VV', "
        f"count(*) FILTER (WHERE sky_level_{i}_coverage NOT IN ('FEW', 'OVC', 'SCT', 'BKN', 'NSC', 'VV')) FROM s "
        for i in range(1, 5)
    )
    + "UNION ALL SELECT 'relationships', 'station', 'dim_station.station', 0 "
    + "".join(
        f"UNION ALL SELECT 'relationships', 'sky_level_{i}_coverage', "
        f"'dim_sky_coverage.sky_level_coverage', count(*) FILTER (WHERE sky_level_{i}_coverage "
        f"NOT IN ('FEW', 'OVC', 'SCT', 'BKN', 'NSC', 'VV')) FROM s "
        for i in range(1, 5)
    )
    + "UNION ALL SELECT 'relationships', 'present_weather_code', 'dim_weather_code.weather_code', "
    "count(*) FILTER (WHERE present_weather_code IS NOT NULL AND (station IS NULL OR "
    "observation_time IS NULL) AND present_weather_code NOT IN (SELECT present_weather_code FROM s "
    "WHERE station IS NOT NULL AND observation_time IS NOT NULL AND present_weather_code IS NOT NULL)) "
    "FROM s) "
    "SELECT test, column_name, condition, failures, "
    "CASE WHEN test = 'relationships' AND column_name = 'station' THEN 'error' ELSE 'warn' END AS severity, "
    "CASE WHEN failures = 0 THEN 'pass' WHEN test = 'relationships' AND column_name = 'station' "
    "THEN 'error' ELSE 'warn' END AS status FROM rules"
)
