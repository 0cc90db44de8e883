"""The typed layers over a data folder: raw -> bronze -> staging.

Each function takes a session and the folder holding the input tables and
returns a lazy DataFrame; nothing is computed until the caller acts on it,
except the high-water mark, a single timestamp fixed on the driver so that
every task filters against the same value.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators import bronze as bronze_ops
from stationlake.operators.staging import newer_than, require_keys, stage, stage_timed
from stationlake.schema import RAW_COLUMNS
from stationlake.sources.tables import read_fact, read_raw

# Watermark of an empty fact table: every real observation is newer.
EMPTY_WATERMARK = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def high_water_mark(fact: DataFrame, column: str = "observation_time") -> dt.datetime:
    """Latest observation time of the fact table, or 1900-01-01 if it is empty."""
    micros = fact.agg(F.max(F.unix_micros(column))).first()[0]
    if micros is None:
        return EMPTY_WATERMARK
    return _EPOCH + dt.timedelta(microseconds=micros)


def routed_raw(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows of routable landing files, with their ``source_month``."""
    return bronze_ops.routed_rows(read_raw(spark, root))


def raw_month(spark: SparkSession, root: str, month: str) -> DataFrame:
    """One landing month (``YYYYMM``) of raw rows, the 31 text fields only."""
    rows = routed_raw(spark, root).where(F.col(bronze_ops.SOURCE_MONTH) == F.lit(month))
    return rows.select(*RAW_COLUMNS)


def bronze_rows(
    spark: SparkSession, root: str, as_of: dt.datetime | Column | None = None, types: Mapping[str, str] | None = None
) -> DataFrame:
    """The bronze layer over all routable raw rows (31 columns, typed by ``types`` where it names them)."""
    raw = routed_raw(spark, root).drop(bronze_ops.SOURCE_MONTH)
    return bronze_ops.raw_to_bronze(raw, as_of, types)


def typed_rows(
    spark: SparkSession, root: str, as_of: dt.datetime | Column | None = None, carry: Sequence[str] = ()
) -> DataFrame:
    """Keyed raw rows typed as in bronze, copies kept, with the raw columns in ``carry``.

    For results that copies cannot change: without deduplication nothing is
    shuffled, and only the columns in use are read.
    """
    typed = bronze_ops.type_raw(routed_raw(spark, root).drop(bronze_ops.SOURCE_MONTH), carry=carry)
    return bronze_ops.null_future_times(typed, as_of).where("station IS NOT NULL AND valid IS NOT NULL")


def bronze_rows_by_month(
    spark: SparkSession, root: str, as_of: dt.datetime | Column | None = None
) -> DataFrame:
    """Bronze rows with the landing month of the file they came from."""
    return bronze_ops.raw_to_bronze(routed_raw(spark, root), as_of)


def staging_rows(
    spark: SparkSession, root: str, as_of: dt.datetime | Column | None = None
) -> DataFrame:
    """First build of staging: one keyed, renamed row per bronze row."""
    return stage(bronze_rows(spark, root, as_of), deduplicated=True)


def keyed_rows_after(
    spark: SparkSession, root: str, mark: dt.datetime, as_of: dt.datetime | Column | None = None
) -> DataFrame:
    """Staging rows with a station and a time after ``mark``, each task holding neighbours in time.

    Other rows are left out before anything is shuffled.
    """
    typed = bronze_ops.type_raw(routed_raw(spark, root).drop(bronze_ops.SOURCE_MONTH))
    newer = typed.where(F.col("station").isNotNull() & (F.col("valid") > F.lit(mark)))
    return stage_timed(bronze_ops.null_future_times(bronze_ops.deduplicate(newer, ["valid", "station"]), as_of))


def staged_after_watermark(
    spark: SparkSession, root: str, as_of: dt.datetime | Column | None = None
) -> DataFrame:
    """Staging rows strictly newer than the fact table's latest time."""
    mark = high_water_mark(read_fact(spark, root))
    return newer_than(staging_rows(spark, root, as_of), mark)


def late_rows(
    spark: SparkSession, root: str, as_of: dt.datetime | Column | None = None
) -> DataFrame:
    """Per station and landing month, keyed rows an incremental load skips.

    Those are rows at or before the fact table's latest time; copies removed
    while building bronze are not counted.
    """
    mark = F.lit(high_water_mark(read_fact(spark, root))).cast("timestamp")
    staged = stage(bronze_rows_by_month(spark, root, as_of), carry=(bronze_ops.SOURCE_MONTH,), deduplicated=True)
    return (
        require_keys(staged)
        .where(F.col("observation_time") <= mark)
        .groupBy("station", bronze_ops.SOURCE_MONTH)
        .agg(
            F.count(F.lit(1)).alias("late_rows"),
            F.min("observation_time").alias("min_time"),
            F.max("observation_time").alias("max_time"),
        )
    )



# DuckDB statements of what the layer jobs return, over the input tables
# registered as views under their names. The fixed cut-off stands for the
# run time: any as_of from 2023-04-01 to 2098-12-31 gives the same rows.
def _typed_select_sql(source: str, extra: str = "") -> str:
    fields = []
    for c in RAW_COLUMNS:
        v = f"NULLIF({c}, 'M')"
        if c == "valid":
            v = (f"CASE WHEN regexp_matches({v}, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}$') "
                 f"THEN try_strptime({v}, '%Y-%m-%d %H:%M') END")
        elif c not in ("station", "skyc1", "skyc2", "skyc3", "skyc4", "wxcodes"):
            v = (f"CASE WHEN regexp_matches({c}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
                 f"THEN CAST({c} AS DOUBLE) END")
        fields.append(f"{v} AS {c}")
    return f"SELECT {', '.join(fields)}{extra} FROM {source}"


ROUTED_RAW_SQL = (
    "SELECT *, regexp_extract(source_file, '(?i)^([a-z0-9]+)_([0-9]{6}).*\\.parquet$', 2) "
    "AS source_month FROM raw_observations "
    "WHERE regexp_matches(source_file, '(?i)^([a-z0-9]+)_([0-9]{6}).*\\.parquet$')"
)
AS_OF_SQL = "TIMESTAMP '2030-01-01 00:00:00'"

BRONZE_ROWS_SQL = (
    f"WITH routed AS ({ROUTED_RAW_SQL}), "
    f"typed AS ({_typed_select_sql('routed')}), "
    f"deduped AS (SELECT DISTINCT * FROM typed) "
    f"SELECT station, CASE WHEN valid <= {AS_OF_SQL} THEN valid END AS valid, "
    f"{', '.join(c for c in RAW_COLUMNS if c not in ('station', 'valid'))} FROM deduped"
)

RAW_MONTH_SCAN_SQL = (
    f"SELECT {', '.join(RAW_COLUMNS)} FROM ({ROUTED_RAW_SQL}) WHERE source_month = '202302'"
)

LATE_ROWS_SQL = (
    f"WITH routed AS ({ROUTED_RAW_SQL}), "
    f"typed AS ({_typed_select_sql('routed', ', source_month')}), "
    f"deduped AS (SELECT {', '.join(RAW_COLUMNS)}, min(source_month) AS source_month "
    f"FROM typed GROUP BY ALL), "
    f"mark AS (SELECT coalesce(max(timezone('UTC', observation_time)), "
    f"TIMESTAMP '1900-01-01') AS w FROM silver_history) "
    f"SELECT station, source_month, count(*) AS late_rows, min(valid) AS min_time, "
    f"max(valid) AS max_time FROM deduped, mark "
    f"WHERE station IS NOT NULL AND valid IS NOT NULL AND valid <= {AS_OF_SQL} AND valid <= mark.w "
    f"GROUP BY station, source_month"
)
