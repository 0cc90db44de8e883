"""Bronze to staging: descriptive names, a stable id and a month partition.

Bronze can still hold identical rows (a time nulled for being in the future
can make two rows equal), and staging keeps one row for each. The id hashes
the row's 31 values together with its copy number among identical rows, so
ids are unique and do not depend on input order or partitioning.

Copies are numbered without a window: rows are counted per distinct value
(an aggregate that combines map-side, so a large group of copies costs one
counter) and each count is expanded back into numbered rows. Where bronze was
deduplicated before its future times were nulled, only rows without a time can
be equal, so ``stage`` counts just those and moves no others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.columns import month_start, surrogate_key
from stationlake.schema import OBSERVATION_COLUMNS, RAW_COLUMNS, STAGING_NAMES

COPY_NUMBER = "copy_no"


def number_copies(bronze: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per bronze row, with ``copy_no`` 1..n among identical rows.

    Columns in ``carry`` are not part of the row's identity; each keeps its
    smallest value among the copies.
    """
    counted = bronze.groupBy(*RAW_COLUMNS).agg(
        F.count(F.lit(1)).alias("_copies"), *[F.min(c).alias(c) for c in carry]
    )
    return counted.select(
        *RAW_COLUMNS,
        *carry,
        F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias(COPY_NUMBER),
    )


def rename_to_staging(df: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Bronze names to staging names, in staging column order."""
    renamed = {v: F.col(k).alias(v) for k, v in STAGING_NAMES.items()}
    exprs = []
    for name in OBSERVATION_COLUMNS:
        if name in renamed:
            exprs.append(renamed[name])
        else:
            exprs.append(F.col(name))
    return df.select(*exprs, *carry)


def stage(bronze: DataFrame, carry: tuple[str, ...] = (), deduplicated: bool = False) -> DataFrame:
    """Build staging rows from bronze rows: one per bronze row, repeats kept.

    ``deduplicated`` says that no two rows with a time are equal, as in what
    ``raw_to_bronze`` returns; the result is the same, with less to shuffle.
    """
    if deduplicated:
        timeless = number_copies(bronze.where(F.col("valid").isNull()), carry)
        return stage_timed(bronze, carry).unionByName(_keyed(timeless, carry))
    return _keyed(number_copies(bronze, carry), carry)


def stage_timed(bronze: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The staging rows that have a time, of deduplicated bronze rows: nothing is shuffled."""
    return _keyed(bronze.where(F.col("valid").isNotNull()).select(*RAW_COLUMNS, *carry, F.lit(1).alias(COPY_NUMBER)), carry)


def _keyed(numbered: DataFrame, carry: tuple[str, ...]) -> DataFrame:
    """Numbered bronze rows with their id and month, under staging names."""
    keyed = numbered.select(
        surrogate_key(
            [F.unix_micros("valid") if c == "valid" else F.col(c) for c in RAW_COLUMNS]
            + [F.col(COPY_NUMBER)]
        ).alias("observation_id"),
        month_start("valid").alias("partition_date"),
        *RAW_COLUMNS,
        *carry,
    )
    return rename_to_staging(keyed, carry)


def require_keys(df: DataFrame) -> DataFrame:
    """Rows with both a station and an observation time."""
    return df.where(F.col("station").isNotNull() & F.col("observation_time").isNotNull())


def newer_than(df: DataFrame, watermark: Column | dt.datetime) -> DataFrame:
    """Rows strictly after ``watermark`` (a timestamp literal or Column).

    When the rows carry ``partition_date`` the same cut is stated on it too,
    so month-partitioned tables skip whole partitions.
    """
    mark = watermark if isinstance(watermark, Column) else F.lit(watermark).cast("timestamp")
    cond = F.col("observation_time") > mark
    if "partition_date" in df.columns:
        cond = cond & (F.col("partition_date") >= month_start(mark))
    return df.where(cond)
