"""Staging to silver: repair directions, filter sky codes, impute gaps.

Station means are the imputation source. Two kinds exist:

* ``batch_station_means`` - from the rows being loaded, for a first build
  when no fact table exists yet; a bearing of 0 counts as 360 and bearings
  outside [0, 360] are left out of the mean;
* ``fact_station_means`` - from the fact table as stored, every value
  counted as a plain number; the source for incremental loads.

The means table has one row per station, so it is small next to the
observations. The join states no hint: adaptive execution measures the
means side at run time and broadcasts it when it is below the broadcast
threshold, and otherwise keeps a shuffled join with skew splitting for
busy stations.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.columns import keep_accepted, repair_direction, valid_direction
from stationlake.schema import (
    ACCEPTED_SKY_CODES,
    COVERAGES,
    DIRECTIONS,
    IMPUTED_MEASURES,
    MEASURES,
    OBSERVATION_COLUMNS,
    mean_name,
)


def batch_station_means(rows: DataFrame) -> DataFrame:
    """Per-station means of the 22 measures over the rows themselves.

    For the two bearings, 0 counts as 360 and values outside [0, 360] are
    left out; other measures are plain null-skipping means.
    """
    aggs = []
    for m in MEASURES:
        value = valid_direction(m) if m in DIRECTIONS else F.col(m)
        aggs.append(F.avg(value).alias(mean_name(m)))
    return rows.groupBy("station").agg(*aggs)


def fact_station_means(silver: DataFrame) -> DataFrame:
    """Per-station plain means of the 22 measures over the fact table."""
    return silver.groupBy("station").agg(*[F.avg(m).alias(mean_name(m)) for m in MEASURES])


def station_sums(rows: DataFrame) -> DataFrame:
    """Per station what its means are made of: rows, latest time, and each measure's sum and count.

    Sums of different rows can be merged, so a load adds its own rows to the
    stored sums and never reads the fact table to know its means or its end.
    """
    return rows.groupBy("station").agg(
        F.count(F.lit(1)).alias("observations"),
        F.max("observation_time").alias("last_time"),
        *[F.sum(m).alias(f"sum_{m}") for m in MEASURES],
        *[F.count(m).alias(f"count_{m}") for m in MEASURES],
    )


def merge_sums(sums: DataFrame, more: DataFrame) -> DataFrame:
    """Sums over the rows of both."""
    added = [c for c in sums.columns if c not in ("station", "last_time")]
    merged = sums.unionByName(more).groupBy("station").agg(
        F.max("last_time").alias("last_time"), *[F.sum(c).alias(c) for c in added])
    return merged.select(*sums.columns)


def means_of_sums(sums: DataFrame) -> DataFrame:
    """Station means, as ``fact_station_means`` has them, with the station's ``observations``."""
    means = [F.try_divide(f"sum_{m}", f"count_{m}").alias(mean_name(m)) for m in MEASURES]
    return sums.select("station", "observations", *means)


def attach_station_means(rows: DataFrame, means: DataFrame) -> DataFrame:
    """Left join each row to its station's means."""
    return rows.join(means, "station", "left")


def repair_and_impute(
    rows: DataFrame,
    means: DataFrame,
    accepted_codes: Iterable[str] = ACCEPTED_SKY_CODES,
) -> DataFrame:
    """Silver rows from keyed staging rows and station means.

    Each of the 20 plain measures becomes its value or, when null, the
    station mean (null if the station has none). Each bearing: 0 becomes
    360; null, below 0 or above 360 becomes the station mean; otherwise it
    is unchanged. Sky cover codes keep only the accepted list. Keys,
    coordinates and the weather code string pass through.
    """
    codes = list(accepted_codes)
    joined = attach_station_means(rows, means)
    exprs = []
    for name in OBSERVATION_COLUMNS:
        if name in IMPUTED_MEASURES:
            exprs.append(F.coalesce(F.col(name), F.col(mean_name(name))).alias(name))
        elif name in DIRECTIONS:
            exprs.append(repair_direction(name, mean_name(name)).alias(name))
        elif name in COVERAGES:
            exprs.append(keep_accepted(name, codes).alias(name))
        else:
            exprs.append(F.col(name))
    return joined.select(*exprs)
