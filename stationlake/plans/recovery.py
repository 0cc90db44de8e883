"""Filling gaps from what else was reported, so that less has to be imputed from station means."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators.report_text import recovered_values
from stationlake.operators.staging import require_keys
from stationlake.operators.temperature import estimate_temperatures
from stationlake.plans.layers import typed_rows
from stationlake.plans.loads import stored_staging
from stationlake.schema import REPORT_TEXT_COLUMN


def report_text_recovery(
    spark: SparkSession, root: str, as_of: dt.datetime | Column | None = None
) -> DataFrame:
    """Values missing from the fields of raw rows that their report text still holds.

    Reports of one time that differ each give their own value.
    """
    return recovered_values(typed_rows(spark, root, as_of, carry=(REPORT_TEXT_COLUMN,)))


def temperature_fill(
    spark: SparkSession, root: str, as_of: dt.datetime | Column | None = None
) -> DataFrame:
    """An air temperature for every keyed staging row without one.

    The report text of that station and time comes first, as it holds the
    temperature itself in whole degrees Celsius; the rest is estimated.
    """
    estimated = estimate_temperatures(require_keys(stored_staging(spark, root, as_of)).select(
        "observation_id", "station", "observation_time", "air_temperature",
        "dew_point_temperature", "relative_humidity", "apparent_temperature"))
    texts = recovered_values(typed_rows(spark, root, as_of, carry=(REPORT_TEXT_COLUMN,)), ["tmpf"])
    told = texts.groupBy("station", F.col("valid").alias("observation_time")).agg(F.avg("value").alias("told"))
    return estimated.join(told, ["station", "observation_time"], "left").select(
        "observation_id", "station", "observation_time", F.coalesce("told", "air_temperature").alias("air_temperature"))
