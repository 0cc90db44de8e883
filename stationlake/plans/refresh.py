"""One run from the archive's download answers to refreshed station statistics.

Answers are screened and landed as text, failures are recorded with their
reason, landed text becomes Parquet filed by year, month and station, and every
month of the backfill runs goes through bronze, checks, staging and the fact
table. Then the station means and dimensions are written again.

Each finished step and month leaves a marker in the run's folder. Calling the
job again with that folder goes on behind the last one, or changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from stationlake.operators.marts import station_summary
from stationlake.plans import ingest, loads, marts
from stationlake.session import run_folder


def once(spark: SparkSession, folder: str, step: str, job: Callable[[], object]) -> None:
    """Run ``job`` unless the record of ``folder`` says that this step has ended."""
    marker = f"{folder}/steps/{step}"
    if not loads.is_complete(spark, marker):
        job()
        loads.mark_complete(spark, marker)


def archive_refresh(
    spark: SparkSession, root: str, folder: str | None = None, as_of: dt.datetime | Column | None = None
) -> DataFrame:
    """Load the newest usable answer of every station and month; return the station summary.

    Stations without a loaded answer keep the statistics of their earlier rows.
    ``folder`` holds all layers and the record of one set of answers; a new set
    takes a new folder.
    """
    folder = folder or run_folder(spark, "refresh")
    landing = f"{folder}/landing"
    once(spark, folder, "landing", lambda: ingest.landing_to_raw(spark, root, landing))
    fact = loads.monthly_backfill(
        spark, root, folder=folder, as_of=as_of, raw_folder=f"{landing}/raw", checked=True)
    once(spark, folder, "marts", lambda: marts.build_marts(spark, fact, f"{folder}/marts"))
    return station_summary(fact)
