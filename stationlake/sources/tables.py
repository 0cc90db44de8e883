"""Reading the pipeline's input tables from a folder of Parquet tables.

A data folder holds one Parquet table per name (``<root>/<name>.parquet``):

* ``station_catalog``  - station list documents fetched per network;
* ``backfill_runs``    - requested monthly runs per network;
* ``fetch_responses``  - answers to per-station, per-month downloads;
* ``raw_files``        - listing of the raw landing folder with file footers;
* ``raw_observations`` - landed observation rows, all text, with ``source_file``;
* ``silver_history``   - the observation fact table as earlier loads left it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.schema import LANDING_COLUMNS, OBSERVATION_SCHEMA

TABLE_NAMES = (
    "station_catalog",
    "backfill_runs",
    "fetch_responses",
    "raw_files",
    "raw_observations",
    "silver_history",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_source(root: str, name: str) -> str:
    """A path pattern a file stream can watch for one table, file or folder alike."""
    return f"{table_path(root, name)}*"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table of a data folder."""
    return spark.read.parquet(table_path(root, name))


def read_raw(spark: SparkSession, root: str) -> DataFrame:
    """Landed raw rows: ``source_file`` and the 32 landing text fields."""
    raw = read_table(spark, root, "raw_observations")
    return raw.select("source_file", *LANDING_COLUMNS)


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact table as earlier loads left it, in contract column order."""
    fact = read_table(spark, root, "silver_history")
    return fact.select(*[f.name for f in OBSERVATION_SCHEMA.fields])
