"""Storing intermediate results in the shared folder, so that lost executors cost no lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stationlake.session import run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet in a new folder of the shared root, and read back."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
