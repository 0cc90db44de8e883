"""Writing layers: partitioned Parquet folders, tables, landing files.

Writers never coalesce to one task. Before a partitioned write, rows are
rebalanced by the partition columns: adaptive execution then splits a
partition that holds a large share of the rows (a busy station or month)
into several tasks and files, and merges small ones, so the file count
follows the data rather than the number of tasks.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.schema import LANDING_COLUMNS, OBSERVATION_SCHEMA

# Landing text keeps its spaces, quotes, backslashes and line ends.
CSV_TEXT = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "multiLine": "true",
}

# Most rows per written Parquet or CSV file.
MAX_RECORDS_PER_FILE = 1_000_000

# Most partitions that a task writes side by side.
OPEN_FILES = 8


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    sort_by: Sequence[str] = (),
    mode: str = "overwrite",
    fmt: str = "parquet",
    max_records_per_file: int = MAX_RECORDS_PER_FILE,
    gathered: bool = False,
    in_order: bool = False,
) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only partitions it holds.

    ``sort_by`` orders rows within each file so Parquet statistics let
    readers skip row groups (for example by station). ``gathered`` says that
    each task's rows belong to few partitions already, so that they are written
    where they are. ``in_order`` says that they also come in the order wanted: no
    row is sorted then, unless a task meets more than ``OPEN_FILES`` partitions.
    """
    out = df.hint("rebalance", *partition_by) if partition_by and not (gathered or in_order) else df
    if (sort_by or partition_by) and not in_order:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    writer = (
        out.write.mode(mode)
        .format(fmt)
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(*partition_by)
    )
    with open_files(df.sparkSession, OPEN_FILES if in_order else 0):
        writer.save(path)


@contextmanager
def open_files(spark: SparkSession, most: int) -> Iterator[None]:
    """Let tasks write so many partitions side by side; the session gets its own setting back."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, most)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_bronze(bronze_by_month: DataFrame, path: str, month: str | None = None, gathered: bool = False) -> None:
    """Bronze rows under ``load_month=YYYYMM/station_key=...``, replacing only those months.

    Given ``month``, all rows are of that month and its whole folder is
    replaced, so a station that no longer reports is gone; ``gathered`` says
    that each task holds few stations already. Without a month, rows of any
    months are written to a new folder.

    The station stays in the data files with its exact text; the folder
    name is a copy, so ids like ``000004`` or an empty id survive a read.
    """
    out = bronze_by_month.withColumn("station_key", F.col("station"))
    if month:
        out = out.drop("source_month")
        out = out if gathered else out.hint("rebalance", "station_key")
        out.sortWithinPartitions("station_key", "valid").write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy("station_key").parquet(f"{path}/load_month={month}")
    else:
        out = out.withColumnRenamed("source_month", "load_month")
        write_partitioned(out, path, ["load_month", "station_key"], sort_by=["valid"], mode="errorifexists")


def read_bronze(spark: SparkSession, path: str, months: Sequence[str] | None = None) -> DataFrame:
    """Bronze rows of the given landing months (all when None), 31 typed columns."""
    from pyspark.sql import types as T

    from stationlake.schema import BRONZE_SCHEMA

    schema = T.StructType(
        BRONZE_SCHEMA.fields
        + [T.StructField("load_month", T.StringType()), T.StructField("station_key", T.StringType())]
    )
    df = spark.read.schema(schema).parquet(path)
    if months is not None:
        df = df.where(F.col("load_month").isin(list(months)))
    return df.drop("station_key")


def write_observations(
    df: DataFrame, path: str, mode: str = "overwrite", gathered: bool = False, in_order: bool = False
) -> None:
    """Staging or silver rows partitioned by month, sorted by station within files.

    ``gathered`` and ``in_order`` are read as in ``write_partitioned``.
    """
    write_partitioned(df, path, ["partition_date"], ["station", "observation_time"], mode, gathered=gathered, in_order=in_order)


def write_unpartitioned(df: DataFrame, path: str) -> None:
    """Rows for the next step of a load, which reads all of them: sorted by station in each file, not moved."""
    df.sortWithinPartitions("station", "observation_time").write.mode("overwrite").parquet(path)


def write_month(df: DataFrame, path: str, first_day: dt.date) -> None:
    """Replace one month of a table written by ``write_observations``, also by no rows at all."""
    rows = df.drop("partition_date").hint("rebalance").sortWithinPartitions("station", "observation_time")
    writer = rows.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    writer.parquet(f"{path}/partition_date={first_day}")


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder of any store; none if there is no such folder."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in store.listStatus(folder)) if store.exists(folder) else []


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """Staging or silver rows written by ``write_observations``, contract order."""
    df = spark.read.schema(OBSERVATION_SCHEMA).parquet(path)
    return df.select(*[f.name for f in OBSERVATION_SCHEMA.fields])


def append_to_table(
    df: DataFrame,
    table: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    location: str | None = None,
) -> None:
    """Append rows to a catalog table, creating it on first use.

    Nothing is deduplicated across appends: loading a month twice keeps
    both copies. ``fmt`` and ``options`` choose the storage format.
    """
    writer = df.write.mode("append").format(fmt).options(**(options or {}))
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(table)


def upsert_by_key(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    key: str = "observation_id",
    partition_col: str = "partition_date",
    batch_is_fixed: bool = False,
) -> list:
    """Merge ``batch`` into the partitioned table at ``path`` by ``key``.

    Target rows whose key is in the batch are replaced, the rest of the
    batch is inserted. Only partitions holding batch rows are rewritten;
    the others keep their files. Applying the same batch again gives the
    same table. Returns the partition values rewritten.

    The batch is checkpointed to the shared folder first (unless the caller
    says that ``write_observations`` has stored it, with ``batch_is_fixed``), so
    the merge reads a fixed input, and the merged partitions are checkpointed
    before the overwrite, so the write never reads files it is replacing.
    Partitions that the target lacks have nothing to merge with: their rows are
    written as they are.
    """
    if not batch_is_fixed:
        batch = batch.checkpoint(eager=True)
    touched = [r[0] for r in batch.select(partition_col).distinct().collect()]
    if not touched:
        return []
    folders = subfolders(spark, path)
    there = [v for v in touched if f"{partition_col}={v}" in folders]
    known = F.coalesce(F.col(partition_col).isin(there), F.lit(False))
    if there:
        target = read_observations(spark, path).where(F.col(partition_col).isin(there))
        kept = target.join(batch.select(key), key, "left_anti")
        merged = kept.unionByName(batch.where(known).select(*target.columns))
        write_observations(merged.checkpoint(eager=True), path, mode="overwrite")
    if len(there) < len(touched):
        write_observations(batch.where(~known), path, mode="overwrite", in_order=batch_is_fixed)
    return touched


def write_landing_csv(rows: DataFrame, path: str) -> None:
    """Landed rows as headed CSV, one folder per ``source_file`` chunk.

    Each chunk holds at most 100,000 rows. Text is written as is, spaces
    around it included. A null is written as nothing and empty text as a pair
    of quotes, so they stay distinct.
    """
    out = rows.select("source_file", "line_no", *LANDING_COLUMNS)
    out = out.hint("rebalance", "source_file").sortWithinPartitions("source_file", "line_no")
    (
        out.write.mode("overwrite")
        .options(**CSV_TEXT)
        .option("nullValue", "")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source_file")
        .csv(path)
    )


def read_landing_csv(spark: SparkSession, path: str) -> DataFrame:
    """Landed CSV rows back as text, matched to the header by name."""
    from pyspark.sql import types as T

    schema = T.StructType(
        [T.StructField("line_no", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in LANDING_COLUMNS]
        + [T.StructField("source_file", T.StringType())]
    )
    return (
        spark.read.options(**CSV_TEXT)
        # What the reader puts for a missing field must differ from any text.
        .option("nullValue", uuid.uuid4().hex)
        .option("enforceSchema", False)
        .schema(schema)
        .csv(path)
    )
