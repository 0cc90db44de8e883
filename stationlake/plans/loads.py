"""Persisted loads: bronze, staging and silver written as partitioned tables.

A load fixes its inputs before it writes: the high-water mark is one
timestamp read on the driver, and station means are written to the shared
folder and read back before any silver row is computed, so laziness can
never let a write change the means or the watermark it is based on.

``monthly_backfill`` loads months in order. Each finished month leaves a
marker; a rerun skips finished months, and a restart after a failure
resumes at the first unfinished month and reaches the same final table.
Sums and counts per station are kept beside the fact table. Every month adds
its rows to them, so that means and watermark cost no scan of the table.

``versioned_backfill`` loads the same months but changes no stored file: each
month is published as a version that names the folders it consists of.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.columns import month_label, month_start
from stationlake.operators import bronze as b
from stationlake.operators.marts import CALENDAR_START, dim_date
from stationlake.operators.quality import bronze_checks
from stationlake.operators.silver import (
    batch_station_means,
    fact_station_means,
    means_of_sums,
    merge_sums,
    repair_and_impute,
    station_sums,
)
from stationlake.operators.staging import newer_than, require_keys, stage
from stationlake.plans import layers
from stationlake.plans.ingest import read_routed_month
from stationlake.plans.marts import store_mart
from stationlake.schema import OBSERVATION_COLUMNS, RAW_COLUMNS, STATION_MEANS_COLUMNS
from stationlake.session import run_folder
from stationlake.sources import sinks, versions
from stationlake.sources.catalog import run_months
from stationlake.sources.tables import read_fact, read_table


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether the write to ``path`` has ended and was marked."""
    return _exists(spark, f"{path}_complete/_SUCCESS")


def mark_complete(spark: SparkSession, path: str) -> None:
    """Leave a marker beside ``path``: writes that replace single partitions leave none themselves."""
    spark.range(1).write.mode("overwrite").parquet(f"{path}_complete")


def materialize_means(spark: SparkSession, means: DataFrame, path: str) -> DataFrame:
    """Write station means and read them back."""
    means.write.mode("overwrite").parquet(path)
    return spark.read.schema(means.schema).parquet(path)


def stored_staging(
    spark: SparkSession, root: str, as_of: dt.datetime | Column | None, path: str | None = None
) -> DataFrame:
    """Staging rows written to ``path`` by month, or to a new folder as they come, and read back.

    The joins of the later steps then start from a plain scan with pruned
    columns, not from a plan that types and deduplicates 31 fields.
    """
    rows = layers.staging_rows(spark, root, as_of)
    if path:
        sinks.write_observations(rows, path)
    else:
        path = run_folder(spark, "staging")
        sinks.write_unpartitioned(rows, path)
    return sinks.read_observations(spark, path)


def bronze_months(bronze: DataFrame) -> list[str]:
    return sorted(r[0] for r in bronze.select("load_month").distinct().collect())


def raw_to_bronze(
    spark: SparkSession,
    root: str,
    as_of: dt.datetime | Column | None = None,
    out: str | None = None,
) -> DataFrame:
    """Bronze over all routable raw rows, written per landing month and station."""
    out = out or run_folder(spark, "bronze")
    rows = layers.bronze_rows_by_month(spark, root, as_of)
    if not _exists(spark, out):
        sinks.write_bronze(rows, out)
    else:
        fresh = run_folder(spark, "bronze_months")
        sinks.write_bronze(rows, fresh)
        for month in bronze_months(sinks.read_bronze(spark, fresh)):
            sinks.write_bronze(sinks.read_bronze(spark, fresh, [month]).drop("load_month"), out, month)
    return sinks.read_bronze(spark, out).select(*RAW_COLUMNS)


def bronze_table_append(
    spark: SparkSession,
    root: str,
    months: Sequence[str] = ("202301", "202302", "202302"),
    table: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    as_of: dt.datetime | Column | None = None,
) -> DataFrame:
    """Append each listed month's bronze rows to one table; a repeated month lands twice.

    Each month is deduplicated on its own; nothing is deduplicated across
    appends. The table is created under the run folder unless ``table``
    names an existing one.
    """
    folder = run_folder(spark, "bronze_table")
    name = table or "bronze_" + folder.rsplit("-", 1)[-1]
    for month in months:
        rows = b.raw_to_bronze(layers.raw_month(spark, root, str(month)), as_of)
        location = None if spark.catalog.tableExists(name) else f"{folder}/table"
        sinks.append_to_table(rows, name, fmt, options, location)
    return spark.table(name).select(*RAW_COLUMNS)


def staging_build(
    spark: SparkSession, root: str, as_of: dt.datetime | Column | None = None,
    out: str | None = None,
) -> DataFrame:
    """First build of staging, written by month and sorted by station."""
    out = out or run_folder(spark, "staging")
    return stored_staging(spark, root, as_of, out)


def silver_build(
    spark: SparkSession, root: str, as_of: dt.datetime | Column | None = None,
    out: str | None = None,
) -> DataFrame:
    """First build of the fact table, imputed from the batch's own means, written by month."""
    out = out or run_folder(spark, "silver")
    rows = require_keys(stored_staging(spark, root, as_of))
    means = materialize_means(spark, batch_station_means(rows), f"{out}_means")
    sinks.write_observations(repair_and_impute(rows, means), out)
    return sinks.read_observations(spark, out)


def copy_fact(spark: SparkSession, fact: DataFrame, out: str) -> str:
    """Write the fact table into ``out`` (partitioned by month) unless a whole copy is there already."""
    if not is_complete(spark, out):
        sinks.write_observations(fact, out)
        mark_complete(spark, out)
    return out


def silver_incremental(
    spark: SparkSession, root: str, as_of: dt.datetime | Column | None = None,
    out: str | None = None,
) -> DataFrame:
    """Load observations newer than the fact table into it; return the new rows.

    The fact table is copied into ``out`` on first use; new rows are
    upserted by id, rewriting only the months they touch, so a second run
    with no new raw rows adds nothing.

    Only the month that holds the table's latest time can have rows on both
    sides. It is merged first. Later months have nothing to merge with and are
    written as they come; they go last because they move the latest time.
    """
    out = out or run_folder(spark, "silver_incremental")
    target = copy_fact(spark, read_fact(spark, root), f"{out}/silver")
    fact = sinks.read_observations(spark, target)
    mark = layers.high_water_mark(fact)
    means = materialize_means(spark, fact_station_means(fact), f"{out}/means")
    staged = run_folder(spark, "staging")
    sinks.write_unpartitioned(layers.keyed_rows_after(spark, root, mark, as_of), staged)
    rows = repair_and_impute(sinks.read_observations(spark, staged), means)
    last_month = F.col("partition_date") == month_start(F.lit(mark))
    sinks.upsert_by_key(spark, rows.where(last_month), target)
    sinks.write_observations(rows.where(~last_month), target, in_order=True)
    return newer_than(sinks.read_observations(spark, target), mark)


def upsert_by_key(
    spark: SparkSession, root: str, as_of: dt.datetime | Column | None = None,
    out: str | None = None,
) -> DataFrame:
    """The fact table after merging the incremental batch into it by observation id."""
    out = out or run_folder(spark, "upsert")
    silver_incremental(spark, root, as_of, out)
    return sinks.read_observations(spark, f"{out}/silver")


def silver_month_rebuild(
    spark: SparkSession, root: str, month: str = "2023-02",
    as_of: dt.datetime | Column | None = None, out: str | None = None,
) -> DataFrame:
    """Rebuild one month of the fact table from raw, ignoring the watermark.

    Only that month's partition is replaced; rerunning gives the same
    partition.
    """
    out = out or run_folder(spark, "silver_month")
    target = copy_fact(spark, read_fact(spark, root), f"{out}/silver")
    first = dt.date(int(month[:4]), int(month[5:7]), 1)
    means = materialize_means(spark, fact_station_means(read_fact(spark, root)), f"{out}/means")
    rows = require_keys(stored_staging(spark, root, as_of)).where(
        F.col("partition_date") == F.lit(first)
    )
    sinks.write_month(repair_and_impute(rows, means), target, first)
    return sinks.read_observations(spark, target).where(F.col("partition_date") == F.lit(first))


def backfill_months(runs: DataFrame) -> list[str]:
    """Distinct ``YYYYMM`` months covered by the runs' intervals, ascending."""
    months = run_months(runs).select(month_label("month_start").alias("m")).distinct()
    return sorted(r["m"] for r in months.collect())


def _store_sums(spark: SparkSession, sums: DataFrame, folder: str, loads: int) -> None:
    """Fix the sums and means of the fact table as it is after so many loads."""
    sums.write.mode("overwrite").parquet(f"{folder}/sums/{loads}")
    materialize_means(spark, means_of_sums(spark.read.parquet(f"{folder}/sums/{loads}")), f"{folder}/means/{loads}")
    mark_complete(spark, f"{folder}/means/{loads}")


def start_sums(spark: SparkSession, fact: DataFrame, folder: str) -> None:
    """Sums of the fact table before the first load: the only time that all of it is read."""
    if not is_complete(spark, f"{folder}/means/0"):
        _store_sums(spark, station_sums(fact), folder, 0)


def load_month(
    spark: SparkSession,
    month_raw: DataFrame,
    month: str,
    folder: str,
    loads: int,
    as_of: dt.datetime | Column | None = None,
    checked: bool = False,
) -> DataFrame:
    """Take one landing month through bronze and staging, and return its stored fact rows.

    Bronze is deduplicated within the month and replaces that month's
    partitions; staging is written for the month; the fact rows are those
    newer than the table was after the earlier ``loads``, imputed from its means
    then. The sums after this load are stored too. A load that was stopped
    later on takes the rows that are stored already.

    With ``checked``, the bronze checks are stored before staging reads bronze.
    """
    batch_path = f"{folder}/batches/load_month={month}"
    if is_complete(spark, batch_path):
        return sinks.read_observations(spark, batch_path)
    month_raw = month_raw.withColumn(b.SOURCE_MONTH, F.lit(month))
    sinks.write_bronze(b.raw_to_bronze(month_raw, as_of, near=["station", "valid"]), f"{folder}/bronze", month, gathered=True)
    bronze = sinks.read_bronze(spark, f"{folder}/bronze", [month]).select(*RAW_COLUMNS)
    if checked:
        bronze_checks(bronze).write.mode("overwrite").parquet(f"{folder}/checks/load_month={month}")
    staged_path = f"{folder}/staging/load_month={month}"
    sinks.write_unpartitioned(stage(bronze, deduplicated=True), staged_path)
    sums = spark.read.parquet(f"{folder}/sums/{loads}")
    mark = layers.high_water_mark(sums, "last_time")
    rows = require_keys(newer_than(sinks.read_observations(spark, staged_path), mark))
    means = spark.read.parquet(f"{folder}/means/{loads}").drop("observations")
    # What lands in a month was observed in that month or close to it, and staging is sorted.
    sinks.write_observations(repair_and_impute(rows, means), batch_path, in_order=True)
    batch = sinks.read_observations(spark, batch_path)
    _store_sums(spark, merge_sums(sums, station_sums(batch)), folder, loads + 1)
    mark_complete(spark, batch_path)
    return batch


def month_reader(spark: SparkSession, root: str, folder: str, raw_folder: str | None) -> Callable[[str], DataFrame]:
    """A function that reads one landing month's raw rows from its own partitions.

    Those are partitions of ``raw_folder`` (a routed raw folder) if given, else
    of a copy of the raw rows by month, made on first use.
    """
    if raw_folder:
        return lambda month: read_routed_month(spark, raw_folder, month)
    by_month, raw = f"{folder}/raw", layers.routed_raw(spark, root).select(*RAW_COLUMNS, b.SOURCE_MONTH)
    if not is_complete(spark, by_month):
        # Downloads are landed month by month, so the rows are written where they are read.
        sinks.write_partitioned(raw, by_month, [b.SOURCE_MONTH], in_order=True)
        mark_complete(spark, by_month)
    stored = spark.read.schema(raw.schema).parquet(by_month)
    return lambda month: stored.where(F.col(b.SOURCE_MONTH) == F.lit(month)).select(*RAW_COLUMNS)


def monthly_backfill(
    spark: SparkSession,
    root: str,
    months: Sequence[str] | None = None,
    folder: str | None = None,
    as_of: dt.datetime | Column | None = None,
    raw_folder: str | None = None,
    checked: bool = False,
) -> DataFrame:
    """Backfill months in order through bronze, staging and silver; return the fact table.

    Months default to those covered by the backfill runs. The fact table
    starts as the stored one; each month is imputed from the table as the
    earlier months left it. Finished months are marked and skipped on a
    rerun, so a stopped backfill resumes where it stopped. ``raw_folder`` is
    read as in ``month_reader``, and ``checked`` as in ``load_month``.
    """
    folder = folder or run_folder(spark, "backfill")
    if months is None:
        months = backfill_months(read_table(spark, root, "backfill_runs"))
    silver = copy_fact(spark, read_fact(spark, root), f"{folder}/silver")
    start_sums(spark, sinks.read_observations(spark, silver), folder)
    read_month = month_reader(spark, root, folder, raw_folder)
    done = sinks.subfolders(spark, f"{folder}/_done")
    for month in months:
        if f"month={month}" in done:
            continue
        batch = load_month(spark, read_month(month), month, folder, len(done), as_of, checked)
        sinks.upsert_by_key(spark, batch, silver, batch_is_fixed=True)
        spark.createDataFrame([(month,)], "month string").write.mode("overwrite").parquet(f"{folder}/_done/month={month}")
        done.append(f"month={month}")
    return sinks.read_observations(spark, silver).select(*OBSERVATION_COLUMNS)


def versioned_backfill(
    spark: SparkSession,
    root: str,
    months: Sequence[str] | None = None,
    folder: str | None = None,
    as_of: dt.datetime | Column | None = None,
) -> DataFrame:
    """Publish the fact table and its station means after every monthly load; return all versions' means.

    Version 0 is the stored fact table. Each month adds a version: the folders
    of the one before and the month's new rows, so nothing published is
    written again. ``sources.versions`` reads any version in any session. A
    month that is published already is left out, and a stopped backfill goes on
    from the last version.
    """
    folder = folder or run_folder(spark, "versions")
    if months is None:
        months = backfill_months(read_table(spark, root, "backfill_runs"))
    base = copy_fact(spark, read_fact(spark, root), f"{folder}/base")
    start_sums(spark, sinks.read_observations(spark, base), folder)
    versions.publish(spark, folder, 0, None, {"silver": [base], "station_means": [f"{folder}/means/0"]})
    read_month = month_reader(spark, root, folder, None)
    for month in months:
        published = versions.published(spark, folder)
        if month in [v.label for v in published]:
            continue
        last = published[-1]
        load_month(spark, read_month(month), month, folder, last.number, as_of)
        versions.publish(spark, folder, last.number + 1, month, {
            "silver": [*last.tables["silver"], f"{folder}/batches/load_month={month}"],
            "station_means": [f"{folder}/means/{last.number + 1}"],
        })
    means = [
        versions.read_version(spark, folder, "station_means", v.number).select(
            F.lit(v.number).cast("long").alias("version"), F.lit(v.label).cast("string").alias("loaded_month"),
            "station", "observations", *STATION_MEANS_COLUMNS[1:])
        for v in versions.published(spark, folder)
    ]
    return reduce(DataFrame.unionByName, means)


def dim_date_after_backfill(
    spark: SparkSession, root: str, start: dt.date = CALENDAR_START
) -> DataFrame:
    """The calendar dimension from ``start`` over the backfilled fact table, stored as ``dim_date``."""
    return store_mart(dim_date(monthly_backfill(spark, root), start), "dim_date")
