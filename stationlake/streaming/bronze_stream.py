"""Continuous raw-to-bronze ingestion and hourly counts on top of it.

Raw files are read as a file stream. Each micro-batch is typed exactly as
the batch bronze build does; repeats are dropped against a deduplication
state kept in the checkpoint and in RocksDB, outside the executors' heaps, so
a copy arriving in a later batch is still removed. Times after ``as_of`` are
nulled after deduplication, as in batch. The file sink commits each batch
through its own log, so a restart from the checkpoint neither loses nor
repeats rows.

Hourly counts read the bronze folder as a second stream, so they always
see deduplicated rows. Their aggregate state lives in that stream's
checkpoint; each batch merges the updated (station, hour) totals into a
table partitioned by day, rewriting only the days touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlake.functions.columns import surrogate_key
from stationlake.operators import bronze as b
from stationlake.schema import BRONZE_SCHEMA, DOUBLE_COLUMNS, LANDING_COLUMNS, RAW_COLUMNS, TIME_COLUMN
from stationlake.session import run_folder, start_stream
from stationlake.sources.tables import stream_source

RAW_FILE_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in LANDING_COLUMNS]
)
STREAM_BRONZE_SCHEMA = T.StructType(
    BRONZE_SCHEMA.fields
    + [T.StructField("load_month", T.StringType()), T.StructField("station_key", T.StringType())]
)
# Most files a batch adds for the rows of a month that name no station.
UNNAMED_FILES = 32
HOURLY_SCHEMA = "station string, hour_start timestamp, n_reports bigint, avg_tmpf double"


def bronze_from_stream(raw_stream: DataFrame, as_of: dt.datetime | Column | None = None) -> DataFrame:
    """Typed, deduplicated bronze rows from a stream of raw rows (with ``source_file``)."""
    typed = b.type_raw(b.routed_rows(raw_stream))
    # Values enter as numbers that are equal when the values are: 0.0 also stands for -0.0, and a
    # time's text could repeat where clocks are put back.
    values = [F.col(c) + F.lit(0.0) if c in DOUBLE_COLUMNS else F.unix_micros(c) if c == TIME_COLUMN else F.col(c) for c in RAW_COLUMNS]
    # The state keeps a 128-bit hash of each distinct row, not its 31 values.
    deduped = typed.withColumn("_row", surrogate_key(values)).dropDuplicates(["_row"]).drop("_row")
    return b.null_future_times(deduped, as_of)


def start_bronze_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    as_of: dt.datetime | Column | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the raw-to-bronze stream from the raw folder ``source`` into ``sink``.

    Output is partitioned by landing month and station; the station stays
    in the data with its exact text. A folder's rows are brought together
    first, so a batch adds one file to it and not one from every task. Only
    rows without a station, whose number no reporting interval bounds, are
    spread over several.
    """
    reader = spark.readStream.schema(RAW_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    bronze = bronze_from_stream(reader.parquet(source), as_of)
    out = bronze.select(
        *RAW_COLUMNS,
        F.col(b.SOURCE_MONTH).alias("load_month"),
        F.col("station").alias("station_key"),
    )
    spread = F.when(F.col("station").isNull(), F.pmod(F.xxhash64(*RAW_COLUMNS), F.lit(UNNAMED_FILES)))
    writer = (
        out.repartition("load_month", "station_key", spread).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("load_month", "station_key")
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start_stream(spark, writer, sink)


def read_stream_bronze(spark: SparkSession, sink: str) -> DataFrame:
    """Committed bronze rows of the stream's sink, 31 typed columns."""
    return spark.read.schema(STREAM_BRONZE_SCHEMA).parquet(sink).select(*RAW_COLUMNS)


def stream_raw_to_bronze(
    spark: SparkSession, root: str, folder: str | None = None,
    as_of: dt.datetime | Column | None = None,
) -> DataFrame:
    """Run the bronze stream over the raw rows until caught up; return the bronze rows."""
    folder = folder or run_folder(spark, "bronze_stream")
    query = start_bronze_stream(
        spark, stream_source(root, "raw_observations"), f"{folder}/bronze",
        f"{folder}/_checkpoints/bronze", as_of,
    )
    query.awaitTermination()
    return read_stream_bronze(spark, f"{folder}/bronze")


def hourly_counts(bronze_stream: DataFrame) -> DataFrame:
    """Per (station, hour): reports and mean of non-null tmpf, over rows with station and time."""
    rows = bronze_stream.where(F.col("station").isNotNull() & F.col("valid").isNotNull())
    return rows.groupBy("station", F.date_trunc("hour", "valid").alias("hour_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_reports"),
        F.avg("tmpf").alias("avg_tmpf"),
    )


def merge_hourly(spark: SparkSession, updates: DataFrame, target: str) -> None:
    """Replace the updated (station, hour) totals in the day-partitioned table at ``target``.

    Updates carry full totals, so merging the same batch twice gives the
    same table.
    """
    updates = updates.withColumn("day", F.to_date("hour_start")).checkpoint(eager=True)
    days = [r[0] for r in updates.select("day").distinct().collect()]
    if not days:
        return
    try:
        current = spark.read.schema(HOURLY_SCHEMA + ", day date").parquet(target).where(
            F.col("day").isin(days)
        )
        current.columns  # resolves the path
        kept = current.join(
            updates.select("station", "hour_start"),
            (current["station"].eqNullSafe(updates["station"]))
            & (current["hour_start"] == updates["hour_start"]),
            "left_anti",
        )
        merged = kept.unionByName(updates)
        merged = merged.checkpoint(eager=True)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        merged = updates
    (
        # A day has 24 rows of a station at most. Spark plans a stream's batches without
        # adaptive execution, so a rebalance would leave each task with a file for every day.
        merged.repartition("day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(target)
    )


def start_hourly_stream(
    spark: SparkSession, bronze_sink: str, target: str, checkpoint: str,
    available_now: bool = True,
):
    """Start the hourly-count stream over the bronze sink, merging into ``target``."""
    bronze = spark.readStream.schema(STREAM_BRONZE_SCHEMA).parquet(bronze_sink)
    writer = (
        hourly_counts(bronze)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _epoch: merge_hourly(spark, batch, target))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start_stream(spark, writer)


def stream_hourly_observation_counts(
    spark: SparkSession, root: str, folder: str | None = None,
    as_of: dt.datetime | Column | None = None,
) -> DataFrame:
    """Run the bronze and hourly streams until caught up; return the hourly totals."""
    folder = folder or run_folder(spark, "hourly_stream")
    stream_raw_to_bronze(spark, root, folder, as_of)
    query = start_hourly_stream(
        spark, f"{folder}/bronze", f"{folder}/hourly", f"{folder}/_checkpoints/hourly"
    )
    query.awaitTermination()
    return spark.read.schema(HOURLY_SCHEMA + ", day date").parquet(f"{folder}/hourly").drop("day")
