"""Continuous screening and landing of download answers.

Answers are read as a file stream. In every micro-batch:

1. failed answers are written to the reject folder under the batch id,
   so a replayed batch rewrites the same files;
2. per (station, month) the newest usable answer of the batch is compared
   with the newest landed so far (a small table of winners); only answers
   that are newer replace the landed rows of their station-month, so an
   older answer arriving late changes nothing;
3. the winners table is updated last, so a batch interrupted after step 2
   is replayed to the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlake.schema import LANDING_COLUMNS
from stationlake.session import run_folder
from stationlake.sources import payloads as pay
from stationlake.sources.tables import stream_source

ANSWER_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("station", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])
WINNER_SCHEMA = "station string, month string, fetched_at timestamp, request_id bigint"


def _read_or_none(spark: SparkSession, schema, path: str) -> DataFrame | None:
    try:
        df = spark.read.schema(schema).parquet(path)
        df.columns
        return df
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def _winners_before(spark: SparkSession, folder: str, epoch: int) -> DataFrame | None:
    """The newest answers per station and month as the last finished batch before ``epoch`` left them."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_winners")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return None
    batches = [int(f.getPath().getName().split("=")[-1]) for f in files.listStatus(path)
               if files.exists(path.suffix(f"/{f.getPath().getName()}/_SUCCESS"))]
    earlier = [b for b in batches if b < epoch]
    return _read_or_none(spark, WINNER_SCHEMA, f"{folder}/_winners/batch={max(earlier)}") if earlier else None


def land_batch(spark: SparkSession, batch: DataFrame, epoch: int, folder: str) -> None:
    """Screen one batch of answers, land the newer usable ones, record the rejects."""
    screened = pay.screen_payloads(batch).checkpoint(eager=True)
    pay.failed_answers(screened).write.mode("overwrite").parquet(
        f"{folder}/_rejects/batch={epoch}"
    )
    w = Window.partitionBy("station", "month").orderBy(
        F.col("fetched_at").desc(), F.col("request_id").desc()
    )
    best = (
        screened.where(F.col("verdict") == pay.VERDICT_OK)
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .drop("_r")
    )
    winners = _winners_before(spark, folder, epoch)
    if winners is not None:
        prev = winners.select(
            "station", "month",
            F.col("fetched_at").alias("_prev_at"), F.col("request_id").alias("_prev_id"),
        )
        best = best.join(prev, ["station", "month"], "left").where(
            F.col("_prev_at").isNull()
            | (F.col("fetched_at") > F.col("_prev_at"))
            | ((F.col("fetched_at") == F.col("_prev_at")) & (F.col("request_id") > F.col("_prev_id")))
        ).drop("_prev_at", "_prev_id")
    best = best.checkpoint(eager=True)
    rows = pay.landing_rows(best.withColumn("verdict", F.lit(pay.VERDICT_OK)))
    keyed = rows.select(
        "*",
        F.regexp_extract("source_file", r"_([0-9]+)_chunk", 1).alias("month_key"),
        F.regexp_extract("source_file", r"^(.*)_[0-9]+_chunk", 1).alias("station_key"),
    )
    (
        keyed.hint("rebalance", "month_key", "station_key")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month_key", "station_key")
        .parquet(f"{folder}/landed")
    )
    new_winners = best.select("station", "month", "fetched_at", "request_id")
    if winners is not None:
        new_winners = (
            winners.join(new_winners.select("station", "month"), ["station", "month"], "left_anti")
            .unionByName(new_winners)
        )
    # Every batch writes a version of its own, so a stopped batch can be repeated.
    new_winners.write.mode("overwrite").parquet(f"{folder}/_winners/batch={epoch}")


def start_landing_stream(
    spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start landing answers from the folder ``source`` into ``folder``."""
    reader = spark.readStream.schema(ANSWER_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(source)
        .writeStream.option("checkpointLocation", f"{folder}/_checkpoints/landing")
        .foreachBatch(lambda batch, epoch: land_batch(spark, batch, epoch, folder))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Rows landed by the stream so far."""
    schema = T.StructType(
        [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
        + [T.StructField(c, T.StringType()) for c in LANDING_COLUMNS]
        + [T.StructField("month_key", T.StringType()), T.StructField("station_key", T.StringType())]
    )
    landed = _read_or_none(spark, schema, f"{folder}/landed")
    if landed is None:
        return spark.createDataFrame([], schema).select("source_file", "line_no", *LANDING_COLUMNS)
    return landed.select("source_file", "line_no", *LANDING_COLUMNS)


def stream_landing(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Run the landing stream over the recorded answers until caught up; return the landed rows."""
    folder = folder or run_folder(spark, "landing_stream")
    query = start_landing_stream(spark, stream_source(root, "fetch_responses"), folder)
    query.awaitTermination()
    return read_landed(spark, folder)
