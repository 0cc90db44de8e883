"""Screening download answers and splitting usable ones into raw rows.

An answer is ``(request_id, station, month, http_status, fetched_at, body,
error)``. A usable body is comma-separated text: lines starting with ``#``
are comments, the first remaining line is the header, and every later line
is one observation. Fields are matched to header names, so the archive may
send columns in any order, with or without ``metar``.

Everything here is column expressions over the answer rows: a body is split
and exploded inside the task that holds it, and nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.schema import LANDING_COLUMNS

# Landing files hold at most this many rows each.
ROWS_PER_CHUNK = 100_000

VERDICT_OK = "ok"


def _trimmed(body: Column) -> Column:
    """The body without white space (spaces, tabs, line breaks) at either end."""
    return F.regexp_replace(body, r"^\s+|\s+$", "")


def _content_lines(body: Column) -> Column:
    """Lines of the trimmed body, comment lines dropped."""
    lines = F.split(_trimmed(body), r"\r\n|\n|\r")
    return F.filter(lines, lambda line: ~line.startswith("#"))


def verdict(status: Column, body: Column) -> Column:
    """'http_error', 'html', 'no_rows' or 'ok', the first that applies.

    An HTTP error is a missing status or one of at least 400; an HTML page
    contains ``<html`` or ``<!doctype`` in any case; a body without rows is
    missing or has at most one non-comment line (the header).
    """
    lowered = F.lower(body)
    return (
        F.when(status.isNull() | (status >= 400), "http_error")
        .when(lowered.contains("<html") | lowered.contains("<!doctype"), "html")
        .when(body.isNull() | (F.size(_content_lines(body)) <= 1), "no_rows")
        .otherwise(VERDICT_OK)
    )


def screen_payloads(answers: DataFrame) -> DataFrame:
    """Every answer with its ``verdict``; repeated answers are judged separately."""
    return answers.withColumn("verdict", verdict(F.col("http_status"), F.col("body")))


def failed_answers(screened: DataFrame) -> DataFrame:
    """Answers that cannot be used, with the reason, status and error as given."""
    return screened.where(F.col("verdict") != VERDICT_OK).select(
        F.col("request_id").cast("bigint").alias("request_id"),
        "station",
        "month",
        F.col("verdict").alias("reason"),
        F.col("http_status").cast("int").alias("http_status"),
        "error",
    )


def payload_rows(screened: DataFrame, keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """One row per data line of each usable body, fields matched by header name.

    ``line_no`` counts data lines from 1 after the header. Landing columns
    the header does not name are null; text is kept exactly as sent.
    Columns in ``keep`` are carried from the answer to each of its rows.
    """
    ok = screened.where(F.col("verdict") == VERDICT_OK)
    lines = _content_lines(F.col("body"))
    header = F.split(F.element_at(lines, 1), ",")
    positions = [F.array_position(header, F.lit(c)).alias(f"_p{i}")
                 for i, c in enumerate(LANDING_COLUMNS)]
    with_lines = ok.select(
        *keep,
        F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))).alias("_data"),
        *positions,
    )
    exploded = with_lines.select(
        *keep,
        *[f"_p{i}" for i in range(len(LANDING_COLUMNS))],
        F.posexplode("_data").alias("_pos", "_line"),
    )
    fields = F.split(F.col("_line"), ",", -1)
    values = [
        F.when(F.col(f"_p{i}") > 0, F.try_element_at(fields, F.col(f"_p{i}").cast("int"))).alias(c)
        for i, c in enumerate(LANDING_COLUMNS)
    ]
    return exploded.select(*keep, (F.col("_pos") + 1).cast("bigint").alias("line_no"), *values)


def newest_usable(screened: DataFrame) -> DataFrame:
    """Per (station, month), the usable answer fetched last (ties: larger request_id).

    The window partitions by station and month, so each task holds only
    the few answers of one station-month.
    """
    w = Window.partitionBy("station", "month").orderBy(
        F.col("fetched_at").desc(), F.col("request_id").desc()
    )
    return (
        screened.where(F.col("verdict") == VERDICT_OK)
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def landing_rows(screened: DataFrame) -> DataFrame:
    """Rows to land: the newest usable answer per station and month, split into rows.

    ``source_file`` is ``{station}_{month}_chunk{i}.csv`` with i counting
    blocks of ``ROWS_PER_CHUNK`` data lines.
    """
    newest = newest_usable(screened).withColumn("station_req", F.col("station"))
    rows = payload_rows(newest, keep=("station_req", "month"))
    chunk = F.floor((F.col("line_no") - 1) / F.lit(ROWS_PER_CHUNK)).cast("bigint")
    source = F.format_string("%s_%s_chunk%d.csv", F.col("station_req"), F.col("month"), chunk)
    return rows.select(source.alias("source_file"), "line_no", *LANDING_COLUMNS)


def pending_requests(requests: DataFrame, screened: DataFrame) -> DataFrame:
    """Requests with no usable answer yet, with attempts and the latest reason.

    ``attempts`` counts all answers for the station and month (0 if never
    tried); ``last_reason`` is the verdict of the answer fetched last
    (ties: larger request_id), null when there is none.
    """
    tried = screened.groupBy("station", "month").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.col("verdict") == VERDICT_OK).alias("_has_ok"),
        F.max_by("verdict", F.struct("fetched_at", "request_id")).alias("last_reason"),
    )
    joined = requests.join(tried, ["station", "month"], "left")
    return joined.where(~F.coalesce(F.col("_has_ok"), F.lit(False))).select(
        "network",
        "station",
        "month",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        "last_reason",
    )
