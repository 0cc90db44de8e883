"""Extract and land: catalog -> requests -> answers -> landed rows -> raw folder.

Each job takes a session and the folder holding the input tables. Jobs
whose purpose includes writing (landing files, rejects, the routed raw
folder) write under a fresh run folder inside ``spark.checkpoint.dir`` and
return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.columns import routed_name_parts
from stationlake.schema import LANDING_COLUMNS, RAW_COLUMNS, RAW_SCHEMA
from stationlake.session import run_folder
from stationlake.sources import catalog as cat
from stationlake.sources import payloads as pay
from stationlake.sources.files import write_files
from stationlake.sources.sinks import read_landing_csv, subfolders, write_landing_csv
from stationlake.sources.tables import read_table


def station_ids(spark: SparkSession, root: str) -> DataFrame:
    """(network, station) listed by the fetched catalog documents."""
    return cat.station_ids(read_table(spark, root, "station_catalog"))


def request_table(spark: SparkSession, root: str, archive_url: str | None = None) -> DataFrame:
    """One download request per network, station and month of the backfill runs."""
    return cat.request_table(
        station_ids(spark, root), read_table(spark, root, "backfill_runs"), archive_url
    )


def month_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Month window, ``YYYYMM`` label and ``YYYY/MM`` prefix of every backfill run."""
    return cat.month_bounds(read_table(spark, root, "backfill_runs"))


def screened_answers(spark: SparkSession, root: str) -> DataFrame:
    """Every download answer with its verdict."""
    return pay.screen_payloads(read_table(spark, root, "fetch_responses"))


def screen_payloads(spark: SparkSession, root: str) -> DataFrame:
    """(request_id, station, month, verdict) for every download answer."""
    return screened_answers(spark, root).select(
        F.col("request_id").cast("bigint").alias("request_id"), "station", "month", "verdict"
    )


def payload_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw text rows of every usable answer, keyed by (request_id, line_no)."""
    screened = screened_answers(spark, root).withColumn(
        "request_id", F.col("request_id").cast("bigint")
    )
    return pay.payload_rows(screened)


def failed_stations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Answers that could not be used, with the reason; written beside the landed data."""
    out = out or run_folder(spark, "landing")
    rejects = pay.failed_answers(screened_answers(spark, root))
    rejects.write.mode("overwrite").parquet(f"{out}/_rejects")
    return spark.read.parquet(f"{out}/_rejects")


def extract_load_raw(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land the newest usable answer of each station-month as chunked, headed CSV.

    Failed answers go to a reject table beside the landing files. Returns
    the landed rows read back from the CSV files.
    """
    out = out or run_folder(spark, "landing")
    screened = screened_answers(spark, root)
    write_landing_csv(pay.landing_rows(screened), f"{out}/csv")
    pay.failed_answers(screened).write.mode("overwrite").parquet(f"{out}/_rejects")
    landed = read_landing_csv(spark, f"{out}/csv")
    return landed.select("source_file", "line_no", *LANDING_COLUMNS)


def _route(file_column: str) -> tuple[Column, Column]:
    """Whether a landing file's name can be routed, and its path below the raw folder."""
    matches, station, year, month = routed_name_parts(file_column)
    return matches, F.concat_ws("/", year, month, station, F.col(file_column))


def route_listing(listing: DataFrame) -> DataFrame:
    """(file_name, station, year, month, routed_path) of every routable file name."""
    matches, station, year, month = routed_name_parts("file_name")
    return listing.where(matches).select(
        "file_name",
        station.alias("station"),
        year.alias("year"),
        month.alias("month"),
        _route("file_name")[1].alias("routed_path"),
    )


def write_routed(rows: DataFrame, path: str, listing: DataFrame | None = None) -> DataFrame:
    """Raw rows filed as ``YYYY/MM/{station}/{file_name}``, one Parquet file for each landing file.

    Every column stays text. Rows of a name that does not route are left out.
    Files of ``listing`` (``file_name``) without rows are written empty. Returns
    ``path`` and ``rows`` of the files written.
    """
    matches, routed_path = _route("source_file")
    routed = rows.where(matches).withColumn("routed_path", routed_path)
    order = [c for c in ("line_no",) if c in rows.columns]
    listed = None if listing is None else route_listing(listing).select("routed_path")
    written = write_files(routed, path, "routed_path", listed, order)
    # Storing the list makes the tasks write, once.
    stored = run_folder(rows.sparkSession, "written-files")
    written.write.parquet(stored)
    return rows.sparkSession.read.schema(written.schema).parquet(stored)


def read_routed(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Rows of all files at any depth of a raw folder; ``line_no`` is a number, all else text."""
    kinds = ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in columns)
    return spark.read.schema(kinds).option("recursiveFileLookup", True).parquet(path)


def route_by_filename(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Routes of the raw landing files, whose rows are filed at these paths below ``out``."""
    out = out or run_folder(spark, "raw")
    listing = read_table(spark, root, "raw_files")
    write_routed(read_table(spark, root, "raw_observations"), out, listing)
    return route_listing(listing)


def landing_to_raw(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Landed CSV chunks converted to Parquet of the same name, filed by year, month, station.

    One Parquet file per landed file, all columns text. Returns the
    converted rows with their ``routed_path``, read back from the raw folder.
    """
    out = out or run_folder(spark, "landing")
    landed = extract_load_raw(spark, root, out)
    named = landed.withColumn(
        "source_file", F.regexp_replace("source_file", r"\.csv$", ".parquet")
    )
    write_routed(named, f"{out}/raw")
    raw = read_routed(spark, f"{out}/raw", ["source_file", "line_no", *LANDING_COLUMNS])
    return raw.select(
        _route("source_file")[1].alias("routed_path"),
        "source_file",
        F.col("line_no").cast("bigint").alias("line_no"),
        *LANDING_COLUMNS,
    )


def raw_month_scan(spark: SparkSession, root: str, month: str = "202302") -> DataFrame:
    """Raw rows of the files routed to one month (``YYYYMM``), text unchanged."""
    from stationlake.plans.layers import raw_month

    return raw_month(spark, root, month)


def pending_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests still lacking a usable answer, so a restart fetches only those."""
    return pay.pending_requests(request_table(spark, root), screened_answers(spark, root))



# DuckDB statements of what the ingest jobs return, over the input tables
# registered as views under their names.
SCREEN_PAYLOADS_SQL = (
    "SELECT request_id, station, month, CASE "
    "WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error' "
    "WHEN contains(lower(body), '<html') OR contains(lower(body), '<!doctype') THEN 'html' "
    "WHEN body IS NULL OR len(list_filter(string_split_regex(regexp_replace(body, "
    "'^\\s+|\\s+$', '', 'g'), '\\r\\n|\\n|\\r'), lambda l: NOT starts_with(l, '#'))) <= 1 "
    "THEN 'no_rows' ELSE 'ok' END AS verdict FROM fetch_responses"
)
FAILED_STATIONS_SQL = (
    f"SELECT f.request_id, f.station, f.month, s.verdict AS reason, f.http_status, f.error "
    f"FROM fetch_responses f JOIN ({SCREEN_PAYLOADS_SQL}) s USING (request_id) "
    f"WHERE s.verdict <> 'ok'"
)
_NAME_PATTERN = "'(?i)^([a-z0-9]+)_([0-9]{6}).*\\.parquet$'"
ROUTE_BY_FILENAME_SQL = (
    f"SELECT file_name, regexp_extract(file_name, {_NAME_PATTERN}, 1) AS station, "
    f"substr(regexp_extract(file_name, {_NAME_PATTERN}, 2), 1, 4) AS year, "
    f"substr(regexp_extract(file_name, {_NAME_PATTERN}, 2), 5, 2) AS month, "
    f"concat_ws('/', substr(regexp_extract(file_name, {_NAME_PATTERN}, 2), 1, 4), "
    f"substr(regexp_extract(file_name, {_NAME_PATTERN}, 2), 5, 2), "
    f"regexp_extract(file_name, {_NAME_PATTERN}, 1), file_name) AS routed_path "
    f"FROM raw_files WHERE regexp_matches(file_name, {_NAME_PATTERN})"
)
MONTH_BOUNDS_SQL = (
    "SELECT run_id, CAST(date_trunc('month', timezone('UTC', start_ts)) AS DATE) AS month_start, "
    "CAST(date_trunc('month', timezone('UTC', start_ts)) + INTERVAL 1 MONTH AS DATE) AS next_month, "
    "strftime(timezone('UTC', start_ts), '%Y%m') AS yyyymm, "
    "strftime(timezone('UTC', start_ts), '%Y/%m') AS prefix FROM backfill_runs"
)
STATION_IDS_SQL = (
    "WITH docs AS (SELECT network, CASE WHEN json_valid(body) THEN json_transform(body, "
    "'{\"features\": [{\"properties\": {\"sid\": \"VARCHAR\"}}]}') END AS j "
    "FROM station_catalog WHERE http_status = 200), "
    "s AS (SELECT network, list_transform(j.features, lambda f: f.properties.sid) AS sids FROM docs "
    "WHERE j.features IS NOT NULL) "
    "SELECT DISTINCT network, unnest(sids[1:coalesce(nullif(list_position("
    "list_transform(sids, lambda x: x IS NULL), true), 0), len(sids) + 1) - 1]) AS station FROM s"
)
REQUEST_TABLE_SQL = (
    f"WITH ids AS ({STATION_IDS_SQL}), months AS (SELECT DISTINCT network, "
    "unnest(generate_series(date_trunc('month', timezone('UTC', start_ts)), "
    "date_trunc('month', timezone('UTC', end_ts) - INTERVAL 1 MICROSECOND), INTERVAL 1 MONTH)) "
    "AS month_start FROM backfill_runs WHERE end_ts > start_ts) "
    "SELECT i.network, i.station, strftime(m.month_start, '%Y%m') AS month, "
    "CAST(m.month_start AS TIMESTAMP) AS month_start, "
    "CAST(m.month_start + INTERVAL 1 MONTH AS TIMESTAMP) AS month_end "
    "FROM ids i JOIN months m USING (network)"
)
PENDING_REQUESTS_SQL = (
    f"WITH req AS ({REQUEST_TABLE_SQL}), s AS (SELECT f.station, f.month, f.fetched_at, "
    f"f.request_id, v.verdict FROM fetch_responses f JOIN ({SCREEN_PAYLOADS_SQL}) v "
    "USING (request_id)), t AS (SELECT station, month, count(*) AS attempts, "
    "bool_or(verdict = 'ok') AS has_ok, arg_max(verdict, (fetched_at, request_id)) AS last_reason "
    "FROM s GROUP BY station, month) "
    "SELECT r.network, r.station, r.month, coalesce(t.attempts, 0) AS attempts, t.last_reason "
    "FROM req r LEFT JOIN t ON r.station = t.station AND r.month = t.month "
    "WHERE NOT coalesce(t.has_ok, false)"
)


def read_routed_month(spark: SparkSession, path: str, month: str) -> DataFrame:
    """One month (``YYYYMM``) of a raw folder written by ``write_routed``: the 31 raw fields as text.

    Only that month's folder is listed and read. A month without a folder has no rows.
    """
    year, number = month[:4], month[4:]
    if number not in subfolders(spark, f"{path}/{year}"):
        return spark.createDataFrame([], RAW_SCHEMA)
    return read_routed(spark, f"{path}/{year}/{number}", RAW_COLUMNS)
