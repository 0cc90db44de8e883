"""Screening, payload parsing, landing and fetching on small answers built here."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pandas as pd
from pyspark.sql import functions as F

from stationlake.plans import ingest
from stationlake.schema import LANDING_COLUMNS
from stationlake.sources import payloads as pay
from stationlake.sources.fetch import fetch_payloads
from stationlake.sources.sinks import read_landing_csv, write_landing_csv
from tests.compare import assert_same_rows

ANSWERS = ("request_id bigint, station string, month string, http_status int, "
           "fetched_at timestamp, body string, error string")
T0 = dt.datetime(2023, 4, 1, 4, 0)


def answers(spark, rows):
    return spark.createDataFrame(rows, ANSWERS)


def test_verdicts(spark):
    rows = [
        (1, "A", "202301", 500, T0, "oops", None),
        (2, "A", "202301", 200, T0, "<!DOCTYPE HTML><html></html>", None),
        (3, "A", "202301", 200, T0, "#c\nstation,valid\n", None),
        (4, "A", "202301", None, T0, None, "timeout"),
        (5, "A", "202301", 200, T0, "", None),
        (6, "A", "202301", 200, T0, "#DEBUG\ncol1,col2\n1,2\n3,4\n", None),
    ]
    got = {r.request_id: r.verdict for r in pay.screen_payloads(answers(spark, rows)).collect()}
    assert got == {1: "http_error", 2: "html", 3: "no_rows", 4: "http_error", 5: "no_rows", 6: "ok"}


def test_payload_rows_match_header_by_name(spark):
    body = "#x\nvalid,station,metar,tmpf\n2023-01-01 00:00,A,KAAA 010000Z,M\n2023-01-01 01:00,,X,\n"
    screened = pay.screen_payloads(answers(spark, [(7, "A", "202301", 200, T0, body, None)]))
    rows = sorted(pay.payload_rows(screened).collect(), key=lambda r: r.line_no)
    assert [r.line_no for r in rows] == [1, 2]
    assert rows[0].station == "A" and rows[0].valid == "2023-01-01 00:00" and rows[0].tmpf == "M"
    assert rows[0].metar == "KAAA 010000Z" and rows[0].lon is None
    assert rows[1].station == "" and rows[1].tmpf == ""


def test_newest_usable_answer_lands_once(spark, scratch):
    body_old = "#h\nstation,valid\nA,old\n"
    body_new = "#h\nstation,valid\nA,new1\nA,new2\n"
    rows = [
        (1, "A", "202301", 200, T0, body_new, None),
        (2, "A", "202301", 200, T0 - dt.timedelta(hours=1), body_old, None),
        (3, "A", "202301", 404, T0 + dt.timedelta(hours=1), "error 404", None),
    ]
    screened = pay.screen_payloads(answers(spark, rows))
    landed = pay.landing_rows(screened)
    write_landing_csv(landed, f"{scratch}/csv")
    back = sorted(read_landing_csv(spark, f"{scratch}/csv").collect(), key=lambda r: r.line_no)
    assert [(r.source_file, r.line_no, r.valid) for r in back] == [
        ("A_202301_chunk0.csv", 1, "new1"), ("A_202301_chunk0.csv", 2, "new2")]
    assert back[0].tmpf is None
    fails = pay.failed_answers(screened).collect()
    assert [(r.request_id, r.reason) for r in fails] == [(3, "http_error")]


def test_csv_round_trip_keeps_empty_and_null_apart(spark, scratch):
    cols = ["source_file", "line_no"] + LANDING_COLUMNS
    row = {c: None for c in cols}
    row.update(source_file="A_202301_chunk0.csv", line_no=1, station="A", skyc2="", metar='a,"b"')
    df = spark.createDataFrame([tuple(row[c] for c in cols)],
                               ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in cols))
    write_landing_csv(df, f"{scratch}/csv")
    r = read_landing_csv(spark, f"{scratch}/csv").first()
    assert r.skyc2 == "" and r.skyc3 is None and r.metar == 'a,"b"'


def test_fetch_survives_failing_requests(spark):
    reqs = spark.createDataFrame(
        [("A", "202301", "u://ok"), ("B", "202301", "u://boom"), ("C", "202301", "u://404")],
        "station string, month string, url string")

    def transport(url):
        if url.endswith("boom"):
            raise OSError("connection reset")
        if url.endswith("404"):
            return 404, "error 404", "HTTP Error 404"
        return 200, "#h\nstation\nA\n", None

    got = {r.station: r for r in fetch_payloads(reqs, transport, parallelism=2).collect()}
    assert got["A"].http_status == 200 and got["A"].body.endswith("A\n")
    assert got["B"].http_status is None and "connection reset" in got["B"].error
    assert got["C"].http_status == 404


def test_listing_of_a_real_folder_feeds_the_audit(spark, scratch):
    import os

    from stationlake.operators.audit import file_audit
    from stationlake.sources.listing import list_landing_folder

    folder = f"{scratch}/landing"
    os.makedirs(folder)
    spark.createDataFrame([("A", "1")], "station string, tmpf string").toPandas().to_parquet(
        f"{folder}/A_202301_chunk0.parquet")
    open(f"{folder}/B_202301_chunk0.parquet", "wb").close()  # zero bytes
    with open(f"{folder}/C_202301_chunk0.parquet", "wb") as fh:
        fh.write(b"not a parquet file")  # made up for the test: a corrupt file
    with open(f"{folder}/_SUCCESS", "wb") as fh:
        fh.write(b"")
    listing = list_landing_folder(spark, folder, parallelism=2)
    got = {r.file_name: r.status for r in file_audit(listing).collect()}
    assert got == {"A_202301_chunk0.parquet": "ok", "B_202301_chunk0.parquet": "empty",
                   "C_202301_chunk0.parquet": "unreadable"}
    footer = listing.where("file_name = 'A_202301_chunk0.parquet'").first().footer
    assert [(f.name, f.type) for f in footer] == [("station", "string"), ("tmpf", "string")]


def test_a_month_of_the_routed_folder_reads_only_its_files(spark, sf, scratch):
    ingest.write_routed(spark.read.parquet(f"{sf}/raw_observations.parquet"), scratch)
    month = ingest.read_routed_month(spark, scratch, "202302")
    assert all("/2023/02/" in file for file in month.inputFiles())
    assert_same_rows(month, ingest.raw_month_scan(spark, sf, "202302").toPandas())
    assert ingest.read_routed_month(spark, scratch, "209901").count() == 0


def test_files_lie_at_their_routed_paths(spark, sf, scratch):
    def files() -> set[str]:
        return {str(f.relative_to(scratch)) for f in Path(scratch).rglob("*") if f.is_file() and not f.name.startswith(".")}

    routes = {r.routed_path for r in ingest.route_by_filename(spark, sf, scratch).collect()}
    rows = spark.read.parquet(f"{sf}/raw_observations.parquet")
    matched = {r.routed_path for r in ingest.route_listing(rows.select(F.col("source_file").alias("file_name")).distinct()).collect()}
    assert routes <= files() == routes | matched
    ingest.route_by_filename(spark, sf, scratch)  # as a repeated task would
    assert files() == routes | matched
    assert pd.concat([pd.read_parquet(f"{scratch}/{f}") for f in files()]).shape[0] == rows.where(
        "source_file RLIKE '(?i)^[a-z0-9]+_[0-9]{6}.*[.]parquet$'").count()


def test_landed_answers_become_parquet_of_the_same_name(spark, sf, scratch):
    landed = {(r.source_file, r.line_no): r for r in ingest.extract_load_raw(spark, sf).collect()}
    raw = ingest.landing_to_raw(spark, sf, scratch).collect()
    assert len(raw) == len(landed) > 0
    for r in raw:
        source = landed[r.source_file.replace(".parquet", ".csv"), r.line_no]
        assert all(r[c] == source[c] for c in LANDING_COLUMNS) and Path(f"{scratch}/raw/{r.routed_path}").exists()
