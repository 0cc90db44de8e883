"""Recovered report values and estimated temperatures, against plain Python over the same rows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from stationlake.operators.report_text import RECOVERABLE, recovered_values
from stationlake.plans import layers, recovery
from stationlake.schema import REPORT_TEXT_COLUMN
from stationlake.sources.tables import read_table


def read_report(text: str | None) -> dict[str, float]:
    """Word by word, the values a report text holds."""
    words = (text or "").split()
    words = words[:words.index("RMK")] if "RMK" in words else words
    found: dict[str, float] = {}
    seen = set()
    for before, word in zip(["", *words], words):
        if (m := re.fullmatch(r"(\d{3}|VRB)(\d\d\d?)(G(\d\d\d?))?KT", word)) and "wind" not in seen:
            seen.add("wind")
            if m[1] != "VRB" and int(m[1]) <= 360:
                found["drct"] = float(m[1])
            found["sknt"] = float(m[2])
            if m[4]:
                found["gust"] = float(m[4])
        elif word.endswith("SM") and "miles" not in seen:
            if re.fullmatch(r"\d+/\d+", word[:-2]):
                over, under = word[:-2].split("/")
                found["vsby"] = int(over) / int(under) + (int(before) if before.isdigit() else 0)
                seen.add("miles")
            elif re.fullmatch(r"\d+(\.\d+)?", word[:-2]):
                found["vsby"] = float(word[:-2])
                seen.add("miles")
        elif re.fullmatch(r"M?\d\d/M?\d\d", word) and "air" not in seen:
            seen.add("air")
            for field, part in zip(("tmpf", "dwpf"), word.split("/")):
                found[field] = int(part.replace("M", "-")) * 1.8 + 32
        elif re.fullmatch(r"A\d{4}", word) and "pressure" not in seen:
            seen.add("pressure")
            found["alti"] = int(word[1:]) / 100
    return found


# Report texts made up for the test, some of them damaged.
TEXTS = [
    "X1 010053Z AUTO 27015G25KT 1 1/2SM BKN 12/M06 A2985 RMK 09011KT",
    "X1 VRB05KT 3/4SM M00/M01 A3001",
    "X1 37005KT 18099G100KT 0.25SM 5SM 1/1 07/",
    "RMK 27015KT 10SM",
    "27015kt P6SM M1/4SM 10/08 11/09 A298 XRMK A2990",
    "2 10SM\t-03/04 000100KT",
    "", "M", None,
]


def test_report_words(spark):
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(TEXTS)], "station string, metar string").select(
        "*", F.lit(0).alias("valid"), *[F.lit(None).cast("double").alias(f) for f in RECOVERABLE])
    got = {(r.station, r.measure): r.value for r in recovered_values(rows.union(rows)).collect()}
    expected = {(str(i), f): v for i, t in enumerate(TEXTS) for f, v in read_report(t).items()}
    assert got == pytest.approx(expected)


def test_only_what_a_row_lacks_is_recovered(spark, sf):
    expected = set()
    for row in layers.typed_rows(spark, sf, carry=(REPORT_TEXT_COLUMN,)).collect():
        for field, value in read_report(row.metar).items():
            own = row[field]
            if own is None or (field == "drct" and not 0 <= own <= 360):
                expected.add((row.station, row.valid, field, round(value, 6)))
    got = [(*r[:3], round(r.value, 6)) for r in recovery.report_text_recovery(spark, sf).collect()]
    assert len(got) > 100 and len(got) == len(set(got)) and set(got) == expected


def mean_error(rows, hidden) -> float:
    """Mean absolute distance of each station and time's mean value from the hidden one."""
    pairs = rows.groupBy("station", "valid").agg(F.avg("value").alias("value")).join(hidden, ["station", "valid"])
    return pairs.agg(F.avg(F.abs(F.col("value") - F.col("tmpf")))).first()[0]


def test_estimates_are_closer_than_station_means(spark, sf, scratch):
    """Hide a tenth of the reported temperatures, and all of one station, and look how closely they are met."""
    raw = read_table(spark, sf, "raw_observations")
    silent = F.col("station") == "X000"
    chosen = silent | (F.pmod(F.xxhash64("station", "valid"), F.lit(10)) == 0)
    hiding = {c: F.when(chosen, "M").otherwise(F.col(c)) for c in ("tmpf", "feel", "relh", "metar")}
    raw.withColumns(hiding).write.parquet(f"{scratch}/raw_observations.parquet")
    reported = layers.typed_rows(spark, sf).where("tmpf IS NOT NULL")
    silenced = layers.typed_rows(spark, scratch).groupBy("station", "valid").agg(F.count("tmpf").alias("n")).where("n = 0")
    hidden = reported.join(silenced, ["station", "valid"]).groupBy("station", "valid").agg(F.avg("tmpf").alias("tmpf"))

    filled = recovery.temperature_fill(spark, scratch).cache()
    lacking = layers.staging_rows(spark, scratch).where("station IS NOT NULL AND observation_time IS NOT NULL AND air_temperature IS NULL")
    assert filled.count() == lacking.count() == filled.join(lacking, "observation_id", "left_semi").count()
    assert filled.where("air_temperature IS NULL OR isnan(air_temperature)").count() == 0
    assert filled.where(silent).count() > 0

    means = layers.bronze_rows(spark, scratch).groupBy("station").agg(F.avg("tmpf").alias("value")).where("value IS NOT NULL")
    with_mean = hidden.join(means.select("station"), "station", "left_semi")
    estimates = filled.select("station", F.col("observation_time").alias("valid"), F.col("air_temperature").alias("value"))
    assert mean_error(estimates, with_mean) <= 0.6 * mean_error(with_mean.drop("tmpf").join(means, "station"), with_mean)


def test_no_temperature_at_all(spark, sf, scratch):
    raw = read_table(spark, sf, "raw_observations").limit(50)
    raw.withColumns({c: F.lit("M") for c in ("tmpf", "metar")}).write.parquet(f"{scratch}/raw_observations.parquet")
    got = recovery.temperature_fill(spark, scratch)
    assert got.count() > 0 and got.where("air_temperature IS NOT NULL").count() == 0
