"""Peak winds, imputation error, neighbours and declared tests against brute force on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F
from stationlake.operators.quality import MODEL_TESTS, ModelTest, run_model_tests
from stationlake.plans import checks, loads, marts
from stationlake.plans.ingest import STATION_IDS_SQL

AS_OF = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)


def kilometres(a: tuple, b: tuple) -> float:
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    half = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(half)))


def test_declared_tests_report_planted_defects(spark):
    model = spark.createDataFrame(
        [("a", 0.0, "FEW"), ("a", 361.0, "few"), ("a", -1.0, None), ("b", None, "OVC"), (None, 5.0, ""), (None, 5.0, "VV")],
        "id string, bearing double, sky string")
    tests = [
        ModelTest("m", "unique", "id"), ModelTest("m", "not_null", "id"), ModelTest("m", "expression", "bearing", ">= 0"),
        ModelTest("m", "expression", "bearing", "<= 360"), ModelTest("m", "accepted_values", "sky", "FEW,OVC,VV"),
        ModelTest("m", "unique", "bearing"), ModelTest("n", "not_null", "sky"), ModelTest("n", "unique", "sky"), ModelTest("o", "not_null", "id"),
    ]
    got = run_model_tests({"m": model, "n": model.limit(0), "o": model}, tests).collect()
    assert {(r.model, r.test, r.column_name, r.condition): (r.failures, r.status) for r in got} == {
        ("m", "unique", "id", None): (3, "warn"), ("m", "not_null", "id", None): (2, "warn"),
        ("m", "expression", "bearing", ">= 0"): (1, "warn"), ("m", "expression", "bearing", "<= 360"): (1, "warn"),
        ("m", "accepted_values", "sky", "FEW,OVC,VV"): (2, "warn"), ("m", "unique", "bearing", None): (2, "warn"),
        ("n", "not_null", "sky", None): (0, "pass"), ("n", "unique", "sky", None): (0, "pass"), ("o", "not_null", "id", None): (2, "warn"),
    }


def test_every_declared_test_is_reported(spark, sf):
    got = checks.model_test_report(spark, sf, AS_OF).collect()
    assert len(got) == len(MODEL_TESTS) == 35
    fact = marts.read_fact(spark, sf)
    models = marts.mart_tables(fact) | marts.mart_views(fact) | {"staging_build": loads.stored_staging(spark, sf, AS_OF)}
    for r in got:
        column = F.col(r.column_name)
        if r.test == "unique":
            groups = models[r.model].where(column.isNotNull()).groupBy(column).count().where("count > 1")
            failures = groups.agg(F.sum("count")).first()[0] or 0
        elif r.test == "not_null":
            failures = models[r.model].where(column.isNull()).count()
        elif r.test == "expression":
            failures = models[r.model].where(f"NOT ({r.column_name} {r.condition})").count()
        else:
            failures = models[r.model].where(~column.isin(r.condition.split(","))).count()
        assert (r.failures, r.severity, r.status) == (failures, "warn", "warn" if failures else "pass"), r
