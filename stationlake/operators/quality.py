"""Data-quality checks between layers.

Findings are data: each check returns a DataFrame of counts or offending
values, and only ``enforce`` raises, and only for rules of severity
``error``. Row-level rules over one table are folded into a single
aggregate, so a report costs one scan per table rather than one per rule.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.schema import ACCEPTED_SKY_CODES, BRONZE_SCHEMA, COVERAGES, DIRECTIONS


def _stack(agg_row: DataFrame, labels: Sequence[tuple], value_names: Sequence[str]) -> DataFrame:
    """Turn one wide aggregate row into one row per label.

    ``labels[i]`` is a tuple of literal label values and the i-th group of
    ``len(value_names)`` columns of ``agg_row`` holds its values.
    """
    structs = []
    width = len(value_names)
    cols = agg_row.columns
    for i, label in enumerate(labels):
        fields = [F.lit(v).alias(f"l{j}") for j, v in enumerate(label)]
        fields += [F.col(cols[i * width + k]).alias(value_names[k]) for k in range(width)]
        structs.append(F.struct(*fields))
    exploded = agg_row.select(F.explode(F.array(*structs)).alias("r"))
    return exploded.select("r.*")


def count_rows(df: DataFrame) -> DataFrame:
    """Total rows, as a one-row table."""
    return df.agg(F.count(F.lit(1)).alias("total"))


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column, rows where it is null (zero included): (column_name, failures)."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    out = _stack(agg, [(c,) for c in columns], ["failures"])
    return out.select(F.col("l0").alias("column_name"), F.col("failures").cast("bigint"))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` occurring in more than one row, with their count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("cnt"))
        .where(F.col("cnt") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Distinct non-null values outside ``values`` (exact text), with their row count."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def check_relationship(
    child: DataFrame, column: str, parent: DataFrame, field: str
) -> DataFrame:
    """Distinct non-null child values missing from the parent, with their row count.

    The child is reduced to its distinct values first (a map-side combined
    aggregate), so only one row per value takes part in the anti-join.
    """
    counted = (
        child.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("orphan_rows"))
    )
    keys = parent.select(F.col(field).alias(column)).where(F.col(column).isNotNull()).distinct()
    return counted.join(keys, column, "left_anti")


def direction_out_of_range(column: str) -> Column:
    """True when a bearing is known and below 0 or above 360."""
    c = F.col(column)
    return c.isNotNull() & ((c < 0) | (c > 360))


def check_expression(df: DataFrame, failing: dict[str, Column]) -> DataFrame:
    """Per named predicate, rows where it holds: (column_name, failures).

    ``failing`` maps a label to a predicate that is true on failing rows;
    null predicates count as passing.
    """
    labels = list(failing)
    agg = df.agg(*[F.count_if(F.coalesce(failing[k], F.lit(False))).alias(f"n{i}")
                   for i, k in enumerate(labels)])
    out = _stack(agg, [(k,) for k in labels], ["failures"])
    return out.select(F.col("l0").alias("column_name"), F.col("failures").cast("bigint"))


def check_directions(staging: DataFrame) -> DataFrame:
    """Rows whose wind or peak wind bearing lies outside 0 to 360 degrees."""
    return check_expression(staging, {c: direction_out_of_range(c) for c in DIRECTIONS})


def _row_counts(df: DataFrame, extra: Sequence[tuple[str, Column]] = ()) -> DataFrame:
    """One row: ``total`` rows and ``distinct_rows`` over every column.

    Rows are grouped by all their columns (nulls equal each other) with a
    map-side combined count, then summed; ``extra`` adds (name, predicate)
    row counts computed over the same groups.
    """
    keyed = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    aggs = [
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ]
    aggs += [
        F.coalesce(F.sum(F.when(pred, F.col("_n"))), F.lit(0)).cast("bigint").alias(name)
        for name, pred in extra
    ]
    return keyed.agg(*aggs)


def check_duplicates(df: DataFrame) -> DataFrame:
    """(total, distinct_rows, status): 'warn' when some rows repeat."""
    return _row_counts(df).select(
        "total",
        "distinct_rows",
        F.when(F.col("total") != F.col("distinct_rows"), "warn").otherwise("pass").alias("status"),
    )


def check_null_ratio(df: DataFrame, columns: Sequence[str], threshold: float = 0.2) -> DataFrame:
    """Per column: nulls, total, ratio and 'warn' when the ratio is above ``threshold``.

    One aggregate counts every column; its single row is then spread into
    one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("total")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)]
    per_column = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"))
        for i, c in enumerate(columns)
    ])
    out = df.agg(*aggs).select("total", F.explode(per_column).alias("c")).select(
        "c.column_name",
        F.col("c.nulls").cast("bigint").alias("nulls"),
        F.col("total").cast("bigint").alias("total"),
    )
    ratio = F.try_divide(F.col("nulls").cast("double"), F.col("total").cast("double"))
    return out.select(
        "column_name",
        "nulls",
        "total",
        ratio.alias("ratio"),
        F.when(ratio > threshold, "warn").otherwise("pass").alias("status"),
    )


def schema_findings(df: DataFrame, expected=BRONZE_SCHEMA) -> int:
    """Number of expected columns missing from ``df`` or not of their type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    return sum(1 for f in expected.fields if actual.get(f.name) != f.dataType)


def bronze_checks(bronze: DataFrame, threshold: float = 0.2) -> DataFrame:
    """The bronze table checks as (check, column_name, value, status) rows.

    Row count ('error' when empty; then nothing else is reported),
    repeated rows and null ratios of station and time ('warn'), and the
    31-column schema contract ('warn'). One aggregate computes all counts.
    """
    mismatched = schema_findings(bronze)
    row = _row_counts(
        bronze,
        [("null_station", F.col("station").isNull()), ("null_valid", F.col("valid").isNull())],
    )
    total = F.col("total").cast("double")
    def finding(check, column, value, status):
        return F.struct(
            F.lit(check).alias("check"),
            F.lit(column).cast("string").alias("column_name"),
            value.cast("double").alias("value"),
            status.alias("status"),
        )

    findings = F.array(
        finding("row_count", None, total,
                F.when(F.col("total") > 0, "pass").otherwise("error")),
        finding("duplicates", None, F.col("total") - F.col("distinct_rows"),
                F.when(F.col("total") > F.col("distinct_rows"), "warn").otherwise("pass")),
        finding("schema", None, F.lit(float(mismatched)), F.lit("warn" if mismatched else "pass")),
        *[finding("null_ratio", name, F.try_divide(f"null_{name}", total),
                  F.when(F.try_divide(f"null_{name}", total) > threshold, "warn").otherwise("pass"))
          for name in ("station", "valid")],
    )
    # An empty table reports only its row count.
    kept = F.when(F.col("total") > 0, findings).otherwise(F.slice(findings, 1, 1))
    return row.select(F.explode(kept).alias("f")).select(
        F.col("f.check").alias("check"),
        F.col("f.column_name").alias("column_name"),
        F.col("f.value").cast("double").alias("value"),
        F.col("f.status").alias("status"),
    )


def fact_rules_report(
    silver: DataFrame,
    dim_station: DataFrame,
    dim_sky: DataFrame,
    dim_weather: DataFrame,
    accepted_codes: Iterable[str] = ACCEPTED_SKY_CODES,
) -> DataFrame:
    """The fact table's 18 declared tests as (test, column_name, condition, failures, severity, status).

    Nulls pass every test but not_null. The station relationship has
    severity 'error', the rest 'warn'; status is 'pass' when nothing fails.
    """
    codes = list(accepted_codes)
    code_text = ",".join(codes)
    row_rules: list[tuple[str, str, str | None, Column]] = []
    for c in ("observation_id", "station", "observation_time"):
        row_rules.append(("not_null", c, None, F.col(c).isNull()))
    for c in DIRECTIONS:
        row_rules.append(("expression", c, "> 0", F.col(c).isNotNull() & ~(F.col(c) > 0)))
        row_rules.append(("expression", c, "<= 360", F.col(c).isNotNull() & ~(F.col(c) <= 360)))
    for c in COVERAGES:
        row_rules.append(
            ("accepted_values", c, code_text, F.col(c).isNotNull() & ~F.col(c).isin(codes))
        )
    agg = silver.agg(*[F.count_if(p).alias(f"n{i}") for i, (_, _, _, p) in enumerate(row_rules)])
    rows = _stack(agg, [(t, c, cond) for t, c, cond, _ in row_rules], ["failures"]).select(
        F.col("l0").alias("test"),
        F.col("l1").alias("column_name"),
        F.col("l2").cast("string").alias("condition"),
        F.col("failures").cast("bigint"),
    )

    dup = check_unique(silver, "observation_id").agg(
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("failures")
    )
    parts = [rows, dup.select(
        F.lit("unique").alias("test"), F.lit("observation_id").alias("column_name"),
        F.lit(None).cast("string").alias("condition"), "failures")]

    relations = [("station", dim_station, "station", "dim_station.station")]
    relations += [(c, dim_sky, "sky_level_coverage", "dim_sky_coverage.sky_level_coverage")
                  for c in COVERAGES]
    relations.append(
        ("present_weather_code", dim_weather, "weather_code", "dim_weather_code.weather_code")
    )
    for column, parent, field, label in relations:
        orphans = check_relationship(silver, column, parent, field).agg(
            F.coalesce(F.sum("orphan_rows"), F.lit(0)).cast("bigint").alias("failures")
        )
        parts.append(orphans.select(
            F.lit("relationships").alias("test"), F.lit(column).alias("column_name"),
            F.lit(label).alias("condition"), "failures"))

    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    severity = F.when(
        (F.col("test") == "relationships") & (F.col("column_name") == "station"), "error"
    ).otherwise("warn")
    return report.select(
        "test", "column_name", "condition", "failures",
        severity.alias("severity"),
        F.when(F.col("failures") == 0, "pass").otherwise(severity).alias("status"),
    )


@dataclass(frozen=True)
class ModelTest:
    """One declared test: ``condition`` is a comparison ('>= 0') or a list of accepted values ('FEW,OVC')."""

    model: str
    test: str
    column: str
    condition: str | None = None

    def failing(self) -> Column:
        """True on rows that fail; uniqueness is judged on groups instead."""
        value = F.col(self.column)
        match self.test:
            case "not_null":
                return value.isNull()
            case "expression":
                return value.isNotNull() & ~F.expr(f"`{self.column}` {self.condition}")
            case "accepted_values":
                return value.isNotNull() & ~value.isin(self.condition.split(","))
        raise ValueError(f"unknown test {self.test}")


def _tests(model: str, tests: str, *columns: str) -> list[ModelTest]:
    return [ModelTest(model, test, column) for column in columns for test in tests.split()]


# The tests declared for staging, the dimensions and the station aggregates.
MODEL_TESTS: list[ModelTest] = [
    *_tests("staging_build", "unique not_null", "observation_id"),
    *_tests("staging_build", "not_null", "station", "observation_time"),
    *[ModelTest("staging_build", "expression", c, limit) for c in DIRECTIONS for limit in (">= 0", "<= 360")],
    ModelTest("staging_build", "accepted_values", "sky_level_1_coverage", ",".join(ACCEPTED_SKY_CODES)),
    *_tests("station_means", "unique not_null", "station"),
    *_tests("dim_station", "unique not_null", "station"),
    *_tests("dim_station", "not_null", "lat", "lon"),
    *_tests("station_summary", "unique not_null", "station"),
    *_tests("station_summary", "not_null", "lat", "lon"),
    *_tests("dim_sky_coverage", "unique not_null", "sky_level_coverage"),
    *_tests("dim_weather_code", "unique not_null", "weather_code"),
    *_tests("dim_date", "unique not_null", "date_day"),
    *_tests("dim_date", "not_null", "year", "month", "week_of_year", "is_weekend"),
    *_tests("weather_code_counts", "not_null", "station", "present_weather_code"),
    *_tests("wind_direction_counts", "not_null", "station", "wind_direction"),
    *_tests("sky_coverage_counts", "not_null", "station", "sky_level_1_coverage"),
]


def run_model_tests(models: Mapping[str, DataFrame], tests: Iterable[ModelTest] = tuple(MODEL_TESTS)) -> DataFrame:
    """One row per test: (model, test, column_name, condition, failures, severity, status).

    All tests of a model are one aggregate over it. Where a column has to be
    unique, rows are first counted by its values, with the failures of the other
    tests beside them; the second column to be unique in one model costs
    another pass. Nulls fail only not_null; for unique, every row of a repeated
    value fails. Failures are warnings.
    """
    by_model: dict[str, list[ModelTest]] = {}
    for test in tests:
        by_model.setdefault(test.model, []).append(test)
    reports = []
    for model, declared in by_model.items():
        keys = [t for t in declared if t.test == "unique"]
        by_row = [t for t in declared if t.test != "unique"]
        for key in keys or [None]:
            rows = [F.count_if(t.failing()).alias(f"n{i}") for i, t in enumerate(by_row)]
            counted = models[model].groupBy(*[F.col(key.column).alias("key")] if key else []).agg(F.count("*").alias("rows"), *rows)
            sums = [F.coalesce(F.sum(f"n{i}"), F.lit(0)).alias(f"n{i}") for i in range(len(by_row))]
            if key:
                repeated = F.when(F.col("key").isNotNull() & (F.col("rows") > 1), F.col("rows"))
                sums.append(F.coalesce(F.sum(repeated), F.lit(0)).alias("repeated"))
            labels = [(t.model, t.test, t.column, t.condition) for t in [*by_row, *([key] if key else [])]]
            reports.append(_stack(counted.agg(*sums), labels, ["failures"]))
            by_row = []
    return reduce(DataFrame.unionByName, reports).select(
        F.col("l0").alias("model"), F.col("l1").alias("test"), F.col("l2").alias("column_name"),
        F.col("l3").cast("string").alias("condition"), F.col("failures").cast("bigint"), F.lit("warn").alias("severity"),
        F.when(F.col("failures") == 0, "pass").otherwise("warn").alias("status"))


class QualityError(RuntimeError):
    """An error-severity data test failed."""


def enforce(report: DataFrame) -> DataFrame:
    """Raise ``QualityError`` when a report row has status 'error'; else return it."""
    failed = report.where(F.col("status") == "error").collect()
    if failed:
        names = ", ".join(f"{r['test']}({r['column_name']})" for r in failed)
        raise QualityError(f"error-severity data tests failed: {names}")
    return report
