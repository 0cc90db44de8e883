"""Audit of the raw landing folder.

The folder is described by a listing table with one row per file:
``file_name``, ``size_bytes`` and ``footer`` (the stored column list as
``array<struct<name, type>>``, null when the footer cannot be read). The
observation rows carry the ``source_file`` they came from.

Findings are data; a bad file never aborts the audit. Per-file row counts
and missing-value counts come from one aggregate over the observations,
and schema comparison works on the footer arrays row by row, with the
reference footer (one file's column list) applied to every row as a
literal rather than through a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.schema import MISSING_MARKER, RAW_COLUMNS


def _string(value=None):
    return F.lit(value).cast("string")


def file_audit(listing: DataFrame) -> DataFrame:
    """Status of each ``.parquet`` file: 'empty', 'unreadable' or 'ok'.

    Only names ending in ``.parquet`` (exact case) are audited. When there
    is none, the single row has status 'no_files' and null name and size.
    """
    files = listing.where(F.col("file_name").endswith(".parquet"))
    audited = files.select(
        "file_name",
        F.col("size_bytes").cast("bigint").alias("size_bytes"),
        F.when(F.col("size_bytes") == 0, "empty")
        .when(F.col("footer").isNull(), "unreadable")
        .otherwise("ok")
        .alias("status"),
    )
    # The 'no_files' row comes from a one-row aggregate of the same listing,
    # kept only when the count is zero.
    none = files.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 0).select(
        _string().alias("file_name"),
        F.lit(None).cast("bigint").alias("size_bytes"),
        F.lit("no_files").alias("status"),
    )
    return audited.unionByName(none)


def file_row_counts(audit: DataFrame, rows: DataFrame, file_column: str = "source_file") -> DataFrame:
    """Rows per readable file (0 when none), and whether it is empty."""
    counts = rows.groupBy(F.col(file_column).alias("file_name")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    ok = audit.where(F.col("status") == "ok").select("file_name")
    joined = ok.join(counts, "file_name", "left")
    n = F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint")
    return joined.select("file_name", n.alias("row_count"), (n == 0).alias("is_empty"))


def missing_profile(
    row_counts: DataFrame,
    rows: DataFrame,
    columns: Sequence[str] = RAW_COLUMNS,
    file_column: str = "source_file",
    marker: str = MISSING_MARKER,
) -> DataFrame:
    """Per non-empty file and column: values that are null or exactly ``marker``.

    One aggregate counts every column for every file; the wide result is
    then turned into one row per (file, column).
    """
    counts = rows.groupBy(F.col(file_column).alias("file_name")).agg(
        *[
            F.count_if(F.col(c).isNull() | (F.col(c) == F.lit(marker))).alias(f"m{i}")
            for i, c in enumerate(columns)
        ]
    )
    long = counts.select(
        "file_name",
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing"))
                for i, c in enumerate(columns)
            ])
        ).alias("p"),
    ).select("file_name", "p.column_name", "p.missing")
    files = row_counts.where(F.col("row_count") > 0).select("file_name", "row_count")
    return files.join(long, "file_name", "inner").select(
        "file_name",
        "column_name",
        F.col("missing").cast("bigint").alias("missing"),
        F.col("row_count").alias("total"),
        (F.col("missing") / F.col("row_count")).alias("ratio"),
    )


def schema_drift(row_counts: DataFrame, listing: DataFrame) -> DataFrame:
    """Columns added, missing, retyped or reordered relative to a reference file.

    The reference is the non-empty readable file with the smallest name.
    For every other such file: 'only_in_reference', 'only_in_current' and
    'type_mismatch' per column (exact names and types); when none applies
    but the name order differs, one 'order_differs' row with no column.
    """
    files = row_counts.where(F.col("row_count") > 0).join(
        listing.select("file_name", "footer"), "file_name", "inner"
    )
    # The reference is one file's column list (a few dozen names), read once
    # on the driver and applied to every file as a literal.
    first = files.agg(F.min_by("footer", "file_name").alias("f"), F.min("file_name").alias("n")).first()
    if first is None or first["n"] is None:
        return files.select("file_name", _string().alias("column_name"), _string().alias("finding")).limit(0)
    ref_name = F.lit(first["n"])
    ref = F.array(*[
        F.struct(F.lit(f["name"]).alias("name"), F.lit(f["type"]).alias("type"))
        for f in first["f"]
    ]) if first["f"] else F.array().cast("array<struct<name:string,type:string>>")
    cur = F.col("footer")

    def names(arr):
        return F.transform(arr, lambda f: f["name"])

    only_ref = F.filter(ref, lambda r: ~F.exists(cur, lambda c: c["name"] == r["name"]))
    only_cur = F.filter(cur, lambda c: ~F.exists(ref, lambda r: r["name"] == c["name"]))
    retyped = F.filter(
        cur, lambda c: F.exists(ref, lambda r: (r["name"] == c["name"]) & (r["type"] != c["type"]))
    )

    def tagged(arr, finding):
        return F.transform(
            arr,
            lambda f: F.struct(f["name"].alias("column_name"), F.lit(finding).alias("finding")),
        )

    found = F.concat(
        tagged(only_ref, "only_in_reference"),
        tagged(only_cur, "only_in_current"),
        tagged(retyped, "type_mismatch"),
    )
    reorder = F.array(F.struct(_string().alias("column_name"), F.lit("order_differs").alias("finding")))
    per_file = F.when(F.size(found) > 0, found).when(names(cur) != names(ref), reorder).otherwise(
        F.array().cast("array<struct<column_name:string,finding:string>>")
    )
    return (
        files.where(F.col("file_name") != ref_name)
        .select("file_name", F.explode(per_file).alias("d"))
        .select("file_name", "d.column_name", "d.finding")
    )


def check_schema_contract(
    audit: DataFrame, listing: DataFrame, columns: Sequence[str] = RAW_COLUMNS
) -> DataFrame:
    """Per readable file, contract columns missing from its footer or not text.

    One row per finding: 'missing' (actual_type null) or 'mistyped' (the
    stored type). Extra columns and column order are ignored.
    """
    files = audit.where(F.col("status") == "ok").select("file_name").join(
        listing.select("file_name", "footer"), "file_name", "inner"
    )
    expected = F.array(*[F.lit(c) for c in columns])

    def stored_type(name):
        matches = F.filter(F.col("footer"), lambda f: f["name"] == name)
        return F.when(F.size(matches) > 0, matches[0]["type"])

    per_file = F.transform(
        expected,
        lambda name: F.struct(
            name.alias("column_name"),
            F.when(F.size(F.filter(F.col("footer"), lambda f: f["name"] == name)) == 0, "missing")
            .when(stored_type(name) != "string", "mistyped")
            .alias("finding"),
            stored_type(name).alias("actual_type"),
        ),
    )
    return (
        files.select("file_name", F.explode(per_file).alias("c"))
        .where(F.col("c.finding").isNotNull())
        .select("file_name", "c.column_name", "c.finding", "c.actual_type")
    )


def validate_raw_files(
    audit: DataFrame, row_counts: DataFrame, profile: DataFrame, drift: DataFrame
) -> DataFrame:
    """All raw-folder findings in one table: (file_name, check, column_name, value).

    Non-ok audit statuses, files without rows ('zero_rows'), every
    missing-value ratio ('missing_ratio') and every schema-drift finding.
    When the folder holds no Parquet file at all, the only row is 'no_files'.
    """
    bad = audit.where(F.col("status") != "ok").select(
        "file_name", F.col("status").alias("check"), _string().alias("column_name"),
        F.lit(None).cast("double").alias("value"),
    )
    empty = row_counts.where(F.col("is_empty")).select(
        "file_name", F.lit("zero_rows").alias("check"), _string().alias("column_name"),
        F.lit(0.0).alias("value"),
    )
    ratios = profile.select(
        "file_name", F.lit("missing_ratio").alias("check"), "column_name",
        F.col("ratio").cast("double").alias("value"),
    )
    drifted = drift.select(
        "file_name", F.col("finding").alias("check"), "column_name",
        F.lit(None).cast("double").alias("value"),
    )
    return bad.unionByName(empty).unionByName(ratios).unionByName(drifted)
