"""Published versions of tables, which any session can read and no later load changes.

A version is one small file that names the folders its tables consist of. The
file is written under another name and then renamed, so a reader finds a whole
version or none. Folders are only ever added, which keeps earlier versions as
they were; a version costs no copy of what it shares with the one before.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stationlake.schema import OBSERVATION_SCHEMA
from stationlake.sources.sinks import subfolders


@dataclass(frozen=True)
class Version:
    """``tables`` maps each table's name to its folders; ``label`` says what the version added."""

    number: int
    label: str | None
    tables: dict[str, list[str]]


def publish(spark: SparkSession, root: str, number: int, label: str | None, tables: dict[str, list[str]]) -> bool:
    """Make a version readable under ``root``. Returns whether it is new: a published one is never replaced."""
    jvm = spark.sparkContext._jvm
    final = jvm.org.apache.hadoop.fs.Path(f"{root}/versions/{number:08}.json")
    draft = jvm.org.apache.hadoop.fs.Path(f"{root}/drafts/{uuid.uuid4().hex}.json")
    store = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.exists(final):
        return False
    store.mkdirs(final.getParent())
    out = store.create(draft)
    out.write(bytearray(json.dumps({"number": number, "label": label, "tables": tables}).encode()))
    out.close()
    return store.rename(draft, final)


def published(spark: SparkSession, root: str) -> list[Version]:
    """All versions under ``root``, oldest first."""
    if not subfolders(spark, f"{root}/versions"):
        return []
    found = spark.read.text(f"{root}/versions", wholetext=True).collect()
    return sorted((Version(**json.loads(row.value)) for row in found), key=lambda v: v.number)


def read_version(spark: SparkSession, root: str, table: str, number: int | None = None) -> DataFrame:
    """A table as of version ``number``, by default the newest."""
    chosen = [v for v in published(spark, root) if number in (None, v.number)]
    if not chosen:
        raise ValueError(f"no version {'' if number is None else number} under {root}")
    reader = spark.read.schema(OBSERVATION_SCHEMA) if table == "silver" else spark.read
    return reduce(DataFrame.unionByName, [reader.parquet(folder) for folder in chosen[-1].tables[table]])
