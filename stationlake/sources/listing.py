"""Listing a landing folder as the table the raw-file audit reads.

File names, sizes and times come from the Hadoop file system listing, the
same metadata Spark gathers when it plans a scan. Footers are read in
parallel inside Spark tasks: each task opens its share of files with
PyArrow and records the stored column list, or null when the file is empty
or its footer cannot be read. A bad file never fails the listing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING_SCHEMA = (
    "file_name string, path string, size_bytes bigint, modified_at timestamp, "
    "footer array<struct<name: string, type: string>>"
)


def _read_footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pyarrow.parquet as pq
    from pyarrow import fs as pafs

    for batch in batches:
        footers = []
        for path, size, name in zip(batch["path"], batch["size_bytes"], batch["file_name"]):
            footer = None
            if size and name.endswith(".parquet"):
                try:
                    filesystem, inner = pafs.FileSystem.from_uri(path)
                    with filesystem.open_input_file(inner) as fh:
                        schema = pq.read_schema(fh)
                    footer = [{"name": f.name, "type": str(f.type)} for f in schema]
                except Exception:
                    footer = None
            footers.append(footer)
        out = batch.copy()
        out["footer"] = footers
        yield out


def list_landing_folder(spark: SparkSession, path: str, parallelism: int = 8) -> DataFrame:
    """(file_name, path, size_bytes, modified_at, footer) for every file under ``path``."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(root, True)
    rows = []
    while files.hasNext():
        st = files.next()
        p = st.getPath()
        rows.append((p.getName(), p.toUri().toString(), st.getLen(), st.getModificationTime()))
    listed = spark.createDataFrame(
        rows, "file_name string, path string, size_bytes bigint, modified_ms bigint"
    ).select(
        "file_name", "path", "size_bytes",
        F.timestamp_millis("modified_ms").alias("modified_at"),
        F.lit(None).cast("array<struct<name: string, type: string>>").alias("footer"),
    )
    return listed.repartition(parallelism).mapInPandas(_read_footers, LISTING_SCHEMA)
