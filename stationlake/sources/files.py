"""Writing Parquet files at paths that the data names, one file each.

Spark's own writers choose file names and put partition values into folder
names. Here each task streams the rows of a path into the file at that path, so
other tools find it where they expect it. A task that is repeated writes the
same paths again and leaves nothing else behind.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class _OpenFile:
    """The file that a task is writing."""

    def __init__(self, folder: str, path: str, schema: pa.Schema) -> None:
        store, inner = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{inner}/{path}".rpartition("/")[0], recursive=True)
        self.path, self.rows = path, 0
        self.stream = store.open_output_stream(f"{inner}/{path}")
        self.writer = pq.ParquetWriter(self.stream, schema)

    def write(self, rows: pa.RecordBatch) -> None:
        self.writer.write_batch(rows)
        self.rows += rows.num_rows

    def close(self) -> pa.RecordBatch:
        self.writer.close()
        self.stream.close()
        return pa.record_batch({"path": [self.path], "rows": pa.array([self.rows], pa.int64())})


def write_files(
    rows: DataFrame, folder: str, path: str, also: DataFrame | None = None, order: Sequence[str] = ()
) -> DataFrame:
    """Write each row into the Parquet file that its column ``path`` names below ``folder``.

    ``also`` lists further paths, in a column of that name: where no row belongs
    to one, an empty file is written. Rows are sorted by ``order`` in their file.
    Returns ``path`` and ``rows`` of every file; the files are written when that
    is computed. ``folder`` is an absolute path or address on shared storage.
    """
    marked = rows.withColumn("_is_row", F.lit(True))
    if also is not None:
        marked = marked.unionByName(also.select(path, F.lit(False).alias("_is_row")), allowMissingColumns=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = None
        for batch in batches:
            if not batch.num_rows:
                continue
            names = np.array(batch.column(path).to_pylist(), object)
            content = batch.drop_columns([path, "_is_row"])
            starts = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1).tolist(), len(names)]
            for start, end in zip(starts, starts[1:]):
                if file is None or file.path != names[start]:
                    if file:
                        yield file.close()
                    file = _OpenFile(folder, names[start], content.schema)
                kept = batch.column("_is_row").slice(start, end - start)
                file.write(content.slice(start, end - start).filter(kept))
        if file:
            yield file.close()

    return marked.repartition(path).sortWithinPartitions(path, *order).mapInArrow(write, "path string, rows long")
