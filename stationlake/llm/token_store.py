"""Storing documents as token ids in binary shards, with an index by document.

Documents are sorted by id, encoded, closed by an end id and appended to shard
files that hold nothing but ids as little-endian integers. An index maps each
document key to its shard, offset and length; it is split into files by key
hash, each with a minimal perfect hash of its own.

Files get a new name in each task attempt, and tables of what was written name
only those of attempts that succeeded, so tasks may be repeated at any time.

A null text is empty and consists of the end id. Documents without an id come
last. Rows with the same id are told apart by their copy number, in order of
their texts. Extra columns are ignored. An empty table gives no files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.llm.storing import stored
from stationlake.llm.tokenizing import read_tokenizer, tokenizer_file, word_encoder
from stationlake.session import run_folder
from stationlake.sources.tables import read_table

SHARD_BYTES = 8_000_000
INDEX_KEYS = 50_000
NO_ID = -(1 << 63)  # stands for a missing document id in the index

LOCATION = "doc_id long, part int, shard string, row long, offset long, length long"


def write_file(folder: str, name: str, data: bytes) -> str:
    """Write a new file to any store that the cluster shares, and return its path."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/{name}") as out:
        out.write(data)
    return f"{folder}/{name}"


def read_file(path: str) -> bytes:
    store, inner = fs.FileSystem.from_uri(path)
    with store.open_input_stream(inner) as file:
        return file.read()


@dataclass(frozen=True)
class TokenStore:
    """The files of one run: ``documents`` locates every document, ``index`` lists the index files."""

    documents: DataFrame
    index: DataFrame
    buckets: int
    bytes_per_id: int


def _shard_writer(folder: str, definition: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, encoder = TaskContext.get().partitionId(), word_encoder(definition)
        end = np.array([end_id], encoder.dtype).tobytes()
        ids, payload, filled, row = [], [], 0, 0

        def flush() -> pa.RecordBatch:
            lengths = np.fromiter(map(len, payload), np.int64, len(payload)) // len(end)
            path = write_file(folder, f"ids-{part:05}-{uuid.uuid4().hex}.bin", b"".join(payload))
            n = len(ids)
            return pa.record_batch({
                "doc_id": pa.array(ids, pa.int64()), "part": pa.array([part] * n, pa.int32()),
                "shard": pa.array([path] * n), "row": pa.array(range(row, row + n), pa.int64()),
                "offset": pa.array(np.cumsum(lengths) - lengths), "length": pa.array(lengths),
            })

        for batch in batches:
            pa.default_memory_pool().release_unused()  # of the batches before
            for doc_id, encoded in zip(batch.column("doc_id").to_pylist(), encoder.encode_all(batch.column("text"))):
                ids.append(doc_id)
                payload.append(encoded + end)
                filled += len(payload[-1])
                if filled >= SHARD_BYTES:
                    yield flush()
                    row += len(ids)
                    ids, payload, filled = [], [], 0
        if ids:
            yield flush()

    return write


def _index_writer(folder: str) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def write(keys: pd.DataFrame) -> pd.DataFrame:
        from stationlake.llm.keyed_index import KeyedIndex

        bucket = int(keys["bucket"].iloc[0])
        shards, shard = np.unique(keys["shard"].to_numpy(str), return_inverse=True)
        values = {name: keys[name].to_numpy(np.int64) for name in ("offset", "length", "start")} | {"shard": shard}
        index = KeyedIndex.build(keys["id"].to_numpy(np.int64), keys["copy"].to_numpy(np.int64), values)
        path = write_file(folder, f"index-{bucket:07}-{uuid.uuid4().hex}.npz", index.to_bytes())
        return pd.DataFrame({"bucket": [bucket], "file": [path], "shards": [shards.tolist()]})

    return write


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("id", "copy"), F.lit(buckets)).alias("bucket")


def write_token_store(
    documents: DataFrame, tokenizer_path: str | None = None, end_id: int = 0, folder: str | None = None
) -> TokenStore:
    """Encode all documents into shards in order of their ids, and index them."""
    spark = documents.sparkSession
    folder = folder or run_folder(spark, "token-ids")
    definition = read_tokenizer(tokenizer_path or tokenizer_file())
    # Ids may repeat; texts decide between rows that share one, also where partitions part.
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text"), F.col("text")]
    rows = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order[:2]).sortWithinPartitions(*order)
    written = stored(rows.mapInArrow(_shard_writer(folder, definition, end_id), LOCATION), "token-documents")

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = written.groupBy("part").agg(F.sum("length").alias("ids"), F.count("*").alias("rows")).select(
        "part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("ids", "rows")]
    )
    # Within a part, documents follow each other, shard by shard.
    shards = written.groupBy("part", "shard").agg(F.min("row").alias("first"), F.sum("length").alias("ids"))
    in_part = Window.partitionBy("part").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("ids").over(in_part), F.lit(0)).alias("shard_before"))
    placed = written.join(parts, "part").join(shards, "shard").select(
        F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "shard", "offset", "length",
        (F.col("ids_before") + F.col("shard_before") + F.col("offset")).alias("start"),
        (F.col("rows_before") + F.col("row")).alias("place"),
    )
    first = placed.groupBy("id").agg(F.min("place").alias("first"))
    keyed = stored(placed.join(first, "id").withColumn("copy", F.col("place") - F.col("first")).drop("first", "place"), "token-keys")
    buckets = keyed.count() // INDEX_KEYS + 1
    index = keyed.withColumn("bucket", _bucket(buckets)).groupBy("bucket").applyInPandas(
        _index_writer(folder), "bucket long, file string, shards array<string>"
    )
    width = word_encoder(definition).dtype.itemsize
    return TokenStore(keyed, stored(index, "token-index"), buckets, width)


def locate(store: TokenStore, keys: DataFrame) -> DataFrame:
    """Look up keys (``id``, ``copy``) in the index: ``shard``, ``offset``, ``length`` and ``start`` of those known."""

    def look_up(keys: pd.DataFrame, files: pd.DataFrame) -> pd.DataFrame:
        from stationlake.llm.keyed_index import KeyedIndex

        index = KeyedIndex.from_bytes(read_file(files["file"].iloc[0]))
        ids, copies = keys["id"].to_numpy(np.int64), keys["copy"].to_numpy(np.int64)
        known, found = index.find(ids, copies)
        shards = np.array(list(files["shards"].iloc[0]), object)
        return pd.DataFrame({"id": ids[known], "copy": copies[known]} | found | {"shard": shards[found["shard"]]})

    return (
        keys.withColumn("bucket", _bucket(store.buckets)).groupBy("bucket")
        .cogroup(store.index.groupBy("bucket"))
        .applyInPandas(look_up, "id long, copy long, shard string, offset long, length long, start long")
    )


def read_documents(store: TokenStore, keys: DataFrame) -> DataFrame:
    """The ids of documents, found through the index: ``id``, ``copy``, ``start``, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian 32-bit integers, however wide they are in the shards.
    """
    width = store.bytes_per_id

    def read(located: pd.DataFrame) -> pd.DataFrame:
        data = np.frombuffer(read_file(located["shard"].iloc[0]), f"<u{width}")
        ids = [
            data[offset:offset + length].astype("<u4").tobytes()
            for offset, length in zip(located["offset"], located["length"])
        ]
        return located[["id", "copy", "start"]].assign(n_tokens=located["length"], ids=ids)

    return locate(store, keys).groupBy("shard").applyInPandas(
        read, "id long, copy long, start long, n_tokens long, ids binary"
    )


def checksums(documents: DataFrame) -> DataFrame:
    """``ids_crc32``, the checksum of each document's ids, in place of ``ids``.

    Spark computes it itself. A second Python step behind the one that reads
    shards would double the Python workers of every executor, and each of them
    would come to keep words and their ids.
    """
    return documents.select(
        F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def tokenized(documents: DataFrame) -> DataFrame:
    """Store ``documents`` as token ids, read all of them back by key, and sum them up."""
    store = write_token_store(documents)
    keys = documents.groupBy(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id")).agg(F.count("*").alias("n"))
    keys = keys.select("id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("copy"))
    return checksums(read_documents(store, keys))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Place, number and checksum of the token ids of every row of ``documents``."""
    return tokenized(read_table(spark, root, "documents"))
