"""Removing long passages that occur earlier in the corpus, in the same or another document.

A byte goes if some ``WIDTH``-byte string around it also starts earlier. Equal
strings are brought together without shipping all suffixes:

1. Every string of that length has an anchor, the piece inside it with the
   smallest hash. Equal strings have equal anchors at the same offset, so only
   stretches around anchors that occur more than once are looked at.
2. A stretch that repeats an earlier one as a whole is repeated throughout.
3. Of the different stretches around one anchor, the first of each goes into a
   collection Burrows-Wheeler transform, which finds the strings they share.
   Those that agree with no other beyond the anchor are left out of it.

Documents are ordered by id, those without an id last; among texts with one id
a hash decides. Rows alike in id and text are the same document and all get
its result. Null texts are empty. Texts are whole UTF-8 strings as bytes, and
a removed run may end inside a character. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.llm.collection_bwt import equal_windows
from stationlake.llm.storing import stored
from stationlake.sources.tables import read_table

WIDTH = 100
ANCHOR = 32  # bytes of an anchor
PIECE = 4_000_000  # bytes looked at together
BUCKET = 8_000  # stretches transformed together, on average
CROWD = 100_000  # stretches around one anchor that a single task takes

NO_ID = (1 << 63) - 1
SPREAD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)  # odd factors of a hash
# A stretch's place holds its start, the offset of its anchor, and in the lowest bits how many strings follow the first.
MORE = 8
OFFSET = 8
HALF = (WIDTH - ANCHOR) // 2  # every string holds its anchor and at least so many bytes on one side of it


def _documents(documents: DataFrame) -> DataFrame:
    """``documents`` with a hash of the text, ``twin``, that tells those with one id apart."""
    return documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("twin"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def _hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from each position on."""
    values = np.random.default_rng(5).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    found, base, step = values[text], 0x9E3779B97F4A7C15, 1
    while step < ANCHOR:
        found = found[:-step] * np.uint64(base) + found[step:]
        base, step = base * base % (1 << 64), 2 * step
    found = (found ^ (found >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return found ^ (found >> np.uint64(29))


def _stretches(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and positions of anchors in ``text``, with the first and last string that each stands for.

    ``ends`` holds for each byte where its document ends.
    """
    hashes = _hashes(text)
    place = np.uint64((1 << 31) - 1)
    # Of equal hashes the leftmost counts, wherever the string lies.
    lowest = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)
    reach, step = WIDTH - ANCHOR + 1, 1
    while 2 * step <= reach:
        lowest, step = np.minimum(lowest[:-step], lowest[step:]), 2 * step
    rest = reach - step
    lowest = np.minimum(lowest[:len(lowest) - rest], lowest[rest:])
    start = np.flatnonzero(np.arange(len(lowest)) + WIDTH <= ends[:len(lowest)])
    anchor = (lowest[start] & place).astype(np.int64)
    new = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])[:len(anchor)]
    return hashes[anchor[new]], anchor[new], start[new], start[np.r_[new[1:], len(start)] - 1][:len(new)]


def _pieces(ids: list[int], twins: list[int], texts: pa.Array) -> Iterator[tuple[np.ndarray, bytes, np.ndarray]]:
    """Texts put together into pieces of bounded size: id, twin and offset of each part, the bytes, the parts' ends.

    Parts of a long text overlap, so that each string lies in just one of them.
    """
    parts, data, filled = [], [], 0
    for doc_id, twin, text in zip(ids, twins, texts):
        text = text.as_py().encode()
        for at in range(0, max(len(text) - WIDTH + 1, 0), PIECE):
            part = text[at:at + PIECE + WIDTH - 1]
            parts.append((doc_id, twin, at))
            data.append(part)
            filled += len(part)
            if filled >= PIECE:
                yield np.array(parts), b"".join(data), np.cumsum([*map(len, data)])
                parts, data, filled = [], [], 0
    if parts:
        yield np.array(parts), b"".join(data), np.cumsum([*map(len, data)])


def _known_repeats(content: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Stretches with a smaller place, given by columns of ``places``, among those of equal content."""
    order = np.argsort(content, kind="stable")
    equal = content[order][1:] == content[order][:-1]
    rows = order[np.r_[False, equal] | np.r_[equal, False]] if len(order) else order
    rows = rows[np.lexsort((*places[rows].T[::-1], content[rows]))]
    new = np.r_[True, content[rows][1:] != content[rows][:-1]][:len(rows)]
    first = rows[np.flatnonzero(new)[np.cumsum(new) - 1]]
    return rows[(places[rows] != places[first]).any(axis=1)]


def _find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for parts, data, part_ends in _pieces(batch.column("id").to_pylist(), batch.column("twin").to_pylist(), batch.column("text")):
            ends = np.repeat(part_ends, np.diff(part_ends, prepend=0))
            anchors, position, first, last = _stretches(np.frombuffer(data, np.uint8), ends)
            owner = np.searchsorted(part_ends, first, "right")
            content = np.fromiter(
                (xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(first.tolist(), (last + WIDTH).tolist())), np.uint64, len(first))
            start = first - (part_ends[owner] - np.diff(part_ends, prepend=0)[owner]) + parts[owner, 2]
            places = np.column_stack([parts[owner, :2], (start << OFFSET | position - first) << MORE | last - first])
            # Repeats seen already go anywhere, so a common passage doesn't send all its copies to one task.
            known = _known_repeats(content, places)
            spread = places[known].view(np.uint64) * SPREAD
            anchors[known] = spread[:, 0] ^ spread[:, 1] ^ spread[:, 2]
            hidden = np.zeros(len(content), bool)
            hidden[known] = True
            yield pa.record_batch({
                "anchor": anchors.view(np.int64), "content": pa.array(content.view(np.int64), mask=hidden),
                "id": places[:, 0], "twin": places[:, 1], "place": places[:, 2],
            })


def _repeated(stretches: DataFrame) -> DataFrame:
    """Stretches that share their anchor: whole repeats, and the first ones of anchors with different stretches.

    Those without ``content`` are known to be whole repeats.
    """
    anchor = Window.partitionBy("anchor")
    same = Window.partitionBy("anchor", "content").orderBy("id", "twin", "place")
    return (
        stretches.withColumn("whole", F.col("content").isNull() | (F.rank().over(same) > 1))
        .withColumn("varied", F.min("content").over(anchor) != F.max("content").over(anchor))
        .withColumn("crowd", F.when(F.col("varied"), F.count_if(~F.col("whole")).over(anchor)))
        .where("whole OR varied")
        .select("anchor", "id", "twin", "place", "whole", "crowd")
    )


def _start() -> Column:
    return F.shiftright("place", OFFSET + MORE)


def _last() -> Column:
    return _start() + F.col("place").bitwiseAND((1 << MORE) - 1)


def _cut_stretches(crowd: int):
    """Texts of stretches; those of crowded anchors string by string, each under its own hash."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, twin, text, wanted in zip(*(batch.column(c) for c in ("id", "twin", "text", "wanted"))):
                data, rows = text.as_py().encode(), []
                for s in wanted.as_py():
                    start, more = s["place"] >> OFFSET + MORE, s["place"] & (1 << MORE) - 1
                    if s["crowd"] <= crowd:
                        offset = s["place"] >> MORE & (1 << OFFSET) - 1
                        rows.append((s["anchor"], start, offset, data[start:start + more + WIDTH], False))
                    else:
                        strings = [(at, data[at:at + WIDTH]) for at in range(start, start + more + 1)]
                        rows += [(xxhash.xxh3_64_intdigest(x) - (1 << 63), at, 0, x, True) for at, x in strings]
                anchor, start, offset, data, alone = zip(*rows)
                yield pa.record_batch({
                    "anchor": pa.array(anchor, pa.int64()), "id": pa.array([doc_id.as_py()] * len(rows), pa.int64()),
                    "twin": pa.array([twin.as_py()] * len(rows), pa.int64()), "start": pa.array(start, pa.int64()), "offset": pa.array(offset, pa.int64()),
                    "data": pa.array(data, pa.binary()), "alone": pa.array(alone),
                })

    return cut


def _comparable(rows: pd.DataFrame) -> np.ndarray:
    """Stretches that agree with another in the anchor and ``HALF`` bytes beside it; no others can share a string."""
    offset, size = rows["offset"].to_numpy(), rows["data"].map(len).to_numpy()
    pairs = list(zip(rows["data"], offset.tolist()))
    before = pd.Series([data[max(at - HALF, 0):at + ANCHOR] for data, at in pairs], dtype=object).duplicated(keep=False).to_numpy()
    after = pd.Series([data[at:at + ANCHOR + HALF] for data, at in pairs], dtype=object).duplicated(keep=False).to_numpy()
    return before & (offset >= HALF) | after & (size - offset >= ANCHOR + HALF)


def _shared_strings(bucket: pd.DataFrame) -> pd.DataFrame:
    """Runs of strings in a bucket of stretches that occur earlier in it."""
    rows = bucket.drop_duplicates(["id", "twin", "start"])
    rows = rows[_comparable(rows)].sort_values(["id", "twin", "start"], ignore_index=True)
    if rows.empty:
        return rows[["id", "twin", "start"]].assign(end=rows["start"])
    owner, offset, group = equal_windows(rows["data"].tolist(), WIDTH)
    order = np.lexsort((offset, owner, group))
    later = order[1:][group[order][1:] == group[order][:-1]]
    owner, offset = owner[later], offset[later]
    order = np.lexsort((offset, owner))
    owner, offset = owner[order], offset[order]
    new = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (offset[1:] != offset[:-1] + 1)])[:len(owner)]
    found = rows.iloc[owner[new]]
    last = offset[np.r_[new[1:], len(offset)] - 1][:len(new)]
    start = found["start"].to_numpy()
    return pd.DataFrame({"id": found["id"].to_numpy(), "twin": found["twin"].to_numpy(), "start": start + offset[new], "end": start + last + WIDTH})


def repeated_runs(documents: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Stretches of text that occur earlier: ``id``, ``twin``, ``start`` and ``end``, which may overlap."""
    texts = _documents(documents)
    found = texts.mapInArrow(_find_stretches, "anchor long, content long, id long, twin long, place long")
    repeated = stored(_repeated(found), "repeated-stretches")
    whole = repeated.where("whole").select("id", "twin", _start().alias("start"), (_last() + WIDTH).alias("end"))
    varied = repeated.where("NOT whole")
    buckets = varied.count() // BUCKET + 1
    wanted = varied.groupBy("id", "twin").agg(F.collect_set(F.struct("anchor", "place", "crowd")).alias("wanted"))
    cut = texts.join(wanted, ["id", "twin"]).select("id", "twin", "text", "wanted").mapInArrow(
        _cut_stretches(crowd), "anchor long, id long, twin long, start long, offset long, data binary, alone boolean")
    shared = cut.where("NOT alone").groupBy(F.pmod(F.xxhash64("anchor"), F.lit(buckets))).applyInPandas(
        _shared_strings, "id long, twin long, start long, end long")
    runs = whole.unionByName(shared)
    if varied.where(F.col("crowd") > crowd).isEmpty():
        return runs
    alone = cut.where("alone").withColumn("earlier", F.rank().over(Window.partitionBy("data").orderBy("id", "twin", "start")) > 1)
    return runs.unionByName(alone.where("earlier").select("id", "twin", "start", (F.col("start") + WIDTH).alias("end")))


def remove_repeats(documents: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, the removed runs as ``spans``, and the bytes ``kept``."""
    runs = repeated_runs(documents, crowd).groupBy("id", "twin").agg(F.collect_list(F.struct("start", "end")).alias("runs"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                some, out = batch.slice(at, 500), []
                for doc_id, text, runs in zip(some.column("id").to_pylist(), some.column("text"), some.column("runs")):
                    data, spans, kept, upto = text.as_py().encode(), [], [], 0
                    for start, end in sorted((r["start"], r["end"]) for r in runs.as_py() or ()):
                        if spans and start <= upto:
                            spans[-1]["end"] = upto = max(upto, end)
                        else:
                            kept.append(data[upto:start])
                            spans.append({"start": start, "end": end})
                            upto = end
                    kept.append(data[upto:])
                    out.append({"doc_id": None if doc_id == NO_ID else doc_id, "n_bytes": len(data), "spans": spans, "kept": b"".join(kept)})
                yield pa.RecordBatch.from_pylist(out, schema=RESULT)

    return _documents(documents).join(runs, ["id", "twin"], "left").select("id", "twin", "text", "runs").mapInArrow(
        remove, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


RESULT = pa.schema({
    "doc_id": pa.int64(), "n_bytes": pa.int64(),
    "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})), "kept": pa.binary(),
})


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each row of ``documents`` without passages that occur earlier."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
