"""Finding passages of benchmark items in documents, by multi-pattern search.

Texts are reduced to lower-case words. Every ``WINDOW`` consecutive words of
an item are a test string (an item of fewer words is one). The search follows
Wu and Manber: a table over blocks of bytes says how far the search may jump
because no test string can end sooner; where it can't jump, the block's bucket
and the first bytes select test strings, which are then compared directly.
All stretches of a batch of documents advance together, as arrays.

Null texts have no words and no hits. Repeated rows are judged one by one;
repeated items count once. A null item id reads as an empty string. Test
strings are kept as places in the items' text. Items are searched in groups
whose tables take about ``GROUP_BYTES``, one pass over the documents per group,
so that what is broadcast never grows with the benchmark; an item stays whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.storing import stored
from stationlake.sources.tables import read_table

WINDOW = 13
GROUP_BYTES = 128_000_000
STRING_BYTES = 32  # what the tables hold for each test string, besides the text
STRETCH = 2_048
PAIRS_AT_ONCE = 1 << 20

# Lower-case letters, digits and all bytes of characters beyond ASCII make words.
WORD_BYTES = bytes(
    b if chr(b).isdecimal() and b < 128 or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32
    for b in range(256)
)


def word_list(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def _as_words(buffer: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number. The buffer needs eight spare bytes."""
    return np.lib.stride_tricks.as_strided(buffer.view(np.uint8)[:8].view("<u8"), (len(buffer) - 8,), (1,))


@dataclass
class JumpTable:
    """Search tables for test strings of at least ``least`` bytes, which lie in ``data``."""

    least: int
    block: int
    bits: int  # of a block hash
    jumps: np.ndarray  # by block hash
    data: np.ndarray
    starts: np.ndarray  # of each test string, ordered by the hash of the block that ends its first ``least`` bytes
    lengths: np.ndarray
    hashes: np.ndarray
    numbers: np.ndarray  # of each among all test strings

    @classmethod
    def build(cls, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, numbers: np.ndarray, least: int) -> JumpTable:
        block = min(8, max(2, least // 3))
        bits = min(24, max(20, len(starts).bit_length() + 2))
        jumps = np.full(1 << bits, least - block + 1, np.uint8)
        table = cls(least, block, bits, jumps, data, starts, lengths, np.empty(len(starts), np.int32), numbers)
        values = _as_words(data)
        for at in range(0, len(starts), PAIRS_AT_ONCE):
            some = starts[at:at + PAIRS_AT_ONCE]
            for end in range(block, least + 1):
                hashes = table.hashed(values[some + (end - block)])
                np.minimum.at(jumps, hashes, np.uint8(least - end))
            table.hashes[at:at + PAIRS_AT_ONCE] = hashes
        order = np.argsort(table.hashes, kind="stable")
        for name in ("starts", "lengths", "hashes", "numbers"):
            setattr(table, name, getattr(table, name)[order])
        return table

    @staticmethod
    def masked(values: np.ndarray, n: int) -> np.ndarray:
        return values & np.uint64((1 << 8 * n) - 1)

    def hashed(self, values: np.ndarray) -> np.ndarray:
        mixed = self.masked(values, self.block) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int32)

    def find(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Every occurrence in ``text`` as start, end and number of the test string."""
        values = _as_words(np.frombuffer(text + bytes(8), np.uint8))
        # ``at`` is where the first ``least`` bytes of a test string would end.
        at = np.arange(self.least, len(text) + 1, STRETCH)
        stop = np.minimum(at + STRETCH, len(text) + 1)
        stuck = []
        while len(at):
            jump = self.jumps[self.hashed(values[at - self.block])]
            stuck.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        ends = np.concatenate(stuck) if stuck else np.empty(0, np.int64)
        hashes = self.hashed(values[ends - self.block])
        low, high = np.searchsorted(self.hashes, hashes), np.searchsorted(self.hashes, hashes, "right")
        head, known = min(8, self.least), _as_words(self.data)
        heads = self.masked(values[ends - self.least], head)
        for some in np.array_split(np.arange(len(ends)), int((high - low).sum()) // PAIRS_AT_ONCE + 1):
            n = high[some] - low[some]
            owner = np.repeat(some, n)
            pattern = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + low[owner]
            alike = self.masked(known[self.starts[pattern]], head) == heads[owner]
            pattern, start = pattern[alike], ends[owner[alike]] - self.least
            for own, at, n, number in zip(*(x.tolist() for x in (
                    start, self.starts[pattern], self.lengths[pattern], self.numbers[pattern]))):
                if text.startswith(self.data[at:at + n].tobytes(), own):
                    yield own, own + n, number


@dataclass
class SearchStrings:
    """All test strings of a group of items, with the items of each."""

    tables: list[JumpTable]
    names: list[str]
    owners: np.ndarray  # positions in ``names``, those of one test string together
    bounds: np.ndarray  # where the owners of each test string begin

    @classmethod
    def build(cls, items: list[tuple[str, str | None]], window: int = WINDOW) -> SearchStrings:
        parts, starts, lengths, owners, filled = [], [], [], [], 0
        for number, (_, text) in enumerate(items):
            if found := word_list(text):
                parts.append(b" %b " % b" ".join(found))
                spaces = np.flatnonzero(np.frombuffer(parts[-1], np.uint8) == 32)
                n = min(window, len(found))
                starts.append(spaces[:-n] + filled)
                lengths.append((spaces[n:] - spaces[:-n] + 1).astype(np.int32))
                owners.append(np.full(len(found) - n + 1, number, np.int32))
                filled += len(parts[-1])
        if not parts:
            return cls([], [], np.empty(0, np.int32), np.zeros(1, np.int64))
        text = b"".join(parts)
        starts, lengths, owners = map(np.concatenate, (starts, lengths, owners))
        digests = np.empty((len(starts), 2), np.uint64)
        for at in range(0, len(starts), PAIRS_AT_ONCE):
            some = slice(at, at + PAIRS_AT_ONCE)
            strings = (text[a:a + n] for a, n in zip(starts[some].tolist(), lengths[some].tolist()))
            digests[some] = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, strings)), np.uint64).reshape(-1, 2)
        order = np.lexsort((owners, digests[:, 0], digests[:, 1]))
        new = np.r_[True, np.any(digests[order[1:]] != digests[order[:-1]], axis=1)]
        # A string that occurs again in its item has that owner once.
        once = new | np.r_[True, owners[order[1:]] != owners[order[:-1]]]
        bounds = np.r_[np.flatnonzero(new[once]), once.sum()]
        starts, lengths, owners = starts[order[new]], lengths[order[new]], owners[order[once]]
        # Short strings allow only short jumps, so each range of lengths has a table of its own.
        data, leasts = np.frombuffer(text + bytes(8), np.uint8), np.array([3, 8, 16, 32, 48])
        ranges = np.searchsorted(leasts, lengths, "right") - 1
        tables = []
        for i in np.unique(ranges).tolist():
            own = np.flatnonzero(ranges == i)
            tables.append(JumpTable.build(data, starts[own], lengths[own], own.astype(np.int32), int(leasts[i])))
        return cls(tables, [name for name, _ in items], owners, bounds)

    def search(self, texts: list[str | None]) -> Iterator[tuple[int, list[tuple[int, int]], set[str]]]:
        """Per text: its number of words, the ranges of words hit, and the items found."""
        found = [word_list(t) for t in texts]
        parts = [b"\n %b " % b" ".join(w) for w in found]
        starts = np.cumsum([0, *map(len, parts)])
        joined = b"".join(parts)
        hits: dict[int, list[tuple[int, int, int]]] = {}
        for table in self.tables:
            for start, end, number in table.find(joined):
                hits.setdefault(int(np.searchsorted(starts, start, "right")) - 1, []).append((start, end, number))
        for i, own in enumerate(found):
            ranges, items = [], set()
            if i in hits:
                spaces = np.flatnonzero(np.frombuffer(parts[i], np.uint8) == 32) + starts[i]
                # A test string begins with the space before its first word and ends with the one after its last.
                a, b, numbers = map(np.array, zip(*hits[i]))
                ranges = list(zip(np.searchsorted(spaces, a).tolist(), np.searchsorted(spaces, b - 1).tolist()))
                items = {self.names[o] for n in set(numbers.tolist()) for o in self.owners[self.bounds[n]:self.bounds[n + 1]]}
            yield len(own), ranges, items


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same places as sorted ranges that neither overlap nor touch."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


FOUND = "struct<n_words:bigint,hits:array<struct<start:int,end:int>>,items:array<string>>"


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents`` as the struct ``row``, with ``found``: the number of words, the ranges hit and the items."""
    spark = documents.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), F.col("text").alias("text")).where("text IS NOT NULL")
    words = F.regexp_count("text", F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text") + STRING_BYTES * words), F.lit(0))).first()[0]
    groups = size // GROUP_BYTES + 1
    state = documents.select(F.struct(*documents.columns).alias("row"), F.lit(None).cast(FOUND).alias("found"))
    for group in range(groups):
        own = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(groups)) == group).distinct()
        strings = spark.sparkContext.broadcast(SearchStrings.build([tuple(r) for r in own.collect()], window))

        def search(batches: Iterator[pa.RecordBatch], strings=strings) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column("row").field("text").to_pylist()
                found = []
                for before, (n, ranges, ids) in zip(batch.column("found").to_pylist(), strings.value.search(texts)):
                    if before:
                        ranges += [(h["start"], h["end"]) for h in before["hits"]]
                        ids |= set(before["items"])
                    found.append({"n_words": n, "hits": [{"start": a, "end": b} for a, b in merged(ranges)], "items": sorted(ids)})
                yield pa.record_batch([batch.column("row"), pa.array(found, batch.schema.field("found").type)], schema=batch.schema)

        state = state.mapInArrow(search, state.schema)
        if group + 1 < groups:
            state = stored(state, "benchmark-passages")
    return state


def words_hit() -> Column:
    return F.aggregate("found.hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])


def is_contaminated() -> Column:
    """At least a twentieth of the words lies in passages of the benchmark."""
    return (words_hit() > 0) & (20 * words_hit() >= F.col("found.n_words"))


def uncontaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that repeat passages of the benchmark."""
    return find_benchmark_passages(documents, benchmark).where(~is_contaminated()).select("row.*")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats ``benchmark``, and which items."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return find_benchmark_passages(documents, read_table(spark, root, "benchmark")).select(
        "row.doc_id", "found.n_words", words_hit().alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
