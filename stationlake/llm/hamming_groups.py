"""Near-duplicate documents by SimHash fingerprints, searched with vantage-point trees.

A fingerprint sums up a text's word shingles in 64 bits; texts that share most
shingles differ in few bits. Distinct fingerprints are dealt to shards by trees
of vantage points: each node splits by Hamming distance from one fingerprint.

Cut into ``reach`` + 1 blocks of bits, two fingerprints within ``reach`` bits
agree in some block. Each block has a tree for the pairs that agree in it. Its
upper nodes measure the distance within the block, where such pairs never part.
Where all fingerprints are alike in the block, nodes measure all bits: by the
triangle inequality a close pair can only part if both lie near the boundary,
so those near it also go to the far side. Every close pair meets in some shard.

Shards that are too large for a task get trees of their own, until all fit or
can't be split at less work than comparing them. Inside a shard its tree goes on,
further vantage points rule out most comparisons, and the rest are exact.

A shard returns links to one member per group, never all pairs, and the groups
of all shards are joined into components.

A null text counts as empty. Texts without a word have fingerprint zero and
are linked like any other. Repeated rows are in the same group. Null ids never
name a group unless all its ids are null.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import starmap

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.components import connected_components
from stationlake.llm.storing import stored
from stationlake.sources.tables import read_table

SHINGLE_WORDS = 3
REACH = 3
LEAF = 1_024  # fingerprints compared with each other, on average
SHARD_SIZE = 100_000  # fingerprints that a single task takes
SAMPLE_SIZE = 200_000  # rows that shape the trees of all blocks; all fingerprints are searched
SAMPLE_OF_SHARD = 64  # rows at least that shape the tree of one shard
SEED = 42
HASHES_AT_ONCE = 1 << 17

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: bit k is set if more than half of its shingles' hashes set it."""
    found = (text or "").encode().translate(LOWER).split()
    if not found:
        return 0
    joined = b" ".join(found)
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    width = min(shingle_words, len(found)) - 1
    ones = np.zeros(64, np.int64)
    n = len(found) - width
    for at in range(0, n, HASHES_AT_ONCE):
        upto = min(at + HASHES_AT_ONCE, n)
        pieces = starmap(slice, zip(starts[at:upto].tolist(), ends[at + width:upto + width].tolist()))
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(joined[piece], SEED) for piece in pieces), np.uint64, upto - at)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``key`` (a hash of the row) and ``print``, the fingerprint as a signed integer."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter(
                (fingerprint(t.as_py(), shingle_words) for t in batch.column("text")), np.uint64, len(batch))
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("key"), pa.array(prints.view(np.int64))],
                names=["doc_id", "key", "print"])

    rows = documents.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("key"), "text")
    return rows.mapInArrow(of_batches, "doc_id long, key long, print long")


def distance(prints: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(prints ^ point)


def block_bits(block: int, reach: int) -> int:
    """The bits of one of ``reach`` + 1 blocks; close fingerprints agree in at least one block."""
    low, high = 64 * block // (reach + 1), 64 * (block + 1) // (reach + 1)
    return (1 << high) - (1 << low)


@dataclass
class VantageTree:
    """Vantage points with the radius of their inner side; leaves are numbered shards.

    The tree serves pairs within ``reach`` bits that agree in the bits of ``block``.
    """

    reach: int
    block: int
    points: list[int] = field(default_factory=list)
    radii: list[int] = field(default_factory=list)
    within: list[bool] = field(default_factory=list)  # whether the distance counts bits of the block only
    sides: list[list[int]] = field(default_factory=list)  # next node, or -1 - shard
    shards: int = 0

    @classmethod
    def grow(cls, sample: np.ndarray, leaf: int, reach: int, block: int) -> VantageTree:
        tree = cls(reach, block)
        rng = np.random.default_rng(SEED)
        todo: list[tuple[np.ndarray, int, int]] = [(rng.permutation(sample), -1, 0)]
        while todo:
            prints, parent, side = todo.pop()
            split = tree._split(prints, rng) if len(prints) > leaf else None
            if split is None:
                at, tree.shards = -1 - tree.shards, tree.shards + 1
            else:
                at = len(tree.points)
                for values, value in zip((tree.points, tree.radii, tree.within), split):
                    values.append(value)
                tree.sides.append([0, 0])
                inner, outer = tree._parted(at, prints)
                todo += [(prints[inner], at, 0), (prints[outer], at, 1)]
            if parent >= 0:
                tree.sides[parent][side] = at
        return tree

    def _away(self, prints: np.ndarray, point: int, within: bool) -> np.ndarray:
        differing = prints ^ np.uint64(point)
        return np.bitwise_count(differing & np.uint64(self.block) if within else differing).astype(np.int64)

    def _parted(self, node: int, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which fingerprints go to the inner and to the outer side of a node; some go to both."""
        away, radius = self._away(prints, self.points[node], self.within[node]), self.radii[node]
        # An inner point reaches over the boundary; outer points needn't come in as well.
        return away <= radius, away > radius - (0 if self.within[node] else self.reach)

    def _split(self, prints: np.ndarray, rng: np.random.Generator) -> tuple[int, int, bool] | None:
        """Of some candidates, the point and radius whose larger side is smallest."""
        some = prints[:4_000]
        # Sides that overlap save work only if each is well below the whole: 2 * 0.7 ** 2 < 1.
        for within, most in ((True, 0.9), (False, 0.7)):
            best = most, 0, 0
            for point in rng.choice(some, 16).tolist():
                upto = np.cumsum(np.bincount(self._away(some, point, within), minlength=65)) / len(some)
                outer = 1 - (upto if within else np.r_[np.zeros(self.reach), upto][:65])
                larger = np.maximum(upto, outer)
                radius = int(np.argmin(larger))
                if larger[radius] < best[0]:
                    best = larger[radius], point, radius
            if best[0] < most:
                return best[1], best[2], within
        return None

    def deal(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``prints`` with each shard that they go to."""
        rows, shards = [], []
        todo = [(0 if self.points else -1, np.arange(len(prints)))]
        while todo:
            node, at = todo.pop()
            if node < 0 or not len(at):
                rows.append(at)
                shards.append(np.full(len(at), -1 - node))
                continue
            for side, chosen in zip(self.sides[node], self._parted(node, prints[at])):
                todo.append((side, at[chosen]))
        return np.concatenate(rows), np.concatenate(shards)


class Groups:
    """Groups of positions that are merged link by link."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root[a], self.root[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (up := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = up


def _link_close(prints: np.ndarray, a: np.ndarray, b: np.ndarray, reach: int, groups: Groups, depth: int = 3) -> None:
    """Link all of ``a`` with those of ``b`` within ``reach`` bits.

    While there are many pairs, both sides are cut into shells around a
    vantage point; only shells at most ``reach`` apart can hold close pairs.
    """
    if not len(a) or not len(b):
        return
    if len(a) * len(b) <= 20_000 or not depth:
        for rows in np.array_split(a, len(a) * len(b) // 4_000_000 + 1):
            i, j = np.nonzero(np.bitwise_count(prints[rows][:, None] ^ prints[b][None, :]) <= reach)
            groups.link(rows[i], b[j])
        return
    point = prints[a[len(a) // 2]]
    far_a, far_b = (distance(prints[x], point).astype(np.int64) for x in (a, b))
    b = b[order := np.argsort(far_b, kind="stable")]
    far_b = far_b[order]
    for shell in np.unique(far_a):
        low, high = np.searchsorted(far_b, [shell - reach, shell + reach + 1])
        _link_close(prints, a[far_a == shell], b[low:high], reach, groups, depth - 1)


def shard_links(prints: np.ndarray, reach: int, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of a shard that agree in ``block`` and are within ``reach`` bits."""
    rows, leaves = VantageTree.grow(prints, LEAF, reach, block).deal(prints)
    order = np.argsort(leaves, kind="stable")
    members, heads = [], []
    for leaf in np.split(rows[order], np.flatnonzero(np.diff(leaves[order])) + 1):
        own, every = Groups(len(leaf)), np.arange(len(leaf))
        _link_close(prints[leaf], every, every, reach, own)
        members.append(leaf[own.root != every])
        heads.append(leaf[own.root[own.root != every]])
    groups = Groups(len(prints))
    groups.link(np.concatenate(members), np.concatenate(heads))
    moved = np.flatnonzero(groups.root != np.arange(len(prints)))
    return prints[moved], prints[groups.root[moved]]


def _dealt(trees: dict[int, tuple[VantageTree, int]], blocks: int):
    """Sends rows of shards that have a tree to its leaves, numbered from the tree's first shard on."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards, prints = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("shard", "print"))
            order = np.argsort(shards, kind="stable")
            for at in np.split(order, np.flatnonzero(np.diff(shards[order])) + 1):
                shard = int(shards[at[0]]) if len(at) else None
                if shard not in trees:
                    yield pa.record_batch([pa.array(shards[at]), pa.array(prints[at])], names=["shard", "print"])
                    continue
                tree, first = trees[shard]
                for some in np.array_split(prints[at], len(at) // 5_000 + 1):
                    rows, leaves = tree.deal(some.view(np.uint64))
                    yield pa.record_batch(
                        [pa.array((first + leaves) * blocks + shard % blocks), pa.array(some[rows])], names=["shard", "print"])

    return deal


def deal_to_shards(prints: DataFrame, reach: int = REACH, shard_size: int = SHARD_SIZE, sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """``shard`` and ``print``: distinct fingerprints, each close pair together in some shard.

    The remainder of ``shard`` by ``reach`` + 1 is the block that its pairs
    agree in. A shard exceeds ``shard_size`` only if its fingerprints lie so
    close together that splitting it would cost more than comparing them.
    The driver holds the trees and their sample, some thousandths of the rows.
    """
    blocks, first, leaf, total = reach + 1, 1, min(LEAF, shard_size // 2), prints.count()
    dealt = prints.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(reach).cast("long"))).alias("shard"), "print")
    large, compact = dict.fromkeys(range(blocks), total) if total > leaf else {}, set()
    while large:
        part = min(1.0, max(sample_size, SAMPLE_OF_SHARD * len(large)) / sum(large.values()))
        chosen = F.pmod(F.xxhash64("print", F.lit(first)), F.lit(1 << 30)) < int(part * (1 << 30))
        sample = dealt.where(F.col("shard").isin(list(large)) & chosen).toPandas()
        trees = {}
        for shard, own in sample.groupby("shard")["print"]:
            own, least = np.sort(own.to_numpy(np.int64)).view(np.uint64), max(8, int(leaf * part))
            tree = VantageTree.grow(own, least, reach, block_bits(shard % blocks, reach))
            if tree.points:
                trees[shard], first = (tree, first), first + tree.shards
            elif len(own) > least:
                compact.add(shard)
        dealt = stored(dealt.mapInArrow(_dealt(trees, blocks), "shard long, print long"), "fingerprint-shards")
        sizes = dealt.groupBy("shard").count().where(F.col("count") > shard_size).collect()
        large = {r["shard"]: r["count"] for r in sizes if r["shard"] not in compact}
    return dealt


def close_links(prints: DataFrame, reach: int = REACH) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``print``) that join all close ones."""

    def link(key: tuple[int], shard: pd.DataFrame) -> pd.DataFrame:
        block = block_bits(key[0] % (reach + 1), reach)
        a, b = shard_links(shard["print"].to_numpy(np.int64).view(np.uint64), reach, block)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return deal_to_shards(prints, reach).groupBy("shard").applyInPandas(link, "a long, b long")


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, reach: int = REACH
) -> DataFrame:
    """One row per document: ``doc_id``, ``key``, ``print`` and its group.

    ``component_id`` is the smallest id of the group and ``kept_key`` the key
    of one document that can stand for it.
    """
    printed = stored(fingerprints(documents, shingle_words), "fingerprints")
    # Ids order groups; nulls come last.
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key"))
    distinct = stored(printed.groupBy("print").agg(least.alias("least")), "distinct-fingerprints")
    roots = connected_components(close_links(distinct.select("print"), reach))
    rooted = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "root", F.coalesce("root", "print")
    )
    named = rooted.select("print", "root").join(rooted.groupBy("root").agg(F.min("least").alias("least")), "root")
    return printed.join(named, "print").select(
        "doc_id", "key", "print", F.col("least.doc_id").alias("component_id"), F.col("least.key").alias("kept_key")
    )


def one_of_each_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, reach: int = REACH) -> DataFrame:
    """``documents`` with one document of each group of near duplicates, the one with the smallest id."""
    groups = near_duplicate_groups(documents, shingle_words, reach)
    kept = groups.where("key = kept_key").groupBy("key").agg(F.count("*").alias("copies"))
    rows = documents.select(F.struct(*documents.columns).alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    chosen = rows.join(kept, "key")
    # Only rows repeated with their id need a second look.
    repeated = chosen.where("copies > 1").groupBy("key").agg(F.first("row").alias("row"))
    return chosen.where("copies = 1").select("row.*").unionByName(repeated.select("row.*"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``documents``."""
    return near_duplicate_groups(read_table(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
