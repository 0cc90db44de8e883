"""Near-duplicate embeddings by product quantisation.

Coarse centroids deal the vectors to inverted lists. A vector's difference from
its centroid is cut into subspaces, each stored as the number of the nearest of
up to 256 points. A query visits the lists of its nearest centroids. Its distance
to a coded vector is a sum of table entries, one for each subspace. As the
distance between a vector and its code is known, the triangle inequality tells
which vectors can't be near; the cosine of the others is computed exactly.

Centroids and codes are fitted to a bounded sample of vectors, while every vector
is stored and queried. Only the choice of lists can miss a link: a pair is found
if either vector visits the other's list.

Equal vectors of one label are one entry with a number of copies. Lists are cut
into chunks, so that a crowded list is compared in many tasks, which return one
row for each entry and never pairs.

Vectors are only linked within a label. One that is null or zero, has a null or
non-finite component or no label is linked to nothing. Shorter vectors count as
if zeros followed. Repeated rows and ids are vectors of their own; a missing id
never names a group unless all its ids are missing. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.components import connected_components
from stationlake.llm.hamming_groups import Groups
from stationlake.llm.storing import stored
from stationlake.sources.tables import read_table

COSINE = 0.93
PROBES = 8
LIST_SIZE = 1_000  # vectors to a list, until there are MAX_LISTS of them
MAX_LISTS = 4_096
SUBSPACES = 8
SAMPLE_SIZE = 20_000  # vectors that shape the index; all are stored in it
CHUNK = 4_096
PAIRS_AT_ONCE = 400_000
SEED = 42


def _squares(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances of all ``points`` to all ``others``."""
    sums = (points * points).sum(axis=1)[:, None] + (others * others).sum(axis=1) - 2 * points @ others.T
    return np.maximum(sums, 0)


def _centres(points: np.ndarray, k: int, rounds: int = 6) -> np.ndarray:
    """At most ``k`` points that lie in the middle of those nearest to them."""
    centres = np.random.default_rng(SEED).permutation(points)[:k]
    for _ in range(rounds):
        nearest = _squares(points, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        members = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(members, sums / np.maximum(members, 1), centres)
    return centres


@dataclass
class QuantisedIndex:
    """Centroids of the lists and, for each subspace, the points that codes stand for."""

    centroids: np.ndarray
    codebooks: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> QuantisedIndex:
        centroids = _centres(sample, lists)
        rest = sample - centroids[_squares(sample, centroids).argmin(axis=1)]
        return cls(centroids, [_centres(part, 256) for part in np.array_split(rest, SUBSPACES, axis=1)])

    def nearest_lists(self, units: np.ndarray, probes: int) -> np.ndarray:
        """The nearest lists of each vector, its own one first."""
        return np.argsort(_squares(units, self.centroids), axis=1, kind="stable")[:, :probes].astype(np.int32)

    def encode(self, units: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The codes of each vector in its list and how far they lie from it."""
        rest = units - self.centroids[own]
        parts = np.array_split(rest, SUBSPACES, axis=1)
        codes = np.stack([_squares(p, book).argmin(axis=1) for p, book in zip(parts, self.codebooks)], axis=1)
        decoded = np.hstack([book[codes[:, s]] for s, book in enumerate(self.codebooks)])
        return codes.astype(np.uint8), np.linalg.norm(rest - decoded, axis=1)

    def distances(self, units: np.ndarray, number: int, codes: np.ndarray) -> np.ndarray:
        """Squared distances of vectors to the coded ones of a list, by table."""
        parts = np.array_split(units - self.centroids[number], SUBSPACES, axis=1)
        return sum(_squares(p, book)[:, codes[:, s]] for s, (p, book) in enumerate(zip(parts, self.codebooks)))


def _unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares can't overflow then
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _compare(index: QuantisedIndex, cosine: float, entries: pd.DataFrame) -> pd.DataFrame:
    """Links between the stored vectors and the queries of one list: a sum and a group for each entry."""
    units = np.frombuffer(b"".join(entries["unit"]), np.float64).reshape(len(entries), -1)
    queries, stored_ones = (np.flatnonzero(entries["query"] == side) for side in (True, False))
    number = int(entries["list"].iloc[0])
    own = np.array([probes[0] for probes in entries["probes"]])
    probes = np.zeros((len(stored_ones), len(index.centroids)), bool)
    for row, at in enumerate(stored_ones):
        probes[row, entries["probes"].iat[at]] = True
    node, copies = entries["node"].to_numpy(), entries["copies"].to_numpy(np.int64)
    codes, away = index.encode(units[stored_ones], np.full(len(stored_ones), number))
    reach = (np.sqrt(2 - 2 * cosine) + away + 1e-6) ** 2

    names, place = np.unique(node, return_inverse=True)
    groups, links = Groups(len(names)), np.zeros(len(names), np.int64)
    step = PAIRS_AT_ONCE // max(len(stored_ones), 1) + 1
    for at in range(0, len(queries), step):
        some = queries[at:at + step]
        i, j = np.nonzero(index.distances(units[some], number, codes) <= reach)
        far = np.einsum("ij,ij->i", units[some[i]], units[stored_ones[j]]) < cosine
        linked = ~far & (node[some[i]] != node[stored_ones[j]])
        i, j = i[linked], j[linked]
        a, b = some[i], stored_ones[j]
        np.add.at(links, place[a], copies[b])
        # The other side counts the link where it is the query, if it visits this one's list.
        alone = ~probes[j, own[a]]
        np.add.at(links, place[b[alone]], copies[a[alone]])
        groups.link(place[a], place[b])
    found = np.flatnonzero(links)
    return pd.DataFrame({"node": names[found], "links": links[found], "other": names[groups.root[found]]})


def _meetings(entries: DataFrame) -> DataFrame:
    """Each entry as stored vector and as query, once for every chunk of the other kind that it has to meet."""
    roles = entries.select("*", F.lit(False).alias("query"), F.col("probes")[0].alias("list")).unionByName(
        entries.select("*", F.lit(True).alias("query"), F.explode("probes").alias("list")))
    sizes = roles.groupBy("label", "list").agg(
        *[F.ceil(F.count_if(F.col("query") == q) / CHUNK).cast("int").alias(name) for name, q in (("rows", False), ("columns", True))])
    own = F.pmod(F.xxhash64("node"), F.when(F.col("query"), F.col("columns")).otherwise(F.col("rows")))
    others = F.when(F.col("query"), F.col("rows")).otherwise(F.col("columns"))
    # Lists that nothing is stored in have no rows and drop out here.
    met = roles.join(sizes, ["label", "list"]).where("rows > 0").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), others - 1)))
    return met.withColumn("row", F.when(F.col("query"), F.col("other")).otherwise(F.col("own"))).withColumn(
        "column", F.when(F.col("query"), F.col("own")).otherwise(F.col("other")))


def linked_vectors(
    vectors: DataFrame, cosine: float = COSINE, probes: int = PROBES, list_size: int = LIST_SIZE
) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``, ``embedding``, ``label``): its links and its component.

    ``n_links`` counts the other vectors at ``cosine`` or more, and ``component_id``
    is the smallest id that links lead to.
    """
    wide = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long"), wide.alias("embedding"), "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = stored(rows.withColumn("usable", F.coalesce(usable, F.lit(False))), "vectors")
    # Ids order groups; missing ones come last.
    least = F.min(F.struct(F.col("vec_id").isNull().alias("unnamed"), "vec_id")).alias("least")
    distinct = rows.where("usable").groupBy("label", "embedding").agg(F.count("*").alias("copies"), least)
    distinct = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")

    total, width = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not total:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    padded = distinct.withColumn(
        "embedding", F.concat("embedding", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("embedding"))))
    part = int(min(1.0, SAMPLE_SIZE / total) * (1 << 30))
    sample = padded.where(F.pmod(F.xxhash64("embedding"), F.lit(1 << 30)) <= part).select("embedding").toArrow()
    sample = np.unique(_unit_vectors(sample.column(0).combine_chunks()), axis=0)
    index = QuantisedIndex.fit(sample, int(min(total // list_size + 1, MAX_LISTS)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                units = _unit_vectors(batch.column("embedding"))
                yield pa.record_batch({
                    "node": batch.column("node"), "label": batch.column("label"), "copies": batch.column("copies"),
                    "unit": pa.array([unit.tobytes() for unit in units]),
                    "probes": pa.array(list(index.nearest_lists(units, probes)), pa.list_(pa.int32())),
                })

    kind = distinct.schema["label"].dataType.simpleString()
    entries = padded.select("node", "label", "copies", "embedding").mapInArrow(
        place, f"node long, label {kind}, copies long, unit binary, probes array<int>")
    found = stored(
        _meetings(stored(entries, "vector-lists")).groupBy("label", "list", "row", "column").applyInPandas(
            lambda entries: _compare(index, cosine, entries), "node long, links long, other long"), "vector-links")
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    linked = (
        distinct.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    )
    named = linked.groupBy("root").agg(F.min("least").alias("first"))
    classes = linked.join(named, "root").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.col("first.vec_id").alias("component_id"), F.lit(True).alias("usable"))
    return rows.join(classes, ["label", "embedding", "usable"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))


def embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Links, component and verdict of every row of ``embeddings``: one vector of each component is kept."""
    found = linked_vectors(read_table(spark, root, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
