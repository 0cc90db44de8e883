"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.storing import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for each node of ``edges`` (``a``, ``b``).

    Every round links each node to the smallest neighbour it knows, first for
    the larger and then for the smaller neighbours, until all nodes of a
    component hang on one root. Minima are aggregates, so a node with very
    many neighbours is combined before the shuffle. Each round is stored.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, mark = stored(edges, "components"), None
    while True:
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = ends.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(smaller.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "components")
        last, mark = mark, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == last:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
