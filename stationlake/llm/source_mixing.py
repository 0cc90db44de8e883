"""Mixing the documents of several sources to target weights.

Every source's documents are shuffled by hash and cut into blocks of equally
many words. A low-discrepancy sequence (multiples of the golden ratio) walks
over the cumulative shares of the sources and so decides which source fills
each slot of the mix: any stretch of slots holds the sources in nearly their
target proportions. The k-th slot of a source takes the source's k-th block;
past its last block a source starts over, up to ``max_repeat`` times.

Everything is joins, aggregates and windows over bounded groups. A busy
source is split into hash buckets for its running totals, and its slots are
numbered chunk by chunk.

Texts without a word, null ones included, have size 0 and are never taken.
A null source is a source of its own, after all others. Repeated rows count
one by one. Extra columns are ignored. An empty table gives an empty mix.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.llm.storing import stored
from stationlake.llm.words import count_words
from stationlake.sources.tables import read_table

GOLDEN = 0.6180339887498949
BUCKET_ROWS = 10_000
CHUNK_SLOTS = 8_192
CELLS = 1_024


@dataclass(frozen=True)
class MixPlan:
    """``weights`` go to the sources in code-point order, over and over; the mix
    has ``total_ratio`` times all words, and no source more than ``max_repeat``
    times its own."""

    weights: tuple[int, ...] = (3, 1, 2)
    total_ratio: float = 1.5
    max_repeat: int = 2
    block_words: int = 1_024


def document_key(documents: DataFrame) -> Column:
    """The hash that shuffles documents and finds them again after mixing."""
    return F.xxhash64(documents["doc_id"], documents["source"], documents["text"])


def source_targets(sized: DataFrame, plan: MixPlan) -> DataFrame:
    """One row per source: its number, size, target words, blocks and slots.

    Water filling: with sources in order of size per weight, the level rises
    until the words are dealt out, and sources that are full drop out.
    """
    everything = Window.orderBy(F.col("source").isNull(), "source")
    by_fill = Window.orderBy("fill", "source_no")
    full_before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    open_from = by_fill.rowsBetween(0, Window.unboundedFollowing)
    all_rows = Window.partitionBy(F.lit(0))
    weights = F.array(*[F.lit(w) for w in plan.weights])
    sources = (
        sized.groupBy("source")
        .agg(F.sum(F.col("size") * F.col("copies")).alias("source_size"), F.sum("copies").alias("source_rows"))
        .withColumn("source_no", F.row_number().over(everything) - 1)
        .withColumn("weight", F.get(weights, F.col("source_no") % len(plan.weights)))
        .withColumn("cap", F.col("source_size") * plan.max_repeat)
        .withColumn("fill", F.col("cap") / F.col("weight"))
        .withColumn("words", F.sum("source_size").over(all_rows) * plan.total_ratio)
        .withColumn(
            "level",
            (F.col("words") - F.coalesce(F.sum("cap").over(full_before), F.lit(0))) / F.sum("weight").over(open_from),
        )
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("fill"), F.struct("fill", "source_no", "level"))).over(all_rows)["level"])
        .withColumn("target", F.coalesce(F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")), F.col("cap").cast("double")))
    )
    size, block = F.greatest(F.col("source_size"), F.lit(1)), F.lit(plan.block_words)
    return (
        sources.withColumn("blocks", F.ceil(F.col("source_size") / block))
        .withColumn("passes", F.floor(F.round("target") / size))
        .withColumn("rest", (F.round("target") - F.col("passes") * size).cast("long"))
        .withColumn("slots", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / block))
        .select("source", "source_no", "source_size", "source_rows", "target", "blocks", "passes", "rest", "slots")
    )


def schedule(sources: DataFrame, plan: MixPlan) -> DataFrame:
    """Slots of the mix: ``slot``, ``source_no``, ``block``, ``pass`` and the block's ``words`` taken."""
    spark = sources.sparkSession
    total = sources.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    upto = F.sum("slots").over(Window.orderBy("source_no"))
    shares = (
        sources.where("slots > 0")
        .select("source_no", ((upto - F.col("slots")) / total).alias("low"), (upto / total).alias("high"))
        .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))))
    )
    points = spark.range(total).select(
        F.col("id").alias("slot"), ((F.col("id") + 1) * F.lit(GOLDEN) % 1.0).alias("point")
    )
    dealt = (
        points.withColumn("cell", F.floor(F.col("point") * CELLS))
        .join(shares, "cell")
        .where((F.col("point") >= F.col("low")) & (F.col("point") < F.col("high")))
        .select("slot", "source_no", F.floor(F.col("slot") / CHUNK_SLOTS).alias("chunk"))
    )
    earlier = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("source_no", "chunk").agg(F.count("*").alias("n"))
    before = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    ranked = dealt.join(before.drop("n"), ["source_no", "chunk"]).select(
        "slot", "source_no",
        (F.col("before") + F.row_number().over(Window.partitionBy("source_no", "chunk").orderBy("slot")) - 1).alias("rank"),
    )
    # The sequence meets each share within a few slots; what a source still lacks comes last.
    lacking = (
        sources.join(counts.groupBy("source_no").agg(F.sum("n").alias("n")), "source_no", "left")
        .withColumn("n", F.coalesce("n", F.lit(0)))
        .where("slots > n")
        .select("source_no", F.explode(F.sequence(F.col("n"), F.col("slots") - 1)).alias("rank"))
        .select((F.lit(total) + F.col("rank")).alias("slot"), "source_no", "rank")
    )
    return (
        ranked.unionByName(lacking)
        .join(sources, "source_no")
        .where("rank < slots")
        .withColumn("pass", F.floor(F.col("rank") / F.col("blocks")))
        .withColumn("block", F.col("rank") - F.col("pass") * F.col("blocks"))
        .withColumn(
            "words",
            F.when(F.col("pass") < F.col("passes"), F.lit(plan.block_words)).otherwise(
                F.least(F.lit(plan.block_words), F.col("rest") - F.col("block") * plan.block_words)),
        )
        .select("slot", "source_no", "block", "pass", "words")
    )


def _placed(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Each document's first word in its source's shuffled stream, as ``start``."""
    group = ["source_no", "bucket"]
    keyed = sized.join(
        sources.select("source", "source_no", "source_rows"), sized["source"].eqNullSafe(sources["source"])
    ).select(
        "source_no", "doc_id", "key", "size", "copies",
        F.pmod(F.xxhash64("key"), F.ceil(F.col("source_rows") / BUCKET_ROWS)).alias("bucket"),
    )
    earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*group).orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    length = F.col("size") * F.col("copies")
    before = (
        keyed.groupBy(*group).agg(F.sum(length).alias("n"))
        .select(*group, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    )
    return (
        keyed.withColumn("start", F.coalesce(F.sum(length).over(within), F.lit(0)))
        .join(before, group)
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
        .select("source_no", "doc_id", "key", "size", "copies", "copy",
                (F.col("before") + F.col("start") + (F.col("copy") - 1) * F.col("size")).alias("start"))
    )


def mix_sources(documents: DataFrame, plan: MixPlan = MixPlan()) -> tuple[DataFrame, DataFrame]:
    """The mix as pieces of documents, and the table of sources.

    A piece is the words [``start_word``, ``end_word``) of a document in one
    ``slot``. A document that no slot takes has one piece with a null slot.
    """
    sized = stored(
        documents.select("doc_id", "source", document_key(documents).alias("key"), count_words(documents["text"]).alias("size"))
        .groupBy("doc_id", "source", "key", "size").agg(F.count("*").alias("copies")),
        "mix-sizes",
    )
    sources = stored(source_targets(sized, plan), "mix-sources")
    width = plan.block_words
    last = F.col("start") + F.col("size") - 1
    pieces = _placed(sized, sources).withColumn(
        "block",
        F.explode_outer(F.when(F.col("size") > 0, F.sequence(F.floor(F.col("start") / width), F.floor(last / width)))),
    )
    taken = pieces.join(schedule(sources, plan), ["source_no", "block"], "left")
    opens = F.col("block") * width
    start = F.greatest(opens, F.col("start"))
    end = F.least(opens + F.col("words"), F.col("start") + F.col("size"))
    mixed = taken.withColumn("slot", F.when(end > start, F.col("slot"))).select(
        "slot", "source_no", "doc_id", "key", "copies", "copy", "size", "pass",
        F.when(F.col("slot").isNotNull(), start - F.col("start")).alias("start_word"),
        F.when(F.col("slot").isNotNull(), end - F.col("start")).alias("end_word"),
    )
    return mixed, sources


def words_taken(mixed: DataFrame) -> DataFrame:
    """Words that the mix takes from each document, repeats counted."""
    return mixed.groupBy("source_no", "doc_id", "key", "copy", "size").agg(
        F.coalesce(F.sum(F.col("end_word") - F.col("start_word")), F.lit(0)).alias("taken")
    )


def mixed_documents(documents: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """Whole documents in the proportions of the mix, with the columns of ``documents``.

    A document appears once for every pass that takes at least half of its
    words. Repeated rows share their passes evenly, rounded up.
    """
    mixed, _ = mix_sources(documents, plan)
    passes = (
        mixed.where("slot IS NOT NULL")
        .groupBy("key", "copy", "copies", "size", "pass")
        .agg(F.sum(F.col("end_word") - F.col("start_word")).alias("taken"))
        .where(F.col("taken") * 2 >= F.col("size"))
        .groupBy("key").agg(F.ceil(F.count("*") / F.max("copies")).alias("times"))
    )
    keyed = documents.select(F.struct(*documents.columns).alias("row"), document_key(documents).alias("key"))
    return (
        keyed.join(passes, "key")
        .select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("times"))))
        .select("row.*")
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per document its size, its source's size and target, and the words the mix takes."""
    mixed, sources = mix_sources(read_table(spark, root, "documents"))
    return words_taken(mixed).join(sources, "source_no").select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )
