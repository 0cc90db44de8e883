"""Scoring documents for toxicity.

A recurrent classifier is fitted to a bounded sample of labelled documents and
then scores every overlapping window of every text; a document is as toxic as
its worst window. Nothing but the text enters a score.

Null texts and texts without a word get the share of toxic documents among all
training labels as their score. The sample can't give it: it holds about as many
toxic documents as others. Rows of ``labels`` without an id or label are ignored,
and an id labelled both ways counts as toxic. Repeated documents are scored
one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.tokenizing import forget_encoders
from stationlake.llm.toxicity_model import Classifier, train
from stationlake.sources.tables import read_table

SAMPLE_PER_LABEL = 2_000  # labelled documents of each kind to learn from, on average
FOLDS = 5
TEXTS_AT_ONCE = 500


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing, never learned from. A missing id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def learn_toxicity(documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> Classifier:
    """Fit the classifier to labelled documents outside the held-out fold."""
    known = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").where(~held_out(F.col("doc_id")))
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    counts = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    share = F.lit(0.0)
    for label, n in counts.items():
        share = F.when(F.col("toxic") == label, min(1.0, per_label / n)).otherwise(share)
    # A hash decides, so the sample is the same each time.
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    # Its size is bounded by ``per_label``, whatever the size of the tables.
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "toxic")
    rows = texts.toPandas().sort_values(["doc_id", "text"])
    model = train(rows["text"].tolist(), rows["toxic"].to_numpy(np.int64))
    model.prior = counts.get(1, 0) / max(1, sum(counts.values()))
    return model


def score_batches(model: Classifier, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of the struct ``row``, with the ``score`` of its text.

    Workers go from one job's tasks to another's. So what an earlier job left
    there is dropped first, and the words met here are forgotten at the end.
    """
    forget_encoders()
    try:
        for batch in batches:
            pa.default_memory_pool().release_unused()
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                rows = batch.slice(at, TEXTS_AT_ONCE).column("row")
                scores = model.score(rows.field("text").to_pylist())
                yield pa.record_batch([rows, pa.array(scores, pa.float64())], names=["row", "score"])
    finally:
        model.forget()


def score_toxicity(documents: DataFrame, model: Classifier) -> DataFrame:
    """``documents`` as the struct ``row``, with the ``score`` of its text."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select(F.struct(*documents.columns).alias("row"))
    return rows.mapInArrow(lambda batches: score_batches(shared.value, batches), rows.withColumn("score", F.lit(0.0)).schema)


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those scored 0.5 or more."""
    return score_toxicity(documents, learn_toxicity(documents, labels)).where("score < 0.5").select("row.*")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every row of ``documents``."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    model = learn_toxicity(documents, read_table(spark, root, "labels"))
    return score_toxicity(documents, model).select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
