"""Turns raw documents into token ids for training, in five stages.

Toxic documents go first, then near duplicates and documents that repeat the
benchmark. What is left is mixed to the sources' target weights, encoded and
stored. Each stage takes (session, documents, data folder); its result is
written as Parquet and read back as the documents of the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationlake.llm.decontamination import uncontaminated
from stationlake.llm.hamming_groups import one_of_each_group
from stationlake.llm.source_mixing import mixed_documents
from stationlake.llm.storing import stored
from stationlake.llm.token_store import tokenized
from stationlake.llm.toxicity import without_toxic
from stationlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return without_toxic(docs, read_table(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return uncontaminated(docs, read_table(spark, root, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return tokenized(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source mix", mix),
    ("token ids", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``: place, number and checksum of each document's token ids."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root), "corpus")
    return docs
