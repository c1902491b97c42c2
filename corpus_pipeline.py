"""Prepares a document corpus for training: each stage works on all that the one before it kept.

``run`` applies the stages to ``<folder>/documents.parquet`` and writes each
result under the shared checkpoint folder, where the next stage reads it, so a
lost executor never costs more than one stage's work.  Every stage takes
(spark, documents, folder) and returns documents with their own columns; the
last adds their shard, and its result is written in one folder per shard.

Null and empty texts are clean documents: all of them together are one group of
near-duplicates, so one stays.  Repeated rows are near-duplicates too.  An empty
table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.llm import decontamination, mixing, sharding, simhash, toxicity
from mercato.session import new_run_dir
from mercato.sources.tables import table_path

TOXICITY_LIMIT = 0.3
SHARDS = 8


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score under the limit; the tagger learns from the labelled rows among them."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    tagger = toxicity.tagger_from_labels(docs, labels)
    return toxicity.without_toxic(docs, tagger, TOXICITY_LIMIT)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_per_group(docs, shingle_words=3, max_bits=3)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.without_benchmark_items(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that sources and languages reach their target weights."""
    return mixing.sample_to_targets(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their shard; shards are near equal in bytes."""
    return sharding.with_shards(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_items),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the last result."""
    docs, out = spark.read.parquet(table_path(sf_dir, "documents")), new_run_dir(spark, "corpus")
    for k, (name, stage) in enumerate(STAGES):
        path = f"{out}/{k}_{name.replace(' ', '_')}"
        writer = stage(spark, docs, sf_dir).write
        (writer.partitionBy("shard") if name == "sharding" else writer).parquet(path)
        docs = spark.read.parquet(path)
    return docs
