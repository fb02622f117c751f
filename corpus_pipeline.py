"""Prepares a training corpus from raw documents: one stage after another, each written before the next reads it.

    run(spark, "/data/corpus")

The folder holds ``documents.parquet`` and ``benchmark.parquet``. Stages write below spark.checkpoint.dir, so a lost
executor costs no more than the stage at hand.

Every stage decides row by row: null and repeated ids are rows of their own, and further columns go along unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardledger.llm import decontamination, mixing, quality, sharding, simhash
from cardledger.session import run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that are too short or mostly repeat themselves."""
    return quality.keep_clean(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.one_of_each(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that quote a benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{base}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take each source by its target weight: its documents stay once, twice or not at all."""
    return mixing.mixed(docs)


def balanced_shards(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Give every document, with all its columns, a shard and a slot; shards have near equal bytes."""
    return sharding.sharded(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark leaks", benchmark_leaks),
    ("source mix", source_mix),
    ("balanced shards", balanced_shards),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents of a folder; returns the last one's result."""
    docs, folder = spark.read.parquet(f"{base}/documents.parquet"), run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
