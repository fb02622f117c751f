"""Corpus jobs over a folder of tables: each applies one operator to the whole of its table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm import (decontamination, infilling, language_model, mixing, passage_quality, passages, quality, sharding, simhash, spelling,
                            suffixes, tokens)
from cardledger.session import run_dir


def documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet")


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document repeats, and whether it passes the repetition rules."""
    return quality.repetition_coverage(documents(spark, base))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The SimHash fingerprint of each document and the component of near copies that it belongs to."""
    return simhash.near_duplicates(documents(spark, base))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix takes whose sources follow target weights."""
    return mixing.copies_taken(documents(spark, base)).select(
        "doc_id", "size", F.col("source_size").cast("long").alias("source_size"), "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def balanced_shards(spark: SparkSession, base: str) -> DataFrame:
    """The shard of near equal bytes that each document goes to, copies together, and its slot in it."""
    return sharding.shards_by_bytes(documents(spark, base)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document stand in passages that repeat in the corpus, and a digest of the rest."""
    return passages.without_repeats(documents(spark, base)).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Which benchmark items each document quotes, and how many of its words."""
    found = decontamination.benchmark_matches(documents(spark, base), spark.read.parquet(f"{base}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))


def token_files(spark: SparkSession, base: str) -> DataFrame:
    """Token ids of each document, written in doc_id order and read back: where they start, how many, and their checksum.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = run_dir(spark, "tokens")
    tokens.write_tokens(documents(spark, base), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokens.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def text_scores(spark: SparkSession, base: str) -> DataFrame:
    """How probable each document is to a byte model and to word counts that never saw a seventh of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    return language_model.score_texts(documents(spark, base), held_out)


def repeated_strings(spark: SparkSession, base: str) -> DataFrame:
    """How many bytes of each document stand in long strings that repeat in the corpus, and a digest of the rest."""
    return suffixes.without_repeats(documents(spark, base)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def spelling_variants(spark: SparkSession, base: str) -> DataFrame:
    """The longer words of the corpus with the spelling that each is a rare variant of."""
    return spelling.spelling_variants(documents(spark, base))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """How likely each document would be labelled good, learned from three quarters of the labels."""
    held_out, docs = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, documents(spark, base)
    model = passage_quality.fitted(docs, spark.read.parquet(f"{base}/labels.parquet").where(~held_out))
    return passage_quality.quality_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= passage_quality.ACCEPTED).cast("int").alias("predicted"))


def infilling_examples(spark: SparkSession, base: str) -> DataFrame:
    """Each document as a fill-in-the-middle example: its form, sizes, and digests of the example and of the text rebuilt from it."""
    return infilling.fill_in_middle(documents(spark, base)).select(
        "doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
        F.sha2(infilling.restored(F.col("text"), F.col("form")), 256).alias("restored_sha256"))
