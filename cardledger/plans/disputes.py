"""Dispute jobs that post to the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import refunds as R
from ..operators import reports
from ..session import job_dir, run_dir
from ..sources import storage
from ..sources.tables import SCHEMAS, Tables


def post_refunds(spark: SparkSession, base: str, target: str) -> DataFrame:
    """Post granted refunds below ``target``: a link from each original to its reversal, then the reversal's ledger row.

    An original gets one link, ever; ledger rows are made from the links. A rerun, or a restart after a stop between the
    two writes, therefore adds only what is missing. Returns every granted claim with its outcome.
    """
    t, decided, links = Tables(spark, base), run_dir(spark, "refund-outcomes"), f"{target}/reversal_links"
    R.refund_outcomes(t.dispute_claims, t.ledger_txns).write.parquet(decided)
    outcomes = spark.read.parquet(decided)
    ids, written = t.ledger_txns.select("id"), storage.read_or_none(spark, links)
    if written is not None:
        ids = ids.unionByName(written.select(F.col("reversal_id").alias("id")))
    top = ids.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    new = outcomes.where(F.col("outcome") == R.POSTED).drop("outcome").withColumn("reversal_id", F.lit(top) + F.col("claim_id"))
    storage.append_once(spark, new, links, ["original_id"])
    posted = spark.read.schema(new.schema).parquet(links)
    storage.append_once(spark, R.reversal_rows(posted), f"{target}/ledger_txns", ["id"])
    made = ["reversal_id", *R.TAKEN_OVER, "created_at"]
    mine = posted.select("claim_id", *made)
    # A transaction refunded in an earlier run keeps that reversal, whichever claims came since.
    outcome = (F.when(F.col("reversal_id").isNotNull(), F.lit(R.POSTED))
               .when(F.col("outcome") == R.POSTED, F.lit("REVERSED")).otherwise(F.col("outcome")))
    return (outcomes.select("claim_id", "original_id", "outcome").join(mine, "claim_id", "left")
            .select("claim_id", "original_id", outcome.alias("outcome"), *made))


def dispute_refunds(spark: SparkSession, base: str) -> DataFrame:
    """Refunds granted on disputes, posted as reversals; each original is reversed at most once."""
    return post_refunds(spark, base, job_dir(spark, "refunds", base))


def register_reversals(spark: SparkSession, base: str, target: str) -> DataFrame:
    """Post granted refunds below ``target`` and publish the register of all reversed postings there, which is returned."""
    post_refunds(spark, base, target)
    ledger = Tables(spark, base).ledger_txns.unionByName(spark.read.schema(SCHEMAS["ledger_txns"]).parquet(f"{target}/ledger_txns"))
    storage.publish_tables(spark, {"reversal_register": reports.reversal_register(ledger)}, f"{target}/register", {"reversal_register": "original_id"})
    return spark.read.parquet(f"{storage.published_paths(spark, f'{target}/register')[-1]}/reversal_register")


def reversal_register(spark: SparkSession, base: str) -> DataFrame:
    """Every reversed posting with its reversal, from processor reversals and granted refunds alike."""
    return register_reversals(spark, base, job_dir(spark, "refunds", base))
