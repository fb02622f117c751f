"""Refunds granted on disputed transactions, posted as reversals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import code, is_code
from ..sources.tables import LEDGER_COLUMNS
from .ledger import unique_rows
from .reports import reversal_links

POSTED = "POSTED"
#: What a posted refund takes over from the transaction that it reverses.
TAKEN_OVER = ["card_id", "account_id", "amount", "currency"]


def refund_outcomes(claims: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per claim resolved as a refund, with ``outcome``: first match of UNKNOWN (no such transaction), INELIGIBLE
    (not a posted purchase or withdrawal), REVERSED (a reversal already names it), REPEATED (an earlier claim refunds it), POSTED.
    """
    granted = (claims.where(is_code("resolution", "REFUND") & F.col("resolved_at").isNotNull()).dropDuplicates(["id"])
               .select(F.col("id").alias("claim_id"), F.col("transaction_id").alias("original_id"), "reason",
                       F.col("resolved_by").alias("operator"), F.col("resolved_at").alias("created_at")))
    first = granted.groupBy("original_id").agg(F.min("claim_id").alias("first_claim"))
    named = ledger.join(first.select("original_id"), F.col("id") == F.col("original_id"), "left_semi")
    eligible = code("transaction_type").isin("PUR", "WIT") & is_code("status", "ACT") & (F.col("amount") > 0)
    originals = (unique_rows(named, "transaction_type", "status", *TAKEN_OVER)
                 .select(F.col("id").alias("original_id"), F.coalesce(eligible, F.lit(False)).alias("eligible"), *TAKEN_OVER))
    undone = reversal_links(ledger).where(F.col("original_id").isNotNull()).select("original_id", F.lit(True).alias("undone")).distinct()
    facts = first.join(originals, "original_id").join(undone, "original_id", "left")
    outcome = (F.when(F.col("eligible").isNull(), F.lit("UNKNOWN")).when(~F.col("eligible"), F.lit("INELIGIBLE"))
               .when(F.col("undone"), F.lit("REVERSED")).when(F.col("claim_id") > F.col("first_claim"), F.lit("REPEATED")).otherwise(F.lit(POSTED)))
    return granted.join(facts, "original_id", "left").select(
        "claim_id", "original_id", outcome.alias("outcome"), "reason", "operator", "created_at", *TAKEN_OVER)


def reversal_rows(links: DataFrame) -> DataFrame:
    """The ledger rows of posted refunds; their payload names the original, so that :func:`reversal_links` finds it."""
    payload = F.to_json(F.struct(F.col("original_id").cast("string").alias("refund_of"), F.col("reason").alias("refund_reason")))
    known = {"transaction_type": F.lit("REV"), "status": F.lit("ACT"), "is_international": F.lit(False), "created_by": F.col("operator"),
             "created_at": F.col("created_at"), "raw_payload": payload, **{c: F.col(c) for c in TAKEN_OVER}}
    return links.select(F.col("reversal_id").alias("id"),
                        *[known.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in LEDGER_COLUMNS])
