"""Streaming jobs run over the stored tables until caught up, returning their final results.

The ledger, submissions or change feed are read as file streams; the other
tables are static. Outputs and progress go to the folder ``out``: a job given the
same one again goes on where it stopped. Without it, a new folder under the
session's shared folder (``spark.checkpoint.dir``) is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import history as H
from ..functions.money import in_report_types
from ..session import run_dir
from ..sources.tables import Tables
from ..streaming import jobs as S

# Files taken per micro-batch; each file is a unit of arrival.
FILES_PER_BATCH = 1000


def streaming_balance(spark: SparkSession, base: str, source: str | None = None,
                      files_per_batch: int = FILES_PER_BATCH, out: str | None = None) -> DataFrame:
    """Account balances kept current as the ledger streams in (``source`` holds the streamed ledger)."""
    t = Tables(spark, base)
    out = out or run_dir(spark, "stream-balance")
    S.stream_balances(spark, S.read_stream(spark, source or base, "ledger_txns", files_per_batch), t.card_accounts,
                      t.account_statements, out, f"{out}/_checkpoint")
    return in_report_types(S.final_balances(spark, t.card_accounts, t.account_statements, out))


def streaming_risk_alerts(spark: SparkSession, base: str, source: str | None = None,
                      files_per_batch: int = FILES_PER_BATCH, out: str | None = None) -> DataFrame:
    """The first time each credit account's streamed usage reaches 70 and 90 percent."""
    t = Tables(spark, base)
    out = out or run_dir(spark, "stream-risk")
    S.stream_balances(spark, S.read_stream(spark, source or base, "ledger_txns", files_per_batch), t.card_accounts,
                      t.account_statements, out, f"{out}/_checkpoint", alerts=True)
    alerts = spark.read.parquet(f"{out}/alerts")
    return in_report_types(alerts.select("account_id", "threshold", "usage_percent", "balance", "credit_limit", "batch_id"))


def streaming_ledger_ingest(spark: SparkSession, base: str, source: str | None = None,
                      files_per_batch: int = FILES_PER_BATCH, out: str | None = None) -> DataFrame:
    """Validated ledger rows appended once per id as the ledger streams in."""
    t = Tables(spark, base)
    out = out or run_dir(spark, "stream-ingest")
    S.stream_ledger_ingest(spark, S.read_stream(spark, source or base, "ledger_txns", files_per_batch), t.payment_cards,
                           t.card_accounts, out, f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/ledger_txns").select("id", "amount", "card_id", "created_at")


def streaming_duplicate_alerts(spark: SparkSession, base: str, source: str | None = None,
                      files_per_batch: int = FILES_PER_BATCH, out: str | None = None) -> DataFrame:
    """Repeated postings within five minutes, alerted as the ledger streams in."""
    out = out or run_dir(spark, "stream-duplicates")
    S.stream_duplicate_alerts(spark, S.read_stream(spark, source or base, "ledger_txns", files_per_batch), out,
                              f"{out}/_checkpoint")
    return S.final_duplicate_alerts(spark, out)


def streaming_international_alerts(spark: SparkSession, base: str, source: str | None = None,
                      files_per_batch: int = FILES_PER_BATCH, out: str | None = None) -> DataFrame:
    """International postings classified against travel windows as they stream in."""
    t = Tables(spark, base)
    out = out or run_dir(spark, "stream-travel")
    S.stream_international_alerts(spark, S.read_stream(spark, source or base, "ledger_txns", files_per_batch),
                                  t.payment_cards, t.travel_reports, out, f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/alerts").drop("batch_id", "batch")


def streaming_authorization(spark: SparkSession, base: str, source: str | None = None,
                      files_per_batch: int = FILES_PER_BATCH, out: str | None = None) -> DataFrame:
    """Idempotent authorization of the submission stream in arrival order."""
    t = Tables(spark, base)
    out = out or run_dir(spark, "stream-auth")
    S.stream_authorize(spark, S.read_stream(spark, source or base, "auth_submissions", files_per_batch), t, out,
                       f"{out}/_checkpoint")
    return S.final_responses(spark, out)


def streaming_change_history(spark: SparkSession, base: str, source: str | None = None,
                      files_per_batch: int = FILES_PER_BATCH, out: str | None = None) -> DataFrame:
    """The change feed applied to all entities as it streams in; returns the before-images of accounts."""
    out = out or run_dir(spark, "stream-history")
    S.stream_change_history(spark, S.read_stream(spark, source or base, "entity_changes", files_per_batch), Tables(spark, base),
                            out, f"{out}/_checkpoint")
    return S.final_history(spark, H.ACCOUNT, out).drop("seq")
