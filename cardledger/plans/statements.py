"""Statement jobs: close a month, reconcile stored statements, rebuild chains, follow payments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import itemizing
from ..operators import statements as S
from ..session import job_dir
from ..sources import storage
from ..sources.tables import SCHEMAS, Tables

CLOSE_CUTOFF = dt.date(2025, 3, 15)
BACKFILL_CUTOFFS = S.monthly_cutoffs(dt.date(2024, 10, 15), dt.date(2025, 3, 15))
PAYMENTS_DUE_BY = dt.date(2025, 3, 28)


def closed_statements(spark: SparkSession, base: str, cutoff: dt.date = CLOSE_CUTOFF) -> DataFrame:
    t = Tables(spark, base)
    return S.close_statements(t.card_accounts, t.account_statements, t.ledger_txns, cutoff)


def append_closed_statements(spark: SparkSession, base: str, target: str,
                             cutoff: dt.date = CLOSE_CUTOFF, generated_at: str | None = None) -> DataFrame:
    """Append the statements closed at ``cutoff`` to the statement table at ``target``.

    Statements whose (account, cutoff) is already stored, in the source table
    or at ``target``, are skipped, so a rerun for the same cutoff appends nothing. New ids lie above all stored ones,
    by account.
    """
    t = Tables(spark, base)
    new = closed_statements(spark, base, cutoff)
    stored = t.account_statements.select("account_id", "cutoff_date")
    fresh = new.join(stored, ["account_id", "cutoff_date"], "left_anti")
    written = storage.read_or_none(spark, target, SCHEMAS["account_statements"])
    ids = t.account_statements.select("id") if written is None else t.account_statements.select("id").unionByName(written.select("id"))
    top = ids.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    stamped = (fresh.withColumns({"id": F.lit(top) + F.col("account_id"), "generated_by": F.lit("SYSTEM"),
                                  "generated_at": F.lit(generated_at or f"{cutoff} 00:00:00").cast("timestamp_ntz")})
               .select(*SCHEMAS["account_statements"].names))
    return storage.append_once(spark, stamped, target, ["account_id", "cutoff_date"])


def statement_close(spark: SparkSession, base: str) -> DataFrame:
    """Close every account's statement at the cutoff and append it to a statement table."""
    target = f"{job_dir(spark, 'statements', base)}/account_statements"
    append_closed_statements(spark, base, target)
    return closed_statements(spark, base)


def statement_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Stored statements that do not chain or do not follow from the ledger."""
    t = Tables(spark, base)
    return S.reconcile_statements(t.account_statements, t.ledger_txns)


def statement_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Monthly statement chains rebuilt from the ledger alone."""
    t = Tables(spark, base)
    return S.backfill_statements(t.card_accounts, t.ledger_txns, BACKFILL_CUTOFFS)


def minimum_payment_status(spark: SparkSession, base: str) -> DataFrame:
    """Whether each due statement's minimum payment was met by its due date."""
    t = Tables(spark, base)
    return S.minimum_payment_status(t.account_statements, t.ledger_txns, PAYMENTS_DUE_BY)


def itemized_statements(spark: SparkSession, base: str) -> DataFrame:
    """The lines of every stored statement: opening balance, then each posting with the running balance."""
    t = Tables(spark, base)
    return itemizing.itemized_statements(t.account_statements, t.ledger_txns, t.payment_cards)


def payment_allocation(spark: SparkSession, base: str) -> DataFrame:
    """How each payment is allocated across the statement periods whose charges it settles, oldest first."""
    t = Tables(spark, base)
    return itemizing.payment_allocation(t.ledger_txns, t.account_statements)
