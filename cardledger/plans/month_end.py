"""Month-end: ledger, statements, balances and credit snapshot as one consistent version."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import in_report_types
from ..functions.timing import ts_literal
from ..operators import balances as B
from ..operators import integrity as I
from ..operators import statements as S
from ..session import job_dir, run_dir
from ..sources import storage
from ..sources.tables import Tables
from .balances import SNAPSHOT_NOW
from .statements import CLOSE_CUTOFF

BALANCE = "decimal(18,2)"


def close_month(spark: SparkSession, base: str, root: str, cutoff: dt.date = CLOSE_CUTOFF, now: str = SNAPSHOT_NOW) -> DataFrame:
    """Close the month at ``cutoff`` under ``root``; a month closed before is returned as it is.

    A version holds the accepted ``ledger_txns``, the ``ledger_quarantine`` with every failed rule, the new
    ``account_statements``, the ``balance_snapshot`` and ``accounts``, the result. One marker makes all of them visible, so
    a job stopped before it leaves nothing behind that a reader or the next run would see.
    """
    done = storage.published_paths(spark, root)
    if not done:
        t, work = Tables(spark, base), run_dir(spark, "month-end")
        I.ledger_failures(I.conform_ledger(t.ledger_txns.dropDuplicates(["id"])), t.payment_cards, t.card_accounts).write.parquet(f"{work}/checked")
        checked = spark.read.parquet(f"{work}/checked")
        ledger = checked.where(F.size("failed") == 0).select(*I.LEDGER_NAMES)
        closed = S.close_statements(t.card_accounts, t.account_statements, ledger, cutoff, money=BALANCE)
        moved = B.movement_since(closed, B.daily_movement(ledger, ids_unique=True))
        (moved.withColumn("current_balance", (F.col("closing_balance") + F.col("delta")).cast(BALANCE)).drop("delta")
         .write.parquet(f"{work}/accounts"))
        accounts = spark.read.parquet(f"{work}/accounts")
        stored = t.account_statements.select("account_id", "cutoff_date")
        top = t.account_statements.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
        statements = (accounts.drop("current_balance").join(stored, ["account_id", "cutoff_date"], "left_anti")
                      .withColumns({"id": F.lit(top) + F.col("account_id"), "generated_by": F.lit("SYSTEM"), "generated_at": ts_literal(now)}))
        snapshot = B.balance_snapshot(t.card_accounts, accounts.select("account_id", "current_balance"), ts_literal(now))
        storage.publish_tables(spark, {
            "ledger_txns": ledger, "ledger_quarantine": I.quarantined_ledger(checked), "account_statements": statements,
            "balance_snapshot": in_report_types(snapshot), "accounts": accounts}, root)
        done = storage.published_paths(spark, root)
    return spark.read.parquet(f"{done[0]}/accounts")


def month_end_close(spark: SparkSession, base: str) -> DataFrame:
    """Every account's closed statement and current balance, published with the ledger and snapshot they follow from."""
    return close_month(spark, base, job_dir(spark, f"month-end-{CLOSE_CUTOFF}", base))
