"""Derived balances: statement checkpoint plus ledger movement since its cutoff.

A balance is never stored. It is the closing balance of an account's newest
statement (the checkpoint) plus the signed sum of posted ledger rows created
after the checkpoint's midnight. Accounts without a statement start from 0 on
1900-01-01.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codes import is_code
from ..functions.money import MONEY, WIDE_MONEY, usage_percent
from ..functions.timing import EPOCH_CHECKPOINT, date_literal, midnight
from .ledger import daily_movement


def newest_statement(statements: DataFrame, before: Column | None = None) -> DataFrame:
    """Newest statement per account: latest ``cutoff_date``, ties to the highest id.

    Written as ``max(struct(cutoff_date, id, ...))`` so it is aggregated in part and
    then in full: each map task keeps one row per account before the shuffle.
    ``before`` optionally restricts the candidates (e.g. cutoffs before a date).
    """
    rows = statements if before is None else statements.where(before)
    return (rows.groupBy("account_id")
            .agg(F.max(F.struct("cutoff_date", "id", "closing_balance"))
                 .alias("s"))
            .select("account_id",
                    F.col("s.cutoff_date").alias("cutoff_date"),
                    F.col("s.id").alias("statement_id"),
                    F.col("s.closing_balance").alias("closing_balance")))


def latest_statement(accounts: DataFrame, statements: DataFrame,
                     before: Column | None = None) -> DataFrame:
    """Checkpoint per account id: ``account_id, cutoff_date, closing_balance, has_statement``."""
    newest = newest_statement(statements, before)
    return (accounts.select(F.col("id").alias("account_id"))
            .join(newest, "account_id", "left")
            .select("account_id",
                    F.coalesce("cutoff_date", date_literal(EPOCH_CHECKPOINT)).alias("cutoff_date"),
                    F.coalesce("closing_balance", F.lit(0).cast(MONEY)).alias("closing_balance"),
                    F.col("statement_id").isNotNull().alias("has_statement")))


def movement_since(checkpoints: DataFrame, movement: DataFrame,
                   until_day: Column | None = None) -> DataFrame:
    """Add ``delta``: the daily movement with ``day >= cutoff_date`` (and ``day < until_day``).

    An equi-join on ``account_id`` with a range condition on ``day``; the
    aggregate reuses the join's partitioning on ``account_id``.
    """
    m = movement.alias("m")
    cond = (F.col("cp.account_id") == F.col("m.account_id")) & (F.col("m.day") >= F.col("cp.cutoff_date"))
    if until_day is not None:
        cond = cond & (F.col("m.day") < until_day)
    keys = [F.col(f"cp.{c}").alias(c) for c in checkpoints.columns]
    return (checkpoints.alias("cp").join(m, cond, "left")
            .groupBy(*keys)
            .agg(F.coalesce(F.sum("m.net"), F.lit(0)).cast(WIDE_MONEY).alias("delta")))


def rows_since_checkpoints(checkpoints: DataFrame, ledger: DataFrame) -> DataFrame:
    """The rows of a ledger stored by day that can count for one of the ``checkpoints``.

    Days before the oldest checkpoint are opened only for accounts without a statement, and not at all when there are none.
    """
    oldest, without = checkpoints.agg(F.min(F.when(F.col("has_statement"), F.col("cutoff_date"))), F.count_if(~F.col("has_statement"))).first()
    if oldest is None:
        return ledger
    recent = ledger.where(F.col("day") >= F.lit(oldest))
    if not without:
        return recent
    new = checkpoints.where(~F.col("has_statement")).select("account_id")
    return recent.unionByName(ledger.where(F.col("day") < F.lit(oldest)).join(new, "account_id", "left_semi"))


def balances_by_day(accounts: DataFrame, statements: DataFrame, ledger: DataFrame) -> DataFrame:
    """:func:`realtime_balance` over a ledger stored by day with one row per id."""
    cp = latest_statement(accounts, statements)
    return (movement_since(cp, daily_movement(rows_since_checkpoints(cp, ledger), ids_unique=True))
            .select("account_id", (F.col("closing_balance") + F.col("delta")).cast(WIDE_MONEY).alias("current_balance")))


def ledger_delta(accounts: DataFrame, statements: DataFrame, ledger: DataFrame) -> DataFrame:
    """``account_id, cutoff_date, delta`` for every account."""
    cp = latest_statement(accounts, statements)
    return movement_since(cp, daily_movement(ledger)).select("account_id", "cutoff_date", "delta")


def realtime_balance(accounts: DataFrame, statements: DataFrame, ledger: DataFrame) -> DataFrame:
    """``account_id, current_balance`` for every account: checkpoint closing plus delta."""
    cp = latest_statement(accounts, statements)
    return (movement_since(cp, daily_movement(ledger))
            .select("account_id",
                    (F.col("closing_balance") + F.col("delta")).cast(WIDE_MONEY).alias("current_balance")))


def balance_as_of(accounts: DataFrame, statements: DataFrame, ledger: DataFrame, at: Column) -> DataFrame:
    """``account_id, balance`` as it stood at ``at`` (a ``timestamp_ntz``).

    Only statements whose cutoff midnight is at or before ``at`` and ledger rows
    created at or before ``at`` are used; the latter filter reaches the scan.
    """
    cp = latest_statement(accounts, statements, before=midnight("cutoff_date") <= at)
    return (movement_since(cp, daily_movement(ledger, upto=at))
            .select("account_id",
                    (F.col("closing_balance") + F.col("delta")).cast(WIDE_MONEY).alias("balance")))


def balance_snapshot(accounts: DataFrame, balances: DataFrame, now: Column) -> DataFrame:
    """Credit snapshot rows for CRD, ACT accounts with a positive limit.

    ``account_id, account_number, credit_limit, current_balance, usage_percent,
    available_credit, computed_at``.
    """
    crd = (accounts
           .where(is_code("account_type", "CRD") & is_code("status", "ACT") & (F.col("credit_limit") > 0))
           .select(F.col("id").alias("account_id"), "account_number", "credit_limit"))
    return (crd.join(balances, "account_id", "inner")
            .select("account_id", "account_number", "credit_limit", "current_balance",
                    usage_percent("current_balance", "credit_limit").alias("usage_percent"),
                    (F.col("credit_limit") - F.col("current_balance")).cast(WIDE_MONEY).alias("available_credit"),
                    now.alias("computed_at")))
