"""Monthly statements: closing, reconciling, rebuilding and payment follow-up.

All of them work on the daily movement of :mod:`.ledger`: a period "after the
midnight of a and at or before the midnight of b" is exactly the days
``a <= day < b``, so a statement needs the sum of a few daily totals, never the
raw ledger rows.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import is_code
from ..functions.money import MONEY
from ..functions.timing import EPOCH_CHECKPOINT, date_literal, midnight
from .balances import latest_statement, movement_since
from .ledger import daily_movement, unique_rows


def close_statements(accounts: DataFrame, statements: DataFrame, ledger: DataFrame, cutoff: dt.date,
                     minimum_share: float = 0.10, due_days: int = 15, money: str = MONEY) -> DataFrame:
    """A new statement per account at ``cutoff``.

    Opening is the prior statement's closing (the latest with an earlier
    cutoff, ties to the highest id; 0.00 without one); closing adds the
    movement of ``(prior cutoff, cutoff]``. The minimum payment is
    ``minimum_share`` of a positive closing, due ``due_days`` after the cutoff. Amounts are of the type ``money``.
    """
    cut = date_literal(cutoff)
    prior = latest_statement(accounts, statements, before=F.col("cutoff_date") < cut)
    moved = movement_since(prior, daily_movement(ledger), until_day=cut)
    closing = (F.col("closing_balance") + F.col("delta")).cast(money)
    return moved.select(
        "account_id", cut.alias("cutoff_date"), F.col("closing_balance").cast(money).alias("opening_balance"),
        closing.alias("closing_balance"),
        F.when(closing > 0, F.round(closing * F.lit(Decimal(str(minimum_share))), 2)).otherwise(F.lit(0)).cast(money)
        .alias("minimum_payment"),
        F.date_add(cut, due_days).alias("payment_due_date"))


def reconcile_statements(statements: DataFrame, ledger: DataFrame) -> DataFrame:
    """Stored statements whose opening is not the prior closing or whose closing does not follow."""
    days = F.datediff("cutoff_date", F.lit("1900-01-01").cast("date"))
    w = Window.partitionBy("account_id").orderBy(days).rangeBetween(Window.unboundedPreceding, -1)
    s = statements.select(F.col("id").alias("statement_id"), "account_id", "cutoff_date", "opening_balance",
                          "closing_balance",
                          F.max(F.struct("cutoff_date", "id", "closing_balance")).over(w).alias("prior"))
    s = s.withColumn("from_day", F.coalesce(F.col("prior.cutoff_date"), date_literal(EPOCH_CHECKPOINT)))
    m = daily_movement(ledger).alias("m")
    cond = ((F.col("s.account_id") == F.col("m.account_id")) & (F.col("m.day") >= F.col("s.from_day"))
            & (F.col("m.day") < F.col("s.cutoff_date")))
    keys = [F.col(f"s.{c}").alias(c) for c in ("statement_id", "account_id", "cutoff_date", "opening_balance",
                                                 "closing_balance")]
    j = (s.alias("s").join(m, cond, "left")
         .groupBy(*keys, F.col("s.prior.closing_balance").alias("expected_opening"))
         .agg(F.coalesce(F.sum("m.net"), F.lit(0)).alias("moved")))
    expected_closing = (F.col("opening_balance") + F.col("moved")).cast(MONEY)
    return (j.select("statement_id", "account_id", "cutoff_date", "opening_balance", "expected_opening",
                     "closing_balance", expected_closing.alias("expected_closing"))
            .where((F.col("expected_opening").isNotNull() & (F.col("opening_balance") != F.col("expected_opening")))
                   | (F.col("closing_balance") != F.col("expected_closing"))))


def monthly_cutoffs(first: dt.date, last: dt.date) -> list[dt.date]:
    """The same day of each month from ``first`` to ``last``."""
    out, d = [], first
    while d <= last:
        out.append(d)
        d = dt.date(d.year + (d.month == 12), d.month % 12 + 1, d.day)
    return out


def backfill_statements(accounts: DataFrame, ledger: DataFrame, cutoffs: list[dt.date]) -> DataFrame:
    """Statement chain per account from the ledger alone: opening 0, each opening the previous closing.

    Daily totals are assigned to the period whose cutoff follows them, summed
    per (account, period), and chained with a running sum over each account's
    handful of periods.
    """
    cuts = sorted(cutoffs)
    period = F.lit(None).cast("date")
    for c in reversed(cuts):
        period = F.when(F.col("day") < date_literal(c), date_literal(c)).otherwise(period)
    per_period = (daily_movement(ledger).withColumn("cutoff_date", period)
                  .where(F.col("cutoff_date").isNotNull())
                  .groupBy("account_id", "cutoff_date").agg(F.sum("net").alias("net")))
    grid = accounts.select(F.col("id").alias("account_id"),
                           F.explode(F.array(*[date_literal(c) for c in cuts])).alias("cutoff_date"))
    w = Window.partitionBy("account_id").orderBy("cutoff_date").rowsBetween(Window.unboundedPreceding, 0)
    chained = (grid.join(per_period, ["account_id", "cutoff_date"], "left")
               .withColumn("closing", F.sum(F.coalesce("net", F.lit(0))).over(w)))
    return chained.select("account_id", "cutoff_date",
                          (F.col("closing") - F.coalesce("net", F.lit(0))).cast(MONEY).alias("opening_balance"),
                          F.col("closing").cast(MONEY).alias("closing_balance"))


def minimum_payment_status(statements: DataFrame, ledger: DataFrame, due_by: dt.date) -> DataFrame:
    """For each due statement, whether payments after its cutoff reached the minimum by the due date.

    Payments count when created after the cutoff's midnight and before the
    midnight ending the due date. They are pre-aggregated per account and
    calendar day, keeping apart rows at exactly midnight.
    """
    pay = (unique_rows(ledger.where(is_code("transaction_type", "PAY") & is_code("status", "ACT")
                                    & (F.col("amount") > 0)), "account_id", "amount", "created_at")
           .select("account_id", F.to_date("created_at").alias("d"),
                   (F.col("created_at") == midnight(F.to_date("created_at"))).alias("at_midnight"), "amount")
           .groupBy("account_id", "d", "at_midnight").agg(F.sum("amount").alias("paid")))
    due = statements.where((F.col("minimum_payment") > 0) & F.col("payment_due_date").isNotNull()
                           & (F.col("payment_due_date") <= date_literal(due_by)))
    s = due.select(F.col("id").alias("statement_id"), "account_id", "cutoff_date", "minimum_payment",
                   "payment_due_date").alias("s")
    p = pay.alias("p")
    after_cut = (F.col("p.d") > F.col("s.cutoff_date")) | ((F.col("p.d") == F.col("s.cutoff_date"))
                                                           & ~F.col("p.at_midnight"))
    cond = (F.col("s.account_id") == F.col("p.account_id")) & after_cut & (F.col("p.d") <= F.col("s.payment_due_date"))
    j = (s.join(p, cond, "left")
         .groupBy("s.statement_id", "s.account_id", "s.cutoff_date", "s.minimum_payment")
         .agg(F.coalesce(F.sum("p.paid"), F.lit(0)).cast(MONEY).alias("paid_amount")))
    return j.select("statement_id", "account_id", "cutoff_date", "minimum_payment", "paid_amount",
                    F.when(F.col("paid_amount") >= F.col("minimum_payment"), "MET").otherwise("MISSED")
                    .alias("status"))
