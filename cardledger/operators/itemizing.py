"""Ledger rows laid out over statement periods: itemized statements and the allocation of payments.

A period of an account runs from after the midnight of one cutoff to the midnight of the next. Periods are looked up per
account and day, so a busy account's rows stay spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import code, is_code, signed_amount
from ..functions.money import MONEY
from ..functions.timing import movement_day
from .ledger import unique_rows
from .ordering import in_order

BALANCE = "decimal(18,2)"
#: Periods of charges after the last cutoff, and of money that settles no charge yet.
OPEN, CREDIT = "OPEN", "CREDIT"


def posted_rows(ledger: DataFrame, *columns: str) -> DataFrame:
    """Posted ledger rows once per id, with the ``day`` that decides their period."""
    posted = ledger.where(is_code("status", "ACT") & (F.col("amount") > 0))
    return unique_rows(posted, "account_id", "created_at", "transaction_type", "amount", *columns).withColumn("day", movement_day("created_at"))


def itemized_statements(statements: DataFrame, ledger: DataFrame, cards: DataFrame) -> DataFrame:
    """The lines of every statement: its opening balance as line 0, then each posting with the balance after it.

    A statement's period starts at the account's latest earlier cutoff, or with the first posting. Statements that repeat an
    account and cutoff all get their lines.
    """
    earlier = (Window.partitionBy("account_id").orderBy(F.unix_date("cutoff_date"))
               .rangeBetween(Window.unboundedPreceding, -1))
    periods = statements.select(F.col("id").alias("statement_id"), "account_id", "cutoff_date", "opening_balance",
                                F.max("cutoff_date").over(earlier).alias("from_day"))
    posted = posted_rows(ledger, "card_id", "merchant_name")
    days = (posted.select("account_id", "day").distinct().join(periods, "account_id")
            .where((F.col("day") < F.col("cutoff_date")) & (F.col("from_day").isNull() | (F.col("day") >= F.col("from_day"))))
            .select("account_id", "day", "statement_id", "opening_balance"))
    lines = (posted.withColumn("signed_amount", signed_amount().cast(MONEY)).join(days, ["account_id", "day"]))
    lines = in_order(lines, ["statement_id"], "day", ["created_at", "id"], totals=["signed_amount"])
    last4 = cards.select(F.col("id").alias("card_id"), F.right("card_number", F.lit(4)).alias("card_last4"))
    postings = lines.join(last4, "card_id", "left").select(
        "statement_id", F.col("rank").cast("long").alias("line_no"), F.col("id").alias("transaction_id"), "created_at", "card_last4",
        "merchant_name", "signed_amount", (F.col("opening_balance") + F.col("through_signed_amount")).try_cast(BALANCE).alias("running_balance"))
    openings = periods.select("statement_id", F.lit(0).cast("long").alias("line_no"), F.lit(0).cast(MONEY).alias("signed_amount"),
                              F.col("opening_balance").cast(BALANCE).alias("running_balance"))
    return postings.unionByName(openings, allowMissingColumns=True)


def payment_allocation(ledger: DataFrame, statements: DataFrame) -> DataFrame:
    """How much of each payment settles the charges of each statement period, oldest charges first.

    Laid end to end, an account's charges and its credits cover two lines of money; a payment settles a period where their
    stretches overlap. Reversals settle charges like payments but give no rows. What overlaps no charge is ``CREDIT``. The
    opening balance of an account's first statement comes before all rows, as a charge or as a credit.
    """
    posted = posted_rows(ledger).withColumn("kind", code("transaction_type"))
    first = (statements.groupBy("account_id").agg(
        F.array_sort(F.collect_set("cutoff_date")).alias("cutoffs"),
        F.min(F.struct("cutoff_date", -F.col("id"), "opening_balance")).alias("first")))
    opening = F.coalesce(F.col("first.opening_balance"), F.lit(0))
    charged = (posted.where(F.col("kind").isin("PUR", "WIT")).groupBy("account_id", "day").agg(F.sum("amount").alias("charged"))
               .join(first.select("account_id", "cutoffs"), "account_id", "left")
               .select("account_id", F.get(F.filter("cutoffs", lambda c: c > F.col("day")), F.lit(0)).alias("cutoff"), "charged"))
    charged = charged.unionByName(first.where(opening > 0).select("account_id", F.col("first.cutoff_date").alias("cutoff"), opening.alias("charged")))
    by_period = Window.partitionBy("account_id").orderBy("period")  # OPEN sorts after every date
    stretches = (charged.groupBy("account_id", F.coalesce(F.col("cutoff").cast("string"), F.lit(OPEN)).alias("period"))
                 .agg(F.sum("charged").alias("size")).withColumn("upto", F.sum("size").over(by_period))
                 .groupBy("account_id").agg(F.max("upto").alias("charged"), F.collect_list(F.struct(
                     (F.col("upto") - F.col("size")).alias("start"), F.col("upto").alias("end"), "period")).alias("stretches")))

    credits = in_order(posted.where(F.col("kind").isin("PAY", "REV")), ["account_id"], "day", ["created_at", "id"], totals=["amount"])
    days = credits.groupBy("account_id", "day").agg(F.lit(1)).select("account_id", "day")
    accounts = (days.join(stretches, "account_id", "left").join(first.select("account_id", F.greatest(-opening, F.lit(0)).alias("ahead")), "account_id", "left"))
    paid = credits.where(F.col("kind") == "PAY").join(accounts, ["account_id", "day"])
    end = F.col("through_amount") + F.coalesce("ahead", F.lit(0))
    paid = paid.select("id", "account_id", "amount", end.alias("end"), (end - F.col("amount")).alias("start"),
                       F.coalesce("charged", F.lit(0)).alias("charged"), "stretches")
    settled = F.transform(F.coalesce("stretches", F.array()), lambda s: F.struct(
        s["period"].alias("period"), (F.least(F.col("end"), s["end"]) - F.greatest(F.col("start"), s["start"])).alias("allocated")))
    unused = F.struct(F.lit(CREDIT).alias("period"), (F.col("end") - F.greatest("start", "charged")).alias("allocated"))
    return (paid.select("id", "account_id", F.explode(F.concat(settled, F.array(unused))).alias("part"))
            .where(F.col("part.allocated") > 0)
            .select(F.col("id").alias("payment_id"), "part.period", "account_id", F.col("part.allocated").cast(MONEY).alias("allocated")))
