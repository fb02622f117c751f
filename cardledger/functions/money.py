"""Decimal money helpers. Money is never a double."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"
#: Balances and usage are calculated, filtered and banded in these, however large an account grows.
WIDE_MONEY = "decimal(22,2)"
WIDE_PERCENT = "decimal(24,2)"
#: The types that reports show.
REPORT_TYPES = {"delta": MONEY, "current_balance": MONEY, "balance": MONEY, "available_credit": MONEY, "usage_percent": "decimal(7,2)"}


def cents(c: str | Column) -> Column:
    """Round to cents, halves away from zero, as ``decimal(12,2)``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col, 2).cast(MONEY)


def usage_percent(balance: str | Column, limit: str | Column, precision: str = WIDE_PERCENT) -> Column:
    """``round(balance / limit * 100, 2)`` with halves away from zero; NULL for a zero limit."""
    b = F.col(balance) if isinstance(balance, str) else balance
    lim = F.col(limit) if isinstance(limit, str) else limit
    return F.round(b * F.lit(100) / F.nullif(lim, F.lit(0)), 2).try_cast(precision)


def in_report_types(df: DataFrame) -> DataFrame:
    """``df`` with balances and usage in the types of the reports; a value too large for them becomes NULL, its row stays."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in REPORT_TYPES.items() if c in df.columns})
