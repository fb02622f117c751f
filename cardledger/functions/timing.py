"""Time helpers for wall-clock (``timestamp_ntz``) columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_CHECKPOINT = dt.date(1900, 1, 1)


def midnight(c: str | Column) -> Column:
    """Midnight starting a date, as ``timestamp_ntz``."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("timestamp_ntz")


def movement_day(ts: str | Column) -> Column:
    """The last date whose midnight lies strictly before ``ts``.

    A row counts after a checkpoint date ``d`` exactly when ``created_at`` is
    after ``d``'s midnight, i.e. when ``movement_day(created_at) >= d``. A row at
    exactly midnight belongs to the day before. Grouping the ledger by this day
    lets every "after midnight of d" rule work on daily totals.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(col - F.expr("INTERVAL 1 MICROSECOND"))


def ts_literal(value: str | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal from text like ``2025-03-01 00:00:00``."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value: str | dt.date) -> Column:
    text = value.isoformat() if isinstance(value, dt.date) else value
    return F.lit(text).cast("date")


FIVE_MINUTES_US = 5 * 60 * 1_000_000


def micros(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz`` (independent of the session zone)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col)
