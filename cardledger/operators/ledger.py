"""The transaction ledger: de-duplicated deliveries, posted rows and daily movement.

The ledger is delivered at least once: rows sharing an ``id`` are identical
copies. Every query counts a row once per id. De-duplication shuffles on
``id``, which is unique, so the shuffle is evenly spread even when one card or
account holds a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import is_code, signed_amount
from ..functions.timing import movement_day


def unique_rows(ledger: DataFrame, *columns: str, ids_unique: bool = False) -> DataFrame:
    """One row per ledger id, keeping only ``columns`` (all columns when none given).

    ``ids_unique`` declares that the ledger already holds one row per id (as
    the checked ingest writes it); the de-duplication shuffle is then skipped.
    """
    cols = list(columns) if columns else ledger.columns
    if "id" not in cols:
        cols = ["id", *cols]
    rows = ledger.select(*cols)
    return rows if ids_unique else rows.dropDuplicates(["id"])


def daily_movement(ledger: DataFrame, upto=None, ids_unique: bool = False) -> DataFrame:
    """Signed net movement per ``(account_id, day)``.

    ``day`` is :func:`movement_day` of ``created_at``: a row created at exactly
    midnight belongs to the previous day, so "created after the midnight of d"
    is ``day >= d``. Pre-aggregating to daily totals shrinks the ledger to at
    most one row per account and day before it meets the statements, which
    also defuses accounts that hold a large share of all rows. ``upto`` (a
    ``timestamp_ntz`` column or literal) keeps rows created at or before it.
    Only numbers and dates are left when ids are made unique, so Spark can hash
    them instead of sorting the ledger.
    """
    rows = ledger
    if upto is not None:
        rows = rows.where(F.col("created_at") <= upto)
    # Copies of an id are identical, so filtering first gives the same rows and reaches the scan.
    moved = (rows.where(is_code("status", "ACT") & (F.col("amount") > 0))
             .select("id", "account_id", movement_day("created_at").alias("day"),
                     signed_amount("transaction_type", "amount").alias("signed")))
    return (unique_rows(moved, ids_unique=ids_unique)
            .groupBy("account_id", "day")
            .agg(F.sum("signed").alias("net")))
