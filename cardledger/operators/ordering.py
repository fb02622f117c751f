"""Order-dependent columns for keys of any size: previous values, running totals and ranks.

A window over a whole key would put every row of a busy card or account in one task. Rows are ordered within
``(key, part)`` instead, where parts are ranges of the order, such as days; what earlier parts contribute comes from
one row per key and part, so the only window over a whole key runs on those few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def in_order(rows: DataFrame, keys: list[str], part: str, order: list[str], previous: list[str] = (),
             totals: list[str] = (), highest: list[str] = ()) -> DataFrame:
    """Add, in ``order`` within ``keys``: ``rank`` (1, 2, ...), ``prev_<c>`` for ``previous``, ``through_<c>``, the running total up
    to and including the row, for ``totals``, and ``top_<c>``, the highest value up to and including the row, for ``highest``.

    A struct that begins with a time or number makes ``top_<c>`` the newest value so far. ``part`` is a column that never falls
    as ``order`` rises. Rows with a NULL key or part are left out.
    """
    w = Window.partitionBy(*keys, part).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = rows.withColumns({"_pos": F.row_number().over(w), **{f"prev_{c}": F.lag(c).over(w) for c in previous},
                               **{f"through_{c}": F.sum(c).over(upto) for c in totals}, **{f"top_{c}": F.max(c).over(upto) for c in highest}})
    parts = ranked.groupBy(*keys, part).agg(
        F.count("*").alias("_n"), F.max(F.struct(F.struct(*order).alias("at"), *[F.col(c).alias(f"v_{c}") for c in previous])).alias("_last"),
        *[F.sum(c).alias(f"_sum_{c}") for c in totals], *[F.max(c).alias(f"_max_{c}") for c in highest])
    whole = Window.partitionBy(*keys).orderBy(part)
    before = whole.rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(*keys, part, F.lag("_last").over(whole).alias("_carry"),
                           *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_before{c}") for c in ("_n", *(f"_sum_{c}" for c in totals))],
                           *[F.max(f"_max_{c}").over(before).alias(f"_before_{c}") for c in highest])
    return (ranked.join(carried, [*keys, part])
            .withColumns({"rank": F.col("_pos") + F.col("_before_n"),
                          **{f"prev_{c}": F.when(F.col("_pos") == 1, F.col(f"_carry.v_{c}")).otherwise(F.col(f"prev_{c}")) for c in previous},
                          **{f"through_{c}": F.coalesce(f"through_{c}", F.lit(0)) + F.col(f"_before_sum_{c}") for c in totals},
                          **{f"top_{c}": F.greatest(f"top_{c}", f"_before_{c}") for c in highest}})
            .drop("_pos", "_carry", "_before_n", *[f"_before_sum_{c}" for c in totals], *[f"_before_{c}" for c in highest]))
