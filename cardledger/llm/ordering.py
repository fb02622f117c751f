"""Running totals, row numbers and row keys for a table of any size, without bringing a group into one task."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.session import run_dir, shared_dir

PART = "_part"


def running_totals(df: DataFrame, groups: list[str], order: list[str], weights: dict[str, Column]) -> DataFrame:
    """``df`` with, for each name in ``weights``, the sum of that weight over the earlier rows of the group.

    Rows are dealt by ranges of (groups, order), so a large group spreads over many tasks; each range is
    summed alone and then shifted by the totals of the ranges before it. The dealt rows are checkpointed,
    since another run could draw the ranges elsewhere. Rows equal in groups and order count in any order.
    """
    shared_dir(df.sparkSession)
    keys = [F.col(x) for x in (*groups, *order)]
    dealt = df.repartitionByRange(*keys).withColumn(PART, F.spark_partition_id()).checkpoint()
    own = Window.partitionBy(PART, *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*groups).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    totals = (dealt.groupBy(PART, *groups).agg(*(F.sum(w).alias(n) for n, w in weights.items()))
              .select(F.col(PART).alias("_p"), *(F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)),
                      *(F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"_before_{n}") for n in weights)))
    same = F.col(PART) == F.col("_p")
    for i, g in enumerate(groups):
        same &= F.col(g).eqNullSafe(F.col(f"_g{i}"))
    return (dealt.withColumns({n: F.coalesce(F.sum(w).over(own), F.lit(0)) for n, w in weights.items()})
            .join(totals, same)
            .select(*df.columns, *((F.col(n) + F.col(f"_before_{n}")).alias(n) for n in weights)))


def numbered(df: DataFrame, groups: list[str], order: list[str], name: str) -> DataFrame:
    """``df`` with each row's number in its group, from 0 and without gaps, in the given order."""
    return running_totals(df, groups, order, {name: F.lit(1).cast("long")})


def keyed(df: DataFrame) -> DataFrame:
    """(row, doc): the rows of ``df``, each as a struct with a number of its own, written once and read back.

    Rows need not differ in anything, and their columns may have any name. The numbers are stored, since another run could give
    them to other rows.
    """
    rows = df.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"))
    path = run_dir(df.sparkSession, "rows")
    rows.write.parquet(path)
    return df.sparkSession.read.schema(rows.schema).parquet(path)


def placed(df: DataFrame) -> DataFrame:
    """(row, doc) like ``keyed``, but without a copy: for a table read from Parquet files, where a row is known by its file and
    its place in it. A DataFrame that is not such a table is stored first."""
    try:
        return df.select(F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")).alias("row"), F.struct(
            *(F.col(f"`{c}`") for c in df.columns)).alias("doc"))
    except AnalysisException:
        return keyed(df)
