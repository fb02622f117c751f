"""Writing tables safely without a table format: append-once and versioned publishing.

Parquet folders cannot be updated in place, so the jobs here only ever add
files:

* :func:`append_once` adds the rows whose key is not yet in the target, so
  running the same batch again adds nothing.
* :func:`append_by_day` does the same for ledger rows kept in one folder per day,
  where a batch opens only the days it touches.
* :func:`publish_tables` writes a complete new version folder, checks it, and
  only then appends a marker row naming it. Readers follow the newest marker,
  so they keep reading the previous version until the new one is whole, and
  no folder that may be read is ever overwritten. A version may hold whole
  tables or only what it adds to earlier ones (:func:`published_layers`).
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from ..functions.timing import movement_day
from ..session import run_dir

MARKERS = "_published"
#: Partition column of ledgers stored by day.
DAY = "day"
MARKER_SCHEMA = T.StructType([T.StructField("version", T.StringType()),
                              T.StructField("path", T.StringType()),
                              T.StructField("rows", T.LongType()),
                              T.StructField("published_at", T.LongType())])


def read_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The table at ``path``, or None when nothing was written there yet."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        df = reader.parquet(path)
        df.schema  # resolves the path
        return df
    except AnalysisException:
        return None


def append_once(spark: SparkSession, rows: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Append the rows whose ``keys`` are not yet stored at ``path``; return what was appended.

    The new rows are first written to a staging folder under the shared
    folder, then copied to ``path``; the returned DataFrame reads the staging
    folder, so it does not change when ``path`` grows.
    """
    existing = read_or_none(spark, path, rows.schema)
    new = rows if existing is None else rows.join(existing.select(*keys).distinct(), keys, "left_anti")
    staging = run_dir(spark, "append-staging")
    new.write.mode("errorifexists").parquet(staging)
    staged = spark.read.schema(rows.schema).parquet(staging)
    staged.write.mode("append").parquet(path)
    return staged


def append_by_day(spark: SparkSession, rows: DataFrame, path: str, within: tuple[str, ...] = ()) -> None:
    """Append rows, once per ``id``, to the table at ``path``, which is stored by :func:`movement_day` of ``created_at``.

    Copies of an id share their time, so stored ids are looked up only in the days that the batch touches. Days lie within
    folders of the columns ``within``.
    """
    new = rows.withColumn(DAY, movement_day("created_at"))
    stored = read_or_none(spark, path, new.schema)
    if stored is not None:
        days = [r[0] for r in new.select(DAY).distinct().collect()]
        new = new.join(stored.where(F.col(DAY).isin(days)).select("id"), "id", "left_anti")
    new.hint("rebalance", F.col(DAY)).write.partitionBy(*within, DAY).mode("append").parquet(path)


def _mark(spark: SparkSession, root: str, version: str, path: str, rows: int) -> None:
    (spark.createDataFrame([(version, path, rows, time.time_ns())], MARKER_SCHEMA)
     .coalesce(1).write.mode("append").parquet(f"{root}/{MARKERS}"))


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str, unique: dict[str, str] | None = None) -> None:
    """Write several tables as one new version under ``root``; a single marker makes them visible together.

    ``unique`` names a key per table that must not repeat. If it does, the job ends with ``ValueError`` and the version is never read.
    """
    version = uuid.uuid4().hex
    path = f"{root}/version={version}"
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{path}/{name}")
    for name, key in (unique or {}).items():
        if not spark.read.parquet(f"{path}/{name}").groupBy(key).count().where("count > 1").isEmpty():
            raise ValueError(f"{root}: {key} repeats in {name}; not published")
    _mark(spark, root, version, path, len(tables))


def published_paths(spark: SparkSession, root: str) -> list[str]:
    """Folders of all versions published under ``root``, oldest first."""
    markers = read_or_none(spark, f"{root}/{MARKERS}", MARKER_SCHEMA)
    return [] if markers is None else [r["path"] for r in markers.orderBy("published_at").collect()]


def published_layers(spark: SparkSession, root: str, name: str, schema: T.StructType | str) -> DataFrame:
    """The rows of table ``name`` in all versions under ``root``, with ``layer``, the number of their version from 0."""
    rows = spark.createDataFrame([], schema).withColumn("layer", F.lit(0))
    for i, path in enumerate(published_paths(spark, root)):
        rows = rows.unionByName(spark.read.schema(schema).parquet(f"{path}/{name}").withColumn("layer", F.lit(i)))
    return rows
