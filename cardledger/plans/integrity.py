"""Integrity, conform and checked-load jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import integrity as I
from ..session import job_dir, run_dir
from ..sources import storage
from ..sources.tables import ReplacedTables, Tables


def not_null_violations(spark: SparkSession, base: str) -> DataFrame:
    """Missing mandatory values in the ledger, cards, accounts and persons."""
    return I.not_null_violations(Tables(spark, base))


def type_violations(spark: SparkSession, base: str) -> DataFrame:
    """Over-long text, malformed JSON payloads and malformed UUID tokens."""
    return I.type_violations(Tables(spark, base))


def check_rule_violations(spark: SparkSession, base: str) -> DataFrame:
    """Rows breaking the gender, travel-date, positive-amount and operation checks."""
    return I.check_rule_violations(Tables(spark, base))


def duplicate_key_violations(spark: SparkSession, base: str) -> DataFrame:
    """Primary and unique key values held by more than one row."""
    return I.duplicate_keys(Tables(spark, base))


def orphan_references(spark: SparkSession, base: str) -> DataFrame:
    """References pointing at no existing row."""
    return I.orphan_references(Tables(spark, base))


def integrity_check_all(spark: SparkSession, base: str) -> DataFrame:
    """Every declared rule over every stored table in one violation list."""
    return I.integrity_check_all(Tables(spark, base))


def ledger_conform(spark: SparkSession, base: str) -> DataFrame:
    """Raw ledger rows cast to the declared schema, codes trimmed, nothing dropped."""
    return I.conform_ledger(Tables(spark, base).ledger_txns)


def ingest_ledger_batch(spark: SparkSession, tables: Tables, batch: DataFrame, ledger_path: str,
                        quarantine_path: str, stored: DataFrame | None = None) -> None:
    """Append a batch's accepted rows to the ledger at ``ledger_path``, stored by day, once per id and
    its failed rows, with every failed rule, to ``quarantine_path``.

    The batch is checked once and staged in the shared folder; both outputs
    are split from the staged rows. Running the same batch again appends
    nothing to either table.
    """
    checked = I.ledger_failures(I.conform_ledger(batch).dropDuplicates(["id"]), tables.payment_cards,
                                tables.card_accounts)
    staged_path = run_dir(spark, "ledger-checked")
    checked.write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    stored_ids = None if stored is None else stored.select("id")
    storage.append_once(spark, I.quarantined_ledger(staged, stored_ids).withColumn("failed",
                                                                                   F.array_join("failed", ";")),
                        quarantine_path, ["id", "failed"])
    storage.append_by_day(spark, I.accepted_ledger(staged, stored_ids, ids_unique=True), ledger_path)


def ledger_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Load the whole stored ledger as one incoming batch into the validated ledger; a rerun adds nothing."""
    ledger = spark.read.parquet(ingested_ledger(spark, base)).select(*I.LEDGER_NAMES)
    return ledger.join(Tables(spark, base).ledger_txns.select("id"), "id", "left_semi")


def ingested_ledger(spark: SparkSession, base: str) -> str:
    """The folder of the validated ledger, with every row of the stored ledger taken in."""
    t, out = Tables(spark, base), job_dir(spark, "ledger-ingest", base)
    ingest_ledger_batch(spark, t, t.ledger_txns, f"{out}/ledger_txns", f"{out}/ledger_quarantine")
    return f"{out}/ledger_txns"


def master_data_load(spark: SparkSession, base: str) -> DataFrame:
    """Conform and validate the master tables, write accepted and rejected rows, count outcomes per table.

    Each table is checked once; the written outputs and the counts are read
    from what was written. Parents come before their children, whose references
    must name an accepted row.
    """
    t = Tables(spark, base)
    out = run_dir(spark, "master-data")
    counts = []
    for i, table in enumerate(I.MASTER_TABLES):
        parents = ReplacedTables(spark, base, out, set(I.MASTER_TABLES[:i]))
        I.master_failures(t, table, parents).write.mode("errorifexists").parquet(f"{out}/_checked/{table}")
        checked = spark.read.parquet(f"{out}/_checked/{table}")
        (checked.where(F.size("failed") == 0).drop("failed")
         .write.mode("errorifexists").parquet(f"{out}/{table}"))
        (checked.where(F.size("failed") > 0).withColumn("failed", F.array_join("failed", ";"))
         .write.mode("errorifexists").parquet(f"{out}/{table}_rejected"))
        counts.append(checked.agg(F.count("*").alias("rows"),
                                  F.count(F.when(F.size("failed") == 0, 1)).alias("accepted"),
                                  F.count(F.when(F.size("failed") > 0, 1)).alias("rejected"))
                      .select(F.lit(table).alias("table_name"), "rows", "accepted", "rejected"))
    return reduce(DataFrame.unionByName, counts)
