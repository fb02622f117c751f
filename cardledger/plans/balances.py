"""Balance jobs: checkpoints, deltas, current and past balances, snapshots."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import is_code
from ..functions.money import in_report_types, usage_percent
from ..functions.timing import ts_literal
from ..operators import balances as B
from ..operators.ledger import daily_movement
from ..session import job_dir
from ..sources import storage
from ..sources.tables import SCHEMAS, Tables
from .integrity import ingested_ledger

# Default "now" for the snapshot jobs: the end of the stored period.
SNAPSHOT_NOW = "2025-04-01 00:00:00"
# The instant of the past-balance job.
BALANCE_AS_OF = "2025-03-01 00:00:00"


def latest_statement(spark: SparkSession, base: str) -> DataFrame:
    """Newest statement checkpoint of every account, defaulted when it has none."""
    t = Tables(spark, base)
    return B.latest_statement(t.card_accounts, t.account_statements)


def ledger_delta(spark: SparkSession, base: str) -> DataFrame:
    """Signed ledger movement of every account after its checkpoint's midnight."""
    t = Tables(spark, base)
    return in_report_types(B.ledger_delta(t.card_accounts, t.account_statements, t.ledger_txns))


def account_balances(spark: SparkSession, base: str) -> DataFrame:
    """Current balance of every account: checkpoint closing plus movement since."""
    t = Tables(spark, base)
    return in_report_types(B.realtime_balance(t.card_accounts, t.account_statements, t.ledger_txns))


def balances_from_ingested(spark: SparkSession, base: str, ledger_path: str | None = None) -> DataFrame:
    """Current balances over a ledger written by the checked ingest.

    Without ``ledger_path``, the stored ledger is ingested first; what was ingested before is not appended again. Ids are
    unique there and days have folders of their own, so no id shuffle is needed and days before the oldest checkpoint stay unread.
    """
    t = Tables(spark, base)
    ledger = spark.read.parquet(ledger_path or ingested_ledger(spark, base))
    balances = B.balances_by_day(t.card_accounts, t.account_statements, ledger)
    return balances.withColumn("current_balance", F.col("current_balance").try_cast("decimal(18,2)"))


def balance_as_of(spark: SparkSession, base: str, at: str = BALANCE_AS_OF) -> DataFrame:
    """Balance of every account as it stood at ``at``."""
    t = Tables(spark, base)
    return in_report_types(B.balance_as_of(t.card_accounts, t.account_statements, t.ledger_txns, ts_literal(at)))


def balance_snapshot(spark: SparkSession, base: str, now: str = SNAPSHOT_NOW) -> DataFrame:
    """The credit balance snapshot rows (not yet published)."""
    t = Tables(spark, base)
    accounts = t.card_accounts
    balances = B.realtime_balance(accounts, t.account_statements, t.ledger_txns)
    return in_report_types(B.balance_snapshot(accounts, balances, ts_literal(now)))


def person_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Per customer: number of credit accounts, total limit, total balance and usage."""
    t = Tables(spark, base)
    accounts = t.card_accounts
    balances = B.realtime_balance(accounts, t.account_statements, t.ledger_txns)
    crd = (accounts.where(is_code("account_type", "CRD") & F.col("credit_limit").isNotNull())
           .select(F.col("id").alias("account_id"), "person_id", "credit_limit"))
    persons = t.persons.select(F.col("id").alias("person_id"))
    return (crd.join(balances, "account_id")
            .groupBy("person_id")
            .agg(F.count("*").alias("crd_accounts"),
                 F.sum("credit_limit").try_cast("decimal(14,2)").alias("total_limit"),
                 F.sum("current_balance").try_cast("decimal(14,2)").alias("total_balance"))
            .join(persons, "person_id", "left_semi")
            .select("person_id", "crd_accounts", "total_limit", "total_balance",
                    usage_percent("total_balance", "total_limit", "decimal(9,2)").alias("usage_percent")))


MOVES = ["id", "account_id", "transaction_type", "amount", "status", "created_at"]
BALANCES = "account_id long, cutoff_date date, closing_balance decimal(12,2), has_statement boolean, current_balance decimal(22,2)"
FILES = "path string, size long, modified timestamp, moves string"
LOAD = "load"


def refresh_snapshot(spark: SparkSession, base: str, root: str, now: str = SNAPSHOT_NOW) -> DataFrame:
    """Bring the credit snapshot under ``root`` up to date and publish it as a new version, which is returned.

    Only ledger files that no version has taken in are read. Their rows go, once per id, to a narrow ledger stored by load and
    day, and balances move on by the new loads; only accounts whose newest statement changed are calculated from their
    statement on. Should a file that was taken in have changed or gone, everything starts afresh. A version is written
    completely and checked for a unique ``account_id`` before readers see it.
    """
    t, done = Tables(spark, base), storage.published_paths(spark, root)
    files = t.ledger_txns.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct().collect()
    taken = {tuple(r)[:3]: r.moves for r in spark.read.schema(FILES).parquet(f"{done[-1]}/files").collect()} if done else {}
    if taken and taken.keys() <= {tuple(f) for f in files}:
        path, known = next(iter(taken.values())), spark.read.schema(BALANCES).parquet(f"{done[-1]}/balances")
        loads = [r[0] for r in spark.read.schema(f"{LOAD} string").parquet(f"{done[-1]}/loads").collect()]
    else:
        path, known, taken, loads = f"{root}/moves={uuid.uuid4().hex}", None, {}, []
    new = [f.file_path for f in files if tuple(f) not in taken]
    if new:
        added = spark.read.schema(SCHEMAS["ledger_txns"]).parquet(*new).where(is_code("status", "ACT") & (F.col("amount") > 0)).select(*MOVES)
        storage.append_by_day(spark, added.dropDuplicates(["id"]).withColumn(LOAD, F.lit(f"load-{uuid.uuid4().hex}")), path, (LOAD,))
    moves = spark.read.parquet(path)
    # Loads of a refresh that stopped before its version are new too.
    fresh = moves.where(~F.col(LOAD).isin(loads))

    def moved(checkpoints: DataFrame, rows: DataFrame, start: str) -> DataFrame:
        return (B.movement_since(checkpoints, daily_movement(rows, ids_unique=True))
                .select(*cp.columns, (F.col(start) + F.col("delta")).cast("decimal(22,2)").alias("current_balance")))

    cp = B.latest_statement(t.card_accounts, t.account_statements).distinct()
    if known is None:
        balances = moved(cp, B.rows_since_checkpoints(cp, moves), "closing_balance")
    else:
        same = known.join(cp, cp.columns, "left_semi")
        changed = cp.join(same.select("account_id"), "account_id", "left_anti")
        theirs = moves.join(changed.select("account_id"), "account_id", "left_semi")
        balances = moved(same, fresh, "current_balance").unionByName(moved(changed, B.rows_since_checkpoints(changed, theirs), "closing_balance"))
    snapshot = in_report_types(B.balance_snapshot(t.card_accounts, balances.select("account_id", "current_balance"), ts_literal(now)))
    storage.publish_tables(spark, {
        "balances": balances, "snapshot": snapshot, "files": spark.createDataFrame([(*f, path) for f in files], FILES),
        "loads": moves.select(LOAD).distinct()}, root, {"snapshot": "account_id"})
    return spark.read.parquet(f"{storage.published_paths(spark, root)[-1]}/snapshot")


def balance_snapshot_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Publish a fresh credit balance snapshot in the shared folder and return it."""
    return refresh_snapshot(spark, base, job_dir(spark, "balance-snapshot", base))
