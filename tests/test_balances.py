import glob
import os
import re
import shutil

import pytest
from pyspark.sql import functions as F

from cardledger.operators import balances as OB
from cardledger.plans import balances as P
from cardledger.plans import integrity as PI
from cardledger.plans import reference_sql as S
from cardledger.plans import reports as R

from cardledger.sources.tables import Tables

from .conftest import assert_same, rows_of
from .test_streaming import split_table

CASES = [
    (P.latest_statement, S.LATEST_STATEMENT_SQL),
    (P.ledger_delta, S.LEDGER_DELTA_SQL),
    (P.account_balances, S.ACCOUNT_BALANCES_SQL),
    (P.balance_as_of, S.BALANCE_AS_OF_SQL),
    (P.balance_snapshot, S.BALANCE_SNAPSHOT_SQL),
    (P.person_exposure, S.PERSON_EXPOSURE_SQL),
    (R.credit_risk_live, S.CREDIT_RISK_LIVE_SQL),
    (R.credit_risk_snapshot, S.CREDIT_RISK_SNAPSHOT_SQL),
    (R.card_activity_summary, S.CARD_ACTIVITY_SUMMARY_SQL),
    (R.international_travel_audit, S.INTERNATIONAL_TRAVEL_AUDIT_SQL),
    (R.travel_country_check, S.TRAVEL_COUNTRY_CHECK_SQL),
    (R.blocked_card_activity, S.BLOCKED_CARD_ACTIVITY_SQL),
    (R.account_card_mismatch, S.ACCOUNT_CARD_MISMATCH_SQL),
    (R.unmasked_card_numbers, S.UNMASKED_CARD_NUMBERS_SQL),
    (R.block_status, S.BLOCK_STATUS_SQL),
    (R.catalog_decode, S.CATALOG_DECODE_SQL),
    (R.duplicate_log, S.DUPLICATE_LOG_SQL),
    (R.expired_card_activity, S.EXPIRED_CARD_ACTIVITY_SQL),
    (R.card_bin_consistency, S.CARD_BIN_CONSISTENCY_SQL),
    (R.issuer_activity, S.ISSUER_ACTIVITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), base, sql)


def static_plan(spark, df):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_balances_from_ingested_ledger_skip_dedupe_and_old_days(spark, data_root, tmp_path):
    base = f"{data_root}/odd"
    t = Tables(spark, base)
    ledger = str(tmp_path / "ledger")
    PI.ingest_ledger_batch(spark, t, t.ledger_txns, ledger, str(tmp_path / "quarantine"))
    fast = P.balances_from_ingested(spark, base, ledger)
    # Rejected rows are absent from the ingested ledger, so compare with the operator on the same rows.
    slow = OB.realtime_balance(t.card_accounts, t.account_statements, spark.read.parquet(ledger))
    assert "hashpartitioning(id#" in static_plan(spark, slow) and "hashpartitioning(id#" not in static_plan(spark, fast)
    assert rows_of(fast) == rows_of(slow)

    newest = t.account_statements.where("account_id is not null").groupBy("account_id").agg(F.max("cutoff_date").alias("cutoff_date"))
    with_one = t.card_accounts.join(newest.where("cutoff_date >= '2025-01-15'").select(F.col("account_id").alias("id")), "id", "left_semi")
    some = OB.balances_by_day(with_one, t.account_statements, spark.read.parquet(ledger))
    oldest = with_one.join(newest, with_one["id"] == newest["account_id"]).agg(F.min("cutoff_date")).first()[0]
    plan = static_plan(spark, some)
    assert plan.count("Scan parquet") == static_plan(spark, OB.latest_statement(with_one, t.account_statements)).count("Scan parquet") + 1
    assert re.search(rf"PartitionFilters: \[[^]]*\(day#\d+ >= {oldest}\)", plan)
    assert rows_of(some) == rows_of(OB.realtime_balance(with_one, t.account_statements, spark.read.parquet(ledger)))


def test_snapshot_takes_in_only_new_files(spark, data_root, tmp_path):
    base, root = str(tmp_path / "base"), str(tmp_path / "root")
    for name in ("card_accounts", "account_statements"):
        shutil.copytree(f"{data_root}/odd/{name}.parquet", f"{base}/{name}.parquet") if os.path.isdir(f"{data_root}/odd/{name}.parquet") else (
            os.makedirs(base, exist_ok=True), shutil.copy(f"{data_root}/odd/{name}.parquet", base))
    moved = lambda: {f.split("load=")[1] for f in spark.read.parquet(*glob.glob(f"{root}/moves=*")).inputFiles()}
    for parts in (1, 2, 3):
        split_table(f"{data_root}/odd", "ledger_txns", base, 3, upto=parts)
        assert rows_of(P.refresh_snapshot(spark, base, root)) == rows_of(P.balance_snapshot(spark, base))
        assert len(glob.glob(f"{root}/moves=*")) == 1
    before = moved()
    # One more statement: its account is calculated anew though the ledger stands still.
    newest = Tables(spark, base).account_statements.where("account_id is not null").orderBy("id").limit(1)
    (Tables(spark, base).account_statements.unionByName(newest.withColumns({"cutoff_date": F.lit("2025-03-01").cast("date"), "id": F.lit(10**9), "closing_balance": F.lit(5)}))
     .coalesce(1).write.parquet(f"{tmp_path}/statements"))
    os.rename(f"{base}/account_statements.parquet", f"{tmp_path}/old.parquet")
    shutil.copytree(f"{tmp_path}/statements", f"{base}/account_statements.parquet")
    assert rows_of(P.refresh_snapshot(spark, base, root)) == rows_of(P.balance_snapshot(spark, base)) and moved() == before
    # A file that was taken in is replaced: everything starts afresh.
    split_table(f"{data_root}/sf0.01", "ledger_txns", base, 3)
    assert rows_of(P.refresh_snapshot(spark, base, root)) == rows_of(P.balance_snapshot(spark, base))
    assert len(glob.glob(f"{root}/moves=*")) == 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_balance_after_every_row_equals_current(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    late = P.balance_as_of(spark, base, "2030-01-01 00:00:00")
    assert rows_of(late) == rows_of(P.account_balances(spark, base))


def test_backfilled_chain_plus_later_rows_equals_balance_without_statements(spark, data_root):
    from cardledger.plans import statements as PS
    base = f"{data_root}/sf0.01"
    t = Tables(spark, base)
    chain = PS.statement_backfill(spark, base)
    last = (chain.where(F.col("cutoff_date") == F.lit("2025-03-15").cast("date"))
            .select("account_id", "cutoff_date", "opening_balance", "closing_balance",
                    F.col("account_id").alias("id")))
    with_last = OB.realtime_balance(t.card_accounts, last, t.ledger_txns)
    no_statements = OB.realtime_balance(t.card_accounts, t.account_statements.where(F.lit(False)), t.ledger_txns)
    assert rows_of(with_last) == rows_of(no_statements)
