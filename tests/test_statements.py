import pytest
from pyspark.sql import functions as F

from cardledger.plans import balances as B
from cardledger.plans import reference_sql as S
from cardledger.plans import statements as P

from .conftest import assert_same, rows_of

CASES = [
    (P.closed_statements, S.STATEMENT_CLOSE_SQL),
    (P.statement_reconciliation, S.STATEMENT_RECONCILIATION_SQL),
    (P.statement_backfill, S.STATEMENT_BACKFILL_SQL),
    (P.minimum_payment_status, S.MINIMUM_PAYMENT_STATUS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), base, sql)


def test_closing_keeps_balances_and_rerun_appends_nothing(spark, data_root, tmp_path):
    from cardledger.operators import balances as OB
    from cardledger.sources.tables import Tables
    base = f"{data_root}/sf0.01"
    target = str(tmp_path / "statements")
    first = P.append_closed_statements(spark, base, target).count()
    again = P.append_closed_statements(spark, base, target).count()
    assert first > 0 and again == 0
    t = Tables(spark, base)
    new = spark.read.parquet(target).select(*t.account_statements.columns[1:])
    new = new.withColumn("id", F.lit(10**12) + F.monotonically_increasing_id())
    after = t.account_statements.unionByName(new)
    before_rows = rows_of(B.account_balances(spark, base))
    after_rows = rows_of(OB.realtime_balance(t.card_accounts, after, t.ledger_txns))
    assert before_rows == after_rows


def test_snapshot_publish_keeps_versions(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.01"
    root = str(tmp_path / "snapshot")
    first = B.refresh_snapshot(spark, base, root, "2025-04-01 00:00:00").count()
    second = B.refresh_snapshot(spark, base, root, "2025-04-02 00:00:00")
    assert second.first()["computed_at"].day == 2
    assert second.count() == first
    again = B.refresh_snapshot(spark, base, root, "2025-04-02 00:00:00").count()
    assert again == first
