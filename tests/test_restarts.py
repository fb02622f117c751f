"""Jobs stopped right after one of their writes and started again must give what an uninterrupted run gives."""

from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from cardledger.functions.money import in_report_types
from cardledger.operators import reports as R
from cardledger.plans import balances as PB
from cardledger.sources import storage
from cardledger.sources.tables import Tables
from cardledger.streaming import jobs as S

from .conftest import rows_of
from .test_streaming import split_table


class Stopped(Exception):
    pass


def stop_at(monkeypatch, end, before=False):
    """Raise once around the write to the first path with this ending."""
    write, left = DataFrameWriter.parquet, [1]

    def stopping(self, path, *args, **options):
        hit = left and path.endswith(end)
        if hit and before:
            left.clear()
            raise Stopped(path)
        write(self, path, *args, **options)
        if hit:
            left.clear()
            raise Stopped(path)

    monkeypatch.setattr(DataFrameWriter, "parquet", stopping)


@pytest.fixture(scope="module")
def source(data_root, tmp_path_factory):
    base, dest = f"{data_root}/odd", str(tmp_path_factory.mktemp("parts"))
    for name in ("ledger_txns", "auth_submissions"):
        split_table(base, name, dest, 2)
    return base, dest


def authorize(spark, source, out):
    base, parts = source
    S.stream_authorize(spark, S.read_stream(spark, parts, "auth_submissions", 1), Tables(spark, base), out, f"{out}/_checkpoint")
    return rows_of(S.final_responses(spark, out)), rows_of(spark.read.parquet(f"{out}/postings"))


@pytest.fixture(scope="module")
def uninterrupted(spark, source, tmp_path_factory):
    return authorize(spark, source, str(tmp_path_factory.mktemp("whole")))


@pytest.mark.parametrize("table", ["responses", "postings", "token_results"])
def test_authorization_stream_stopped_inside_a_batch(spark, source, uninterrupted, tmp_path, monkeypatch, table):
    stop_at(monkeypatch, f"{table}/batch=1")
    with pytest.raises(Exception, match="Stopped"):
        authorize(spark, source, str(tmp_path))
    assert authorize(spark, source, str(tmp_path)) == uninterrupted


def test_risk_alerts_stopped_inside_a_batch(spark, source, tmp_path, monkeypatch):
    base, parts = source
    t = Tables(spark, base)

    def alerts(out):
        S.stream_balances(spark, S.read_stream(spark, parts, "ledger_txns", 1), t.card_accounts, t.account_statements, out, f"{out}/_checkpoint", alerts=True)
        return rows_of(spark.read.parquet(f"{out}/alerts"))

    whole = alerts(f"{tmp_path}/whole")
    stop_at(monkeypatch, "alerts/batch=1")
    with pytest.raises(Exception, match="Stopped"):
        alerts(f"{tmp_path}/stopped")
    assert alerts(f"{tmp_path}/stopped") == whole


def test_snapshot_stopped_before_its_marker(spark, data_root, tmp_path, monkeypatch):
    base, root = f"{data_root}/odd", str(tmp_path)
    stop_at(monkeypatch, storage.MARKERS, before=True)
    with pytest.raises(Stopped):
        PB.refresh_snapshot(spark, base, root)
    assert rows_of(PB.refresh_snapshot(spark, base, root)) == rows_of(PB.balance_snapshot(spark, base))


def test_usage_beyond_the_report_type_keeps_its_row(spark):
    # Made-up accounts: the second owes far more than the report's percent type can show.
    accounts = spark.createDataFrame([(1, "A1", Decimal("100.00")), (2, "A2", Decimal("1.00"))], "id long, account_number string, credit_limit decimal(12,2)")
    cards = spark.createDataFrame([(10, 1, "One", "ACT"), (20, 2, "Two", "ACT")], "id long, account_id long, cardholder_name string, status string")
    balances = spark.createDataFrame([(1, Decimal("80.00")), (2, Decimal("99999999999.00"))], "account_id long, current_balance decimal(22,2)")
    found = {r.card_id: (r.usage_percent, r.risk) for r in in_report_types(R.credit_risk_live(accounts, cards, balances)).collect()}
    assert found == {10: (Decimal("80.00"), "MEDIUM"), 20: (None, "HIGH")}
