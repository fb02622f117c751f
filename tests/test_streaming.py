import os
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from cardledger.plans import balances as PB
from cardledger.plans import integrity as PI
from cardledger.plans import reports as PR
from cardledger.plans import statements as PS
from cardledger.plans import streaming as P
from cardledger.sources.tables import SCHEMAS, Tables
from cardledger.streaming import jobs as S
from cardledger.streaming.state import StoredState

from .conftest import rows_of


ARRIVAL = {"auth_submissions": [("received_at", "ascending"), ("request_id", "ascending")]}


def split_table(base, name, dest, parts, upto=None):
    """Copy a stored table into ``dest/name.parquet/`` as ``parts`` files, oldest first.

    Submissions are split in arrival order, so the files arrive as the terminals sent them.
    """
    table = pq.read_table(f"{base}/{name}.parquet")
    if name in ARRIVAL:
        table = table.sort_by(ARRIVAL[name])
    folder = os.path.join(dest, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    for i in range(parts if upto is None else upto):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return dest


@pytest.fixture(scope="module")
def odd_parts(data_root, tmp_path_factory):
    base = f"{data_root}/odd"
    dest = str(tmp_path_factory.mktemp("src"))
    for name in ("ledger_txns", "auth_submissions", "entity_changes"):
        split_table(base, name, dest, 3)
    return base, dest


def test_streaming_balance_equals_batch(spark, odd_parts):
    base, src = odd_parts
    assert rows_of(P.streaming_balance(spark, base, src, 1)) == rows_of(PB.account_balances(spark, base))


def test_streaming_ingest_equals_batch(spark, odd_parts):
    base, src = odd_parts
    got = P.streaming_ledger_ingest(spark, base, src, 1)
    want = PI.ledger_ingest(spark, base).select("id", "amount", "card_id", "created_at")
    assert rows_of(got) == rows_of(want)


def test_streaming_duplicates_equal_batch(spark, odd_parts):
    base, src = odd_parts
    assert rows_of(P.streaming_duplicate_alerts(spark, base, src, 1)) == rows_of(PR.duplicate_log(spark, base))


def test_streaming_travel_equals_batch(spark, odd_parts):
    base, src = odd_parts
    want = PR.international_travel_audit(spark, base).select("transaction_id", "report_id", "card_id", "travel_status")
    assert rows_of(P.streaming_international_alerts(spark, base, src, 1)) == rows_of(want)


def test_balance_restart_from_checkpoint(spark, data_root, tmp_path):
    base = f"{data_root}/odd"
    src = str(tmp_path / "src")
    out = str(tmp_path / "out")
    t = Tables(spark, base)
    split_table(base, "ledger_txns", src, 3, upto=2)
    S.stream_balances(spark, S.read_stream(spark, src, "ledger_txns", 1), t.card_accounts, t.account_statements,
                      out, f"{out}/_checkpoint")
    split_table(base, "ledger_txns", src, 3)
    S.stream_balances(spark, S.read_stream(spark, src, "ledger_txns", 1), t.card_accounts, t.account_statements,
                      out, f"{out}/_checkpoint")
    got = S.final_balances(spark, t.card_accounts, t.account_statements, out)
    assert rows_of(got) == rows_of(PB.account_balances(spark, base))


def test_streamed_balances_follow_a_statement_that_closes_meanwhile(spark, data_root, tmp_path):
    base, src, out = f"{data_root}/odd", str(tmp_path / "src"), str(tmp_path / "out")
    split_table(base, "ledger_txns", src, 2, upto=1)
    P.streaming_balance(spark, base, src, 1, out)
    later = str(tmp_path / "later")
    for name in ("card_accounts", "ledger_txns"):
        os.makedirs(later, exist_ok=True)
        os.symlink(f"{base}/{name}.parquet", f"{later}/{name}.parquet")
    target = f"{tmp_path}/closed"
    PS.append_closed_statements(spark, base, target)
    Tables(spark, base).account_statements.unionByName(spark.read.schema(SCHEMAS["account_statements"]).parquet(target)).write.parquet(f"{later}/account_statements.parquet")
    split_table(base, "ledger_txns", src, 2)
    assert rows_of(P.streaming_balance(spark, later, src, 1, out)) == rows_of(PB.account_balances(spark, later))
    changed = PB.latest_statement(spark, later).exceptAll(PB.latest_statement(spark, base))
    assert changed.count() > 5


def test_authorization_restart_posts_once(spark, data_root, tmp_path):
    from pyspark.sql import functions as F
    base = f"{data_root}/odd"
    src = str(tmp_path / "src")
    out = str(tmp_path / "out")
    t = Tables(spark, base)
    split_table(base, "auth_submissions", src, 3, upto=2)
    S.stream_authorize(spark, S.read_stream(spark, src, "auth_submissions", 1), t, out, f"{out}/_checkpoint")
    split_table(base, "auth_submissions", src, 3)
    S.stream_authorize(spark, S.read_stream(spark, src, "auth_submissions", 1), t, out, f"{out}/_checkpoint")
    postings = spark.read.parquet(f"{out}/postings")
    assert postings.count() == postings.select("request_id").distinct().count()
    subs = t.auth_submissions.dropDuplicates(["request_id"]).where(F.col("token").isNotNull())
    per_token = (postings.join(subs, "request_id").groupBy(F.lower(F.trim("token"))).count()
                 .where("count > 1"))
    assert per_token.count() == 0


def test_streaming_authorization_matches_arrival_order_walk(spark, odd_parts):
    from .brute import in_order
    base, src = odd_parts
    want = in_order(base, with_tokens=True, arrival=True)
    got = {r.request_id: (r.outcome_code, r.approved, r.is_replay)
           for r in P.streaming_authorization(spark, base, src, 1).collect()}
    diff = {k: (got.get(k), v) for k, v in want.items() if got.get(k) != v}
    assert not diff, list(diff.items())[:10]


class CountedMap(dict):
    """A map of the state store that counts what is asked of it."""

    asked = 0

    def exists(self):
        return bool(self)

    def getValue(self, key):
        self.asked += 1
        return self.get(key)

    def updateValue(self, key, value):
        self.asked += 1
        self[key] = value


def test_account_state_is_read_and_written_once_a_batch():
    balance = SimpleNamespace(get=lambda: None, update=lambda value: None)
    store = SimpleNamespace(balance=balance, approvals=CountedMap({("card",): ([5],)}), results=CountedMap())
    state = StoredState(store, 0)
    for t in (30, 10, 20):
        assert state.duplicate(("card",), t)
        state.remember(("card",), t)
        assert state.result(f"token {t}") is None
    state.record("token 10", (True, None, None))
    assert state.result("token 10") == (True, None, None)
    state.save()
    assert store.approvals == {("card",): ([5, 10, 20, 30],)} and store.approvals.asked == 2
    assert store.results == {("token 10",): (True, None, None)} and store.results.asked == 1
