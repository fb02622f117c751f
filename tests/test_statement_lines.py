"""Statement lines, payment allocation, travel speed, refunds, BIN usage and month-end, each against a plain walk."""

import collections
import datetime as dt
import math
from decimal import Decimal

import pytest
from cardledger.plans import balances as PB
from cardledger.plans import disputes, month_end
from cardledger.plans import reports as PR
from cardledger.plans import statements as PS
from cardledger.sources.tables import SCHEMAS, Tables

from .brute import _rows, _sign, in_order
from .conftest import _norm, duck, rows_of

FOLDERS = ["sf0.01", "odd"]
LEDGER = "SELECT DISTINCT ON (id) * FROM ledger_txns"
strip = lambda s: (s or "").rstrip(" ")
start_of = lambda day: dt.datetime.combine(day, dt.time())


def posted_by_account(con):
    out = collections.defaultdict(list)
    for r in _rows(con, LEDGER):
        if strip(r["status"]) == "ACT" and r["amount"] and r["amount"] > 0:
            out[r["account_id"]].append(r)
    for own in out.values():
        own.sort(key=lambda r: (r["created_at"], r["id"]))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_statement_lines(spark, data_root, folder):
    con = duck(f"{data_root}/{folder}")
    posted, statements = posted_by_account(con), _rows(con, "SELECT * FROM account_statements")
    numbers = {r["id"]: r["card_number"] for r in _rows(con, "SELECT id, card_number FROM payment_cards")}
    cutoffs, want = collections.defaultdict(set), []
    for s in statements:
        cutoffs[s["account_id"]].add(s["cutoff_date"])
    for s in statements:
        balance = s["opening_balance"]
        since = max((start_of(c) for c in cutoffs[s["account_id"]] if c < s["cutoff_date"]), default=dt.datetime.min)
        want.append((s["id"], 0, None, None, None, None, Decimal(0), balance))
        own = [r for r in posted[s["account_id"]] if since < r["created_at"] <= start_of(s["cutoff_date"])]
        for i, r in enumerate(own, 1):
            moved = _sign(r["transaction_type"]) * r["amount"]
            balance += moved
            number = numbers.get(r["card_id"])
            want.append((s["id"], i, r["id"], r["created_at"], number and number[-4:], r["merchant_name"], moved, balance))
    got = PS.itemized_statements(spark, f"{data_root}/{folder}").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(((*w[:6], w[6].quantize(Decimal("0.01")), w[7]) for w in want), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_payments_settle_oldest_charges(spark, data_root, folder):
    con = duck(f"{data_root}/{folder}")
    statements = collections.defaultdict(list)
    for s in _rows(con, "SELECT * FROM account_statements"):
        statements[s["account_id"]].append(s)
    want = collections.Counter()
    for account, rows in posted_by_account(con).items():
        own = statements[account]
        cuts = sorted({s["cutoff_date"] for s in own})
        charges, credits = collections.deque(), collections.deque()
        if own:
            first = min(own, key=lambda s: (s["cutoff_date"], -s["id"]))
            if first["opening_balance"] > 0:
                charges.append([str(first["cutoff_date"]), first["opening_balance"]])
            elif first["opening_balance"] < 0:
                credits.append([None, -first["opening_balance"]])
        for r in rows:
            kind = strip(r["transaction_type"])
            if kind in ("PUR", "WIT"):
                charges.append([next((str(c) for c in cuts if start_of(c) >= r["created_at"]), "OPEN"), r["amount"]])
            elif kind in ("PAY", "REV"):
                credits.append([(r["id"], account) if kind == "PAY" else None, r["amount"]])
        while credits:
            payment, left = credits.popleft()
            while left > 0:
                period, part = (charges[0][0], min(left, charges[0][1])) if charges else ("CREDIT", left)
                if payment:
                    want[payment[0], period, account] += part
                left -= part
                if charges:
                    charges[0][1] -= part
                    if charges[0][1] == 0:
                        charges.popleft()
    got = {(r.payment_id, r.period, r.account_id): r.allocated for r in PS.payment_allocation(spark, f"{data_root}/{folder}").collect()}
    assert got == dict(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_impossible_travel(spark, data_root, folder):
    last, want = {}, {}
    rows = [r for r in _rows(duck(f"{data_root}/{folder}"), LEDGER) if strip(r["transaction_type"]) in ("PUR", "WIT")
            and strip(r["origin"]) in ("POS", "ATM") and r["latitude"] is not None and r["longitude"] is not None and r["card_id"] is not None]
    for r in sorted(rows, key=lambda r: (r["created_at"], r["id"])):
        before, last[r["card_id"]] = last.get(r["card_id"]), r
        if before:
            a, b, c, d = (math.radians(x) for x in (before["latitude"], before["longitude"], r["latitude"], r["longitude"]))
            chord = math.dist((math.cos(a) * math.cos(b), math.cos(a) * math.sin(b), math.sin(a)), (math.cos(c) * math.cos(d), math.cos(c) * math.sin(d), math.sin(c)))
            km, seconds = 2 * 6371 * math.asin(min(1, chord / 2)), (r["created_at"] - before["created_at"]).total_seconds()
            if km > 900 * seconds / 3600:
                want[r["id"]] = (before["id"], r["card_id"], km, seconds)
    got = {r.transaction_id: tuple(r)[1:] for r in PR.impossible_travel(spark, f"{data_root}/{folder}").collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], rel=1e-6) for k in want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_refunds_post_once(spark, data_root, folder, tmp_path):
    base, con = f"{data_root}/{folder}", duck(f"{data_root}/{folder}")
    ledger = {r["id"]: r for r in _rows(con, LEDGER)}
    undone = {r.original_id for r in PR.reversal_links(spark, base).collect()}
    want, taken = {}, set()
    for c in _rows(con, "SELECT DISTINCT ON (id) * FROM dispute_claims ORDER BY id"):
        if strip(c["resolution"]) != "REFUND" or c["resolved_at"] is None:
            continue
        r = ledger.get(c["transaction_id"])
        if r is None:
            want[c["id"]] = "UNKNOWN"
        elif strip(r["transaction_type"]) not in ("PUR", "WIT") or strip(r["status"]) != "ACT" or not r["amount"] or r["amount"] <= 0:
            want[c["id"]] = "INELIGIBLE"
        elif r["id"] in undone:
            want[c["id"]] = "REVERSED"
        else:
            want[c["id"]] = "REPEATED" if r["id"] in taken else "POSTED"
            taken.add(r["id"])
    first = rows_of(disputes.post_refunds(spark, base, str(tmp_path)))
    assert {r[0]: r[2] for r in first} == want and len(first) == len(want)
    assert rows_of(disputes.post_refunds(spark, base, str(tmp_path))) == first
    posted = spark.read.parquet(f"{tmp_path}/ledger_txns").collect()
    assert len(posted) == len({r.id for r in posted}) == len(taken) and not {r.id for r in posted} & ledger.keys()


@pytest.mark.parametrize("folder", FOLDERS)
def test_register_holds_reversals_and_refunds(spark, data_root, folder, tmp_path):
    base, target = f"{data_root}/{folder}", f"{tmp_path}/refunds"
    register = rows_of(disputes.register_reversals(spark, base, target))
    t = Tables(spark, base)
    ledger, claims = {r.id: r for r in t.ledger_txns.collect()}, {c.id: c for c in t.dispute_claims.collect()}
    want = {}
    for r in PR.reversal_links(spark, base).where("original_id is not null").collect():
        made, was = ledger[r.reversal_id], ledger[r.original_id]
        entry = (made.created_at, made.id, was.amount, made.amount, made.created_by, None)
        want[was.id] = min(want.get(was.id, entry), entry, key=lambda e: e[:2])
    refunds = [r for r in disputes.post_refunds(spark, base, target).collect() if r.outcome == "POSTED"]
    for r in refunds:
        assert r.original_id not in want
        claim = claims[r.claim_id]
        want[r.original_id] = (claim.resolved_at, r.reversal_id, r.amount, r.amount, claim.resolved_by, claim.reason)
    assert register == sorted(((k, i, at, *(_norm(x) for x in rest)) for k, (at, i, *rest) in want.items()), key=repr)
    assert refunds and rows_of(disputes.register_reversals(spark, base, target)) == register

    # Once the refunds stand in the stored ledger, a job that knows nothing of them gives the same register and posts nothing.
    later = tmp_path / "later"
    later.mkdir()
    (later / "dispute_claims.parquet").symlink_to(f"{base}/dispute_claims.parquet")
    posted = spark.read.schema(SCHEMAS["ledger_txns"]).parquet(f"{target}/ledger_txns")
    t.ledger_txns.unionByName(posted).write.parquet(f"{later}/ledger_txns.parquet")
    assert rows_of(disputes.register_reversals(spark, str(later), f"{tmp_path}/again")) == register
    assert spark.read.parquet(f"{tmp_path}/again/ledger_txns").isEmpty()


def test_month_closes_once(spark, data_root, tmp_path):
    base, root = f"{data_root}/sf0.01", str(tmp_path / "month")
    first = rows_of(month_end.close_month(spark, base, root))
    assert rows_of(month_end.close_month(spark, base, root)) == first
    version = month_end.storage.published_paths(spark, root)
    assert len(version) == 1
    ledger = spark.read.parquet(f"{version[0]}/ledger_txns")
    held = spark.read.parquet(f"{version[0]}/ledger_quarantine")
    ids = {r.id for r in ledger.select("id").collect()}
    assert len(ids) == ledger.count() and ids | {r.id for r in held.select("id").collect()} == {r["id"] for r in _rows(duck(base), LEDGER)}
    con, moved = duck(base), collections.Counter()
    closing = {r[0]: r[3] for r in first}
    for account, rows in posted_by_account(con).items():
        moved[account] = sum(_sign(r["transaction_type"]) * r["amount"] for r in rows if r["id"] in ids and r["created_at"] > start_of(PS.CLOSE_CUTOFF))
    assert all(r[-1] == closing[r[0]] + moved[r[0]] for r in first)
    snapshot = {r.account_id: r.current_balance for r in spark.read.parquet(f"{version[0]}/balance_snapshot").collect()}
    assert snapshot.keys() == {r.account_id for r in PB.balance_snapshot(spark, base).collect()}
    assert all(v == {r[0]: r[-1] for r in first}[k] for k, v in snapshot.items())
