"""Straightforward, row-by-row versions of the ordered authorization jobs for tests.

They read the small test tables into Python and walk every request in order,
scanning plain lists; nothing is partitioned or pruned.
"""

import datetime as dt
from decimal import Decimal

from cardledger.plans import reference_sql as S

from .conftest import duck

FIVE = dt.timedelta(minutes=5)
REASONS = {"CARD_NF": "Card not found", "CARD_BLK": "Card is currently blocked",
           "INSUF_LIM": "Insufficient credit limit", "DUPLICATE": "Duplicate transaction detected",
           "INVALID": "amount must be positive", "APPROVED": "Transaction authorized successfully"}


def _rows(con, sql):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def _sign(t):
    t = (t or "").rstrip()
    return 1 if t in ("PUR", "WIT") else -1 if t in ("PAY", "REV") else 0


def in_order(base, with_tokens=False, arrival=False):
    con = duck(base)
    reqs = _rows(con, "SELECT DISTINCT ON (request_id) * REPLACE (CAST(round(amount, 2) AS DECIMAL(12,2)) AS amount) "
                      "FROM auth_submissions")
    order = "received_at" if arrival else "requested_at"
    reqs.sort(key=lambda r: (r[order], r["request_id"]))
    elig = {r["request_id"]: r for r in _rows(con, S.CARD_ELIGIBILITY_SQL)}
    info = {r["request_id"]: r for r in _rows(con, "WITH " + S._BALANCES + "," + S._REQUESTS +
                                              " SELECT request_id, account_id, bin_type FROM elig")}
    bal = {r["account_id"]: r["current_balance"] for r in _rows(con, S.ACCOUNT_BALANCES_SQL)}
    cutoff = {r["account_id"]: r["cutoff_date"] for r in _rows(con, S.LATEST_STATEMENT_SQL)}
    limit = {r["id"]: r["credit_limit"] for r in _rows(con, "SELECT id, credit_limit FROM card_accounts")}
    ledger = _rows(con, "SELECT DISTINCT ON (id) card_id, amount, merchant_name, authorization_code, created_at "
                        "FROM ledger_txns WHERE merchant_name IS NOT NULL AND authorization_code IS NOT NULL")
    tokens = {r["token"].strip().lower(): r for r in _rows(con, "SELECT * FROM txn_tokens")}
    approvals = []
    used_here = {}
    out = {}
    for r in reqs:
        t = r["requested_at"]
        rid = r["request_id"]
        if with_tokens:
            key = (r["token"] or "").strip().lower() if r["token"] is not None else None
            tk = tokens.get(key) if key is not None else None
            if tk is None:
                out[rid] = ("INVALID_TOKEN", False, False)
                continue
            if tk["card_id"] != r["card_id"]:
                out[rid] = ("TOKEN_MISMATCH", False, False)
                continue
            used = tk["used"] or key in used_here
            if not used and t > tk["expires_at"]:
                out[rid] = ("TOKEN_EXPIRED", False, False)
                continue
            if tk["expected_amount"] is not None and tk["expected_amount"] != r["amount"]:
                out[rid] = ("AMOUNT_MISMATCH", False, False)
                continue
            if used:
                res = (tk["result_code"], tk["result_approved"]) if tk["used"] else used_here[key]
                out[rid] = (res[0], res[1], True)
                continue
        e = elig[rid]
        acct = info[rid]["account_id"]
        if e["rejection_code"] is not None:
            code = e["rejection_code"]
        else:
            b = bal.get(acct, Decimal("0.00"))
            lim = limit.get(acct)
            checked = info[rid]["bin_type"] == "CRD" and (r["transaction_type"] or "").rstrip() == "PUR"
            key4 = (r["card_id"], r["amount"], r["merchant_name"], r["authorization_code"])
            dup = r["merchant_name"] is not None and r["authorization_code"] is not None and (
                any((x["card_id"], x["amount"], x["merchant_name"], x["authorization_code"]) == key4
                    and t - FIVE < x["created_at"] <= t for x in ledger)
                or any(k == key4 and t - FIVE < at <= t for k, at in approvals))
            if checked and lim is not None and b + r["amount"] > lim:
                code = "INSUF_LIM"
            elif dup:
                code = "DUPLICATE"
            elif r["amount"] <= 0:
                code = "INVALID"
            else:
                code = "APPROVED"
                approvals.append((key4, t))
                cut = cutoff.get(acct)
                if cut is not None and t > dt.datetime.combine(cut, dt.time()):
                    bal[acct] = b + _sign(r["transaction_type"]) * r["amount"]
        if with_tokens and code != "INVALID":
            used_here[key] = (code, code == "APPROVED")
        out[rid] = (code, code == "APPROVED", False)
    return out


REFS = {
    "person": [("card_accounts", "person_id")],
    "account": [("payment_cards", "account_id"), ("account_statements", "account_id"),
                ("card_requests", "account_id"), ("ledger_txns", "account_id")],
    "card": [("ledger_txns", "card_id"), ("card_blocks", "card_id"), ("travel_reports", "card_id"),
             ("txn_tokens", "card_id")],
    "txn": [],
}
TABLE = {"person": "persons", "account": "card_accounts", "card": "payment_cards", "txn": "ledger_txns"}


def change_feed(base, entity):
    """Walk the feed in seq order; returns (history rows, final rows by id, rejected rows)."""
    con = duck(base)
    current = {r["id"]: r for r in _rows(con, f"SELECT DISTINCT ON (id) * FROM {TABLE[entity]}")}
    refs = set()
    for t, c in REFS[entity]:
        refs |= {r[c] for r in _rows(con, f"SELECT DISTINCT {c} FROM {t} WHERE {c} IS NOT NULL")}
    changes = _rows(con, f"SELECT DISTINCT ON (seq) * FROM entity_changes WHERE entity = '{entity}'")
    changes.sort(key=lambda r: r["seq"])
    history, rejected = [], []
    for ch in changes:
        k = ch["entity_id"]
        if ch["op"] not in ("U", "D"):
            rejected.append((ch["seq"], "bad_op"))
            continue
        if k not in current:
            rejected.append((ch["seq"], "missing_key"))
            continue
        if ch["op"] == "D" and k in refs:
            rejected.append((ch["seq"], "referenced"))
            continue
        history.append((k, dict(current[k]), ch["changed_at"], ch["op"]))
        if ch["op"] == "D":
            del current[k]
        else:
            # A U whose struct is missing sets every column to NULL.
            new = ch[entity] or {c: None for c in current[k] if c != "id"}
            current[k] = {"id": k, **new}
    return history, current, rejected
