import json

import pytest
from cardledger.plans import balances as PB
from cardledger.plans import reports as R
from cardledger.plans import workflows as W

from cardledger.operators.reports import PAYLOAD_FIELDS

from .brute import in_order
from .conftest import duck

FOLDERS = ["sf0.01", "odd"]


def _pairs(text):
    """Top-level pairs of a JSON object text, or None when it is not valid JSON."""
    try:
        return json.loads(text, object_pairs_hook=lambda kv: kv)
    except (ValueError, TypeError):
        return None


@pytest.mark.parametrize("folder", FOLDERS)
def test_payload_fields_match_python(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    rows = duck(base).execute("SELECT DISTINCT ON (id) id, raw_payload FROM ledger_txns").fetchall()
    want = {}
    for i, text in rows:
        pairs = _pairs(text) if text is not None else None
        fields = {}
        if isinstance(pairs, list):
            for k, v in pairs:
                fields[k] = v
        valid = text is not None and (pairs is not None or text.strip() == "null")
        pick = {f: (fields.get(f) if isinstance(fields.get(f), str) else None) for f in PAYLOAD_FIELDS}
        want[i] = (valid, *[pick[f] for f in PAYLOAD_FIELDS], text)
    got = {r.transaction_id: tuple(r)[1:] for r in R.payload_fields(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_reversal_links_match_python(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    rows = duck(base).execute("SELECT DISTINCT ON (id) id, card_id, amount, transaction_type, raw_payload "
                              "FROM ledger_txns").fetchall()
    parsed = []
    for i, card, amount, t, text in rows:
        pairs = _pairs(text) if text is not None else None
        fields = dict(pairs) if isinstance(pairs, list) else {}
        parsed.append((i, card, amount, (t or "").rstrip() if t is not None else None, pairs is not None, fields))
    by_rrn = {}
    for i, card, amount, t, ok, f in parsed:
        if t != "REV" and isinstance(f.get("rrn"), str):
            by_rrn.setdefault(f["rrn"], []).append((i, card, amount, t))
    revs = [(i, card, amount, f["original_rrn"]) for i, card, amount, t, ok, f in parsed
            if t == "REV" and ok and isinstance(f.get("original_rrn"), str)]
    named = {}
    for r in revs:
        named[r[3]] = named.get(r[3], 0) + 1
    want = {}
    for i, card, amount, orig in revs:
        cands = by_rrn.get(orig, [])
        if len(cands) == 1:
            o = cands[0]
            want[i] = (o[0], o[1] != card, o[2] != amount, o[3] != "PUR", named[orig] > 1)
        else:
            want[i] = (None, None, None, None, named[orig] > 1)
    got = {r.reversal_id: tuple(r)[1:] for r in R.reversal_links(spark, base).collect()}
    assert got == want


def test_usage_percentiles_rank_bounds(spark, data_root):
    base = f"{data_root}/sf0.01"
    values = sorted(r.usage_percent for r in PB.balance_snapshot(spark, base).collect()
                    if r.usage_percent is not None)
    n = len(values)
    for r in R.usage_percentiles(spark, base).collect():
        assert r.accounts == n
        ranks = [i + 1 for i, v in enumerate(values) if v == r.usage_value]
        assert ranks and min(abs(k - r.p * n) for k in ranks) <= max(1, 0.01 * n)


def test_distinct_cards_within_error(spark, data_root):
    base = f"{data_root}/sf0.01"
    exact = duck(base).execute(
        "SELECT merchant_country, merchant_category, count(DISTINCT card_id), count(DISTINCT id) FROM ledger_txns "
        "WHERE rtrim(transaction_type) = 'PUR' AND merchant_country IS NOT NULL AND merchant_category IS NOT NULL "
        "GROUP BY ALL").fetchall()
    got = {(r.merchant_country, r.merchant_category): (r.cards, r.rows)
           for r in R.approx_distinct_cards_per_merchant(spark, base).collect()}
    assert len(got) == len(exact)
    close = sum(1 for c, m, cards, rows in exact
                if got[(c, m)][1] == rows and abs(got[(c, m)][0] - cards) <= 0.05 * cards)
    assert close >= 0.95 * len(exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_card_issuance_rules(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    con = duck(base)
    want = {r[0] for r in con.execute(
        "SELECT id FROM card_requests WHERE reviewed_at IS NOT NULL AND rtrim(status) <> 'CAN' "
        "AND nullif(trim(rejection_reason), '') IS NULL "
        "AND id NOT IN (SELECT request_id FROM payment_cards WHERE request_id IS NOT NULL)").fetchall()}
    out = W.card_issuance(spark, base).collect()
    assert {r.request_id for r in out} == want
    stored = {r[0] for r in con.execute("SELECT id FROM payment_cards").fetchall()}
    assert len({r.card_id for r in out}) == len(out) and not {r.card_id for r in out} & stored
