import datetime as dt

from pyspark.sql import functions as F

from cardledger.operators import cards as C
from cardledger.operators import integrity as I
from cardledger.operators import reports as R
from cardledger.sources.tables import SCHEMAS

from .conftest import rows_of

T0 = dt.datetime(2025, 1, 1, 9, 0)


def test_conform_fills_only_missing_columns(spark):
    raw = spark.createDataFrame([(1, 10, 20, "PUR ", "POS", "5.00", None)],
                                "id long, card_id long, account_id long, transaction_type string, origin string, "
                                "amount string, status string")
    out = I.conform_table(raw, "ledger_txns", F.lit(T0).cast("timestamp_ntz")).first()
    assert out.transaction_type == "PUR" and str(out.amount) == "5.00"
    assert out.status is None                      # present but NULL stays NULL
    assert out.currency == "USD" and out.is_international is False and out.created_by == "SYSTEM"
    assert out.created_at == T0
    assert [f.name for f in SCHEMAS["ledger_txns"].fields] == list(out.asDict())


def test_conform_token_expiry_default(spark):
    raw = spark.createDataFrame([("t", 1, T0)], "token string, card_id long, requested_at timestamp_ntz")
    out = I.conform_table(raw, "txn_tokens", F.lit(T0).cast("timestamp_ntz")).first()
    assert out.expires_at == T0 + dt.timedelta(minutes=10) and out.used is False


def test_apply_blocks_opens_and_closes(spark):
    blocks = spark.createDataFrame(
        [(1, 100, "lost", "ops", T0, None, None, None, True)], SCHEMAS["card_blocks"])
    events = spark.createDataFrame(
        [("BLOCK", 2, 101, T0, "ops", "fraud"),
         ("UNBLOCK", 1, 100, T0 + dt.timedelta(hours=1), "desk", "found"),
         ("UNBLOCK", 1, 100, T0 + dt.timedelta(hours=2), "desk2", "found again"),
         ("UNBLOCK", 9, 100, T0, "desk", "unknown block")],
        "event string, block_id long, card_id long, at timestamp_ntz, by string, reason string")
    after, refused = C.apply_blocks(blocks, events)
    out = {r.id: r for r in after.collect()}
    assert [r.block_id for r in refused.collect()] == [9]
    assert rows_of(C.apply_blocks(after, events)[0]) == rows_of(after)
    assert set(out) == {1, 2}
    assert out[1].active is False and out[1].unblocked_by == "desk2" and out[1].unblock_reason == "found again"
    assert out[2].active is True and out[2].unblocked_at is None and out[2].block_reason == "fraud"


def test_dispute_evidence_fields(spark):
    # Made-up ledger rows and payloads for the test; the second payload is deliberately malformed.
    schema = SCHEMAS["ledger_txns"]
    base = dict.fromkeys(schema.fieldNames())
    rows = []
    for i, payload in [(1, '{"rrn":"111","original_rrn":"000","rrn":"112"}'), (2, '{"rrn":"222"'), (3, '{"rrn":"333"}')]:
        r = dict(base, id=i, card_id=7, account_id=8, transaction_type="PUR", origin="POS", amount=None,
                 currency="USD", status="ACT", is_international=False, raw_payload=payload, created_by="SYSTEM",
                 created_at=T0)
        rows.append(tuple(r[c] for c in schema.fieldNames()))
    ledger = spark.createDataFrame(rows + rows[:1], schema)
    disputes = spark.createDataFrame([(1,), (2,), (1,)], "transaction_id long")
    out = {r.transaction_id: r for r in R.dispute_evidence(disputes, ledger, ["rrn", "original_rrn"]).collect()}
    assert set(out) == {1, 2}
    assert out[1].rrn == "112" and out[1].original_rrn == "000"
    assert out[2].rrn is None and out[2].raw_payload == '{"rrn":"222"'


def test_catalog_tables_cover_codes(spark):
    from cardledger.functions.codes import catalog_tables
    cats = catalog_tables(spark)
    assert len(cats) == 7
    assert sorted(r.code for r in cats["transaction_type"].collect()) == ["ADJ", "PAY", "PUR", "REV", "WIT"]
    assert all(r.active for df in cats.values() for r in df.collect())


def test_append_rows_checks_against_stored(spark, data_root):
    from cardledger.sources.tables import Tables
    t = Tables(spark, f"{data_root}/odd")
    existing = t.card_accounts.where("id is not null").select("id", "account_number", "person_id").first()
    person = t.persons.select("id").first()[0]
    # Made-up incoming accounts: a clean one, a repeated account number, an unknown person, no type.
    new = spark.createDataFrame(
        [(None, "NEW-0001", person, "CRD", "500.00", "ana"),
         (None, existing.account_number, person, "CRD", "500.00", "ana"),
         (None, "NEW-0002", -5, "SAV", None, "ana"),
         (None, "NEW-0003", person, None, None, "ana")],
        "id long, account_number string, person_id long, account_type string, credit_limit string, created_by string")
    accepted, rejected = I.append_rows(t, "card_accounts", new, F.lit(T0).cast("timestamp_ntz"))
    acc = accepted.collect()
    rej = {r.account_number: r.failed for r in rejected.collect()}
    assert [r.account_number for r in acc] == ["NEW-0001"]
    top = t.card_accounts.agg(F.max("id")).first()[0]
    assert acc[0].id > top and acc[0].status == "ACT" and acc[0].currency == "USD" and acc[0].created_at == T0
    assert rej[existing.account_number] == ["unique:account_number"]
    assert rej["NEW-0002"] == ["foreign_key:person_id"]
    assert rej["NEW-0003"] == ["not_null:account_type"]


def test_deactivation_keeps_rows_and_records_history(spark):
    accounts = spark.createDataFrame(
        [(1, "A1", 10, "CRD", "USD", None, "BLO", "ana", T0, None, None, None, None, None),
         (2, "A2", 10, "CRD", "USD", None, "ACT", "ana", T0, None, None, None, None, None)],
        SCHEMAS["card_accounts"])
    reqs = spark.createDataFrame([(1, "CAN", "ops", T0 + dt.timedelta(days=1), "closing")],
                                 "account_id long, new_status string, by string, at timestamp_ntz, reason string")
    updated, history = C.deactivate_accounts(accounts, reqs)
    u = updated.collect()
    assert len(u) == 1 and u[0].status == "CAN" and u[0].deactivated_by == "ops" and u[0].account_number == "A1"
    h = history.collect()
    assert len(h) == 1 and h[0].status == "BLO" and h[0].operation == "U" and h[0].account_id == 1
