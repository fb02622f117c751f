"""Jobs that write: what they store, and that running them again adds nothing."""

import datetime as dt
import os
import shutil
from collections import defaultdict

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from cardledger.plans import integrity as PI
from cardledger.plans import reports as PR
from cardledger.plans import workflows as W
from cardledger.session import job_dir
from cardledger.sources import storage
from cardledger.sources.tables import SCHEMAS, ReplacedTables, Tables

from .conftest import rows_of


def test_card_issuance_appends_full_cards_once(spark, data_root):
    base = f"{data_root}/sf0.01"
    first, t = rows_of(W.card_issuance(spark, base)), Tables(spark, base)
    assert first and rows_of(W.card_issuance(spark, base)) == first
    cards = spark.read.schema(SCHEMAS["payment_cards"]).parquet(f"{job_dir(spark, 'card-issuance', base)}/payment_cards").collect()
    taken = {r.request_id for r in t.payment_cards.collect()}
    wanted = {r.id for r in t.card_requests.collect() if r.reviewed_at and r.status.rstrip() != "CAN"
              and not (r.rejection_reason or "").strip() and r.id not in taken}
    assert sorted(r.request_id for r in cards) == sorted(wanted)
    assert not {r.id for r in cards} & {r.id for r in t.payment_cards.collect()} and len({r.id for r in cards}) == len(cards)
    assert all(r.card_number[6:12] == "******" and r.expiry_year == "2029" for r in cards if r.bin)


def test_soft_deactivation_keeps_history(spark, data_root, tmp_path):
    accounts = Tables(spark, f"{data_root}/odd").card_accounts
    some = accounts.where("id is not null").select("id").distinct().orderBy("id").limit(3)
    # Made-up requests for the test.
    requests = some.select(F.col("id").alias("account_id"), F.lit("CAN").alias("new_status"), F.lit("ana").alias("by"),
                           F.lit(dt.datetime(2025, 3, 1)).cast("timestamp_ntz").alias("at"), F.lit("closed").alias("reason"))
    out = rows_of(W.soft_deactivation(accounts, requests, str(tmp_path)))
    (path,) = storage.published_paths(spark, str(tmp_path))
    before = spark.read.parquet(f"{path}/account_history")
    assert rows_of(before.select("account_id", "status")) == rows_of(accounts.join(some, "id", "left_semi").select("id", "status"))
    assert spark.read.parquet(f"{path}/card_accounts").count() == accounts.count()
    assert rows_of(W.soft_deactivation(accounts, requests, str(tmp_path))) == out
    assert storage.published_paths(spark, str(tmp_path)) == [path]


def test_checked_append_quarantines_and_repeats_nothing(spark, data_root, tmp_path):
    base = f"{data_root}/odd"
    ledger, out = Tables(spark, base).ledger_txns, str(tmp_path)
    stored, incoming = ledger.where("id % 3 = 0"), ledger
    first = rows_of(W.checked_append(spark, base, stored, incoming, out))
    sizes = lambda: [spark.read.parquet(f"{out}/{x}").count() for x in ("ledger_txns", "ledger_quarantine")]
    written = sizes()
    assert first and all(r[0] % 3 for r in first) and all(written)
    assert rows_of(W.checked_append(spark, base, stored, incoming, out)) == first and sizes() == written


def test_dispute_case_pack(spark, data_root):
    for folder in ("sf0.01", "odd"):
        base = f"{data_root}/{folder}"
        t = Tables(spark, base)
        ledger = {r.id: r for r in t.ledger_txns.collect()}
        fields = {r.transaction_id: r for r in PR.payload_fields(spark, base).collect()}
        reversals, cutoffs = defaultdict(list), defaultdict(set)
        for r in PR.reversal_links(spark, base).where("original_id is not null").collect():
            reversals[r.original_id].append(r.reversal_id)
        for r in t.account_statements.collect():
            cutoffs[r.account_id].add(r.cutoff_date)
        want = []
        for c in t.dispute_claims.collect():
            for role, i in [("ORIGINAL", c.transaction_id), *(("REVERSAL", i) for i in reversals[c.transaction_id])]:
                row, f = ledger.get(i), fields.get(i)
                if row is None:
                    want.append((c.id, i, role, *[None] * 11))
                    continue
                held = [d for d in cutoffs[row.account_id] if dt.datetime.combine(d, dt.time()) >= row.created_at]
                want.append((c.id, i, role, row.transaction_type, row.amount, row.status, row.created_at, f.rrn, f.original_rrn,
                             f.terminal_id, f.device_id, f.ip, row.raw_payload, min(held, default=None)))
        got = [tuple(r) for r in PR.dispute_case_pack(spark, base).collect()]
        assert sorted(got, key=repr) == sorted(want, key=repr) and want


def test_unknown_codes_and_wide_text_are_reported(spark, data_root, tmp_path):
    base = f"{data_root}/odd"
    accounts = Tables(spark, base).card_accounts.where("id is not null").dropDuplicates(["id"])
    first, second, third = (r.id for r in accounts.orderBy("id").limit(3).collect())
    # Made-up faults for the test; trailing blanks are none.
    (accounts.withColumn("status", F.when(F.col("id") == first, "act").when(F.col("id") == second, "BLO  ").otherwise("ACT"))
     .withColumn("account_type", F.when(F.col("id") == second, "XXX").otherwise("SAV"))
     .withColumn("account_number", F.when(F.col("id") == third, "9" * 21).otherwise(F.col("id").cast("string")))
     .withColumns({c: F.lit("ana") for c in ("created_by", "updated_by", "deactivated_by")})
     .write.parquet(f"{tmp_path}/card_accounts"))
    found = PI.I.integrity_check_all(ReplacedTables(spark, base, str(tmp_path), {"card_accounts"}))
    got = found.where("table_name = 'card_accounts' and rule in ('unknown_code', 'too_long')").collect()
    assert sorted((int(r.row_key), r.rule, r.column_name) for r in got) == sorted(
        [(first, "unknown_code", "status"), (second, "unknown_code", "account_type"), (third, "too_long", "account_number")])


def test_load_accepts_only_children_of_accepted_parents(spark, data_root, monkeypatch, tmp_path):
    monkeypatch.setattr(PI, "run_dir", lambda spark, name: str(tmp_path / name))
    counts = {r.table_name: r for r in PI.master_data_load(spark, f"{data_root}/sf0.01").collect()}
    read = lambda table: spark.read.parquet(str(tmp_path / "master-data" / table))
    for child, column, parent in (("card_accounts", "person_id", "persons"), ("payment_cards", "account_id", "card_accounts"),
                                  ("card_blocks", "card_id", "payment_cards")):
        assert {r[0] for r in read(child).select(column).collect()} <= {r[0] for r in read(parent).select("id").collect()}
        assert read(child).count() == counts[child].accepted > 0
        assert counts[child].accepted + counts[child].rejected == counts[child].rows
