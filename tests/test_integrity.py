import json

import pytest

from cardledger.plans import integrity as P
from cardledger.plans import reference_sql as S

from .conftest import assert_same, duck

CASES = [
    (P.not_null_violations, S.NOT_NULL_VIOLATIONS_SQL),
    (P.check_rule_violations, S.CHECK_RULE_VIOLATIONS_SQL),
    (P.duplicate_key_violations, S.DUPLICATE_KEY_VIOLATIONS_SQL),
    (P.orphan_references, S.ORPHAN_REFERENCES_SQL),
    (P.ledger_conform, S.LEDGER_CONFORM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), base, sql)


def _valid(text):
    try:
        json.loads(text)
        return True
    except ValueError:
        return False


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bad_json_matches_python_parser(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    rows = duck(base).execute("SELECT CAST(id AS VARCHAR), raw_payload FROM ledger_txns "
                              "WHERE raw_payload IS NOT NULL").fetchall()
    want = sorted(k for k, p in rows if not _valid(p))
    got = sorted(r.row_key for r in P.type_violations(spark, base).collect()
                 if r.table_name == "ledger_txns" and r.rule == "bad_json")
    assert got == want


def test_ingest_is_idempotent(spark, data_root, tmp_path):
    from cardledger.sources.tables import Tables
    base = f"{data_root}/odd"
    t = Tables(spark, base)
    ledger, quarantine = str(tmp_path / "ledger"), str(tmp_path / "quarantine")
    P.ingest_ledger_batch(spark, t, t.ledger_txns.where("id % 2 = 0"), ledger, quarantine)
    half = spark.read.parquet(ledger).count()
    P.ingest_ledger_batch(spark, t, t.ledger_txns, ledger, quarantine)
    first = spark.read.parquet(ledger).count()
    P.ingest_ledger_batch(spark, t, t.ledger_txns, ledger, quarantine)
    stored = spark.read.parquet(ledger)
    assert 0 < half < first
    assert stored.count() == stored.select("id").distinct().count() == first
    assert spark.read.parquet(quarantine).count() > 0
