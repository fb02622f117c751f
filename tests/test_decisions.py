"""Decisions taken in parallel against the same requests decided one after another."""

import os
import random

import pytest
from cardledger.sources.tables import Tables
from cardledger.streaming import jobs as S

from .conftest import rows_of
from .test_streaming import split_table

FACTS = ("unit long, request_id long, t_us long, card_id long, amount_c long, type_code string, checked boolean, limit_c long, start_c long, cutoff_us long, "
         "card_code string, card_reason string, ledger_dup boolean, merchant_name string, authorization_code string, tok string, tok_known boolean, "
         "tok_card long, tok_used boolean, tok_expires_us long, tok_expected_c long, tok_approved boolean, tok_code string, tok_reason string")
MINUTE = 60_000_000


def made_up_facts(seed, limits, n=900):
    """Requests of one account for each limit, with retries, double taps, late retries, zero amounts and payments."""
    rng = random.Random(seed)
    start = [rng.randrange(0, 5_000) for _ in limits]
    tokens, rows, t = [], [], 20_000 * 24 * 60 * MINUTE
    for i in range(n):
        t += rng.choice([0, 1, 2, 3]) * MINUTE
        unit = rng.randrange(len(limits))
        kind = rng.choices(["PUR", "WIT", "PAY", "ADJ"], [8, 1, 2, 1])[0]
        card, merchant = unit * 10 + rng.randrange(2), rng.choice(["A", "B", None])
        bad = rng.random() < 0.05
        expected = rng.choice([None, None, 500])
        used = rng.random() < 0.1
        mine = [x for x in tokens if x[0] == unit]
        if mine and rng.random() < 0.4:
            token = rng.choice(mine)[1]
        else:
            token = (f"t{i}", rng.random() > 0.05, card, used, t + 10 * MINUTE, expected, *((True, "APPROVED", "x") if used else (None, None, None)))
            tokens.append((unit, token))
        rows.append((unit, i, t, card, rng.choice([500, 500, 700, 0, -300, 60]), kind, kind == "PUR", limits[unit], start[unit], rng.choice([0, t + 1]),
                     "CARD_BLK" if bad else None, "Card is currently blocked" if bad else None, merchant is not None and rng.random() < 0.05, merchant,
                     rng.choice(["1", "2"]), *token))
    return rows


def test_stream_goes_on_without_its_earlier_outputs(spark, data_root, tmp_path):
    base, src, progress = f"{data_root}/odd", str(tmp_path / "src"), str(tmp_path / "progress")
    whole = str(tmp_path / "whole")

    def run(out, checkpoint, parts):
        split_table(base, "auth_submissions", src, 2, upto=parts)
        S.stream_authorize(spark, S.read_stream(spark, src, "auth_submissions", 1), Tables(spark, base), out, checkpoint)
        return rows_of(S.final_responses(spark, out)), rows_of(spark.read.parquet(f"{out}/postings"))

    halves = [run(str(tmp_path / f"half{i}"), progress, i) for i in (1, 2)]
    together = [sorted(halves[0][i] + halves[1][i], key=repr) for i in (0, 1)]
    assert together == list(run(whole, f"{whole}/_checkpoint", 2)) and os.path.isdir(f"{whole}/start")
