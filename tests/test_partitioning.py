from datetime import datetime
from decimal import Decimal

import pytest

from cardledger.operators import integrity, reports
from cardledger.sources.tables import SCHEMAS


def shuffles_of(node, column):
    """How many shuffles of the plan carry a column."""
    children = node.children()
    own = node.nodeName() == "Exchange" and f"{column}#" in node.output().mkString(",")
    return own + sum(shuffles_of(children.apply(i), column) for i in range(children.size()))


def test_references_of_a_batch_are_checked_in_one_shuffle_of_its_rows(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        batch = spark.createDataFrame([(i, *[None] * 18) for i in range(9)], SCHEMAS["ledger_txns"])
        checked = integrity.ledger_failures(batch, spark.range(3), spark.range(3))
        assert shuffles_of(checked._jdf.queryExecution().executedPlan(), "raw_payload") == 1
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_reversals_are_paired_without_parsing_payloads_again(spark):
    row = lambda i, kind, payload: (i, 1, 1, kind, "POS", Decimal(5), "USD", "ACT", *[None] * 7, False, payload, "op", datetime(2025, 1, i))
    # References made up for the test.
    ledger = spark.createDataFrame([row(1, "PUR", '{"rrn":"7"}'), row(2, "REV", '{"original_rrn":"7"}'), row(2, "REV", '{"original_rrn":"7"}')], SCHEMAS["ledger_txns"])
    links = reports.reversal_links(ledger)
    assert [(r.reversal_id, r.original_id, r.twice) for r in links.collect()] == [(2, 1, False)]
    assert "raw_payload" not in links._jdf.queryExecution().optimizedPlan().toString()
