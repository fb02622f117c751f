"""Report jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import in_report_types
from ..functions.timing import ts_literal
from ..operators import balances as B
from ..operators import fraud
from ..operators import reports as R
from ..sources.tables import Tables
from .balances import SNAPSHOT_NOW


def card_activity_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per card number and holder: rows, debit total, payment total, last transaction time."""
    t = Tables(spark, base)
    return R.card_summary(t.payment_cards, t.ledger_txns)


def credit_risk_live(spark: SparkSession, base: str) -> DataFrame:
    """Cards on credit-limited accounts at 70% live usage or more, banded MEDIUM or HIGH."""
    t = Tables(spark, base)
    accounts = t.card_accounts
    balances = B.realtime_balance(accounts, t.account_statements, t.ledger_txns)
    return R.credit_risk_live(accounts, t.payment_cards, balances).withColumns({
        c: F.col(c).cast(kind) for c, kind in (("current_balance", "decimal(18,2)"), ("available_credit", "decimal(18,2)"), ("usage_percent", "decimal(22,2)"))})


def credit_risk_snapshot(spark: SparkSession, base: str, now: str = SNAPSHOT_NOW) -> DataFrame:
    """Active cards at 70% snapshot usage or more, highest usage first."""
    t = Tables(spark, base)
    accounts = t.card_accounts
    balances = B.realtime_balance(accounts, t.account_statements, t.ledger_txns)
    snapshot = B.balance_snapshot(accounts, balances, ts_literal(now))
    return in_report_types(R.credit_risk_snapshot(snapshot, t.payment_cards))


def international_travel_audit(spark: SparkSession, base: str) -> DataFrame:
    """International rows marked authorized inside a travel window of their card."""
    t = Tables(spark, base)
    return R.international_audit(t.payment_cards, t.ledger_txns, t.travel_reports)


def travel_country_check(spark: SparkSession, base: str) -> DataFrame:
    """International rows covered by an active report for both their day and their country."""
    t = Tables(spark, base)
    return R.travel_country_check(t.ledger_txns, t.travel_reports)


def blocked_card_activity(spark: SparkSession, base: str) -> DataFrame:
    """Ledger rows posted while their card had a block in force."""
    t = Tables(spark, base)
    return R.blocked_card_activity(t.ledger_txns, t.card_blocks)


def expired_card_activity(spark: SparkSession, base: str) -> DataFrame:
    """Ledger rows posted after their card's expiry month ended."""
    t = Tables(spark, base)
    return R.expired_card_activity(t.ledger_txns, t.payment_cards)


def account_card_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Ledger rows whose account differs from their card's account."""
    t = Tables(spark, base)
    return R.account_card_mismatch(t.ledger_txns, t.payment_cards)


def unmasked_card_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Cards stored with a full, unmasked number (last four digits only in the output)."""
    return R.unmasked_card_numbers(Tables(spark, base).payment_cards)


def card_bin_consistency(spark: SparkSession, base: str) -> DataFrame:
    """Cards whose BIN is unknown, inactive, not their number's prefix, or of another card type."""
    t = Tables(spark, base)
    return R.card_bin_consistency(t.payment_cards, t.card_bins, t.card_requests)


def block_status(spark: SparkSession, base: str) -> DataFrame:
    """Per card: block counts by flag and by dates, and their disagreements."""
    return R.block_status(Tables(spark, base).card_blocks)


def catalog_decode(spark: SparkSession, base: str) -> DataFrame:
    """Ledger type, origin and status codes with their descriptions."""
    return R.catalog_decode(Tables(spark, base).ledger_txns)


def payload_fields(spark: SparkSession, base: str) -> DataFrame:
    """Dispute evidence fields from every ledger payload."""
    return R.payload_fields(Tables(spark, base).ledger_txns)


def reversal_links(spark: SparkSession, base: str) -> DataFrame:
    """Each reversal paired with the row it reverses, with mismatch flags."""
    return R.reversal_links(Tables(spark, base).ledger_txns)


def duplicate_log(spark: SparkSession, base: str) -> DataFrame:
    """Posted rows repeating an earlier posting within five minutes."""
    return R.duplicate_log(Tables(spark, base).ledger_txns)


def usage_percentiles(spark: SparkSession, base: str, now: str = SNAPSHOT_NOW) -> DataFrame:
    """Approximate quantiles of snapshot credit usage."""
    t = Tables(spark, base)
    accounts = t.card_accounts
    balances = B.realtime_balance(accounts, t.account_statements, t.ledger_txns)
    return R.usage_percentiles(B.balance_snapshot(accounts, balances, ts_literal(now)))


def approx_distinct_cards_per_merchant(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct purchasing cards per merchant country and category."""
    return R.distinct_cards_per_merchant(Tables(spark, base).ledger_txns)


def issuer_activity(spark: SparkSession, base: str) -> DataFrame:
    """Card activity per issuer and card type, for issuer reporting."""
    t = Tables(spark, base)
    return R.issuer_activity(t.payment_cards, t.card_bins, t.ledger_txns)


def dispute_case_pack(spark: SparkSession, base: str) -> DataFrame:
    """Disputed postings and their reversals with payload fields and statement periods."""
    t = Tables(spark, base)
    return R.dispute_case_pack(t.dispute_claims, t.ledger_txns, t.account_statements)


def impossible_travel(spark: SparkSession, base: str) -> DataFrame:
    """Cards used in person at two places too far apart for the time between."""
    return fraud.impossible_travel(Tables(spark, base).ledger_txns)
