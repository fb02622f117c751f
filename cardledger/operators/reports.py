"""Card, risk, travel and ledger-quality reports.

Every report counts a ledger row once per id. Where a report groups ledger rows
by card, it pre-aggregates per card before joining the card table, so a card
holding a large share of the ledger costs one row per map task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codes import code, describe, is_code, STATUSES, TRANSACTION_ORIGINS, TRANSACTION_TYPES
from ..functions.money import MONEY, WIDE_MONEY, usage_percent
from ..functions.payload import with_payload
from ..functions.timing import FIVE_MINUTES_US, midnight
from ..session import run_dir
from .ledger import unique_rows
from .proximity import nearest_earlier_same_table

SUM = "decimal(22,2)"


def card_summary(cards: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per ``(card_number, cardholder_name)``: row count, debit total, payment total, last time."""
    t = code("transaction_type")
    per_card = (unique_rows(ledger, "card_id", "transaction_type", "amount", "created_at")
                .groupBy("card_id")
                .agg(F.count("*").alias("n"),
                     F.sum(F.when(t.isin("PUR", "WIT"), F.col("amount"))).alias("debits"),
                     F.sum(F.when(t == "PAY", F.col("amount"))).alias("payments"),
                     F.max("created_at").alias("last_at")))
    return (cards.select(F.col("id").alias("card_id"), "card_number", "cardholder_name")
            .join(per_card, "card_id")
            .groupBy("card_number", "cardholder_name")
            .agg(F.sum("n").alias("cant_trx"),
                 F.sum("debits").cast(SUM).alias("sum_amounts"),
                 F.sum("payments").cast(SUM).alias("payback"),
                 F.max("last_at").alias("last_trx_at")))


def _card_accounts(cards: DataFrame, accounts: DataFrame) -> DataFrame:
    return (cards.select(F.col("id").alias("card_id"), "account_id", "cardholder_name",
                         F.col("status").alias("card_status"))
            .join(accounts.select(F.col("id").alias("account_id"), "account_number", "credit_limit"),
                  "account_id"))


def credit_risk_live(accounts: DataFrame, cards: DataFrame, balances: DataFrame) -> DataFrame:
    """Cards of accounts with a positive limit whose live usage is 70% or more.

    MEDIUM from 70 to 90 inclusive, HIGH above 90; any account type or status.
    """
    rows = (_card_accounts(cards, accounts.where(F.col("credit_limit") > 0))
            .join(balances, "account_id")
            .withColumn("usage_percent", usage_percent("current_balance", "credit_limit"))
            .where(F.col("usage_percent") >= 70))
    return rows.select(
        "card_id", "cardholder_name", "account_number", "credit_limit", "current_balance",
        (F.col("credit_limit") - F.col("current_balance")).cast(WIDE_MONEY).alias("available_credit"),
        "usage_percent",
        F.when(F.col("usage_percent") <= 90, "MEDIUM").otherwise("HIGH").alias("risk"))


def credit_risk_snapshot(snapshot: DataFrame, cards: DataFrame) -> DataFrame:
    """Active cards of snapshot accounts at 70% usage or more, highest usage first.

    HIGH from 90 (inclusive), MEDIUM from 70. The sort is a range shuffle on
    usage; it is the report's presentation order.
    """
    act = (cards.where(is_code("status", "ACT"))
           .select(F.col("id").alias("card_id"), "account_id", "cardholder_name"))
    return (snapshot.where(F.col("usage_percent") >= 70)
            .join(act, "account_id")
            .select("card_id", "cardholder_name", "account_number", "credit_limit", "current_balance",
                    "available_credit", "usage_percent",
                    F.when(F.col("usage_percent") >= 90, "HIGH").otherwise("MEDIUM").alias("risk_level"),
                    "computed_at")
            .orderBy(F.col("usage_percent").desc()))


UNAUTHORIZED = "UNAUTHORIZED INTERNATIONAL TRANSACTION"


def international_audit(cards: DataFrame, ledger: DataFrame, travel: DataFrame) -> DataFrame:
    """International rows paired with every travel window of their card that contains them.

    The window runs from departure midnight to return midnight, both inclusive.
    Rows inside no window appear once with a NULL ``report_id`` and are
    unauthorized. Report status and countries are not considered here.
    """
    intl = (unique_rows(ledger.where(F.col("is_international")), "card_id", "created_at", "amount",
                        "merchant_country", "merchant_name")
            .withColumnRenamed("id", "transaction_id"))
    card = cards.select(F.col("id").alias("card_id"), "card_number", "cardholder_name")
    trips = travel.select(F.col("id").alias("report_id"), F.col("card_id").alias("t_card"),
                          midnight("departure_date").alias("t_from"), midnight("return_date").alias("t_to"))
    rows = intl.join(card, "card_id")
    hit = (F.col("card_id") == F.col("t_card")) & F.col("created_at").between(F.col("t_from"), F.col("t_to"))
    return (rows.join(trips, hit, "left")
            .select("cardholder_name", "card_id", "card_number", "transaction_id", "report_id",
                    F.col("created_at").alias("trx_date"), "amount", "merchant_country", "merchant_name",
                    F.when(F.col("report_id").isNotNull(), "AUTHORIZED").otherwise(UNAUTHORIZED)
                    .alias("travel_status")))


def _country(c: Column) -> Column:
    return F.upper(F.trim(c))


def travel_country_check(ledger: DataFrame, travel: DataFrame) -> DataFrame:
    """Per international row: does an ACT report of its card cover its day and its country?

    Reports are exploded to one row per listed country, so the test is an
    equi-join on ``(card_id, country)`` plus a date range; the aggregate that
    collapses several matching reports reuses the join's partitioning.
    """
    intl = (unique_rows(ledger.where(F.col("is_international")), "card_id", "created_at", "merchant_country")
            .select(F.col("id").alias("transaction_id"), "card_id", F.to_date("created_at").alias("trx_date"),
                    "merchant_country", _country(F.col("merchant_country")).alias("country")))
    trips = (travel.where(is_code("status", "ACT"))
             .select(F.col("card_id").alias("t_card"), "departure_date", "return_date",
                     F.explode("countries").alias("c"))
             .select("t_card", "departure_date", "return_date", _country(F.col("c")).alias("t_country"))
             .where(F.col("t_country").isNotNull()))
    hit = ((F.col("card_id") == F.col("t_card")) & (F.col("country") == F.col("t_country"))
           & F.col("trx_date").between(F.col("departure_date"), F.col("return_date")))
    return (intl.join(trips, hit, "left")
            .groupBy("card_id", "country", "transaction_id", "trx_date", "merchant_country")
            .agg(F.max(F.col("t_card").isNotNull()).alias("covered"))
            .select("transaction_id", "card_id", "trx_date", "merchant_country", "covered"))


def blocked_card_activity(ledger: DataFrame, blocks: DataFrame) -> DataFrame:
    """Ledger rows created while a block of their card was in force (by dates, not the flag)."""
    rows = unique_rows(ledger, "card_id", "created_at", "transaction_type", "amount", "status")
    b = blocks.select(F.col("id").alias("block_id"), F.col("card_id").alias("b_card"), "blocked_at",
                      "unblocked_at")
    inside = ((F.col("card_id") == F.col("b_card")) & (F.col("created_at") >= F.col("blocked_at"))
              & (F.col("unblocked_at").isNull() | (F.col("created_at") < F.col("unblocked_at"))))
    return rows.join(b, inside).select(F.col("id").alias("transaction_id"), "card_id", "block_id",
                                       "created_at", "transaction_type", "amount", "status")


def expired_card_activity(ledger: DataFrame, cards: DataFrame) -> DataFrame:
    """Ledger rows created on or after the first day of the month following card expiry."""
    m = F.expr("try_cast(expiry_month as int)")
    y = F.expr("try_cast(expiry_year as int)")
    ok = (F.col("expiry_month").rlike(r"^\s*[0-9]+\s*$") & F.col("expiry_year").rlike(r"^\s*[0-9]+\s*$")
          & m.between(1, 12) & y.between(1, 9998))
    ends = (cards.where(ok)
            .select(F.col("id").alias("card_id"), "expiry_month", "expiry_year",
                    F.add_months(F.make_date(y, m, F.lit(1)), 1).cast("timestamp_ntz").alias("expired_from")))
    rows = unique_rows(ledger, "card_id", "created_at")
    return (rows.join(ends, "card_id")
            .where(F.col("created_at") >= F.col("expired_from"))
            .select(F.col("id").alias("transaction_id"), "card_id", "created_at", "expiry_month", "expiry_year"))


def account_card_mismatch(ledger: DataFrame, cards: DataFrame) -> DataFrame:
    """Ledger rows whose account differs from their card's account."""
    rows = unique_rows(ledger, "card_id", "account_id")
    card = cards.select(F.col("id").alias("card_id"), F.col("account_id").alias("card_account_id"))
    return (rows.join(card, "card_id")
            .where(F.col("account_id") != F.col("card_account_id"))
            .select(F.col("id").alias("transaction_id"), "card_id",
                    F.col("account_id").alias("ledger_account_id"), "card_account_id"))


def unmasked_card_numbers(cards: DataFrame) -> DataFrame:
    """Cards stored with a full number (13-19 digits once blanks are removed); shows only the last four."""
    digits = F.regexp_replace("card_number", r"\s", "")
    return (cards.where(digits.rlike(r"^[0-9]{13,19}$"))
            .select(F.col("id").alias("card_id"), "bin", F.substring(digits, -4, 4).alias("last4")))


def card_bin_consistency(cards: DataFrame, bins: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per card and issue: unknown_bin, inactive_bin, prefix_mismatch, type_mismatch."""
    b = bins.select(F.col("bin").alias("b_bin"), F.col("active").alias("b_active"),
                    F.col("card_type").alias("b_type"))
    r = requests.select(F.col("id").alias("request_id"), F.col("card_type").alias("r_type"))
    joined = (cards.select(F.col("id").alias("card_id"), "bin", "card_number", "request_id")
              .join(b, F.col("bin") == F.col("b_bin"), "left")
              .join(r, "request_id", "left"))
    issues = F.array(
        F.when(F.col("b_bin").isNull(), F.lit("unknown_bin")),
        F.when(F.col("b_active") == F.lit(False), F.lit("inactive_bin")),
        F.when(F.substring("card_number", 1, 6) != F.col("bin"), F.lit("prefix_mismatch")),
        F.when(F.col("b_type") != F.col("r_type"), F.lit("type_mismatch")),
    )
    return (joined.select("card_id", "bin", F.explode(F.array_compact(issues)).alias("issue")))


def block_status(blocks: DataFrame) -> DataFrame:
    """Per card: blocks, active by flag, open by dates, flag/date disagreements, latest block time."""
    active = F.col("active")
    opened = F.col("unblocked_at").isNull()
    return (blocks.groupBy("card_id")
            .agg(F.count("*").alias("blocks"),
                 F.count(F.when(active, 1)).alias("active_blocks"),
                 F.count(F.when(opened, 1)).alias("open_blocks"),
                 F.count(F.when((active & ~opened) | (~active & opened), 1)).alias("inconsistent"),
                 F.max("blocked_at").alias("last_blocked_at")))


def catalog_decode(ledger: DataFrame) -> DataFrame:
    """Ledger codes (trimmed) with their catalog descriptions; unknown codes get NULL."""
    rows = unique_rows(ledger, "transaction_type", "origin", "status")
    return rows.select(
        "id",
        code("transaction_type").alias("transaction_type"),
        describe("transaction_type", TRANSACTION_TYPES).alias("type_description"),
        code("origin").alias("origin"),
        describe("origin", TRANSACTION_ORIGINS).alias("origin_description"),
        code("status").alias("status"),
        describe("status", STATUSES).alias("status_description"))


PAYLOAD_FIELDS = ["rrn", "original_rrn", "terminal_id", "device_id", "ip"]


def payload_fields(ledger: DataFrame) -> DataFrame:
    """Dispute evidence fields of every ledger row's payload; the stored text is kept as is."""
    rows = with_payload(unique_rows(ledger, "raw_payload"), "raw_payload", PAYLOAD_FIELDS)
    return rows.select(F.col("id").alias("transaction_id"), "valid_json", *PAYLOAD_FIELDS, "raw_payload")


def reversal_links(ledger: DataFrame) -> DataFrame:
    """Pair each reversal with its original through the payload's ``original_rrn``.

    The original is the non-REV row whose payload ``rrn`` equals it; it is
    NULL when none or several rows match. Refunds posted here name their original by id
    (``refund_of``) instead. Flags compare card, amount and type.

    Payloads are parsed once, into a table in the shared folder, since both sides of the pairing read their references.
    """
    references = ["rrn", "original_rrn", "refund_of"]
    named = (with_payload(ledger.select("id", "card_id", "amount", "transaction_type", "raw_payload"), "raw_payload", references)
             .select("id", "card_id", "amount", code("transaction_type").alias("t"), *references))
    path = run_dir(ledger.sparkSession, "payload-references")
    unique_rows(named).write.parquet(path)
    parsed = ledger.sparkSession.read.schema(named.schema).parquet(path)
    named = F.coalesce(F.concat(F.lit("#"), F.col("refund_of")), F.concat(F.lit("="), F.col("original_rrn")))
    revs = parsed.where(F.col("t") == "REV").withColumn("name", named).where(F.col("name").isNotNull())
    refunded = revs.where("refund_of is not null").select(F.col("refund_of").try_cast("long").alias("id")).distinct()
    candidates = parsed.where(F.col("t") != "REV")
    originals = (candidates.where(F.col("rrn").isNotNull()).withColumn("o_name", F.concat(F.lit("="), F.col("rrn")))
                 .unionByName(candidates.join(refunded, "id", "left_semi").withColumn("o_name", F.concat(F.lit("#"), F.col("id").cast("string"))))
                 .groupBy("o_name")
                 .agg(F.count("*").alias("n"),
                      F.max(F.struct("id", "card_id", "amount", "t")).alias("o")))
    times = revs.groupBy("name").agg(F.count("*").alias("times"))
    j = revs.join(originals, F.col("name") == F.col("o_name"), "left").join(times, "name")
    single = F.col("n") == 1
    return j.select(
        F.col("id").alias("reversal_id"),
        F.when(single, F.col("o.id")).alias("original_id"),
        F.when(single, F.col("o.card_id") != F.col("card_id")).alias("other_card"),
        F.when(single, F.col("o.amount") != F.col("amount")).alias("other_amount"),
        F.when(single, F.col("o.t") != "PUR").alias("not_purchase"),
        (F.col("times") > 1).alias("twice"))


def reversal_register(ledger: DataFrame) -> DataFrame:
    """One row per reversed ledger row with its earliest reversal: when, by whom, both amounts, and the reason of a refund."""
    pairs = reversal_links(ledger).where(F.col("original_id").isNotNull()).select("reversal_id", "original_id")
    # Copies of an id are identical, so rows are chosen before copies are removed.
    of = lambda name: ledger.join(pairs.select(F.col(name).alias("id")), "id", "left_semi")
    made = with_payload(unique_rows(of("reversal_id"), "amount", "created_at", "created_by", "raw_payload"), "raw_payload", ["refund_reason"])
    first = (pairs.join(made, F.col("id") == F.col("reversal_id"))
             .groupBy("original_id").agg(F.min(F.struct("created_at", "reversal_id", "amount", "created_by", "refund_reason")).alias("r")))
    originals = unique_rows(of("original_id"), "amount").select(F.col("id").alias("original_id"), F.col("amount").alias("original_amount"))
    return (first.join(originals, "original_id")
            .select("original_id", "r.reversal_id", F.col("r.created_at").alias("reversed_at"), "original_amount", F.col("r.amount").alias("reversed_amount"),
                    F.col("r.created_by").alias("reversed_by"), F.col("r.refund_reason").alias("reason")))


DUPLICATE_KEYS = ["card_id", "amount", "merchant_name", "authorization_code"]


def duplicate_log(ledger: DataFrame) -> DataFrame:
    """Rows repeating an earlier row (same card, amount, merchant, code) less than 5 minutes before."""
    rows = (unique_rows(ledger, *DUPLICATE_KEYS, "created_at")
            .where(F.col("card_id").isNotNull() & F.col("amount").isNotNull()
                   & F.col("merchant_name").isNotNull() & F.col("authorization_code").isNotNull()))
    near = nearest_earlier_same_table(rows, DUPLICATE_KEYS, "created_at", "id", FIVE_MINUTES_US)
    return (near.where(F.col("match_id").isNotNull())
            .select(F.col("id").alias("transaction_id"), F.col("match_id").alias("duplicate_of"),
                    F.lit(False).alias("resolved")))


QUANTILES = [0.5, 0.75, 0.9, 0.95, 0.99]


def usage_percentiles(snapshot: DataFrame, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate usage quantiles with the exact population size.

    ``percentile_approx`` merges bounded sketches, so the final single-row
    aggregate handles one sketch per task, not the population.
    """
    agg = snapshot.where(F.col("usage_percent").isNotNull()).agg(
        F.percentile_approx("usage_percent", list(quantiles), accuracy).alias("v"),
        F.count("*").alias("accounts"))
    ps = F.array(*[F.lit(float(q)) for q in quantiles])
    return (agg.select(F.explode(F.arrays_zip(ps.alias("p"), F.col("v").alias("usage_value"))).alias("z"),
                       "accounts")
            .select(F.col("z.p").alias("p"), F.col("z.usage_value").try_cast("decimal(7,2)").alias("usage_value"),
                    "accounts"))


def distinct_cards_per_merchant(ledger: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per merchant country and category: approximate distinct cards, exact row count (PUR rows)."""
    rows = unique_rows(ledger.where(is_code("transaction_type", "PUR")
                                    & F.col("merchant_country").isNotNull()
                                    & F.col("merchant_category").isNotNull()),
                       "card_id", "merchant_country", "merchant_category")
    return (rows.groupBy("merchant_country", "merchant_category")
            .agg(F.approx_count_distinct("card_id", rsd).alias("cards"), F.count("*").alias("rows")))


def issuer_activity(cards: DataFrame, bins: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per card issuer and BIN card type: cards with activity, ledger rows, posted purchase total and
    international rows.

    Ledger rows (once per id) are first reduced to one row per card, then
    joined to cards and the small BIN table and summed per issuer.
    """
    t = code("transaction_type")
    posted_purchase = (t == "PUR") & is_code("status", "ACT") & (F.col("amount") > 0)
    per_card = (unique_rows(ledger, "card_id", "transaction_type", "status", "amount", "is_international")
                .groupBy("card_id")
                .agg(F.count("*").alias("n"),
                     F.sum(F.when(posted_purchase, F.col("amount"))).alias("purchases"),
                     F.count(F.when(F.col("is_international"), 1)).alias("intl")))
    card_bins = (cards.select(F.col("id").alias("card_id"), "bin")
                 .join(bins.select("bin", "issuer_id", "issuer_name", "card_type"), "bin"))
    return (per_card.join(card_bins, "card_id")
            .groupBy("issuer_id", "issuer_name", "card_type")
            .agg(F.count("*").alias("active_cards"), F.sum("n").alias("ledger_rows"),
                 F.coalesce(F.sum("purchases"), F.lit(0)).cast(SUM).alias("purchase_total"),
                 F.sum("intl").alias("international_rows")))


def dispute_evidence(disputes: DataFrame, ledger: DataFrame, fields: list[str]) -> DataFrame:
    """Disputed ledger rows (``disputes.transaction_id``), once per id, with the chosen payload fields.

    The ledger is reduced to the disputed ids before copies are removed. Fields are top-level payload strings, NULL
    when absent or when the payload is not valid JSON; the stored columns are returned unchanged.
    """
    wanted = disputes.select(F.col("transaction_id").alias("_wanted")).distinct()
    rows = ledger.join(wanted, F.col("id") == F.col("_wanted"), "left_semi").dropDuplicates(["id"])
    return (with_payload(rows, "raw_payload", fields).withColumnRenamed("id", "transaction_id")
            .select("transaction_id", "card_id", "account_id", "transaction_type", "amount", "status", "created_at",
                    *fields, "raw_payload"))


def dispute_case_pack(claims: DataFrame, ledger: DataFrame, statements: DataFrame) -> DataFrame:
    """The evidence of every dispute: its ledger row (ORIGINAL) and each reversal paired with it (REVERSAL).

    Each row carries its payload fields and the cutoff of the statement period that holds it, NULL while that period
    is open. A claim on an unknown ledger row keeps its ORIGINAL row with NULLs. An account has one cutoff a month, so
    its cutoffs travel as one short array.
    """
    original = claims.select(F.col("id").alias("claim_id"), "transaction_id", F.lit("ORIGINAL").alias("role"))
    links = reversal_links(ledger).where(F.col("original_id").isNotNull()).select("original_id", "reversal_id")
    reversal = (original.join(links, F.col("transaction_id") == F.col("original_id"))
                .select("claim_id", F.col("reversal_id").alias("transaction_id"), F.lit("REVERSAL").alias("role")))
    pack = original.unionByName(reversal)
    cutoffs = statements.groupBy("account_id").agg(F.collect_set("cutoff_date").alias("cutoffs"))
    evidence = dispute_evidence(pack, ledger, PAYLOAD_FIELDS).join(cutoffs, "account_id", "left")
    holding = F.array_min(F.filter("cutoffs", lambda c: midnight(c) >= F.col("created_at")))
    return (pack.join(evidence, "transaction_id", "left")
            .select("claim_id", "transaction_id", "role", "transaction_type", "amount", "status", "created_at",
                    *PAYLOAD_FIELDS, "raw_payload", holding.alias("cutoff_date")))
