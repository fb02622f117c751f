"""Card and account lifecycle: issuing cards for approved requests, soft deactivation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import code
from ..sources.tables import SCHEMAS


def issuable_requests(requests: DataFrame, cards: DataFrame) -> DataFrame:
    """Reviewed requests, not cancelled and not rejected, that have no card yet."""
    reviewed = requests.where(F.col("reviewed_at").isNotNull() & (code("status") != "CAN")
                              & F.nullif(F.trim("rejection_reason"), F.lit("")).isNull())
    has_card = cards.select(F.col("request_id").alias("_rid")).where(F.col("_rid").isNotNull()).distinct()
    return reviewed.join(has_card, F.col("id") == F.col("_rid"), "left_anti")


def mask_number(number: F.Column) -> F.Column:
    """Keep the first six and last four digits of a card number."""
    digits = F.regexp_replace(number, r"\s", "")
    return F.concat(F.substring(digits, 1, 6), F.lit("******"), F.substring(digits, -4, 4))


def issue_cards(requests: DataFrame, cards: DataFrame, bins: DataFrame) -> DataFrame:
    """New card rows for issuable requests.

    The id is ``max(stored card id) + request id``: unique, above every stored
    id, and the same on a rerun over the same tables. The BIN is the lowest
    active BIN of the requested type; the stored number keeps only the BIN and
    four digits derived from the id.
    """
    top = cards.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    bin_of_type = (bins.where(F.col("active")).groupBy(F.col("card_type").alias("_type"))
                   .agg(F.min("bin").alias("new_bin")))
    todo = issuable_requests(requests, cards)
    rows = todo.join(bin_of_type, code("card_type") == F.col("_type"), "left")
    card_id = (top + F.col("id")).alias("card_id")
    last4 = F.lpad((F.col("card_id") % 10000).cast("string"), 4, "0")
    return (rows.select(F.col("id").alias("request_id"), card_id, "account_id", code("card_type").alias("card_type"),
                        "is_additional", F.lit("ACT").alias("status"), "new_bin")
            .withColumn("card_number", mask_number(F.concat(F.col("new_bin"), F.lit("000000"), last4))))


def new_card_rows(issued: DataFrame, accounts: DataFrame, persons: DataFrame, now: F.Column,
                  valid_months: int = 48) -> DataFrame:
    """Cards issued at ``now`` as rows of the card table, in the account holder's name and valid for ``valid_months``."""
    holder = (accounts.select(F.col("id").alias("account_id"), "person_id")
              .join(persons.select(F.col("id").alias("person_id"),
                                   F.upper(F.concat_ws(" ", F.trim("first_name"), F.trim("first_surname"))).alias("cardholder_name")),
                    "person_id").select("account_id", "cardholder_name"))
    until = F.add_months(F.to_date(now), valid_months)
    rows = issued.join(holder, "account_id", "left").withColumns({
        "id": F.col("card_id"), "bin": F.col("new_bin"), "expiry_month": F.date_format(until, "MM"),
        "expiry_year": F.date_format(until, "yyyy"), "created_by": F.lit("SYSTEM"), "created_at": now,
        "updated_by": F.lit(None).cast("string"), "updated_at": F.lit(None).cast("timestamp_ntz")})
    return rows.select(*SCHEMAS["payment_cards"].names)


def deactivate_accounts(accounts: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply deactivation requests (``account_id, new_status, by, at, reason``).

    Returns (updated accounts, before-images). Rows are never deleted; the
    before-image records the change as an update at the request time.
    """
    j = accounts.join(requests.withColumnRenamed("account_id", "id"), "id")
    updated = j.select(*[F.col(c) for c in accounts.columns if c not in
                         ("status", "deactivated_by", "deactivated_at", "deactivation_reason")],
                       F.col("new_status").alias("status"), F.col("by").alias("deactivated_by"),
                       F.col("at").alias("deactivated_at"), F.col("reason").alias("deactivation_reason"))
    history = j.select(F.col("id").alias("account_id"), *[c for c in accounts.columns if c != "id"],
                       F.col("at").alias("recorded_at"), F.lit("SYSTEM").alias("recorded_by"),
                       F.lit("U").alias("operation"))
    return updated.select(*accounts.columns), history


def apply_blocks(blocks: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply block events to the block table: (blocks after the events, refused events).

    ``events``: ``event, block_id, card_id, at, by, reason`` with ``event`` BLOCK
    or UNBLOCK. A BLOCK opens a new active row (its ``block_id`` is the new id);
    an UNBLOCK closes the row with that id, recording who, when and why, and
    clears ``active``. The latest UNBLOCK of a block wins. Unblocks of unknown
    blocks, or dated before their block, are refused. The order of events does
    not matter, and events applied again change nothing.
    """
    opened = (events.where(F.col("event") == "BLOCK").dropDuplicates(["block_id"])
              .select(F.col("block_id").alias("id"), "card_id", F.col("reason").alias("block_reason"),
                      F.col("by").alias("blocked_by"), F.col("at").alias("blocked_at"),
                      F.lit(None).cast("string").alias("unblocked_by"),
                      F.lit(None).cast("timestamp_ntz").alias("unblocked_at"),
                      F.lit(None).cast("string").alias("unblock_reason"), F.lit(True).alias("active"))
              .join(blocks.select("id"), "id", "left_anti"))
    rows = blocks.select(*opened.columns).unionByName(opened)
    starts = rows.select(F.col("id").alias("block_id"), F.col("blocked_at").alias("_from"))
    unblocks = (events.where(F.col("event") == "UNBLOCK").join(starts, "block_id", "left")
                .withColumn("_valid", F.coalesce(F.col("at") >= F.col("_from"), F.lit(False))))
    closes = (unblocks.where("_valid").groupBy(F.col("block_id").alias("id"))
              .agg(F.max(F.struct("at", "by", "reason")).alias("u")))
    later = F.col("u").isNotNull() & F.coalesce(F.col("unblocked_at") <= F.col("u.at"), F.lit(True))
    after = rows.join(closes, "id", "left").select(
        "id", "card_id", "block_reason", "blocked_by", "blocked_at",
        F.when(later, F.col("u.by")).otherwise(F.col("unblocked_by")).alias("unblocked_by"),
        F.when(later, F.col("u.at")).otherwise(F.col("unblocked_at")).alias("unblocked_at"),
        F.when(later, F.col("u.reason")).otherwise(F.col("unblock_reason")).alias("unblock_reason"),
        F.when(later, F.lit(False)).otherwise(F.col("active")).alias("active"))
    return after, unblocks.where(~F.col("_valid")).select(*events.columns)
