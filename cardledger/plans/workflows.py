"""Lifecycle jobs: issue cards, deactivate accounts, apply card blocks, issue tokens, append batches.

Each job keeps what it writes in a folder given by the caller or lasting for one folder of tables, so running it again
with the same input adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timing import ts_literal
from ..operators import cards as C
from ..operators import tokens as K
from ..session import job_dir
from ..sources import storage
from ..sources.tables import SCHEMAS, Tables
from .integrity import ingest_ledger_batch


# When the cards are issued: the end of the stored period.
ISSUED_AT = "2025-04-01 00:00:00"


def card_issuance(spark: SparkSession, base: str, now: str = ISSUED_AT) -> DataFrame:
    """Append cards for reviewed, unrejected requests that have none yet; returns one row per such request."""
    t = Tables(spark, base)
    target = f"{job_dir(spark, 'card-issuance', base)}/payment_cards"
    written = storage.read_or_none(spark, target, SCHEMAS["payment_cards"])
    cards = t.payment_cards if written is None else t.payment_cards.unionByName(written)
    new = C.new_card_rows(C.issue_cards(t.card_requests, cards, t.card_bins), t.card_accounts, t.persons, ts_literal(now))
    storage.append_once(spark, new, target, ["request_id"])
    types = (C.issuable_requests(t.card_requests, t.payment_cards)
             .select(F.col("id").alias("request_id"), F.rtrim("card_type").alias("card_type")))
    return (spark.read.schema(SCHEMAS["payment_cards"]).parquet(target).join(types, "request_id")
            .select("request_id", F.col("id").alias("card_id"), "account_id", "card_type", "is_additional", "status"))


def soft_deactivation(accounts: DataFrame, requests: DataFrame, root: str) -> DataFrame:
    """Deactivate accounts, never deleting them; returns the requested accounts as they are afterwards.

    All accounts after the change and the before-images of the changed ones (``account_history``) are published
    together under ``root``. The next call starts from there and takes only requests not yet in the history.
    """
    spark = accounts.sparkSession
    paths = storage.published_paths(spark, root)
    new = requests
    if paths:
        accounts = spark.read.schema(SCHEMAS["card_accounts"]).parquet(f"{paths[-1]}/card_accounts")
        done = (spark.read.schema("account_id long, recorded_at timestamp_ntz")
                .parquet(*(f"{p}/account_history" for p in paths)).withColumnRenamed("recorded_at", "at"))
        new = requests.join(done, ["account_id", "at"], "left_anti")
    if not paths or not new.isEmpty():
        updated, history = C.deactivate_accounts(accounts, new)
        after = accounts.join(new.select(F.col("account_id").alias("id")), "id", "left_anti").unionByName(updated)
        storage.publish_tables(spark, {"card_accounts": after, "account_history": history}, root)
        paths = storage.published_paths(spark, root)
    return (spark.read.schema(SCHEMAS["card_accounts"]).parquet(f"{paths[-1]}/card_accounts")
            .join(requests.select(F.col("account_id").alias("id")), "id", "left_semi"))


def apply_card_blocks(blocks: DataFrame, events: DataFrame, root: str) -> DataFrame:
    """Apply block and unblock events; publishes all blocks and the refused events together and returns the blocks.

    The next call starts from the blocks published last under ``root``.
    """
    spark = blocks.sparkSession
    paths = storage.published_paths(spark, root)
    if paths:
        blocks = spark.read.schema(SCHEMAS["card_blocks"]).parquet(f"{paths[-1]}/card_blocks")
    after, refused = C.apply_blocks(blocks, events)
    storage.publish_tables(spark, {"card_blocks": after, "refused": refused}, root)
    return spark.read.schema(SCHEMAS["card_blocks"]).parquet(f"{storage.published_paths(spark, root)[-1]}/card_blocks")


def token_issuance(token_requests: DataFrame, cards: DataFrame, salt: str) -> DataFrame:
    """Ten-minute tokens for requests on active cards."""
    return K.issue_tokens(token_requests, cards, salt)


def checked_append(spark: SparkSession, base: str, stored: DataFrame, incoming: DataFrame, out: str) -> DataFrame:
    """Append the rows of ``incoming`` that pass validation and whose id is not in ``stored``, once per id.

    They go to ``ledger_txns`` below ``out``, the rest with their failed rules to ``ledger_quarantine``. Returns the
    accepted rows of this batch, whether appended now or before.
    """
    ingest_ledger_batch(spark, Tables(spark, base), incoming, f"{out}/ledger_txns", f"{out}/ledger_quarantine", stored)
    return (spark.read.schema(SCHEMAS["ledger_txns"]).parquet(f"{out}/ledger_txns")
            .join(incoming.select("id"), "id", "left_semi").select(*SCHEMAS["ledger_txns"].names))
