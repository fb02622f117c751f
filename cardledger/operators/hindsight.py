"""The past as it was: limits, statuses and balances in force at many instants at once.

Changes, statements and postings of an account (or card) are laid in one order of time, and each row takes the newest
version before it. Rows are ordered within days and versions carried from day to day (:mod:`.ordering`), so a busy account
is split by time and no posting meets every version of its account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codes import code, is_code, signed_amount
from ..functions.money import MONEY, WIDE_MONEY, usage_percent
from ..functions.timing import midnight
from ..session import run_dir
from .history import ACCOUNT, CARD, Entity
from .ledger import daily_movement, unique_rows
from .ordering import in_order
from .reports import blocked_card_activity, duplicate_log

#: At the same instant changes come first, then postings, then statements: a statement counts from after its midnight.
CHANGE, POSTING, STATEMENT = 0, 1, 2


def updates(changes: DataFrame, entity: Entity, key: str, *columns: str) -> DataFrame:
    """Updates of the entity as events, with ``version``: the ``seq`` and new values of ``columns``."""
    rows = changes.where((F.col("entity") == entity.name) & (F.col("op") == "U")).dropDuplicates(["seq"])
    return rows.select(F.col("entity_id").alias(key), F.col("changed_at").alias("at"), F.lit(CHANGE).alias("kind"), F.col("seq").alias("id"),
                       F.struct("seq", *(F.col(f"{entity.name}.{c}").alias(c) for c in columns)).alias("version"))


def newest(rows: DataFrame, key: str, **of: list[str]) -> DataFrame:
    return in_order(rows.withColumn("day", F.to_date("at")), [key], "day", ["at", "kind", "id"], **of)


def posting_audit(ledger: DataFrame, accounts: DataFrame, cards: DataFrame, bins: DataFrame, blocks: DataFrame, statements: DataFrame,
                  changes: DataFrame) -> DataFrame:
    """Every purchase and withdrawal judged again by the authorization rules, as things stood when it was made.

    Status and limit come from the latest change by then, else from the stored row, and are NULL where none is stored. The
    balance is the closing of the latest statement before the posting plus the movement between the two.
    """
    counts = is_code("status", "ACT") & (F.col("amount") > 0)
    rows = unique_rows(ledger, "card_id", "account_id", "created_at", "transaction_type", "amount", "status").select(
        "id", "card_id", "account_id", "amount", F.col("created_at").alias("at"), F.lit(POSTING).alias("kind"), code("transaction_type").alias("type"),
        F.when(counts, signed_amount()).otherwise(0).cast(WIDE_MONEY).alias("moved"))
    closings = statements.select("id", "account_id", midnight("cutoff_date").alias("at"), F.lit(STATEMENT).alias("kind"), "closing_balance")
    events = rows.unionByName(closings, allowMissingColumns=True).unionByName(updates(changes, ACCOUNT, "account_id", "status", "credit_limit"), allowMissingColumns=True)
    # From a closing and the total moved by then follows every later balance.
    events = newest(events, "account_id", totals=["moved"], highest=["version"]).withColumn("base", F.when(F.col("kind") == STATEMENT, F.struct(
        "at", "id", (F.col("closing_balance") - F.col("through_moved")).alias("start"))))
    judged = (newest(events.drop("day", "rank", "version").withColumnRenamed("top_version", "account"), "account_id", highest=["base"])
              .where((F.col("kind") == POSTING) & F.col("type").isin("PUR", "WIT"))
              .withColumn("balance_before", F.coalesce("top_base.start", F.lit(0)) + F.col("through_moved") - F.col("moved"))
              .select("id", "at", "kind", "card_id", "account_id", "type", "amount", "account", "balance_before"))
    judged = (newest(judged.unionByName(updates(changes, CARD, "card_id", "status"), allowMissingColumns=True), "card_id", highest=["version"])
              .where(F.col("kind") == POSTING))

    def in_force(version: str, column: str) -> Column:
        return F.when(F.col(f"{version}.seq").isNotNull(), F.col(f"{version}.{column}")).otherwise(F.col(f"stored_{version}.{column}"))

    stored_account = accounts.select(F.col("id").alias("account_id"), F.struct("status", "credit_limit").alias("stored_account"))
    bin_types = bins.select("bin", F.col("card_type").alias("bin_type"))
    stored_card = (cards.join(bin_types, "bin", "left")
                   .select(F.col("id").alias("card_id"), F.struct("status").alias("stored_top_version"), "bin_type"))
    listed = lambda rows, name: rows.select(F.col("transaction_id").alias("id")).distinct().withColumn(name, F.lit(True))
    facts = (judged.join(stored_account, "account_id", "left").join(stored_card, "card_id", "left")
             .join(listed(blocked_card_activity(ledger, blocks), "blocked"), "id", "left").join(listed(duplicate_log(ledger), "repeats"), "id", "left")
             .withColumns({"card_status": F.when(F.col("stored_top_version").isNotNull(), code(in_force("top_version", "status"))),
                           "account_status": F.when(F.col("stored_account").isNotNull(), code(in_force("account", "status"))),
                           "credit_limit": F.when(F.col("stored_account").isNotNull(), in_force("account", "credit_limit"))}))
    over = (F.col("bin_type") == "CRD") & (F.col("type") == "PUR") & (F.col("balance_before") + F.col("amount") > F.col("credit_limit"))
    verdict = (F.when(F.col("bin_type").isNull(), "CARD_NF").when(~F.coalesce(F.col("card_status") == "ACT", F.lit(False)), "CARD_INACT")
               .when(F.col("blocked"), "CARD_BLK").when(over, "INSUF_LIM").when(F.col("repeats"), "DUPLICATE")
               .when(~F.coalesce(F.col("amount") > 0, F.lit(False)), "INVALID").otherwise("APPROVED"))
    return facts.select(F.col("id").alias("transaction_id"), "card_id", "account_id", "card_status", "account_status", "credit_limit",
                        F.col("balance_before").cast("decimal(18,2)").alias("balance_before"), verdict.alias("verdict"))


def _first_midnight(at: str) -> Column:
    """The date of the first midnight at or after an instant."""
    return F.to_date(F.col(at) + F.expr("INTERVAL 1 DAY") - F.expr("INTERVAL 1 MICROSECOND"))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once to the shared folder. Each ordering reads its rows twice, so a chain of them doubles the plan at every step."""
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def exposure_by_day(ledger: DataFrame, statements: DataFrame, after: DataFrame, history: DataFrame) -> DataFrame:
    """The credit portfolio at the midnight that ends each day of the ledger, per currency.

    ``after`` and ``history`` are the accounts after all changes and their before-images. An account matters only on days when
    its balance, limit or status changes: there it adds the difference, and running totals over the days give the portfolio.
    """
    # Versions in order of time: a before-image held from the change before it on, the current row from the last change on.
    fields = ["account_type", "status", "credit_limit", "currency"]
    lives = history.groupBy("account_id").agg(F.min(F.struct("seq", "created_at")).getField("created_at").alias("born"),
                                              F.min(F.when(F.col("operation") == "D", F.col("recorded_at"))).alias("died"), F.lit(True).alias("changed"))
    end = F.lit("9999-12-31").cast("timestamp_ntz")
    images = (history.select("account_id", "seq", F.col("recorded_at").alias("until"), *fields)
              .unionByName(after.select(F.col("id").alias("account_id"), F.lit(1 << 62).alias("seq"), end.alias("until"), *fields, "created_at"), allowMissingColumns=True)
              .withColumn("part", F.to_date("until")))
    gone = lives.where("died is not null").select("account_id", F.lit(1 << 62).alias("seq"), end.alias("until"), F.to_date(end).alias("part"))
    images = in_order(images.unionByName(gone, allowMissingColumns=True), ["account_id"], "part", ["until", "seq"], previous=["until"])
    born = F.coalesce(F.when(F.col("changed"), F.col("born")).otherwise(F.col("created_at")), F.lit("1900-01-01").cast("timestamp_ntz"))
    start = F.greatest(F.coalesce("prev_until", born), born)
    images = images.join(lives, "account_id", "left").withColumn("since", start)
    counts = (is_code("account_type", "CRD") & is_code("status", "ACT") & (F.col("credit_limit") > 0)
              & (F.col("died").isNull() | (F.col("since") < F.col("died"))))
    versions = images.select("account_id", _first_midnight("since").alias("at"), F.lit(2).alias("kind"), F.col("rank").alias("id"), F.struct(
        "since", "rank", F.coalesce(counts, F.lit(False)).alias("counts"), "credit_limit", F.upper(F.trim("currency")).alias("currency")).alias("version"))
    versions = _stored(versions, "account-versions")

    moves = daily_movement(ledger).select("account_id", F.date_add("day", 1).alias("at"), F.lit(0).alias("kind"), F.lit(0).alias("id"), "net")
    closings = statements.select("account_id", F.col("cutoff_date").alias("at"), F.lit(1).alias("kind"), "id", "closing_balance")
    events = moves.unionByName(closings, allowMissingColumns=True).unionByName(versions, allowMissingColumns=True)
    order = (["account_id"], "month", ["at", "kind", "id"])
    events = in_order(events.withColumn("month", F.trunc("at", "month")), *order, totals=["net"], highest=["version"]).withColumn(
        "base", F.when(F.col("kind") == 1, F.struct("at", "id", (F.col("closing_balance") - F.col("through_net")).alias("start"))))
    events = _stored(in_order(events.drop("rank", "version"), *order, highest=["base"]), "account-balances")
    balance = (F.coalesce("top_base.start", F.lit(0)) + F.col("through_net")).cast(WIDE_MONEY)
    events = events.withColumn("balance", balance).withColumn("usage", usage_percent("balance", F.col("top_version.credit_limit")))
    counted = F.when(F.col("top_version.counts"), F.struct(
        F.col("top_version.currency").alias("currency"), F.lit(1).alias("accounts"), F.col("top_version.credit_limit").cast(MONEY).alias("total_limit"),
        F.col("balance").alias("total_balance"), ((F.col("usage") >= 70) & (F.col("usage") < 90)).cast("int").alias("medium_accounts"),
        (F.col("usage") >= 90).cast("int").alias("high_accounts")))
    events = in_order(events.select("account_id", "month", "at", "kind", "id", counted.alias("now")), *order, previous=["now"])

    sums = ["accounts", "total_limit", "total_balance", "medium_accounts", "high_accounts"]
    steps = F.explode(F.array(F.struct("now", F.lit(1).alias("sign")), F.struct(F.col("prev_now").alias("now"), F.lit(-1).alias("sign")))).alias("s")
    steps = (events.select("at", steps).where("s.now is not null").groupBy("at", "s.now.currency")
             .agg(*(F.sum(F.col(f"s.now.{c}") * F.col("s.sign")).alias(c) for c in sums)))
    steps = _stored(steps, "exposure-steps")
    first_day, last_day = (ledger.select(F.to_date(f("created_at"))).scalar() for f in (F.min, F.max))
    calendar = (steps.select("currency").distinct().select("currency", F.explode(F.sequence(first_day, last_day)).alias("day"))
                .withColumn("at", F.date_add("day", 1)))
    running = in_order(steps.unionByName(calendar, allowMissingColumns=True).withColumns({"part": F.trunc("at", "year"), "name": F.coalesce("currency", F.lit("")), "none": F.col("currency").isNull()}),
                       ["name", "none"], "part", ["at", "day"], totals=sums)
    money = lambda c: F.col(f"through_{c}").cast(WIDE_MONEY).alias(c)
    return (running.where("day is not null and through_accounts > 0")
            .select("day", "currency", F.col("through_accounts").alias("accounts"), money("total_limit"), money("total_balance"),
                    F.col("through_medium_accounts").alias("medium_accounts"), F.col("through_high_accounts").alias("high_accounts")))
