"""Structured Streaming jobs over the ledger, submissions and change feed.

Each job reads a stored table as a file stream (new files become new
micro-batches), keeps its progress in a checkpoint folder, and writes every
micro-batch into its own ``batch=<id>`` folder. A micro-batch re-run after a
failure rewrites only its own folder, so outputs are exactly once; a restart
from the checkpoint continues with the files not yet seen.

Final results are read back from the written batches: the latest row per key
wins, since a later micro-batch only ever refines what an earlier one said.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.codes import is_code, signed_amount
from ..functions.money import WIDE_MONEY, usage_percent
from ..functions.timing import FIVE_MINUTES_US, midnight, movement_day
from ..operators import authorize as A
from ..operators import balances as B
from ..operators import decisions as D
from ..operators import history as H
from ..operators import integrity as I
from ..operators import reports as R
from ..operators.proximity import nearest_earlier_same_table
from ..sources import storage
from ..sources.tables import SCHEMAS
from .state import AccountDecisions


def read_stream(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """Table ``name`` under ``base`` as a file stream with its declared schema.

    ``base/name.parquet`` may be one file or a folder of part files; each file
    is a unit of arrival.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{base.rstrip('/')}/{name}.parque[t]")


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_until_caught_up(stream: DataFrame, sink, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now, micro-batch by micro-batch, then stop.

    State is kept by RocksDB, which holds it on disk and which keyed state needs. A stream takes the setting when it starts, so the
    session's own is put back at once.
    """
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        q = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        conf.set(STATE_STORE, before)
    q.awaitTermination()


def _batch_writer(path: str):
    def write(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def latest_per_key(spark: SparkSession, path: str, keys: list[str], empty: DataFrame) -> DataFrame:
    """The newest batch's row per key among written micro-batches; ``empty`` (with the result's
    columns) when nothing was written."""
    written = storage.read_or_none(spark, path)
    cols = [c for c in empty.columns if c not in keys]
    if written is None:
        return empty
    return (written.groupBy(*keys).agg(F.max(F.struct("batch_id", *cols)).alias("l"))
            .select(*keys, *[F.col(f"l.{c}").alias(c) for c in cols]))


# ---------------------------------------------------------------------------
# Balances and risk alerts


def stream_balances(spark: SparkSession, ledger: DataFrame, accounts: DataFrame, statements: DataFrame,
                    out: str, checkpoint: str, alerts: bool = False) -> None:
    """Keep every account's movement per day current as postings stream in.

    Rows are de-duplicated on ``id`` in the state store across micro-batches
    (no watermark, so late rows still count). The sums run in update mode; each
    micro-batch writes the days it changed. Balances are taken from these sums
    and the statements of the moment, so a statement may close while the
    stream runs. With ``alerts``, the first time an account's usage reaches 70
    or 90 percent is written to ``out/alerts``.
    """
    posted = (ledger.where(is_code("status", "ACT") & (F.col("amount") > 0))
              .select("id", "account_id", "transaction_type", "amount", movement_day("created_at").alias("day"))
              .dropDuplicates(["id"]))
    moved = posted.groupBy("account_id", "day").agg(F.sum(signed_amount()).alias("net"))
    write_updates = _batch_writer(f"{out}/updates")
    limits = accounts.where(is_code("account_type", "CRD") & (F.col("credit_limit") > 0)).select(
        F.col("id").alias("account_id"), "credit_limit")

    def sink(df: DataFrame, batch_id: int) -> None:
        write_updates(df, batch_id)
        if not alerts:
            return
        touched = spark.read.parquet(f"{out}/updates/batch={batch_id}").select("account_id").distinct()
        now = final_balances(spark, accounts, statements, out, touched).join(limits, "account_id").withColumnRenamed("current_balance", "balance")
        now = now.withColumn("usage_percent", usage_percent("balance", "credit_limit"))
        crossed = now.select("*", F.explode(F.array(F.lit(70), F.lit(90))).alias("threshold")).where(
            F.col("usage_percent") >= F.col("threshold"))
        before = storage.read_or_none(spark, f"{out}/alerts")
        if before is not None:
            # The folder column: files of the batch that is written now are not even listed.
            before = before.where(F.col("batch") < batch_id)
            crossed = crossed.join(before.select("account_id", "threshold"), ["account_id", "threshold"],
                                   "left_anti")
        (crossed.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").parquet(f"{out}/alerts/batch={batch_id}"))

    run_until_caught_up(moved, sink, checkpoint, "update")


def final_balances(spark: SparkSession, accounts: DataFrame, statements: DataFrame, out: str, some: DataFrame | None = None) -> DataFrame:
    """``account_id, current_balance`` of all accounts (or those in ``some``) from the streamed sums after their newest statement."""
    cp = B.latest_statement(accounts, statements)
    moved = latest_per_key(spark, f"{out}/updates", ["account_id", "day"], spark.createDataFrame([], "account_id bigint, day date, net decimal(22,2)"))
    if some is not None:
        cp, moved = (x.join(some, "account_id", "left_semi") for x in (cp, moved))
    return (B.movement_since(cp, moved)
            .select("account_id", (F.col("closing_balance") + F.col("delta")).cast(WIDE_MONEY).alias("current_balance")))


# ---------------------------------------------------------------------------
# Ledger ingest


def stream_ledger_ingest(spark: SparkSession, ledger: DataFrame, cards: DataFrame, accounts: DataFrame,
                         out: str, checkpoint: str) -> None:
    """Validate streamed ledger rows; append accepted rows once per id, quarantine the rest.

    Appends are keyed (an id already stored is skipped), so a re-run
    micro-batch or a repeat arriving later adds nothing.
    """
    def sink(df: DataFrame, batch_id: int) -> None:
        # Copies of an id are identical, so each id is checked once; the checked rows are
        # staged per micro-batch and both outputs are split from them.
        checked = I.ledger_failures(I.conform_ledger(df.dropDuplicates(["id"])), cards, accounts)
        staged_path = f"{out}/_checked/batch={batch_id}"
        checked.write.mode("overwrite").parquet(staged_path)
        staged = spark.read.parquet(staged_path)
        storage.append_once(spark, I.quarantined_ledger(staged).withColumn("failed", F.array_join("failed", ";")),
                            f"{out}/quarantine", ["id", "failed"])
        storage.append_once(spark, I.accepted_ledger(staged), f"{out}/ledger_txns", ["id"])

    run_until_caught_up(ledger, sink, checkpoint)


# ---------------------------------------------------------------------------
# Duplicate and travel alerts


def stream_duplicate_alerts(spark: SparkSession, ledger: DataFrame, out: str, checkpoint: str) -> None:
    """Alert on postings repeating an earlier one within five minutes, whatever the arrival order.

    Each micro-batch adds its rows to the seen rows, then recomputes the
    nearest earlier match for every seen row sharing a key with the batch, so
    an earlier row that arrives late still produces (or refines) the alert.
    """
    keys = R.DUPLICATE_KEYS

    def sink(df: DataFrame, batch_id: int) -> None:
        rows = (df.select("id", *keys, "created_at")
                .where(F.col("card_id").isNotNull() & F.col("amount").isNotNull()
                       & F.col("merchant_name").isNotNull() & F.col("authorization_code").isNotNull()))
        storage.append_once(spark, rows.dropDuplicates(["id"]), f"{out}/seen", ["id"])
        # Only rows from the earliest new row on can change: load them and the five minutes before,
        # a time filter the Parquet scan prunes on.
        lo = rows.select(F.min("created_at")).scalar()
        hi = rows.select(F.max("created_at")).scalar()
        window = F.expr("INTERVAL 5 MINUTES")
        seen = (spark.read.parquet(f"{out}/seen")
                .where((F.col("created_at") >= lo - window) & (F.col("created_at") <= hi + window)))
        touched = seen.join(rows.select(*keys).distinct(), keys, "left_semi")
        near = nearest_earlier_same_table(touched, keys, "created_at", "id", FIVE_MINUTES_US)
        (near.where(F.col("match_id").isNotNull() & (F.col("created_at") >= lo))
         .select(F.col("id").alias("transaction_id"), F.col("match_id").alias("duplicate_of"),
                 F.lit(False).alias("resolved"), F.lit(batch_id).alias("batch_id"))
         .write.mode("overwrite").parquet(f"{out}/alerts/batch={batch_id}"))

    run_until_caught_up(ledger, sink, checkpoint)


def final_duplicate_alerts(spark: SparkSession, out: str) -> DataFrame:
    empty = spark.createDataFrame([], "transaction_id bigint, duplicate_of bigint, resolved boolean")
    return latest_per_key(spark, f"{out}/alerts", ["transaction_id"], empty)


def stream_international_alerts(spark: SparkSession, ledger: DataFrame, cards: DataFrame, travel: DataFrame,
                                out: str, checkpoint: str) -> None:
    """Classify streamed international postings against static travel windows.

    Stream-static joins: the card (inner) and every travel report of the card
    containing the posting (left outer). Repeats are dropped on ``id`` in the
    state store.
    """
    intl = (ledger.where(F.col("is_international"))
            .select("id", "card_id", "created_at").dropDuplicates(["id"]))
    card = cards.select(F.col("id").alias("card_id"))
    trips = travel.select(F.col("id").alias("report_id"), F.col("card_id").alias("t_card"),
                          midnight("departure_date").alias("t_from"), midnight("return_date").alias("t_to"))
    hit = (F.col("card_id") == F.col("t_card")) & F.col("created_at").between(F.col("t_from"), F.col("t_to"))
    rows = (intl.join(card, "card_id").join(trips, hit, "left")
            .select(F.col("id").alias("transaction_id"), "report_id", "card_id",
                    F.when(F.col("report_id").isNotNull(), "AUTHORIZED").otherwise(R.UNAUTHORIZED)
                    .alias("travel_status")))
    run_until_caught_up(rows, _batch_writer(f"{out}/alerts"), checkpoint)


# ---------------------------------------------------------------------------
# Authorization


#: Request columns that postings and token results need, carried past the decision.
REQUEST_COLUMNS = ["card_id", "amount", "transaction_type", "origin", "merchant_name", "authorization_code", "raw_payload", "requested_at", "token"]


def written_once(path: str, rows: DataFrame) -> DataFrame:
    """The table at ``path``, written from ``rows`` unless an earlier run of the job did that."""
    spark = rows.sparkSession
    if storage.read_or_none(spark, path) is None:
        rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stream_authorize(spark: SparkSession, submissions: DataFrame, tables, out: str, checkpoint: str,
                     approvals_kept_ms: int | None = None) -> None:
    """Idempotent authorization of a stream, in arrival order.

    Balances, approvals and token results of the stream live in Spark's state store, keyed by account, and so do the request ids
    already answered: no micro-batch reads what earlier ones wrote. The stored ledger is read once, when the stream first
    starts; its balances and posting times are kept under ``out/start``. Each micro-batch writes its decisions once and takes
    responses, postings and token results from them.
    """
    balances = written_once(f"{out}/start/balances", A.account_balances(tables.card_accounts, tables.account_statements, tables.ledger_txns))
    spans = written_once(f"{out}/start/posting_spans", D.posting_spans(tables.ledger_txns))
    last_id = written_once(f"{out}/start/last_id", tables.ledger_txns.agg(F.max("id").alias("id")))

    requests = A.unique_requests(submissions)
    rules = A.card_rules(tables.payment_cards, tables.card_bins, tables.card_blocks)
    keep = [c for c in REQUEST_COLUMNS if c not in ("card_id", "merchant_name", "authorization_code")]
    facts = D.known_facts(requests, rules, balances, spans, tables.txn_tokens, ("received_at", *keep))
    kept = T.StructType([requests.schema[c] for c in REQUEST_COLUMNS])
    decided = facts.groupBy("unit").transformWithState(
        AccountDecisions(kept, approvals_kept_ms), T.StructType([*D.DECISION.fields, *kept.fields]), "append", "processingTime" if approvals_kept_ms else "none")

    def sink(df: DataFrame, batch_id: int) -> None:
        path = f"{out}/decisions/batch={batch_id}"
        df.write.mode("overwrite").parquet(path)
        rows = spark.read.schema(df.schema).parquet(path)
        _batch_writer(f"{out}/responses")(rows.select("request_id", "outcome_code", "approved", "is_replay"), batch_id)
        posted = A.postings(rows, rows, tables.payment_cards, tables.card_accounts, last_id)
        _batch_writer(f"{out}/postings")(posted, batch_id)
        used = (rows.where("token_used").join(posted.select("request_id", "transaction_id"), "request_id", "left")
                .select("token", F.col("requested_at").alias("used_at"), F.col("requested_at").alias("order_at"),
                        F.col("request_id").alias("order_id"), "approved", F.col("rejection_code").alias("result_code"),
                        F.col("rejection_reason").alias("result_reason"), F.col("transaction_id").alias("result_transaction_id")))
        _batch_writer(f"{out}/token_results")(used, batch_id)

    run_until_caught_up(decided, sink, checkpoint)


def final_responses(spark: SparkSession, out: str) -> DataFrame:
    empty = spark.createDataFrame([], "request_id bigint, outcome_code string, approved boolean, is_replay boolean")
    return latest_per_key(spark, f"{out}/responses", ["request_id"], empty)


# ---------------------------------------------------------------------------
# Change history


def stream_change_history(spark: SparkSession, changes: DataFrame, tables, out: str, checkpoint: str) -> None:
    """Apply a streamed change feed to all entities, writing before-images, new rows and refusals.

    Changes are stored once per ``seq``. Each micro-batch recomputes the keys
    it touched from all their stored changes, in ``seq`` order, against the
    stored current rows, so a change arriving late still lands in its place.
    """

    def sink(df: DataFrame, batch_id: int) -> None:
        arrived = df.dropDuplicates(["seq"])
        storage.append_once(spark, arrived, f"{out}/changes", ["seq"])
        stored = spark.read.schema(SCHEMAS["entity_changes"]).parquet(f"{out}/changes")
        for name, entity in H.ENTITIES.items():
            keys = arrived.where(F.col("entity") == name).select("entity_id").distinct()
            touched = stored.where(F.col("entity") == name).join(keys, "entity_id", "left_semi")
            current = H.current_rows(tables, entity, H.changed_keys(touched, entity))
            referenced = H.referenced_ids(tables, entity, H.delete_keys(touched, entity))
            _batch_writer(f"{out}/{name}/outcomes")(H.classify(touched, current, referenced, entity), batch_id)
            outcomes = spark.read.parquet(f"{out}/{name}/outcomes/batch={batch_id}")
            _batch_writer(f"{out}/{name}/history")(H.before_images(outcomes, current, entity), batch_id)
            _batch_writer(f"{out}/{name}/current")(H.apply_changes(outcomes, current, entity), batch_id)

    run_until_caught_up(changes, sink, checkpoint)


def _newest(spark: SparkSession, out: str, entity: H.Entity, part: str, key: str) -> DataFrame:
    """Rows of one output from the newest micro-batch that touched their key."""
    last = (spark.read.parquet(f"{out}/{entity.name}/outcomes")
            .groupBy(F.col("entity_id").alias(key)).agg(F.max("batch_id").alias("batch_id")))
    return spark.read.parquet(f"{out}/{entity.name}/{part}").join(last, [key, "batch_id"]).drop("batch_id", "batch")


def final_history(spark: SparkSession, entity: H.Entity, out: str) -> DataFrame:
    """Before-images of one entity's applied changes."""
    return _newest(spark, out, entity, "history", entity.key)


def final_state(spark: SparkSession, tables, entity: H.Entity, out: str) -> DataFrame:
    """The entity's current rows: changed ones as the stream left them, all others as stored."""
    touched = spark.read.parquet(f"{out}/{entity.name}/outcomes").select(F.col("entity_id").alias("id")).distinct()
    return (H.current_rows(tables, entity).join(touched, "id", "left_anti")
            .unionByName(_newest(spark, out, entity, "current", "id")))


def final_refusals(spark: SparkSession, out: str) -> DataFrame:
    """Refused changes of all entities, with the reason."""
    refused = H.nameless(spark.read.schema(SCHEMAS["entity_changes"]).parquet(f"{out}/changes"))
    for entity in H.ENTITIES.values():
        refused = refused.unionByName(H.rejected(_newest(spark, out, entity, "outcomes", "entity_id")))
    return refused
