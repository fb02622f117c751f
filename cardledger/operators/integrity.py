"""Declared integrity rules and the jobs that check, conform and load rows.

The rules are data: which columns are mandatory, how long text may be, which
values are allowed, which keys are unique and which columns reference which
tables. Every checker turns them into column expressions evaluated in one pass
per table and returns violations as
``table_name, row_key, rule, column_name`` rows. A row that fails several rules
yields one violation per rule, produced by one ``explode`` over an array of
failed checks, so a table is scanned once whatever the number of rules.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codes import ACCOUNT_TYPES, CARD_TYPES, STATUSES, TRANSACTION_ORIGINS, TRANSACTION_TYPES, code
from ..functions.payload import valid_json
from ..sources.tables import LEDGER_COLUMNS, SCHEMAS

# Mandatory columns of each table (besides its key).
NOT_NULL = {
    "ledger_txns": ["card_id", "account_id", "transaction_type", "origin", "amount", "currency", "status",
                    "is_international", "created_by", "created_at"],
    "payment_cards": ["account_id", "request_id", "bin", "card_number", "cardholder_name", "expiry_month",
                      "expiry_year", "is_additional", "status", "created_by", "created_at"],
    "card_accounts": ["account_number", "person_id", "account_type", "currency", "status", "created_by",
                      "created_at"],
    "persons": ["first_name", "first_surname", "birth_date", "gender", "status", "created_by", "created_at"],
    "card_requests": ["account_id", "card_type", "is_additional", "requested_by", "requested_at", "status"],
    "card_blocks": ["card_id", "block_reason", "blocked_by", "blocked_at", "active"],
    "account_statements": ["account_id", "cutoff_date", "opening_balance", "closing_balance", "generated_by",
                           "generated_at"],
    "travel_reports": ["card_id", "departure_date", "return_date", "countries", "reported_by", "reported_at",
                       "status"],
    "txn_tokens": ["card_id", "requested_at", "expires_at", "used"],
}

# Maximum text lengths, in Unicode characters.
MAX_LENGTH = {
    "ledger_txns": {"merchant_name": 200, "merchant_city": 100, "merchant_category": 10,
                    "authorization_code": 20},
    "persons": {"first_name": 50, "middle_name": 50, "first_surname": 50, "second_surname": 50,
                "married_surname": 50},
    "auth_submissions": {"merchant_name": 200, "authorization_code": 20},
}
JSON_COLUMNS = {"ledger_txns": ["raw_payload"], "auth_submissions": ["raw_payload"]}
UUID_COLUMNS = {"txn_tokens": ["token"], "auth_submissions": ["token"]}
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

# Row identity used in violation reports.
ROW_KEY = {"auth_submissions": "request_id", "txn_tokens": "token", "entity_changes": "seq"}

# Primary and unique keys.
UNIQUE_KEYS = [
    ("persons", ["id"]), ("card_accounts", ["id"]), ("card_requests", ["id"]), ("payment_cards", ["id"]),
    ("card_blocks", ["id"]), ("account_statements", ["id"]), ("travel_reports", ["id"]),
    ("ledger_txns", ["id"]), ("card_accounts", ["account_number"]), ("payment_cards", ["card_number"]),
    ("account_statements", ["account_id", "cutoff_date"]), ("txn_tokens", ["token"]),
]

# Foreign keys: (table, column, referenced table, referenced column).
FOREIGN_KEYS = [
    ("card_accounts", "person_id", "persons", "id"),
    ("card_requests", "account_id", "card_accounts", "id"),
    ("payment_cards", "account_id", "card_accounts", "id"),
    ("account_statements", "account_id", "card_accounts", "id"),
    ("ledger_txns", "account_id", "card_accounts", "id"),
    ("payment_cards", "request_id", "card_requests", "id"),
    ("payment_cards", "bin", "card_bins", "bin"),
    ("card_blocks", "card_id", "payment_cards", "id"),
    ("travel_reports", "card_id", "payment_cards", "id"),
    ("ledger_txns", "card_id", "payment_cards", "id"),
    ("txn_tokens", "card_id", "payment_cards", "id"),
]

LEDGER_CODE_COLUMNS = ["transaction_type", "origin", "currency", "status", "merchant_country"]
LEDGER_ALLOWED = {"transaction_type": TRANSACTION_TYPES, "origin": TRANSACTION_ORIGINS, "status": STATUSES}
# Columns whose values must stand in a code catalog.
CATALOG_CODES = {
    "persons": {"status": STATUSES}, "card_accounts": {"account_type": ACCOUNT_TYPES, "status": STATUSES},
    "card_requests": {"card_type": CARD_TYPES, "status": STATUSES}, "payment_cards": {"status": STATUSES},
    "travel_reports": {"status": STATUSES}, "ledger_txns": LEDGER_ALLOWED,
}
# Declared widths that only the full check and the load apply; names of users are never longer than USER_WIDTH.
FURTHER_WIDTHS = {"card_accounts": {"account_number": 20}, "payment_cards": {"card_number": 19, "cardholder_name": 100}}
USER_WIDTH = 50
LEDGER_NAMES = ["id", *[c for c, _ in LEDGER_COLUMNS]]

VIOLATION_COLUMNS = ["table_name", "row_key", "rule", "column_name"]


def _row_key(table: str) -> Column:
    return F.col(ROW_KEY.get(table, "id")).cast("string")


def _violations(df: DataFrame, table: str, checks: list[tuple[str, str, Column]]) -> DataFrame:
    """One row per input row and failed check; ``checks`` are (rule, column, failed?)."""
    failed = F.array_compact(F.array(*[
        F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name")))
        for rule, col, cond in checks]))
    return (df.select(_row_key(table).alias("row_key"), F.explode(failed).alias("v"))
            .select(F.lit(table).alias("table_name"), "row_key", "v.rule", "v.column_name"))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def not_null_checks(table: str) -> list[tuple[str, str, Column]]:
    return [("not_null", c, F.col(c).isNull()) for c in NOT_NULL.get(table, [])]


def type_checks(table: str) -> list[tuple[str, str, Column]]:
    """Over-long text, invalid JSON and malformed UUIDs; NULL values pass."""
    checks = [("too_long", c, F.char_length(c) > n) for c, n in MAX_LENGTH.get(table, {}).items()]
    checks += [("bad_json", c, F.col(c).isNotNull() & ~valid_json(c)) for c in JSON_COLUMNS.get(table, [])]
    checks += [("bad_uuid", c, F.col(c).isNotNull() & ~F.col(c).rlike(UUID_PATTERN))
               for c in UUID_COLUMNS.get(table, [])]
    return checks


def rule_checks(table: str) -> list[tuple[str, str, Column]]:
    """The declared value checks; NULL passes, case matters."""
    return {
        "persons": [("gender", "gender", ~F.col("gender").isin("M", "F", "O"))],
        "travel_reports": [("travel_dates", "return_date", F.col("return_date") <= F.col("departure_date"))],
        "ledger_txns": [("amount", "amount", F.col("amount") <= 0)],
        "entity_changes": [("operation", "op", ~F.col("op").isin("U", "D"))],
    }.get(table, [])


def catalog_and_width_checks(table: str) -> list[tuple[str, str, Column]]:
    """Codes that no catalog holds (trailing blanks aside) and text beyond its further declared widths."""
    users = {c: USER_WIDTH for c in SCHEMAS[table].names if c.endswith("_by")}
    return ([("unknown_code", c, ~code(c).isin(*catalog)) for c, catalog in CATALOG_CODES.get(table, {}).items()]
            + [("too_long", c, F.char_length(c) > n) for c, n in {**FURTHER_WIDTHS.get(table, {}), **users}.items()])


def not_null_violations(tables, names=("ledger_txns", "payment_cards", "card_accounts", "persons")) -> DataFrame:
    return _union([_violations(getattr(tables, t), t, not_null_checks(t)) for t in names])


def type_violations(tables, names=("ledger_txns", "persons", "auth_submissions", "txn_tokens")) -> DataFrame:
    return _union([_violations(getattr(tables, t), t, type_checks(t)) for t in names])


def check_rule_violations(tables,
                          names=("persons", "travel_reports", "ledger_txns", "entity_changes")) -> DataFrame:
    return _union([_violations(getattr(tables, t), t, rule_checks(t)) for t in names])


def duplicate_keys(tables, keys=UNIQUE_KEYS) -> DataFrame:
    """Key values held by two or more rows: ``table_name, key_columns, key_value, row_count``.

    A partial and final count per key value; only values seen twice leave the
    aggregate.
    """
    parts = []
    for table, cols in keys:
        df = getattr(tables, table)
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        parts.append(
            df.where(present).groupBy(*cols).agg(F.count("*").alias("row_count"))
            .where(F.col("row_count") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"),
                    F.concat_ws(",", *[F.col(c).cast("string") for c in cols]).alias("key_value"),
                    "row_count"))
    return _union(parts)


def orphan_references(tables, fks=FOREIGN_KEYS) -> DataFrame:
    """Non-NULL references with no matching row, one violation per referencing row.

    Each check is an anti join against the distinct referenced keys.
    """
    parts = []
    for table, col, target, target_col in fks:
        df = getattr(tables, table)
        keys = getattr(tables, target).select(F.col(target_col).alias("_ref")).distinct()
        parts.append(
            df.where(F.col(col).isNotNull())
            .join(keys, F.col(col) == F.col("_ref"), "left_anti")
            .select(F.lit(table).alias("table_name"), _row_key(table).alias("row_key"),
                    F.lit("foreign_key").alias("rule"), F.lit(col).alias("column_name")))
    return _union(parts)


def integrity_check_all(tables) -> DataFrame:
    """Every declared rule over every stored table, as one violation list.

    Duplicate keys are reported with the key value as ``row_key``, rule
    ``unique`` and the key columns as ``column_name``.
    """
    parts = [
        _union([_violations(getattr(tables, t), t, not_null_checks(t) + catalog_and_width_checks(t)) for t in NOT_NULL]),
        type_violations(tables),
        check_rule_violations(tables),
        orphan_references(tables),
        duplicate_keys(tables).select("table_name", F.col("key_value").alias("row_key"),
                                      F.lit("unique").alias("rule"), F.col("key_columns").alias("column_name")),
    ]
    return _union(parts)


# ---------------------------------------------------------------------------
# Conform and load


def conform_ledger(raw: DataFrame) -> DataFrame:
    """Raw ledger rows in the declared schema with code columns right-trimmed.

    Defaults fill only columns absent from the input; a NULL stays NULL. No row
    is dropped or checked.
    """
    defaults = {"currency": F.lit("USD"), "status": F.lit("ACT"), "is_international": F.lit(False),
                "created_by": F.lit("SYSTEM")}
    schema = {f.name: f.dataType for f in SCHEMAS["ledger_txns"].fields}
    cols = []
    for name in LEDGER_NAMES:
        if name in raw.columns:
            c = F.col(name)
        else:
            c = defaults.get(name, F.lit(None))
        c = c.cast(schema[name])
        if name in LEDGER_CODE_COLUMNS:
            c = F.rtrim(c)
        cols.append(c.alias(name))
    return raw.select(*cols)


def ledger_failures(conformed: DataFrame, cards: DataFrame, accounts: DataFrame) -> DataFrame:
    """Conformed ledger rows with ``failed``: the array of rules each row breaks (empty when valid).

    References are looked up once per pair of card and account, so whole rows are shuffled once for both.
    """
    card_ids = cards.select(F.col("id").alias("_card")).distinct()
    account_ids = accounts.select(F.col("id").alias("_acct")).distinct()
    pairs = (conformed.select(F.col("card_id").alias("_of_card"), F.col("account_id").alias("_of_acct")).distinct()
             .join(card_ids, F.col("_of_card") == F.col("_card"), "left").join(account_ids, F.col("_of_acct") == F.col("_acct"), "left"))
    j = conformed.join(pairs, F.col("card_id").eqNullSafe(F.col("_of_card")) & F.col("account_id").eqNullSafe(F.col("_of_acct")), "left")
    checks = [f"not_null:{c}" for c in NOT_NULL["ledger_txns"]]
    conds = [F.col(c).isNull() for c in NOT_NULL["ledger_txns"]]
    checks.append("amount")
    conds.append(F.col("amount") <= 0)
    for c, allowed in LEDGER_ALLOWED.items():
        checks.append(f"code:{c}")
        conds.append(~code(c).isin(*allowed))
    for c, n in MAX_LENGTH["ledger_txns"].items():
        checks.append(f"too_long:{c}")
        conds.append(F.char_length(c) > n)
    checks.append("bad_json:raw_payload")
    conds.append(F.col("raw_payload").isNotNull() & ~valid_json("raw_payload"))
    checks.append("foreign_key:card_id")
    conds.append(F.col("card_id").isNotNull() & F.col("_card").isNull())
    checks.append("foreign_key:account_id")
    conds.append(F.col("account_id").isNotNull() & F.col("_acct").isNull())
    failed = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                       for name, cond in zip(checks, conds)]))
    return j.select(*LEDGER_NAMES, failed.alias("failed"))


def accepted_ledger(checked: DataFrame, stored_ids: DataFrame | None = None, ids_unique: bool = False) -> DataFrame:
    """Valid rows once per id, minus ids already stored. ``ids_unique`` declares that no id repeats, which saves a shuffle."""
    ok = checked.where(F.size("failed") == 0).select(*LEDGER_NAMES)
    if stored_ids is not None:
        ok = ok.join(stored_ids.select(F.col("id").alias("_sid")).distinct(), F.col("id") == F.col("_sid"),
                     "left_anti")
    return ok if ids_unique else ok.dropDuplicates(["id"])


def quarantined_ledger(checked: DataFrame, stored_ids: DataFrame | None = None) -> DataFrame:
    """Failed rows with every broken rule (ids colliding with stored ones fail ``stored_id``)."""
    rows = checked
    if stored_ids is not None:
        hit = stored_ids.select(F.col("id").alias("_sid")).distinct()
        rows = (rows.join(hit, F.col("id") == F.col("_sid"), "left")
                .withColumn("failed", F.when(F.col("_sid").isNotNull(),
                                             F.array_append("failed", F.lit("stored_id")))
                            .otherwise(F.col("failed")))
                .drop("_sid"))
    return rows.where(F.size("failed") > 0)


# Master data: the tables loaded before any ledger row, in dependency order.
MASTER_TABLES = ["persons", "card_accounts", "card_requests", "payment_cards", "card_blocks",
                 "account_statements", "travel_reports"]
MASTER_CODES = {"persons": ["status"], "card_accounts": ["account_type", "currency", "status"],
                "card_requests": ["card_type", "status"], "payment_cards": ["status"],
                "travel_reports": ["status"]}


def conform(raw: DataFrame, table: str) -> DataFrame:
    """Cast to the declared schema and right-trim the table's code columns."""
    out = []
    for f in SCHEMAS[table].fields:
        c = F.col(f.name) if f.name in raw.columns else F.lit(None)
        c = c.cast(f.dataType)
        if f.name in MASTER_CODES.get(table, []):
            c = F.rtrim(c)
        out.append(c.alias(f.name))
    return raw.select(*out)


def row_failures(tables, table: str, df: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Conformed rows of ``table`` with the array of declared rules each breaks.

    References are checked against the stored tables; unique keys count the
    rows of ``df`` together with ``stored`` (rows already in the table).
    """
    checks = not_null_checks(table) + type_checks(table) + rule_checks(table) + catalog_and_width_checks(table)
    conds = [(f"{r}:{c}", cond) for r, c, cond in checks]
    for src, col, target, target_col in FOREIGN_KEYS:
        if src != table:
            continue
        keys = getattr(tables, target).select(F.col(target_col).alias(f"_fk_{col}")).distinct()
        df = df.join(keys, F.col(col) == F.col(f"_fk_{col}"), "left")
        conds.append((f"foreign_key:{col}", F.col(col).isNotNull() & F.col(f"_fk_{col}").isNull()))
    for t, cols in UNIQUE_KEYS:
        if t != table:
            continue
        name = "_n_" + "_".join(cols)
        pool = df.select(*cols) if stored is None else df.select(*cols).unionByName(stored.select(*cols))
        counts = pool.groupBy(*cols).agg(F.count("*").alias(name))
        df = df.join(counts, cols, "left")
        conds.append((f"unique:{','.join(cols)}", F.col(name) > 1))
    failed = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in conds]))
    return df.select(*[f.name for f in SCHEMAS[table].fields], failed.alias("failed"))


def master_failures(tables, table: str, parents=None) -> DataFrame:
    """Conformed rows of a stored master table with the array of rules each breaks; references must stand in ``parents``."""
    return row_failures(parents or tables, table, conform(getattr(tables, table), table))


def append_rows(tables, table: str, new: DataFrame, now: Column) -> tuple[DataFrame, DataFrame]:
    """Checked insert of ``new`` rows into ``table``: (accepted, rejected with ``failed`` rules).

    Rows are conformed with the declared defaults; rows without an ``id`` get
    one above every stored id, numbered by a distributed ``zipWithIndex``
    (deterministic for a given input, no single-partition sort). Every rule
    is checked against the stored rows together with the incoming ones.
    """
    conformed = conform_table(new, table, now)
    stored = getattr(tables, table)
    if "id" in conformed.columns:
        top = stored.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
        missing = conformed.where(F.col("id").isNull())
        numbered = missing.rdd.zipWithIndex().map(lambda ri: (ri[1],) + tuple(ri[0]))
        schema = f"_n long, {', '.join(f'`{c}` {t}' for c, t in missing.dtypes)}"
        with_ids = (missing.sparkSession.createDataFrame(numbered, schema)
                    .withColumn("id", top + F.col("_n") + 1).drop("_n"))
        conformed = conformed.where(F.col("id").isNotNull()).unionByName(with_ids)
    checked = row_failures(tables, table, conformed, stored)
    return (checked.where(F.size("failed") == 0).drop("failed"), checked.where(F.size("failed") > 0))


# Declared defaults, used only for columns missing from the input; "now" stands for the load time.
DEFAULTS = {
    "persons": {"status": "ACT", "created_at": "now"},
    "card_accounts": {"currency": "USD", "status": "ACT", "created_at": "now"},
    "card_requests": {"is_additional": False, "requested_at": "now", "status": "ACT"},
    "payment_cards": {"is_additional": False, "status": "ACT", "created_at": "now"},
    "card_blocks": {"blocked_at": "now", "active": True},
    "account_statements": {"opening_balance": 0, "closing_balance": 0, "generated_by": "SYSTEM",
                           "generated_at": "now"},
    "travel_reports": {"reported_at": "now", "status": "ACT"},
    "ledger_txns": {"currency": "USD", "status": "ACT", "is_international": False, "created_by": "SYSTEM",
                    "created_at": "now"},
    "txn_tokens": {"used": False},
}
CODE_COLUMNS = {**MASTER_CODES, "ledger_txns": LEDGER_CODE_COLUMNS}


def conform_table(raw: DataFrame, table: str, now: Column) -> DataFrame:
    """Rows of ``raw`` in the declared schema of ``table``.

    Columns missing from the input take their declared default (``now`` for
    creation times); a NULL that is present stays NULL. Code columns lose
    trailing blanks. A token without ``expires_at`` expires 10 minutes after
    its request.
    """
    out = []
    for f in SCHEMAS[table].fields:
        if f.name in raw.columns:
            c = F.col(f.name)
        elif f.name == "expires_at" and table == "txn_tokens" and "requested_at" in raw.columns:
            c = F.col("requested_at") + F.expr("INTERVAL 10 MINUTES")
        else:
            d = DEFAULTS.get(table, {}).get(f.name)
            c = now if d == "now" else F.lit(d)
        c = c.cast(f.dataType)
        if f.name in CODE_COLUMNS.get(table, []):
            c = F.rtrim(c)
        out.append(c.alias(f.name))
    return raw.select(*out)
