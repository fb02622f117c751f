"""Declared schemas of the card-ledger tables and a reader that never infers.

Every stored table is read with an explicit ``StructType`` so that a file with a
drifted or missing column fails loudly (or yields NULLs for a missing column)
instead of silently changing types. Ids are ``bigint``, money is
``decimal(12,2)`` and times are ``timestamp_ntz`` (wall-clock, no zone).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_B = T.BooleanType()
_D = T.DateType()
_TS = T.TimestampNTZType()
MONEY = T.DecimalType(12, 2)
COORD = T.DecimalType(9, 6)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PERSON_COLUMNS = (
    ("first_name", _S), ("middle_name", _S), ("first_surname", _S), ("second_surname", _S),
    ("married_surname", _S), ("birth_date", _D), ("gender", _S), ("status", _S),
    ("created_by", _S), ("created_at", _TS), ("updated_by", _S), ("updated_at", _TS),
    ("deactivated_by", _S), ("deactivated_at", _TS), ("deactivation_reason", _S),
)
ACCOUNT_COLUMNS = (
    ("account_number", _S), ("person_id", _L), ("account_type", _S), ("currency", _S),
    ("credit_limit", MONEY), ("status", _S), ("created_by", _S), ("created_at", _TS),
    ("updated_by", _S), ("updated_at", _TS), ("deactivated_by", _S), ("deactivated_at", _TS),
    ("deactivation_reason", _S),
)
CARD_COLUMNS = (
    ("account_id", _L), ("request_id", _L), ("bin", _S), ("card_number", _S),
    ("cardholder_name", _S), ("expiry_month", _S), ("expiry_year", _S), ("is_additional", _B),
    ("status", _S), ("created_by", _S), ("created_at", _TS), ("updated_by", _S),
    ("updated_at", _TS),
)
LEDGER_COLUMNS = (
    ("card_id", _L), ("account_id", _L), ("transaction_type", _S), ("origin", _S),
    ("amount", MONEY), ("currency", _S), ("status", _S), ("merchant_name", _S),
    ("merchant_city", _S), ("merchant_country", _S), ("merchant_category", _S),
    ("latitude", COORD), ("longitude", COORD), ("authorization_code", _S),
    ("is_international", _B), ("raw_payload", _S), ("created_by", _S), ("created_at", _TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "card_bins": _struct(
        ("bin", _S), ("issuer_id", _L), ("issuer_name", _S), ("issuer_country", _S),
        ("card_type", _S), ("description", _S), ("active", _B),
    ),
    "persons": _struct(("id", _L), *PERSON_COLUMNS),
    "card_accounts": _struct(("id", _L), *ACCOUNT_COLUMNS),
    "card_requests": _struct(
        ("id", _L), ("account_id", _L), ("card_type", _S), ("is_additional", _B),
        ("requested_by", _S), ("requested_at", _TS), ("reviewed_by", _S), ("reviewed_at", _TS),
        ("status", _S), ("rejection_reason", _S),
    ),
    "payment_cards": _struct(("id", _L), *CARD_COLUMNS),
    "card_blocks": _struct(
        ("id", _L), ("card_id", _L), ("block_reason", _S), ("blocked_by", _S),
        ("blocked_at", _TS), ("unblocked_by", _S), ("unblocked_at", _TS),
        ("unblock_reason", _S), ("active", _B),
    ),
    "account_statements": _struct(
        ("id", _L), ("account_id", _L), ("cutoff_date", _D), ("opening_balance", MONEY),
        ("closing_balance", MONEY), ("minimum_payment", MONEY), ("payment_due_date", _D),
        ("generated_by", _S), ("generated_at", _TS),
    ),
    "travel_reports": _struct(
        ("id", _L), ("card_id", _L), ("departure_date", _D), ("return_date", _D),
        ("countries", T.ArrayType(_S, True)), ("reported_by", _S), ("reported_at", _TS),
        ("status", _S),
    ),
    "ledger_txns": _struct(("id", _L), *LEDGER_COLUMNS),
    "txn_tokens": _struct(
        ("token", _S), ("card_id", _L), ("expected_amount", MONEY), ("requested_at", _TS),
        ("expires_at", _TS), ("used", _B), ("used_at", _TS), ("result_approved", _B),
        ("result_code", _S), ("result_reason", _S), ("result_transaction_id", _L),
    ),
    "auth_submissions": _struct(
        ("request_id", _L), ("requested_at", _TS), ("received_at", _TS), ("card_id", _L),
        ("amount", T.DecimalType(15, 3)), ("transaction_type", _S), ("origin", _S),
        ("merchant_name", _S), ("authorization_code", _S), ("raw_payload", _S), ("token", _S),
    ),
    "dispute_claims": _struct(
        ("id", _L), ("transaction_id", _L), ("reason", _S), ("opened_by", _S), ("opened_at", _TS),
        ("resolution", _S), ("resolved_by", _S), ("resolved_at", _TS),
    ),
    "entity_changes": _struct(
        ("seq", _L), ("entity", _S), ("entity_id", _L), ("op", _S), ("changed_at", _TS),
        ("changed_by", _S),
        ("person", _struct(*PERSON_COLUMNS)),
        ("account", _struct(*ACCOUNT_COLUMNS)),
        ("card", _struct(*CARD_COLUMNS)),
        ("txn", _struct(*LEDGER_COLUMNS)),
    ),
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, base).ledger_txns``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)

    def having(self, **tables: DataFrame) -> Tables:
        """The same tables but for those given here."""
        out = object.__new__(type(self))
        out.__dict__.update(self.__dict__, **tables)
        return out


class ReplacedTables(Tables):
    """The tables of a data folder, but those in ``names`` as they were written below ``folder``."""

    def __init__(self, spark: SparkSession, base: str, folder: str, names: set[str]):
        super().__init__(spark, base)
        self.folder, self.names = folder, names

    def __getattr__(self, name: str) -> DataFrame:
        if name in self.names:
            return self.spark.read.schema(SCHEMAS[name]).parquet(f"{self.folder}/{name}")
        return super().__getattr__(name)
