"""Catalog codes: normalisation, the signed-amount rule and the seven catalogs.

Code columns arrive with trailing blanks; they are compared after removing
trailing blanks only. Case is significant, so ``'pur'`` is not a purchase.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven code catalogs with their descriptions (code -> description).
DOCUMENT_TYPES = {"DUI": "National Identity Document", "PAS": "Passport",
                  "RES": "Resident Card", "MIN": "Minor Identity Card"}
STATUSES = {"ACT": "Active", "INA": "Inactive", "BLO": "Blocked", "CAN": "Cancelled",
            "DEC": "Deceased"}
ACCOUNT_TYPES = {"SAV": "Savings Account", "CHK": "Checking Account", "CRD": "Credit Account"}
CARD_TYPES = {"CRD": "Credit Card", "DEB": "Debit Card"}
ADDRESS_TYPES = {"RES": "Residence", "WRK": "Workplace", "MAI": "Mailing Address"}
TRANSACTION_ORIGINS = {"POS": "Point of Sale", "ATM": "ATM Withdrawal", "BRN": "Bank Branch",
                       "WEB": "Online Purchase", "APP": "Mobile Application"}
TRANSACTION_TYPES = {"PUR": "Purchase", "WIT": "Withdrawal", "REV": "Reversal",
                     "PAY": "Payment", "ADJ": "Adjustment"}

# Transaction types that raise the balance and those that lower it; others move nothing.
DEBIT_TYPES = ("PUR", "WIT")
CREDIT_TYPES = ("PAY", "REV")


def code(c: str | Column) -> Column:
    """A code value with trailing blanks removed (case kept)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.rtrim(col)


def is_code(c: str | Column, value: str) -> Column:
    """``code(c) == value``, written so Parquet can prune on the prefix first.

    ``startswith`` pushes down to the scan as a string-prefix filter; the exact
    trimmed comparison keeps the semantics.
    """
    col = F.col(c) if isinstance(c, str) else c
    return col.startswith(value) & (F.rtrim(col) == value)


def signed_amount(type_col: str | Column = "transaction_type",
                  amount_col: str | Column = "amount") -> Column:
    """Ledger effect of a row: purchases and withdrawals add, payments and reversals subtract."""
    t = code(type_col)
    amount = F.col(amount_col) if isinstance(amount_col, str) else amount_col
    return (F.when(t.isin(*DEBIT_TYPES), amount)
            .when(t.isin(*CREDIT_TYPES), -amount)
            .otherwise(F.lit(0)))


def describe(c: str | Column, catalog: dict[str, str]) -> Column:
    """Description of a (trimmed) code from a catalog; NULL for unknown codes.

    The catalogs are a handful of constants, so the lookup is a literal map
    evaluated inside the projection: no join and no shuffle.
    """
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(catalog.items())])
    return F.try_element_at(lookup, code(c))


CATALOGS = {
    "document_type": DOCUMENT_TYPES, "status": STATUSES, "account_type": ACCOUNT_TYPES, "card_type": CARD_TYPES,
    "address_type": ADDRESS_TYPES, "transaction_origin": TRANSACTION_ORIGINS, "transaction_type": TRANSACTION_TYPES,
}


def catalog_tables(spark) -> dict:
    """The seven catalogs as small ``code, description, active`` DataFrames."""
    return {name: spark.createDataFrame([(k, v, True) for k, v in entries.items()],
                                        "code string, description string, active boolean")
            for name, entries in CATALOGS.items()}
