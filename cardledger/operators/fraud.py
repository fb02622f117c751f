"""Signs of fraud in the ledger that need a card's earlier rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import code
from ..functions.timing import micros
from .ledger import unique_rows
from .ordering import in_order

EARTH_RADIUS_KM = 6371
TOP_SPEED_KMH = 900


def great_circle_km(lat_a, lon_a, lat_b, lon_b) -> F.Column:
    """Distance between two points given in degrees, by the haversine formula."""
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), 2)
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def impossible_travel(ledger: DataFrame, top_speed: float = TOP_SPEED_KMH) -> DataFrame:
    """Card-present rows too far from the card's previous such row for the time between them."""
    present = (code("transaction_type").isin("PUR", "WIT") & code("origin").isin("POS", "ATM")
               & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    rows = (unique_rows(ledger.where(present), "card_id", "created_at", "latitude", "longitude")
            .select("id", "card_id", "created_at", F.to_date("created_at").alias("day"),
                    F.struct("id", "created_at", "latitude", "longitude").alias("row")))
    at = lambda c: F.col(f"row.{c}").cast("double")
    before = lambda c: F.col(f"prev_row.{c}").cast("double")
    return (in_order(rows, ["card_id"], "day", ["created_at", "id"], previous=["row"])
            .select(F.col("id").alias("transaction_id"), F.col("prev_row.id").alias("previous_id"), "card_id",
                    great_circle_km(before("latitude"), before("longitude"), at("latitude"), at("longitude")).alias("distance_km"),
                    ((micros("created_at") - micros("prev_row.created_at")) / 1e6).alias("elapsed_seconds"))
            .where(F.col("distance_km") > top_speed * F.col("elapsed_seconds") / 3600))
