"""Nearest earlier event with the same key inside a short time window.

Both the duplicate log (ledger against itself) and the duplicate check of
authorization requests (requests against the ledger) ask: is there an earlier
event with the same key less than ``window`` ago, and which is the nearest?

A window function partitioned by the key alone would put every row of a hot
key (a fleet card buying the same amount at the same merchant all day) into one
task. Instead time is cut into buckets of the window's length and each earlier
event is also copied into the following bucket. Any match less than one window
earlier lies in the same or the previous bucket, so partitioning by
``(key, bucket)`` is exact, and no partition holds more than two buckets' worth
of one key. No pairs are materialised: a running ``last``/``lag`` finds the
nearest match in one sorted pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timing import micros


def _bucket(ts: str, window_us: int):
    return F.floor(micros(ts) / F.lit(window_us)).cast("long")


def nearest_earlier_same_table(rows: DataFrame, keys: list[str], ts: str, tiebreak: str,
                               window_us: int) -> DataFrame:
    """Add ``match_id``/``match_ts``: the nearest earlier row by ``(ts, tiebreak)``
    with equal ``keys`` whose ``ts`` is strictly less than ``window_us`` earlier.

    Rows with a NULL key never match. ``match_id`` is NULL without a match.
    """
    home = _bucket(ts, window_us)
    copies = (rows.withColumn("_home", home)
              .withColumn("_bucket", F.explode(F.array(F.col("_home"), F.col("_home") + 1))))
    w = Window.partitionBy(*keys, "_bucket").orderBy(ts, tiebreak)
    prev = F.lag(F.struct(F.col(ts).alias("t"), F.col(tiebreak).alias("i"))).over(w)
    found = (copies.withColumn("_prev", prev)
             .where(F.col("_bucket") == F.col("_home")))
    within = (micros(ts) - micros(F.col("_prev.t"))) < F.lit(window_us)
    return (found
            .withColumn("match_id", F.when(within, F.col("_prev.i")))
            .withColumn("match_ts", F.when(within, F.col("_prev.t")))
            .drop("_home", "_bucket", "_prev"))


def latest_within(probes: DataFrame, events: DataFrame, keys: list[str], probe_ts: str,
                  event_ts: str, event_id: str, window_us: int) -> DataFrame:
    """For each probe, the latest event with equal ``keys`` and
    ``probe_ts - window < event_ts <= probe_ts`` (exactly one window earlier is excluded).

    Adds ``match_id`` (the event's id, NULL when none). Events at the same
    instant as the probe count. Probes keep all their columns.
    """
    probe_cols = probes.columns
    ev = (events.select(*[F.col(k) for k in keys],
                        F.col(event_ts).alias("_t"), F.col(event_id).alias("_eid"))
          .withColumn("_home", _bucket("_t", window_us))
          .withColumn("_bucket", F.explode(F.array(F.col("_home"), F.col("_home") + 1)))
          .withColumn("_kind", F.lit(0))
          .withColumn("_probe", F.lit(None).cast(probes.select(F.struct(*probe_cols)).schema[0].dataType)))
    pr = (probes.select(*[F.col(k) for k in keys], F.col(probe_ts).alias("_t"),
                        F.lit(None).cast("long").alias("_eid"),
                        F.struct(*probe_cols).alias("_probe"))
          .withColumn("_home", _bucket("_t", window_us))
          .withColumn("_bucket", F.col("_home"))
          .withColumn("_kind", F.lit(1)))
    both = ev.unionByName(pr)
    w = (Window.partitionBy(*keys, "_bucket").orderBy("_t", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last_ev = F.last(F.when(F.col("_kind") == 0, F.struct(F.col("_t").alias("t"), F.col("_eid").alias("i"))),
                     ignorenulls=True).over(w)
    hit = (both.withColumn("_prev", last_ev)
           .where(F.col("_kind") == 1))
    within = (micros("_t") - micros(F.col("_prev.t"))) < F.lit(window_us)
    return hit.select("_probe.*", F.when(within, F.col("_prev.i")).alias("match_id"))
