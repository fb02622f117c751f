"""K-d tree partitioning of documents into shards of near equal bytes.

The points are groups of equal texts, which stay together, placed by numeric metadata: length, smallest
doc_id and source. A node that must fill several shards is cut at the weighted median along the dimension in
which it is widest against the whole table, and each side again until it fills one shard. Medians come from
running totals over the sorted groups, so no node has to fit into one task. A group heavier than a fair
shard gets a shard alone and the rest is divided over the others.

Groups of over a thousandth of a shard, of which there can only be a few thousand, choose their side first; the
cut through the small groups then makes up for what is missing, which keeps the shards even.

Null and empty texts weigh one byte and form one group. Rows with equal doc_id each take a slot. An empty
table gives an empty result; other columns play no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.ordering import numbered, placed, running_totals
from cardledger.session import shared_dir

SHARDS = 8
#: A group counts as large from this share of a fair shard.
LARGE = 0.001


def text_number(column: str) -> Column:
    """A number that sorts as the first six bytes of a text do."""
    return F.conv(F.hex(F.rpad(F.substring(F.col(column).cast("binary"), 1, 6), 6, F.lit(b"\0"))), 16, 10).cast("double")


def grouped(docs: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row per document with its size, checksum and group of equal texts, and its metadata as numbers."""
    text = F.coalesce("text", F.lit(""))
    at = text_number("doc_id") if docs.schema["doc_id"].dataType.typeName() == "string" else F.col("doc_id").cast("double")
    return docs.select(*keys, (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                       F.xxhash64(text).alias("copies"), at.alias("at"), text_number("source").alias("origin"))


def assign(groups: DataFrame, shards: int, dimensions: list[str]) -> DataFrame:
    """(copies, shard) for every row of ``groups(copies, weight, *dimensions)``."""
    spark = groups.sparkSession
    total = groups.agg(F.sum("weight")).first()[0] or 0
    alone: dict[int, int] = {}
    while len(alone) < shards - 1:
        fair = (total - sum(alone.values())) / (shards - len(alone))
        heavy = groups.where(F.col("weight") > fair).where(~F.col("copies").isin(list(alone))) if alone else groups.where(F.col("weight") > fair)
        found = heavy.orderBy(F.desc("weight"), "copies").limit(shards - 1 - len(alone)).select("copies", "weight").collect()
        if not found:
            break
        alone |= dict(found)
    done = [groups.where(F.col("copies") == k).select("copies", F.lit(i).alias("shard")) for i, k in enumerate(alone)]
    rest = groups.where(~F.col("copies").isin(list(alone))) if alone else groups
    large = LARGE * (total - sum(alone.values())) / (shards - len(alone))
    bounds = rest.agg(*(F.min(d).alias(f"lo_{d}") for d in dimensions), *(F.max(d).alias(f"hi_{d}") for d in dimensions)).first()
    whole = {d: ((bounds[f"hi_{d}"] or 0) - (bounds[f"lo_{d}"] or 0)) or 1.0 for d in dimensions}

    nodes = {len(alone): shards - len(alone)}  # first shard of a node: number of its shards
    rest = rest.withColumn("shard", F.lit(len(alone)))
    while any(n > 1 for n in nodes.values()):
        stats = {r["shard"]: r for r in rest.groupBy("shard").agg(
            F.sum("weight").alias("weight"), *((F.max(d) - F.min(d)).alias(d) for d in dimensions)).collect()}
        cut = {k: n for k, n in nodes.items() if n > 1 and k in stats}
        if not cut:
            break
        widest = {k: max(dimensions, key=lambda d: (stats[k][d] or 0) / whole[d]) for k in cut}
        along = F.lit(None).cast("double")
        for k, d in widest.items():
            along = F.when(F.col("shard") == k, F.col(d)).otherwise(along)
        small = F.when(F.col("weight") < large, F.col("weight")).otherwise(0)
        open_rows = rest.where(F.col("shard").isin(list(cut))).withColumn("along", along)
        placed = running_totals(open_rows, ["shard"], ["along", "copies"], {"before": F.col("weight"), "small_before": small}).checkpoint()
        sides = spark.createDataFrame([(k, n // 2, stats[k]["weight"] * (n // 2) / n) for k, n in cut.items()], "shard int, half int, target double")
        placed = placed.join(F.broadcast(sides), "shard").withColumn("left", F.col("before") + F.col("weight") / 2 < F.col("target"))
        held = placed.where((F.col("weight") >= large) & F.col("left")).groupBy("shard").agg(F.sum("weight").alias("held"))
        placed = (placed.join(F.broadcast(held), "shard", "left")
                  .withColumn("left", F.when(F.col("weight") >= large, F.col("left"))
                              .otherwise(F.col("small_before") + F.col("weight") / 2 < F.col("target") - F.coalesce("held", F.lit(0))))
                  .withColumn("shard", F.when(F.col("left"), F.col("shard")).otherwise(F.col("shard") + F.col("half"))))
        rest = placed.select(*rest.columns).union(rest.where(~F.col("shard").isin(list(cut)))).checkpoint()
        nodes = {k: n for k, n in nodes.items() if k not in cut} | {k: n // 2 for k, n in cut.items()} | {k + n // 2: n - n // 2 for k, n in cut.items()}
    out = rest.select("copies", "shard")
    for one in done:
        out = out.union(one)
    return out


def shards_by_bytes(docs: DataFrame, shards: int = SHARDS, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The keys, size, text_crc32, shard and the document's slot in its shard, by the keys."""
    shared_dir(docs.sparkSession)
    rows = grouped(docs, keys).checkpoint()
    groups = rows.groupBy("copies").agg(F.sum("size").alias("weight"), F.max("size").cast("double").alias("length"),
                                        F.min("at").alias("at"), F.min("origin").alias("origin")).checkpoint()
    homes = rows.join(assign(groups, shards, ["length", "at", "origin"]), "copies")
    return numbered(homes.select(*keys, "size", "text_crc32", "shard"), ["shard"], [*keys, "text_crc32"], "slot")


def sharded(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Each row of ``docs`` with all its columns, its shard and its slot; columns that had these names are replaced."""
    rows = placed(docs)
    homes = shards_by_bytes(rows.select("row", "doc.doc_id", "doc.text", "doc.source"), shards, ("doc_id", "row"))
    return (rows.join(homes.select("row", "shard", "slot"), "row")
            .select(*(F.col("doc")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")), "shard", "slot"))
