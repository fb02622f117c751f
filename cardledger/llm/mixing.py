"""Mixing sources to target weights by entropy balancing.

Each document may be taken up to twice. Its expected number of copies is a fair double coin tilted
exponentially by its size, ``2 / (1 + exp(-tilt * size))``: of all rates that meet the target these stay closest to
taking every document once. A source that must grow thus takes more of its long documents, one that must shrink more
of its short ones. The tilts, one per source, solve a convex dual problem by Newton steps over sums of the whole table,
so that each source's expected words equal its target. Documents of equal size in one source share a rate, so
the steps run over counts per source and size, however many rows a source has. The expected copies are then
rounded so that each source comes within its shortest fitting document of its target.

Sources weigh ``weights``, repeating, in the order of their names, null last. Together they take ``share``
of all words; a target above twice its source is cut to that and the excess is shared out again by weight.
Null and empty texts have size 0; copies of them add no words. Equal rows are separate documents. An empty
table gives an empty result; other columns play no part in the choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm.ordering import keyed, numbered
from cardledger.session import shared_dir

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2
STEPS = 60
#: Steps end when every source is this close to its target, as a share of its words.
NEAR = 1e-6
SETTLE_ROUNDS = 6


def word_count(text: str = "text"):
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(classes: DataFrame, weights: tuple[int, ...], share: float) -> DataFrame:
    """(source, source_size, source_docs, target) from counts per source and size."""
    sources = classes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("source_docs"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double"))
    # Filled up in the order in which sources reach their bound: "level" is the words per weight if all before are full.
    full = F.col("source_size") * MOST
    earlier = Window.orderBy(full / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    level = ((share * F.sum("source_size").over(everyone) - F.coalesce(F.sum(full).over(earlier), F.lit(0)))
             / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
    sources = sources.withColumn("level", level).withColumn("full", full / F.col("weight") <= F.col("level"))
    free = F.max(F.when(~F.col("full"), F.col("level"))).over(everyone)  # the levels fall from the first source with room
    return sources.select("source", "source_size", "source_docs",
                          F.when(F.col("full"), full).otherwise(F.col("weight") * free).cast("double").alias("target"))


def solve(classes: DataFrame) -> DataFrame:
    """``classes(source, size, n, source_size, source_docs, target)`` with the expected copies of each document as ``rate``."""
    length = F.col("source_size") / F.col("source_docs")
    x = F.when(F.col("source_size") > 0, F.col("size") / length).otherwise(0.0)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = classes.withColumns({"x": x, "ratio": ratio})
    free = (F.col("ratio") > 0) & (F.col("ratio") < MOST)
    tilts = rows.where(free).select("source").distinct().select("source", F.lit(0.0).alias("tilt")).checkpoint()
    joined = lambda left, right, how: left.join(right.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")), how).drop("_s")
    p = 1 / (1 + F.exp(-F.col("tilt") * F.col("x")))
    # The words taken rise with the tilt, ever more slowly the further it is from 0, so steps from 0 never go too far.
    for _ in range(STEPS):
        words = F.col("n") / F.col("source_docs") * F.col("x")
        sums = joined(rows.where(free), tilts, "inner").withColumn("p", p).groupBy("source").agg(
            F.first("tilt").alias("tilt"), F.sum(words * (F.col("ratio") - MOST * F.col("p"))).alias("missing"),
            F.sum(words * F.col("x") * MOST * F.col("p") * (1 - F.col("p"))).alias("slope"))
        tilts = sums.select("source", F.abs("missing").alias("off"), (F.col("tilt") + F.col("missing") / F.col("slope")).alias("tilt")).checkpoint()
        if tilts.where(F.col("off") > NEAR).isEmpty():
            break
        tilts = tilts.drop("off")
    return joined(rows, tilts.select("source", "tilt"), "left").withColumn(
        "rate", F.when(F.col("tilt").isNotNull(), MOST * p).when(F.col("ratio") >= MOST, float(MOST)).otherwise(0.0)).drop("tilt", "x", "ratio")


def round_copies(classes: DataFrame) -> DataFrame:
    """``classes(source, size, n, target, rate)`` with whole ``copies`` per source and size, near the source's target."""
    upto = Window.partitionBy("source").orderBy("size")
    total = F.round(F.sum(F.col("n") * F.col("rate")).over(upto)).cast("long")
    most = F.col("n") * MOST
    rows = classes.withColumn("upto", total)
    rows = rows.withColumn("copies", F.least(most, F.greatest(F.lit(0), F.col("upto") - F.coalesce(F.lag("upto").over(upto), F.lit(0))))).drop("upto")
    source = Window.partitionBy("source")
    for _ in range(SETTLE_ROUNDS):
        missing = F.col("missing")
        room = F.when(missing > 0, most - F.col("copies")).otherwise(F.col("copies"))
        fits = (F.col("size") > 0) & (F.col("size") <= F.abs(missing)) & (room > 0)
        rows = rows.withColumn("missing", F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source))
        rows = rows.withColumn("best", F.max(F.when(fits, F.col("size"))).over(source))
        change = F.signum("missing").cast("long") * F.least(room, F.floor(F.abs(missing) / F.col("size")))
        rows = rows.withColumn("copies", F.when(F.col("size") == F.col("best"), F.col("copies") + change).otherwise(F.col("copies"))).drop("missing", "best")
    return rows


def copies_taken(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The keys, source, size, source_size, target and the whole number of copies that the mix takes of each row."""
    shared_dir(docs.sparkSession)
    rows = docs.select(*keys, "source", word_count().alias("size"))
    classes = rows.groupBy("source", "size").agg(F.count("*").alias("n")).checkpoint()
    targets = source_targets(classes, weights, share)
    classes = classes.join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s").checkpoint()
    counts = round_copies(solve(classes)).select(F.col("source").alias("_s"), F.col("size").alias("_n"), "n", "copies", "source_size", "target").checkpoint()
    # Within a class each row gets the whole share; what is left over goes to the first in a fixed random order.
    order = numbered(rows.withColumn("draw", F.xxhash64("doc_id")), ["source", "size"], ["draw", *keys], "place")
    return (order.join(counts, F.col("source").eqNullSafe(F.col("_s")) & (F.col("size") == F.col("_n")))
            .select(*keys, "source", "size", "source_size", "target",
                    (F.floor(F.col("copies") / F.col("n")) + (F.col("place") < F.col("copies") % F.col("n")).cast("long")).cast("long").alias("copies")))


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """The mix itself: each row of ``docs`` with all its columns, as often as it is taken."""
    rows = keyed(docs)
    taken = copies_taken(rows.select("row", "doc.doc_id", "doc.text", "doc.source"), weights, share, ("doc_id", "row"))
    times = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return rows.join(taken.where("copies > 0").select("row", "copies"), "row").select("doc", times).select("doc.*")
