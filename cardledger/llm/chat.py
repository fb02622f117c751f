"""Chat formatting: conversations as windows of whole turns under a token budget, with a mask for the loss.

A turn is written ``<turn role>text</turn>`` and a line break. ``&``, ``<`` and ``>`` inside roles and texts are
written as entities, so no text can imitate a mark and every text can be read back. Prefix sums of the
turns' tokens (a quarter of their characters, rounded up, and one) tell what any span of turns takes. A window
starts with the conversation's system turn, if it opens with one, and the last ``history`` turns before it, or as
many as leave room for its first own turn; then it takes whole turns as long as all of this fits ``budget``
tokens. Only a turn that does not fit beside the system turn goes beyond. Repeated turns count in ``repeated`` and
are masked; ``loss`` has the start and length, in characters, of every assistant text that is trained on, each
exactly once.

Turns sort by turn number (null first), then role and text; rows that repeat each count as a turn. A null
role or text is written as empty. An empty table gives an empty result; other columns play no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 1024
HISTORY = 2
TRAINED = "assistant"
MARKS = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")]


def escaped(text: Column) -> Column:
    for plain, entity in MARKS:
        text = F.replace(text, F.lit(plain), F.lit(entity))
    return text


def unescaped(text: Column) -> Column:
    for plain, entity in reversed(MARKS):
        text = F.replace(text, F.lit(entity), F.lit(plain))
    return text


def window_starts(budget: int, history: int) -> Column:
    """(start, history) of each window: its first own turn and how many turns before it are repeated.

    ``uptos`` has the tokens up to and including each turn, ``opening`` whether the first is a system turn.
    """
    upto = lambda k: F.when(k > 0, F.element_at("uptos", F.greatest(k, F.lit(1)))).otherwise(0)
    opened = F.col("opening").cast("int")

    def step(now: Column, turn: Column) -> Column:
        repeated = lambda n: upto(opened) + upto(turn - 1) - upto(F.greatest(turn - 1 - n, opened))
        fits = [F.when(repeated(n) + upto(turn) - upto(turn - 1) <= budget, n) for n in range(history, 0, -1)]
        kept = F.coalesce(*fits, F.lit(0))
        begun = F.struct((upto(turn - 1) - repeated(kept)).cast("long").alias("before"),
                         F.concat(now["starts"], F.array(F.struct(turn.alias("start"), kept.alias("history")))).alias("starts"))
        return F.when((turn > 1) & (upto(turn) - now["before"] > budget), begun).otherwise(now)

    first = F.struct(F.lit(0).cast("long").alias("before"), F.array(F.struct(F.lit(1).alias("start"), F.lit(0).alias("history"))).alias("starts"))
    return F.aggregate(F.sequence(F.lit(1), F.size("uptos")), first, step, lambda end: end["starts"])


def chat_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """(conv_id, window, repeated, text, loss) from ``turns(conv_id, turn, role, text)``."""
    talk = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    tokens = (F.ceil(F.length("text") / 4) + 1).cast("long")
    rows = rows.withColumn("place", F.row_number().over(talk)).withColumn("upto", F.sum(tokens).over(talk.rowsBetween(Window.unboundedPreceding, 0)))
    opening = (F.col("place") == 1) & (F.col("role") == "system")
    talks = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("upto")).alias("uptos"), F.max(opening).alias("opening"))
    talks = talks.select(F.col("conv_id").alias("_c"), "opening", window_starts(budget, history).alias("starts"))
    rows = rows.join(talks, F.col("conv_id").eqNullSafe(F.col("_c")))
    place, starts = F.col("place"), F.col("starts")
    # The windows that show a turn: its own, and those that repeat it.
    shown = F.transform(starts, lambda w, i: F.struct((i + 1).alias("window"), (place < w["start"]).alias("again"), (
        (place >= w["start"] - w["history"]) & (place < F.coalesce(F.get(starts, i + 1)["start"], place + 1)) | (place == 1) & F.col("opening")).alias("shows")))
    rows = rows.select("conv_id", "place", "role", "text", F.explode(F.filter(shown, lambda w: w["shows"])).alias("w"))
    head = F.concat(F.lit("<turn "), escaped(F.col("role")), F.lit(">"))
    rows = rows.select("conv_id", "w.window", "place", "w.again",
                       (F.col("role") == TRAINED).alias("trained"), head.alias("head"), escaped(F.col("text")).alias("body"))
    rows = rows.withColumn("piece", F.concat("head", "body", F.lit("</turn>\n")))
    order = Window.partitionBy("conv_id", "window").orderBy("place")
    end = F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("start", end - F.length("piece") + F.length("head"))
    trained = F.when(F.col("trained") & ~F.col("again"), F.struct(F.col("start").cast("long").alias("start"), F.length("body").cast("long").alias("length")))
    pieces = F.sort_array(F.collect_list(F.struct("place", "piece")))
    return rows.groupBy("conv_id", "window").agg(
        F.sum(F.col("again").cast("int")).alias("repeated"), F.array_join(F.transform(pieces, lambda p: p["piece"]), "").alias("text"),
        F.sort_array(F.collect_list(trained)).alias("loss"))


def read_windows(windows: DataFrame) -> DataFrame:
    """(conv_id, window, turns, loss_text): the turns that are new in each window, and the text under its mask."""
    mark = r"<turn ([^<>]*)>([^<>]*)</turn>\n"
    part = lambda group: F.regexp_extract_all("text", F.lit(mark), F.lit(group))
    turns = F.arrays_zip(part(1).alias("role"), part(2).alias("text"))
    turns = F.transform(F.slice(turns, F.col("repeated") + 1, F.greatest(F.size(turns) - F.col("repeated"), F.lit(0))),
                        lambda t: F.struct(unescaped(t["role"]).alias("role"), unescaped(t["text"]).alias("text")))
    masked = F.transform("loss", lambda s: unescaped(F.substring(F.col("text"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return windows.select("conv_id", "window", turns.alias("turns"), F.array_join(masked, "").alias("loss_text"), F.length("text").alias("formatted_chars"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows hold of each conversation: turns, text under the mask and size, with SHA-256 digests."""
    said = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    rows = read_windows(windows).select("conv_id", "formatted_chars", F.size("turns").alias("n"),
                                        F.struct("window", F.array_join(F.transform("turns", said), "").alias("said"), F.col("loss_text").alias("loss")).alias("part"))
    rows = rows.groupBy("conv_id").agg(F.sum("n").cast("long").alias("n_turns"), F.sort_array(F.collect_list("part")).alias("parts"),
                                       F.sum("formatted_chars").cast("long").alias("formatted_chars"), F.count("*").alias("n_windows"))
    joined = lambda name: F.array_join(F.transform("parts", lambda p: p[name]), "")
    return rows.select("conv_id", "n_turns", F.sha2(joined("said"), 256).alias("turns_sha256"), F.length(joined("loss")).cast("long").alias("loss_chars"),
                       F.sha2(joined("loss"), 256).alias("loss_sha256"), "formatted_chars", "n_windows")
