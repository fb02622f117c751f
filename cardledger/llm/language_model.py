"""Scores texts with a byte model: context-tree weighting over the last ``DEPTH`` bytes.

A text is its words in lower case, joined by single blanks and closed by an end byte. Each byte is eight binary
decisions. For every decision, each context of 0 to DEPTH bytes has a Krichevsky-Trofimov estimate from its
counts; the weight between stopping at a context and going on to a longer one follows from how well either
codes the training texts. Those codes include what learning the longer contexts cost, which a scored text no
longer pays, so the odds are softened in favour of going on. Where a longer context was never seen, the estimate
of the last one seen counts.

Contexts are kept with their latest byte first and dealt by their latest two bytes, so a bucket holds whole
branches of the tree; only sums for the at most 65,280 decisions after one byte pass through the driver. Each
chunk of documents sends its different byte sequences and words with their training counts, and gets back
the probability and the corpus count of each in the same order, so no task holds the whole model. From 65,536 chunks
on, buckets no longer grow in number but in size.

Besides the model's score, each text gets a plain one from word counts with add-one smoothing. Null and empty
texts hold only the end. Equal rows are separate documents. An empty table gives an empty result, and texts
still get scores where nothing is learnt from; other columns play no part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm import exchange as X
from cardledger.llm import texts as T
from cardledger.llm.simhash import joined_words
from cardledger.session import shared_dir

DEPTH = 6
KEY_BITS = 8 * (DEPTH + 1)
#: Leading bits of a key that its latest two context bytes fill.
DEALT_BITS = 16
END = ord("\n")
END_WORD = T.mix(np.array([END], np.uint64))
#: Deals the latest two context bytes evenly over the key space, and back.
SPREAD = np.argsort(T.mix(np.arange(1 << 16, dtype=np.uint64))).astype(np.uint64)
GATHER = np.argsort(SPREAD)
LOG_HALF = np.log(0.5)
#: Log odds of stopping at a context are multiplied by the first and moved by the second when a text is scored.
SOFTEN, LEAN = 0.25, -1.0
#: Log probabilities travel as whole numbers of this fraction.
FRACTION = 1 << 13
U = np.uint64


def sequences(text: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The key of each byte with its context, end bytes included, and the offsets of the texts."""
    stream = np.concatenate([np.full(DEPTH, END, np.uint8), np.insert(text, np.repeat(at[1:], DEPTH), END)]).astype(U)
    n = len(stream) - DEPTH
    back = lambda k: stream[DEPTH - k:DEPTH - k + n]
    keys = SPREAD[back(1) << U(8) | back(2)]
    for k in (*range(3, DEPTH + 1), 0):
        keys = keys << U(8) | back(k)
    lengths = np.diff(at) + 1
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    place = np.arange(offsets[-1]) + np.repeat(np.arange(len(lengths)) * (DEPTH - 1), lengths)
    return keys[place], offsets


def sorted_set(values: np.ndarray) -> np.ndarray:
    """The sorted different values; sorting whole numbers is several times as fast as ``np.unique``."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def parts_of(table: pa.Table):
    """For each slice of a chunk: its rows, byte keys with offsets, and word hashes with bounds."""
    for part in T.slices(table.to_batches()):
        data, offsets = T.text_bytes(part.column("text"))
        data = T.LOWER[data]
        starts, ends, bounds = T.spans(data, offsets)
        words = T.span_hashes(T.rolling_sums(data), starts, ends)
        yield part, *sequences(*joined_words(data, offsets, starts, ends, bounds)), words, bounds


def log_gamma_half(n: np.ndarray) -> np.ndarray:
    """log(gamma(n + 1/2) / gamma(1/2)) for whole n."""
    z = n + 8.5
    high = (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + 1 / (12 * z) - 1 / (360 * z ** 3)
    return high - sum(np.log(n + k + 0.5) for k in range(8)) - 0.5 * np.log(np.pi)


def log_gamma_whole(n: np.ndarray) -> np.ndarray:
    """log(n!) for whole n."""
    z = n + 9.0
    return (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + 1 / (12 * z) - 1 / (360 * z ** 3) - sum(np.log(n + k + 1.0) for k in range(8))


def weigh(zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Log of the weighted probability of decisions, and the share in it of stopping here; ``below``: the longer contexts' logs."""
    stop = log_gamma_half(zeros) + log_gamma_half(ones) - log_gamma_whole(zeros + ones)
    if below is None:
        return stop, np.ones(len(stop))
    odds = SOFTEN * (stop - below) + LEAN
    return LOG_HALF + np.logaddexp(stop, below), np.exp(-np.logaddexp(0, -odds))


def decisions(keys: np.ndarray, level: int) -> np.ndarray:
    """The decision number ``level`` that each (context, byte) key passes: its context and the bits already known."""
    return keys >> U(8) << U(8) | (keys & U(255) | U(256)) >> U(8 - level)


class Branch:
    """The decisions of all contexts of one depth: what was counted, and how much stopping there weighs."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, longer: "Branch | None"):
        self.levels = []
        for level in range(8):
            bit = (keys >> U(7 - level) & U(1)).astype(bool)
            nodes, both = X.totals(decisions(keys, level), np.stack([counts * ~bit, counts * bit], 1))
            below = None
            if longer:
                child, _, _, logs = longer.levels[level]
                below = np.bincount(np.searchsorted(nodes, child >> U(16) << U(8) | child & U(255)), logs, len(nodes))
            logs, stop = weigh(both[:, 0].astype(float), both[:, 1].astype(float), below)
            self.levels.append((nodes, both, stop, logs))


def predict(keys: np.ndarray, branches: list[tuple[int, list]]) -> np.ndarray:
    """log10 of the probability of each key's byte; branches: (bits to drop from the context, levels), longest first."""
    out = np.zeros(len(keys))
    for level in range(8):
        bit = (keys >> U(7 - level) & U(1)).astype(np.int64)
        p, known = np.full(len(keys), 0.5), np.zeros(len(keys), bool)
        for context, levels in branches:
            nodes, counts, stop = levels[level][:3]
            if not len(nodes):
                continue
            node = decisions(context(keys) << U(8) | keys & U(255), level)
            at = np.minimum(np.searchsorted(nodes, node), len(nodes) - 1)
            seen = nodes[at] == node
            own = (counts[at, bit] + 0.5) / (counts[at].sum(1) + 1)
            p = np.where(seen, np.where(known, stop[at] * own + (1 - stop[at]) * p, own), p)
            known |= seen
        out += np.log10(p)
    return out


def tree(keys: np.ndarray, counts: np.ndarray) -> list[Branch]:
    """Branches from DEPTH to 2 bytes of context."""
    keys, counts = keys[counts > 0], counts[counts > 0]
    out: list[Branch] = []
    for depth in range(DEPTH, 1, -1):
        if depth < DEPTH:
            keys, counts = X.totals(keys >> U(16) << U(8) | keys & U(255), counts)
        out.append(Branch(keys, counts, out[-1] if out else None))
    return out


def questions_of(bits: int):
    """A chunk's different byte sequences and words with their training counts, packed by bucket."""

    def run(table: pa.Table) -> pa.Table:
        table = X.in_order(table)
        grams, words = [], [(END_WORD, np.array([sum(not x for x in table["held_out"].to_pylist())]))]
        for part, keys, offsets, hashes, bounds in parts_of(table):
            learns = ~part.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
            for into, values, edges in ((grams, keys, offsets), (words, hashes, bounds)):
                use = np.repeat(learns, np.diff(edges))
                known, counts = np.unique(values[use], return_counts=True)
                rest = np.unique(values[~use])
                into.append(X.totals(np.concatenate([known, rest]), np.concatenate([counts, np.zeros(len(rest), np.int64)])))
        rows = []
        for found, size in ((grams, KEY_BITS), (words, 64)):
            keys, counts = X.totals(*(np.concatenate(x) for x in zip(*found)))
            edges = np.searchsorted(keys >> U(size - bits), np.arange((1 << bits) + 1, dtype=U))
            rows.append([(keys[a:b], counts[a:b]) for a, b in zip(edges[:-1], edges[1:])])
        pack = lambda keys, counts: (X.squeezed(np.diff(keys, prepend=U(0))), X.squeezed(counts))
        packed = [(b, *pack(*g), *pack(*w)) for b, (g, w) in enumerate(zip(*rows)) if len(g[0]) or len(w[0])]
        bucket, *packed = zip(*packed)
        return pa.table([pa.array(bucket, pa.int32()), pa.array([table["chunk"][0].as_py()] * len(bucket), pa.int32()),
                         *(pa.array(x, pa.binary()) for x in packed)], QUESTION_NAMES)

    return run


QUESTION_NAMES = ["bucket", "chunk", "grams", "gram_counts", "words", "word_counts"]
QUESTIONS = "bucket int, chunk int, grams binary, gram_counts binary, words binary, word_counts binary"


def merged(rows: pa.Table, name: str) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Each chunk's keys, and all different keys with their counts."""
    keys = [np.cumsum(X.spread_out(x), dtype=U) for x in rows[f"{name}s"].to_pylist()]
    counts = [X.spread_out(x).astype(np.int64) for x in rows[f"{name}_counts"].to_pylist()]
    return keys, *X.totals(np.concatenate(keys), np.concatenate(counts))


def summarize(rows: pa.Table) -> pa.Table:
    """For the latest context byte and each decision: counts and log probabilities of this bucket; at -1, training tokens and words."""
    _, keys, counts = merged(rows, "gram")
    _, _, words = merged(rows, "word")
    node, zeros, ones, logs = [np.array([-1])], [np.array([words.sum()])], [np.array([np.count_nonzero(words)])], [np.zeros(1)]
    for nodes, both, _, log in tree(keys, counts)[-1].levels:
        latest = GATHER[(nodes >> U(8)).astype(np.int64)] >> 8
        node.append(latest << 8 | (nodes & U(255)).astype(np.int64))
        zeros.append(both[:, 0])
        ones.append(both[:, 1])
        logs.append(log)
    return pa.table({"node": np.concatenate(node), "zeros": np.concatenate(zeros), "ones": np.concatenate(ones), "logs": np.concatenate(logs)})


def top_branches(rows: list) -> list[list]:
    """Levels of the contexts of one and no byte, from the summed rows of all buckets."""
    node, zeros, ones, logs = (np.array([r[i] for r in rows]) for i in range(4)) if rows else (np.zeros(0),) * 4
    out = []
    for depth in (1, 0):
        if depth == 0:
            node, inverse = np.unique(node % 256, return_inverse=True)
            zeros, ones, logs = (np.bincount(inverse, x, len(node)) for x in (zeros, ones, logs))
        weighted, stop = weigh(zeros.astype(float), ones.astype(float), logs.astype(float))
        order = np.argsort(node)
        level = np.log2(np.maximum(node % 256, 1)).astype(int)[order]
        both = np.stack([zeros, ones], 1)[order]
        out.append([(node[order][level == k].astype(U), both[level == k], stop[order][level == k]) for k in range(8)])
        logs = weighted
    return out


def answers_of(top: list[list]):
    """What each chunk asked about: log10 probabilities of byte sequences and corpus counts of words, in its order."""

    def run(rows: pa.Table) -> pa.Table:
        asked, keys, counts = merged(rows, "gram")
        drop = lambda bits: lambda k: k >> U(8 + bits)
        branches = [(drop(8 * i), b.levels) for i, b in enumerate(tree(keys, counts))]
        latest = lambda k: GATHER[(k >> U(KEY_BITS - 16)).astype(np.int64)].astype(U) >> U(8)
        found = predict(keys, [*branches, (latest, top[0]), (lambda k: k & U(0), top[1])])
        found = np.rint(-found * FRACTION).astype(np.int64)
        words, known, totals_of = merged(rows, "word")
        return pa.table({"chunk": rows["chunk"], "bucket": rows["bucket"],
                         "logs": pa.array([X.squeezed(found[np.searchsorted(keys, k)]) for k in asked], pa.binary()),
                         "word_counts": pa.array([X.squeezed(totals_of[np.searchsorted(known, k)]) for k in words], pa.binary())})

    return run


ANSWERS = "chunk int, bucket int, logs binary, word_counts binary"


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Per row of ``docs(doc_id, text)``, learning from those that are not held out: doc_id, held_out, n_tokens,
    n_known (tokens seen in training), train_tokens, base_score and score (log10), and bits_per_byte."""
    shared_dir(docs.sparkSession)
    chunks, bits = X.chunked(docs.withColumn("held_out", F.coalesce(held_out, F.lit(False))), "held_out")
    # More buckets would tear apart the contexts that share two bytes.
    bits = min(bits, DEALT_BITS)
    groups = chunks.groupBy("chunk")
    questions = groups.applyInArrow(questions_of(bits), QUESTIONS).checkpoint()
    sums = (questions.groupBy("bucket").applyInArrow(summarize, "node long, zeros long, ones long, logs double")
            .groupBy("node").agg(F.sum("zeros"), F.sum("ones"), F.sum("logs")).collect())
    tokens, different = next(((r[1], r[2]) for r in sums if r[0] == -1), (0, 0))
    top = top_branches([r for r in sums if r[0] >= 0])
    smoothing = np.log10(tokens + different + 1)

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        table, answers = X.in_order(table), answers.sort_by("bucket")
        parts = [x[1:] for x in parts_of(table)]
        keys = sorted_set(np.concatenate([sorted_set(own) for own, *_ in parts]))
        logs = np.concatenate([X.spread_out(x) for x in answers["logs"].to_pylist()]) / -FRACTION
        counts = np.concatenate([X.spread_out(x).astype(np.int64) for x in answers["word_counts"].to_pylist()])
        found = list(scores_of(parts, keys, logs))
        score, size, bounds = (np.concatenate([f[i] for f in found]) for i in range(3))
        words, inverse = np.unique(np.concatenate([END_WORD, *(f[3] for f in found)]), return_inverse=True)
        count = counts[inverse]
        edges = np.concatenate([[0], np.cumsum(bounds)])
        plain = np.concatenate([[0.0], np.cumsum(np.log10(count[1:] + 1.0))])
        n = bounds + 1
        return pa.table({
            "doc_id": table["doc_id"], "held_out": table["held_out"], "n_tokens": n, "n_known": T.sums(count[1:] > 0, edges) + int(count[0] > 0),
            "train_tokens": np.full(len(n), tokens), "base_score": plain[edges[1:]] - plain[edges[:-1]] + np.log10(count[0] + 1.0) - n * smoothing,
            "score": score, "bits_per_byte": -score / np.log10(2) / size})

    answers = questions.groupBy("bucket").applyInArrow(answers_of(top), ANSWERS)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return groups.cogroup(answers.groupBy("chunk")).applyInArrow(
        finish, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double")


def scores_of(parts: list[tuple], keys: np.ndarray, logs: np.ndarray):
    """For each slice of a chunk: score, bytes and words of each text, and its word hashes."""
    for own, offsets, words, bounds in parts:
        total = np.concatenate([[0.0], np.cumsum(logs[T.places(keys, own)])])
        yield total[offsets[1:]] - total[offsets[:-1]], np.diff(offsets), np.diff(bounds), words
