"""Removal of byte strings that repeat anywhere in a corpus, from merged suffix orders of its shards.

Documents are cut into phrases where the last ``MARK`` bytes have a certain hash, about every 64 bytes, so equal
passages fall into equal phrases wherever they stand. Each chunk is a shard that keeps, for each of its phrase
suffixes, the phrase before it: its symbol in the Burrows-Wheeler transform. The transforms are merged by
refining their interleave: a round takes every suffix that still shares its interval with another over that
symbol to the suffix one phrase longer, whose interval is named by the symbol and the interval it came from.
A suffix alone in its interval is settled and takes no further part, so no round sorts suffixes again. The
rounds that a suffix stays give its longest common prefix with any other, in phrases, and the sizes of its
intervals.

A window of ``size`` bytes lies inside a run of phrases and holds a shorter one. If the outer run repeats and the
inner one occurs just as often, every other window with these bytes lies in an equal outer run, and all of them
repeat. Elsewhere, if the inner run repeats or there is none, the full hash of the window decides. Every byte
under a repeated window is removed, the first occurrence included; all windows are judged on the input and none
crosses documents.

Null and empty texts have no bytes. Equal rows are separate documents, so all of a long repeated row goes. An
empty table gives an empty result; other columns play no part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm import exchange as X
from cardledger.llm import texts as T
from cardledger.session import shared_dir

SIZE = 400
MARK = 8
#: A cut is where the leading bits of the hash are all zero.
CUT_BITS = 6
ROUNDS = 12
PROBE_BYTES = 5
FULL_BYTES = 8
SHARD = "chunk int, round int, place binary, interval binary, sizes binary, n_open long"


def cuts(total: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases begin and end, and the text of each cut."""
    if len(total) <= MARK:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = (total[MARK:] - total[:-MARK]) * T.powers(len(total))[1][:len(total) - MARK]
    at = np.flatnonzero(T.mix(hashes) >> np.uint64(64 - CUT_BITS) == 0)
    owner = np.searchsorted(offsets, at, "right") - 1
    inside = at + MARK <= offsets[owner + 1]
    return at[inside] + MARK, owner[inside]


def phrases(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the phrase from each cut of the chunk, and whether there is one: the last cut of a text begins none."""
    hashes, whole = [np.zeros(0, np.uint64)], [np.zeros(0, bool)]
    for part in T.slices(table.to_batches()):
        data, offsets = T.text_bytes(part.column("text"))
        total = T.rolling_sums(data)
        at, owner = cuts(total, offsets)
        if len(at):
            whole.append(np.append(owner[1:] == owner[:-1], False))
            hashes.append(T.span_hashes(total, at, np.maximum(at, np.append(at[1:], at[-1]))))
    return np.concatenate(hashes), np.concatenate(whole)


def shard_row(chunk: int, round_: int, place: np.ndarray, interval: np.ndarray, sizes: np.ndarray) -> pa.Table:
    """A shard's suffixes that share their interval after a round: their place, interval and its size."""
    stays = sizes > 1
    place, interval, sizes = place[stays], interval[stays], sizes[stays]
    return pa.table({"chunk": pa.array([chunk], pa.int32()), "round": pa.array([round_], pa.int32()), "place": pa.array([X.squeezed(np.diff(place, prepend=0))], pa.binary()),
                     "interval": pa.array([interval.tobytes()], pa.binary()), "sizes": pa.array([X.squeezed(sizes)], pa.binary()), "n_open": pa.array([len(place)])})


def shard_of(table: pa.Table, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    get = lambda name: table[name][row].as_py()
    return np.cumsum(X.spread_out(get("place"))).astype(np.int64), np.frombuffer(get("interval"), np.uint64), X.spread_out(get("sizes")).astype(np.int64)


def longer(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes that may share a longer prefix, and their next intervals, from a shard's first and latest rounds.

    Each suffix hands its interval over the symbol before it, the phrase from one place earlier.
    """
    shard = shard.sort_by("round")
    place, interval, _ = shard_of(shard, len(shard) - 1)
    follows = np.flatnonzero(place[1:] == place[:-1] + 1) + 1
    symbols_at, symbols, _ = shard_of(shard, 0)
    before = symbols[np.searchsorted(symbols_at, place[follows] - 1)]
    return place[follows] - 1, T.mix(before * T.ODD + interval[follows])


def run_sizes(shard: pa.Table, n: int) -> np.ndarray:
    """How often the run of k phrases from each of n cuts occurs, in row k; 0 where it is alone."""
    out = np.zeros((ROUNDS + 1, n), np.int64)
    for row in range(len(shard)):
        place, _, sizes = shard_of(shard, row)
        out[shard["round"][row].as_py(), place] = sizes
    return out


class Windows:
    """The windows of one slice of a chunk: those sure to repeat, and those whose full hash decides."""

    def __init__(self, total: np.ndarray, offsets: np.ndarray, at: np.ndarray, runs: np.ndarray, size: int):
        marks = np.zeros(len(total), np.int32)
        marks[at] = 1
        upto = np.cumsum(marks, dtype=np.int32)
        starts = np.concatenate([np.zeros(0, np.int64), *(np.arange(a, b - size + 1) for a, b in zip(offsets[:-1], offsets[1:]) if b - a >= size)])
        first, inner = upto[starts + MARK - 1], upto[starts + size] - 1 - upto[starts + MARK - 1]
        outer_first = upto[starts] - 1
        outer = upto[starts + size - 1] - outer_first
        runs = np.append(runs, np.zeros((len(runs), 1), np.int64), 1)  # for places before the first and after the last cut
        inner_size = runs[np.clip(inner, 0, ROUNDS), np.minimum(first, len(at))]
        outer_size = np.where(outer <= ROUNDS, runs[np.minimum(outer, ROUNDS), outer_first], 0)
        sure = (inner > 0) & (outer_size > 1) & (outer_size == inner_size)
        self.sure, self.open = starts[sure], starts[~sure & ((inner <= 0) | (inner_size > 1))]
        self.hashes = T.span_hashes(total, self.open, self.open + size)


def without_repeats(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (longest removed runs) and the remaining bytes of ``docs(doc_id, text)`` as ``kept``."""
    shared_dir(docs.sparkSession)
    chunks, bits = X.chunked(docs)
    groups = chunks.groupBy("chunk")
    probe = lambda hashes: X.leading(hashes, bits, PROBE_BYTES)

    def first_question(table: pa.Table) -> pa.Table:
        hashes, whole = phrases(X.in_order(table))
        return X.ask_counts(table["chunk"][0].as_py(), probe(hashes[whole]), bits, PROBE_BYTES)

    def first_shard(table: pa.Table, answers: pa.Table) -> pa.Table:
        hashes, whole = phrases(X.in_order(table))
        return shard_row(table["chunk"][0].as_py(), 1, np.flatnonzero(whole), hashes[whole], X.counts_of(probe(hashes[whole]), answers))

    def question(shard: pa.Table) -> pa.Table:
        return X.ask_counts(shard["chunk"][0].as_py(), X.leading(longer(shard)[1], bits, FULL_BYTES), bits, FULL_BYTES)

    def refine(shard: pa.Table, answers: pa.Table) -> pa.Table:
        place, interval = longer(shard)
        sizes = X.counts_of(X.leading(interval, bits, FULL_BYTES), answers)
        return shard_row(shard["chunk"][0].as_py(), max(shard["round"].to_pylist()) + 1, place, interval, sizes)

    def slices_of(table: pa.Table, shard: pa.Table):
        parts = []
        for part in T.slices(X.in_order(table).to_batches()):
            data, offsets = T.text_bytes(part.column("text"))
            parts.append((part, data, offsets, cuts(T.rolling_sums(data), offsets)[0]))
        runs, done = run_sizes(shard, sum(len(p[3]) for p in parts)), 0
        for part, data, offsets, at in parts:
            yield part, data, offsets, Windows(T.rolling_sums(data), offsets, at, runs[:, done:done + len(at)], size)
            done += len(at)

    def last_question(table: pa.Table, shard: pa.Table) -> pa.Table:
        hashes = np.concatenate([np.zeros(0, np.uint64), *(w.hashes for *_, w in slices_of(table, shard))])
        return X.ask(table["chunk"][0].as_py(), X.leading(hashes, bits, FULL_BYTES), None, bits, FULL_BYTES)

    def remove(table: pa.Table, told: pa.Table) -> pa.Table:
        shard, answers = told.filter(pc.is_valid(told["round"])), told.filter(pc.is_valid(told["bucket"]))
        known = X.answered(answers, bits, FULL_BYTES)
        out = []
        for part, data, offsets, windows in slices_of(table, shard):
            starts = np.concatenate([windows.sure, windows.open[X.among(X.leading(windows.hashes, bits, FULL_BYTES), known)]])
            gone = T.covered(starts, size, len(data))
            runs = np.diff(T.spans(gone.view(np.uint8), offsets, np.arange(256) == 1)[2])
            kept = np.concatenate([[0], np.cumsum(~gone)])[offsets]
            out.append(pa.table({"doc_id": part.column("doc_id"), "n_bytes": np.diff(offsets), "n_removed": T.sums(gone, offsets), "n_spans": runs,
                                 "kept": pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(kept), pa.py_buffer(data[~gone])]).cast(pa.binary())}))
        return pa.concat_tables(out)

    answers = groups.applyInArrow(first_question, X.COUNT_QUESTIONS).groupBy("bucket").applyInArrow(X.answer_counts(PROBE_BYTES), X.COUNT_ANSWERS)
    first = latest = shards = groups.cogroup(answers.groupBy("chunk")).applyInArrow(first_shard, SHARD).checkpoint()
    for _ in range(ROUNDS - 1):
        if latest.where("n_open > 0").isEmpty():
            break
        ends = (first if latest is first else first.union(latest)).groupBy("chunk")
        answers = ends.applyInArrow(question, X.COUNT_QUESTIONS).groupBy("bucket").applyInArrow(X.answer_counts(FULL_BYTES), X.COUNT_ANSWERS)
        latest = ends.cogroup(answers.groupBy("chunk")).applyInArrow(refine, SHARD).checkpoint()
        shards = shards.union(latest)
    shards = shards.drop("interval", "n_open").withColumn("interval", F.lit(b""))
    answers = (groups.cogroup(shards.groupBy("chunk")).applyInArrow(last_question, X.QUESTIONS)
               .groupBy("bucket").applyInArrow(X.answer(FULL_BYTES), X.ANSWERS))
    told = shards.unionByName(answers, allowMissingColumns=True)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return groups.cogroup(told.groupBy("chunk")).applyInArrow(remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
