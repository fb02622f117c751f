"""Benchmark passages inside training documents, from a positional inverted index.

The index is distributed by document: each task holds, for its documents, the sorted positions of every term
that a benchmark item uses. A passage is ``size`` consecutive words of an item, or all words of a shorter one.
Its search starts from the term with the fewest postings; their positions, less the term's place in the
passage, are the possible starts, and the list of each next rarer term, shifted likewise, is intersected with
them. What stays is an exact phrase. A passage is near where every one of its terms has a posting within
``near`` words of one of its rarest term, in any order.

Benchmark items reach the tasks in blocks of bounded size, searched one after another. Words are runs of
letters, digits and non-ASCII characters with A-Z in lower case. Null texts have no words, in documents and
items; items without words match nothing; items of equal or null id count as one. Equal rows are separate
documents. An empty table on either side gives no matches; other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm import texts as T

SIZE = 10
NEAR = 20
#: Most words of benchmark items in one block; a longer item has a block alone.
BLOCK_WORDS = 200_000
TERM_BYTES = np.zeros(256, bool)
TERM_BYTES[ord("0"):ord("9") + 1] = TERM_BYTES[ord("a"):ord("z") + 1] = TERM_BYTES[0x80:] = True


def terms_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each term of the texts and their ``bounds``."""
    data, offsets = T.text_bytes(column)
    data = T.LOWER[data]
    starts, ends, bounds = T.spans(data, offsets, TERM_BYTES)
    return T.span_hashes(T.rolling_sums(data), starts, ends), bounds


def passages_of(items: list[tuple[str, str]], size: int) -> dict[str, np.ndarray]:
    """The passages of (id, text) items: their terms by number, -1 beyond the end, and their item."""
    words, bounds = terms_of(pa.array([text for _, text in items], pa.string()))
    terms, numbers = np.unique(words, return_inverse=True)
    item, starts, lengths = [], [], []
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        own = np.arange(a, max(b - size + 1, a + 1)) if b > a else np.zeros(0, np.int64)
        starts.append(own)
        item.append(np.full(len(own), i))
        lengths.append(np.full(len(own), min(size, b - a)))
    starts, item, lengths = (np.concatenate(x).astype(np.int64) for x in (starts, item, lengths))
    place = np.arange(size)
    found = np.where(place < lengths[:, None], numbers[np.minimum(starts[:, None] + place, max(len(numbers) - 1, 0))] if len(numbers) else -1, -1)
    return {"terms": terms, "passages": found, "lengths": lengths, "item": item, "ids": np.array([i for i, _ in items], object)}


def blocks_of(benchmark: DataFrame, size: int) -> Iterator[dict[str, np.ndarray]]:
    """The passages of all items, in blocks."""
    held, words = [], 0
    for row in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.coalesce("text", F.lit(""))).toLocalIterator():
        n = len(row[1]) // 2 + 1
        if held and words + n > BLOCK_WORDS:
            yield passages_of(held, size)
            held, words = [], 0
        held.append((row[0], row[1]))
        words += n
    if held:
        yield passages_of(held, size)


def search(words: np.ndarray, bounds: np.ndarray, block: dict[str, np.ndarray], near: int) -> tuple[np.ndarray, ...]:
    """Passage and first word of each exact match; passage and word of each near one."""
    terms, passages, lengths, owner = block["terms"], block["passages"], block["lengths"], T.owners(bounds)
    nothing = (np.zeros(0, np.int64),) * 4
    if not len(terms) or not len(words):
        return nothing
    number = np.searchsorted(terms, words)
    known = np.flatnonzero(terms[np.minimum(number, len(terms) - 1)] == words)
    shift = np.int64(32)
    index = np.sort((number[known].astype(np.int64) << shift) | known)
    counts = np.bincount(number[known], minlength=len(terms))
    first = np.concatenate([[0], np.cumsum(counts)])
    in_passage = np.where(passages >= 0, counts[passages], np.iinfo(np.int64).max)
    open_ones = np.flatnonzero(in_passage.min(1) > 0)
    if not len(open_ones):
        return nothing
    rarest = np.argsort(in_passage[open_ones], axis=1, kind="stable")
    seed = passages[open_ones, rarest[:, 0]]
    n = counts[seed]
    which = np.repeat(np.arange(len(open_ones)), n)
    posting = index[np.repeat(first[seed] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())] & ((1 << 32) - 1)

    def intersect(which: np.ndarray, at: np.ndarray, test) -> tuple[np.ndarray, np.ndarray]:
        for k in range(1, passages.shape[1]):
            place = rarest[which, k]
            term = passages[open_ones[which], place]
            stays = (term < 0) | test(np.maximum(term, 0) << shift, at, place)
            which, at = which[stays], at[stays]
        return open_ones[which], at

    def follows(term: np.ndarray, start: np.ndarray, place: np.ndarray) -> np.ndarray:
        key = term | (start + place)
        return index[np.minimum(np.searchsorted(index, key), len(index) - 1)] == key

    def close(term: np.ndarray, at: np.ndarray, place: np.ndarray) -> np.ndarray:
        least = term | np.maximum(at - near, bounds[owner[at]])
        after = index[np.minimum(np.searchsorted(index, least), len(index) - 1)]
        return (after >= least) & (after <= (term | np.minimum(at + near, bounds[owner[at] + 1] - 1)))

    start = posting - rarest[which, 0]
    inside = start >= 0
    inside[inside] = start[inside] + lengths[open_ones[which[inside]]] <= len(words)
    inside[inside] = owner[start[inside]] == owner[start[inside] + lengths[open_ones[which[inside]]] - 1]
    exact = intersect(which[inside], start[inside], follows)
    return *exact, *intersect(which, posting, close)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, size: int = SIZE, near: int = NEAR) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: n_words, n_hit (words inside a passage), and the ids of the items found exactly and near."""
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast(b) for b in blocks_of(benchmark, size)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in T.slices(batches):
            words, bounds = terms_of(part.column("text"))
            owner = T.owners(bounds)
            hit = np.zeros(len(words) + 1, np.int64)
            found: list[tuple[set, set]] = [(set(), set()) for _ in range(len(part))]
            for block in (b.value for b in blocks):
                passage, start, near_passage, at = search(words, bounds, block, near)
                np.add.at(hit, start, 1)
                np.add.at(hit, start + block["lengths"][passage], -1)
                for kind, which, where in ((0, passage, start), (1, near_passage, at)):
                    for doc, item in np.unique(np.stack([owner[where], block["item"][which]], 1), axis=0):
                        found[doc][kind].add(block["ids"][item])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(bounds)), pa.array(T.sums(np.cumsum(hit[:-1]) > 0, bounds)),
                 pa.array([sorted(a) for a, _ in found], pa.list_(pa.string())), pa.array([sorted(b) for _, b in found], pa.list_(pa.string()))],
                ["doc_id", "n_words", "n_hit", "items", "near_items"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_hit long, items array<string>, near_items array<string>")


def without_leaks(docs: DataFrame, benchmark: DataFrame, size: int = SIZE) -> DataFrame:
    """The rows of ``docs``, with all their columns, that quote no passage of the benchmark; each is judged by its own text."""
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast(b) for b in blocks_of(benchmark, size)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in T.slices(batches):
            words, bounds = terms_of(part.column("text"))
            owner, clean = T.owners(bounds), np.ones(len(part), bool)
            for block in blocks:
                clean[owner[search(words, bounds, block.value, NEAR)[1]]] = False
            yield part.filter(pa.array(clean))

    return docs.mapInArrow(run, docs.schema)
