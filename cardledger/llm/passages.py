"""Removal of passages that repeat anywhere in a corpus, found from fixed blocks.

A window is ``size`` consecutive words of one document. Every document is cut into blocks of half that length
that do not overlap, so each window holds a whole block. Blocks are indexed by hash and probed with the rolling
hash of the same length at every word of the corpus. Around a block that occurs elsewhere, the hit is extended
to the full windows that contain it; those that occur at least twice join up into the longest repeats. Every
word under them is removed, the first occurrence included; all windows are judged on the input.

Null and empty texts have no words. Equal rows are separate documents, so all of a long repeated row goes. An
empty table gives an empty result; other columns play no part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardledger.llm import exchange as X
from cardledger.llm import texts as T
from cardledger.llm.simhash import joined_words

SIZE = 35
#: Bytes of a probing hash. Chance hits only lead to a window that the full hash then refuses.
PROBE_BYTES = 5
FULL_BYTES = 8


def words_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of the chunk and ``bounds`` of its texts."""
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for part in T.slices(table.to_batches()):
        data, offsets = T.text_bytes(part.column("text"))
        starts, ends, bounds = T.spans(data, offsets)
        hashes.append(T.span_hashes(T.rolling_sums(data), starts, ends))
        counts.append(np.diff(bounds))
    return np.concatenate(hashes), np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int64)


def block_starts(bounds: np.ndarray, block: int) -> np.ndarray:
    """The first word of each whole block."""
    counts = np.diff(bounds) // block
    first = np.repeat(bounds[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]) * block, counts)
    return first + np.arange(counts.sum()) * block


def without_repeats(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """doc_id, n_words, n_removed and the remaining words of ``docs(doc_id, text)``, joined by single blanks, as ``text``."""
    block = (size + 1) // 2
    chunks, bits = X.chunked(docs)
    groups = chunks.groupBy("chunk")

    def probe(table: pa.Table) -> pa.Table:
        table = X.in_order(table)
        words, bounds = words_of(table)
        whole = T.whole_windows(T.owners(bounds), block)
        indexed = np.zeros(len(whole), bool)
        indexed[block_starts(bounds, block)] = True
        return X.ask(table["chunk"][0].as_py(), X.leading(T.window_hashes(words, block)[whole], bits, PROBE_BYTES), indexed[whole], bits, PROBE_BYTES)

    def extend(table: pa.Table, hits: pa.Table) -> pa.Table:
        table = X.in_order(table)
        words, bounds = words_of(table)
        at = block_starts(bounds, block)
        hit = at[X.among(X.leading(T.window_hashes(words, block)[at], bits, PROBE_BYTES), X.answered(hits, bits, PROBE_BYTES))]
        around = np.unique((hit[:, None] - np.arange(block)).ravel())
        whole = T.whole_windows(T.owners(bounds), size)
        around = around[(around >= 0) & (around < len(whole))]
        windows = T.window_hashes(words, size)[around[whole[around]]]
        return X.ask(table["chunk"][0].as_py() if len(table) else 0, X.leading(windows, bits, FULL_BYTES), None, bits, FULL_BYTES)

    def remove(table: pa.Table, repeats: pa.Table) -> pa.Table:
        table = X.in_order(table)
        words, bounds = words_of(table)
        windows = T.window_hashes(words, size)
        starts = np.flatnonzero(T.whole_windows(T.owners(bounds), size) & X.among(X.leading(windows, bits, FULL_BYTES), X.answered(repeats, bits, FULL_BYTES)))
        gone = T.covered(starts, size, len(words))
        texts, word = [pa.array([], pa.large_string())], 0
        for part in T.slices(table.to_batches()):
            data, offsets = T.text_bytes(part.column("text"))
            spans = T.spans(data, offsets)
            kept, at = joined_words(data, offsets, *spans, ~gone[word:word + len(spans[0])])
            word += len(spans[0])
            texts.append(pa.LargeStringArray.from_buffers(len(part), pa.py_buffer(at), pa.py_buffer(kept)))
        return pa.table({"doc_id": table["doc_id"], "n_words": np.diff(bounds), "n_removed": T.sums(gone, bounds),
                         "text": pa.chunked_array(texts).cast(pa.string())})

    hits = groups.applyInArrow(probe, X.QUESTIONS).groupBy("bucket").applyInArrow(X.answer(PROBE_BYTES), X.ANSWERS)
    windows = groups.cogroup(hits.groupBy("chunk")).applyInArrow(extend, X.QUESTIONS)
    repeats = windows.groupBy("bucket").applyInArrow(X.answer(FULL_BYTES), X.ANSWERS)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return groups.cogroup(repeats.groupBy("chunk")).applyInArrow(remove, f"doc_id {kind}, n_words long, n_removed long, text string")
