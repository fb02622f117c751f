"""Repetition coverage: which share of a text stands in word sequences or lines that the text repeats.

Rolling hashes of several n-gram lengths find the windows that occur at least twice inside one text; the
characters under those windows, and under lines equal to an earlier one, are measured against all
characters in words. A text fails when any measure is above its limit, when it has under ``MIN_WORDS``
words, or when over ``MAX_REPEATED_PERCENT`` of its words lie in repeated five-word windows.

Null and empty texts have no words and fail. Every row is judged alone: repeated rows give repeated results,
an empty table gives an empty one, and other columns of the input play no part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardledger.llm import texts as T

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
SHORT = 5
#: Largest share of word characters inside n-grams of each length that occur at least twice.
MAX_COVERAGE = {5: 0.25, 8: 0.22, 12: 0.20}
#: Largest share of word characters inside lines that equal an earlier line of the text.
MAX_LINE_COVERAGE = 0.30
SYMBOLS = T.byte_set(b"#*$%&|<>")

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
            "kept boolean, line_coverage double, " + ", ".join(f"coverage_{n} double" for n in MAX_COVERAGE))


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """The measures of every text of the column, in its order."""
    data, offsets = T.text_bytes(column)
    starts, ends, bounds = T.spans(data, offsets)
    owner = T.owners(bounds)
    total = T.rolling_sums(data)
    characters = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=characters[1:])
    lengths = characters[ends] - characters[starts]
    words = T.span_hashes(total, starts, ends)
    out = {"n_words": np.diff(bounds), "word_chars": T.sums(lengths, bounds), "n_symbols": T.sums(SYMBOLS[data], offsets)}
    share = lambda part: part / np.maximum(out["word_chars"], 1)

    lines, stops, line_bounds = T.spans(data, offsets, T.LINE_BYTES)
    first_word = np.searchsorted(starts, lines)
    past_word = np.searchsorted(starts, stops)
    keys = T.mix(T.span_hashes(total, lines, stops) + T.owners(line_bounds).astype(np.uint64) * T.ODD)
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys), bool)
    again[order[1:][keys[order[1:]] == keys[order[:-1]]]] = True
    again &= past_word > first_word
    out["n_dup_lines"] = T.sums(again, line_bounds)
    word_total = np.concatenate([[0], np.cumsum(lengths)])
    out["line_coverage"] = share(T.sums((word_total[past_word] - word_total[first_word]) * again, line_bounds))

    for size in MAX_COVERAGE:
        at = np.flatnonzero(T.whole_windows(owner, size))
        keys = T.mix(T.window_hashes(words, size)[at] + owner[at].astype(np.uint64) * T.ODD)
        inside = T.covered(at[repeated(keys)], size, len(words))
        if size == SHORT:
            out["n_repeat_words"] = T.sums(inside, bounds)
        out[f"coverage_{size}"] = share(T.sums(lengths * inside, bounds))

    out["base_failed"] = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * out["n_words"])
    passes = out["line_coverage"] <= MAX_LINE_COVERAGE
    for size, most in MAX_COVERAGE.items():
        passes &= out[f"coverage_{size}"] <= most
    out["kept"] = ~out["base_failed"] & passes
    return out


def repetition_coverage(docs: DataFrame) -> DataFrame:
    """doc_id and the measures of every row of ``docs(doc_id, text)``."""
    names = [x.split()[0] for x in MEASURES.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in T.slices(batches):
            found = measure(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(found[n]) for n in names)], ["doc_id", *names])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {MEASURES}")


def keep_clean(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text passes every rule."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in T.slices(batches):
            yield part.filter(pa.array(measure(part.column("text"))["kept"]))

    return docs.mapInArrow(run, docs.schema)
