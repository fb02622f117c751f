"""Words, lines and windows of many texts at once, as numpy arrays over their UTF-8 bytes.

A slice of a text column is one byte array and the offset of each text in it. Spans (words, lines) are two
arrays of byte positions, and ``bounds[i]`` is the number of the first span of text ``i``. Nothing here
loops over words in Python. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ODD = np.uint64(0x9E3779B97F4A7C15)
SLICE_BYTES = 2 << 20


def byte_set(values: bytes) -> np.ndarray:
    """A table of 256 flags that is set for these bytes."""
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


#: Every byte but blank, tab, line feed, vertical tab, form feed and carriage return.
WORD_BYTES = ~byte_set(b" \t\n\v\f\r")
LINE_BYTES = ~byte_set(b"\n")
#: A-Z become a-z, other bytes stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def slices(batches: Iterable[pa.RecordBatch], text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds at most ``most`` bytes of text, or a single longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at, done = 0, 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, done + most, "right")))
            yield batch.slice(at, to - at)
            at, done = to, int(ends[to - 1])


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its texts; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def spans(data: np.ndarray, offsets: np.ndarray, members: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of member bytes inside each text, and ``bounds``."""
    return runs(members[data], offsets)


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of bytes that are ``inside``, cut at the ends of texts, and ``bounds``."""
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(inside))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * ODD)
_POWERS: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """ODD ** i and its inverse modulo 2 ** 64, for at least the first n whole i."""
    if len(_POWERS["up"]) < n:
        for name, base in (("up", int(ODD)), ("down", pow(int(ODD), -1, 1 << 64))):
            steps = np.full(n + n // 4, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps)
    return _POWERS["up"], _POWERS["down"]


def rolling_sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hashes`` takes the hash of any span."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(len(data) + 1)[0][:len(data)], out=total[1:])
    return total


def span_hashes(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span, the same wherever the span stands."""
    inverse = powers(len(total))[1]
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive values, put together from runs of doubled length."""
    if len(values) < size:
        return np.zeros(0, np.uint64)

    def joined(left: np.ndarray, width: int, right: np.ndarray) -> np.ndarray:
        right = right[width:]
        return mix(left[:len(right)] * ODD + right)

    out, width, run, span = None, 0, values, 1
    while True:
        if size & span:
            out, width = (run, span) if out is None else (joined(out, width, run), width + span)
        if span * 2 > size:
            return out
        run, span = joined(run, span, run), span * 2


def owners(bounds: np.ndarray) -> np.ndarray:
    """The number of the text that each span belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def whole_windows(owner: np.ndarray, size: int) -> np.ndarray:
    """Whether the window of ``size`` spans from each start stays inside one text."""
    return owner[:len(owner) - size + 1] == owner[size - 1:] if len(owner) >= size else np.zeros(0, bool)


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of n positions lie in a window of ``size`` from one of these distinct starts."""
    steps = np.zeros(n + 1, np.int32)
    steps[starts] += 1
    steps[starts + size] -= 1
    return np.cumsum(steps[:-1]) > 0


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values of each text."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def places(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Where each value stands or would stand among the sorted known ones; sorted first, which keeps the search in the cache."""
    order = np.argsort(values)
    out = np.empty(len(values), np.int64)
    out[order] = np.searchsorted(known, values[order])
    return out
