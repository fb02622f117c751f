"""Which of my hashes also occur elsewhere? An exchange between chunks of a corpus and buckets of hashes.

Documents are dealt into chunks of about ``CHUNK_BYTES``, each worked on as one arrow table. A chunk sends each
different hash once, packed into one row per bucket, and learns which of them occur at least twice in the
corpus. A hash that stands in every document thus costs a chunk one entry, so frequent passages make no large
groups, and chunks and buckets keep their size as the corpus grows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm import texts as T

CHUNK_BYTES = 16 << 20
QUESTIONS = "bucket int, chunk int, hashes binary"
ANSWERS = "chunk int, bucket int, hashes binary"


def chunked(docs: DataFrame, *more: str) -> tuple[DataFrame, int]:
    """(chunk, doc_id, text, *more) and the number of leading bits of a hash that name its bucket."""
    chunks = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // CHUNK_BYTES + 1
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("int").alias("chunk")
    return docs.select(chunk, "doc_id", "text", *more), max(1, int(chunks - 1).bit_length())


def in_order(table: pa.Table) -> pa.Table:
    """The chunk's rows by doc_id and text, so that every pass sees them in the same order."""
    return table.take(pc.sort_indices(table, [("doc_id", "ascending"), ("text", "ascending")])).combine_chunks()


def packed(values: np.ndarray, width: int) -> bytes:
    return np.ascontiguousarray(values.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpacked(data: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return out.view("<u8").ravel()


def leading(hashes: np.ndarray, bits: int, width: int) -> np.ndarray:
    """The part of each hash that the exchange compares: its bucket and 8 * width - 2 bits more."""
    return hashes >> np.uint64(max(0, 64 - bits - (8 * width - 2)))


def ask(chunk: int, hashes: np.ndarray, wanted: np.ndarray | None, bits: int, width: int) -> pa.Table:
    """Rows that report all ``hashes`` (as ``leading``) and ask about the wanted ones.

    An entry has two flags below the hash: it occurs more than once in this chunk, and it is asked about.
    """
    rest = np.uint64(min(64 - bits, 8 * width - 2))
    order = np.argsort(hashes) if wanted is not None else None
    values = hashes[order] if wanted is not None else np.sort(hashes)
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)
    flags = (np.diff(np.append(first, len(values))) > 1).astype(np.uint64) << np.uint64(1)
    flags |= np.uint64(1) if wanted is None else np.logical_or.reduceat(wanted[order], first).astype(np.uint64) if len(first) else np.uint64(0)
    values = values[first]
    entries = ((values & ((np.uint64(1) << rest) - np.uint64(1))) << np.uint64(2)) | flags
    edges = np.searchsorted(values >> rest, np.arange((1 << bits) + 1, dtype=np.uint64))
    full = np.flatnonzero(np.diff(edges))
    return pa.table({"bucket": pa.array(full, pa.int32()), "chunk": pa.array(np.full(len(full), chunk), pa.int32()),
                     "hashes": pa.array([packed(entries[edges[b]:edges[b + 1]], width) for b in full], pa.binary())})


def answer(width: int):
    """For the rows of one bucket, what each chunk asked about and occurs at least twice."""

    def run(rows: pa.Table) -> pa.Table:
        entries = [unpacked(x, width) for x in rows["hashes"].to_pylist()]
        one, two = np.uint64(1), np.uint64(2)
        every = np.sort(np.concatenate([part for e in entries for part in (e >> two, (e >> two)[e & two > 0])]))
        twice = np.unique(every[1:][every[1:] == every[:-1]])
        found = []
        for e in entries:
            asked = e[e & one > 0] >> two
            found.append(asked[np.isin(asked, twice, assume_unique=True)].tobytes())
        return pa.table({"chunk": rows["chunk"], "bucket": rows["bucket"], "hashes": pa.array(found, pa.binary())})

    return run


def answered(rows: pa.Table, bits: int, width: int) -> np.ndarray:
    """The sorted hashes (as ``leading``) that a chunk's answers name."""
    rest = np.uint64(min(64 - bits, 8 * width - 2))
    parts = [np.frombuffer(h, np.uint64) | (np.uint64(b) << rest) for b, h in zip(rows["bucket"].to_pylist(), rows["hashes"].to_pylist())]
    return np.sort(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is one of the sorted known ones."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(T.places(known, values), len(known) - 1)] == values


def squeezed(values: np.ndarray) -> bytes:
    """Whole numbers as compressed byte planes."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes())


def spread_out(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted different keys with the sum of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


COUNT_QUESTIONS = "bucket int, chunk int, hashes binary, counts binary"
COUNT_ANSWERS = "chunk int, bucket int, counts binary"


def ask_counts(chunk: int, hashes: np.ndarray, bits: int, width: int) -> pa.Table:
    """Rows that report each different hash (as ``leading``) with its count in this chunk."""
    rest = np.uint64(min(64 - bits, 8 * width - 2))
    values, counts = np.unique(hashes, return_counts=True)
    edges = np.searchsorted(values >> rest, np.arange((1 << bits) + 1, dtype=np.uint64))
    full = np.flatnonzero(np.diff(edges))
    low = values & ((np.uint64(1) << rest) - np.uint64(1))
    return pa.table({"bucket": pa.array(full, pa.int32()), "chunk": pa.array(np.full(len(full), chunk), pa.int32()),
                     "hashes": pa.array([packed(low[edges[b]:edges[b + 1]], width) for b in full], pa.binary()),
                     "counts": pa.array([squeezed(counts[edges[b]:edges[b + 1]]) for b in full], pa.binary())})


def answer_counts(width: int):
    """For the rows of one bucket, the count in the whole corpus of each hash, in the order of the question."""

    def run(rows: pa.Table) -> pa.Table:
        asked = [unpacked(x, width) for x in rows["hashes"].to_pylist()]
        values, counts = totals(np.concatenate(asked), np.concatenate([spread_out(x) for x in rows["counts"].to_pylist()]))
        return pa.table({"chunk": rows["chunk"], "bucket": rows["bucket"], "counts": pa.array([squeezed(counts[np.searchsorted(values, a)]) for a in asked], pa.binary())})

    return run


def counts_of(hashes: np.ndarray, answers: pa.Table) -> np.ndarray:
    """The corpus count of each hash that ``ask_counts`` reported."""
    if not len(hashes):
        return np.zeros(0, np.int64)
    found = np.concatenate([spread_out(x) for x in answers.sort_by("bucket")["counts"].to_pylist()]).astype(np.int64)
    return found[np.unique(hashes, return_inverse=True)[1]]
