"""SimHash near-duplicates, found through the codewords of a covering code.

A fingerprint has 64 bits; a bit is set when over half of the text's shingle hashes have it set. Two
fingerprints link when they differ in at most ``max_bits`` bits. Then one of their halves differs in at most
``max_bits // 2``. The anchors of a half are the codewords of the Hamming code of length 31, which has a
codeword within one bit of every value. Each fingerprint is kept at its nearest anchor and copied to every
anchor within that radius plus the threshold of the half, so that any two that link meet at an anchor, where
they are compared in full. Only different fingerprints are compared; equal ones collapse first, so groups of
copies of any size cost one row.

Null and empty texts have no words and fingerprint zero, which links like any other. Rows with equal or null
doc_id each keep their own row. An empty table gives an empty result; other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm import texts as T
from cardledger.llm.components import components
from cardledger.llm.ordering import keyed
from cardledger.session import shared_dir

SEED = 42
SHINGLE = 3
MAX_BITS = 2
CODE_LENGTH = 31


def joined_words(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                 bounds: np.ndarray, kept: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text joined by single blanks, as bytes and the offset of each text."""
    if kept is None:
        kept = np.ones(len(starts), bool)
    steps = np.zeros(len(data) + 1, np.int8)
    steps[starts[kept]] += 1
    steps[ends[kept]] -= 1
    stays = np.cumsum(steps[:-1], dtype=np.int8).astype(bool)
    owner = T.owners(bounds)[kept]
    later = np.zeros(len(owner), bool)
    later[1:] = owner[1:] == owner[:-1]
    blanks = starts[kept][later] - 1
    out = data.copy()
    out[blanks] = ord(" ")
    stays[blanks] = True
    total = np.zeros(len(data) + 1, np.int64)
    np.cumsum(stays, out=total[1:])
    return out[stays], total[offsets]


def fingerprints(column: pa.Array, shingle: int = SHINGLE) -> np.ndarray:
    """The fingerprint of every text of the column."""
    data, offsets = T.text_bytes(column)
    data = T.LOWER[data]
    text, at = joined_words(data, offsets, *T.spans(data, offsets))
    starts, ends, bounds = T.spans(text, at)
    counts = np.diff(bounds)
    first = np.flatnonzero(T.whole_windows(T.owners(bounds), shingle))
    last = first + shingle - 1
    short = np.flatnonzero((counts > 0) & (counts < shingle))
    first = np.concatenate([first, bounds[short]])
    last = np.concatenate([last, bounds[short + 1] - 1])
    view, digest = memoryview(text.tobytes()), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(view[a:b], SEED) for a, b in zip(starts[first].tolist(), ends[last].tolist())), np.uint64, len(first))
    order = np.argsort(first, kind="stable")
    hashes, edges = hashes[order], np.searchsorted(first[order], bounds)
    out = np.zeros(len(counts), np.uint64)
    for i in np.flatnonzero(np.diff(edges)):
        own = hashes[edges[i]:edges[i + 1]]
        bits = np.unpackbits(own.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        out[i] = np.packbits(2 * bits.sum(0, dtype=np.int64) > len(own), bitorder="little").view(np.uint64)[0]
    return out


def with_fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, fingerprint) with the fingerprint as a signed long."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in T.slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(fingerprints(part.column("text"), shingle).view(np.int64))], ["doc_id", "fingerprint"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def anchor_masks(radius: int) -> list[list[int]]:
    """For each syndrome, the bit patterns of up to ``radius`` bits that lead to a codeword."""
    out: list[list[int]] = [[] for _ in range(CODE_LENGTH + 1)]
    for size in range(radius + 1):
        for places in combinations(range(1, CODE_LENGTH + 1), size):
            syndrome = 0
            for p in places:
                syndrome ^= p
            out[syndrome].append(sum(1 << (p - 1) for p in places))
    return out


def anchors(half: Column, radius: int) -> Column:
    """All codewords within ``radius`` bits of the low 31 bits of ``half``."""
    word = half.bitwiseAND(F.lit((1 << CODE_LENGTH) - 1))
    syndrome = F.lit(0)
    for k in range(5):
        mask = sum(1 << (p - 1) for p in range(1, CODE_LENGTH + 1) if p >> k & 1)
        syndrome = syndrome + F.shiftleft(F.bit_count(word.bitwiseAND(F.lit(mask))) % 2, k)
    masks = F.array(*(F.array(*(F.lit(m).cast("long") for m in own)) for own in anchor_masks(radius)))
    return F.transform(F.element_at(masks, (syndrome + 1).cast("int")), lambda m: word.bitwiseXOR(m))


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b) for every two different values of ``prints(fingerprint)`` that differ in at most ``max_bits`` bits."""
    halves = prints.select("fingerprint", F.explode(F.array(
        F.struct(F.lit(0).alias("half"), F.col("fingerprint").alias("bits")),
        F.struct(F.lit(1).alias("half"), F.shiftrightunsigned("fingerprint", 32).alias("bits")))).alias("h"))
    at = lambda radius, name: halves.select(F.col("fingerprint").alias(name), "h.half", F.explode(anchors(F.col("h.bits"), radius)).alias("anchor"))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    # Sizes are estimated before the copies to anchors are made, so a side many times larger than it seems would be broadcast.
    return (at(1, "a").join(at(1 + max_bits // 2, "b").hint("merge"), ["half", "anchor"])
            .where((F.col("a") < F.col("b")) & (apart <= max_bits)).select("a", "b"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id reachable over links.

    Every table here grows with the documents, so they are joined by merging: none is sent through Spark's driver.
    """
    shared_dir(docs.sparkSession)
    prints = with_fingerprints(docs, shingle).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    labels = components(links(classes.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    classes = classes.join(labels.hint("merge"), "fingerprint", "left").withColumn("label", F.coalesce("label", "fingerprint"))
    groups = classes.groupBy("label").agg(F.min("least").alias("component_id"))
    classes = classes.join(groups.hint("merge"), "label").select("fingerprint", "component_id")
    return prints.join(classes.hint("merge"), "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each component, with all its columns: the one with the smallest doc_id, null last, and of equal ones any one."""
    rows = keyed(docs)
    named = rows.select(F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "row").alias("doc_id"), "doc.text")
    dropped = near_duplicates(named, shingle, max_bits).where("doc_id.row <> component_id.row").select("doc_id.row")
    return rows.join(dropped.hint("merge"), "row", "left_anti").select("doc.*")
