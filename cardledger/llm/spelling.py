"""Spelling variants: words one letter apart, found among the sorted rotations of all words.

A word is closed with a terminator and turned into all its rotations. Leaving out the letter that stands last in a
rotation gives a prefix, and words that differ only in that letter share it; a word that lacks the letter has the
prefix itself as a rotation. Sorted by prefix, near words therefore stand side by side, whatever letter was replaced,
inserted or deleted. A group of one prefix holds at most one word for each letter of the alphabet and one
shorter word, so no group grows with the corpus.

Null and empty texts have no words, repeated rows count again, and a null id reads as an empty one. Words of any length
take part: prefixes of long ones are compared by digest. Of equally frequent near words the first in code-point order
counts. An empty table gives an empty result, and other columns of the input play no part.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm import texts as T
from cardledger.session import run_dir, shared_dir

LEAST_LETTERS = 7
LEAST_COUNT = 2
#: How many times as frequent a near word must be to count as a word's usual form.
TIMES = 10
#: One run in so many loses a letter before words are counted, which plants spelling errors at known places.
ONE_IN = 31
#: Counts of so many different words are held before they are passed on.
HELD = 300_000
#: Prefixes of longer words are compared by 128-bit digest.
SPELLED_OUT = 48
END = b"$"

ASCII_LETTERS = T.byte_set(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
#: First byte of U+00C0 to U+00FF in UTF-8; a byte from 0x80 follows.
LATIN = 0xC3


def letters(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to one of A-Z, a-z and U+00C0 to U+00FF."""
    latin = data == LATIN
    inside = ASCII_LETTERS[data] | latin
    inside[1:] |= latin[:-1]
    return inside


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, one_in: int = ONE_IN) -> DataFrame:
    """(word, n): how often each word of at least ``least_letters`` letters stands in ``docs(doc_id, text)``.

    Words are runs of letters in lower case (A-Z only). Where ``one_in`` divides the CRC-32 of ``<doc_id>:<word>``, the
    letter at that value modulo the word's length is left out first.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: defaultdict[bytes, int] = defaultdict(int)

        def passed_on() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()).cast(pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])
            held.clear()
            return out

        for part in T.slices(batches):
            data, offsets = T.text_bytes(part.column("text"))
            starts, ends, _ = T.runs(letters(data), offsets)
            latin = np.concatenate([[0], np.cumsum(data == LATIN)])
            long = ends - starts - (latin[ends] - latin[starts]) >= least_letters
            starts, ends = starts[long], ends[long]
            bounds, lowered = np.searchsorted(starts, offsets).tolist(), T.LOWER[data].tobytes()
            starts, ends = starts.tolist(), ends.tolist()
            for i, doc_id in enumerate(part.column("doc_id").to_pylist()):
                seed = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for k in range(bounds[i], bounds[i + 1]):
                    word = lowered[starts[k]:ends[k]]
                    value = zlib.crc32(word, seed)
                    if value % one_in == 0:
                        spelled = word.decode()
                        at = value % len(spelled)
                        if len(spelled) <= least_letters:
                            continue
                        word = (spelled[:at] + spelled[at + 1:]).encode()
                    held[word] += 1
                if len(held) > HELD:
                    yield passed_on()
        yield passed_on()

    return docs.select("doc_id", "text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def prefixes(ring: bytes, size: int, n: int) -> list[bytes]:
    """The ``n`` windows of ``size`` letters from the second place of ``ring`` on, long ones as digests."""
    if size <= SPELLED_OUT:
        return [ring[i:i + size] for i in range(1, n + 1)]
    data, starts = np.frombuffer(ring, np.uint8), np.arange(1, n + 1)
    halves = [T.span_hashes(T.rolling_sums(x), starts, starts + size) for x in (data, ~data)]
    return [x.tobytes() for x in np.stack(halves, axis=1)]


def rotations(words: DataFrame) -> DataFrame:
    """(prefix, id, n, whole, first) of ``words(id, word, n)``.

    A row with ``whole`` is a full rotation; the others lack their last letter. ``first`` marks a letter that does not
    repeat the one before it: leaving out either letter of a pair gives the same word, which must count once.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in T.slices([batch], "word", 1 << 16):
                found, sizes, whole, first = [], [], [], []
                for word in part.column("word").to_pylist():
                    word = word.encode("latin-1")
                    size = len(word)
                    ring = word + END + word
                    found += prefixes(ring, size, size) + prefixes(ring + END, size + 1, size + 1)
                    whole += [False] * size + [True] * (size + 1)
                    first += [i == 0 or word[i] != word[i - 1] for i in range(size)] + [False] * (size + 1)
                    sizes.append(2 * size + 1)
                row = np.repeat(np.arange(part.num_rows), sizes)
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), part.column("id").take(pa.array(row)), part.column("n").take(pa.array(row)),
                                                  pa.array(whole), pa.array(first)], ["prefix", "id", "n", "whole", "first"])

    return words.mapInArrow(run, "prefix binary, id long, n long, whole boolean, first boolean")


def neighbours(words: DataFrame) -> DataFrame:
    """(id, n_near, best) for each of ``words(id, word, n)`` that has near words; ``best(less, id)`` is the most frequent one.

    Ids must follow the order of the words. The sorted rotations are scanned prefix by prefix, each row seeing the rows
    before and after it, so pairs are never written out.
    """
    group = Window.partitionBy("prefix")
    rows = group.orderBy("id", "whole")
    entry = F.struct((-F.col("n")).alias("less"), "id")
    # Two words without their letters are near, and so are a whole rotation and a word without its letter; a word is not near itself.
    scanned = rotations(words).select(
        "id", "whole", "first",
        F.count_if(~F.col("whole")).over(group).alias("n_cut"), F.count_if("whole").over(group).alias("n_whole"), F.count_if("first").over(group).alias("n_first"),
        F.least(F.min(entry).over(rows.rowsBetween(Window.unboundedPreceding, -1)), F.min(entry).over(rows.rowsBetween(1, Window.unboundedFollowing))).alias("best"))
    near = F.when(F.col("whole"), F.col("n_first")).otherwise(F.col("n_cut") - 1 + F.when(F.col("first"), F.col("n_whole")).otherwise(0))
    return scanned.where("best is not null").groupBy("id").agg(F.sum(near).alias("n_near"), F.min("best").alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """(id, root) for every row of ``forms(id, form)``: where the way from form to form ends.

    Each round doubles the steps taken. A form is ``TIMES`` times as frequent as its word, so ways are short.
    """
    shared_dir(forms.sparkSession)
    ways = forms.toDF("id", "root").checkpoint()
    while True:
        onward = ways.select(F.col("id").alias("root"), F.col("root").alias("next"))
        further = ways.join(onward, "root", "left").select("id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        ways = further.select("id", "root")
        if further.where("moved").isEmpty():
            return ways


def spelling_variants(docs: DataFrame, least_count: int = LEAST_COUNT, times: int = TIMES) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word that stands at least ``least_count`` times in ``docs(doc_id, text)``.

    ``n_near`` counts the words one letter away. ``form`` is the most frequent of them where it is at least ``times`` times
    as frequent as the word, else null; ``root`` is where the way from form to form ends.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "words")
    # Ids in the order of the words, stored since another run could give them to other words.
    (word_counts(docs).where(F.col("n") >= least_count).repartitionByRange("word").sortWithinPartitions("word")
     .select(F.monotonically_increasing_id().alias("id"), "word", "n").write.parquet(path))
    words = spark.read.schema("id long, word string, n long").parquet(path)
    near = (words.join(neighbours(words), "id", "left")
            .select("id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                    F.when(-F.col("best.less") >= times * F.col("n"), F.col("best")).alias("best")).checkpoint())
    ways = roots(near.where("best is not null").select("id", "best.id"))
    named = lambda name: words.select(F.col("id").alias(f"{name}_id"), F.col("word").alias(name))
    return (near.join(ways.withColumnRenamed("root", "root_id"), "id", "left").withColumn("form_id", F.col("best.id"))
            .join(named("form"), "form_id", "left").join(named("root"), "root_id", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", (-F.col("best.less")).alias("form_n")))
