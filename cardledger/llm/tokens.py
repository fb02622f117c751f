"""Token ids of a corpus in files: zstandard frames that share one dictionary, one frame per document.

The files are Parquet tables, so they live wherever Spark writes. ``blocks`` holds rows of about
``BLOCK_BYTES``: the frames of documents in ascending doc_id order, the offset of each frame, the token counts and
the hash of the dictionary that the frames need. ``dictionary`` holds that dictionary. A single document is
read by finding its block through the doc_id bounds and unpacking only its own frame.

A frame holds little-endian unsigned ids of ``width`` bytes, the end id last. The mark of an added token
inside a text gets that token's id, as in the tokenizer's own encoding. Null and empty texts hold the end id alone. Rows with a null doc_id come first;
rows with equal doc_id each keep their frame, in any order. An empty table gives no blocks; other columns play no part.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardledger.llm import texts as T

END_ID = 2
BLOCK_BYTES = 8 << 20
LEVEL = 3
DICTIONARY_BYTES = 112_640
#: About so many documents, drawn by their doc_id, train the dictionary; every document is compressed with it.
SAMPLE_DOCS = 2000
#: Known pieces of text from which a worker forgets those that it met only once.
MOST_PIECES = 300_000
#: A blank between two characters that are none: no token spans it, and it belongs to the token after it.
SEAM = re.compile(r"(?<=\S) (?=\S)")
#: Latin letters and then signs: every vocabulary of this kind cuts such a word between the two.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]+)([!-&(-/:-@\[-`{-~]*)")


def byte_letters() -> dict[int, str]:
    """The character that a byte-level vocabulary writes for each byte: printable Latin-1 as it is, the others from U+0100 on."""
    shown = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("ÿ") + 1)} - {0xAD}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


BYTE_LETTERS = byte_letters()


class Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key):
        self[key] = n = len(self)
        return n


class Encoder:
    """Encodes each different word once and puts texts together from the results.

    A byte-level vocabulary cuts texts before a blank that stands between words, so the words encode
    alone as they do inside the text. A text where blanks meet other white space is cut at its seams only.
    A text that holds an added token is left to the tokenizer, which looks for such tokens before it cuts words.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = tokenizer = Tokenizer.from_str(tokenizer)
        self.added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.split, self.merge = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize
        self.numbers, self.ids, self.starts = Numbers(), np.zeros(0, np.uint32), np.zeros(1, np.int64)
        self.unsafe, self.uses, self.signs = np.zeros(0, bool), np.zeros(0, np.int64), {}

    def forget(self) -> None:
        """Keep the pieces met more than once."""
        self.signs = {}
        stays = np.flatnonzero(self.uses > 1)
        keys, sizes = list(self.numbers), np.diff(self.starts)[stays]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        self.ids = self.ids[np.repeat(self.starts[stays] - starts[:-1], sizes) + np.arange(starts[-1])]
        self.numbers, self.starts = Numbers((keys[i], n) for n, i in enumerate(stays.tolist())), starts
        self.unsafe, self.uses = self.unsafe[stays], np.zeros(len(stays), np.int64)

    def encode_piece(self, key) -> list[int]:
        if isinstance(key, str):
            if plain := PLAIN_WORD.fullmatch(key):
                letters, signs = plain.groups()
                if not letters.isascii():
                    letters = letters.encode().decode("latin-1").translate(BYTE_LETTERS)
                ids = [t.id for t in self.merge(BYTE_LETTERS[ord(" ")] + letters)]
                if signs and signs not in self.signs:
                    self.signs[signs] = [t.id for t in self.merge(signs)]
                return ids + self.signs[signs] if signs else ids
            text = " " + key
        else:
            text = key[0] if key[1] else " " + key[0]
        return [t.id for part, _ in self.split(text) for t in self.merge(part)]

    def learn(self) -> None:
        """Encode the keys numbered since last time.

        A word stands for itself after a blank, (text, True) for the opening of a text and (text, False) for
        what follows a blank at a seam. Only a word, or an opening word, can be unsafe to encode alone.
        """
        new = list(islice(self.numbers, len(self.unsafe), None))
        found = [self.encode_piece(k) for k in new]
        unsafe = [(not k or k[0].isspace() or k[-1].isspace()) if isinstance(k, str) else len(k) == 2 and k[1] and k[0][-1:].isspace() for k in new]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, counts.sum())])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])
        self.unsafe = np.concatenate([self.unsafe, np.array(unsafe, bool)])
        self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int64)])

    def encode(self, texts: list[str | None], end_id: int = END_ID) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each closed by the end id, and the offset of each text."""
        marked = [i for i, text in enumerate(texts) if text and any(a in text for a in self.added)]
        if not marked:
            return self.encode_words(texts, end_id)
        found = [np.array(self.tokenizer.encode(texts[i], add_special_tokens=False).ids, np.uint32) for i in marked]
        rest = list(texts)
        for i in marked:
            rest[i] = None
        ids, offsets = self.encode_words(rest, end_id)
        sizes = np.zeros(len(texts), np.int64)
        sizes[marked] = [len(x) for x in found]
        return np.insert(ids, np.repeat(offsets[:-1], sizes), np.concatenate(found)), offsets + np.concatenate([[0], np.cumsum(sizes)])

    def encode_words(self, texts: list[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The same for texts without added tokens."""
        if len(self.numbers) > MOST_PIECES:
            self.forget()
        number = self.numbers.__getitem__
        codes = []
        for text in texts:
            words: list = (text or "").split(" ")
            words[0] = (words[0], True)
            codes.append(np.fromiter(map(number, words), np.int64, len(words)))
        self.learn()
        for i, own in enumerate(codes):
            if self.unsafe[own].any():
                first, *rest = SEAM.split(texts[i])
                words = [(first, True, "whole"), *((x, False) for x in rest)]
                codes[i] = np.fromiter(map(number, words), np.int64, len(words))
        self.learn()
        pieces, words = np.concatenate(codes), np.fromiter(map(len, codes), np.int64, len(codes))
        self.uses += np.bincount(pieces, minlength=len(self.uses))
        sizes = self.starts[pieces + 1] - self.starts[pieces]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.starts[pieces] - total[:-1], sizes) + np.arange(total[-1])]
        ends = total[np.cumsum(words)]
        return np.insert(ids, ends, end_id), np.concatenate([[0], ends + np.arange(1, len(texts) + 1)])


ENCODERS: dict[str, Encoder] = {}


def encoder(tokenizer: str) -> Encoder:
    """This worker's encoder for the tokenizer, with what it has learnt so far."""
    key = sha256(tokenizer.encode()).hexdigest()
    if key not in ENCODERS:
        ENCODERS[key] = Encoder(tokenizer)
    return ENCODERS[key]


def encoded(batches: Iterable[pa.RecordBatch], tokenizer: str, width: int) -> Iterator[tuple[pa.Array, list[bytes], np.ndarray]]:
    """doc_ids, serialized ids and token counts, slice by slice."""
    coder = encoder(tokenizer)
    for part in T.slices(batches):
        ids, offsets = coder.encode(part.column("text").to_pylist())
        data = ids.astype(f"<u{width}").tobytes()
        yield part.column("doc_id"), [data[a * width:b * width] for a, b in zip(offsets[:-1], offsets[1:])], np.diff(offsets)


def train_dictionary(docs: DataFrame, tokenizer: str, width: int) -> bytes:
    """A dictionary for the ids of a bounded sample of documents; empty for an empty table."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)
    every = max(1, docs.count() // SAMPLE_DOCS)

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples = [x for _, texts, _ in encoded(batches, shared.value, width) for x in texts]
        try:
            content = zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes() if samples else b""
        except zstandard.ZstdError:  # too few samples to learn from: they serve as they are
            content = b"".join(samples)[:DICTIONARY_BYTES]
        yield pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])

    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).select("doc_id", "text")
    return bytes(sample.repartition(1).mapInArrow(train, "content binary").collect()[0][0])


def zstd_dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


BLOCKS = ("part int, block int, dictionary string, width int, first_doc {0}, last_doc {0}, doc_ids array<{0}>, "
          "counts array<int>, offsets array<int>, frames binary")


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Encode ``docs(doc_id, text)`` with the tokenizer in a local file and write both tables below ``path``."""
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()
    width = 2 if Tokenizer.from_str(tokenizer).get_vocab_size() <= 1 << 16 else 4
    content = train_dictionary(docs, tokenizer, width)
    name = sha256(content).hexdigest()
    spark.createDataFrame([(name, bytearray(content))], "hash string, content binary").write.parquet(f"{path}/dictionary")
    shared, schema = spark.sparkContext.broadcast((tokenizer, content)), BLOCKS.format(docs.schema["doc_id"].dataType.simpleString())

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, content = shared.value
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstd_dictionary(content), write_checksum=False)
        part, blocks, ids, counts, frames, held = TaskContext.get().partitionId(), 0, [], [], [], 0

        def block() -> pa.RecordBatch:
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in frames])])
            keys = pa.concat_arrays(ids)
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([blocks], pa.int32()), pa.array([name]), pa.array([width], pa.int32()), keys[:1], keys[-1:],
                 pa.ListArray.from_arrays([0, len(keys)], keys), pa.array([np.concatenate(counts)], pa.list_(pa.int32())),
                 pa.array([offsets], pa.list_(pa.int32())), pa.array([b"".join(frames)], pa.binary())],
                [x.split()[0] for x in schema.split(", ")])

        for keys, texts, n in encoded(batches, tokenizer, width):
            ids.append(keys)
            counts.append(n)
            frames += (own := [compressor.compress(x) for x in texts])
            held += sum(map(len, own))
            if held >= BLOCK_BYTES:
                yield block()
                blocks, ids, counts, frames, held = blocks + 1, [], [], [], 0
        if ids:
            yield block()

    in_order = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    in_order.mapInArrow(pack, schema).write.parquet(f"{path}/blocks")


def frames_of(spark: SparkSession, path: str, blocks: DataFrame, wanted: object = None) -> DataFrame:
    """The documents in these blocks, or the one with the wanted doc_id: doc_id, place (tokens before it in its block), n_tokens and ids."""
    dictionaries = spark.sparkContext.broadcast({r["hash"]: bytes(r["content"]) for r in spark.read.parquet(f"{path}/dictionary").collect()})

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                get = lambda c: row.column(c)[0]
                reader = zstandard.ZstdDecompressor(dict_data=zstd_dictionary(dictionaries.value[get("dictionary").as_py()]))
                frames, width = memoryview(get("frames").as_buffer()), get("width").as_py()
                keys, counts, offsets = get("doc_ids").values, get("counts").values.to_numpy(), get("offsets").values.to_numpy()
                before = np.cumsum(counts, dtype=np.int64) - counts
                some = np.arange(len(keys)) if wanted is None else np.flatnonzero([k == wanted for k in keys.to_pylist()])
                for at in np.array_split(some, max(1, int(counts[some].sum()) // (1 << 20))):
                    ids = [np.frombuffer(reader.decompress(frames[offsets[k]:offsets[k + 1]]), f"<u{width}").astype("<u4").tobytes() for k in at]
                    same = lambda c: pa.array(np.full(len(at), get(c).as_py(), np.int32))
                    yield pa.RecordBatch.from_arrays([same("part"), same("block"),
                                                      keys.take(pa.array(at)), pa.array(before[at]), pa.array(counts[at].astype(np.int64)), pa.array(ids, pa.binary())],
                                                     ["part", "block", "doc_id", "place", "n_tokens", "ids"])

    kind = blocks.schema["first_doc"].dataType.simpleString()
    return blocks.mapInArrow(unpack, f"part int, block int, doc_id {kind}, place long, n_tokens long, ids binary")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document: doc_id, start (tokens of all documents before it), n_tokens and ids, as little-endian unsigned 32-bit integers."""
    blocks = spark.read.parquet(f"{path}/blocks")
    size = F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n)
    before = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("part", "block", size.alias("size")).select("part", "block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return (frames_of(spark, path, blocks).join(starts, ["part", "block"])
            .select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids"))


def read_document(spark: SparkSession, path: str, doc_id: object) -> DataFrame:
    """doc_id, n_tokens and ids of one document, unpacking no other."""
    blocks = spark.read.parquet(f"{path}/blocks").where((F.col("first_doc").isNull() | (F.col("first_doc") <= doc_id)) & (F.col("last_doc") >= doc_id))
    return frames_of(spark, path, blocks, doc_id).select("doc_id", "n_tokens", "ids")
