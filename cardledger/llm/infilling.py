"""Fill-in-the-middle examples: texts cut at line ends into prefix, middle and suffix, and put in another order.

Cuts are found without looking at single bytes. The UTF-8 bytes of many texts are read as 64-bit words; arithmetic on a word
marks each of its bytes that ends a line, and a count of marks per word leads to the word that holds the wanted line
end and then to the byte in it. Code points are counted in the same way.

A null text is empty, and empty texts and texts that hold a control mark stay as they are (form ``plain``). A null id
reads as an empty one. Equal rows give equal results, texts may be of any length, an empty table gives an empty
result, and other columns of the input play no part.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm import texts as T

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7
#: Percentage of texts that are cut, and of those that have the suffix first.
CUT_PERCENT = 100
SUFFIX_FIRST_PERCENT = 50

ONES = np.uint64(0x0101010101010101)
HIGH = ONES * np.uint64(0x80)
LOW = ~HIGH


def as_words(data: np.ndarray) -> np.ndarray:
    """The bytes as 64-bit words, the first byte lowest, with zeros up to and past the end."""
    padded = np.zeros((len(data) // 8 + 1) * 8, np.uint8)
    padded[:len(data)] = data
    return padded.view("<u8")


def line_ends(words: np.ndarray) -> np.ndarray:
    """Each word with the highest bit set in every byte that is a line feed."""
    others = words ^ (ONES * np.uint64(ord("\n")))
    return ~(((others & LOW) + LOW) | others | LOW)


def code_points(words: np.ndarray) -> np.ndarray:
    """Each word with the highest bit set in every byte that begins a code point."""
    return ~(words & ~(words << np.uint64(1))) & HIGH


class Marks:
    """Marked bytes, counted per word."""

    def __init__(self, marks: np.ndarray) -> None:
        self.marks = marks
        self.before = np.zeros(len(marks) + 1, np.int64)
        np.cumsum(np.bitwise_count(marks), out=self.before[1:])

    def up_to(self, places: np.ndarray) -> np.ndarray:
        """How many marked bytes stand before each place."""
        word, bits = places >> 3, ((places & 7) << 3).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.marks[word] & ((np.uint64(1) << bits) - np.uint64(1)))

    def place(self, numbers: np.ndarray) -> np.ndarray:
        """Where the marked byte with each number stands; the first has number 0."""
        word = np.searchsorted(self.before, numbers, "right") - 1
        left = (numbers - self.before[word]).astype(np.uint64)
        # Byte i of the product counts the marks up to byte i; the wanted byte follows those that count no more than are left.
        counted = (self.marks[word] >> np.uint64(7)) * ONES
        return word * 8 + np.bitwise_count(((left * ONES | HIGH) - counted) & HIGH)


def cuts(data: np.ndarray, offsets: np.ndarray, drawn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each text its number of lines, the bytes where its middle starts and ends, and the code points of prefix and middle.

    ``drawn`` holds two whole numbers per text. Each, modulo the number of lines plus one, is a number of lines to cut after.
    """
    words = as_words(data)
    marks = line_ends(words)
    last = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    np.bitwise_or.at(marks, last >> 3, np.uint64(0x80) << ((last & 7) << 3).astype(np.uint64))
    lines, points = Marks(marks), Marks(code_points(words))
    before = lines.up_to(offsets)
    n = np.diff(before)
    after = np.sort(drawn % (n + 1)[:, None], axis=1)
    places = np.repeat(offsets[:-1, None], 2, axis=1)
    cut = after > 0
    places[cut] = lines.place((before[:-1, None] + after - 1)[cut]) + 1
    start, end = places.T
    counted = [points.up_to(x) for x in (offsets[:-1], start, end)]
    return n, start, end, counted[1] - counted[0], counted[2] - counted[1]


def fill_in_middle(docs: DataFrame, seed: int = SEED, cut_percent: int = CUT_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """(doc_id, n_lines, form, prefix_chars, middle_chars, text) for every row of ``docs(doc_id, text)``.

    ``psm`` texts have the order prefix, suffix, middle, and ``spm`` texts suffix, prefix, middle, each part behind its mark.
    The cuts follow from the seed and the id alone.
    """
    control = [x.encode() for x in (PREFIX, SUFFIX, MIDDLE)]
    p, s, m = control

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in T.slices(batches):
            data, offsets = T.text_bytes(part.column("text"))
            ids = ["" if x is None else x for x in part.column("doc_id").to_pylist()]
            drawn = np.frombuffer(b"".join(hashlib.sha256(f"{seed}:{x}".encode()).digest()[:16] for x in ids), ">u4").reshape(-1, 4).astype(np.int64)
            n, start, end, prefix_chars, middle_chars = cuts(data, offsets, drawn[:, :2])
            raw, forms, out = data.tobytes(), [], []
            for a, b, c, d, cut, order in zip(offsets.tolist(), start.tolist(), end.tolist(), offsets[1:].tolist(), drawn[:, 2].tolist(), drawn[:, 3].tolist()):
                text = raw[a:d]
                if not text or cut % 100 >= cut_percent or any(x in text for x in control):
                    forms.append("plain")
                    out.append(text)
                elif order % 100 < suffix_first_percent:
                    forms.append("spm")
                    out.append(b"".join((s, raw[c:d], p, raw[a:b], m, raw[b:c])))
                else:
                    forms.append("psm")
                    out.append(b"".join((p, raw[a:b], s, raw[c:d], m, raw[b:c])))
            plain = np.array([x == "plain" for x in forms], bool)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n), pa.array(forms, pa.string()), pa.array(prefix_chars, mask=plain),
                                              pa.array(middle_chars, mask=plain), pa.array(out, pa.binary()).cast(pa.string())],
                                             ["doc_id", "n_lines", "form", "prefix_chars", "middle_chars", "text"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_lines long, form string, prefix_chars long, middle_chars long, text string")


def restored(text: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(text, "|".join(re.escape(x) for x in (PREFIX, SUFFIX, MIDDLE)))
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(text))
