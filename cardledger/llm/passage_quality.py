"""Quality scores from passages: which texts would be labelled good, learned from labels of whole documents.

A text is cut into passages of ``PASSAGE_WORDS`` words. Each is encoded from the frequencies of its byte pairs and the share
of its words that it repeats. Gated attention learns, from nothing but the label of the document, how much each passage
counts, and the weighted sum of the encoded passages gives the score. One page of junk in a long text thus weighs as much as
training found it to matter, wherever it stands.

The model is fitted on a bounded sample of labelled rows (``TRAIN_ROWS``, ``TRAIN_BYTES``) and has a fixed size; every
text is scored whole. Null and empty texts have one passage without words and get that passage's score. Rows with a null
label teach nothing, and without any label all scores are 0.5. Repeated rows get equal scores, an empty table gives an
empty result, and other columns of the input play no part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm import texts as T

PASSAGE_WORDS = 64
#: Most labelled rows that the model is fitted on, the most bytes of text that they hold together, and the longest text among them.
TRAIN_ROWS = 4_000
TRAIN_BYTES = 8 << 20
TRAIN_TEXT_BYTES = 256 << 10
#: Groups of byte pairs that a passage is measured by; one more measure is its share of repeated words.
PAIRS = 512
ENCODED, GATED = 32, 16
EPOCHS, BATCH, RATE = 12, 64, 0.005
#: Passages encoded at once.
BLOCK = 4096
ACCEPTED = 0.7

PAIR_GROUPS = (T.mix(np.arange(1, 65537, dtype=np.uint64) * T.ODD) % np.uint64(PAIRS)).astype(np.int16)


class Passages:
    """The passages of many texts; ``bounds[i]`` is the number of the first passage of text ``i``."""

    def __init__(self, column: pa.Array | pa.ChunkedArray) -> None:
        data, offsets = T.text_bytes(column)
        starts, ends, words = T.spans(data, offsets)
        counts = np.maximum(1, -(-np.diff(words) // PASSAGE_WORDS))
        self.bounds = np.concatenate([[0], np.cumsum(counts)])
        number = np.arange(self.bounds[-1]) - np.repeat(self.bounds[:-1], counts)
        first = np.repeat(words[:-1], counts) + number * PASSAGE_WORDS
        # A text's first passage begins with the text, the others with a word.
        begins = np.where(number > 0, np.append(starts, 0)[np.minimum(first, len(starts))], np.repeat(offsets[:-1], counts))
        self.edges = np.append(begins, len(data))
        following = np.append(data[1:], 0).astype(np.int64)
        following[offsets[1:][offsets[1:] > offsets[:-1]] - 1] = 0
        self.pairs = PAIR_GROUPS[data.astype(np.int64) << 8 | following]
        owner = np.searchsorted(first, np.arange(len(starts)), "right") - 1
        keys = T.mix(T.span_hashes(T.rolling_sums(data), starts, ends) + owner.astype(np.uint64) * T.ODD)
        order = np.argsort(keys, kind="stable")
        again = np.bincount(owner[order[1:][keys[order[1:]] == keys[order[:-1]]]], minlength=len(number))
        self.repeated = again / np.maximum(1, np.bincount(owner, minlength=len(number)))

    def measures(self, at: int, to: int) -> np.ndarray:
        """One row of measures for each passage from ``at`` to before ``to``."""
        sizes = np.diff(self.edges[at:to + 1])
        where = np.repeat(np.arange(to - at) * PAIRS, sizes) + self.pairs[self.edges[at]:self.edges[to]]
        counts = np.bincount(where, minlength=(to - at) * PAIRS).reshape(-1, PAIRS)
        shares = np.sqrt(counts / np.maximum(1, sizes)[:, None])
        return np.column_stack([shares, self.repeated[at:to]]).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Model:
    """Passage encoder, gated attention and score of the weighted passages."""

    def __init__(self) -> None:
        rng = np.random.default_rng(0)
        shapes = {"encode": (PAIRS + 1, ENCODED), "shift": (ENCODED,), "content": (ENCODED, GATED), "gate": (ENCODED, GATED), "attend": (GATED,), "judge": (ENCODED,), "bias": (1,)}
        self.weights = {k: (rng.normal(0, s[0] ** -0.5, s) if k not in ("shift", "judge", "bias") else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}

    def encoded(self, measures: np.ndarray) -> np.ndarray:
        return np.tanh(measures @ self.weights["encode"] + self.weights["shift"])

    def attention(self, encoded: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How much each passage counts in its text, and both halves of the gate."""
        content, gate = np.tanh(encoded @ self.weights["content"]), sigmoid(encoded @ self.weights["gate"])
        strength = (content * gate) @ self.weights["attend"]
        strength = np.exp(strength - np.repeat(np.maximum.reduceat(strength, bounds[:-1]), np.diff(bounds)))
        return strength / np.repeat(np.add.reduceat(strength, bounds[:-1]), np.diff(bounds)), content, gate

    def scores(self, passages: Passages) -> np.ndarray:
        """The probability that each text is good."""
        n = passages.bounds[-1]
        if not n:
            return np.zeros(0)
        encoded = np.concatenate([self.encoded(passages.measures(i, min(n, i + BLOCK))) for i in range(0, n, BLOCK)])
        share = self.attention(encoded, passages.bounds)[0]
        return sigmoid(np.add.reduceat(encoded * share[:, None], passages.bounds[:-1]) @ self.weights["judge"] + self.weights["bias"]).astype(float)

    def gradient(self, measures: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """How the mean log loss over these texts changes with each weight."""
        w, own = self.weights, np.diff(bounds)
        encoded = self.encoded(measures)
        share, content, gate = self.attention(encoded, bounds)
        pooled = np.add.reduceat(encoded * share[:, None], bounds[:-1])
        off = (sigmoid(pooled @ w["judge"] + w["bias"]) - labels) / len(labels)
        to_pooled = np.repeat(off[:, None] * w["judge"], own, axis=0)
        to_share = (to_pooled * encoded).sum(1)
        to_strength = (share * (to_share - np.repeat(np.add.reduceat(share * to_share, bounds[:-1]), own)))[:, None]
        to_content = to_strength * w["attend"] * gate * (1 - content ** 2)
        to_gate = to_strength * w["attend"] * content * gate * (1 - gate)
        to_encoded = (to_pooled * share[:, None] + to_content @ w["content"].T + to_gate @ w["gate"].T) * (1 - encoded ** 2)
        return {"encode": measures.T @ to_encoded, "shift": to_encoded.sum(0), "content": encoded.T @ to_content, "gate": encoded.T @ to_gate,
                "attend": (to_strength * content * gate).sum(0), "judge": off @ pooled, "bias": off.sum(keepdims=True)}

    def fit(self, texts: pa.Table) -> Model:
        """Adam over shuffled batches of ``texts(text, quality)``, with the step size falling to zero."""
        measures, labels, rng = [], texts["quality"].to_numpy().astype(np.float32), np.random.default_rng(1)
        for part in T.slices(texts.to_batches()):
            passages = Passages(part.column("text"))
            measures += [passages.measures(a, b) for a, b in zip(passages.bounds[:-1], passages.bounds[1:])]
        mean, spread = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        rounds = [rng.permutation(len(labels))[i:i + BATCH] for _ in range(EPOCHS) for i in range(0, len(labels), BATCH)]
        for step, batch in enumerate(rounds, 1):
            bounds = np.concatenate([[0], np.cumsum([len(measures[i]) for i in batch])])
            rate = RATE * (1 - step / (len(rounds) + 1))
            for k, g in self.gradient(np.concatenate([measures[i] for i in batch]), bounds, labels[batch]).items():
                mean[k] += 0.1 * (g - mean[k])
                spread[k] += 0.001 * (g * g - spread[k])
                self.weights[k] -= rate * (mean[k] / (1 - 0.9 ** step) / (np.sqrt(spread[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
        return self


def fitted(docs: DataFrame, labels: DataFrame) -> Model:
    """A model of ``labels(doc_id, quality)`` over the texts of ``docs(doc_id, text)``.

    The sample is the labelled rows with the smallest hashes of their ids, as many as the bounds allow.
    """
    order = [F.xxhash64("doc_id"), "doc_id", "quality"]
    sample = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).dropna().orderBy(*order).limit(TRAIN_ROWS)
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    texts = docs.select("doc_id", "text").where(size <= TRAIN_TEXT_BYTES).join(sample, "doc_id")
    total = F.sum(size).over(Window.orderBy(*order, "text").rowsBetween(Window.unboundedPreceding, 0))
    rows = texts.withColumn("total", total).where(F.col("total") <= TRAIN_BYTES).select("text", "quality").limit(2 * TRAIN_ROWS).toArrow()
    return Model().fit(rows) if rows.num_rows else Model()


def quality_scores(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for every row of ``docs(doc_id, text)``; the higher the score, the likelier a good label."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in T.slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.scores(Passages(part.column("text"))))], ["doc_id", "score"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
