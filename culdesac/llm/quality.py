"""A quality classifier: a convolutional network that reads the bytes of whole texts.

Each byte becomes a small vector.  Learned filters look at overlapping chunks of eight bytes, two bytes
apart, over the whole text.  The strongest response of each filter, wherever it is, enters a logistic
regression that gives one probability.
"""
from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from culdesac.llm.common import map_rows, text_or_empty

CHUNK, STEP, WIDTH, FILTERS = 8, 2, 4, 16
#: Bytes of a text convolved at once; slices overlap so that no chunk is missed.
SLICE = 1 << 18


@dataclass
class Network:
    bytes: np.ndarray  # (256, WIDTH)
    filters: np.ndarray  # (CHUNK * WIDTH, FILTERS)
    weights: np.ndarray  # (FILTERS + 1,)

    @classmethod
    def fresh(cls, seed: int) -> Network:
        r = np.random.default_rng(seed)
        return cls(*(r.normal(0, s, n).astype(np.float32) for s, n in ((0.5, (256, WIDTH)), (0.25, (CHUNK * WIDTH, FILTERS)), (0.1, FILTERS + 1))))

    def pooled(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in ``text``, and the byte where its chunk starts."""
        data = np.frombuffer(text + bytes(max(CHUNK - len(text), len(text) % STEP)), np.uint8)
        best, where = np.full(FILTERS, -np.inf, np.float32), np.zeros(FILTERS, np.int64)
        for begin in range(0, len(data) - CHUNK + 1, SLICE):
            steps = self.bytes[data[begin : begin + SLICE + CHUNK - STEP]].reshape(-1, STEP * WIDTH)
            n, rows = len(steps) - CHUNK // STEP + 1, STEP * WIDTH
            response = sum(steps[i : i + n] @ self.filters[i * rows : (i + 1) * rows] for i in range(CHUNK // STEP))
            at = response.argmax(axis=0)
            top = response[at, np.arange(FILTERS)]
            where = np.where(top > best, begin + at * STEP, where)
            best = np.maximum(best, top)
        return best, where

    def score(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(np.tanh(pooled) @ self.weights[:-1] + self.weights[-1], -30, 30)))


def train(texts: list[bytes], good: np.ndarray, steps: int = 500, batch: int = 32, rate: float = 0.01, seed: int = 3) -> Network:
    """Fit a network by Adam on labelled texts."""
    net, r = Network.fresh(seed), np.random.default_rng(seed)
    parts = [net.bytes, net.filters, net.weights]
    means, squares = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    order = np.concatenate([r.permutation(len(texts)) for _ in range(steps * batch // len(texts) + 1)]) if texts else []
    for step in range(1, steps + 1 if texts else 0):
        some = order[(step - 1) * batch : step * batch]
        slopes = [np.zeros_like(p) for p in parts]
        for i in some:
            pooled, where = net.pooled(texts[i])
            active = np.tanh(pooled)
            error = float(net.score(pooled) - good[i]) / len(some)
            slopes[2] += error * np.append(active, 1).astype(np.float32)
            back = (error * net.weights[:-1] * (1 - active**2)).astype(np.float32)
            chunks = np.frombuffer(texts[i] + bytes(CHUNK), np.uint8)[where[:, None] + np.arange(CHUNK)]
            slopes[1] += (net.bytes[chunks].reshape(FILTERS, -1) * back[:, None]).T
            np.add.at(slopes[0], chunks, (net.filters.T * back[:, None]).reshape(FILTERS, CHUNK, WIDTH))
        for part, slope, mean, square in zip(parts, slopes, means, squares, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            part -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    return net


def learn(docs: DataFrame, labels: DataFrame, usable: Column, most: int = 2000, longest: int = 100_000) -> Network:
    """Fit a network on up to ``most`` labelled documents for which ``usable`` holds.

    They are drawn by a hash of their ids.  Texts over ``longest`` bytes aren't learned from, so the driver
    holds at most ``most * longest`` bytes, and far less in practice.  Without labelled documents every text gets about one half.
    """
    known = labels.where(usable & F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    texts = docs.select("doc_id", text_or_empty(docs).cast("binary").alias("text")).where(F.octet_length("text") <= longest)
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most)
    rows = sorted((r["doc_id"], bytes(r["text"]), r["quality"]) for r in texts.join(F.broadcast(drawn), "doc_id").collect())
    return train([text for _, text, _ in rows], np.array([q for *_, q in rows], dtype=np.float32))


def score(docs: DataFrame, net: Network, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``score``, the probability that a whole text is good.

    Null and empty texts are scored as a chunk of zero bytes.  No other column is looked at.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = net.score(np.stack([net.pooled(x.as_py())[0] for x in batch["_text"]])).astype(np.float64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], [*keep, "score"])

    inputs = docs.select(*keep, text_or_empty(docs).cast("binary").alias("_text"))
    schema = inputs.select(*keep).withColumn("score", F.lit(0.0)).schema
    return map_rows(inputs, rows, schema)
