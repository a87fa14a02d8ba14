"""Language identification from averaged embeddings of hashed subwords."""
from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from culdesac.llm.common import map_rows, text_or_empty

BUCKETS, WIDTH = 1 << 15, 8
SLICE = 1 << 18
#: ASCII letters in lower case; digits, marks and white space are spaces; bytes of other letters stay.
_PLAIN = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def subwords(text: bytes) -> Iterator[np.ndarray]:
    """Buckets of the runs of two to four bytes within words, word ends included, slice by slice."""
    data = np.frombuffer(b" " + text.translate(_PLAIN) + b"   ", np.uint8)
    for begin in range(0, len(data) - 3, SLICE):
        b = data[begin : begin + SLICE + 3].astype(np.uint32)
        n, inner = len(b) - 3, (b[1:-2] != 32)
        two = b[:n] | b[1 : n + 1] << 8
        three = two | b[2 : n + 2] << 16
        four = three | b[3 : n + 3] << 24
        found = (two[(b[:n] != 32) | inner], three[inner], four[inner & (b[2 : n + 2] != 32)])
        yield np.concatenate([(x * np.uint32(2654435761 + 2 * i)) >> np.uint32(17) for i, x in enumerate(found)])


@dataclass
class Model:
    languages: list[str]
    buckets: np.ndarray  # (BUCKETS, WIDTH)
    output: np.ndarray  # (WIDTH, languages)
    warmth: float = 1.0
    least: float = 0.0

    def predict(self, text: bytes) -> tuple[str, float]:
        """The likeliest language of ``text`` and its calibrated probability."""
        counts = sum(np.bincount(x, minlength=BUCKETS) for x in subwords(text))
        chances = self.chances((counts @ self.buckets) / max(1, counts.sum()))
        return self.languages[int(chances.argmax())], float(chances.max())

    def chances(self, mean: np.ndarray) -> np.ndarray:
        z = mean @ self.output * self.warmth
        e = np.exp(z - z.max(axis=-1, keepdims=True))
        return e / e.sum(axis=-1, keepdims=True)


def train(examples: list[tuple[np.ndarray, np.ndarray, str]], passes: int = 8, rate: float = 0.5, wrong: float = 0.01, seed: int = 1) -> Model:
    """Fit a model by stochastic gradient descent on texts given as buckets, counts and language.

    A tenth of the texts is set aside to calibrate it: first the softmax's warmth,
    then ``least``, the score from which at most the share ``wrong`` of predictions is wrong.
    """
    r = np.random.default_rng(seed)
    languages = sorted({x[2] for x in examples})
    model = Model(languages, r.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32), np.zeros((WIDTH, len(languages)), np.float32))
    rows = [(i, (n / max(1, n.sum())).astype(np.float32), languages.index(lang)) for i, n, lang in examples]
    aside, rows = rows[::10], [x for k, x in enumerate(rows) if k % 10] or rows
    for p in range(passes):
        for k in r.permutation(len(rows)):
            at, share, target = rows[k]
            mean = share @ model.buckets[at]
            error = model.chances(mean)
            error[target] -= 1
            back = model.output @ error
            pace = rate * (1 - p / passes)
            model.output -= pace * np.outer(mean, error)
            model.buckets[at] -= pace * 20 * np.outer(share, back)
    means, targets = np.array([share @ model.buckets[at] for at, share, _ in aside]), np.array([t for *_, t in aside])
    def loss(warmth: float) -> float:
        model.warmth = warmth
        return -np.log(model.chances(means)[np.arange(len(targets)), targets] + 1e-9).mean()

    model.warmth = min(np.geomspace(0.25, 16, 25).tolist(), key=loss)
    chances = model.chances(means)
    order = np.argsort(-chances.max(axis=1))
    errors = np.cumsum((chances.argmax(axis=1) != targets)[order]) / np.arange(1, len(order) + 1)
    fine = np.flatnonzero(errors <= wrong)
    model.least = float(chances.max(axis=1)[order[fine[-1]]]) if len(fine) and fine[-1] < len(order) - 1 else 0.0 if len(fine) else 1.0
    return model


def learn(docs: DataFrame, usable: Column, most: int = 1000) -> Model | None:
    """Fit a model on up to ``most`` documents of each language for which ``usable`` holds.

    They are drawn by a hash of their ids.  Tasks turn their whole texts into counts of buckets, so the driver
    gets a bounded amount for each document, however long it is.  Without a document that has
    a text and a language there is no model.
    """
    named = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "lang")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    drawn = named.withColumn("_row", F.row_number().over(order)).where(F.col("_row") <= most).select("doc_id").distinct()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [np.unique(np.concatenate(list(subwords(x.as_py()))), return_counts=True) for x in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["lang"], pa.array([c[0].astype(np.int32) for c in counts], pa.list_(pa.int32())), pa.array([c[1] for c in counts], pa.list_(pa.int64()))], ["doc_id", "lang", "at", "n"])

    texts = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", F.col("lang").cast("string").alias("lang"), F.col("text").cast("binary").alias("text")).join(F.broadcast(drawn), "doc_id")
    found = map_rows(texts.select("doc_id", "lang", "text"), rows, "doc_id long, lang string, at array<int>, n array<long>").toArrow().sort_by([("doc_id", "ascending"), ("lang", "ascending")])
    examples = [(a.values.to_numpy(), n.values.to_numpy(), lang) for a, n, lang in zip(found["at"], found["n"], found["lang"].to_pylist(), strict=True) if len(a)]
    return train(examples) if examples else None


def identify(docs: DataFrame, model: Model | None, keep: list[str]) -> DataFrame:
    """The columns ``keep``, ``lang_pred``, ``score`` and ``sure`` for every whole text.

    ``sure`` is false where the score is under the model's calibrated bound, so that a caller can
    reject the prediction.  Null texts and those without a letter are ``und`` with score 0, as
    are all texts without a model.  No other column is looked at.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(x.as_py()) if model and x.is_valid else ("und", 0.0) for x in batch["_text"]]
            langs, scores = zip(*found, strict=True)
            sure = [lang != "und" and s >= model.least for lang, s in found]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(langs), pa.array(scores, pa.float64()), pa.array(sure, pa.bool_())], [*keep, "lang_pred", "score", "sure"])

    inputs = docs.select(*keep, F.when(docs["text"].rlike(r"\p{L}"), docs["text"].cast("binary")).alias("_text"))
    schema = inputs.select(*keep).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "sure": F.lit(True)}).schema
    return map_rows(inputs, rows, schema)
