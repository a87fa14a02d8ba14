"""Exact duplicates, found by comparing documents as ordered lists of chunk identifiers."""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from culdesac.llm.common import SPACES, map_rows, stored, text_or_empty

#: A chunk ends where a hash of the last ``WINDOW`` bytes is below a bound, which happens
#: about once in ``MEAN`` bytes; chunks of other lengths than these don't occur.
WINDOW, MEAN, SHORTEST, LONGEST = 32, 1024, 256, 8192
_BYTES = np.random.default_rng(7).integers(0, 1 << 32, 256, dtype=np.uint32)


def cut(text: bytes) -> list[int]:
    """Ends of the content-defined chunks of ``text``: equal texts have equal chunks."""
    if len(text) <= SHORTEST:
        return [len(text)]
    sums = np.cumsum(_BYTES[np.frombuffer(text, np.uint8)], dtype=np.uint32)
    mixed = (sums[WINDOW:] - sums[:-WINDOW]) * np.uint32(2654435769)
    ends, last = [], 0
    for end in [*(np.flatnonzero(mixed < (1 << 32) // MEAN) + WINDOW + 1).tolist(), len(text)]:
        while end - last > LONGEST:
            last += LONGEST
            ends.append(last)
        if end - last >= SHORTEST or end == len(text) > last:
            ends.append(end)
            last = end
    return ends


def _chunks(texts: pa.Array, seed: int) -> Iterator[list[tuple[bytes, bytes]]]:
    for text in texts:
        text, begin, out = text.as_py(), 0, []
        for end in cut(text):
            out.append((xxhash.xxh3_128_digest(text[begin:end], seed), text[begin:end]))
            begin = end
        yield out


def _recipes(texts: DataFrame, seed: int) -> DataFrame:
    """Each document with the identifiers of its chunks, in order, instead of its text."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            recipes = [b"".join(name for name, _ in own) for own in _chunks(batch["content"], seed)]
            yield pa.RecordBatch.from_arrays([*batch.select(["doc_id", "n_chars", "text_sha256"]).columns, pa.array(recipes, pa.binary())], ["doc_id", "n_chars", "text_sha256", "recipe"])

    return map_rows(texts, rows, "doc_id long, n_chars int, text_sha256 string, recipe binary")


def _clashes(texts: DataFrame, seed: int) -> bool:
    """Whether two different chunks of the corpus share an identifier."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = dict(pair for own in _chunks(batch["content"], seed) for pair in own)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(found.values(), pa.binary())], ["name", "chunk"])

    distinct = map_rows(texts.select("content"), rows, "name binary, chunk binary").distinct()
    return not distinct.groupBy("name").count().where("count > 1").isEmpty()


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which document stays of each group of texts that are equal but for white space.

    Returns ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row.  Texts are
    equal if they are identical without the characters ``[\\x20\\x09-\\x0D]``; the one with
    the most characters stays, then the one with the smallest id.  A null text is an empty one.

    Long texts move once, as distinct chunks, to verify that an identifier stands for one
    chunk only; if not, all identifiers are drawn anew.  Then documents are compared
    by their lists of identifiers.  Rows that share the id of the row that stays are all kept.
    A row without an id stays only where no row of its group has one.  Other columns are ignored.
    """
    original = text_or_empty(docs)
    bare = F.translate(original, SPACES, "")
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.char_length(original).alias("n_chars"), F.sha2(bare.cast("binary"), 256).alias("text_sha256"), bare.cast("binary").alias("content"))
    seed = 0
    while _clashes(texts, seed):
        seed += 1
    recipes = stored(_recipes(texts, seed), "recipes")
    best = F.max(F.when(F.col("doc_id").isNotNull(), F.struct("n_chars", (-F.col("doc_id")).alias("id"))))
    groups = recipes.groupBy("recipe").agg(F.count("*").alias("group_size"), (-best["id"]).alias("keep_id"))
    groups = stored(groups.where("group_size > 1"), "groups-of-copies")
    # Both sides are plain tables, so a group with a large share of the rows is split at run time.
    joined = recipes.join(groups, "recipe", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"), F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")
