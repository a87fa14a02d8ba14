"""Passages that occur more than once in a corpus, found by doubling the length of windows."""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from culdesac.llm.common import map_rows, stored, text_or_empty
from culdesac.llm.windows import halvings, window_names

#: Length of the names of parts.  Shorter ones move less, but more windows are looked at again.
PART_BITS = 48
#: Words of a text whose windows are named at once.
_WORDS_AT_ONCE = 1 << 20


def _packed(docs: DataFrame) -> DataFrame:
    """Compressed texts, which are moved to their candidates in that form."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([press.compress(x.as_py()) for x in batch["text"]], pa.binary())], ["doc_id", "packed"])

    return map_rows(docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_or_empty(docs).cast("binary").alias("text")), rows, "doc_id long, packed binary")


def _unpack(packed: pa.Scalar) -> bytes:
    return zstandard.decompress(packed.as_py())


def _runs(packed: list[int]) -> Iterator[tuple[int, int]]:
    return (divmod(run, 1 << 32) for run in packed)


def _names(words: list[bytes], length: int, seed: int) -> np.ndarray:
    return window_names(np.array([xxhash.xxh3_64_intdigest(w, seed) for w in words], dtype=np.uint64), length)


def _windows(words: list[bytes], window: int, length: int, open_at: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(names, seconds, first, n)``: for runs of windows, the two names of the part of ``length`` words they share.

    Each window of ``window`` words is known by one part of it, the one with the smallest name, which is
    the same wherever the window occurs.  Neighbours mostly share that part, so one row stands for a run of them.
    """
    reach = window - length + 1
    for begin in range(0, len(words) - window + 1, _WORDS_AT_ONCE):
        some = words[begin : begin + _WORDS_AT_ONCE + window - 1]
        names = _names(some, length, seed=0)
        seconds = _names(some, length, seed=1) if length == window else np.zeros_like(names)
        at = np.arange(len(some) - window + 1)
        part = at + np.lib.stride_tricks.sliding_window_view(names, reach).argmin(axis=1) if reach > 1 else at
        if open_at is not None:
            at = at[open_at[begin + at]]
            part = part[at]
        if len(at):
            new = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]) | (at[1:] != at[:-1] + 1)])
            yield names[part[new]], seconds[part[new]], at[new] + begin, np.diff(np.r_[new, len(at)])


def _parts(texts: DataFrame, window: int, length: int, name_bits: int) -> DataFrame:
    """``(doc_id, name, second, run)`` for the windows still open in each text.

    ``run`` is the first of some neighbouring windows times 2**32, plus how many they are.
    """
    has_open = "open" in texts.columns

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            runs = batch["open"].to_pylist() if has_open else [None] * batch.num_rows
            for doc_id, text, own in zip(batch["doc_id"].to_pylist(), batch["packed" if has_open else "text"], runs, strict=True):
                words = (_unpack(text) if has_open else text.as_py()).split()
                if len(words) < window:
                    continue
                open_at = None
                if own is not None:
                    open_at = np.zeros(len(words), bool)
                    for first, n in _runs(own):
                        open_at[first : first + n] = True
                for part in _windows(words, window, length, open_at):
                    found.append(part)
                    ids.append(pa.repeat(pa.scalar(doc_id, pa.int64()), len(part[0])))
            if found:
                names, seconds, first, n = (np.concatenate(x) for x in zip(*found, strict=True))
                names = names >> np.uint64(64 - name_bits)
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays(ids), pa.array(names.view(np.int64)), pa.array((seconds >> np.uint64(32)).astype(np.uint32).view(np.int32)), pa.array(first << 32 | n)], ["doc_id", "name", "second", "run"]
                )

    parts = map_rows(texts, rows, "doc_id long, name long, second int, run long")
    return parts if length == window else parts.drop("second")


def _matched(parts: DataFrame, repeated: DataFrame, whole: bool) -> DataFrame:
    """``(doc_id, run)`` of the parts whose names are repeated.

    Whole windows each have a run of their own, so while rows are moved, the second name stands where the run's length was.
    """
    if not whole:
        return parts.join(repeated, "name").select("doc_id", "run")
    low_half = F.lit((1 << 32) - 1)
    places = parts.select("doc_id", "name", (F.col("run") - 1 + F.col("second").bitwiseAND(low_half)).alias("place"))
    wanted = repeated.select("name", F.col("second").bitwiseAND(low_half).alias("low"))
    same = (places["name"] == wanted["name"]) & (places["place"].bitwiseAND(low_half) == wanted["low"])
    return places.join(wanted, same).select("doc_id", (F.col("place") - F.col("low") + 1).alias("run"))


def repeated_windows(docs: DataFrame, window: int, shortest: int = 18, name_bits: int = 64) -> DataFrame:
    """``(doc_id, open)``: runs of windows of ``window`` words that also start elsewhere.

    Starts with parts of at least ``shortest`` words.  Only windows whose part is repeated are looked at again with parts
    of twice that length, and so on up to the whole window or until none is left.
    Each level reads the texts that still have candidates.  Counting combines before the shuffle,
    and names go back to their windows by a join of plain tables, where Spark splits
    frequent ones.  Parts are known by names of 48 bits; should two share one, they are only looked at again.
    Whole windows have names of 64 bits and second ones of 32, drawn with another seed; among 10**13 windows, a clash of both has a chance of 1 in 1000.  ``name_bits`` shortens the first names.
    """
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_or_empty(docs).cast("binary").alias("text"))
    lengths = halvings(window, shortest)
    for length in lengths:
        parts = stored(_parts(texts, window, length, name_bits if length == window else min(name_bits, PART_BITS)), f"parts-of-{length}-words", "zstd")
        names = ["name", "second"] if length == window else ["name"]
        repeated = stored(parts.groupBy(*names).count().where("count > 1").select(*names), "repeated-parts")
        runs = _matched(parts, repeated, length == window).groupBy("doc_id").agg(F.collect_list("run").alias("open"))
        if length < window:
            packed = _packed(docs)
            texts = packed.join(runs, packed["doc_id"].eqNullSafe(runs["doc_id"])).select(packed["doc_id"], "packed", "open")
    return runs


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """``(doc_id, n_words, n_removed, text)``: texts without the words of repeated passages.

    A word goes if it lies in ``window`` consecutive words of its text that occur a second time anywhere, in the
    same text too; every occurrence goes.  Words are what stands between the characters ``[\\x20\\x09-\\x0D]``, and those
    kept are joined by single spaces.  Null, empty and short texts lose nothing.  Rows
    that share an id lose words at the places where any of them has a repeated passage.
    Other columns are ignored.
    """
    packed, repeated = _packed(docs), repeated_windows(docs, window)
    both = packed.join(repeated, packed["doc_id"].eqNullSafe(repeated["doc_id"]), "left").select(packed["doc_id"], "packed", "open")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, kept = [], []
            for text, runs in zip(batch["packed"], batch["open"].to_pylist(), strict=True):
                words = _unpack(text).split()
                if runs:
                    edges = np.zeros(len(words) + 1, np.int64)
                    for first, n in _runs(runs):
                        if first < len(words):
                            edges[first] += 1
                            edges[min(first + n + window - 1, len(words))] -= 1
                    stay = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
                    counts.append((len(words), len(words) - len(stay)))
                    words = [words[i] for i in stay.tolist()]
                else:
                    counts.append((len(words), 0))
                kept.append(b" ".join(words))
            n, removed = zip(*counts, strict=True)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return map_rows(both, rows, "doc_id long, n_words long, n_removed long, text string")
