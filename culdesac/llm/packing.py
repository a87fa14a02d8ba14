"""Packing tokenized documents into sequences of a fixed length by best fit."""
from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from culdesac.llm.common import map_rows, numbered, stored, text_or_empty
from culdesac.llm.tokens import TokenizerFile


def pieces(docs: DataFrame, tokenizer: TokenizerFile, end_id: int, capacity: int) -> DataFrame:
    """Each document's ids with ``end_id`` after them, cut only if longer than ``capacity``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, wide = tokenizer.encoder(), np.array([end_id], dtype="<u4").tobytes(), 4 * capacity
        for batch in batches:
            out = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), map(encoder.encode, batch["text"].to_pylist()), strict=True):
                ids += end
                out += [(doc_id, at // wide, at // 4, len(part := ids[at : at + wide]) // 4, zlib.crc32(part)) for at in range(0, len(ids), wide)]
            columns = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_or_empty(docs).alias("text"))
    return map_rows(texts, rows, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for runs of equally long pieces, longest first, each in the tightest gap.

    ``lengths`` counts the pieces of each length.  A result ``(length, rank, n, sequence, each, offset)``
    puts the n pieces of that length from that rank on into consecutive sequences,
    ``each`` to a sequence, from ``offset`` on.

    Every superstep takes all pieces of one length at once.  A sweep finds the run of gaps that
    follows that length; ranks settle which piece gets which gap; then the gaps that were used move
    to their new size.  Runs of equal gaps stay together, so the work depends on the
    number of distinct sizes and not on the number of documents.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # size: runs of sequences (first, n)
    sizes: list[int] = []
    out, opened = [], 0

    def add(size: int, first: int, n: int) -> None:
        if size and n:
            if not gaps[size]:
                insort(sizes, size)
            gaps[size].append((first, n))

    for length in sorted(lengths, reverse=True):
        rank, left = 0, lengths[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                fresh = -(-left // (capacity // length))
                add(capacity, opened, fresh)
                opened += fresh
                continue
            size = sizes[at]
            first, n = gaps[size].pop()
            if not gaps[size]:
                sizes.pop(at)
            each = min(size // length, left)
            used = min(n, left // each)
            out.append((length, rank, used * each, first, each, capacity - size))
            rank, left = rank + used * each, left - used * each
            add(size, first + used, n - used)
            add(size - each * length, first, used)
    return out


def pack(docs: DataFrame, tokenizer: TokenizerFile, end_id: int, capacity: int = 4096) -> DataFrame:
    """Put all documents into as few sequences of at most ``capacity`` tokens as best fit can.

    Returns ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)`` for each piece.
    Only documents longer than a sequence are cut.  Null and empty texts have the end
    id alone and are packed like others; so are rows without an id or with a repeated one.
    Other columns are ignored.

    Pieces of one length are alike to best fit.  So the driver gets one count for each
    length, at most ``capacity`` of them, and matches whole runs of pieces to runs of gaps.  Tasks then
    number the pieces of each length and look up their places by that number.
    """
    spark = docs.sparkSession
    cut = stored(pieces(docs, tokenizer, end_id, capacity), "pieces")
    lengths = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    alike = F.broadcast(spark.createDataFrame(list(lengths.items()), "length long, alike long"))  # at most ``capacity`` rows
    ranked = numbered(cut.join(alike, "length"), ["length"], ["doc_id", "piece", "ids_crc32"], "rank", F.col("alike"))
    runs = spark.createDataFrame(best_fit(lengths, capacity), "length long, rank long, n long, sequence long, each long, offset long")
    # Long runs are cut so that no task lists the places of more than a million pieces.
    some = F.lit(1_000_000) - F.lit(1_000_000) % F.col("each")
    parts = runs.withColumn("from", F.explode(F.sequence(F.lit(0), F.greatest(F.col("n") - 1, F.lit(0)), some))).repartition("length", "rank", "from")
    at = parts.withColumn("i", F.explode(F.sequence("from", F.least(F.col("from") + some, "n") - 1)))
    places = at.select("length", (F.col("rank") + F.col("i")).alias("rank"), (F.col("sequence") + F.expr("i div each")).alias("sequence_id"), (F.col("offset") + F.col("i") % F.col("each") * F.col("length")).alias("offset"))
    return ranked.join(places, ["length", "rank"]).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
