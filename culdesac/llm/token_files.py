"""Tokenized documents as ORC files, in ascending order of document id.

ORC suits token ids: lists of small integers are stored with run-length encoding, each
stripe can be read by a task of its own, and row indexes with Bloom filters on the
document id let a reader skip the stripes and row groups without a wanted document.
"""
from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from culdesac.llm.common import map_rows, text_or_empty
from culdesac.llm.tokens import TokenizerFile

FILE_SCHEMA = "doc_id long, block int, block_start long, n_tokens int, ids array<int>"


def write_token_files(docs: DataFrame, tokenizer: TokenizerFile, end_id: int, path: str, blocks: int | None = None) -> None:
    """Encode each whole text, append ``end_id`` and write the ids to ORC files at ``path``.

    Documents are dealt into ranges of ascending ``doc_id``, one file each; rows without
    an id come first, and rows that share an id follow one another by text.  Each row
    also has its range (``block``), the ids before it there (``block_start``) and their number.  A null
    text is an empty one: it has the end id only.  Other columns are ignored.
    """
    blocks = blocks or max(1, docs.sparkSession.sparkContext.defaultParallelism, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, block, before = tokenizer.encoder(), TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            ids = [x + end for x in map(encoder.encode, batch["text"].to_pylist())]
            bounds = np.cumsum([0, *[len(x) // 4 for x in ids]])
            values = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.full(len(ids), block, np.int32)), pa.array(bounds[:-1] + before), pa.array(np.diff(bounds).astype(np.int32)), lists],
                ["doc_id", "block", "block_start", "n_tokens", "ids"],
            )
            before += int(bounds[-1])

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_or_empty(docs).alias("text"))
    ordered = rows.repartitionByRange(blocks, "doc_id").sortWithinPartitions("doc_id", "text")
    written = map_rows(ordered, encode, FILE_SCHEMA).write
    written.option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01").option("orc.row.index.stride", "1000").orc(path)


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The rows of token files; with ``doc_ids``, only stripes that may hold them are read."""
    rows = spark.read.schema(FILE_SCHEMA).orc(path)
    return rows if doc_ids is None else rows.where(F.col("doc_id").isin(doc_ids))


def token_index(files: DataFrame) -> DataFrame:
    """Per document of the files: where its ids start in the whole sequence, their count and CRC-32."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["ids"]
            bounds, values = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            sums = [zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["block"], batch["block_start"], pa.array(np.diff(bounds).astype(np.int64)), pa.array(sums, pa.int64())],
                ["doc_id", "block", "block_start", "n_tokens", "ids_crc32"],
            )

    rows = map_rows(files, digest, "doc_id long, block int, block_start long, n_tokens long, ids_crc32 long")
    # One row for each file: its size, then the sizes of the files before it.
    ends = files.groupBy("block").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    starts = ends.select("block", F.coalesce(before, F.lit(0)).alias("before"))
    return rows.join(F.broadcast(starts), "block").select(
        "doc_id", (F.col("before") + F.col("block_start")).alias("start"), "n_tokens", "ids_crc32"
    )
