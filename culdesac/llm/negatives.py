"""Hard negatives: vectors of other labels that are almost as close to an anchor as its positives."""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from culdesac.llm.common import stored
from culdesac.llm.cover_tree import CoverTree
from culdesac.llm.vectors import matrix, whole_vectors

#: Components held by one tree at most, which bounds the memory of a task.
COMPONENTS_PER_TREE = 8 << 20
#: Windows searched at once.
_AT_ONCE = 4096
_FOUND = "anchor long, positive int, vec_id long, score long"


def _search(vectors: DataFrame, anchors: DataFrame, trees: int, k: int, same_label: bool) -> DataFrame:
    """``(anchor, positive, vec_id, score)``: the ``k`` best vectors for each window of each anchor.

    ``anchors`` has the columns of ``vectors`` and ``windows``, an array of the lowest and highest score allowed.  Vectors are dealt to
    trees, and each tree answers all anchors, which pass through its task in batches.
    """
    dealt = vectors.select(F.pmod(F.xxhash64("row"), F.lit(trees)).cast("int").alias("tree"), F.lit(None).cast("array<struct<low:double,high:double>>").alias("windows"), "row", "vec_id", "label", "x")
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"), "windows", "row", "vec_id", "label", "x")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tree, current = [], None, None
        for batch in batches:
            keys = batch["tree"].to_numpy()
            for some in np.split(np.arange(len(keys)), np.flatnonzero(np.diff(keys)) + 1):
                if not len(some):
                    continue
                part = batch.slice(some[0], len(some))
                if keys[some[0]] != current:
                    held, tree, current = [], None, keys[some[0]]
                asks = part["windows"].is_valid()
                held.append(part.filter(pa.compute.invert(asks)))
                part = part.filter(asks)
                if part.num_rows and tree is None:
                    tree = _Block(pa.Table.from_batches(held))
                for start in range(0, part.num_rows, _AT_ONCE):
                    yield tree.answer(part.slice(start, _AT_ONCE), k, same_label)

    both = dealt.union(asked).repartitionById(trees, "tree").sortWithinPartitions("tree", F.col("windows").isNotNull())
    found = both.mapInArrow(rows, _FOUND)
    best = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


class _Block:
    """The vectors of one tree with their labels and ids."""

    def __init__(self, table: pa.Table) -> None:
        self.size = max(table["x"].combine_chunks().value_lengths().to_pylist(), default=0)
        self.row, self.vec_id, self.label = (table[c].to_numpy() for c in ("row", "vec_id", "label"))
        self.tree = CoverTree(matrix(table["x"], self.size)) if table.num_rows else None

    def answer(self, anchors: pa.RecordBatch, k: int, same_label: bool) -> pa.RecordBatch:
        owner = np.repeat(np.arange(anchors.num_rows), anchors["windows"].value_lengths().to_numpy())
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        windows = anchors["windows"].flatten()
        low, high = (windows.field(i).to_numpy() for i in (0, 1))
        row, label = (anchors[c].to_numpy()[owner] for c in ("row", "label"))

        def fits(asking: np.ndarray, members: np.ndarray) -> np.ndarray:
            return ((label[asking, None] == self.label[members]) == same_label) & (row[asking, None] != self.row[members])

        query, vector, score = (np.zeros(0, np.int64),) * 3
        if self.tree and len(owner):
            query, vector, score = self.tree.search(matrix(anchors["x"], self.size)[owner], low, high, k, fits, self.vec_id)
        return pa.RecordBatch.from_arrays(
            [pa.array(row[query]), pa.array(place[query].astype(np.int32)), pa.array(self.vec_id[vector]), pa.array(score.astype(np.int64))],
            ["anchor", "positive", "vec_id", "score"],
        )


def hard_negatives(table: DataFrame, vector: str, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """``(anchor_id, positive_id, positive_rank, rank, negative_id, positive_score, negative_score)``.

    ``table`` has ``(vec_id, label)`` and the column ``vector``.  Components count as ``floor(256 * component)``, and scores are inner products.
    The positives of an anchor are its ``positives`` best other rows of the same label; each gets the ``negatives`` best rows of other labels
    whose score is ``low`` to ``high`` percent of its own.  Of equal scores the smaller id comes first.  Rows
    without an id, label or vector and those with a null, non-finite or huge component take no part.  A repeated row is another row.
    Vectors of different lengths are compared as if the shorter one ended in zeros.
    """
    usable = table.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    named = usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), vector)
    whole = whole_vectors(named, vector, ["vec_id", "label", "is_anchor"])
    vectors = stored(whole.withColumn("row", F.monotonically_increasing_id()), "whole-vectors")
    components = vectors.agg(F.sum(F.size("x"))).first()[0] or 0
    trees = max(components // COMPONENTS_PER_TREE + 1, table.sparkSession.sparkContext.defaultParallelism)

    def window(least: Column, most: Column) -> Column:
        return F.struct(least.cast("double").alias("low"), most.cast("double").alias("high"))

    anchors = vectors.where("is_anchor")
    everything = F.array(window(F.lit(float("-inf")), F.lit(float("inf"))))
    near = stored(_search(vectors, anchors.withColumn("windows", everything), trees, positives, same_label=True), "positives")
    of_anchor = near.groupBy(F.col("anchor").alias("row")).agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("near"))
    # Bounds are whole numbers: 100 * negative is at least low * positive and at most high * positive.
    windows = F.transform("near", lambda p: window(F.ceil(p["score"] * low / 100), F.floor(p["score"] * high / 100)))
    asked = anchors.join(of_anchor, "row").withColumn("windows", windows)
    found = _search(vectors, asked, trees, negatives, same_label=False).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
    positive = near.select("anchor", (F.col("rank") - 1).alias("positive"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    names = anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"))
    return found.join(positive, ["anchor", "positive"]).join(names, "anchor").select(
        "anchor_id", "positive_id", (F.col("positive") + 1).alias("positive_rank"), "rank", "negative_id", "positive_score", "negative_score"
    )
