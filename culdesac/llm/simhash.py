"""SimHash fingerprints of documents and the groups that near-equal fingerprints form."""
from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from culdesac.llm.common import map_rows, stored, text_or_empty
from culdesac.llm.components import components

#: The low bit of each of a fingerprint's two-bit segments.
_LOW_BITS = 0x5555555555555555


def fingerprint(text: bytes, shingle: int, seed: int = 42) -> int:
    """The 64-bit SimHash of ``text``: bit b is set if over half the shingle hashes set it."""
    words = text.lower().split()  # for bytes: A-Z, and the six ASCII white-space characters
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle, len(words))
    starts = [0, *(ends[: len(ends) - width] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], seed) for a, b in zip(starts, ends[width - 1 :].tolist(), strict=True)]
    return majority(np.array(hashes, dtype="<u8"))


def majority(hashes: np.ndarray) -> int:
    """The bits that over half of ``hashes`` set, counted in slices of bounded memory."""
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[i : i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.count_nonzero(bits, axis=0)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``(doc_id, fingerprint)`` of every whole text; texts without a word get zero."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(x.as_py(), shingle) for x in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.array(prints, dtype="<u8").view("<i8"))], ["doc_id", "fingerprint"])

    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_or_empty(docs).cast("binary").alias("text"))
    return map_rows(texts, rows, "doc_id long, fingerprint long")


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs ``(a, b)`` of nodes whose fingerprints differ in at most ``distance`` bits.

    ``prints`` has one row ``(node, fingerprint)`` for each distinct fingerprint.  Each is
    mapped to the popcounts of its 32 two-bit segments.  The Manhattan distance of two such points
    is at most the number of differing bits.  The 32 dimensions are cut into ``distance // 2 + 1`` grids;
    in at least one of them two linked points are the same cell or one step apart.  So
    a join on cells, where a point whose coordinates sum to an even number also
    looks into the cells one step away, meets every link.  The Manhattan distance over
    all segments then drops most candidates, and the fingerprints decide.
    """
    grids = distance // 2 + 1
    v, half = F.col("fingerprint"), F.shiftrightunsigned("fingerprint", 1)
    # A segment's count 0, 1, 2 is written 00, 01, 11, so that differing bits of two points add up to their distance.
    point = F.shiftleft(v.bitwiseAND(half).bitwiseAND(F.lit(_LOW_BITS)), 1).bitwiseOR(v.bitwiseOR(half).bitwiseAND(F.lit(_LOW_BITS)))
    points = prints.select("node", "fingerprint", point.alias("point"))
    cuts = [64 * i // grids // 2 * 2 for i in range(grids + 1)]
    spans = list(enumerate(pairwise(cuts)))
    own = [F.struct(F.lit(grid).alias("grid"), _cell(low, high).alias("cell")) for grid, (low, high) in spans]
    near = [_cells_to_look_into(grid, low, high) for grid, (low, high) in spans]
    at = points.select(F.explode(F.array(*own)).alias("at"), "*").select("at.*", F.col("node").alias("b"), F.col("fingerprint").alias("print_b"), F.col("point").alias("point_b"))
    looks = points.select(F.explode(F.flatten(F.array(*near))).alias("at"), "*").select("at.*", F.col("node").alias("a"), "fingerprint", "point")
    differing = lambda x, y: F.bit_count(F.col(x).bitwiseXOR(F.col(y)))
    lower_bound = differing("point", "point_b") <= distance
    met = (looks["grid"] == at["grid"]) & (looks["cell"] == at["cell"]) & (F.col("a") != F.col("b"))
    return looks.join(at, met & lower_bound & (differing("fingerprint", "print_b") <= distance)).select("a", "b")


def _cell(low: int, high: int) -> Column:
    """The coordinates of a point in the dimensions that bits ``low`` to ``high`` hold."""
    return F.col("point").bitwiseAND(F.lit(_signed((1 << high) - (1 << low))))


def _cells_to_look_into(grid: int, low: int, high: int) -> Column:
    """The point's own cell and, if its coordinates sum to an even number, those one step away."""
    cell = _cell(low, high)
    steps = F.transform(F.array(*[F.lit(_signed(1 << b)) for b in range(low, high)]), lambda bit: cell.bitwiseXOR(bit))
    real = F.filter(steps, lambda c: F.shiftrightunsigned(c, 1).bitwiseAND(F.bitwise_not(c)).bitwiseAND(F.lit(_LOW_BITS)) == 0)
    cells = F.when(F.bit_count(cell) % 2 == 0, F.array_append(real, cell)).otherwise(F.array(cell))
    return F.transform(cells, lambda c: F.struct(F.lit(grid).alias("grid"), c.alias("cell")))


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: documents joined through near fingerprints.

    ``component_id`` is the smallest id of a document that can be reached over fingerprints at most
    ``distance`` bits apart.  Each fingerprint takes part once, however many texts share
    it.  Null, empty and blank texts have fingerprint zero and link like any other.  Rows
    that share an id count as one document; a row without one is in a component but never names it
    (a component of such rows alone has none).  Other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    reached = components(links(nodes, distance)).withColumnRenamed("component", "reached")
    named = stored(nodes.join(reached, "node", "left").select("fingerprint", F.coalesce("reached", "node").alias("component_id")), "components")
    # Both sides are plain tables, so a fingerprint that many documents share is split at run time.
    return prints.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
