"""A uniform random shuffle of documents into shards of equal row counts.

Shuffling rows one by one through the network gives shards of random sizes.  Here a
matrix is drawn first that says how many rows of each partition go to each shard: row
and column sums are exact, and its distribution is that of a uniform shuffle (multivariate
hypergeometric).  Partitions permute their rows, send them as the matrix says, and shards permute
what they get.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from culdesac.llm.common import numbered, stored, text_or_empty


def _uniform(*of: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*of), 11) / F.lit(float(1 << 53))


def hypergeometric(rows: Column, marked: Column, drawn: Column, u: Column) -> Column:
    """How many of ``drawn`` rows out of ``rows`` are among the ``marked`` ones, for a uniform ``u``.

    Inverts the distribution by summing its terms from ten deviations below the mean to ten above it; what lies beyond
    is less than the rounding of a double.
    """
    n, k, d = (x.cast("double") for x in (rows, marked, drawn))
    mean = d * k / F.greatest(n, F.lit(1.0))
    deviation = F.sqrt(mean * F.greatest(n - k, F.lit(0.0)) / F.greatest(n, F.lit(1.0)) * F.greatest(n - d, F.lit(0.0)) / F.greatest(n - 1, F.lit(1.0)))
    low = F.greatest(F.lit(0.0), d + k - n, F.floor(mean - 10 * deviation - 10)).cast("long")
    high = F.least(d, k, F.ceil(mean + 10 * deviation + 10)).cast("long")
    def after(weight: Column, x: Column) -> Column:
        return weight * (k - x) * (d - x) / ((x + 1) * (n - k - d + x + 1))

    terms = F.sequence(low, F.greatest(low, high))
    first = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum"))
    total = F.aggregate(terms, first, lambda s, x: F.struct(_safe(after, s["weight"], x, high).alias("weight"), (s["sum"] + s["weight"]).alias("sum")), lambda s: s["sum"])
    start = F.struct(F.lit(1.0).alias("weight"), (u * total).alias("left"), low.alias("at"))
    return F.aggregate(
        terms, start,
        lambda s, x: F.struct(_safe(after, s["weight"], x, high).alias("weight"), (s["left"] - s["weight"]).alias("left"), F.when(s["left"] >= 0, x).otherwise(s["at"]).alias("at")),
        lambda s: s["at"],
    )


def _safe(after, weight: Column, x: Column, high: Column) -> Column:
    return F.when(x < high, after(weight, x)).otherwise(F.lit(0.0))


def _left_half(node: Column, quotas: Column, rows: Column, drawn: Column, seed: int) -> Column:
    """How many rows for each shard come from the left half of a node's partitions."""
    start = F.struct(rows.alias("rows"), drawn.alias("drawn"), F.array().cast("array<long>").alias("taken"))

    def step(s: Column, quota: Column) -> Column:
        taken = hypergeometric(s["rows"], quota, s["drawn"], _uniform(F.lit(seed), node, F.size(s["taken"])))
        return F.struct((s["rows"] - quota).alias("rows"), (s["drawn"] - taken).alias("drawn"), F.array_append(s["taken"], taken).alias("taken"))

    return F.aggregate(quotas, start, step, lambda s: s["taken"])


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, b: a + b)


def communication_matrix(sizes: DataFrame, blocks: int, shards: int, seed: int) -> DataFrame:
    """``(block, counts)``: rows that each block sends to each shard.

    ``sizes`` has ``(block, n)``.  The blocks are halved again and again; each time the
    rows of a node's shards are divided between its halves.  Nodes are rows of a table, dealt
    out anew every third level, so draws run side by side.
    """
    ordered = sizes.agg(F.array_sort(F.collect_list(F.struct("block", "n"))).alias("blocks"))
    rows = _total(F.col("blocks")["n"])
    nodes = ordered.select("blocks", F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.floor((rows + shards - 1 - s) / F.lit(float(shards)))).alias("quotas"), F.lit(1).cast("long").alias("node"))
    tasks = 4 * sizes.sparkSession.sparkContext.defaultParallelism
    for level in range((blocks - 1).bit_length()):
        if level and level % 3 == 0:
            nodes = nodes.repartitionById(min(1 << level, tasks), F.col("node").cast("int"))
        half = F.ceil(F.size("blocks") / 2).cast("int")
        nodes = nodes.withColumns({"left": F.slice("blocks", F.lit(1), half), "right": F.slice("blocks", half + 1, F.size("blocks"))})
        taken = _left_half(F.col("node"), F.col("quotas"), _total(F.col("blocks")["n"]), _total(F.col("left")["n"]), seed)
        nodes = nodes.withColumn("taken", taken)
        rest = F.zip_with("quotas", "taken", lambda a, b: a - b)
        halves = F.array(
            F.struct(F.col("left").alias("blocks"), F.col("taken").alias("quotas"), (F.col("node") * 2).alias("node")),
            F.struct(F.col("right").alias("blocks"), rest.alias("quotas"), (F.col("node") * 2 + 1).alias("node")),
        )
        nodes = nodes.select(F.explode(halves).alias("half")).select("half.*").where(F.size("blocks") > 0)
    return nodes.select(F.col("blocks")[0]["block"].alias("block"), F.col("quotas").alias("counts"))


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 17) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)``: a place for every row.

    Every shuffle of the rows is equally likely, and row counts of shards differ by one at most.
    ``slot`` numbers a shard's rows from 0.  ``size`` is the text's UTF-8 bytes plus 16; a null text has
    none.  Rows without an id, repeated rows and equal texts are placed like any others.
    Other columns are ignored.
    """
    text = text_or_empty(docs)
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    place = F.monotonically_increasing_id()  # the partition, then the row's place in it
    permuted = rows.withColumn("order", F.xxhash64(F.lit(seed), "doc_id", "text_crc32")).sortWithinPartitions("order", "doc_id", "text_crc32")
    permuted = stored(permuted.select("doc_id", "size", "text_crc32", F.shiftright(place, 33).alias("block"), place.bitwiseAND(F.lit((1 << 33) - 1)).alias("at")), "permuted")
    sizes = permuted.groupBy("block").agg(F.count("*").alias("n"))
    blocks, n = sizes.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    matrix = stored(communication_matrix(sizes, blocks, shards, seed), "communication-matrix")
    # The first rows of a block go to shard 0, those after them to shard 1, and so on.
    shard = F.aggregate("counts", F.struct(F.col("at").alias("left"), F.lit(0).alias("shard")), lambda s, c: F.struct((s["left"] - c).alias("left"), (s["shard"] + (s["left"] >= c).cast("int") * (s["left"] >= 0).cast("int")).alias("shard")), lambda s: s["shard"])
    sent = permuted.join(matrix, "block").select("doc_id", "size", "text_crc32", shard.alias("shard"))
    return numbered(sent, ["shard"], ["doc_id", "text_crc32"], "slot", F.lit(n // shards + 1))
