"""Choosing documents so that domains, languages and sources have given shares of the tokens."""
from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from culdesac.llm.common import numbered, stored, text_or_empty

Path = tuple[str | None, ...]
#: Documents of a leaf that are read one by one where its budget ends.
BLOCK = 1000
_END = (1 << 63) - 1


def budgets(tokens: Mapping[Path, int], weights: Mapping[Path, float], total: float, epochs: float) -> dict[Path, float]:
    """Tokens to take from each leaf of the tree of groups.

    ``tokens`` has what each leaf holds; a leaf gives it at most ``epochs`` times.  A node's
    budget goes to its children by their ``weights`` (1 if none is given).  What a
    child cannot give is shared among its siblings by weight; only what they all lack
    goes back to the level above, to the siblings of their parent.
    """
    room: dict[Path, float] = {}
    children: dict[Path, dict[Path, None]] = {}
    for leaf, held in tokens.items():
        for depth in range(len(leaf) + 1):
            room[leaf[:depth]] = room.get(leaf[:depth], 0) + held * epochs
            if depth:
                children.setdefault(leaf[: depth - 1], {})[leaf[:depth]] = None
    out: dict[Path, float] = {}
    waiting = [((), min(total, room[()]))] if room else []
    while waiting:
        node, budget = waiting.pop()
        if node not in children:
            out[node] = budget
            continue
        # The child with the least room for its weight is full first; the others share what is left.
        weight = {c: float(weights.get(c, 1)) for c in children[node]}
        left = sum(weight.values())
        for child in sorted(weight, key=lambda c: room[c] / weight[c] if weight[c] else float("inf")):
            share = min(room[child], budget * weight[child] / left) if left > 0 else min(room[child], budget)
            waiting.append((child, share))
            budget, left = budget - share, left - weight[child]
    return out


def taken_ranges(placed: DataFrame, rests: Mapping[int, int]) -> dict[int, tuple[int, list[tuple[int, int, int]]]]:
    """What each leaf takes when it is read in order and every document that still fits is taken.

    ``placed`` has ``leaf``, ``place`` and ``tokens`` of all documents, ``rests`` the tokens to take from each leaf.
    A result has the tokens left over and the ranges ``(first, until, longest)``: the leaf takes the documents from
    the place ``first`` to before ``until`` that have at most ``longest`` tokens.

    A document that is too long now stays so, as what is left only shrinks.  So each round sums the others by
    blocks, and only the block where they exceed what is left is read one by one.
    """
    spark = placed.sparkSession
    out = {leaf: (rest, []) for leaf, rest in rests.items()}
    reading = {leaf: 0 for leaf, rest in rests.items() if rest > 0}
    while reading:
        state = spark.createDataFrame([(leaf, first, out[leaf][0]) for leaf, first in reading.items()], "leaf int, first long, left long")
        fitting = placed.join(F.broadcast(state), "leaf").where("place >= first and tokens <= left").withColumn("block", F.expr(f"place div {BLOCK}"))
        sums = fitting.groupBy("leaf", "left", "block").agg(F.sum("tokens").alias("held"))
        sums = sums.withColumn("reached", F.sum("held").over(Window.partitionBy("leaf").orderBy("block")))
        over = F.min(F.when(F.col("reached") > F.col("left"), F.struct("block", (F.col("reached") - F.col("held")).alias("before"))))
        found = {r["leaf"]: r for r in sums.groupBy("leaf").agg(F.sum("held").alias("held"), over.alias("over")).collect()}
        ends = [(leaf, r["over"]["block"]) for leaf, r in found.items() if r["over"]]
        near = defaultdict(list)
        if ends:
            for r in fitting.join(F.broadcast(spark.createDataFrame(ends, "leaf int, block long")), ["leaf", "block"]).select("leaf", "place", "tokens").collect():
                near[r["leaf"]].append((r["place"], r["tokens"]))
        following = {}
        for leaf, r in found.items():
            (left, ranges), first = out[leaf], reading[leaf]
            longest = left
            if not r["over"]:
                out[leaf] = (left - r["held"], [*ranges, (first, _END, longest)])
                continue
            left -= r["over"]["before"]
            for place, tokens in sorted(near[leaf]):
                if tokens <= left:
                    left -= tokens
                elif tokens <= longest:
                    ranges.append((first, place, longest))
                    first, longest = place + 1, left
            until = (r["over"]["block"] + 1) * BLOCK
            out[leaf] = (left, [*ranges, (first, until, longest)])
            if left:
                following[leaf] = until
        reading = following
    return out


def mix(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[Path, float], total: int | None = None, epochs: int = 4, tokens: Column | None = None, seed: int = 5, keep: Sequence[str] = ("doc_id",), hand_on: bool = False) -> DataFrame:
    """How often to take each document: the columns ``keep``, those of ``levels``, ``tokens``, ``copies``.

    ``levels`` names the tree's levels from the top, such as domain, language and source, each with the column that gives a
    row's group there; null is a group of its own.  ``total`` is the tokens wanted, by default as many as there are.
    ``tokens`` counts a row's tokens, by default a quarter of its UTF-8 bytes and at least 1, also for null and empty texts.

    A leaf whose budget exceeds what it holds is taken whole as often as it fits; then each leaf is read in a
    seeded random order, and every document that fits what is left of its budget is taken.  A leaf can still lack
    tokens if the documents left are too long.  With ``hand_on`` its siblings share what it lacks, if that is at least an
    average document of the leaf, and so may exceed their own budgets; without it no leaf does.
    Every row gets a result, 0 copies included.
    """
    spark, names = docs.sparkSession, list(levels)
    tokens = F.greatest(F.lit(1), F.ceil(F.octet_length(text_or_empty(docs)) / 4)).cast("long") if tokens is None else tokens
    rows = docs.select(*keep, *[c.cast("string").alias(f"level_{i}") for i, c in enumerate(levels.values())], tokens.alias("tokens"), F.xxhash64(F.lit(seed), docs["text"]).alias("mark"))
    rows = stored(rows, "mixing-rows")
    at = [f"level_{i}" for i in range(len(names))]
    groups = [(tuple(r[:-2]), r[-2], r[-1]) for r in rows.groupBy(*at).agg(F.sum("tokens"), F.count("*")).collect()]
    leaves = spark.createDataFrame([(*leaf, i, n) for i, (leaf, _, n) in enumerate(groups)], ", ".join([*[f"leaf_{i} string" for i in range(len(names))], "leaf int, size long"]))
    known = rows.join(F.broadcast(leaves), [rows[c].eqNullSafe(leaves[f"leaf_{i}"]) for i, c in enumerate(at)]).select(*rows.columns, "leaf", "size")
    # Rows that are alike get their places once, so that every later step sees the same ones.
    placed = stored(numbered(known, ["leaf"], ["mark", *keep], "place", F.col("size")).drop("mark", "size"), "mixing-places")

    held = {leaf: h for leaf, h, _ in groups}
    room = {leaf: h * epochs for leaf, h in held.items()}
    total = sum(held.values()) if total is None else total
    taken: dict[int, tuple[int, list[tuple[int, int, int]]]] = {}
    asked: dict[int, int] = {}
    while True:
        wanted = {leaf: int(round(budget, 3)) for leaf, budget in budgets(room, weights, total, 1).items()}
        rests = {i: wanted[leaf] % h for i, (leaf, h, _) in enumerate(groups)}
        taken |= taken_ranges(placed, {i: rest for i, rest in rests.items() if asked.get(i) != rest})
        asked = rests
        # Of siblings that are short, the one that lacks most passes it on first; the others may have a use for it.
        short: dict[Path, tuple[int, Path]] = {}
        for i, (leaf, h, n) in enumerate(groups):
            if hand_on and taken[i][0] * n >= h:
                short[leaf[:-1]] = max(short.get(leaf[:-1], (0, leaf)), (taken[i][0], leaf), key=lambda x: x[0])
        if not short:
            break
        for lack, leaf in short.values():
            room[leaf] = wanted[leaf] - lack
    plan = [(i, wanted[leaf] // h, taken[i][1]) for i, (leaf, h, _) in enumerate(groups)]
    plan = spark.createDataFrame(plan, "leaf int, whole int, ranges array<struct<first: long, until: long, longest: long>>")
    fits = F.exists("ranges", lambda r: (F.col("place") >= r["first"]) & (F.col("place") < r["until"]) & (F.col("tokens") <= r["longest"]))
    copies = F.col("whole") + fits.cast("int")
    return placed.join(F.broadcast(plan), "leaf").select(*keep, *[F.col(c).alias(n) for c, n in zip(at, names, strict=True)], "tokens", copies.alias("copies"))
