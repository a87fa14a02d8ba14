"""Fingerprints whose likeness estimates the weighted Jaccard similarity of texts.

Consistent weighted sampling: for each of a fingerprint's places, every term of a text draws a number from
gamma variables that depend on the term alone and on the logarithm of its weight, rounded by a random step.  The
smallest one is kept.  Two texts keep the same number with a probability equal to the sum of the smaller
weights of their terms over the sum of the larger ones.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from culdesac.llm.common import text_or_empty

#: Stands for a missing document id while rows are in order.
_NO_ID = -(1 << 63)


def sample(word: Column, weight: Column, place: int) -> Column:
    """What the term with the hash ``word`` draws for a place of the fingerprint, at the logarithm ``weight``."""
    def uniform(which: int) -> Column:
        return (F.shiftrightunsigned(F.xxhash64(word, F.lit(place), F.lit(which)), 11) + 1) / F.lit(float((1 << 53) + 1))

    step, shift, level = -F.log(uniform(0) * uniform(1)), uniform(2), F.log(-F.log(uniform(3) * uniform(4)))
    return level - step * (F.floor(weight / step + shift) - shift + 1)


def _samples(texts: DataFrame, key: list[str], places: int) -> DataFrame:
    """``(*key, samples)`` for each text with a word; ``texts`` must be partitioned by part of the key."""
    words = texts.select(*key, F.explode(F.split("text", "[\\x20\\x09-\\x0D]+")).alias("word")).where("word <> ''")
    weights = words.groupBy(*key, F.xxhash64("word").alias("term")).agg(F.log(F.count("*")).alias("weight"))
    least = [F.min(sample(F.col("term"), F.col("weight"), i)).alias(f"s{i}") for i in range(places)]
    return weights.groupBy(*key).agg(*least).select(*key, F.array(*[f"s{i}" for i in range(places)]).alias("samples"))


def likeness(a: Column, b: Column) -> Column:
    """The share of places where two fingerprints agree; texts without words are alike."""
    agree = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + x)
    return F.when(a.isNull() & b.isNull(), 1.0).when(a.isNull() | b.isNull(), 0.0).otherwise(agree / F.size(a))


def written(samples: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each place, none for a text without words."""
    digits = F.transform(samples, lambda x: F.lpad(F.hex(F.shiftrightunsigned(F.xxhash64(x), 32)), 8, "0"))
    return F.coalesce(F.lower(F.concat_ws("", digits)), F.lit(""))


def neighbour_fingerprints(docs: DataFrame, places: int = 32, part: float = 0.25) -> DataFrame:
    """Fingerprint every text, and a copy of it whose end is replaced by the start of the next text.

    Returns ``(doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next)``: how alike a
    text is to its edited copy and to the next text.  The last ``part`` of the characters gives way to as many of the next text, by
    ascending ``doc_id``; after the last comes the first.  Null texts are empty.  Rows without an id come first; rows that
    share an id follow one another by a hash of their texts.  Other columns are ignored.

    Texts move once, to ranges of ids; the first row of each range is also sent to the range before it, so that each
    row's successor is at hand.
    """
    key = F.coalesce(docs["doc_id"].cast("long"), F.lit(_NO_ID))
    rows = docs.select(key.alias("id"), text_or_empty(docs).alias("text"))
    n, first = rows.agg(F.count("*"), F.min("id")).first()
    ranges = min(4096, n // 500 + 1)
    cuts = rows.agg(F.percentile_approx("id", [i / ranges for i in range(1, ranges)], F.lit(40_000))).first()[0] if ranges > 1 else []
    starts = sorted({x for x in cuts or [] if x > (first or 0)})
    bounds = F.array(*[F.lit(x) for x in starts]).cast("array<long>")
    own = F.size(F.filter(bounds, lambda x: x <= F.col("id")))
    guest = lambda where, kind: F.struct(where.alias("range"), F.lit(kind).alias("guest"))
    sent = F.array_compact(F.array(guest(own, 0), F.when(F.array_contains(bounds, F.col("id")), guest(own - 1, 1)), F.when(F.col("id") == F.lit(first), guest(F.lit(len(starts)), 2))))
    order = Window.partitionBy("range").orderBy("guest", "id", F.xxhash64("text"), "text")
    # A task for about every range keeps the words that it counts in memory.
    dealt = rows.select("*", F.explode(sent).alias("sent")).select("sent.*", "id", "text").repartition(len(starts) + 1, "range")
    following = F.coalesce(F.lead("text").over(order), F.lit(""))
    dealt = dealt.select("range", "guest", "id", "text", following.alias("following"), F.row_number().over(order).alias("row"))
    length = F.char_length("text")
    given = F.floor(length * F.lit(part)).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - given), F.substring("following", F.lit(1), given))
    dealt = dealt.select("range", "guest", "row", "id", length.cast("long").alias("n_chars"), "text", edited.alias("edited_text"))
    # Both uses of ``dealt`` need the same columns below its window, so Spark moves the texts once.
    both = dealt.select("range", "row", F.explode(F.array(F.struct(F.lit(0).alias("edit"), "text"), F.struct(F.lit(1).alias("edit"), F.col("edited_text").alias("text")))).alias("x")).select("range", "row", "x.*")
    samples = _samples(both, ["range", "row", "edit"], places)
    pairs = samples.groupBy("range", "row").agg(*[F.max(F.when(F.col("edit") == i, F.struct("samples")))["samples"].alias(c) for i, c in enumerate(("own", "edited"))])
    about = dealt.select("range", "guest", "row", "id", "n_chars", F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"))
    found = about.join(pairs, ["range", "row"], "left")
    ahead = F.lead("own").over(Window.partitionBy("range").orderBy("row"))
    found = found.withColumn("next", ahead).where("guest = 0")
    return found.select(F.nullif("id", F.lit(_NO_ID)).alias("doc_id"), "n_chars", "edited_sha256", written(F.col("own")).alias("fingerprint"), written(F.col("edited")).alias("edited_fingerprint"), likeness(F.col("own"), F.col("edited")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"))
