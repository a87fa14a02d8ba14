"""The audit trail of the log: every revision of every entry and what it changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Fields whose changes are listed, in the order of the list.
TRACKED = ("agent", "approach", "created_at", "path", "reason", "repo", "task_id", "turns_wasted", "version")


def entry_history(log: DataFrame) -> DataFrame:
    """``(id, revision, segment, line_no, event, changed, resolved)`` for every line that
    isn't rejected.

    ``revision`` counts an id's lines from 1 in log order.  ``event`` is ``created`` for
    its first entry line, ``rewritten`` for later ones and ``resolved`` for markers.
    ``changed`` names the fields that differ from the entry line before; ``resolved`` is
    the entry's state after the line, NULL while there is no entry line.

    An id may have a large share of all lines.  So its lines are numbered and compared within
    each segment, and only one row per id and segment carries the count, the last entry
    line and the markers on to later segments.  ``log`` is read twice.
    """
    is_entry = F.col("kind") == "entry"
    rows = log.where(F.col("kind") != "rejected").select(
        "id", "segment", "line_no", is_entry.alias("is_entry"),
        F.when(is_entry, F.struct(*TRACKED, F.coalesce("resolved", F.lit(False)).alias("resolved"))).alias("entry"),
    )
    of_segment = rows.groupBy("id", "segment").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max_by("entry", F.when(F.col("is_entry"), F.col("line_no"))).alias("entry"),
        F.max(~F.col("is_entry")).alias("marked"),
    )
    earlier = Window.partitionBy("id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    carried = of_segment.select(
        "id", "segment",
        F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("lines_before"),
        F.last("entry", ignorenulls=True).over(earlier).alias("entry_before"),
        F.coalesce(F.max("marked").over(earlier), F.lit(False)).alias("marked_before"),
    )
    inside = Window.partitionBy("id", "segment").orderBy("line_no")
    above = inside.rowsBetween(Window.unboundedPreceding, -1)
    numbered = rows.select(
        "*", F.row_number().over(inside).alias("n"),
        F.last("entry", ignorenulls=True).over(above).alias("entry_above"),
        F.max(~F.col("is_entry")).over(inside).alias("marked"),
    ).join(carried, ["id", "segment"])
    found = numbered.withColumn("old", F.coalesce("entry_above", "entry_before"))
    differs = [F.when(~F.col(f"entry.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in TRACKED]
    event = F.when(~F.col("is_entry"), "resolved").when(F.col("old").isNull(), "created").otherwise("rewritten")
    now = F.coalesce("entry", "old")
    return found.withColumn("event", event).select(
        "id", (F.col("lines_before") + F.col("n")).cast("int").alias("revision"), "segment", "line_no", "event",
        F.when(F.col("event") == "rewritten", F.array_compact(F.array(*differs)))
        .otherwise(F.array().cast("array<string>")).alias("changed"),
        F.when(now.isNotNull(), F.col("marked") | F.col("marked_before") | now["resolved"]).alias("resolved"),
    )
