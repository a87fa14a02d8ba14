"""Bringing back entries that were written to the log by hand, without an id or a valid time.

Replay leaves such lines out.  Here each gets the stamps that it lacks and is appended once more as a whole entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from culdesac.functions import json_values as J
from culdesac.operators.ingest import stamp_entries
from culdesac.session import saved
from culdesac.sources.log import entry_json, parse_log, unstamped_entries
from culdesac.sources.store import LogStore

ORIGIN_DDL = "segment string, line_no bigint, given_id string, resolved boolean"


def recoverable_entries(lines: DataFrame, log: DataFrame) -> DataFrame:
    """One row for each entry to bring back, keyed by its id or, without one, by its text.

    ``log`` is the parsed form of ``lines``.  Ids that have an accepted entry line anywhere are left alone.  Of several lines with one id or one text the
    last in log order counts.  ``is_resolved`` tells whether the line or any marker says so.
    """
    accepted = log.where("kind = 'entry'").select("id")
    markers = log.where("kind = 'resolution'").select("id").distinct().withColumn("marked", F.lit(True))
    text_hash = F.sha2(F.col("text").cast("binary"), 256)
    key = F.when(F.col("id").isNull(), F.concat(F.lit("text:"), text_hash)).otherwise(F.concat(F.lit("id:"), F.col("id")))
    lost = unstamped_entries(lines).join(accepted, "id", "left_anti").withColumn("key", key).drop("text")
    last = lost.groupBy("key").agg(F.max_by(F.struct(*[c for c in lost.columns if c != "key"]), F.struct("segment", "line_no")).alias("e"))
    marked = last.select("key", "e.*").join(markers, "id", "left")
    return marked.withColumn("is_resolved", F.col("resolved") | F.coalesce("marked", F.lit(False))).drop("marked")


def recover_entries(store: LogStore, job: str = "recover") -> DataFrame:
    """Append every recoverable entry of the store's log; ``(segment, line_no, given_id, id, repo, resolved)`` for each.

    ``segment`` and ``line_no`` tell which line an entry came from.  An entry keeps its given id, fields and status.
    What an earlier run brought back is returned too and isn't appended again.
    """
    def decide(new: DataFrame) -> DataFrame:
        named = new.withColumnsRenamed({"id": "given_id", "resolved": "inline"})
        stamped = stamp_entries(named).withColumn("id", F.coalesce("given_id", "id"))
        status = [F.when(F.col("inline"), F.lit(True)).alias("resolved"), J.iso_text(F.col("resolved_at")).alias("resolved_at")]
        return stamped.select(
            "key", F.col("line_no").alias("place"), F.lit(True).alias("accepted"), F.array().cast("array<string>").alias("errors"),
            "id", "repo", F.col("created_at").alias("at"), entry_json(*status).alias("line"),
            F.to_json(F.struct("segment", "line_no", "given_id", F.col("is_resolved").alias("resolved"))).alias("input"),
        )

    store.finish()
    lines = store.lines()
    found = saved(recoverable_entries(lines, saved(parse_log(lines), "parsed-log")), "recoverable")
    ledger = store.append(job, found, decide)
    return ledger.select("id", "repo", F.from_json("input", ORIGIN_DDL).alias("from")).select(
        "from.segment", "from.line_no", "from.given_id", "id", "repo", "from.resolved"
    )


def still_rejected(log: DataFrame, recovered: DataFrame) -> DataFrame:
    """``(segment, line_no, error)``: rejected lines of a parsed log that no recovered entry came from."""
    rejected = log.where("kind = 'rejected'").select("segment", "line_no", "error")
    return rejected.join(recovered.select("segment", "line_no"), ["segment", "line_no"], "left_anti")
