"""Splitting the log into one log for each repository."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from culdesac.operators.replay import STATE_SQL_CTE

#: Folder of the markers whose id has no entry; no repo's folder has this name.
WITHOUT_ENTRY = "without-entry"


def log_name(repo: Column) -> Column:
    """A folder name for a repo's log that every file system takes: the repo's last part, as far as it is plain, and a hash of the whole."""
    plain = F.regexp_replace(F.substring_index(repo, "/", -1), "[^A-Za-z0-9_-]", "_")
    return F.concat_ws("-", F.left(plain, F.lit(40)), F.left(F.sha2(repo.cast("binary"), 256), F.lit(32)))


def repo_logs(lines: DataFrame, log: DataFrame) -> DataFrame:
    """``(segment, line_no, repo, position, line)``: each accepted line of ``lines`` with its place in its repo's log.

    ``log`` is the parsed form of ``lines``.  A line goes to the repo of its id's last entry line, so that replaying one repo's log gives that repo's
    state.  ``position`` counts a log's lines from 1 in log order.  Markers without an entry have a NULL repo and are numbered
    too.  Line breaks between the tokens of a line become spaces.

    One repo may have a large share of all lines, so lines are numbered within each segment, and only one count per repo and segment is carried on.
    """
    accepted = log.where("kind <> 'rejected'").select("segment", "line_no", "id")
    homes = log.where("kind = 'entry'").groupBy("id").agg(F.max_by("repo", F.struct("segment", "line_no")).alias("repo"))
    placed = accepted.join(homes, "id", "left").select("segment", "line_no", "repo")
    counts = placed.groupBy("repo", "segment").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("repo").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(F.col("repo").alias("r"), F.col("segment").alias("s"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = placed.withColumn("place", F.row_number().over(Window.partitionBy("repo", "segment").orderBy("line_no")))
    numbered = within.join(before, (F.col("segment") == F.col("s")) & F.col("repo").eqNullSafe(F.col("r"))).select(
        "segment", "line_no", "repo", (F.col("before") + F.col("place")).cast("bigint").alias("position")
    )
    return numbered.join(lines.select("segment", "line_no", F.translate("line", "\r\n", "  ").alias("line")), ["segment", "line_no"])


def write_repo_logs(logs: DataFrame, folder: str) -> None:
    """Write rows of :func:`repo_logs` as JSON-lines text, one folder a log, whose files follow each other by name."""
    name = F.when(F.col("repo").isNull(), F.lit(WITHOUT_ENTRY)).otherwise(log_name(F.col("repo")))
    named = logs.select(name.alias("log"), "position", "line").repartitionByRange("log", "position")
    named.sortWithinPartitions("log", "position").select("log", "line").write.partitionBy("log").text(folder)


# Reference SQL (DuckDB) for the place of each accepted line.
PUBLISH_REPO_LOGS_SQL = STATE_SQL_CTE + """
SELECT p.segment, p.line_no, s.repo, row_number() OVER (PARTITION BY s.repo ORDER BY p.segment, p.line_no) AS position
FROM parsed_log p JOIN state s ON s.id = p.s_id WHERE p.kind <> 'rejected'
"""
