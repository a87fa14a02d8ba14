"""Jobs over the log: parse it, count it, replay it, snapshot it, filter the state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from culdesac import schema
from culdesac.operators import history, lookup, publishing, recurrence, rediscovery, releases, replay
from culdesac.plans import tables
from culdesac.session import lasting_folder, saved, work_folder
from culdesac.sources import log as logsrc
from culdesac.sources.snapshots import read_pointer, write_pointer


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank log line typed as entry, resolution marker or rejected line."""
    return tables.parsed_log(spark, folder)


def count_log_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The status-line count: non-blank log lines that are not resolution markers."""
    return logsrc.count_log_entries(tables.log_lines(spark, folder))


def latest_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Each id's last entry line in log order, every field replaced."""
    return replay.latest_entries(tables.parsed_log(spark, folder))


def latest_resolutions(spark: SparkSession, folder: str) -> DataFrame:
    """Each id's last resolution marker in log order, with the number of markers."""
    return replay.latest_resolutions(tables.parsed_log(spark, folder))


def entry_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every revision of every entry, what it changed and whether the entry was resolved."""
    return history.entry_history(saved(tables.parsed_log(spark, folder), "parsed-log"))


def current_state(spark: SparkSession, folder: str) -> DataFrame:
    """The whole log replayed into one row per entry id, sticky markers applied."""
    return tables.state(spark, folder)


def materialize_state(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rebuild the state snapshot from the whole log; one row with its row count.

    The snapshot replaces any earlier one at ``out`` as a whole: it is written to a
    new folder, which a new pointer then names; readers follow the newest pointer and
    never see a mix.  Rejected
    lines are written beside it, with their reasons.
    """
    out = out or work_folder(spark, "state")
    return write_snapshot(spark, tables.parsed_log(spark, folder), out)


def write_snapshot(spark: SparkSession, log: DataFrame, out: str) -> DataFrame:
    version = work_folder(spark, "v").rsplit("/", 1)[-1]
    target = f"{out}/snapshots/{version}"
    replay.current_state(log).repartitionByRange("repo", "path", "id").sortWithinPartitions("repo", "path").write.mode(
        "overwrite"
    ).parquet(target)
    log.where(F.col("kind") == "rejected").select("segment", "line_no", "error").write.mode("overwrite").parquet(
        f"{out}/rejects/{version}"
    )
    write_pointer(spark, out, target)
    return read_snapshot(spark, out).agg(F.count(F.lit(1)).alias("state_rows"))


def read_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The state snapshot that the newest pointer under ``out`` names."""
    return spark.read.parquet(read_pointer(spark, out)["version"])


def filter_unresolved(spark: SparkSession, folder: str) -> DataFrame:
    """State rows that are not resolved."""
    return replay.filter_unresolved(tables.state(spark, folder))


def filter_entries(spark: SparkSession, folder: str, repo: str | None = "tesselworks/monorepo",
                   agent: str | None = None) -> DataFrame:
    """State rows of one repo (and agent, when given)."""
    return lookup.filter_entries(tables.state(spark, folder), repo, agent)


def filter_path_prefix(spark: SparkSession, folder: str, prefix: str | None = "Services/billing") -> DataFrame:
    """State rows whose path matches a loose prefix pattern."""
    return lookup.filter_path_prefix(tables.state(spark, folder), prefix)


def get_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Exact-id lookups of the resolve requests' ids, resolved rows included."""
    return lookup.get_entries(tables.table(spark, folder, "resolve_requests"), tables.state(spark, folder))


def recent_entries(spark: SparkSession, folder: str, n: int = schema.DEFAULT_LIST_LIMIT) -> DataFrame:
    """The newest unresolved entries of all repos, as the list command shows them."""
    return lookup.recent_entries(tables.state(spark, folder), n)


def find_rediscoveries(spark: SparkSession, folder: str) -> DataFrame:
    """Entries that repeat a dead end already on record in their repo."""
    return rediscovery.find_rediscoveries(tables.state(spark, folder))


def outdated_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Open entries recorded on an older release than their repo has since reached."""
    return releases.outdated_entries(saved(tables.state(spark, folder).select("id", "repo", "version", "resolved"), "versions"))


def recurring_dead_ends(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Mistakes that keep recurring in each repo; the group of every entry is written to ``out``."""
    out = out or work_folder(spark, "dead-end-groups")
    entries = tables.state(spark, folder).select("id", "repo", "approach", "turns_wasted", "created_at", "resolved")
    recurrence.dead_end_groups(entries).write.parquet(out)
    return recurrence.recurring_dead_ends(spark.read.parquet(out))


def publish_repo_logs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Split the log into one JSON-lines log for each repo under ``out``; where each line went.

    Every run writes a whole new version with its quarantine of rejected lines, and then a pointer to it, so readers see one version only.
    The version's ``index`` tells repos, places and folders.
    """
    out = out or lasting_folder(spark, "repo-logs", folder)
    version = f"{out}/{work_folder(spark, 'v').rpartition('/')[2]}"
    lines = tables.log_lines(spark, folder)
    log = saved(logsrc.parse_log(lines), "parsed-log")
    logs = saved(publishing.repo_logs(lines, log), "repo-logs")
    publishing.write_repo_logs(logs, f"{version}/logs")
    rejected = log.where("kind = 'rejected'").select("segment", "line_no", "error")
    rejected.join(lines, ["segment", "line_no"]).write.parquet(f"{version}/rejected")
    placed = logs.where("repo is not null").select("segment", "line_no", "repo", "position", publishing.log_name(F.col("repo")).alias("log"))
    placed.write.parquet(f"{version}/index")
    write_pointer(spark, out, version)
    return spark.read.parquet(f"{read_pointer(spark, out)['version']}/index").drop("log")
