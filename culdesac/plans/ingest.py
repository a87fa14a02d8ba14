"""Write jobs: log and resolve requests, seed imports.  Each appends to a log store of its
own over the given log table; a repeated run opens the same store again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from culdesac.operators import ingest, recovery
from culdesac.plans import tables
from culdesac.plans.replay import read_snapshot, write_snapshot
from culdesac.session import lasting_folder, saved
from culdesac.sources.log import parse_log
from culdesac.sources.store import LogStore


def assign_repo(spark: SparkSession, folder: str) -> DataFrame:
    """The repo each log request writes to."""
    return ingest.assign_repo(tables.table(spark, folder, "log_requests")).select("request_id", "repo")


def validate_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Broken write rules of every log request."""
    return ingest.validate_entries(tables.table(spark, folder, "log_requests")).select(
        "request_id", "valid", "errors"
    )


def stamp_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Ids and creation times of the valid log requests; a repeated run gives the same ones."""
    return ingest.stamps(tables.table(spark, folder, "log_requests"), tables.store(spark, folder, "stamp"))


def ingest_log_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Validate, stamp and append every log request; rejects are quarantined."""
    return ingest.ingest_log_requests(tables.table(spark, folder, "log_requests"), tables.store(spark, folder, "ingest"))


def resolve_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Append markers for the resolve requests whose ids exist."""
    return ingest.resolve_entries(tables.table(spark, folder, "resolve_requests"), tables.store(spark, folder, "resolve"))


def import_seed(spark: SparkSession, folder: str) -> DataFrame:
    """Import the payload file into the log; accepted and rejected counts."""
    return ingest.import_seed(tables.table(spark, folder, "payload_lines"), tables.store(spark, folder, "import"))


def run_registry_store(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """One registry from its first log to a report, kept as JSON-lines text at ``path``.

    Loads the log, imports the seed file, logs the requests, resolves entries, and rebuilds the saved state
    with the rejected lines beside it.  Every write opens the store anew and runs twice, as after a stop; the second run finds
    nothing to do.  Returns, for each repo, its ``entries``, those ``unresolved`` and those ``added`` by the import and the
    requests, and ``turns_wasted``.
    """
    path = path or lasting_folder(spark, "registry", folder)
    writes = (
        lambda store: store.load(tables.table(spark, folder, "log_lines")),
        lambda store: ingest.import_seed(tables.table(spark, folder, "payload_lines"), store),
        lambda store: ingest.ingest_log_requests(tables.table(spark, folder, "log_requests"), store),
        lambda store: ingest.resolve_entries(tables.table(spark, folder, "resolve_requests"), store),
    )
    for write in writes:
        for _ in range(2):
            write(LogStore(spark, path))
    store = LogStore(spark, path)
    write_snapshot(spark, saved(parse_log(store.lines()), "parsed-log"), f"{path}/rebuilt")
    return ingest.registry_report(read_snapshot(spark, f"{path}/rebuilt"), store)


def recover_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Bring back entries that were logged by hand without an id or a valid time.

    Lines that stay rejected are written beside the log, with their reasons."""
    store = tables.store(spark, folder, "recover")
    recovered = saved(recovery.recover_entries(store), "recovered")
    left = recovery.still_rejected(tables.parsed_log(spark, folder), recovered)
    left.write.mode("overwrite").parquet(f"{store.root}/still-rejected")
    return recovered
