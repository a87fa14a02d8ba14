"""Shared steps of the jobs: read the registry tables and derive log, state and index.

Each job in :mod:`culdesac.plans` takes a session and the folder holding the
registry's Parquet tables (``log_lines``, ``search_requests``, ...) and returns a
DataFrame.  Jobs that write take their output folder from the session's shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from culdesac.operators.index import SearchIndex, build_postings
from culdesac.operators.replay import current_state
from culdesac.session import lasting_folder
from culdesac.sources.log import parse_log
from culdesac.sources.store import LogStore
from culdesac.sources.tables import load, table_path


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw log, spread over all cores (each line needs JSON parsing)."""
    return load(spark, folder, "log_lines", spread_out=True)


def parsed_log(spark: SparkSession, folder: str) -> DataFrame:
    return parse_log(log_lines(spark, folder))


def state(spark: SparkSession, folder: str) -> DataFrame:
    """Current state replayed from the whole log."""
    return current_state(parsed_log(spark, folder))


def index(spark: SparkSession, folder: str) -> SearchIndex:
    return build_postings(state(spark, folder))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return load(spark, folder, name)


def load_spread(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table whose rows carry heavy per-row work, spread over all cores."""
    return load(spark, folder, name, spread_out=True)


def store(spark: SparkSession, folder: str, job: str) -> LogStore:
    """The log store that ``job`` keeps over the given log table; every run opens the same one."""
    return LogStore(spark, lasting_folder(spark, job, folder), [table_path(folder, "log_lines")])
