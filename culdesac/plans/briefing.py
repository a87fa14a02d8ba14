"""Jobs for session starts and hook checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from culdesac.operators import briefing as brf
from culdesac.plans import tables
from culdesac.session import saved
from culdesac.sources.log import count_log_entries


def changed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct changed files per briefing."""
    return brf.changed_files(tables.table(spark, folder, "file_changes"))


def _inputs(spark: SparkSession, folder: str):
    briefings = tables.table(spark, folder, "briefings")
    files = brf.changed_files(tables.table(spark, folder, "file_changes"))
    state = saved(tables.state(spark, folder), "state")  # replayed once for all that reads it
    lines = saved(count_log_entries(tables.log_lines(spark, folder)), "entry-lines")
    return briefings, files, state, lines


def entries_for_changed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five recent entries per briefing whose path prefixes a changed file."""
    return brf.entries_for_changed_files(*_inputs(spark, folder))


def session_briefing(spark: SparkSession, folder: str) -> DataFrame:
    """What every session start shows."""
    return brf.session_briefing(*_inputs(spark, folder))


def turn_counter(spark: SparkSession, folder: str) -> DataFrame:
    """Turn numbers and reminder flags of every hook check."""
    return brf.turn_counter(tables.table(spark, folder, "check_events"))
