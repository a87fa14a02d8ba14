"""Jobs producing the per-repository reports and their JSON exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from culdesac.operators import insights
from culdesac.plans import tables
from culdesac.session import saved, work_folder
from culdesac.sources import export


def repo_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Entries, turns wasted and mean turns per repo."""
    return insights.repo_totals(tables.state(spark, folder))


def top_approaches(spark: SparkSession, folder: str) -> DataFrame:
    """Each repo's ten most repeated dead ends."""
    needed = tables.state(spark, folder).select("repo", "approach", "reason", "path", "turns_wasted")
    return insights.top_approaches(saved(needed, "approaches"))


def hot_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Each repo's ten paths with the most dead ends."""
    return insights.hot_paths(tables.state(spark, folder))


def agent_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Dead ends per repo and agent."""
    return insights.agent_breakdown(tables.state(spark, folder))


def repo_insights(spark: SparkSession, folder: str) -> DataFrame:
    """The nested report of every repo."""
    return insights.repo_insights(saved(tables.state(spark, folder), "state"))


def export_entries_json(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every current entry as one JSON object per line, written to ``out``."""
    rows = export.entries_json(tables.state(spark, folder))
    return export.write_json_lines(rows, out or work_folder(spark, "entries_json"), "id")


def export_report_json(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every repo's nested report as one JSON object per line, written to ``out``."""
    rows = export.report_json(repo_insights(spark, folder))
    return export.write_json_lines(rows, out or work_folder(spark, "report_json"), "repo")
