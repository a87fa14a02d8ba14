"""Jobs over agent transcripts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from culdesac.operators import harvest
from culdesac.operators import transcripts as tr
from culdesac.plans import tables
from culdesac.session import work_folder


def _turns(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load_spread(spark, folder, "transcript_turns")


def _session_turns(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load_spread(spark, folder, "session_turns").withColumn("task_id", F.lit(None).cast("string"))


def extract_abandoned(spark: SparkSession, folder: str) -> DataFrame:
    """Abandoned approaches found in every transcript."""
    return tr.extract_abandoned(_turns(spark, folder))


def seed_from_transcripts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Seed payloads from every transcript, also written as a JSON-lines file."""
    rows = tr.seed_payloads(tr.extract_abandoned(_turns(spark, folder)))
    target = out or work_folder(spark, "seed")
    rows.write.mode("overwrite").parquet(f"{target}/table")
    written = spark.read.parquet(f"{target}/table")  # so that the transcripts are read once
    written.select("line").write.mode("overwrite").text(f"{target}/jsonl")
    return written


def reentry_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each session's turns that edit a path already logged as a dead end."""
    return tr.reentry_rate(_turns(spark, folder), tables.state(spark, folder))


def path_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Which files and folders are traps: the share of sessions there that gave an approach up."""
    return tr.path_failure_rates(_session_turns(spark, folder))


def harvest_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Log what agents gave up in their sessions, unless the repo has it on record."""
    return harvest.harvest_sessions(_session_turns(spark, folder), tables.store(spark, folder, "harvest"))
