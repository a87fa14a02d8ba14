"""Logging what agents gave up in their sessions, so that the next session knows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from culdesac import schema
from culdesac.functions.text import tokens
from culdesac.operators.ingest import decided_payloads, entry_rule_errors
from culdesac.operators.rediscovery import similar_sets
from culdesac.operators.transcripts import extract_abandoned
from culdesac.session import saved
from culdesac.sources.snapshots import registry_state
from culdesac.sources.store import LogStore


def on_record(lessons: DataFrame, state: DataFrame, least: float = 0.8) -> DataFrame:
    """``(repo, words, known_id)`` for each set of words in ``lessons`` that an entry of the same repo comes close to.

    Open and resolved entries count.  The closest is named, then the earliest, then the one with the smallest id.
    """
    words = F.array_sort(F.array_distinct(tokens(F.col("approach"))))
    place = F.struct("created_at", "id")
    known = saved(state.select("repo", words.alias("words"), place.alias("place")).where(F.size("words") > 0).groupBy("repo", "words").agg(
        F.min("place").alias("place")
    ), "recorded-words")
    asked = saved(lessons.where(F.size("words") > 0).select("repo", "words").distinct(), "lesson-words")
    close = similar_sets(known.select("repo", "words").union(asked).distinct(), least, asked)
    best = F.min(F.struct((-F.col("similarity")).alias("s"), "place")).alias("best")
    return close.join(known.withColumnRenamed("words", "other"), ["repo", "other"]).groupBy("repo", "words").agg(best).select(
        "repo", "words", F.col("best.place.id").alias("known_id")
    )


def harvest_sessions(turns: DataFrame, store: LogStore, least: float = 0.8, job: str = "harvest") -> DataFrame:
    """Append the approaches that agents abandoned, leaving out those on record in the repo.

    ``turns`` also has ``repo``.  Output ``(file, attempt_turn, cue, repo, approach, turns_wasted, entry_id, added)`` for every abandoned approach:
    ``entry_id`` is the entry that tells of it, and ``added`` whether this job wrote that entry.  An approach is on record if an entry of the repo shares at
    least ``least`` of the distinct words in either.  Of new ones with the same words, the one that wasted most turns is logged.
    Texts longer than an entry may hold are cut to that length.  A repeated run adds nothing and returns the same rows.
    """
    repos = turns.select("file", F.col("turn").alias("attempt_turn"), "repo").dropDuplicates(["file", "attempt_turn"])
    words = F.array_sort(F.array_distinct(tokens(F.col("approach"))))
    same = F.sha2(F.to_json(F.struct("repo", "words", F.when(F.size("words") == 0, F.col("approach")).alias("text"))).cast("binary"), 256)
    lessons = saved(extract_abandoned(turns).join(repos, ["file", "attempt_turn"]).withColumn("words", words).withColumn("key", same), "lessons")

    store.finish()
    own = store.ledger(job).where("accepted").select("id")
    known = saved(on_record(lessons, registry_state(store).join(own, "id", "left_anti"), least), "on-record")
    new = lessons.join(known, ["repo", "words"], "left_anti")
    order = F.struct("turns_wasted", "file", "attempt_turn", "cue")
    payload = F.struct(
        "repo", "path", F.left("approach", F.lit(schema.MAX_APPROACH_CHARS)).alias("approach"),
        F.left("reason", F.lit(schema.MAX_REASON_CHARS)).alias("reason"), "turns_wasted", F.lit(None).cast("string").alias("agent"),
        F.lit(None).cast("string").alias("version"), "task_id", F.col("attempt_turn").cast("bigint").alias("place"),
    )
    chosen = new.groupBy("key").agg(F.max_by(payload, order).alias("p")).select("key", "p.*")

    def decide(requests: DataFrame) -> DataFrame:
        errors = entry_rule_errors(*[F.col(c) for c in ("repo", "approach", "reason", "turns_wasted", "agent")])
        return decided_payloads(requests.withColumn("errors", errors), list(schema.PAYLOAD_FIELDS))

    written = store.append(job, chosen, decide).select("key", F.col("id").alias("new_id"))
    return lessons.join(known, ["repo", "words"], "left").join(written, "key", "left").select(
        "file", "attempt_turn", "cue", "repo", "approach", "turns_wasted", F.coalesce("known_id", "new_id").alias("entry_id"),
        (F.col("known_id").isNull() & F.col("new_id").isNotNull()).alias("added"),
    )
