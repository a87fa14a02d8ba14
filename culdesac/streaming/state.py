"""Streams over the growing log: current state, per-repo totals and the line count.

The log arrives as a stream of ``(segment, line_no, line)`` rows in any batch sizes.
Replay is a stateful streaming aggregation by ``id`` (update mode): Spark's state
store keeps each id's last entry and last marker, so a marker that arrives before
its entry, or arbitrarily late, still applies.  There is no watermark: log order,
not time, decides, and no id may ever be dropped for lateness.  Use the RocksDB
state store provider for large logs.

Every micro-batch appends the rows of the ids it changed to a table on shared storage, where the
newest row of an id counts; it neither reads nor rewrites what is there.  :func:`compact_state` merges the changes into a
new base, as a job of its own, whenever readers should have less to merge.  Each write is keyed by the batch id, so a
batch that Spark replays after a failure writes the same files again and nothing is applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from culdesac import schema
from culdesac.functions.numeric import round_half_even_exact
from culdesac.operators.replay import replay_aggregate, state_from_aggregate
from culdesac.sources.log import count_log_entries, parse_log
from culdesac.sources.store import committed_folders

class StateTable:
    """A state table kept as appended changes: ``changes/<n>`` has the rows that batch ``n`` changed, and ``base/<n>`` all
    rows as of batch ``n``.  Nothing is removed, so readers of an older base aren't disturbed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _batches(self, kind: str) -> list[int]:
        return sorted(int(f.rpartition("/")[2]) for f in committed_folders(self.spark, f"{self.root}/{kind}"))

    def append(self, batch_id: int, changed: DataFrame) -> None:
        """Add the new rows of the ids that a batch changed, one row for each."""
        changed.select(*schema.STATE_COLUMNS).write.mode("overwrite").parquet(f"{self.root}/changes/{batch_id}")

    def read(self, before: int | None = None) -> DataFrame:
        """The newest row of every id, or what it was ``before`` a batch: the last base and the changes since."""
        known = {kind: [n for n in self._batches(kind) if before is None or n < before] for kind in ("base", "changes")}
        base = known["base"][-1:]
        paths = [f"{self.root}/base/{n}" for n in base] + [f"{self.root}/changes/{n}" for n in known["changes"] if not base or n > base[0]]
        if not paths:
            return self.spark.createDataFrame([], schema.STATE_DDL)
        batch = F.element_at(F.split("_metadata.file_path", "/"), -2).cast("bigint")
        rows = self.spark.read.schema(schema.STATE_DDL).parquet(*paths).select("id", F.struct(*schema.STATE_COLUMNS).alias("row"), batch.alias("batch"))
        return rows.groupBy("id").agg(F.max_by("row", "batch").alias("row")).select("row.*")

    def compact(self) -> None:
        """Write a base as of the last batch, unless there is one.  The stream may go on meanwhile."""
        last = self._batches("changes")[-1:]
        if last and last[0] not in self._batches("base"):
            self.read(before=last[0] + 1).write.mode("overwrite").parquet(f"{self.root}/base/{last[0]}")


def _start(df: DataFrame, mode: str, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_state(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the state table under ``out`` current as log lines stream in.

    ``lines`` is a streaming DataFrame of ``(segment, line_no, line)``.  Read the result
    with :func:`read_stream_state`.
    """
    table = StateTable(lines.sparkSession, f"{out}/state")
    agg = replay_aggregate(parse_log(lines))
    return _start(agg, "update", lambda batch, n: table.append(n, state_from_aggregate(batch)), checkpoint, available_now)


def read_stream_state(spark: SparkSession, out: str) -> DataFrame:
    return StateTable(spark, f"{out}/state").read()


def compact_state(spark: SparkSession, out: str) -> None:
    """Merge the changes that a stream has appended under ``out``, so that later reads have less to merge."""
    StateTable(spark, f"{out}/state").compact()


def _repo_parts(rows: DataFrame, sign: int) -> DataFrame:
    return rows.groupBy("repo").agg(
        (F.count(F.lit(1)) * sign).alias("n"),
        (F.coalesce(F.sum("turns_wasted"), F.lit(0)) * sign).alias("turns"),
        (F.count("turns_wasted") * sign).alias("n_turns"),
    )


def stream_repo_totals(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep per-repo totals current as the log grows.

    Each batch looks up the changed ids in a state table, appends their new rows, and moves their old
    contribution out of the totals and their new one in, so a rewrite that changes an
    entry's repo or turns is reflected; repos left with no entries disappear.  The
    totals table (one row per repo) is rewritten per batch under its batch id.
    """
    spark = lines.sparkSession
    table = StateTable(spark, f"{out}/state")
    agg = replay_aggregate(parse_log(lines))

    def update(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        changed = state_from_aggregate(batch)
        if not changed.isEmpty():
            table.append(batch_id, changed)
            previous = table.read(before=batch_id).join(changed.select("id"), "id", "left_semi")
            before = _latest_totals(spark, out, batch_id)
            delta = _repo_parts(changed, 1).unionByName(_repo_parts(previous, -1))
            merged = before.unionByName(delta).groupBy("repo").agg(
                F.sum("n").alias("n"), F.sum("turns").alias("turns"), F.sum("n_turns").alias("n_turns")
            ).where(F.col("n") > 0)
            merged.coalesce(1).write.mode("overwrite").parquet(f"{out}/totals/{batch_id}")
        batch.unpersist()

    return _start(agg, "update", update, checkpoint, available_now)


def _latest_totals(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    versions = []
    for f in committed_folders(spark, f"{out}/totals"):
        n = int(f.rstrip("/").rsplit("/", 1)[-1])
        if before is None or n < before:
            versions.append((n, f))
    if not versions:
        return spark.createDataFrame([], "repo string, n bigint, turns bigint, n_turns bigint")
    return spark.read.parquet(max(versions)[1])


def read_stream_repo_totals(spark: SparkSession, out: str) -> DataFrame:
    t = _latest_totals(spark, out)
    avg = F.coalesce(F.col("turns") / F.when(F.col("n_turns") > 0, F.col("n_turns")), F.lit(0.0))
    return t.select(
        "repo",
        F.col("n").cast("bigint").alias("total_dead_ends"),
        F.col("turns").cast("bigint").alias("total_turns_wasted"),
        round_half_even_exact(avg, 1).alias("avg_turns_per_dead_end"),
    )


def stream_log_count(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the status-line count of non-marker lines current.

    A streaming global aggregate (complete mode): its state is one running count in
    the checkpoint, so a restart neither recounts nor skips a line.  Each batch
    writes the current count under its batch id.
    """
    counted = count_log_entries(lines)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(f"{out}/count/{batch_id}")

    return _start(counted, "complete", write, checkpoint, available_now)


def read_stream_log_count(spark: SparkSession, out: str) -> DataFrame:
    versions = [(int(f.rstrip("/").rsplit("/", 1)[-1]), f) for f in committed_folders(spark, f"{out}/count")]
    if not versions:
        return spark.createDataFrame([(0,)], "entry_lines bigint")
    return spark.read.parquet(max(versions)[1])
