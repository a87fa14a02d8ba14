"""The hook-call turn counter on a live stream, with one integer carried for each store.

Each micro-batch is numbered by the batch operator, which spreads a store with a large share of
all calls over many tasks, starting from the counters that earlier batches left.  Turns and counters are written
under the batch's id, so a batch replayed after a failure starts from the same counters and replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from culdesac import schema
from culdesac.operators.briefing import turn_counter
from culdesac.sources.store import committed_folders

OUTPUT_DDL = "event_id long, store_id string, seq long, turn long, reminder_due boolean"
COUNTER_DDL = "store_id string, counter long"


def _counters(spark: SparkSession, out: str, before: int) -> DataFrame:
    """The counter of every store after the last batch before ``before``."""
    folders = {int(f.rpartition("/")[2]): f for f in committed_folders(spark, f"{out}/counters")}
    last = max((n for n in folders if n < before), default=None)
    return spark.createDataFrame([], COUNTER_DDL) if last is None else spark.read.schema(COUNTER_DDL).parquet(folders[last])


def stream_turn_counter(
    checks: DataFrame, out: str, checkpoint: str, reminder_turn: int = schema.REMINDER_TURN,
    available_now: bool = True,
) -> StreamingQuery:
    """Number hook calls per store as they stream in, each store's calls arriving in order of ``seq``.

    Read the result with :func:`read_turns`.  A restart from the checkpoint continues every store where it stopped.
    """
    spark = checks.sparkSession

    def number(batch: DataFrame, batch_id: int) -> None:
        counters = _counters(spark, out, batch_id)
        turns = f"{out}/turns/{batch_id}"
        turn_counter(batch, reminder_turn, carried=counters).write.mode("overwrite").parquet(turns)
        last = spark.read.schema(OUTPUT_DDL).parquet(turns).groupBy("store_id").agg(F.max_by("turn", "seq").alias("counter"))
        counters.join(last, "store_id", "left_anti").unionByName(last).write.mode("overwrite").parquet(f"{out}/counters/{batch_id}")

    writer = checks.writeStream.foreachBatch(number).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_turns(spark: SparkSession, out: str) -> DataFrame:
    """All calls numbered so far."""
    folders = committed_folders(spark, f"{out}/turns")
    return spark.read.schema(OUTPUT_DDL).parquet(*folders) if folders else spark.createDataFrame([], OUTPUT_DDL)
