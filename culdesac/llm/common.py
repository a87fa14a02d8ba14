"""Steps that several corpus operators share."""
from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from culdesac.session import ensure_checkpoint_dir

#: The six ASCII characters that count as white space between words.
SPACES = " \t\n\x0b\x0c\r"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def new_folder(spark: SparkSession, job: str) -> str:
    """A path for one run of ``job`` under the checkpoint folder that all executors share."""
    root = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/corpus/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once to the shared folder and read back, which also cuts its lineage.

    What is derived from it later doesn't compute it again, and a lost executor costs
    no more than the tasks it was running.
    """
    path = new_folder(df.sparkSession, job)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(df: DataFrame) -> Column:
    return F.coalesce(df["text"].cast("string"), F.lit(""))


def map_rows(df: DataFrame, rows: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` over batches of a few megabytes, so that long texts don't add up."""
    def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows(part for batch in batches for part in slices(batch))

    return df.mapInArrow(sliced, schema)


def slices(batch: pa.RecordBatch, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``most_bytes``; a longer row is a slice of its own."""
    if batch.num_rows <= 1 or batch.nbytes <= most_bytes:
        if batch.num_rows:
            yield batch
        return
    half = batch.num_rows // 2
    yield from slices(batch.slice(0, half), most_bytes)
    yield from slices(batch.slice(half), most_bytes)


def numbered(df: DataFrame, by: list[str], row: list[str], name: str, size: Column, amount: Column | None = None) -> DataFrame:
    """Number the rows of each group from 0, or sum ``amount`` over the rows before each.

    The order is a fixed random one, by a hash of the columns ``row``.  No group is held
    by one task: its rows are dealt into slices by some bits of that hash, each
    slice is numbered alone, and totals of the slices give where each one starts.
    ``size`` is the number of rows in a row's group; a slice has about a thousand of them.
    """
    amount = F.lit(1).cast("long") if amount is None else amount
    order = F.xxhash64(*[F.col(c) for c in row])
    df = df.withColumns({"_order": order, "_amount": amount}).withColumn("_slice", F.pmod(F.shiftrightunsigned("_order", 20), F.ceil(size / 1000)))
    totals = df.groupBy(*by, "_slice").agg(F.sum("_amount").alias("_total"))
    before = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*by, "_slice", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*by, "_slice").orderBy("_order", *row).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_inside", F.coalesce(F.sum("_amount").over(inside), F.lit(0)))
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in (*by, "_slice")]
    kept = [F.col(f"a.{c}") for c in df.columns if not c.startswith("_")]
    return df.alias("a").join(starts.alias("b"), same).select(*kept, (F.col("b._start") + F.col("a._inside")).alias(name))
