"""Loading the registry's tables by name from a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def load(spark: SparkSession, folder: str, name: str, spread_out: bool = False) -> DataFrame:
    """Read table ``name`` from ``folder``.

    With ``spread_out``, a table whose files give fewer scan partitions than the
    cluster has cores is spread over all of them, for tables whose rows carry heavy
    per-row work (JSON parsing, tokenizing).  Large tables already scan in enough
    splits and are left alone.
    """
    df = spark.read.parquet(table_path(folder, name))
    return spread(df) if spread_out else df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when it has fewer partitions."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
