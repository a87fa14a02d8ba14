"""Spark session settings and the shared work folder of jobs that write."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed around.  AQE re-plans joins and coalesces shuffle
# partitions at run time; the session time zone only affects how times are printed.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, app: str = "culdesac", shuffle_partitions: int | None = None) -> SparkSession:
    """A local session for development and tests, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach.  Only a
    local session without one gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    folder = tempfile.mkdtemp(prefix="culdesac-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def _jobs_folder(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return os.path.join(root, "culdesac")


def work_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    return os.path.join(_jobs_folder(spark), job, uuid.uuid4().hex[:12])


def lasting_folder(spark: SparkSession, job: str, tables: str) -> str:
    """The folder under the shared checkpoint folder where each run of ``job`` over the same ``tables`` goes on.

    Tables in another folder, or written anew since, are others."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(tables)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    versions = sorted(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}" for f in files)
    return os.path.join(_jobs_folder(spark), job, "of-" + hashlib.sha256("\n".join(versions).encode()).hexdigest()[:12])


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once under the shared folder and read back.

    For results that a job uses several times: they are computed once, and a lost
    executor doesn't bring their whole lineage back.
    """
    path = work_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
