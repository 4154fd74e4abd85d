"""Spark session setup, checkpointing to shared storage, and concurrent job execution."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession

from saldo.functions.columns import named_columns

# These settings do not affect results; they only improve performance or output readability.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Ledger rows compress well but window functions over them are expensive, so small partitions still justify a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Jobs have most of their stages in common; these settings let them reuse the cached generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Amounts are stored in ten bytes, mostly padding, which Spark's default codec compresses poorly.
COMPRESSION = "zstd"

_PARTS_PER_PLAN = 12


def build_session(app_name: str = "saldo") -> SparkSession:
    """Get or create the Spark session. The master and resource settings come from ``spark-submit``."""
    conf = SparkConf().setAll(list(SETTINGS.items()))
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="saldo-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path for this application under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/saldo-{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared checkpoint directory so that they survive executor loss.

    The data is written as Parquet. Unlike ``DataFrame.checkpoint``, this allows column pruning and
    predicate pushdown, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark)
    rows.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint_counted(rows: DataFrame, where: str = "true") -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and, in the same pass, count those that satisfy ``where``."""
    observation = Observation()
    checkpointed = checkpoint(
        rows.observe(observation, *named_columns(rows=f"count_if({where})"))
    )
    return checkpointed, observation.get["rows"]


def gathered(spark: SparkSession, parts: Iterable[DataFrame], ddl: str) -> DataFrame:
    """Union ``parts`` by position using the schema ``ddl``, materializing in batches to bound the query plan size."""
    path = scratch_folder(spark)
    materialized = spark.createDataFrame([], ddl).limit(0)
    batch = []
    for part in parts:
        batch.append(part.toDF(*materialized.columns))
        if len(batch) == _PARTS_PER_PLAN:
            reduce(DataFrame.union, batch).write.parquet(path, "append")
            materialized = spark.read.schema(ddl).parquet(path)
            batch = []
    return reduce(DataFrame.union, batch, materialized)


@contextmanager
def in_background(
    spark: SparkSession, *jobs: Callable[[], Any]
) -> Iterator[list[Future]]:
    """Submit independent jobs to a thread pool and yield their futures. Wait for all jobs on exit."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        yield [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently so that small jobs can use the task slots a large job leaves idle."""
    with in_background(spark, *jobs) as futures:
        return [future.result() for future in futures]
