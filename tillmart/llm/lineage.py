"""Truncate the lineage of long jobs by writing intermediate results to shared storage, which survives executor loss.

Each step deletes its shuffle files on completion, so a job only needs enough disk for its largest step.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillmart.sources import files
from tillmart.sources.scratch import checkpoint_frame, scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROW_GROUP_BYTES = 16 * 1024 * 1024

# Computes a DataFrame once and returns a DataFrame backed by the stored result.
Materializer = Callable[[DataFrame], DataFrame]


def settled(frame: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame. Spark can clean up the checkpoint once it is no longer referenced."""
    with _shuffle_cleanup_enabled(frame.sparkSession):
        # A DataFrame captures the cleanup setting when it is created, so create a new one here.
        return checkpoint_frame(frame.select("*"))


def materialize_to_parquet(frame: DataFrame, path: str) -> DataFrame:
    """Materialize a large DataFrame as a new Parquet table, which is compressed and supports partial reads."""
    spark = frame.sparkSession
    with _shuffle_cleanup_enabled(spark):
        frame.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer that writes to a new scratch directory, which is deleted on exit."""
    workspace_dir = scratch_folder(spark, "workspace")
    try:
        yield lambda frame: materialize_to_parquet(
            frame, f"{workspace_dir}/{uuid.uuid4().hex}"
        )
    finally:
        file_system, path = files.resolve(spark, workspace_dir)
        file_system.delete(path, True)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
