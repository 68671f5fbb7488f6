"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillmart.errors import TillmartError
from tillmart.sources import files
from tillmart.sources.store import PARQUET_OPTIONS


def _get_checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise TillmartError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillmart-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """The path of a new folder under ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_dir(spark)}/tillmart-{purpose}-{uuid.uuid4().hex}"


def checkpoint_frame(frame: DataFrame) -> DataFrame:
    """Checkpoint an aggregated DataFrame to shared storage for reuse by downstream steps."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_get_checkpoint_dir(spark))
    return frame.checkpoint()


@contextmanager
def temporary_table(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialise a large DataFrame as Parquet in a temporary directory that is deleted on exit.

    Unlike a checkpoint, it is compressed, supports pruned reads, and gives the optimiser size statistics.
    """
    spark = frame.sparkSession
    temp_dir = scratch_folder(spark, "temporary")
    try:
        frame.write.options(**PARQUET_OPTIONS).parquet(temp_dir)
        yield spark.read.schema(frame.schema).parquet(temp_dir)
    finally:
        file_system, path = files.resolve(spark, temp_dir)
        file_system.delete(path, True)
