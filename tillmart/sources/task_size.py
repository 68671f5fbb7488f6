"""Partition sizing that bounds the number of rows per task as POS tables grow.

POS lines and their shuffle keys compress to about ten bytes each, so Spark's default of 128 MB per task would mean
grouping or sorting over ten million rows at once.
"""

import math

from pyspark.sql import DataFrame

from tillmart.operators.joins import input_sizes

# Target compressed bytes per task for file scans and shuffle reads (under two million POS lines).
TASK_BYTES = 16 * 1024 * 1024

# Sizes implying more tasks than this are treated as the optimiser's fallback for missing statistics.
MAX_TASKS = 2**20

_SPLIT_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
_SHUFFLE_BYTES_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_COALESCE_CONFS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)


def limit_task_size(df: DataFrame) -> DataFrame:
    """Tune the session's scan and shuffle partitioning if ``df`` is too large for one task. Return ``df`` unchanged.

    Explicitly configured sizes take precedence. The shuffle partition count is only ever increased, and AQE
    coalesces small partitions. Settings are not restored, because DataFrames are planned at execution time.
    """
    conf = df.sparkSession.conf
    num_tasks = estimate_task_count(df)
    if num_tasks <= 1:
        return df
    size_confs = {
        _SPLIT_BYTES_CONF: TASK_BYTES,
        "spark.sql.files.openCostInBytes": TASK_BYTES // 16,
        _SHUFFLE_BYTES_CONF: TASK_BYTES,
    }
    for key, size in size_confs.items():
        if conf.get(key, None) is None:
            conf.set(key, size)
    # Spark only uses initialPartitionNum when AQE partition coalescing is enabled.
    partitions_conf = (
        _INITIAL_PARTITIONS_CONF
        if all(conf.get(key).lower() == "true" for key in _COALESCE_CONFS)
        else _SHUFFLE_PARTITIONS_CONF
    )
    if num_tasks > int(
        conf.get(partitions_conf, None) or conf.get(_SHUFFLE_PARTITIONS_CONF)
    ):
        conf.set(partitions_conf, num_tasks)
    return df


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the number of tasks needed to read the DataFrame's inputs."""
    return math.ceil(
        sum(size for size in input_sizes(df) if size <= MAX_TASKS * TASK_BYTES)
        / TASK_BYTES
    )


def has_oversized_tasks(df: DataFrame) -> bool:
    """Return whether explicitly configured partition sizes let a task read more than ``TASK_BYTES`` of ``df``."""
    spark = df.sparkSession
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    configured_sizes = (
        spark.conf.get(key, None) for key in (_SPLIT_BYTES_CONF, _SHUFFLE_BYTES_CONF)
    )
    return estimate_task_count(df) > 1 and any(
        parse_bytes(size) > TASK_BYTES for size in configured_sizes if size
    )
