"""Directory-based Parquet table storage for the warehouse, marts and build reports."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillmart.sources import files
from tillmart.sources.task_size import TASK_BYTES

# Maximum partitions a task writes concurrently. Enough for several years of monthly partitions.
MAX_OPEN_PARTITIONS = 64

PARQUET_OPTIONS = {
    "compression": "zstd",
    # Row groups are not splittable, so cap them at the target task size.
    "parquet.block.size": str(TASK_BYTES),
    # Transaction IDs and timestamps have high cardinality, so dictionary encoding costs more space than it saves.
    **{
        f"parquet.enable.dictionary#{column}": "false"
        for column in ("txn_id", "txn_ts")
    },
}

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output writers to avoid a sort on partitioned writes, unless already configured.

    A task that exceeds ``MAX_OPEN_PARTITIONS`` falls back to sorting its remaining rows. The setting is never
    restored, because a write that another thread has planned without a sort would then fail.
    """
    if spark.conf.get(_MAX_WRITERS_CONF, None) is None:
        spark.conf.set(_MAX_WRITERS_CONF, MAX_OPEN_PARTITIONS)


class TableStore:
    """Tables stored as ``<root>/<name>.parquet``.

    Writes overwrite a whole table or whole partitions and never append, so they are idempotent and
    can be retried after a failure without duplicating rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def exists(self, name: str) -> bool:
        return files.exists(self.spark, self.path(name))

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the table. If a schema is given, a table with no partitions yet returns an empty DataFrame."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def write(self, name: str, df: DataFrame, partition_by: Iterable[str] = ()) -> None:
        """Overwrite the whole table, regardless of the session's partition overwrite mode."""
        self._overwrite(name, df, partition_by, "static")

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the whole table and read it back to avoid recomputation downstream."""
        self.write(name, df)
        return self.read(name, df.schema)

    def replace_partitions(self, name: str, df: DataFrame, partition_col: str) -> None:
        """Overwrite only the partitions present in ``df``."""
        self._overwrite(name, df, [partition_col], "dynamic")

    def _overwrite(
        self, name: str, df: DataFrame, partition_by: Iterable[str], mode: str
    ) -> None:
        enable_concurrent_writers(df.sparkSession)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", mode)
        writer.options(**PARQUET_OPTIONS).partitionBy(*partition_by).parquet(
            self.path(name)
        )
