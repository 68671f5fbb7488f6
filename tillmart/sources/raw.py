"""Readers for raw tables ingested upstream, with one Parquet location per feed."""

from pyspark.sql import DataFrame, SparkSession

from tillmart.schemas import FEED_COLUMNS, RAW_POS_SCHEMA
from tillmart.settings import Settings
from tillmart.sources.task_size import limit_task_size
from tillmart.tables import Tables


def read_feed(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read a raw table. The schema is inferred only for the budget sheet, whose month columns vary."""
    if feed == "budget_wide":
        return spark.read.parquet(path)
    if feed == "pos_sales":
        return limit_task_size(spark.read.schema(RAW_POS_SCHEMA).parquet(path))
    columns = FEED_COLUMNS[feed]
    return (
        spark.read.schema(", ".join(f"{column} string" for column in columns))
        .parquet(path)
        .select(*columns)
    )


def raw_tables(
    spark: SparkSession, raw_dir: str, settings: Settings = Settings()
) -> Tables:
    """Register ``<raw_dir>/<feed>.parquet`` as the table ``raw_<feed>`` for each of the eight feeds."""
    return Tables(
        {
            f"raw_{feed}": lambda _, feed=feed: read_feed(
                spark, f"{raw_dir}/{feed}.parquet", feed
            )
            for feed in FEED_COLUMNS
        },
        settings,
    )
