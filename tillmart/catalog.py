"""Resolve a job's input tables from a warehouse, published marts or raw feeds."""

from pyspark.sql import SparkSession

from tillmart.model.definitions import derive
from tillmart.settings import Settings
from tillmart.sources import files
from tillmart.sources.raw import raw_tables
from tillmart.tables import Tables
from tillmart.warehouse import Warehouse

Source = str | Tables


def is_warehouse(spark: SparkSession, source: Source) -> bool:
    """Return whether the source is a directory containing any layer written by a build, including published marts."""
    marker_tables_glob = "{raw_pos_sales,settled_lines,fact_sales}.parquet"
    return isinstance(source, str) and files.has_matches(
        spark, f"{source}/{marker_tables_glob}"
    )


def open_tables(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> Tables:
    """Open the tables in a directory. A ``Tables`` instance is returned unchanged, with its own settings.

    The directory may contain a warehouse or published marts, which store the settings they were built with,
    or raw feeds as ``<feed>.parquet``. With raw feeds every job cleans the POS lines again, so build a
    warehouse before running many jobs.
    """
    if isinstance(source, Tables):
        return source
    if is_warehouse(spark, source):
        return Warehouse(spark, source, settings).tables()
    return derive(raw_tables(spark, source, settings or Settings()))
