"""Queries for individual staging tables and their rejected rows."""

from pyspark.sql import DataFrame, SparkSession

from tillmart.catalog import Source, open_tables
from tillmart.sources.scratch import scratch_folder
from tillmart.sources.store import TableStore
from tillmart.staging.accounting import reconcile_row_counts
from tillmart.staging.finance import rejected_ledger_lines
from tillmart.staging.till_lines import rejected_rows


def stg_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return parsed, deduplicated sale and refund lines with amounts net of VAT, excluding test transactions."""
    return open_tables(spark, source).stg_sales


def stg_costs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cost history as effective date ranges, with at most one cost per item on any day."""
    return open_tables(spark, source).stg_costs


def stg_gl(spark: SparkSession, source: Source) -> DataFrame:
    """Return valid ledger lines, parsed but not aggregated, including credits."""
    return open_tables(spark, source).stg_gl


def pos_rejects(
    spark: SparkSession, source: Source, quarantine_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid raw POS rows and return them with their rejection reasons."""
    store = TableStore(spark, quarantine_dir or scratch_folder(spark, "quarantine"))
    return store.keep(
        "quarantine_pos", rejected_rows(open_tables(spark, source).raw_pos_sales)
    )


def ledger_rejects(spark: SparkSession, source: Source) -> DataFrame:
    """Return invalid raw ledger lines with their rejection reasons."""
    return rejected_ledger_lines(open_tables(spark, source).raw_gl_opex_monthly)


def pos_row_accounting(spark: SparkSession, source: Source) -> DataFrame:
    """Return each extract's raw row counts by disposition. Raises ``IntegrityError`` if they do not reconcile."""
    tables = open_tables(spark, source)
    return reconcile_row_counts(tables.raw_pos_sales, tables.counted_lines)
