"""Queries for the individual star schema tables."""

from pyspark.sql import DataFrame, SparkSession

from tillmart.catalog import Source, open_tables
from tillmart.schemas import columns_of


def fact_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return sale and refund lines with the unit cost as of the transaction date, cost of sales and gross profit."""
    return open_tables(spark, source).fact_sales.select(columns_of("fact_sales"))


def fact_voids(spark: SparkSession, source: Source) -> DataFrame:
    """Return void lines, which are kept separate from sales to compute the void rate."""
    return open_tables(spark, source).fact_voids.select(columns_of("fact_voids"))


def fact_opex(spark: SparkSession, source: Source) -> DataFrame:
    """Return the net ledger amount per branch, month and account."""
    return open_tables(spark, source).fact_opex


def fact_budget(spark: SparkSession, source: Source) -> DataFrame:
    """Return the budget with one row per branch, month and measure."""
    return open_tables(spark, source).fact_budget


def dim_date(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fiscal calendar, flagging days on or before the last sale date."""
    return open_tables(spark, source).dim_date


def dim_branch(spark: SparkSession, source: Source) -> DataFrame:
    """Return one typed row per branch, with its opening and closing dates."""
    return open_tables(spark, source).dim_branch


def dim_item(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per item, resolving conflicting item master records by the latest till price."""
    return open_tables(spark, source).dim_item


def dim_account(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per ledger account, flagging those included in EBITDA."""
    return open_tables(spark, source).dim_account
