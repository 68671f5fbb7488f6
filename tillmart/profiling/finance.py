"""Profiles of the ledger, the budget sheet and the finance control totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_format,
    expr,
    isnull,
    zeroifnull,
)

from tillmart.catalog import Source, open_tables
from tillmart.functions.money import AMOUNT_TYPE
from tillmart.functions.parsing import read_amount, read_period
from tillmart.functions.text import tidy
from tillmart.measures import entries
from tillmart.operators.summing import sum_where, total
from tillmart.schemas import FEED_COLUMNS
from tillmart.staging.finance import budget_cells, stage_control_totals


def profile_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the raw ledger by account, with account group, totals, period range and credit lines."""
    tables = open_tables(spark, source)
    lines = tables.raw_gl_opex_monthly.withColumns(
        {"amount": read_amount("amount_excl"), "month": read_period("period")}
    )
    is_credit = col("amount") < 0
    account_stats = lines.groupBy("account_code").agg(
        count("*").alias("line_count"),
        count_if(isnull("amount")).alias("unreadable_lines"),
        zeroifnull(F.sum("amount")).cast(AMOUNT_TYPE).alias("total"),
        count_if(is_credit).alias("negative_lines"),
        zeroifnull(sum_where(is_credit, "amount"))
        .cast(AMOUNT_TYPE)
        .alias("negative_total"),
        date_format(F.min("month"), "yyyy/MM").alias("first_period"),
        date_format(F.max("month"), "yyyy/MM").alias("last_period"),
    )
    enriched_stats = account_stats.join(tables.raw_gl_accounts, "account_code", "left")
    return enriched_stats.select(
        *FEED_COLUMNS["gl_accounts"], *account_stats.columns[1:]
    )


def profile_ledger_credits(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw ledger lines with negative amounts, to help distinguish real credits from sign errors."""
    return open_tables(spark, source).raw_gl_opex_monthly.where(
        read_amount("amount_excl") < 0
    )


def profile_budget_sheet(spark: SparkSession, source: Source) -> DataFrame:
    """Count the parseable, blank and unparseable cells in each month column of the budget sheet."""
    cells = budget_cells(open_tables(spark, source).raw_budget_wide)
    is_blank = tidy("cell").isNull()
    is_parseable = read_amount("cell").isNotNull()
    return cells.groupBy("month_column").agg(
        count_if(is_parseable).alias("readable_cells"),
        count_if(is_blank).alias("blank_cells"),
        count_if(~is_blank & ~is_parseable).alias("unreadable_cells"),
    )


def profile_vat_test(spark: SparkSession, source: Source) -> DataFrame:
    """Infer whether POS prices include VAT by comparing sales with and without VAT to the finance control totals."""
    tables = open_tables(spark, source)
    money = tables.settings.money
    yearly_sales = total(entries.sales(tables), ["fiscal_year"], "sales")
    periods = (
        stage_control_totals(tables.raw_finance_control_totals)
        .join(yearly_sales, "fiscal_year", "left")
        .select(
            "period",
            money.rounded(money.with_vat("sales")).alias("pos_as_is"),
            money.rounded("sales").alias("pos_less_vat"),
            "finance_sales",
        )
    )
    includes_vat = expr(
        "abs(pos_less_vat - finance_sales) < abs(pos_as_is - finance_sales)"
    )
    return periods.withColumn("includes_vat", includes_vat)
