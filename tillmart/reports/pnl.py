"""Profit and loss (P&L) reports, from sales down to EBITDA."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    explode,
    lit,
    sequence,
    try_divide,
    when,
)

from tillmart.catalog import Source, open_tables
from tillmart.functions.money import change_percent, wide
from tillmart.measures import entries
from tillmart.measures.branches import explode_levels, with_branch
from tillmart.measures.daily import with_daily_totals
from tillmart.measures.formulas import select_report_columns
from tillmart.measures.monthly import has_pnl, monthly_totals, roll_up
from tillmart.operators.reshape import fill_periods
from tillmart.operators.summing import sum_where
from tillmart.settings import Settings


def pnl_by_fiscal_year(spark: SparkSession, source: Source) -> DataFrame:
    """The group's sales, gross profit, operating expenses and EBITDA, as finance signs them off.

    A year is listed once it has both sales and operating costs.
    """
    tables = open_tables(spark, source)
    yearly = roll_up(monthly_totals(tables, by=(), ledger=True), "fiscal_year").where(
        "sales_rows > 0 and opex_rows > 0"
    )
    gp_pct = (
        try_divide(wide("gross_profit") * 100, wide("sales"))
        .cast("decimal(18,1)")
        .alias("gp_pct")
    )
    return select_report_columns(
        yearly,
        tables.settings.money,
        "fiscal_year",
        "sales",
        "gross_profit",
        gp_pct,
        "opex",
        "ebitda",
    )


def monthly_branch_pnl(spark: SparkSession, source: Source) -> DataFrame:
    """Return each branch's monthly P&L and margins. A month with only costs is reported as a loss."""
    tables = open_tables(spark, source)
    return select_report_columns(
        monthly_totals(tables, ledger=True),
        tables.settings.money,
        "branch_code",
        "month_start",
        "sales",
        "cost_of_sales",
        "gross_profit",
        "opex",
        "labour",
        "ebitda",
        "gp_pct",
        "opex_pct",
        "labour_pct",
        "ebitda_pct",
    )


def pnl_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up the P&L to group, region, ownership and branch level, by fiscal year, half and quarter."""
    tables = open_tables(spark, source)
    calendar = tables.settings.calendar
    quarterly = roll_up(
        monthly_totals(tables, ledger=True),
        "branch_code",
        "fiscal_year",
        calendar.half("month_start").alias("half"),
        calendar.quarter("month_start").alias("quarter"),
    )
    enriched = with_branch(tables, quarterly, "region", "ownership")
    by_level = explode_levels(enriched, "group", "region", "ownership", "branch")
    by_period = by_level.withColumn(
        "period", explode(array(lit("FY"), "half", "quarter"))
    )
    keys = ("level", "member", "fiscal_year", "period")
    return select_report_columns(
        roll_up(by_period, *keys),
        tables.settings.money,
        *keys,
        "sales",
        "gross_profit",
        "opex",
        "ebitda",
        "gp_pct",
        "ebitda_pct",
    )


def fiscal_ytd_pnl(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each branch's fiscal YTD P&L with budget and the prior year, for each month up to the last sale."""
    tables = with_daily_totals(open_tables(spark, source), "sales", "gross_profit")
    calendar = tables.settings.calendar
    amount_cols = ("sales", "gross_profit", "ebitda", "budget_sales", "sales_ly")
    keys = ("branch_code", "year_start")
    monthly = monthly_totals(tables, ledger=True, budget=True, last_year=True)
    monthly = monthly.withColumn("year_start", calendar.period_start("month_start", 12))
    fiscal_months = sequence(
        "year_start", add_months("year_start", 11), F.expr("interval 1 month")
    )
    filled = fill_periods(
        monthly,
        keys,
        "month_start",
        amount_cols,
        when(bool_or(has_pnl()), fiscal_months),
    )
    months_to_date = filled.where(col("month_start") <= tables.last_sale.scalar())

    ytd_window = Window.partitionBy(*keys).orderBy("month_start")
    ytd_cols = {f"{name}_ytd": F.sum(name).over(ytd_window) for name in amount_cols}
    return (
        months_to_date.fillna(0, ["sales", "gross_profit", "ebitda"])
        .withColumns(ytd_cols)
        .select(
            "branch_code",
            "month_start",
            calendar.year("month_start").alias("fiscal_year"),
            *tables.settings.money.in_cents(*ytd_cols),
            change_percent("sales_ytd", "budget_sales_ytd").alias(
                "sales_vs_budget_pct"
            ),
            change_percent("sales_ytd", "sales_ly_ytd").alias("sales_growth_pct"),
        )
    )


def opex_by_month_wide(spark: SparkSession, source: Source) -> DataFrame:
    """Return each branch's operating expenses by account, pivoted to one column per fiscal month."""
    tables = open_tables(spark, source)
    by_account = entries.operating_costs(tables).groupBy(
        "branch_code", "fiscal_year", "account_code", "account_name"
    )
    return by_account.agg(*_month_columns("opex", tables.settings))


def branch_pnl_by_month_wide(spark: SparkSession, source: Source) -> DataFrame:
    """Return each branch's P&L statement: one row per line item from sales to EBITDA, one column per month."""
    tables = open_tables(spark, source)
    pnl_lines = monthly_totals(tables, ledger=True).unpivot(
        ["branch_code", "fiscal_year", "month_start"],
        ["sales", "cost_of_sales", "gross_profit", "opex", "ebitda"],
        "pl_line",
        "amount",
    )
    return pnl_lines.groupBy("branch_code", "fiscal_year", "pl_line").agg(
        *_month_columns("amount", tables.settings)
    )


def _month_columns(amount: str, settings: Settings) -> list[Column]:
    """Build aggregates that sum ``amount`` for each month (null if it has no rows) and for the full year."""
    month_no = settings.calendar.month_no("month_start")
    agg_exprs = {
        name: sum_where(month_no == i, amount)
        for i, name in enumerate(settings.calendar.month_names, 1)
    }
    agg_exprs["year_total"] = F.sum(amount)
    return [
        settings.money.rounded(expr).alias(name) for name, expr in agg_exprs.items()
    ]
