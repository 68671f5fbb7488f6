"""Reports comparing actuals with budget and the prior year.

The prior year covers the same dates one year earlier, cut off at the last sale date, so a partial
period is never compared with a complete one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit

from tillmart.catalog import Source, open_tables
from tillmart.functions.fiscal import period_last_day
from tillmart.measures.branches import (
    count_like_for_like,
    like_for_like_amounts,
    explode_levels,
    with_branch,
    with_period,
)
from tillmart.measures.daily import with_daily_totals
from tillmart.measures.formulas import measure, select_report_columns
from tillmart.measures.monthly import has_pnl, monthly_totals, roll_up
from tillmart.operators.reshape import explode_variants, union_by_name
from tillmart.operators.summing import total

MONTHS_PER_GRAIN = {"year": 12, "quarter": 3, "month": 1}


def budget_variance(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each branch's monthly sales and gross profit with its budget."""
    tables = open_tables(spark, source)
    return select_report_columns(
        monthly_totals(tables, budget=True),
        tables.settings.money,
        "branch_code",
        "month_start",
        "sales",
        "budget_sales",
        "sales_vs_budget_pct",
        "gross_profit",
        "budget_gp",
        "gp_vs_budget_pct",
    )


def last_year_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each branch's monthly sales and margin with the same dates in the prior year."""
    tables = with_daily_totals(open_tables(spark, source), "sales", "gross_profit")
    return select_report_columns(
        monthly_totals(tables, last_year=True),
        tables.settings.money,
        "branch_code",
        "month_start",
        "sales",
        "sales_ly",
        "sales_growth_pct",
        "gross_profit",
        "gp_ly",
        "gp_pct",
        "gp_pct_ly",
    )


def sales_trend_vs_budget(spark: SparkSession, source: Source) -> DataFrame:
    """Compare monthly group and regional sales with budget and the prior year."""
    tables = with_daily_totals(open_tables(spark, source), "sales")
    monthly = with_branch(
        tables,
        monthly_totals(tables, costs=False, budget=True, last_year=True),
        "region",
    )
    keys = ("level", "member", "month_start")
    return select_report_columns(
        roll_up(explode_levels(monthly, "group", "region"), *keys),
        tables.settings.money,
        *keys,
        "sales",
        "budget_sales",
        "sales_ly",
        "sales_vs_budget_pct",
        "sales_growth_pct",
    )


def like_for_like_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return like-for-like sales growth for every fiscal year, quarter and month.

    A branch qualifies if it traded throughout the period in both years, based on its opening and closing dates.
    """
    tables = with_daily_totals(open_tables(spark, source), "sales")
    money = tables.settings.money

    def explode_periods(df: DataFrame) -> DataFrame:
        grains = {
            grain: {"months": lit(num_months)}
            for grain, num_months in MONTHS_PER_GRAIN.items()
        }
        return with_period(tables, explode_variants(df, "grain", grains), col("months"))

    keys = ("grain", "period_start", "period_end")
    amount_cols = ("sales", "sales_ly", "lfl_sales", "lfl_sales_ly")
    periods = (
        explode_periods(
            tables.dim_date.where("date = month_start").select("month_start")
        )
        .select(*keys)
        .distinct()
    )
    monthly = with_branch(
        tables,
        monthly_totals(tables, costs=False, last_year=True),
        "open_date",
        "close_date",
    )
    sales = (
        explode_periods(monthly)
        .withColumns(like_for_like_amounts())
        .select(*keys, *amount_cols)
    )
    store_counts = count_like_for_like(tables.dim_branch, periods)
    period_totals = total(
        union_by_name([periods, sales, store_counts]), keys, "lfl_stores", *amount_cols
    )
    return select_report_columns(
        period_totals.fillna(0, ["lfl_stores", "sales", "lfl_sales"]),
        money,
        *keys,
        "lfl_stores",
        "lfl_sales",
        "lfl_sales_ly",
        "lfl_growth_pct",
        measure("sales_growth_pct", money).alias("total_growth_pct"),
    )


def executive_summary(spark: SparkSession, source: Source) -> DataFrame:
    """The group's seven headline figures for each fiscal year."""
    tables = with_daily_totals(open_tables(spark, source), "sales", "gross_profit")
    monthly = monthly_totals(tables, ledger=True, budget=True, last_year=True)
    year_start = tables.settings.calendar.period_start("month_start", 12)
    year_end = least(period_last_day(year_start, 12), tables.last_sale.scalar())
    monthly_with_lfl = (
        with_branch(tables, monthly, "open_date", "close_date")
        .withColumns({"period_start": year_start, "period_end": year_end})
        .withColumns(like_for_like_amounts())
    )
    return select_report_columns(
        roll_up(monthly_with_lfl, "fiscal_year").where(has_pnl()),
        tables.settings.money,
        "fiscal_year",
        "sales",
        "gross_profit",
        "gp_pct",
        "ebitda",
        "sales_vs_budget_pct",
        "sales_growth_pct",
        "lfl_growth_pct",
    )


def branch_scorecard(
    spark: SparkSession,
    source: Source,
    low_gp_pct: float = 54.0,
    high_opex_pct: float = 48.0,
) -> DataFrame:
    """Return nine KPIs per branch and fiscal year, flagging low margins and high operating expenses."""
    tables = with_daily_totals(
        open_tables(spark, source), "gross_sales", "discount", "sales", "gross_profit"
    )
    monthly = monthly_totals(tables, ledger=True, budget=True, last_year=True)
    yearly = roll_up(monthly, "branch_code", "fiscal_year").where(has_pnl())
    scorecard = select_report_columns(
        with_branch(tables, yearly, "branch_name"),
        tables.settings.money,
        "branch_code",
        "fiscal_year",
        "branch_name",
        "sales",
        "sales_vs_budget_pct",
        "sales_growth_pct",
        "gp_pct",
        "discount_pct",
        "opex_pct",
        "labour_pct",
        "ebitda",
        "ebitda_pct",
    )
    flags = {
        "is_low_gp": col("gp_pct") < low_gp_pct,
        "is_high_opex": col("opex_pct") > high_opex_pct,
    }
    return scorecard.withColumns(flags).fillna(False, list(flags))
