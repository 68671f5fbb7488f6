"""Trading analyses: sales growth, branch closures and weekly sales anomalies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    expr,
    get,
    isnotnull,
    isnull,
    sequence,
    size,
    sort_array,
    when,
    zeroifnull,
)

from tillmart.catalog import Source, open_tables
from tillmart.functions.money import change_percent, percent
from tillmart.measures import entries
from tillmart.measures.branches import is_like_for_like, with_branch, with_period
from tillmart.measures.daily import with_daily_totals
from tillmart.measures.monthly import has_pnl, monthly_totals
from tillmart.operators.reshape import fill_periods
from tillmart.operators.summing import sum_where, sum_columns, total


def growth_decomposition(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose yearly sales growth by branch class: like-for-like, opened, closed and unknown."""
    tables = with_daily_totals(open_tables(spark, source), "sales")
    monthly_sales = with_period(
        tables, monthly_totals(tables, costs=False, last_year=True), 12
    )
    yearly_sales = total(
        monthly_sales,
        ["branch_code", "fiscal_year", "period_start", "period_end"],
        "sales",
        "sales_ly",
    )
    branch_class = (
        when(isnull("open_date"), "unknown")
        .when(col("close_date") < col("period_end"), "closed")
        .when(is_like_for_like(), "like_for_like")
        .otherwise("opened")
    )
    class_totals = (
        with_branch(tables, yearly_sales, "open_date", "close_date")
        .groupBy("fiscal_year", branch_class.alias("branch_class"))
        .agg(count("*").alias("branch_count"), *sum_columns("sales", "sales_ly"))
        .withColumn(
            "all_sales_ly", F.sum("sales_ly").over(Window.partitionBy("fiscal_year"))
        )
        .where(isnotnull("all_sales_ly"))
        .fillna(0, "sales_ly")
        .withColumn("sales_change", col("sales") - col("sales_ly"))
    )
    return class_totals.select(
        "fiscal_year",
        "branch_class",
        "branch_count",
        *tables.settings.money.in_cents("sales", "sales_ly", "sales_change"),
        percent("sales_change", "all_sales_ly").alias("contribution_pct"),
    )


def closure_case(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise each closed branch's sales trend, loss-making months and budget misses.

    A branch's final period runs from the start of the fiscal year in which it closed through its last month.
    """
    tables = with_daily_totals(open_tables(spark, source), "sales", "gross_profit")
    calendar = tables.settings.calendar
    money = tables.settings.money
    closed_branches = tables.dim_branch.where(
        col("close_date").between(calendar.first_day, tables.last_sale.scalar())
    )
    final_periods = closed_branches.select(
        "branch_code",
        "close_date",
        calendar.period_start("close_date", 12).alias("span_start"),
    )
    branch_months = final_periods.join(
        monthly_totals(tables, ledger=True, budget=True), "branch_code", "left"
    )

    month = col("month_start")
    start = col("span_start")
    end = col("close_date")
    month_next_year = add_months(month, 12)
    in_final_period = month.between(start, end)
    closure_metrics = branch_months.groupBy("branch_code", "close_date").agg(
        zeroifnull(sum_where(in_final_period, "sales")).alias("final_sales"),
        zeroifnull(sum_where(in_final_period, "ebitda")).alias("final_ebitda"),
        sum_where(has_pnl() & month_next_year.between(start, end), "sales").alias(
            "sales_ly"
        ),
        sum_where(
            has_pnl() & (month_next_year >= start) & (month < start), "ebitda"
        ).alias("prior_year_ebitda"),
        count_if(in_final_period & (col("ebitda") < 0)).alias("loss_months"),
        count_if((month <= end) & isnotnull("budget_sales")).alias("budgeted_months"),
        count_if((month <= end) & (col("sales") < col("budget_sales"))).alias(
            "missed_months"
        ),
    )
    return closure_metrics.select(
        "branch_code",
        "close_date",
        *money.in_cents("final_sales", "sales_ly"),
        change_percent("final_sales", "sales_ly").alias("sales_growth_pct"),
        *money.in_cents("final_ebitda", "prior_year_ebitda"),
        "loss_months",
        "budgeted_months",
        "missed_months",
    )


def unusual_trading_weeks(
    spark: SparkSession,
    source: Source,
    history_weeks: int = 8,
    low_pct: int = 25,
    high_pct: int = 300,
) -> DataFrame:
    """Find complete weeks in which a branch's sales are far below or above its trailing median.

    Weeks without sales lines are zero-filled, so missing data is flagged as a low week.
    """
    tables = open_tables(spark, source)
    weekly_sales = total(entries.sales(tables), ["branch_code", "week_start"], "sales")
    week_spine = sequence(
        F.min("week_start"), F.max("week_start"), expr("interval 7 days")
    )
    filled_weeks = fill_periods(
        weekly_sales, ["branch_code"], "week_start", ["sales"], week_spine
    )
    filled_weeks = filled_weeks.withColumn(
        "sales", tables.settings.money.rounded(zeroifnull("sales"))
    )

    trailing_window = (
        Window.partitionBy("branch_code")
        .orderBy("week_start")
        .rowsBetween(-history_weeks, -1)
    )
    history = col("history")
    sales = col("sales")
    median_sales = col("usual_sales")
    eligible_weeks = (
        filled_weeks.withColumn(
            "history", sort_array(collect_list("sales").over(trailing_window))
        )
        .where(
            (size(history) == history_weeks)
            & (date_add("week_start", 6) <= tables.last_sale.scalar())
        )
        .withColumn(
            "usual_sales",
            (get(history, (history_weeks - 1) // 2) + get(history, history_weeks // 2))
            / 2,
        )
        .where(median_sales > 0)
    )
    direction = when(sales * 100 < median_sales * low_pct, "low").when(
        sales * 100 > median_sales * high_pct, "high"
    )
    flagged_weeks = eligible_weeks.select(
        "branch_code",
        "week_start",
        "sales",
        median_sales.cast("double"),
        direction.alias("direction"),
    )
    return flagged_weeks.where(isnotnull("direction"))
