"""Gross margin analyses: cost and price increases, and budgeted versus actual margin."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    datediff,
    desc,
    lag,
    struct,
    when,
)

from tillmart.catalog import Source, open_tables
from tillmart.measures import entries
from tillmart.measures.formulas import measure, select_report_columns
from tillmart.measures.monthly import monthly_totals, roll_up
from tillmart.operators.joins import with_summary_columns
from tillmart.operators.summing import total
from tillmart.sources.scratch import checkpoint_frame
from tillmart.tables import Tables


def margin_dip(
    spark: SparkSession,
    source: Source,
    costs_rose: date = date(2025, 4, 1),
    prices_rose: date = date(2025, 7, 1),
) -> DataFrame:
    """Compute each category's margin before, during and after the lag between cost and price increases.

    ``gp_lost`` is the additional gross profit that the phase's sales would have earned at the "before" margin.
    Lines without a cost are excluded.
    """
    tables = open_tables(spark, source)
    money = tables.settings.money
    txn_date = col("txn_date")
    phase = (
        when(txn_date < costs_rose, "before")
        .when(txn_date < prices_rose, "during")
        .otherwise("after")
    )
    amount_cols = ("units", "gross_sales", "sales", "cost_of_sales", "gross_profit")
    item_totals = total(
        entries.costed_sales(tables).where("has_cost"),
        ["item_code", phase.alias("phase")],
        *amount_cols,
    )
    category_totals = total(
        entries.with_category(tables, item_totals), ["category", "phase"], *amount_cols
    )

    margin = measure("gp_pct", money)
    baseline_margin = F.max(when(col("phase") == "before", margin)).over(
        Window.partitionBy("category")
    )
    return select_report_columns(
        category_totals.withColumn(
            "gp_lost", (baseline_margin - margin) / 100 * money.unrounded("sales")
        ),
        money,
        "category",
        "phase",
        "sales",
        "gp_pct",
        "avg_selling_price",
        "avg_unit_cost",
        "gp_lost",
    )


def cost_price_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the lag in days from each supplier cost increase to the item's first higher POS price.

    Requires POS prices, which are available in a warehouse but not in the published marts.
    """
    tables = open_tables(spark, source)
    cost_increases = tables.stg_costs.select(
        "item_code",
        col("effective_from").alias("cost_date"),
        lag("unit_cost_excl")
        .over(Window.partitionBy("item_code").orderBy("effective_from"))
        .alias("old_cost"),
        col("unit_cost_excl").alias("new_cost"),
    ).where("new_cost > old_cost")

    cost_date = col("cost_date")
    prior_prices = F.filter("days", lambda day: day["txn_date"] < cost_date)
    increased_prices = F.filter(
        "days",
        lambda day: (day["txn_date"] >= cost_date) & (day["price"] > col("old_price")),
    )
    increases_with_prices = (
        cost_increases.join(_get_daily_modal_prices(tables), "item_code", "left")
        .withColumn("old_price", array_max(prior_prices)["price"])
        .withColumn("first_dearer", array_min(increased_prices))
    )
    return increases_with_prices.select(
        *cost_increases.columns,
        "old_price",
        col("first_dearer.txn_date").alias("price_date"),
        col("first_dearer.price").alias("new_price"),
        datediff("first_dearer.txn_date", cost_date).alias("lag_days"),
    )


def budget_margin_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each year's budgeted gross margin with the actual margin and the all-time best monthly margin."""
    tables = open_tables(spark, source)
    money = tables.settings.money
    months = checkpoint_frame(monthly_totals(tables, by=(), budget=True))
    best_month = (
        months.where("sales > 0")
        .select(
            col("month_start").alias("best_month"),
            measure("gp_pct", money).alias("best_month_gp_pct"),
        )
        .orderBy(desc("best_month_gp_pct"), "best_month")
        .limit(1)
    )
    yearly_margins = select_report_columns(
        roll_up(months, "fiscal_year"),
        money,
        "fiscal_year",
        "budget_gp_pct",
        measure("gp_pct", money).alias("actual_gp_pct"),
        "sales_vs_budget_pct",
        "gp_vs_budget_pct",
    )
    return with_summary_columns(yearly_margins, best_month).withColumn(
        "is_above_best", col("budget_gp_pct") > col("best_month_gp_pct")
    )


def _get_daily_modal_prices(tables: Tables) -> DataFrame:
    """Collect each item's most frequent price per day into a ``days`` array, bounded by the calendar's length."""
    sales_lines = tables.stg_sales.where(
        entries.is_sale() & tables.settings.calendar.contains("txn_date")
    )
    return (
        sales_lines.groupBy("item_code", "txn_date", "unit_price_incl")
        .count()
        .groupBy("item_code", "txn_date")
        .agg(
            F.max(struct("count", "unit_price_incl"))["unit_price_incl"].alias("price")
        )
        .groupBy("item_code")
        .agg(collect_list(struct("txn_date", "price")).alias("days"))
    )
