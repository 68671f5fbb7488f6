"""Peer benchmarks for branches and cashiers. Peer metrics are ratios of sums, never averages of ratios."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, least, when

from tillmart.catalog import Source, open_tables
from tillmart.functions.money import cross_difference, exceeds_percent, percent, ratio
from tillmart.measures import entries
from tillmart.measures.formulas import select_report_columns
from tillmart.measures.monthly import monthly_totals, roll_up
from tillmart.operators.joins import broadcast_periods
from tillmart.operators.summing import (
    group_total_excluding_row,
    sum_columns,
    total,
    with_group_totals,
)
from tillmart.sources.scratch import checkpoint_frame


def cost_driver_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each branch's cost-to-sales ratio per account with all other branches and compute the excess cost."""
    tables = open_tables(spark, source)
    money = tables.settings.money
    keys = ["fiscal_year", "branch_code"]
    branch_sales = checkpoint_frame(total(entries.sales(tables), keys, "sales"))
    group_sales = branch_sales.groupBy("fiscal_year").agg(
        F.sum("sales").alias("group_sales")
    )
    costs = total(entries.operating_costs(tables), [*keys, "account_code"], "opex")
    account_totals = (
        with_group_totals(costs, ["fiscal_year", "account_code"], "opex")
        .join(broadcast_periods(group_sales), "fiscal_year", "left")
        .join(branch_sales, keys, "left")
        .fillna(0, ["sales", "group_sales"])
    )
    peer_cost_ratio = ratio(
        group_total_excluding_row("opex"), group_total_excluding_row("sales")
    )
    return account_totals.select(
        *keys,
        "account_code",
        money.rounded("opex").alias("amount"),
        percent("opex", "sales").alias("share_pct"),
        (peer_cost_ratio * 100).alias("others_share_pct"),
        money.unrounded(col("opex") - col("sales") * peer_cost_ratio).alias(
            "excess_cost"
        ),
    )


def underperformance_drivers(spark: SparkSession, source: Source) -> DataFrame:
    """Find branches with an EBITDA margin below the group's and identify the main driver: sales, margin or costs.

    The effects are the profit on sales above budget, the gross profit above the group's margin, and
    the savings relative to the group's cost-to-sales ratio. The lowest effect is reported as the driver.
    """
    tables = open_tables(spark, source)
    money = tables.settings.money
    yearly_totals = roll_up(
        monthly_totals(tables, ledger=True, budget=True), "fiscal_year", "branch_code"
    )
    branch_vs_group = with_group_totals(
        yearly_totals, ["fiscal_year"], "sales", "gross_profit", "opex", "ebitda"
    )

    # Scale every term by group sales to avoid division, so comparisons and ties are exact.
    sales = col("sales")
    group_sales = col("group_sales")
    is_underperforming = (
        cross_difference("ebitda", group_sales, "group_ebitda", sales) < 0
    )
    budget_sales = coalesce("budget_sales", sales)
    effects = {
        "sales_effect": cross_difference(
            "group_gross_profit", sales, "group_gross_profit", budget_sales
        ),
        "margin_effect": cross_difference(
            "gross_profit", group_sales, "group_gross_profit", sales
        ),
        "cost_effect": cross_difference("group_opex", sales, "opex", group_sales),
    }
    min_effect = least(*effects)
    main_driver = when(col("sales_effect") == min_effect, "sales").when(
        col("margin_effect") == min_effect, "margin"
    )
    return select_report_columns(
        branch_vs_group.where(
            (sales > 0) & (group_sales > 0) & is_underperforming
        ).withColumns(effects),
        money,
        "fiscal_year",
        "branch_code",
        "sales",
        "ebitda",
        *(money.unrounded(ratio(name, "group_sales")).alias(name) for name in effects),
        main_driver.otherwise("costs").alias("driver"),
    )


def discount_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each branch's yearly discount rate with all other branches and compute the margin lost."""
    tables = open_tables(spark, source)
    money = tables.settings.money
    yearly_totals = total(
        entries.sales(tables), ["fiscal_year", "branch_code"], "gross_sales", "discount"
    )
    peer_discount_rate = ratio(
        group_total_excluding_row("discount"), group_total_excluding_row("gross_sales")
    )
    return select_report_columns(
        with_group_totals(yearly_totals, ["fiscal_year"], "gross_sales", "discount"),
        money,
        "fiscal_year",
        "branch_code",
        "gross_sales",
        "discount",
        "discount_pct",
        (peer_discount_rate * 100).alias("others_discount_pct"),
        money.unrounded(
            col("discount") - col("gross_sales") * peer_discount_rate
        ).alias("margin_cost"),
        exceeds_percent(
            "discount", "gross_sales", tables.settings.discount_limit_pct
        ).alias("is_outlier"),
    )


def cashier_discount_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compare cashier discount and void rates within each branch to separate individual from branch-wide patterns."""
    tables = open_tables(spark, source)
    amount_cols = ("gross_sales", "discount", "sales", "void_value")
    cashier_totals = (
        entries.sales_and_voids(tables)
        .groupBy("branch_code", "cashier")
        .agg(
            count_if(~col("is_void")).alias("sales_lines"),
            count_if("is_void").alias("void_lines"),
            *sum_columns(*amount_cols),
        )
    )
    return select_report_columns(
        with_group_totals(cashier_totals, ["branch_code"], *amount_cols),
        tables.settings.money,
        "branch_code",
        "cashier",
        "sales_lines",
        "void_lines",
        "discount_pct",
        percent(
            group_total_excluding_row("discount"),
            group_total_excluding_row("gross_sales"),
        ).alias("colleagues_discount_pct"),
        "void_pct",
        percent(
            group_total_excluding_row("void_value"), group_total_excluding_row("sales")
        ).alias("colleagues_void_pct"),
    )
