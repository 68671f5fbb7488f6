"""Margin and product mix reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, row_number

from tillmart.catalog import Source, open_tables
from tillmart.functions.money import percent, wide
from tillmart.measures import entries
from tillmart.measures.formulas import select_report_columns
from tillmart.operators.joins import with_summary_columns
from tillmart.operators.summing import total
from tillmart.sources.scratch import checkpoint_frame


def margin_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return the group's average selling price, average unit cost and gross margin per month."""
    tables = open_tables(spark, source)
    monthly = total(
        entries.costed_sales(tables),
        ["month_start"],
        "units",
        "gross_sales",
        "sales",
        "cost_of_sales",
        "gross_profit",
    )
    return select_report_columns(
        monthly,
        tables.settings.money,
        "month_start",
        "units",
        "sales",
        "avg_selling_price",
        "avg_unit_cost",
        "gp_pct",
    )


def category_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales, share of sales and gross margin per product category."""
    tables = open_tables(spark, source)
    amount_cols = ("units", "sales", "gross_profit")
    item_totals = total(entries.costed_sales(tables), ["item_code"], *amount_cols)
    category_totals = checkpoint_frame(
        total(entries.with_category(tables, item_totals), ["category"], *amount_cols)
    )
    with_total = with_summary_columns(
        category_totals, category_totals.agg(F.sum("sales").alias("all_items_sales"))
    )
    return select_report_columns(
        with_total,
        tables.settings.money,
        "category",
        *amount_cols,
        "sales_mix_pct",
        "gp_pct",
    )


def top_items_per_branch(
    spark: SparkSession, source: Source, count: int = 5
) -> DataFrame:
    """Return each branch's best-selling items per fiscal year, with their share of its total sales."""
    tables = open_tables(spark, source)
    item_totals = total(
        entries.sales(tables),
        ["branch_code", "fiscal_year", "item_code"],
        "units",
        "sales",
    )
    # Each window partition has one row per item, regardless of how many sales lines the branch has.
    branch_year_window = Window.partitionBy("branch_code", "fiscal_year")
    ranked = item_totals.withColumns(
        {
            "item_rank": row_number().over(
                branch_year_window.orderBy(desc("sales"), "item_code")
            ),
            "all_items_sales": F.sum("sales").over(branch_year_window),
        }
    )
    return select_report_columns(
        entries.with_item(
            tables, ranked.where(col("item_rank") <= count), "description"
        ),
        tables.settings.money,
        "branch_code",
        "fiscal_year",
        "item_rank",
        "item_code",
        "description",
        "units",
        "sales",
        "sales_mix_pct",
    )


def price_what_if(
    spark: SparkSession, source: Source, rises_pct: Sequence[int] = (1, 2, 5)
) -> DataFrame:
    """Estimate the yearly gross profit gain from each price increase, assuming constant volumes and costs.

    Lines without a cost are excluded because they have no baseline profit.
    """
    tables = open_tables(spark, source)
    yearly = total(
        entries.costed_sales(tables).where("has_cost"),
        ["fiscal_year"],
        "sales",
        "gross_profit",
    )
    scenarios = (
        yearly.withColumn("rise_pct", explode(lit(list(rises_pct))))
        .withColumn("gp_gain", wide("sales") * col("rise_pct") / 100)
        .withColumn("new_gross_profit", col("gross_profit") + col("gp_gain"))
    )
    return scenarios.select(
        "fiscal_year",
        "rise_pct",
        *tables.settings.money.in_cents(
            "sales", "gross_profit", "gp_gain", "new_gross_profit"
        ),
        percent("new_gross_profit", col("sales") + col("gp_gain")).alias("new_gp_pct"),
    )
