"""Operational KPI reports for branches.

Transactions are counted by first aggregating the lines to one row per transaction. That shuffle is keyed
by transaction ID, so a very large branch is spread across all tasks instead of causing skew.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    hour,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from tillmart.catalog import Source, open_tables
from tillmart.functions.fiscal import day_of_week_no
from tillmart.functions.money import exceeds_percent, percent
from tillmart.measures import entries
from tillmart.measures.branches import explode_levels, with_branch
from tillmart.measures.formulas import select_report_columns
from tillmart.operators.reshape import explode_variants, union_by_name
from tillmart.operators.summing import sum_where, sum_columns, total
from tillmart.tables import Tables

_AMOUNTS = ("gross_sales", "discount", "sales", "void_value")
_COUNTS = ("transactions", "drink_transactions")


def weekly_store_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return each branch's weekly transactions, average ticket, discounts, voids and drink attach rate."""
    tables = open_tables(spark, source)
    keys = ("branch_code", "week_start")
    weekly = total(
        _aggregate_by_transaction(_flagged_lines(tables), *keys),
        keys,
        *_AMOUNTS,
        *_COUNTS,
    )
    return select_report_columns(
        weekly,
        tables.settings.money,
        *keys,
        "transactions",
        "sales",
        "avg_ticket",
        "discount_pct",
        "void_value",
        "void_pct",
        "drink_attach_pct",
    )


def yearly_store_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return store KPIs, including labour, per fiscal year at branch, region and group level.

    A transaction ID shared by two branches is counted once per branch and once for the group.
    """
    tables = open_tables(spark, source)
    levels = ("group", "region", "branch")
    keys = ("fiscal_year", "level", "member")
    # All three levels reuse one shuffle on txn_id. Rows per transaction are bounded by the line number range.
    lines = with_branch(tables, _flagged_lines(tables), "region").repartition("txn_id")
    txns = explode_levels(
        _aggregate_by_transaction(lines, "fiscal_year", "region", "branch_code"),
        *levels,
    )
    labour = total(
        entries.operating_costs(tables), ["fiscal_year", "branch_code"], "labour"
    )
    combined = union_by_name(
        [
            _aggregate_by_transaction(txns, *keys),
            explode_levels(with_branch(tables, labour, "region"), *levels),
        ]
    )
    yearly = total(combined, keys, *_AMOUNTS, *_COUNTS, "labour").where(
        isnotnull("transactions")
    )
    return select_report_columns(
        yearly.fillna(0, "labour"),
        tables.settings.money,
        *keys,
        "transactions",
        "avg_ticket",
        "discount_pct",
        "void_pct",
        "drink_attach_pct",
        "labour_pct",
    )


def ops_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Return alerts for branches that exceed the weekly discount or monthly labour threshold."""
    tables = open_tables(spark, source)
    settings = tables.settings
    sales_totals = total(
        entries.sales(tables),
        ["branch_code", "week_start", "month_start"],
        "gross_sales",
        "discount",
        "sales",
    )
    ratios = {
        "discount": {
            "period_start": col("week_start"),
            "part": col("discount"),
            "whole": col("gross_sales"),
        },
        "labour": {
            "period_start": col("month_start"),
            "part": lit(0),
            "whole": col("sales"),
        },
    }
    labour = entries.operating_costs(tables).selectExpr(
        "'labour' as alert",
        "branch_code",
        "month_start as period_start",
        "labour as part",
    )
    keys = ("alert", "branch_code", "period_start")
    totals = total(
        union_by_name([explode_variants(sales_totals, "alert", ratios), labour]),
        keys,
        "part",
        "whole",
    )
    threshold = when(col("alert") == "discount", settings.discount_limit_pct).otherwise(
        settings.labour_limit_pct
    )
    alerts = totals.where(exceeds_percent("part", "whole", threshold))
    return alerts.select(
        *keys, percent("part", "whole").alias("value_pct"), threshold.alias("limit_pct")
    )


def weekly_flash(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each branch's last full week with the prior year, offset by 364 days to align weekdays."""
    tables = open_tables(spark, source)
    week_ago = (tables.last_sale.first()[0] or tables.settings.first_day) - timedelta(
        days=6
    )
    monday = week_ago - timedelta(days=week_ago.weekday())
    date_ranges = [
        (monday - timedelta(days=offset), monday + timedelta(days=6 - offset))
        for offset in (0, 364)
    ]
    days_back = col("days_back")
    weekly = (
        entries.sales(tables)
        .where(entries.is_in_date_ranges(tables, date_ranges))
        .withColumns(
            {
                "days_back": datediff(lit(monday), "week_start"),
                "week_start": lit(monday),
            }
        )
        .groupBy("branch_code", "week_start", "days_back")
        .agg(
            *sum_columns("sales"),
            count_distinct(when(entries.is_sale(), col("txn_id"))).alias(
                "transactions"
            ),
        )
    )
    metric_cols = ("sales", "transactions")
    comparison = weekly.groupBy("branch_code", "week_start").agg(
        *(
            zeroifnull(sum_where(days_back == 0, name)).alias(name)
            for name in metric_cols
        ),
        *(sum_where(days_back > 0, name).alias(f"{name}_ly") for name in metric_cols),
    )
    return select_report_columns(
        comparison,
        tables.settings.money,
        "branch_code",
        "week_start",
        "sales",
        "sales_ly",
        "sales_growth_pct",
        "transactions",
        "transactions_ly",
    )


def trading_hours_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return each branch's transactions, sales and cashier coverage by weekday and hour."""
    tables = open_tables(spark, source)
    keys = ("branch_code", "day_of_week_no", "hour_of_day")
    lines = entries.sales(tables).withColumns(
        {"day_of_week_no": day_of_week_no("txn_date"), "hour_of_day": hour("txn_ts")}
    )
    hourly = lines.groupBy(*keys).agg(
        count_distinct(when(entries.is_sale(), col("txn_id"))).alias("transactions"),
        count_distinct("txn_date", "cashier").alias("staffed_slots"),
        *sum_columns("sales"),
    )
    # Each branch's window partition has at most 168 rows, one per hour of the week.
    profile = hourly.withColumn(
        "sales_share_pct",
        percent("sales", F.sum("sales").over(Window.partitionBy(keys[0]))),
    )
    return select_report_columns(
        profile,
        tables.settings.money,
        *keys,
        "transactions",
        "sales",
        "sales_share_pct",
        "staffed_slots",
    )


def _flagged_lines(tables: Tables) -> DataFrame:
    """Return sales and void lines with 0/1 flags for counting transactions and transactions with a drink."""
    is_drink = col("category").eqNullSafe(tables.settings.drinks_category)
    flags = {
        "transactions": entries.is_sale(),
        "drink_transactions": entries.is_sale() & is_drink,
    }
    lines = entries.with_item(tables, entries.sales_and_voids(tables), "category")
    return lines.withColumns({name: flag.cast("int") for name, flag in flags.items()})


def _aggregate_by_transaction(lines: DataFrame, *keys: str) -> DataFrame:
    return lines.groupBy(*keys, "txn_id").agg(
        *sum_columns(*_AMOUNTS), *(F.max(name).alias(name) for name in _COUNTS)
    )
