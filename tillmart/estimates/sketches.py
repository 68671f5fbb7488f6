"""Mergeable sketches for non-additive measures: distinct transaction counts and ticket quantiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from tillmart.catalog import Source, open_tables
from tillmart.functions.fiscal import FiscalCalendar
from tillmart.measures import entries
from tillmart.measures.branches import explode_levels, with_branch
from tillmart.operators.reshape import explode_variants
from tillmart.operators.summing import sum_columns, total
from tillmart.sources.scratch import scratch_folder
from tillmart.sources.store import TableStore

# Sketches with 2^14 registers have a standard error below 1%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_transactions_rollup(
    spark: SparkSession, source: Source, sketch_dir: str | None = None
) -> DataFrame:
    """Estimate distinct transactions at region and group level, by month and fiscal year, with about 1% error.

    Stores one HyperLogLog sketch per region and month, then merges them for all coarser grains.
    """
    tables = open_tables(spark, source)
    lines = with_branch(
        tables, entries.sales(tables).where(entries.is_sale()), "region"
    )
    sketches = lines.groupBy("region", "month_start").agg(
        count("*").alias("sale_lines"),
        hll_sketch_agg("txn_id", SKETCH_BITS).alias("sketch"),
    )
    store = TableStore(spark, sketch_dir or scratch_folder(spark, "sketches"))
    return roll_up_sketches(
        store.keep("transaction_sketches", sketches), tables.settings.calendar
    )


def roll_up_sketches(sketches: DataFrame, calendar: FiscalCalendar) -> DataFrame:
    """Roll up stored sketches into distinct count estimates without rescanning the sales lines."""
    periods = {
        "month": col("month_start"),
        "year": calendar.period_start("month_start", 12),
    }
    grains = {grain: {"period_start": start} for grain, start in periods.items()}
    exploded = explode_variants(
        explode_levels(sketches, "group", "region"), "grain", grains
    )
    return exploded.groupBy("level", "member", "grain", "period_start").agg(
        *sum_columns("sale_lines"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_transactions"),
    )


def approx_ticket_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate median and upper ticket size quantiles per region and fiscal year, to show skew that the mean hides."""
    tables = open_tables(spark, source)
    tickets = total(
        entries.sales(tables).where(entries.is_sale()),
        ["fiscal_year", "branch_code", "txn_id"],
        "sales",
    )
    region = entries.coalesce_unknown("region").alias("region")
    grouped = with_branch(tables, tickets, "region").groupBy("fiscal_year", region)
    quantiles = percentile_approx("sales", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return grouped.agg(
        count("*").alias("tickets"),
        *(
            tables.settings.money.rounded(quantiles[index]).alias(name)
            for index, name in enumerate(QUANTILES)
        ),
    )
