"""Reconcile warehouse totals against the finance control totals and between runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tillmart.catalog import Source, open_tables
from tillmart.functions.money import AMOUNT_TYPE
from tillmart.measures import entries
from tillmart.operators.reshape import union_by_name
from tillmart.operators.summing import total
from tillmart.reports.pnl import pnl_by_fiscal_year
from tillmart.staging.finance import stage_control_totals

_DIFFERENCES = {
    "sales": "sales_diff",
    "gross_profit": "gp_diff",
    "ebitda": "ebitda_diff",
}


def reconcile_control_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Compare sales, gross profit and EBITDA with finance's signed-off totals. Each period must match to the cent."""
    tables = open_tables(spark, source)
    control_totals = stage_control_totals(tables.raw_finance_control_totals)
    columns = []
    for measure, diff_column in _DIFFERENCES.items():
        finance_column = f"finance_{measure}"
        columns += [
            measure,
            finance_column,
            (col(measure) - col(finance_column)).cast(AMOUNT_TYPE).alias(diff_column),
        ]
    periods = control_totals.join(
        pnl_by_fiscal_year(spark, tables), "fiscal_year", "left"
    ).select("period", *columns)
    return periods.withColumn(
        "is_tied", expr(" and ".join(f"{name} <=> 0" for name in _DIFFERENCES.values()))
    )


def warehouse_fingerprint(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row with the sales line count and the sales, gross profit and ledger totals.

    Two builds of the same feeds must produce the same row.
    """
    tables = open_tables(spark, source)
    money = tables.settings.money
    if "sales_days" in tables:
        lines = tables.sales_days
    else:
        lines = entries.all_costed_sales(tables).withColumn("sales_rows", lit(1))
    sales = lines.select(
        col("sales_rows").alias("sales_lines"), "sales", "gross_profit"
    )
    combined_df = union_by_name(
        [
            sales,
            tables.fact_opex.select(
                money.ticks_of_decimal("amount_excl").alias("ledger")
            ),
        ]
    )
    totals = total(combined_df, [], *combined_df.columns).fillna(0)
    return totals.select(
        "sales_lines", *money.in_cents("sales", "gross_profit", "ledger")
    )
