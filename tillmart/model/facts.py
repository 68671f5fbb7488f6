"""Fact tables. Rows with unknown codes or implausible dates are kept so that data quality checks can report them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillmart.functions.money import AMOUNT_TYPE, whole_cents
from tillmart.operators.intervals import join_as_of
from tillmart.schemas import KEYS, columns_of

COST_COLUMNS = ("unit_cost_excl", "cost_of_sales_excl", "gross_profit")


def sales_fact(sales_df: DataFrame, costs_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return sales lines with the unit cost as of the transaction date, cost of sales and gross profit.

    A refund's negative quantity reverses its cost. All three columns are null if no cost matches.
    ``extra_cols`` lists additional columns of ``sales_df`` to keep.
    """
    cost_cents = whole_cents("unit_cost_excl") * col("qty")
    costed_df = join_as_of(sales_df, costs_df, "item_code", "txn_date").withColumns(
        {
            "cost_of_sales_excl": (col("unit_cost_excl") * col("qty")).cast(
                AMOUNT_TYPE
            ),
            "gross_profit": col("net_sales_excl") - cost_cents / 100,
        }
    )
    return costed_df.select(*columns_of("fact_sales"), *extra_cols)


def void_fact(voids_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return void lines, using the net amount they would have sold for as the void value."""
    return voids_df.withColumnRenamed("net_sales_excl", "void_value_excl").select(
        *columns_of("fact_voids"), *extra_cols
    )


def ledger_fact(ledger_df: DataFrame) -> DataFrame:
    """Sum ledger amounts by branch, month and account, netting credits against expenses."""
    return ledger_df.groupBy(*KEYS["fact_opex"]).agg(
        F.sum("amount_excl").cast(AMOUNT_TYPE).alias("amount_excl")
    )
