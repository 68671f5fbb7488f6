"""Monthly sales, ledger, budget and prior-year totals, used by all P&L reports.

The fact tables are never joined to one another. They are unioned at monthly grain and aggregated
again, which preserves months that appear in only one of them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, col, explode, lit, when

from tillmart.measures import entries
from tillmart.measures.formulas import AMOUNTS
from tillmart.operators.reshape import union_by_name
from tillmart.operators.summing import total
from tillmart.tables import Tables

LAST_YEAR = {"sales": "sales_ly", "gross_profit": "gp_ly"}

_COUNTS = ("sales_rows", "opex_rows")
# Missing actuals mean no trading and default to zero. Missing budget and prior-year values stay null.
_ZERO_FILL_COLUMNS = (
    *_COUNTS,
    "gross_sales",
    "discount",
    "sales",
    "cost_of_sales",
    "gross_profit",
    "opex",
    "labour",
)


def monthly_totals(
    tables: Tables,
    by: Sequence[str] = ("branch_code",),
    *,
    costs: bool = True,
    ledger: bool = False,
    budget: bool = False,
    last_year: bool = False,
) -> DataFrame:
    """Return totals in ticks for each ``by`` group and month present in any selected fact table.

    Sales and ``sales_rows`` are always included. ``costs`` adds cost of sales and gross profit. ``ledger``
    adds opex, labour and ``opex_rows``, plus EBITDA if ``costs`` is also set. ``budget`` and ``last_year``
    add the budget and prior-year totals.
    """
    keys = [*by, "month_start"]
    fact_dfs = [_sales_by_month(tables, keys, costs, last_year)]
    if ledger:
        # Pre-aggregate before the union: a month's accounts are spread across tasks, and each would otherwise
        # need an aggregation buffer wide enough for every total.
        opex_df = entries.operating_costs(tables).select(
            *keys, "opex", "labour", lit(1).alias("opex_rows")
        )
        # Use a different key order from sales, or Spark would hold all downstream aggregates in the same tasks.
        fact_dfs.append(roll_up(opex_df, "month_start", *by))
    if budget:
        fact_dfs.append(
            entries.budgets(tables).select(*keys, "budget_sales", "budget_gp")
        )
    monthly_df = roll_up(union_by_name(fact_dfs), *keys)
    monthly_df = monthly_df.fillna(
        0, [name for name in _ZERO_FILL_COLUMNS if name in monthly_df.columns]
    )
    if costs and ledger:
        monthly_df = monthly_df.withColumn("ebitda", col("gross_profit") - col("opex"))
    return monthly_df.withColumn(
        "fiscal_year", tables.settings.calendar.year("month_start")
    )


def roll_up(totals_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum the known amount and row count columns to the grain given by ``keys``."""
    return total(
        totals_df,
        keys,
        *(name for name in totals_df.columns if name in AMOUNTS + _COUNTS),
    )


def has_pnl() -> Column:
    """Return a predicate matching totals with actual sales or costs, not just budget or prior-year values."""
    return col("sales_rows") + col("opex_rows") > 0


def _sales_by_month(
    tables: Tables, keys: Sequence[str], costs: bool, last_year: bool
) -> DataFrame:
    if "sales_days" in tables:
        sales_df = entries.with_calendar_periods(tables, tables.sales_days)
    else:
        sales_df = (entries.costed_sales if costs else entries.sales)(
            tables
        ).withColumn("sales_rows", lit(1))
    if not last_year:
        return roll_up(sales_df, *keys)

    # A row counts towards prior-year totals only if its date plus 12 months is on or before the last sale date.
    is_comparable = add_months("txn_date", 12) <= tables.last_sale.scalar()
    monthly_df = roll_up(
        sales_df.withColumn("is_comparable", is_comparable), *keys, "is_comparable"
    )
    actual_cols = [name for name in monthly_df.columns if name in _ZERO_FILL_COLUMNS]
    is_shifted = col("shift") > 0
    exploded_df = monthly_df.withColumn("shift", explode(lit([0, 12]))).where(
        ~is_shifted | col("is_comparable")
    )
    return exploded_df.withColumns(
        {
            "month_start": add_months("month_start", "shift"),
            **{name: when(~is_shifted, col(name)) for name in actual_cols},
            **{
                ly_name: when(is_shifted, col(name))
                for name, ly_name in LAST_YEAR.items()
                if name in actual_cols
            },
        }
    )
