"""Report measure formulas. Totals stay in exact ticks until this step; ratios always use the unrounded totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions.money import Money, change_percent, percent, ratio

AMOUNTS = (
    "gross_sales",
    "discount",
    "sales",
    "cost_of_sales",
    "gross_profit",
    "void_value",
    "opex",
    "labour",
    "ebitda",
    "budget_sales",
    "budget_gp",
    "sales_ly",
    "gp_ly",
    "lfl_sales",
    "lfl_sales_ly",
)

# Percentage measures, as (numerator, denominator).
SHARES = {
    "gp_pct": ("gross_profit", "sales"),
    "gp_pct_ly": ("gp_ly", "sales_ly"),
    "budget_gp_pct": ("budget_gp", "budget_sales"),
    "opex_pct": ("opex", "sales"),
    "labour_pct": ("labour", "sales"),
    "ebitda_pct": ("ebitda", "sales"),
    "discount_pct": ("discount", "gross_sales"),
    "void_pct": ("void_value", "sales"),
    "drink_attach_pct": ("drink_transactions", "transactions"),
    "sales_mix_pct": ("sales", "all_items_sales"),
}

# Percentage change measures, as (value, baseline).
CHANGES = {
    "sales_vs_budget_pct": ("sales", "budget_sales"),
    "gp_vs_budget_pct": ("gross_profit", "budget_gp"),
    "sales_growth_pct": ("sales", "sales_ly"),
    "lfl_growth_pct": ("lfl_sales", "lfl_sales_ly"),
}

# Average measures, as (amount, count).
AVERAGES = {
    "avg_ticket": ("sales", "transactions"),
    "avg_selling_price": ("gross_sales", "units"),
    "avg_unit_cost": ("cost_of_sales", "units"),
}


def get_required_totals(name: str) -> tuple[str, ...]:
    """Return the names of the totals needed to compute a measure."""
    return {**SHARES, **CHANGES, **AVERAGES}.get(name, (name,))


def measure(name: str, money: Money) -> Column:
    """Return a measure's expression over aggregated totals, or a plain column reference for any other name."""
    if name in AMOUNTS:
        return money.rounded(name)
    if name in SHARES:
        return percent(*SHARES[name])
    if name in CHANGES:
        return change_percent(*CHANGES[name])
    if name in AVERAGES:
        amount_col, count_col = AVERAGES[name]
        return ratio(money.unrounded(amount_col), count_col)
    return F.col(name)


def select_report_columns(
    totals_df: DataFrame, money: Money, *columns: Column | str
) -> DataFrame:
    """Select report columns, resolving measure names and passing other columns through unchanged."""
    return totals_df.select(
        *(
            measure(col, money).alias(col) if isinstance(col, str) else col
            for col in columns
        )
    )
