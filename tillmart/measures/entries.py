"""Fact rows prepared for reporting: filtered to the calendar, with period columns and amounts in ticks."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when, zeroifnull

from tillmart.functions.fiscal import month_start, months_in_range, week_start
from tillmart.operators.joins import broadcast_if_small
from tillmart.staging.till_lines import SALE, VOID, till_ticks
from tillmart.tables import Tables

# Report label for a region, ownership or category that is blank or whose code is missing from the dimension.
UNKNOWN = "Unknown"

_LINE_AMOUNTS = {
    "gross_sales": "gross_sales_excl",
    "discount": "discount_excl",
    "sales": "net_sales_excl",
}


def is_sale() -> Column:
    """Return a predicate matching sale lines. Refunds and voids do not count as transactions."""
    return col("txn_type") == SALE


def coalesce_unknown(attribute: str) -> Column:
    return coalesce(attribute, lit(UNKNOWN))


def sales(tables: Tables) -> DataFrame:
    """Return sale and refund lines with ``units``, ``gross_sales``, ``discount`` and ``sales``."""
    return with_calendar_periods(tables, _with_line_amounts(tables, tables.sales_lines))


def costed_sales(tables: Tables) -> DataFrame:
    """Return sale and refund lines with ``cost_of_sales`` and ``gross_profit``, both zero if the cost is missing."""
    return with_calendar_periods(tables, all_costed_sales(tables))


def all_costed_sales(tables: Tables) -> DataFrame:
    """Return costed sale and refund lines without applying the calendar filter or adding period columns."""
    money = tables.settings.money
    lines_df = tables.costed_lines
    cost = money.ticks_of_decimal("cost_of_sales_excl")
    profit = (
        col("sales") - cost
        if _has_till_prices(lines_df)
        else money.ticks("gross_profit")
    )
    cost_exprs = {"cost_of_sales": zeroifnull(cost), "gross_profit": zeroifnull(profit)}
    return _with_line_amounts(tables, lines_df).withColumns(
        {**cost_exprs, "has_cost": isnotnull("unit_cost_excl")}
    )


def sales_and_voids(tables: Tables) -> DataFrame:
    """Return sale, refund and void lines. The only amount a void contributes to is ``void_value``."""
    is_void = col("txn_type") == VOID
    amount_exprs = {
        name: when(is_void, 0).otherwise(col(name)) for name in _LINE_AMOUNTS
    }
    void_value = when(is_void, col("sales")).otherwise(0)
    lines_df = with_calendar_periods(
        tables, _with_line_amounts(tables, tables.till_lines)
    )
    return lines_df.withColumns(
        {**amount_exprs, "void_value": void_value, "is_void": is_void}
    )


def voids(tables: Tables) -> DataFrame:
    """Return void lines with ``void_value``."""
    lines_df = with_calendar_periods(tables, tables.void_lines)
    return lines_df.withColumn(
        "void_value", _amount_in_ticks(tables, lines_df, "net_sales_excl")
    )


def operating_costs(tables: Tables) -> DataFrame:
    """Return ledger rows for accounts included in EBITDA, with ``opex`` and its ``labour`` component."""
    accounts_df = tables.dim_account.where("is_in_ebitda")
    opex_df = with_calendar_periods(tables, tables.fact_opex, "month_start").join(
        broadcast_if_small(accounts_df), "account_code"
    )
    amount = tables.settings.money.ticks_of_decimal("amount_excl")
    labour = when(
        col("account_code") == tables.settings.labour_account, amount
    ).otherwise(0)
    return opex_df.withColumns({"opex": amount, "labour": labour})


def budgets(tables: Tables) -> DataFrame:
    """Return sales and gross profit budget rows, with ``budget_sales`` or ``budget_gp`` populated."""
    settings = tables.settings
    labels = {
        "budget_sales": settings.budget_sales_measure,
        "budget_gp": settings.budget_gp_measure,
    }
    budget_df = with_calendar_periods(tables, tables.fact_budget, "month_start").where(
        col("measure").isin(*labels.values())
    )
    amount = settings.money.ticks_of_decimal("budget_amount")
    return budget_df.withColumns(
        {name: when(col("measure") == label, amount) for name, label in labels.items()}
    )


def with_item(tables: Tables, df: DataFrame, *attributes: str) -> DataFrame:
    """Left join attributes from the item dimension. Unmatched items get nulls."""
    return df.join(
        tables.item_lookup.select("item_code", *attributes), "item_code", "left"
    )


def with_category(tables: Tables, df: DataFrame) -> DataFrame:
    return with_item(tables, df, "category").withColumn(
        "category", coalesce_unknown("category")
    )


def with_calendar_periods(
    tables: Tables, df: DataFrame, date_col: str = "txn_date"
) -> DataFrame:
    """Filter rows to the calendar range and add ``week_start``, ``month_start`` and ``fiscal_year``."""
    calendar = tables.settings.calendar
    periods = {
        "week_start": week_start(date_col),
        "month_start": month_start(date_col),
        "fiscal_year": calendar.year(date_col),
    }
    # Stored period columns are partition columns, so recomputing them would prevent partition pruning.
    missing_periods = {
        name: period for name, period in periods.items() if name not in df.columns
    }
    return df.where(calendar.contains(date_col)).withColumns(missing_periods)


def is_in_date_ranges(
    tables: Tables, date_ranges: Sequence[tuple[date, date]], date_col: str = "txn_date"
) -> Column:
    """Return a predicate matching any of a few inclusive date ranges, written to allow partition pruning."""
    months = sorted(
        {month for start, end in date_ranges for month in months_in_range(start, end)}
    )
    years = [tables.settings.calendar.year(lit(month)) for month in months]
    in_range = reduce(
        or_,
        (col(date_col).between(*date_range) for date_range in date_ranges),
        lit(False),
    )
    return col("fiscal_year").isin(years) & col("month_start").isin(months) & in_range


def _has_till_prices(lines_df: DataFrame) -> bool:
    return "unit_price_incl" in lines_df.columns


def _amount_in_ticks(tables: Tables, lines_df: DataFrame, amount_col: str) -> Column:
    money = tables.settings.money
    return (
        till_ticks(money)[amount_col]
        if _has_till_prices(lines_df)
        else money.ticks(amount_col)
    )


def _with_line_amounts(tables: Tables, lines_df: DataFrame) -> DataFrame:
    amount_exprs = {
        name: _amount_in_ticks(tables, lines_df, column)
        for name, column in _LINE_AMOUNTS.items()
    }
    return lines_df.withColumns({**amount_exprs, "units": col("qty")})
