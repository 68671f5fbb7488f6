"""Year-over-year gross profit bridge."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lit, when, zeroifnull

from tillmart.catalog import Source, open_tables
from tillmart.functions.money import cross_difference, ratio
from tillmart.measures import entries
from tillmart.model.dates import last_sale_date
from tillmart.operators.reshape import union_by_name
from tillmart.operators.summing import sum_where, sum_columns, total
from tillmart.sources.scratch import checkpoint_frame
from tillmart.tables import Tables

_TOTAL_COLUMNS = ("units", "gross_sales", "discount", "cost_of_sales", "gross_profit")
_LAST_YEAR_COLUMNS = {name: f"{name}_ly" for name in _TOTAL_COLUMNS}
_EFFECT_COLUMNS = (
    "price_effect",
    "discount_effect",
    "cost_effect",
    "volume_effect",
    "mix_effect",
    "range_effect",
)


def gross_profit_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each month's YoY gross profit change into price, discount, cost, volume, mix and range effects.

    The first five effects cover items with units sold in both years; ``range_effect`` covers all other items.
    The effects are unrounded and sum to the total change. Lines without a cost are excluded.
    """
    tables = open_tables(spark, source)
    money = tables.settings.money
    is_comparable = (col("units") > 0) & (col("units_ly") > 0)

    def sum_rate_variance(amount_col: str) -> Column:
        """Sum current-year units times the YoY change in the per-unit amount, over comparable items."""
        rate_variance = ratio(
            cross_difference(
                amount_col, "units_ly", _LAST_YEAR_COLUMNS[amount_col], "units"
            ),
            "units_ly",
        )
        return F.sum(when(is_comparable, rate_variance))

    item_totals = _aggregate_yoy_item_totals(tables).withColumns(
        {
            "more_units": col("units") - col("units_ly"),
            "gain": col("gross_profit") - col("gross_profit_ly"),
        }
    )
    unit_growth_rate = ratio(
        sum_where(is_comparable, "more_units"), sum_where(is_comparable, "units_ly")
    )
    volume_effect = sum_where(is_comparable, "gross_profit_ly") * unit_growth_rate
    volume_and_mix_effect = F.sum(
        when(is_comparable, col("more_units") * ratio("gross_profit_ly", "units_ly"))
    )
    effects = (
        sum_rate_variance("gross_sales"),
        0 - sum_rate_variance("discount"),
        0 - sum_rate_variance("cost_of_sales"),
        volume_effect,
        volume_and_mix_effect - volume_effect,
        sum_where(~is_comparable, "gain"),
    )
    monthly_effects = item_totals.groupBy("month_start").agg(
        *sum_columns("gross_profit", "gross_profit_ly", "days", "days_ly"),
        *(
            effect.alias(name)
            for name, effect in zip(_EFFECT_COLUMNS, effects, strict=True)
        ),
    )
    return monthly_effects.where("days > 0 and days_ly > 0").select(
        "month_start",
        *money.in_cents("gross_profit"),
        money.rounded("gross_profit_ly").alias("gp_ly"),
        *(money.unrounded(zeroifnull(name)).alias(name) for name in _EFFECT_COLUMNS),
    )


def _aggregate_yoy_item_totals(tables: Tables) -> DataFrame:
    """Aggregate totals and trading ``days`` by month and item, with prior-year values for the same dates."""
    daily_totals = checkpoint_frame(
        total(
            entries.costed_sales(tables),
            ["item_code", "txn_date", "has_cost"],
            *_TOTAL_COLUMNS,
        )
    )
    last_sale = last_sale_date(daily_totals, tables.settings.calendar).scalar()
    current_year = entries.with_calendar_periods(
        tables, daily_totals.where("has_cost")
    ).withColumn("days", lit(1))
    prior_year = (
        current_year.where(add_months("txn_date", 12) <= last_sale)
        .withColumn("month_start", add_months("month_start", 12))
        .withColumnsRenamed({**_LAST_YEAR_COLUMNS, "days": "days_ly"})
    )
    amount_cols = (*_TOTAL_COLUMNS, *_LAST_YEAR_COLUMNS.values(), "days", "days_ly")
    return total(
        union_by_name([current_year, prior_year]),
        ["month_start", "item_code"],
        *amount_cols,
    ).fillna(0)
