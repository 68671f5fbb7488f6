"""Incrementally apply new supplier costs to the stored sales fact table."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, zeroifnull

from tillmart.errors import IntegrityError
from tillmart.functions.money import Money
from tillmart.model.facts import COST_COLUMNS, sales_fact
from tillmart.operators.joins import join_null_safe
from tillmart.operators.reshape import union_by_name
from tillmart.plans.layers import amending
from tillmart.schemas import FEED_COLUMNS
from tillmart.sources.scratch import checkpoint_frame, temporary_table
from tillmart.staging.master_data import cost_ranges, read_costs
from tillmart.warehouse import LINE_PERIODS, Warehouse


def apply_costs(warehouse: Warehouse, incoming: DataFrame) -> DataFrame:
    """Merge raw cost rows into ``stg_costs``, recompute the costs in ``fact_sales``, and return a restatement report.

    Only month partitions with a restated line are overwritten, after validating that their row count and
    total sales are unchanged. Idempotent: reapplying the same costs restates nothing. The warehouse must pass
    its data quality checks again before it can be exported.
    """
    new_costs = read_costs(incoming)
    min_effective_date = new_costs.agg(F.min("effective_from")).first()[0]
    all_costs = warehouse.tables().stg_costs.select(new_costs.columns).union(new_costs)
    with temporary_table(cost_ranges(all_costs)) as ranges, amending(
        warehouse, ["no_cost"]
    ):
        report = _recost_sales(warehouse, ranges, min_effective_date)
        with warehouse.replacing() as pending:
            pending.write("stg_costs", ranges)
            if warehouse.store.exists("raw_item_cost_history"):
                raw = warehouse.store.read("raw_item_cost_history")
                pending.write(
                    "raw_item_cost_history",
                    union_by_name([raw, _find_new_cost_rows(raw, incoming)]),
                )
    return report


def _recost_sales(
    warehouse: Warehouse, ranges: DataFrame, min_effective_date: date | None
) -> DataFrame:
    existing = warehouse.tables().fact_sales
    money = warehouse.settings.money
    old_cost_names = {name: f"old_{name}" for name in COST_COLUMNS}
    recosted = sales_fact(
        existing.withColumnsRenamed(old_cost_names),
        ranges,
        *LINE_PERIODS,
        *old_cost_names.values(),
    )
    in_date_range = col("month_start") >= lit(
        min_effective_date and min_effective_date.replace(day=1)
    )
    report = checkpoint_frame(
        _summarize_restatements(recosted.where(in_date_range), money)
    )
    if months := [
        row.month_start for row in report.select("month_start").distinct().collect()
    ]:
        is_restated_month = col("month_start").isin(months)
        with warehouse.replacing_months() as pending:
            pending.write(
                "fact_sales",
                recosted.where(is_restated_month).drop(*old_cost_names.values()),
            )
            _validate_sales_unchanged(
                existing.where(is_restated_month), pending.tables().fact_sales, money
            )
    return report


def _find_new_cost_rows(raw: DataFrame, incoming: DataFrame) -> DataFrame:
    return join_null_safe(incoming, raw, FEED_COLUMNS["item_cost_history"], "left_anti")


def _summarize_restatements(recosted: DataFrame, money: Money) -> DataFrame:
    def sum_or_zero(ticks: Column) -> Column:
        return zeroifnull(F.sum(ticks))

    profit_change = sum_or_zero(money.ticks("gross_profit")) - sum_or_zero(
        money.ticks("old_gross_profit")
    )
    return (
        recosted.where("not unit_cost_excl <=> old_unit_cost_excl")
        .groupBy("item_code", "month_start")
        .agg(
            count("*").alias("lines_restated"),
            count_if(isnull("old_unit_cost_excl")).alias("newly_costed"),
            money.rounded(
                sum_or_zero(money.ticks_of_decimal("old_cost_of_sales_excl"))
            ).alias("old_cost"),
            money.rounded(
                sum_or_zero(money.ticks_of_decimal("cost_of_sales_excl"))
            ).alias("new_cost"),
            money.rounded(profit_change).alias("gp_change"),
        )
    )


def _validate_sales_unchanged(
    before: DataFrame, after: DataFrame, money: Money
) -> None:
    totals = (
        count("*").alias("lines"),
        money.rounded(F.sum(money.ticks("net_sales_excl"))).alias("sales"),
    )
    old = before.agg(*totals).first()
    new = after.agg(*totals).first()
    if old != new:
        raise IntegrityError(f"new costs would turn the sales from {old} into {new}")
