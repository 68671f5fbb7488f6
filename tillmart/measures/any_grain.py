"""Compute all 31 measures at any grain and with any filters, like a pivot table over the marts.

Each fact table is sliced only by its own dimensions, and the facts are combined at the output grain.

* Sales have no account dimension. They repeat on every account row, so ``opex_pct`` is that account's share of sales.
* The ledger and the budget have no item or day granularity. Their measures are null for a group that covers
  only some items or part of a month, because any value there would be misleading.
* Transaction counts and all ratios are non-additive, so they are computed separately for each group.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    day,
    explode,
    expr,
    isnotnull,
    last_day,
    lit,
    when,
)

from tillmart.catalog import Source, open_tables
from tillmart.functions.fiscal import months_after
from tillmart.measures import entries
from tillmart.measures.branches import (
    count_like_for_like,
    like_for_like_amounts,
    with_branch,
)
from tillmart.measures.formulas import select_report_columns, get_required_totals
from tillmart.measures.monthly import LAST_YEAR
from tillmart.operators.joins import broadcast_periods
from tillmart.operators.reshape import union_by_name
from tillmart.operators.summing import sum_columns, total
from tillmart.schemas import columns_of
from tillmart.tables import Tables

MEASURES = (
    "sales",
    "cost_of_sales",
    "gross_profit",
    "gp_pct",
    "opex",
    "ebitda",
    "budget_sales",
    "budget_gp",
    "sales_vs_budget_pct",
    "gp_vs_budget_pct",
    "sales_ly",
    "gp_ly",
    "sales_growth_pct",
    "gp_pct_ly",
    "transactions",
    "avg_ticket",
    "discount_pct",
    "void_value",
    "void_pct",
    "labour_pct",
    "drink_attach_pct",
    "ebitda_pct",
    "lfl_stores",
    "lfl_sales",
    "lfl_sales_ly",
    "lfl_growth_pct",
    "opex_pct",
    "units",
    "avg_selling_price",
    "avg_unit_cost",
    "sales_mix_pct",
)
ATTRIBUTES = {
    name: columns_of(f"dim_{name}") for name in ("date", "branch", "item", "account")
}

_LINE_AMOUNTS = (
    "units",
    "gross_sales",
    "discount",
    "sales",
    "cost_of_sales",
    "gross_profit",
    "void_value",
)
_COMPARISON_AMOUNTS = (*LAST_YEAR.values(), "lfl_sales", "lfl_sales_ly")
_TICKET_COUNTS = ("transactions", "drink_transactions")
_BUDGETS = ("budget_sales", "budget_gp")
_COSTS = ("opex", "labour")
_NON_ACCOUNT_TOTALS = _LINE_AMOUNTS + _COMPARISON_AMOUNTS + _TICKET_COUNTS + _BUDGETS
_ZERO_FILL_COLUMNS = (
    *_LINE_AMOUNTS,
    *_TICKET_COUNTS,
    *_COSTS,
    "lfl_sales",
    "lfl_stores",
)


def measures_any_grain(
    spark: SparkSession,
    source: Source,
    grain: Sequence[str] = ("fiscal_year", "fiscal_quarter", "region"),
    measures: Sequence[str] = MEASURES,
    filters: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Return one row of measures for each group at the given grain.

    Args:
        grain: Columns of the four dimensions to group by; an empty grain returns the grand total. Facts
            with an unmatched branch or item are kept, with null attributes.
        measures: Any subset of ``MEASURES``.
        filters: Maps a dimension (``date``, ``branch``, ``item``, ``account``) to a predicate on its columns.
    """
    filters = filters or {}
    _validate_names(
        "attribute",
        grain,
        [name for attributes in ATTRIBUTES.values() for name in attributes],
    )
    _validate_names("measure", measures, MEASURES)
    _validate_names("filter", filters, ATTRIBUTES)
    tables = open_tables(spark, source)
    required_totals = {
        name for measure in measures for name in get_required_totals(measure)
    }
    return select_report_columns(
        _GrainTotals(tables, grain, filters, required_totals).totals(),
        tables.settings.money,
        *grain,
        *measures,
    )


def _validate_names(kind: str, names: Iterable[str], allowed: Collection[str]) -> None:
    if unknown := [name for name in names if name not in allowed]:
        raise ValueError(
            f"unknown {kind} {', '.join(unknown)}; choose from {', '.join(allowed)}"
        )


class _GrainTotals:
    """Computes the base aggregates for the measures, given a grain and a set of filters."""

    def __init__(
        self,
        tables: Tables,
        grain: Sequence[str],
        filters: Mapping[str, Column | str],
        required_totals: set[str],
    ):
        self.tables = tables
        self.filters = filters
        self.needed = required_totals
        self.by = {
            name: [attr for attr in attributes if attr in grain]
            for name, attributes in ATTRIBUTES.items()
        }
        # is_whole_months is functionally dependent on the date keys, so grouping by it does not change the grain.
        self.period_keys = [*self.by["date"], "is_whole_months"]
        self.keys = [*self.period_keys, *self.by["branch"]]
        self.covers_all_items = not self.by["item"] and "item" not in filters

    def totals(self) -> DataFrame:
        """Aggregate all facts together, then use a window to add period and branch totals to each row.

        Each window partition holds one row per item or account, plus one for the like-for-like store count.
        """
        window = Window.partitionBy(*self.keys)
        totals_df = union_by_name(
            [self._summed_facts(), self._like_for_like_stores()]
        ).withColumns(
            {
                "all_items_sales": F.sum("sales").over(window),
                "lfl_stores": F.sum("lfl_stores").over(window),
            }
        )
        if self.by["account"] and self.covers_all_items:
            shared_totals = {
                name: F.sum(name).over(window) for name in _NON_ACCOUNT_TOTALS
            }
            # Keep the row without an account only if its partition has no account rows to carry the totals.
            should_keep = col("has_account") == bool_or("has_account").over(window)
            totals_df = totals_df.withColumns(
                {**shared_totals, "is_chosen": should_keep}
            )
        totals_df = totals_df.where("is_chosen").fillna(0, _ZERO_FILL_COLUMNS)
        monthly_facts_apply = col("is_whole_months") & lit(self.covers_all_items)
        totals_df = totals_df.withColumns(
            {name: when(monthly_facts_apply, col(name)) for name in _BUDGETS + _COSTS}
        )
        return totals_df.withColumn("ebitda", col("gross_profit") - col("opex"))

    @cached_property
    def _days(self) -> DataFrame:
        """Filtered dates with their period keys and bounds. Window partitions are bounded by the calendar size."""
        days_df = self.tables.dim_date.where(self._filter("date"))
        period_window = Window.partitionBy(*self.by["date"])
        month_window = Window.partitionBy(*self.by["date"], "month_start")
        days_df = days_df.withColumn(
            "is_whole_month", count("*").over(month_window) == day(last_day("date"))
        )
        return days_df.withColumns(
            {
                "period_start": F.min("date").over(period_window),
                "period_end": F.max(when(col("is_to_date"), col("date"))).over(
                    period_window
                ),
                "is_whole_months": bool_and("is_whole_month").over(period_window),
            }
        ).select(
            col("date").alias("day"), *self.period_keys, "period_start", "period_end"
        )

    def _summed_facts(self) -> DataFrame:
        """Sum facts by grain, keeping filtered-out items (``is_chosen`` false) for the sales mix denominator."""
        group_keys = [
            *self.keys,
            *self.by["item"],
            *self.by["account"],
            "is_chosen",
            "has_account",
        ]
        amount_columns = _LINE_AMOUNTS + _COMPARISON_AMOUNTS + _BUDGETS + _COSTS
        facts_df = self._measured(self._in_cells(self._facts()))
        if self.needed.intersection(_TICKET_COUNTS):
            ticket_flags = (F.max(name).alias(name) for name in _TICKET_COUNTS)
            facts_df = facts_df.groupBy(*group_keys, "ticket").agg(
                *sum_columns(*amount_columns), *ticket_flags
            )
        return total(facts_df, group_keys, *amount_columns, *_TICKET_COUNTS)

    def _facts(self) -> DataFrame:
        """Union all facts. For prior-year measures, each sales line is duplicated with a ``shift`` of 12 months."""
        tables = self.tables
        month_offsets = (
            [0, 12] if self.needed.intersection(_COMPARISON_AMOUNTS) else [0]
        )
        monthly_df = union_by_name(
            [
                entries.budgets(tables),
                entries.operating_costs(tables).where(self._filter("account")),
            ]
        )
        date_ranges = self._chosen_span()
        # 29 February maps to the 28th in the following year, so extend the prior-year range to month end.
        prior_year_ranges = [
            (months_after(start, -12), months_after(end, -11) - timedelta(days=1))
            for start, end in date_ranges
        ]
        sales_filter = entries.is_in_date_ranges(
            tables,
            date_ranges + prior_year_ranges if 12 in month_offsets else date_ranges,
        )
        fact_dfs = [
            entries.costed_sales(tables)
            .where(sales_filter)
            .withColumn("shift", explode(lit(month_offsets))),
            entries.voids(tables).where(entries.is_in_date_ranges(tables, date_ranges)),
            monthly_df.where(
                entries.is_in_date_ranges(tables, date_ranges, "month_start")
                & lit(self.covers_all_items)
            ),
        ]
        columns = {
            "shift",
            "txn_date",
            "month_start",
            "txn_id",
            "txn_type",
            "branch_code",
            "item_code",
        }
        columns.update(self.by["account"], _LINE_AMOUNTS, _BUDGETS, _COSTS)
        return union_by_name(
            df.select(sorted(columns.intersection(df.columns))) for df in fact_dfs
        ).fillna(0, "shift")

    def _chosen_span(self) -> list[tuple[date, date]]:
        """Return the min and max selected dates as literals for file pruning, or an empty list if none match."""
        if "date" not in self.filters:
            return [
                (
                    self.tables.settings.calendar.first_day,
                    self.tables.settings.calendar.last_day,
                )
            ]
        start, end = (
            self.tables.dim_date.where(self._filter("date"))
            .agg(F.min("date"), F.max("date"))
            .first()
        )
        return [(start, end)] if start else []

    def _in_cells(self, facts_df: DataFrame) -> DataFrame:
        """Join facts to their dimension attributes and apply the date and branch filters."""
        report_date = add_months(coalesce("txn_date", "month_start"), "shift")
        with_period_df = (
            facts_df.withColumn("day", report_date)
            .drop("month_start")
            .join(broadcast_periods(self._days), "day")
        )
        eligible_df = with_period_df.where(
            "(shift = 0 or day <= period_end) and (txn_date is not null or is_whole_months)"
        )
        with_branch_df = with_branch(
            self.tables, eligible_df, *ATTRIBUTES["branch"][1:]
        ).where(self._filter("branch"))
        return entries.with_item(self.tables, with_branch_df, *ATTRIBUTES["item"][1:])

    def _measured(self, rows: DataFrame) -> DataFrame:
        is_current_period = col("shift") == 0
        is_current_sale = is_current_period & entries.is_sale()
        is_drink = col("category") == self.tables.settings.drinks_category
        columns = {
            **{name: when(is_current_period, col(name)) for name in _LINE_AMOUNTS},
            **{
                prior_year_name: when(~is_current_period, col(name))
                for name, prior_year_name in LAST_YEAR.items()
            },
            "ticket": when(is_current_sale, col("txn_id")),
            "transactions": when(is_current_sale, 1),
            "drink_transactions": when(is_current_sale & is_drink, 1),
            "is_chosen": coalesce(self._filter("item"), lit(False)),
            "has_account": isnotnull("opex") & lit(bool(self.by["account"])),
        }
        return rows.withColumns(columns).withColumns(like_for_like_amounts())

    def _like_for_like_stores(self) -> DataFrame:
        periods_df = self._days.where(isnotnull("period_end")).drop("day").distinct()
        return count_like_for_like(
            self.tables.dim_branch.where(self._filter("branch")),
            periods_df,
            *self.by["branch"],
        )

    def _filter(self, dimension: str) -> Column:
        condition = self.filters.get(dimension, "true")
        return expr(condition) if isinstance(condition, str) else condition
