"""Streaming jobs over deduplicated lines: fact tables, daily sales and discount alerts.

Each micro-batch is merged into the stored lines. Downstream tables need only the resulting inserts and retractions.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    expr,
    lit,
    unix_date,
    when,
)

from tillmart.functions.fiscal import week_start
from tillmart.functions.money import TICKS_TYPE, exceeds_percent
from tillmart.incremental.lines import SalesLineStore
from tillmart.measures.entries import is_sale
from tillmart.measures.formulas import select_report_columns
from tillmart.model.facts import sales_fact, void_fact
from tillmart.operators.concurrency import run_concurrently
from tillmart.operators.joins import filter_by_key_bitmap
from tillmart.operators.reshape import union_by_name
from tillmart.operators.summing import total
from tillmart.schemas import LINE_KEY, STAR_SCHEMAS
from tillmart.settings import Settings
from tillmart.sources.batched import KeyedTable, AggregateTable
from tillmart.staging.till_lines import VOID, till_ticks


class _LineStream(ABC):
    def __init__(self, spark: SparkSession, root: str, settings: Settings):
        self.spark = spark
        self.settings = settings
        self.lines = SalesLineStore(spark, root, settings)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.lines.receive(batch_id, batch_df)
        self._follow(batch_id)

    @abstractmethod
    def _follow(self, batch_id: int) -> None:
        """Apply a micro-batch's line changes to the job's downstream tables."""


class SalesFactStream(_LineStream):
    """Maintains the sales and void fact tables, with each retained row's source file. ``costs`` is ``stg_costs``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        costs: DataFrame,
        settings: Settings = Settings(),
    ):
        super().__init__(spark, root, settings)
        self.costs = costs
        self.sales, self.voids = (
            KeyedTable(
                spark,
                f"{root}/{name}",
                f"{STAR_SCHEMAS[name]}, source_file string",
                LINE_KEY,
            )
            for name in ("fact_sales", "fact_voids")
        )

    def result(self) -> DataFrame:
        return self.sales.current().select(
            *LINE_KEY,
            "txn_date",
            "branch_code",
            "item_code",
            "txn_type",
            "qty",
            "net_sales_excl",
            "cost_of_sales_excl",
            "gross_profit",
            "source_file",
        )

    def _follow(self, batch_id: int) -> None:
        line_changes = (
            self.lines.table.withdrawn(batch_id),
            self.lines.table.added(batch_id),
        )
        sales_changes = [
            sales_fact(self.lines.valued(df, "sale"), self.costs, "source_file")
            for df in line_changes
        ]
        void_changes = [
            void_fact(self.lines.valued(df, "void"), "source_file")
            for df in line_changes
        ]
        run_concurrently(
            self.spark,
            [
                lambda: self.sales.swap(batch_id, *sales_changes),
                lambda: self.voids.swap(batch_id, *void_changes),
            ],
        )


class DailySalesStream(_LineStream):
    """Aggregates daily sales, transactions and voids per branch. Late lines count towards their transaction date."""

    def __init__(self, spark: SparkSession, root: str, settings: Settings = Settings()):
        super().__init__(spark, root, settings)
        measures = ("sales_lines", "void_lines", "sales", "void_value", "transactions")
        key_schema = "branch_code string, txn_date date"
        self.days = AggregateTable(
            spark,
            f"{root}/daily_sales",
            key_schema,
            measures,
            ticks=("sales", "void_value"),
        )

    def result(self) -> DataFrame:
        return select_report_columns(
            self.days.current().where("sales_lines + void_lines > 0"),
            self.settings.money,
            *self.days.keys,
            "sales_lines",
            "transactions",
            "sales",
            "void_value",
        )

    def _follow(self, batch_id: int) -> None:
        """Apply a micro-batch's deltas to the daily totals.

        Distinct counts are not additive across batches, but their deltas are: after minus before, per transaction.
        """
        changes_df = self.lines.signed_changes(batch_id, "sale", "void")
        existing_df = self.lines.valued(
            self.lines.of_same_transactions(changes_df, before=batch_id), "sale"
        )
        sign = col("sign")
        is_void = col("txn_type") == VOID
        net_delta = till_ticks(self.settings.money)["net_sales_excl"] * sign
        measures = {
            "sales_lines": when(is_void, 0).otherwise(sign),
            "void_lines": when(is_void, sign).otherwise(0),
            "sales": when(is_void, 0).otherwise(net_delta),
            "void_value": when(is_void, net_delta).otherwise(0),
            "sold_before": (is_sale() & (sign == 0)).cast("int"),
            "sold_now": when(is_sale(), sign).otherwise(0),
        }
        lines_df = union_by_name(
            [changes_df, existing_df.withColumn("sign", lit(0))]
        ).withColumns(measures)
        txn_totals_df = total(lines_df, [*self.days.keys, "txn_id"], *measures)
        txn_count_delta = expr("int(sold_before + sold_now > 0) - int(sold_before > 0)")
        self.days.add(
            batch_id, txn_totals_df.withColumn("transactions", txn_count_delta)
        )


class DiscountAlertStream(_LineStream):
    """Alerts when a branch's discounts exceed the limit over a sliding window of whole weeks ending on a Sunday.

    Each micro-batch re-evaluates only the windows it affects, and retracts alerts that no longer apply.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: Settings = Settings(),
        span_weeks: int = 4,
    ):
        super().__init__(spark, root, settings)
        self.span_weeks = span_weeks
        key_schema = "branch_code string, week_start date"
        measures = ("gross_sales", "discount")
        self.weeks = AggregateTable(
            spark, f"{root}/weekly_discounts", key_schema, measures, ticks=measures
        )
        alert_schema = f"branch_code string, span_end date, gross_sales {TICKS_TYPE}, discount {TICKS_TYPE}"
        self.alerts = KeyedTable(
            spark, f"{root}/discount_alerts", alert_schema, ("branch_code", "span_end")
        )

    def result(self) -> DataFrame:
        return select_report_columns(
            self.alerts.current(),
            self.settings.money,
            *self.alerts.columns,
            "discount_pct",
        )

    def _follow(self, batch_id: int) -> None:
        ticks = till_ticks(self.settings.money)
        deltas = {
            name: ticks[f"{name}_excl"] * col("sign") for name in self.weeks.amounts
        }
        changes_df = self.lines.signed_changes(batch_id, "sale")
        self.weeks.add(
            batch_id,
            changes_df.withColumns({"week_start": week_start("txn_date"), **deltas}),
        )

        keys = self.alerts.keys
        affected_df = self._in_spans(self.weeks.added(batch_id))
        window_ends = [
            end
            for (end,) in affected_df.select(unix_date("span_end")).distinct().collect()
        ]
        week_starts = {
            end - 7 * week - 6 for end in window_ends for week in range(self.span_weeks)
        }
        is_affected = _is_on_days("span_end", window_ends)
        weekly_df = self._in_spans(
            self.weeks.entries().where(_is_on_days("week_start", week_starts))
        ).where(is_affected)
        window_totals_df = total(
            filter_by_key_bitmap(weekly_df, affected_df, keys),
            keys,
            *self.weeks.amounts,
        )
        alerts_df = window_totals_df.where(
            exceeds_percent("discount", "gross_sales", self.settings.discount_limit_pct)
        )
        self.alerts.swap(
            batch_id,
            self.alerts.matching(affected_df, keys, before=batch_id).where(is_affected),
            alerts_df,
        )

    def _in_spans(self, weekly_df: DataFrame) -> DataFrame:
        window_ends = [
            date_add("week_start", 7 * week + 6) for week in range(self.span_weeks)
        ]
        return weekly_df.withColumn("span_end", explode(array(*window_ends)))


def _is_on_days(column: str, epoch_days: Collection[int]) -> Column:
    """Return a predicate that checks whether a date column matches any of ``epoch_days``.

    Epoch days are used because a faulty POS clock can produce windows that end after Python's maximum date.
    """
    dates_sql = ", ".join(f"date_from_unix_date({day})" for day in epoch_days)
    return expr(f"{column} in ({dates_sql})" if epoch_days else "false")
