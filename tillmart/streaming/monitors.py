"""Data quality monitors for the POS feed. Raw rows are evaluated independently, so no deduplication is needed."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    floor,
    isnotnull,
    isnull,
    lead,
    lit,
    when,
)

from tillmart.functions.columns import as_column
from tillmart.operators.joins import join_dimension
from tillmart.operators.reshape import union_by_name
from tillmart.settings import Settings
from tillmart.sources.batched import KeyedTable, AggregateTable
from tillmart.staging.till_lines import type_rows
from tillmart.tables import Tables


class FeedQualityStream:
    """Counts rejected rows per source file, and accepted rows that are late or have misspelt or unknown codes."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        dimensions: Tables,
        late_after_days: int = 45,
    ):
        self.branches = dimensions.dim_branch.select(
            "branch_code", lit(True).alias("has_branch")
        )
        self.items = dimensions.item_codes.withColumn("has_item", lit(True))
        is_accepted = isnull("reason")
        days_late = datediff(col("loaded_at").cast("date"), col("txn_ts").cast("date"))
        self.conditions = {
            "raw_lines": lit(True),
            "rejected_lines": ~is_accepted,
            "respelt_branch": is_accepted
            & (col("branch_code") != col("written_branch")),
            "unknown_branch": is_accepted & isnull("has_branch"),
            "unknown_item": is_accepted & isnull("has_item"),
            "late_lines": is_accepted & (days_late > late_after_days),
        }
        self.counts = AggregateTable(
            spark, f"{root}/feed_quality", "source_file string", tuple(self.conditions)
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = type_rows(
            batch_df, "loaded_at", col("branch_code").alias("written_branch")
        )
        parsed_df = join_dimension(
            join_dimension(parsed_df, self.branches, "branch_code", "has_branch"),
            self.items,
            "item_code",
            "has_item",
        )
        flags = {
            name: when(condition, 1).otherwise(0)
            for name, condition in self.conditions.items()
        }
        self.counts.add(batch_id, parsed_df.withColumns(flags))

    def result(self) -> DataFrame:
        return self.counts.current()


class SilentBranchStream:
    """Detects gaps in a branch's activity that exceed a threshold, which suggest missing data.

    Events are stored as sessions, each from ``active_from`` to ``silent_from`` and followed by a gap until
    ``silent_to``. Sessions are further apart than the threshold, so the calendar range bounds the rows per branch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: Settings = Settings(),
        gap_threshold_hours: int = 120,
    ):
        self.settings = settings
        self.limit_seconds = gap_threshold_hours * 3600
        schema = "branch_code string, active_from timestamp_ntz, silent_from timestamp_ntz, silent_to timestamp_ntz"
        self.runs = KeyedTable(spark, f"{root}/silences", schema, ["branch_code"])

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = type_rows(batch_df)
        existing_df = self.runs.matching(parsed_df, ["branch_code"], before=batch_id)
        self.runs.swap(
            batch_id,
            existing_df,
            self._joined_up(union_by_name([existing_df, self._short_runs(parsed_df)])),
        )

    def result(self) -> DataFrame:
        gaps_df = self.runs.current().where(isnotnull("silent_to")).drop("active_from")
        return gaps_df.withColumn(
            "silent_seconds", _seconds_between("silent_from", "silent_to")
        )

    def _short_runs(self, parsed_df: DataFrame) -> DataFrame:
        """Return the first and last event time per branch and time bucket.

        Buckets are as wide as the gap threshold, so no reportable gap fits inside one.
        """
        calendar = self.settings.calendar
        is_valid_event = (
            isnull("reason")
            & (col("cashier") != self.settings.test_cashier)
            & calendar.contains(col("txn_ts").cast("date"))
        )
        # Null out the time of other rows. Filtering them would make Spark parse each row twice.
        events_df = parsed_df.select(
            "branch_code", when(is_valid_event, col("txn_ts")).alias("time")
        )
        time_bucket = floor(
            _seconds_between(lit(calendar.first_day).cast("timestamp_ntz"), "time")
            / self.limit_seconds
        )
        buckets_df = events_df.groupBy("branch_code", time_bucket.alias("slot")).agg(
            F.min("time").alias("active_from"), F.max("time").alias("silent_from")
        )
        return buckets_df.where(isnotnull("active_from"))

    def _joined_up(self, sessions_df: DataFrame) -> DataFrame:
        branch_window = Window.partitionBy("branch_code").orderBy("active_from")
        previous_end = F.max("silent_from").over(
            branch_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            sessions_df.withColumn(
                "ends_silence",
                _seconds_between(previous_end, "active_from") > self.limit_seconds,
            )
            .withColumn("run_no", count_if("ends_silence").over(branch_window))
            .groupBy("branch_code", "run_no")
            .agg(
                F.min("active_from").alias("active_from"),
                F.max("silent_from").alias("silent_from"),
            )
            .withColumn("silent_to", lead("active_from").over(branch_window))
        )


def _seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds between two wall-clock timestamps, regardless of the Spark session time zone."""
    return (as_column(end) - as_column(start)).cast("long")
