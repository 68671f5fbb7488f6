"""Row count reconciliation between raw and staged POS data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, when

from tillmart.errors import IntegrityError
from tillmart.operators.reshape import union_by_name
from tillmart.schemas import LINEAGE_COLUMNS
from tillmart.settings import Settings
from tillmart.sources.scratch import checkpoint_frame


def summarise_landings(raw_df: DataFrame, settings: Settings) -> DataFrame:
    """Summarise the staging inputs: the row ``count`` for each load of an extract, and the settings used."""
    return (
        raw_df.groupBy(*LINEAGE_COLUMNS)
        .count()
        .withColumn("settings", lit(settings.to_toml()))
    )


def reconcile_row_counts(raw_df: DataFrame, deduplicated_df: DataFrame) -> DataFrame:
    """Count the rejected, duplicate, test, void and sale rows in each extract.

    ``deduplicated_df`` must have ``source_file``, ``disposition`` and ``copies`` columns. An extract's
    duplicate count is its raw row count minus all other categories. Raises ``IntegrityError`` if any
    duplicate count is negative, or if their total differs from the surplus copies counted per line.
    """
    disposition = col("disposition")
    copies = col("copies")
    combined_df = union_by_name(
        [
            raw_df.select("source_file", lit("raw").alias("disposition")),
            deduplicated_df.select("source_file", "disposition", "copies"),
        ]
    )
    counts_df = combined_df.groupBy("source_file").agg(
        count_if(disposition == "raw").alias("raw_lines"),
        F.sum(when(disposition == "rejected", copies).otherwise(0)).alias(
            "rejected_lines"
        ),
        count_if(disposition == "test").alias("test_lines"),
        count_if(disposition == "void").alias("void_lines"),
        count_if(disposition == "sale").alias("sales_lines"),
        F.sum(
            when(disposition.isin("test", "void", "sale"), copies - 1).otherwise(0)
        ).alias("surplus_copies"),
    )
    duplicate_count = expr(
        "raw_lines - rejected_lines - test_lines - void_lines - sales_lines"
    )
    summary_df = checkpoint_frame(
        counts_df.withColumn("duplicate_lines", duplicate_count)
    )

    num_missing_rows, num_overcounted_extracts = summary_df.agg(
        F.sum(col("duplicate_lines") - col("surplus_copies")),
        count_if(col("duplicate_lines") < 0),
    ).first()
    if num_missing_rows or num_overcounted_extracts:
        raise IntegrityError(
            f"the till rows do not add up: {num_missing_rows} are unaccounted for, "
            f"and {num_overcounted_extracts} extracts gave more rows than they hold"
        )
    return summary_df.select(
        "source_file",
        "raw_lines",
        "rejected_lines",
        "duplicate_lines",
        "test_lines",
        "void_lines",
        "sales_lines",
    )
