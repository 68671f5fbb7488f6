"""High-level profiles of a delivery: data quality issue counts and column statistics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
    lit,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from tillmart.catalog import Source, open_tables
from tillmart.functions.parsing import read_amount
from tillmart.functions.text import is_padded
from tillmart.operators.joins import is_large, find_unmatched_keys
from tillmart.operators.reshape import union_by_name
from tillmart.schemas import FEED_COLUMNS, LINE_KEY, POS_COLUMNS
from tillmart.sources.literals import create_small_dataframe
from tillmart.staging.finance import budget_month_columns
from tillmart.staging.till_lines import (
    REFUND,
    VOID,
    split_by_transactions,
    find_transactions_with_duplicates,
)

# HyperLogLog sketches with 2^14 registers have a standard error below 1%.
SKETCH_BITS = 14


def profile_raw_extracts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute fifteen counts that summarise the data quality issues in the raw extracts."""
    tables = open_tables(spark, source)
    pos = tables.raw_pos_sales
    items = tables.raw_item_master
    budget = tables.raw_budget_wide
    row_count = F.count("*")
    txn_type = col("txn_type")

    unmatched_items = find_unmatched_keys(
        pos.groupBy("item_code").count(), items, ["item_code"]
    )
    return union_by_name(
        [
            _summarise_findings(
                pos,
                raw_lines=row_count,
                branch_spellings=count_distinct("branch_code"),
                void_lines=count_if(txn_type == VOID),
                refund_lines=count_if(txn_type == REFUND),
                test_lines=count_if(col("cashier") == tables.settings.test_cashier),
            ),
            _summarise_findings(unmatched_items, unlisted_item_lines=F.sum("count")),
            _summarise_findings(
                _count_line_duplicates(pos),
                unique_lines=row_count,
                duplicate_lines=F.sum("copies") - row_count,
                distinct_rows=F.sum("versions"),
            ),
            _summarise_findings(
                items.groupBy("item_code").count(),
                repeated_item_codes=count_if(col("count") > 1),
            ),
            _summarise_findings(
                items,
                category_spellings=count_distinct("category"),
                padded_descriptions=count_if(is_padded("description")),
            ),
            _summarise_findings(
                tables.raw_gl_opex_monthly,
                negative_ledger_lines=count_if(read_amount("amount_excl") < 0),
            ),
            _summarise_findings(
                budget,
                budget_rows=row_count,
                budget_month_columns=lit(len(budget_month_columns(budget))),
            ),
        ]
    )


def profile_columns(
    spark: SparkSession,
    source: Source,
    feeds: tuple[str, ...] = ("pos_sales", "gl_opex_monthly"),
) -> DataFrame:
    """Compute null, blank, padded and approximate distinct counts and the length range for each feed column."""
    tables = open_tables(spark, source)
    # Parquet is columnar, so one scan per column reads no more data than a single scan of all columns.
    cells = union_by_name(
        tables[f"raw_{feed}"].selectExpr(
            f"'{feed}' as table_name", f"'{name}' as column_name", f"{name} as text"
        )
        for feed in feeds
        for name in FEED_COLUMNS[feed]
    )
    column_keys = [(feed, name) for feed in feeds for name in FEED_COLUMNS[feed]]
    text = col("text")
    # Hash the values first because the HLL sketch ignores empty strings.
    sketch = hll_sketch_agg(when(text.isNotNull(), xxhash64(text)), SKETCH_BITS)
    profiles = cells.groupBy("table_name", "column_name").agg(
        F.count("*").alias("row_count"),
        count_if(text.isNull()).alias("null_count"),
        count_if(trim(text) == "").alias("blank_count"),
        count_if(is_padded(text)).alias("padded_count"),
        F.min(length(text)).alias("min_length"),
        F.max(length(text)).alias("max_length"),
        hll_sketch_estimate(sketch).alias("approx_distinct"),
    )
    column_keys_df = create_small_dataframe(
        spark, column_keys, "table_name string, column_name string"
    )
    fill_columns = [name for name in profiles.columns if not name.endswith("_length")]
    return column_keys_df.join(profiles, column_keys_df.columns, "left").fillna(
        0, fill_columns
    )


def _count_line_duplicates(pos: DataFrame) -> DataFrame:
    """Count the total rows (``copies``) and distinct rows (``versions``) for each raw line key."""

    def count_by_line_key(df: DataFrame) -> DataFrame:
        versions = df.groupBy(*POS_COLUMNS).count()
        return versions.groupBy(*LINE_KEY).agg(
            F.sum("count").alias("copies"), F.count("*").alias("versions")
        )

    if not is_large(pos):
        return count_by_line_key(pos)
    # Equal raw keys are still equal after cleaning, so no duplicate can end up in unique_rows.
    unique_rows, duplicate_candidates = split_by_transactions(
        pos, find_transactions_with_duplicates(pos)
    )
    return union_by_name(
        [
            unique_rows.selectExpr(*LINE_KEY, "1L as copies", "1L as versions"),
            count_by_line_key(duplicate_candidates),
        ]
    )


def _summarise_findings(df: DataFrame, **counts: Column) -> DataFrame:
    totals = df.agg(
        *(zeroifnull(count).cast("long").alias(name) for name, count in counts.items())
    )
    return totals.unpivot([], list(counts), "finding", "value")
