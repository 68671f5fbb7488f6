"""Profiles of the POS extracts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    concat,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    isnotnull,
    lit,
    trim,
    when,
    zeroifnull,
)

from tillmart.catalog import Source, open_tables
from tillmart.functions.fiscal import month_start
from tillmart.functions.money import AMOUNT_TYPE, percent
from tillmart.functions.parsing import (
    is_day_first,
    read_amount,
    read_integer,
    read_till_time,
)
from tillmart.functions.text import clean_branch_code, clean_code
from tillmart.operators.ranking import rank_top_n
from tillmart.operators.summing import sum_where, sum_columns
from tillmart.schemas import LINE_KEY
from tillmart.staging.till_lines import SALE


def profile_branch_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """List each POS branch code spelling and whether it matches the branch list before and after cleaning."""
    tables = open_tables(spark, source)
    normalised_code = clean_branch_code("branch_code").alias("clean_code")
    raw_lookup = tables.raw_branches.select(
        "branch_code", lit(True).alias("matches_raw")
    ).distinct()
    normalised_lookup = tables.raw_branches.select(
        normalised_code, lit(True).alias("matches_clean")
    ).distinct()
    spellings = (
        tables.raw_pos_sales.where(isnotnull("branch_code"))
        .groupBy("branch_code")
        .agg(normalised_code, F.count("*").alias("line_count"))
        .join(raw_lookup, "branch_code", "left")
        .join(normalised_lookup, "clean_code", "left")
        .fillna(False)
    )
    return spellings.select(
        concat(lit("["), "branch_code", lit("]")).alias("spelling"),
        "clean_code",
        "line_count",
        F.count("*").over(Window.partitionBy("clean_code")).alias("spelling_count"),
        "matches_raw",
        "matches_clean",
    )


def profile_transaction_types(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise line count, quantity range and value by raw transaction type, to identify voids and refunds."""
    lines = _with_numbers(open_tables(spark, source).raw_pos_sales)
    net_amount = col("gross_incl") - col("discount_incl")
    return lines.groupBy("txn_type").agg(
        F.count("*").alias("line_count"),
        F.min("qty").alias("min_qty"),
        F.max("qty").alias("max_qty"),
        zeroifnull(F.sum(net_amount)).cast(AMOUNT_TYPE).alias("value_incl"),
        count_if(net_amount.isNull()).alias("unreadable_lines"),
    )


def profile_branch_discounts(
    spark: SparkSession, source: Source, count: int = 4
) -> DataFrame:
    """Return the top branches by discount rate on raw sale lines, including duplicates and test lines."""
    sales = _with_numbers(
        open_tables(spark, source).raw_pos_sales.where(col("txn_type") == SALE)
    )
    is_parseable = isnotnull("gross_incl") & isnotnull("discount_incl")
    branches = sales.groupBy(clean_branch_code("branch_code").alias("branch_code")).agg(
        F.count("*").alias("line_count"),
        percent(
            sum_where(is_parseable, "discount_incl"),
            sum_where(is_parseable, "gross_incl"),
        ).alias("discount_pct"),
    )
    sort_order = [desc_nulls_last("discount_pct"), asc_nulls_last("branch_code")]
    return rank_top_n(branches, sort_order, count, "discount_rank")


def profile_rarest_cashiers(
    spark: SparkSession, source: Source, count: int = 5
) -> DataFrame:
    """Return the cashiers with the fewest lines, to help identify test and unexpected cashier IDs."""
    cashiers = (
        open_tables(spark, source)
        .raw_pos_sales.groupBy("cashier")
        .agg(F.count("*").alias("line_count"))
    )
    return rank_top_n(
        cashiers, [asc("line_count"), asc_nulls_last("cashier")], count, "rarity_rank"
    )


def profile_test_lines(
    spark: SparkSession, source: Source, count: int = 8
) -> DataFrame:
    """Return the test cashier's most frequent items, with their minimum price and earliest time of day."""
    tables = open_tables(spark, source)
    test_lines = tables.raw_pos_sales.where(
        col("cashier") == tables.settings.test_cashier
    )
    # Use a substring of the timestamp because date_format depends on the session time zone.
    time_of_day = read_till_time("txn_datetime").cast("string").substr(12, 5)
    items = test_lines.groupBy("item_code").agg(
        F.count("*").alias("line_count"),
        F.min(read_amount("unit_price_incl")).alias("min_price"),
        F.min(time_of_day).alias("earliest_time"),
    )
    return rank_top_n(
        items, [desc("line_count"), asc_nulls_last("item_code")], count, "item_rank"
    )


def profile_source_files(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise each source file's timestamp formats, date range and duplicate lines within or across files."""
    raw = open_tables(spark, source).raw_pos_sales
    txn_ts = col("txn_ts")
    day_first = is_day_first("txn_datetime")
    lines = (
        raw.withColumn("txn_ts", read_till_time("txn_datetime"))
        .groupBy(*LINE_KEY, "source_file")
        .agg(
            F.count("*").alias("line_count"),
            count_if(txn_ts.isNotNull() & day_first).alias("day_first_lines"),
            count_if(txn_ts.isNotNull() & ~day_first).alias("iso_lines"),
            F.min(txn_ts).alias("first_sale"),
            F.max(txn_ts).alias("last_sale"),
        )
    )
    # Duplicates are already aggregated, so each window partition has one row per file containing the line key.
    line_window = Window.partitionBy(*LINE_KEY)
    has_key = isnotnull("txn_id") & isnotnull("line_no")
    flagged_lines = lines.withColumns(
        {
            "is_repeated": has_key & (F.sum("line_count").over(line_window) > 1),
            "is_cross_file": has_key & (F.count("*").over(line_window) > 1),
        }
    )
    is_duplicate = col("is_repeated")
    return flagged_lines.groupBy("source_file").agg(
        *sum_columns("line_count", "day_first_lines", "iso_lines"),
        expr("sum(line_count - day_first_lines - iso_lines)").alias("unreadable_lines"),
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
        zeroifnull(sum_where(is_duplicate, "line_count")).alias("repeated_lines"),
        zeroifnull(sum_where(col("is_cross_file"), "line_count")).alias(
            "cross_file_lines"
        ),
        F.min(when(is_duplicate, col("first_sale")))
        .cast("date")
        .alias("first_repeated_day"),
        F.max(when(is_duplicate, col("last_sale")))
        .cast("date")
        .alias("last_repeated_day"),
    )


def profile_price_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the line count and the first and last date seen for each item and unit price."""
    tables = open_tables(spark, source)
    lines = _with_day(
        tables.raw_pos_sales.where(trim("cashier") != tables.settings.test_cashier)
    )
    # Pre-aggregate on the raw strings so that prices are parsed once per group instead of once per row.
    raw_prices = lines.groupBy("item_code", "unit_price_incl").agg(
        F.count("*").alias("line_count"),
        F.min("day").alias("first_seen"),
        F.max("day").alias("last_seen"),
    )
    group_keys = [
        clean_code("item_code").alias("item_code"),
        read_amount("unit_price_incl").alias("unit_price_incl"),
    ]
    prices = raw_prices.groupBy(*group_keys).agg(
        *sum_columns("line_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return prices.dropna(subset=["item_code", "unit_price_incl", "line_count"])


def profile_months_traded(spark: SparkSession, source: Source) -> DataFrame:
    """Count the trading months of each branch, to identify openings and closures."""
    lines = _with_day(open_tables(spark, source).raw_pos_sales)
    branch_lines = lines.withColumn(
        "branch_code", clean_branch_code("branch_code")
    ).where(isnotnull("branch_code"))
    return branch_lines.groupBy("branch_code").agg(
        count_distinct(month_start("day")).alias("months_traded"),
        F.min("day").alias("first_sale"),
        F.max("day").alias("last_sale"),
    )


def _with_day(raw: DataFrame) -> DataFrame:
    return raw.withColumn("day", read_till_time("txn_datetime").cast("date"))


def _with_numbers(raw: DataFrame) -> DataFrame:
    parsed_df = raw.withColumns(
        {"qty": read_integer("qty"), "discount_incl": read_amount("discount_incl")}
    )
    return parsed_df.withColumn(
        "gross_incl", col("qty") * read_amount("unit_price_incl")
    )
