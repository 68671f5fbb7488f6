"""Cleaning and deduplication of branch, item, cost and account master data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct

from tillmart.functions.parsing import read_amount, read_date, read_integer
from tillmart.functions.text import clean_branch_code, clean_code, sentence_case, tidy
from tillmart.operators.dedupe import deduplicate
from tillmart.operators.intervals import with_effective_to
from tillmart.operators.joins import broadcast_if_small
from tillmart.schemas import columns_of
from tillmart.settings import Settings
from tillmart.staging.till_lines import SALE


def _deduplicate_by_code(df: DataFrame) -> DataFrame:
    """Deduplicate on the first column, dropping null keys and keeping the row that sorts first by the other columns."""
    key_col, *order_cols = df.columns
    return deduplicate(df.where(isnotnull(key_col)), [key_col], order_cols)


def stage_branches(raw_df: DataFrame) -> DataFrame:
    """Parse and deduplicate the branch list. A branch is open if it has no closing date."""
    branches_df = raw_df.select(
        clean_branch_code("branch_code").alias("branch_code"),
        *(tidy(name).alias(name) for name in ("branch_name", "region", "ownership")),
        *(read_date(name).alias(name) for name in ("open_date", "close_date")),
        read_integer("tills").alias("tills"),
    )
    return _deduplicate_by_code(branches_df).withColumn("is_open", isnull("close_date"))


def stage_accounts(raw_df: DataFrame, settings: Settings) -> DataFrame:
    """Clean and deduplicate the chart of accounts, flagging the accounts included in EBITDA."""
    accounts_df = raw_df.select(
        *(
            tidy(name).alias(name)
            for name in ("account_code", "account_name", "pl_group")
        )
    )
    return _deduplicate_by_code(accounts_df).withColumn(
        "is_in_ebitda", col("pl_group") == settings.ebitda_group
    )


def listed_item_codes(raw_df: DataFrame) -> DataFrame:
    """Return the distinct item codes that appear in the output of ``stage_items``."""
    return raw_df.select(clean_code("item_code").alias("item_code")).dropna().distinct()


def stage_items(raw_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Parse and deduplicate the item master, preferring the row whose list price matches the latest POS price."""
    items_df = raw_df.select(
        clean_code("item_code").alias("item_code"),
        tidy("description").alias("description"),
        sentence_case(tidy("category")).alias("category"),
        read_amount("list_price_incl").alias("list_price_incl"),
        (clean_code("active") == "Y").alias("is_active"),
    )
    duplicate_codes_df = (
        items_df.groupBy("item_code").count().where("count > 1").select("item_code")
    )
    latest_prices_df = (
        sales_df.where(col("txn_type") == SALE)
        .join(broadcast_if_small(duplicate_codes_df), "item_code", "left_semi")
        .groupBy("item_code", "unit_price_incl")
        .agg(F.max("txn_ts").alias("txn_ts"))
        .groupBy("item_code")
        .agg(
            F.max(struct("txn_ts", "unit_price_incl"))["unit_price_incl"].alias(
                "till_price"
            )
        )
    )
    # Matching prices (false) sort before mismatches (true), and null comparisons sort last.
    price_mismatch = (col("list_price_incl") != col("till_price")).alias("is_off_price")
    flagged_df = items_df.join(latest_prices_df, "item_code", "left").select(
        "item_code", price_mismatch, *items_df.columns[1:]
    )
    return _deduplicate_by_code(flagged_df).drop("is_off_price")


def read_costs(raw_df: DataFrame) -> DataFrame:
    """Parse the cost history, dropping rows with missing or invalid fields."""
    return raw_df.select(
        clean_code("item_code").alias("item_code"),
        read_date("effective_from").alias("effective_from"),
        read_amount("unit_cost_excl").alias("unit_cost_excl"),
    ).dropna()


def cost_ranges(costs_df: DataFrame) -> DataFrame:
    """Convert cost changes to contiguous, non-overlapping date ranges, keeping the highest cost per item and day."""
    daily_df = costs_df.groupBy("item_code", "effective_from").agg(
        F.max("unit_cost_excl").alias("unit_cost_excl")
    )
    return with_effective_to(daily_df, "item_code").select(columns_of("stg_costs"))
