"""Profiles of the item and branch master data, cross-checked against POS sales."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lower,
    trim,
    when,
    zeroifnull,
)

from tillmart.catalog import Source, open_tables
from tillmart.functions.text import clean_branch_code, is_padded
from tillmart.operators.reshape import union_by_name
from tillmart.schemas import FEED_COLUMNS


def profile_catalogue(spark: SparkSession, source: Source) -> DataFrame:
    """Report missing, duplicate, unsold and inactive items, padded descriptions and inconsistent category spellings."""
    tables = open_tables(spark, source)
    items = tables.raw_item_master
    item_stats = items.groupBy("item_code").agg(
        count("*").alias("listings"),
        count_if(~col("active").eqNullSafe("Y")).alias("inactive"),
        count_if(is_padded("description")).alias("padded_description"),
    )
    master_count = col("listings")
    line_count = col("line_count")
    item_issues = item_stats.join(
        _count_lines_by(tables.raw_pos_sales, "item_code"), "item_code", "full"
    ).select(
        col("item_code").alias("subject"),
        when(master_count.isNull(), line_count).alias("not_listed"),
        when(master_count > 1, master_count).alias("repeated"),
        when(line_count.isNull(), master_count).alias("never_sold"),
        "inactive",
        "padded_description",
    )
    spellings = (
        items.where(isnotnull("category"))
        .groupBy(col("category").alias("subject"))
        .count()
    )
    has_variants = count("*").over(Window.partitionBy(lower(trim("subject")))) > 1
    category_issues = spellings.select(
        "subject", when(has_variants, col("count")).alias("category_spelling")
    )
    issues = union_by_name(
        df.unpivot("subject", None, "issue", "row_count")
        for df in (item_issues, category_issues)
    )
    return issues.where("row_count > 0").select("issue", "subject", "row_count")


def profile_repeated_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return item master rows with duplicate item codes, and the number of POS lines they would fan out in a join."""
    tables = open_tables(spark, source)
    items = tables.raw_item_master.withColumn(
        "listings", count("*").over(Window.partitionBy("item_code"))
    )
    duplicates = items.where("listings > 1").join(
        _count_lines_by(tables.raw_pos_sales, "item_code"), "item_code", "left"
    )
    return duplicates.select(
        *FEED_COLUMNS["item_master"],
        "listings",
        zeroifnull("line_count").alias("line_count")
    )


def profile_branch_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw branch list with the number of POS lines and branch code spellings matching each row."""
    tables = open_tables(spark, source)
    normalised_code = clean_branch_code("branch_code").alias("clean_code")
    pos_counts = (
        _count_lines_by(tables.raw_pos_sales, "branch_code")
        .groupBy(normalised_code)
        .agg(
            F.sum("line_count").alias("line_count"), count("*").alias("spelling_count")
        )
    )
    branches = (
        tables.raw_branches.select("*", normalised_code)
        .join(pos_counts, "clean_code", "left")
        .fillna(0)
    )
    return branches.select(*FEED_COLUMNS["branches"], "line_count", "spelling_count")


def _count_lines_by(raw: DataFrame, code: str) -> DataFrame:
    return raw.where(isnotnull(code)).groupBy(code).agg(count("*").alias("line_count"))
