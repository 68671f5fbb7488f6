"""Row-level reports for investigating and fixing failed data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from tillmart.catalog import Source, open_tables
from tillmart.measures.branches import with_branch
from tillmart.operators.reshape import explode_matches
from tillmart.quality import rules


def orphan_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the branch, item, account and date keys in the fact tables that have no matching dimension row."""
    return rules.find_orphan_keys(open_tables(spark, source))


def sales_rule_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per sales line and violation: missing cost, wrong sign or a date when the branch was not open."""
    tables = open_tables(spark, source)
    conditions = {
        "no_cost": isnull("unit_cost_excl"),
        "wrong_sign": rules.has_wrong_sign(),
        "outside_lifetime": rules.is_outside_lifetime(),
    }
    violations = explode_matches(
        with_branch(tables, tables.fact_sales, "open_date", "close_date"),
        "rule",
        conditions,
    )
    return violations.select(
        "txn_id",
        "line_no",
        "rule",
        "branch_code",
        "item_code",
        "txn_date",
        "txn_type",
        "qty",
    )


def missing_branch_months(spark: SparkSession, source: Source) -> DataFrame:
    """Return the months in which an open branch has no sales or no ledger costs, which would look like a real drop."""
    return rules.missing_months(open_tables(spark, source))


def budget_month_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Return the months in which a branch was open without a budget, or had a budget while closed."""
    tables = open_tables(spark, source)
    return rules.budget_mismatches(tables.fact_budget, tables.dim_branch)
