"""Test the cleaning rules on rows whose expected outcomes were determined by hand."""

from datetime import date

import pytest

from tests.support.chains import make_pos_row, write_parquet
from tests.support.compare import assert_same_rows
from tillmart import open_tables
from tillmart.errors import FeedError, IntegrityError
from tillmart.reports.pnl import pnl_by_fiscal_year
from tillmart.sources.literals import create_small_dataframe
from tillmart.staging.accounting import reconcile_row_counts
from tillmart.staging.finance import stage_budget
from tillmart.staging.queries import pos_row_accounting


def test_line_is_classified_only_by_the_row_that_survives_deduplication(
    spark, tmp_path
):
    later_file = {"source_file": "pos_sales_b.csv"}
    rows = [
        make_pos_row("rejected first", qty="x"),
        make_pos_row("rejected first", qty="2", **later_file),
        make_pos_row("void first", txn_type="VOID"),
        make_pos_row("void first", **later_file),
        make_pos_row("test first", cashier=" TEST"),
        make_pos_row("test first", **later_file),
        make_pos_row("tie", qty="10"),
        make_pos_row("tie", " 01", qty="9"),
        make_pos_row("tie", qty="1", payment_type=None),
    ]
    tables = open_tables(spark, write_parquet(tmp_path, pos_sales=rows))
    assert dict(tables.stg_sales.select("txn_id", "qty").collect()) == {
        "rejected first": 2,
        "tie": 9,
    }
    assert [row.txn_id for row in tables.fact_voids.collect()] == ["void first"]


def test_every_raw_row_is_accounted_for(spark, sound_dir):
    expected = [
        ("pos_sales_a.csv", 2, 0, 0, 0, 0, 2),
        ("pos_sales_b.csv", 6, 0, 1, 1, 1, 3),
    ]
    assert_same_rows(pos_row_accounting(spark, sound_dir).collect(), expected)


def test_missing_line_fails_row_count_reconciliation(spark, sound_dir):
    tables = open_tables(spark, sound_dir)
    with pytest.raises(IntegrityError):
        reconcile_row_counts(
            tables.raw_pos_sales, tables.counted_lines.where("txn_id != 'T2'")
        )


def test_stage_budget_accepts_spreadsheet_style_headers(spark):
    schema = "Branch string, Measure string, `Mar-24` string, `Apr-24` string"
    budget_df = create_small_dataframe(spark, [("a-1", "Sales", "5", " ")], schema)
    assert stage_budget(budget_df).collect() == [("A1", date(2024, 3, 1), "Sales", 5)]
    with pytest.raises(FeedError):
        stage_budget(budget_df.withColumnRenamed("Apr-24", "Total"))
