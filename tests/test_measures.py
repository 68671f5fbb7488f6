"""Test measures across grains and filters against hand-calculated values and the predefined reports."""

from datetime import date

import pytest

from tests.support.chains import make_pos_row, write_parquet
from tillmart import Settings, open_tables
from tillmart.measures.any_grain import MEASURES, measures_any_grain
from tillmart.reports.stores import ops_alerts


def test_defines_31_distinct_measures():
    assert len(set(MEASURES)) == 31


@pytest.mark.parametrize(
    "request_",
    [{"grain": ["colour"]}, {"measures": ["joy"]}, {"filters": {"till": "true"}}],
)
def test_rejects_unknown_grain_measure_or_filter(spark, sound_dir, request_):
    with pytest.raises(ValueError, match="unknown"):
        measures_any_grain(spark, sound_dir, **request_)


def test_prior_year_sales_count_leap_day_once(spark, tmp_path):
    days = ("2024-02-28", "2024-02-29", "2024-03-01", "2025-02-28")
    rows = [make_pos_row(day, txn_datetime=f"{day} 12:00:00") for day in days]
    tables = open_tables(
        spark,
        write_parquet(tmp_path, pos_sales=rows),
        Settings(first_day=date(2024, 1, 1)),
    )
    result_df = measures_any_grain(
        spark, tables, ["month_label"], ["sales_ly"], {"date": "year = 2025"}
    )
    assert result_df.collect() == [("Feb 2025", 200)]


def test_discount_of_exactly_two_percent_does_not_trigger_alert(spark, tmp_path):
    rows = [
        make_pos_row("T1", discount_incl="2.30"),
        make_pos_row("T2", branch_code="OVER", discount_incl="2.31"),
    ]
    assert [
        row.branch_code
        for row in ops_alerts(spark, write_parquet(tmp_path, pos_sales=rows)).collect()
    ] == ["OVER"]
