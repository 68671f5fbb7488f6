"""Test the boundary cases of report rules against hand-calculated values."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support.chains import (
    make_feed_records,
    make_valid_feeds,
    make_pos_row,
    write_parquet,
)
from tests.support.compare import assert_same_rows
from tillmart.registry import REPORTS


def make_sale_row(branch, day, net_price, **fields):
    """Build a sales line whose unit price excluding VAT is ``net_price``."""
    price_incl_vat = str(Decimal("1.15") * net_price)
    return {
        "branch_code": branch,
        "txn_datetime": f"{day} 12:00:00",
        "unit_price_incl": price_incl_vat,
        **fields,
    }


def branches(*trading_periods):
    return make_feed_records(
        "branches",
        *(
            (code, None, None, None, opened, closed, "1")
            for code, opened, closed in trading_periods
        ),
    )


def make_wage_rows(*amounts):
    return make_feed_records(
        "gl_opex_monthly",
        *((period, code, "6000", str(amount)) for code, period, amount in amounts),
    )


def make_sales_budget_row(branch, **monthly_amounts):
    return {
        "branch": branch,
        "measure": "Sales excl VAT",
        **{month: str(amount) for month, amount in monthly_amounts.items()},
    }


@pytest.fixture
def chain(tmp_path):
    """Return a function that writes test feeds, with a unit cost of 40 for PIE unless overridden."""

    def write_feeds(sales, **feeds):
        costs = make_feed_records("item_cost_history", ("PIE", "2020-01-01", "40"))
        rows = [make_pos_row(f"T{i}", **fields) for i, fields in enumerate(sales)]
        defaults = {
            "gl_accounts": make_valid_feeds()["gl_accounts"],
            "item_cost_history": costs,
        }
        return write_parquet(tmp_path, pos_sales=rows, **{**defaults, **feeds})

    return write_feeds


def test_growth_is_classified_by_exact_opening_and_closing_dates(spark, chain):
    branch_rows = branches(
        ("A", "2024-03-01", "2025-03-10"),
        ("B", "2024-03-02", None),
        ("C", "2020-01-01", "2025-03-09"),
    )
    last_year = [
        make_sale_row("A", "2024-03-10", 100),
        make_sale_row("A", "2024-03-11", 999),
        make_sale_row("C", "2024-03-05", 100),
    ]
    this_year = [
        make_sale_row("A", "2025-03-10", 120),
        make_sale_row("B", "2025-03-01", 50),
        make_sale_row("X", "2025-03-01", 10),
    ]
    report_df = REPORTS["growth_decomposition"](
        spark, chain(last_year + this_year, branches=branch_rows)
    )
    assert_same_rows(
        report_df.collect(),
        [
            ("FY26", "like_for_like", 1, 120, 100, 20, 10.0),
            ("FY26", "opened", 1, 50, 0, 50, 25.0),
            ("FY26", "closed", 1, 0, 100, -100, -50.0),
            ("FY26", "unknown", 1, 10, 0, 10, 5.0),
        ],
    )


def test_closure_case_does_not_count_break_even_as_loss_or_on_budget_as_miss(
    spark, chain
):
    monthly_sales = {
        "2024-03": 200,
        "2024-04": 200,
        "2024-05": 500,
        "2025-03": 100,
        "2025-04": 100,
    }
    feeds_dir = chain(
        [
            make_sale_row("A", f"{month}-15", net_sales)
            for month, net_sales in monthly_sales.items()
        ],
        branches=branches(
            ("A", "2020-01-01", "2025-04-15"), ("B", "2020-01-01", "2025-04-16")
        ),
        gl_opex_monthly=make_wage_rows(
            ("A", "2025/03", 60), ("A", "2025/04", 61), ("A", "2025/05", 7)
        ),
        budget_wide=[
            make_sales_budget_row("A", mar_25=100, apr_25="100.01", may_25=100)
        ],
    )
    expected = ("A", date(2025, 4, 15), 200, 400, -50.0, -1, 780, 1, 2, 1)
    assert_same_rows(REPORTS["closure_case"](spark, feeds_dir).collect(), [expected])


def test_fiscal_ytd_carries_through_inactive_months_and_resets_in_march(spark, chain):
    sales = [
        make_sale_row("A", "2024-03-31", 50),
        make_sale_row("A", "2025-02-28", 70),
        make_sale_row("A", "2025-03-01", 100),
    ]
    feeds_dir = chain(
        [*sales, make_sale_row("A", "2025-05-01", 200)],
        gl_opex_monthly=make_wage_rows(("A", "2025/05", 20)),
        budget_wide=[make_sales_budget_row("A", mar_25=80, may_25=320)],
    )
    report_df = REPORTS["fiscal_ytd_pnl"](spark, feeds_dir)
    assert_same_rows(
        report_df.where("month_start >= '2025-02-01'").drop("branch_code").collect(),
        [
            (date(2025, 2, 1), "FY25", 120, 40, 40, None, None, None, None),
            (date(2025, 3, 1), "FY26", 100, 60, 60, 80, 50, 25.0, 100.0),
            (date(2025, 4, 1), "FY26", 100, 60, 60, 80, 50, 25.0, 100.0),
            (date(2025, 5, 1), "FY26", 300, 220, 200, 400, 50, -25.0, 500.0),
        ],
    )


def test_cost_price_lag_uses_most_common_daily_price(spark, chain):
    cost_changes = {
        "2020-01-01": "40",
        "2025-03-10": "45",
        "2025-04-01": "44",
        "2025-05-01": "50",
    }
    costs = make_feed_records(
        "item_cost_history", *(("PIE", *change) for change in cost_changes.items())
    )
    daily_prices = {
        "2025-03-09": [100],
        "2025-03-10": [100, 100, 120],
        "2025-03-17": [100, 120],
    }
    feeds_dir = chain(
        [
            make_sale_row("A", day, price)
            for day, prices in daily_prices.items()
            for price in prices
        ],
        item_cost_history=costs,
    )
    assert_same_rows(
        REPORTS["cost_price_lag"](spark, feeds_dir).collect(),
        [
            ("PIE", date(2025, 3, 10), 40, 45, 115, date(2025, 3, 17), 138, 7),
            ("PIE", date(2025, 5, 1), 44, 50, 138, None, None, None),
        ],
    )


def test_identifies_main_driver_for_each_underperforming_branch(spark, chain):
    # The group has sales of 1000, a gross margin of 60% and opex at 20% of sales.
    sales_by_branch = {
        "GOOD": (400, 1),
        "DEAR": (100, 2),
        "CHEAP": (40, 5),
        "QUIET": (100, 1),
        "LEVEL": (100, 1),
    }
    opex_by_branch = {"GOOD": 19, "DEAR": 100, "CHEAP": 40, "QUIET": 21, "LEVEL": 20}
    feeds_dir = chain(
        [
            make_sale_row(code, "2025-03-03", net_price, qty=str(units))
            for code, (net_price, units) in sales_by_branch.items()
        ],
        gl_opex_monthly=make_wage_rows(
            *((code, "2025/03", amount) for code, amount in opex_by_branch.items())
        ),
        budget_wide=[make_sales_budget_row("QUIET", mar_25=150)],
    )
    assert_same_rows(
        REPORTS["underperformance_drivers"](spark, feeds_dir)
        .drop("fiscal_year")
        .collect(),
        [
            ("DEAR", 200, 20, 0.0, 0.0, -60.0, "costs"),
            ("CHEAP", 200, -40, 0.0, -120.0, 0.0, "margin"),
            ("QUIET", 100, 39, -30.0, 0.0, -1.0, "sales"),
        ],
    )


def test_flags_only_weeks_below_a_quarter_or_above_three_times_baseline(spark, chain):
    sundays = [date(2025, 3, 9) + timedelta(weeks=i) for i in range(10)]
    ninth_week_sales = {"A": 25, "B": 24, "C": 300, "D": 301}
    sales = [
        make_sale_row(code, day, 100)
        for code in "ABCDE"
        for day in sundays
        if day != sundays[8]
    ]
    feeds_dir = chain(
        sales
        + [
            make_sale_row(code, sundays[8], net_sales)
            for code, net_sales in ninth_week_sales.items()
        ]
    )
    week_start = date(2025, 4, 28)
    assert_same_rows(
        REPORTS["unusual_trading_weeks"](spark, feeds_dir).collect(),
        [
            ("B", week_start, 24, 100.0, "low"),
            ("D", week_start, 301, 100.0, "high"),
            ("E", week_start, 0, 100.0, "low"),
        ],
    )


def test_gross_profit_bridge_decomposes_profit_change(spark, chain):
    cost_history = [
        ("PIE", "2020-01-01", "40"),
        ("PIE", "2025-01-01", "45"),
        ("TEA", "2020-01-01", "10"),
    ]
    costs = make_feed_records(
        "item_cost_history", *cost_history, ("NEW", "2020-01-01", "1")
    )
    last_year = [
        make_sale_row("A", "2024-03-05", 100, qty="2"),
        make_sale_row("A", "2024-03-05", 20, item_code="TEA", qty="2"),
    ]
    this_year = [
        make_sale_row("A", "2025-03-05", 120, qty="4", discount_incl="23.00"),
        make_sale_row("A", "2025-03-05", 20, item_code="TEA"),
        make_sale_row("A", "2025-03-05", 8, item_code="NEW"),
        make_sale_row("A", "2025-03-05", 99, item_code="UNCOSTED"),
    ]
    report_df = REPORTS["gross_profit_bridge"](
        spark, chain(last_year + this_year, item_cost_history=costs)
    )
    assert_same_rows(
        report_df.collect(),
        [(date(2025, 3, 1), 297, 140, 80.0, -20.0, -20.0, 35.0, 75.0, 7.0)],
    )
