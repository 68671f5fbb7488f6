"""Unit tests for parsing, cleaning, money and fiscal calendar functions against known values."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillmart import Settings
from tillmart.functions import parsing, text
from tillmart.functions.fiscal import FiscalCalendar, months_after
from tillmart.functions.money import Money, exceeds_percent
from tillmart.sources.literals import create_small_dataframe

# Synthetic inputs, both valid and deliberately malformed, mapped to their expected outputs.
PARSING_CASES = {
    parsing.read_integer: {
        "7": 7,
        " -12 ": -12,
        "0042": 42,
        "12345": None,
        "1.0": None,
        "+1": None,
        "-": None,
        "٣": None,
    },
    parsing.read_amount: {
        "35": Decimal(35),
        " -0.5": Decimal("-0.5"),
        "0.00": Decimal(0),
        "9" * 12: Decimal("9" * 12),
        "9" * 13: None,
        "1.005": None,
        "1e3": None,
        ".5": None,
        "5.": None,
        "5\n": None,
        "": None,
        None: None,
    },
    parsing.read_date: {
        " 2024-02-29": date(2024, 2, 29),
        "2025-02-29": None,
        "2025-2-1": None,
        "2025": None,
    },
    parsing.read_period: {
        "2025/03 ": date(2025, 3, 1),
        "2025/13": None,
        "2025-03": None,
        "2025/3": None,
    },
    parsing.read_till_time: {
        "03/04/2024 09:05": datetime(2024, 4, 3, 9, 5),
        " 3/4/2024 9:05 ": datetime(2024, 4, 3, 9, 5),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "04/13/2024 09:05": None,
        "31/04/2024 09:05": None,
        "2025-03-09 24:00:00": None,
        "2025-03-09T02:30:00": None,
        "2025-03-09 02:30": None,
        "03/04/2024 09:05:00": None,
    },
    text.clean_branch_code: {
        "abc1": "ABC1",
        " A-B-C1 ": "ABC1",
        "ABC1\t": "ABC1\t",
        " - ": None,
        "- -": None,
    },
    text.sentence_case: {"CRÈME BAR": "Crème bar", "éclairs": "Éclairs", None: None},
}


@pytest.mark.parametrize("read", PARSING_CASES, ids=lambda parser: parser.__name__)
def test_parses_text_strictly(spark, read):
    input_df = create_small_dataframe(
        spark, [(value,) for value in PARSING_CASES[read]], "text string"
    )
    assert dict(input_df.select("text", read("text")).collect()) == PARSING_CASES[read]


@pytest.mark.parametrize(
    ("first_month", "day", "expected"),
    [
        (3, date(2026, 2, 28), ("FY26", 12, "Q4", "H2", date(2025, 12, 1))),
        (3, date(2026, 3, 1), ("FY27", 1, "Q1", "H1", date(2026, 3, 1))),
        (1, date(2025, 12, 31), ("FY25", 12, "Q4", "H2", date(2025, 10, 1))),
        (7, date(2008, 2, 29), ("FY08", 8, "Q3", "H2", date(2008, 1, 1))),
    ],
)
def test_fiscal_periods(spark, first_month, day, expected):
    calendar, day = FiscalCalendar(date(2024, first_month, 1), 3), lit(day)
    periods = [
        period_fn(day)
        for period_fn in (
            calendar.year,
            calendar.month_no,
            calendar.quarter,
            calendar.half,
        )
    ]
    assert (
        spark.range(1).select(*periods, calendar.period_start(day, 3)).first()
        == expected
    )


def test_calendar_must_start_on_first_day_of_month():
    with pytest.raises(ValueError):
        FiscalCalendar(date(2024, 3, 2), 1)


def test_months_after_crosses_year_boundaries():
    assert [months_after(date(2025, 1, 1), n) for n in (-1, 12)] == [
        date(2024, 12, 1),
        date(2026, 1, 1),
    ]


def test_large_sum_has_no_rounding_error(spark):
    money = Money(15)
    amounts_df = spark.range(1_150_000).select(
        money.without_vat(lit(1999)).alias("amount")
    )
    assert amounts_df.agg(money.rounded(F.sum(money.ticks("amount")))).first()[
        0
    ] == Decimal("19990000.00")


def test_exceeds_percent_is_false_at_exact_threshold(spark):
    input_df = create_small_dataframe(
        spark,
        [(2, 100), (2 * 10**16 + 1, 10**18), (1, 0), (1, -5)],
        "part bigint, whole bigint",
    )
    actual = input_df.select(exceeds_percent("part", "whole", 2)).collect()
    assert [row[0] for row in actual] == [False, True, False, False]


def test_settings_are_read_from_toml():
    settings = Settings.from_toml(
        "vat_pct = 20\nfirst_day = 2023-07-01\nfiscal_years = 1"
    )
    assert (settings.money.ticks_per_unit, settings.calendar.last_day) == (
        600,
        date(2024, 6, 30),
    )
    assert Settings.from_toml(settings.to_toml()) == settings
