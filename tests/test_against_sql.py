"""Compare every report that has an exact result with its reference SQL query."""

import pytest

from tests.support.compare import DuckDBOracle
from tillmart.registry import REPORTS
from tillmart.sql_models import SqlModels

MODELS = SqlModels()
EXACT_REPORTS = [name for name in REPORTS if name in MODELS]


def make_report_checker(spark, feeds_dir, source):
    return lambda name: DuckDBOracle(feeds_dir, MODELS).assert_matches(
        REPORTS[name](spark, source), name
    )


@pytest.mark.parametrize("name", EXACT_REPORTS)
def test_report_matches_sql_on_messy_feeds(spark, messy_dir, side_by_side, name):
    side_by_side(make_report_checker(spark, messy_dir, messy_dir))


@pytest.mark.parametrize(
    "name",
    [
        "dim_date",
        "profile_raw_extracts",
        "warehouse_fingerprint",
        "like_for_like_growth",
        "missing_branch_months",
    ],
)
def test_report_matches_sql_on_empty_feeds(spark, empty_dir, side_by_side, name):
    side_by_side(make_report_checker(spark, empty_dir, empty_dir))
