"""Test per-branch data shares, publishing the valid rows of a partly invalid delivery, and the daily refresh."""

import pyarrow.parquet as pq
import pytest

from tests.support.chains import (
    make_feed_records,
    make_valid_feeds,
    make_pos_row,
    write_parquet,
)
from tests.support.compare import assert_same_rows
from tillmart import open_tables
from tillmart.plans.sound_build import ValidatedBuild


def test_invalid_rows_and_branches_are_quarantined_and_the_rest_passes_validation(
    spark, tmp_path
):
    feeds = make_valid_feeds()
    feeds["pos_sales"] += [
        make_pos_row("T7", qty="-2"),
        make_pos_row("T8", branch_code="ZZZ"),
        *[make_pos_row("T9", qty="x")] * 2,
    ]
    feeds["gl_opex_monthly"] += make_feed_records(
        "gl_opex_monthly", ("2025/03", "AAA1", "9999", "8")
    )
    feeds["budget_wide"][-1]["mar_25"] = "soon"
    job = ValidatedBuild(
        spark,
        open_tables(spark, write_parquet(tmp_path / "raw", **feeds)),
        str(tmp_path),
    )
    job.separate()
    assert_same_rows(
        job.quarantine.read("pos_sales")
        .select("txn_id", "reason", "with_branch")
        .collect(),
        [
            ("T1", "duplicate", False),
            ("T5", "test", False),
            ("T6", "empty_budget", True),
            ("T7", "wrong_sign", False),
            ("T8", "unknown_branch", False),
            *[("T9", "bad_number", False)] * 2,
        ],
    )
    assert job.quarantine.read("held_back").collect() == [
        ("FY26", 100 - 200 + 100, 30 + 8)
    ]

    control_totals = make_feed_records(
        "finance_control_totals",
        ("FY25", "200", "112", "72"),
        ("FY26", "200", "110", "50"),
    )
    finance_tables = open_tables(
        spark,
        write_parquet(tmp_path / "finance", finance_control_totals=control_totals),
    )
    assert_same_rows(
        job.publish(finance_tables.raw_finance_control_totals).collect(),
        [
            ("pos_sales", 12, 6, 1, 5, 5),
            ("gl_opex_monthly", 6, 1, 1, 4, 3),
            ("budget_wide", 4, 0, 2, 2, 4),
            ("branches", 2, 0, 1, 1, 1),
        ],
    )
