"""Validate sketches against exact results, fits against brute force, and models against held-out data."""

from bisect import bisect_left, bisect_right
from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.support.chains import make_feed_records, make_pos_row, write_parquet
from tests.support.compare import DuckDBOracle, assert_same_rows
from tillmart.estimates import baskets
from tillmart.estimates.baskets import frequent_item_sets
from tillmart.estimates.forecast import forecast_branch_sales, forecast_errors
from tillmart.estimates.sales_index import fit_index, same_store_sales_index
from tillmart.estimates.segments import branch_segments
from tillmart.estimates.sketches import (
    QUANTILES,
    approx_ticket_quantiles,
    approx_transactions_rollup,
)
from tillmart.estimates.void_risk import void_risk_scores
from tillmart.profiling.overview import profile_columns
from tillmart.sources.literals import create_small_dataframe
from tillmart.sources.store import TableStore

SALE_LINES_SQL = "from calendar_lines left join dim_branch using (branch_code) where txn_type = 'SALE'"


def is_within_tolerance(estimate, expected):
    return abs(estimate - expected) <= max(2, 0.05 * expected)


def write_category_mix_feeds(output_dir, line_counts):
    """Write feeds with one branch per row of ``line_counts``, a branch-by-category matrix of sales line counts."""
    lines = [
        (f"B{i}", f"I{item}")
        for (i, item), count in np.ndenumerate(line_counts)
        for _ in range(count)
    ]
    return write_parquet(
        output_dir,
        pos_sales=[
            make_pos_row(f"T{i}", branch_code=branch, item_code=item)
            for i, (branch, item) in enumerate(lines)
        ],
        branches=make_feed_records(
            "branches", *((f"B{i}", *[None] * 6) for i in range(len(line_counts)))
        ),
        item_master=make_feed_records(
            "item_master", *((f"I{i}", None, f"Kind {i}", None, None) for i in range(2))
        ),
    )


@pytest.mark.parametrize("feeds", ["messy_dir", "large_sample_dir"])
def test_column_profiles_are_exact_except_for_distinct_counts(spark, request, feeds):
    feeds_dir = request.getfixturevalue(feeds)
    exact = sorted(DuckDBOracle(feeds_dir).rows("select * from exact_column_profile"))
    for actual, expected in zip(
        sorted(profile_columns(spark, feeds_dir).collect()), exact, strict=True
    ):
        assert actual[:-1] == expected[:-1] and is_within_tolerance(
            actual[-1], expected[-1]
        )


@pytest.mark.parametrize("feeds", ["messy_dir", "large_sample_dir"])
def test_sketch_rollup_counts_distinct_transactions(spark, request, feeds):
    feeds_dir = request.getfixturevalue(feeds)
    exact = DuckDBOracle(feeds_dir).rows(f"""
        select if(grouping(member) = 1, 'group', 'region'), coalesce(member, 'All'),
            if(grouping(month_start) = 1, 'year', 'month'), coalesce(month_start, march),
            count(*), count(distinct txn_id)
        from (
            select *, coalesce(region, 'Unknown') as member, make_date(year(txn_date - interval 2 month), 3, 1) as march
            {SALE_LINES_SQL}
        )
        group by march, cube (member, month_start)
        """)
    for actual, expected in zip(
        sorted(approx_transactions_rollup(spark, feeds_dir).collect()),
        sorted(exact),
        strict=True,
    ):
        assert actual[:-1] == expected[:-1] and is_within_tolerance(
            actual[-1], expected[-1]
        )


@pytest.mark.parametrize("feeds", ["messy_dir", "large_sample_dir"])
def test_ticket_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, feeds
):
    feeds_dir = request.getfixturevalue(feeds)
    exact = DuckDBOracle(feeds_dir).rows(f"""
        select fiscal_year, coalesce(region, 'Unknown'), list(value order by value)
        from (select fiscal_year, region, round(sum(net_incl) / 1.15, 2)::decimal(18, 2) as value
            {SALE_LINES_SQL} group by fiscal_year, region, branch_code, txn_id)
        group by all
        """)
    estimated = approx_ticket_quantiles(spark, feeds_dir).collect()
    for actual, (*key, values) in zip(sorted(estimated), sorted(exact), strict=True):
        assert actual[:3] == (*key, len(values))
        for name, quantile in QUANTILES.items():
            ranks = range(
                bisect_left(values, actual[name]) + 1,
                bisect_right(values, actual[name]) + 1,
            )
            assert any(
                abs(rank - quantile * len(values)) <= 0.005 * len(values) + 1
                for rank in ranks
            )


def test_large_basket_is_counted_without_enumerating_subsets(spark, tmp_path):
    orders = (
        [range(400)] + [(1, 2, 3)] * 4 + [(1, 2)] + [(item,) for item in range(400)] * 4
    )
    rows = [
        make_pos_row(f"T{i}", str(item), item_code=f"I{item}")
        for i, items in enumerate(orders)
        for item in items
    ]
    actual_df = frequent_item_sets(
        spark, write_parquet(tmp_path, pos_sales=rows)
    ).select("item_set", "baskets")
    assert dict(actual_df.collect()) == {
        "I1|I2": 6,
        "I1|I3": 5,
        "I2|I3": 5,
        "I1|I2|I3": 5,
    }


def test_counts_all_candidates_across_multiple_scans(spark, messy_dir, monkeypatch):
    monkeypatch.setattr(baskets, "CANDIDATES_PER_SCAN", 20)
    DuckDBOracle(messy_dir).assert_matches(
        frequent_item_sets(spark, messy_dir), "frequent_item_sets"
    )


@pytest.mark.parametrize("feeds", ["messy_dir", "sample_dir"])
def test_sales_index_matches_iterative_proportional_fitting(spark, request, feeds):
    feeds_dir = request.getfixturevalue(feeds)
    monthly_sales = DuckDBOracle(feeds_dir).rows("""
        select branch_code, month_start, sales::double from branch_months join dim_branch using (branch_code)
        where sales > 0 and open_date <= month_start and (is_open or close_date >= last_day(month_start))
        """)
    sales = (
        pd.DataFrame(monthly_sales)
        .pivot(index=0, columns=1, values=2)
        .fillna(0)
        .to_numpy()
    )
    has_sales = sales > 0
    index = np.ones(sales.shape[1])
    for _ in range(5000):
        index = sales.sum(axis=0) / (
            sales.sum(axis=1) / (has_sales @ index) @ has_sales
        )
    actual = same_store_sales_index(spark, feeds_dir).orderBy("month_start").collect()
    assert [row.branch_count for row in actual] == has_sales.sum(axis=0).tolist()
    assert [row.sales_index for row in actual] == pytest.approx(
        100 * index / index[0], rel=1e-9
    )


def test_sales_index_starts_at_100_for_each_connected_component(spark):
    monthly_sales = [
        ("A", 1, 10),
        ("A", 2, 20),
        ("B", 2, 7),
        ("B", 4, 21),
        ("C", 3, 8),
        ("C", 5, 2),
        ("D", 6, 5),
    ]
    rows = [
        (branch, date(2025, month, 1), sales) for branch, month, sales in monthly_sales
    ]
    index = fit_index(
        create_small_dataframe(
            spark, rows, "branch_code string, month_start date, sales bigint"
        )
    )
    assert list(index.values()) == pytest.approx(
        [100, 200, 100, 600, 25, 100], rel=1e-9
    )


def test_sales_index_converges_with_highly_skewed_branch_sales(spark):
    monthly_sales = [
        ("A", 1, 3),
        ("A", 2, 1),
        ("B", 2, 10**15),
        ("B", 3, 7 * 10**15),
        ("C", 3, 2),
        ("C", 4, 6),
    ]
    rows = [
        (branch, date(2025, month, 1), sales) for branch, month, sales in monthly_sales
    ]
    index = fit_index(
        create_small_dataframe(
            spark, rows, "branch_code string, month_start date, sales bigint"
        )
    )
    assert list(index.values()) == pytest.approx([100, 100 / 3, 700 / 3, 700], rel=1e-9)


def test_segment_inertia_is_close_to_brute_force_optimum(spark, tmp_path):
    counts = np.random.default_rng(3).integers(1, 30, size=(8, 3))
    actual = (
        branch_segments(spark, write_category_mix_feeds(tmp_path, counts), min_lines=1)
        .orderBy("branch_code")
        .collect()
    )
    profiles = counts / counts.sum(axis=1, keepdims=True)

    def compute_centroid_distances(labels):
        same_cluster = np.equal.outer(labels, labels)
        return np.linalg.norm(
            profiles
            - same_cluster @ profiles / same_cluster.sum(axis=1, keepdims=True),
            axis=1,
        )

    labels = [row.segment for row in actual]
    assert list(dict.fromkeys(labels)) == [1, 2, 3, 4]
    assert [row.distance for row in actual] == pytest.approx(
        compute_centroid_distances(labels)
    )
    min_inertia = min(
        (compute_centroid_distances((0, *rest)) ** 2).sum()
        for rest in product(range(4), repeat=7)
    )
    assert (compute_centroid_distances(labels) ** 2).sum() <= 1.1 * min_inertia


def test_segment_count_is_capped_by_distinct_profiles(spark, tmp_path):
    feeds_dir = write_category_mix_feeds(tmp_path, [(3, 1), (1, 3), (6, 2), (1, 1)])
    actual_df = branch_segments(spark, feeds_dir, min_lines=4)
    assert_same_rows(
        actual_df.collect(), [("B0", 4, 1, 0.0), ("B1", 4, 2, 0.0), ("B2", 8, 1, 0.0)]
    )


@pytest.mark.parametrize("feeds", ["sample_dir", "large_sample_dir"])
def test_forecast_beats_prior_year_baseline_on_held_out_months(spark, request, feeds):
    errors = forecast_errors(
        forecast_branch_sales(spark, request.getfixturevalue(feeds))
    ).first()
    assert errors.forecast_error <= 0.9 * errors.baseline_error


def test_void_risk_meets_auc_and_calibration_thresholds_on_held_out_data(
    spark, large_sample_dir, tmp_path
):
    scores = void_risk_scores(
        spark, large_sample_dir, model_dir=str(tmp_path)
    ).toPandas()
    n_voids = scores.is_void.sum()
    n_sales = (~scores.is_void).sum()
    auc = (
        scores.void_risk.rank()[scores.is_void].sum() - n_voids * (n_voids + 1) / 2
    ) / (n_voids * n_sales)
    assert auc >= 0.7
    assert scores.void_risk.mean() == pytest.approx(scores.is_void.mean(), rel=0.25)
    assert TableStore(spark, str(tmp_path)).read(
        "evaluation"
    ).first().area_under_roc == pytest.approx(auc, abs=1e-3)


def test_void_risk_covers_every_transaction_in_scoring_period(spark, messy_dir):
    expected = DuckDBOracle(messy_dir).rows("""
        select txn_id, min_by(txn_date, line_no) as day, min_by(branch_code, line_no), min_by(cashier, line_no),
            bool_and(fate = 'void'), true
        from calendar_till_lines where txn_type <> 'REFUND' group by txn_id having day >= '2026-03-01'
        """)
    scores_df = void_risk_scores(spark, messy_dir)
    assert_same_rows(
        scores_df.withColumn("void_risk", col("void_risk").between(0, 1)).collect(),
        expected,
    )


def test_void_risk_handles_empty_training_set(spark, sound_dir):
    scores_df = void_risk_scores(spark, sound_dir, score_from=date(2024, 3, 1))
    assert [row.void_risk for row in scores_df.collect()] == [0.5] * 4


@pytest.mark.parametrize(
    "estimate",
    [
        approx_transactions_rollup,
        frequent_item_sets,
        same_store_sales_index,
        branch_segments,
        forecast_branch_sales,
    ],
)
def test_empty_feeds_produce_no_estimates(spark, empty_dir, estimate):
    assert estimate(spark, empty_dir).isEmpty()
