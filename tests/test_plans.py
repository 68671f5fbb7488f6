"""Test physical plan properties that matter at scale but are not visible in query results."""

import re
from contextlib import contextmanager

import pytest

from tests.support.chains import make_valid_feeds, make_pos_row, write_parquet
from tests.support.compare import DuckDBOracle, with_read_counter
from tillmart import open_tables
from tillmart.incremental.lines import SalesLineStore
from tillmart.measures import entries
from tillmart.operators import joins
from tillmart.registry import REPORTS
from tillmart.sources.literals import create_small_dataframe
from tillmart.streaming.monitors import FeedQualityStream


def get_final_plan(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    # AQE also prints the initial plan of each adaptive query, so strip those sections.
    return re.sub(
        r"^([ :|]*)\+- == Initial Plan ==\n(\1   .*\n?)*", "", plan, flags=re.MULTILINE
    )


@contextmanager
def configured(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(autouse=True)
def plans_in_full(spark):
    with configured(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        yield


@pytest.fixture
def outgrown(spark, monkeypatch):
    """Simulate dimensions too large to broadcast and skewed keys too large for a single task."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_ROWS", -1)
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 100,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 100,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    with configured(spark, overrides):
        yield


def test_partial_deduplication_runs_before_the_only_shuffle(spark, sample_dir):
    plan = get_final_plan(open_tables(spark, sample_dir).stg_sales)
    _, before_shuffle = plan.split("Exchange hashpartitioning")
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)


@pytest.mark.parametrize(
    "name", ["executive_summary", "like_for_like_growth", "gross_profit_bridge"]
)
def test_year_over_year_report_scans_sales_once_and_uses_only_equi_joins(
    spark, sound_dir, name
):
    tables = open_tables(spark, sound_dir)
    sales_df, read_counter = with_read_counter(tables.stg_sales)
    plan = get_final_plan(REPORTS[name](spark, tables.replace(stg_sales=sales_df)))
    assert read_counter.value == tables.stg_sales.count()
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|pos_sales", plan)


def get_sales_scan_filters(report_df):
    """Return the fact_sales scan's month partition count and pushed-down dates, excluding the calendar bounds."""
    scan = re.search(
        r"fact_sales.parquet\], PartitionFilters: (.*), PushedFilters: (.*), Read",
        get_final_plan(report_df),
    )
    partition_months = re.search(
        r"month_start#\d+ (?:IN|INSET|=) \(?([-\d, ]+)", scan[1]
    )[1]
    return len(partition_months.split(",")), set(
        re.findall(r"txn_date,([-\d]+)", scan[2])
    ) - {"2024-03-01", "2027-02-28"}


@pytest.mark.parametrize(
    "name", ["yearly_store_kpis", "measures_any_grain", "orphan_codes"]
)
def test_report_scans_raw_pos_rows_once_and_uses_only_equi_joins(
    spark, sample_dir, name
):
    plan = get_final_plan(REPORTS[name](spark, sample_dir))
    assert len(set(re.findall(r"FileScan parquet \[(txn_id#\d+)", plan))) == 1
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_merge_pushes_down_txn_id_range_filter(spark, sound_dir, tmp_path):
    raw_df = open_tables(spark, sound_dir).raw_pos_sales
    store = SalesLineStore(spark, str(tmp_path))
    store.merge(0, raw_df)
    plan = get_final_plan(
        store.of_same_transactions(raw_df.where("txn_id > 'T4'"), before=1)
    )
    assert (
        re.search(r"PushedFilters: \[[^]]*GreaterThanOrEqual\(txn_id,T5\)", plan)
        and "SortMergeJoin" not in plan
    )


def test_merge_with_outlier_id_avoids_full_history_scan(spark, sound_dir, tmp_path):
    store = SalesLineStore(spark, str(tmp_path))
    store.merge(0, open_tables(spark, sound_dir).raw_pos_sales)
    ids_df = create_small_dataframe(
        spark, [("T0001",), *((f"T{i}",) for i in range(9000, 10_000))], "txn_id string"
    )
    pushed_filters = re.search(
        r"PushedFilters: \[[^]]*",
        get_final_plan(store.of_same_transactions(ids_df, before=1)),
    )[0]
    ranges = re.findall(
        r"GreaterThanOrEqual\(txn_id,(\w+)\),LessThanOrEqual\(txn_id,(\w+)\)",
        pushed_filters,
    )
    assert 2 <= len(ranges) <= 20 and not any(
        min_id <= "T5" <= max_id for min_id, max_id in ranges
    )


def test_feed_quality_stream_does_not_scan_pos_history(spark, sample_dir, tmp_path):
    job = FeedQualityStream(spark, str(tmp_path), open_tables(spark, sample_dir))
    assert "pos_sales" not in get_final_plan(job.items)


@pytest.mark.parametrize(
    "name", ["sales_rule_violations", "yearly_store_kpis", "cost_driver_gaps"]
)
def test_results_are_correct_when_no_dimension_is_broadcast(
    spark, messy_dir, outgrown, name
):
    report_df = REPORTS[name](spark, messy_dir)
    assert "SortMergeJoin" in get_final_plan(report_df)
    DuckDBOracle(messy_dir).assert_matches(report_df, name)


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("fact_sales", "item_code"),
        ("sales_rule_violations", "branch_code"),
        ("approx_ticket_quantiles", "branch_code"),
    ],
)
def test_hot_key_uses_skew_join_when_dimension_is_not_broadcast(
    spark, tmp_path, outgrown, name, key
):
    rows = [make_pos_row(f"T{i}", unit_price_incl=str(i)) for i in range(3000)]
    rows += [make_pos_row(f"C{i}", **{key: f"COLD{i}"}) for i in range(100)]
    feeds_dir = write_parquet(tmp_path, **{**make_valid_feeds(), "pos_sales": rows})
    assert f"SortMergeJoin(skew=true) [{key}" in get_final_plan(
        REPORTS[name](spark, feeds_dir)
    )


def test_ledger_is_preaggregated_by_month_before_combining_with_other_totals(
    spark, messy_dir
):
    report_df = REPORTS["branch_pnl_by_month_wide"](spark, messy_dir)
    aggregates = [
        set(re.findall(r"partial_sum\((\w+)#", line))
        for line in get_final_plan(report_df).splitlines()
    ]
    assert {"opex"} in aggregates
    DuckDBOracle(messy_dir).assert_matches(report_df, "branch_pnl_by_month_wide")
