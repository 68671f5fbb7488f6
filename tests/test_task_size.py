"""Task size stays bounded on large tables, however few cores and shuffle partitions a session has."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.chains import make_messy_feeds, make_pos_row, write_parquet
from tests.support.compare import DuckDBOracle, assert_same_rows
from tests.support.traffic import measuring_traffic
from tillmart import open_tables
from tillmart.operators import joins
from tillmart.operators.counting import find_duplicate_numbers_bounded
from tillmart.registry import REPORTS
from tillmart.sources import task_size
from tillmart.sources.literals import create_small_dataframe
from tillmart.staging.till_lines import find_transactions_with_duplicates

TRANSACTION_COUNT = 40_000


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write the messy feeds plus many single-line transactions, splitting the POS file into many row groups."""
    feeds = make_messy_feeds()
    feeds["pos_sales"] += [make_pos_row(f"L{i}") for i in range(TRANSACTION_COUNT)]
    feeds_dir = write_parquet(tmp_path_factory.mktemp("busy"), **feeds)
    pq.write_table(
        pq.read_table(f"{feeds_dir}/pos_sales.parquet"),
        f"{feeds_dir}/pos_sales.parquet",
        row_group_size=2000,
    )
    return feeds_dir


@pytest.fixture
def small_cluster(spark, busy_dir, monkeypatch):
    """Return a session that plans for one core and treats the POS table as large, at eight times the task size."""
    monkeypatch.setattr(joins, "SHUFFLE_LIMIT_BYTES", -1)
    monkeypatch.setattr(
        task_size, "TASK_BYTES", Path(busy_dir, "pos_sales.parquet").stat().st_size // 8
    )
    session = spark.newSession()
    session.conf.set("spark.sql.leafNodeDefaultParallelism", 1)
    session.conf.set("spark.sql.shuffle.partitions", 1)
    # By default AQE coalesces shuffle partitions to at least 1 MB, which is larger than this whole table.
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    return session


def test_explicit_session_partition_size_is_respected(small_cluster, busy_dir):
    small_cluster.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    assert (
        open_tables(small_cluster, busy_dir).raw_pos_sales.rdd.getNumPartitions() == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "pos_row_accounting",
        "approx_ticket_quantiles",
        "branch_pnl_by_month_wide",
        "branch_segments",
        "budget_margin_gap",
        "budget_variance",
        "cashier_discount_rates",
        "category_mix",
    ],
)
def test_report_is_unchanged_with_bounded_tasks(spark, busy_dir, request, name):
    expected = REPORTS[name](spark, busy_dir).collect()
    small_cluster = request.getfixturevalue("small_cluster")
    with measuring_traffic(small_cluster) as metrics:
        assert_same_rows(REPORTS[name](small_cluster, busy_dir).collect(), expected)
    assert 0 < metrics.task_rows < TRANSACTION_COUNT / 2


def test_transaction_estimate_uses_bounded_tasks(small_cluster, busy_dir):
    """Compare with the exact count, since merged sketches give a slightly different estimate from a single sketch."""
    with measuring_traffic(small_cluster) as metrics:
        report_df = REPORTS["approx_transactions_rollup"](small_cluster, busy_dir)
        (march_row,) = report_df.where(
            "level = 'group' and grain = 'month' and period_start = '2025-03-01'"
        ).collect()
    assert 0 < metrics.task_rows < TRANSACTION_COUNT / 2
    sales_df = open_tables(small_cluster, busy_dir).stg_sales.where("txn_type = 'SALE'")
    txn_ids = (
        sales_df.where("trunc(txn_date, 'month') = '2025-03-01'")
        .select("txn_id")
        .collect()
    )
    assert march_row.sale_lines == len(
        txn_ids
    ) and march_row.approx_transactions == pytest.approx(len(set(txn_ids)), rel=0.02)


@pytest.fixture
def rigid_cluster(small_cluster):
    """Return the ``small_cluster`` session with AQE partition coalescing disabled."""
    small_cluster.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return small_cluster


def test_duplicate_detection_uses_bounded_tasks_on_caller_loaded_dataframe(
    small_cluster, busy_dir
):
    with measuring_traffic(small_cluster) as metrics:
        assert find_transactions_with_duplicates(
            small_cluster.read.parquet(f"{busy_dir}/pos_sales.parquet")
        ).collect()
    assert 0 < metrics.task_rows < TRANSACTION_COUNT / 2


def test_unknown_dataframe_size_leaves_session_config_unchanged(rigid_cluster):
    original_conf = rigid_cluster.conf.getAll
    task_size.limit_task_size(
        rigid_cluster.createDataFrame(
            rigid_cluster.sparkContext.emptyRDD(), "txn_id string"
        )
    )
    assert rigid_cluster.conf.getAll == original_conf


@pytest.mark.parametrize(
    "name",
    [
        "approx_ticket_quantiles",
        "approx_transactions_rollup",
        "branch_pnl_by_month_wide",
        "branch_segments",
        "budget_margin_gap",
        "budget_variance",
        "cashier_discount_rates",
        "category_mix",
    ],
)
def test_tasks_are_bounded_without_partition_coalescing(rigid_cluster, busy_dir, name):
    with measuring_traffic(rigid_cluster) as metrics:
        assert REPORTS[name](rigid_cluster, busy_dir).collect()
    assert 0 < metrics.task_rows < TRANSACTION_COUNT / 2


@pytest.fixture
def coarse_cluster(small_cluster):
    """Return the ``small_cluster`` session with explicit partition sizes that fit a whole scan or shuffle in one task."""
    small_cluster.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    small_cluster.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    small_cluster.conf.set(
        "spark.sql.adaptive.coalescePartitions.parallelismFirst", False
    )
    return small_cluster


@pytest.mark.parametrize("batch_rows", [2, 1000])
def test_duplicate_counts_are_exact_within_and_across_arrow_batches(
    coarse_cluster, batch_rows
):
    coarse_cluster.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    unique_rows = [
        (key, number)
        for key in ("a", "", None)
        for number in (None, -65, -64, -1, 0, 1, 63, 64, 9999)
    ]
    df = create_small_dataframe(
        coarse_cluster,
        [*unique_rows, ("a", 63), ("a", 63), ("a", -1), (None, None)],
        "id string, no int",
    )
    assert_same_rows(
        find_duplicate_numbers_bounded(df, "id", "no", 3).collect(),
        [("a", 2), ("a", 1), (None, 1)],
    )
    assert find_duplicate_numbers_bounded(df.limit(0), "id", "no", 3).isEmpty()


def test_hot_key_is_preaggregated_before_shuffle(coarse_cluster):
    df = coarse_cluster.range(TRANSACTION_COUNT).selectExpr("'hot' as id", "1 as no")
    with measuring_traffic(coarse_cluster) as metrics:
        assert_same_rows(
            find_duplicate_numbers_bounded(df, "id", "no", 3).collect(),
            [("hot", TRANSACTION_COUNT - 1)],
        )
    assert 0 < metrics.shuffled_rows < 10


def test_transaction_estimate_avoids_oversized_shuffle_partitions(
    coarse_cluster, busy_dir
):
    with measuring_traffic(coarse_cluster) as metrics:
        report_df = REPORTS["approx_transactions_rollup"](coarse_cluster, busy_dir)
        (march_row,) = report_df.where(
            "level = 'group' and grain = 'month' and period_start = '2025-03-01'"
        ).collect()
    assert 0 < metrics.task_shuffled_rows < TRANSACTION_COUNT / 8
    oracle = DuckDBOracle(busy_dir)
    ((line_count, txn_count),) = oracle.connection.sql(
        f"select count(*), count(distinct txn_id) from ({oracle.models.statement('stg_sales')}) "
        "where txn_type = 'SALE' and txn_date between '2025-03-01' and '2025-03-31'"
    ).fetchall()
    assert (
        march_row.sale_lines == line_count
        and march_row.approx_transactions == pytest.approx(txn_count, rel=0.02)
    )


@pytest.mark.parametrize(
    "name",
    ["budget_margin_gap", "budget_variance", "cashier_discount_rates", "category_mix"],
)
def test_report_avoids_oversized_shuffle_partitions(coarse_cluster, busy_dir, name):
    with measuring_traffic(coarse_cluster) as metrics:
        DuckDBOracle(busy_dir).assert_matches(
            REPORTS[name](coarse_cluster, busy_dir), name
        )
    assert 0 < metrics.task_shuffled_rows < TRANSACTION_COUNT / 8
