"""Large-table plans return the same rows as small-table plans and never shuffle all POS lines."""

import pyarrow.parquet as pq
import pytest

from tests.support.chains import (
    make_messy_feeds,
    make_valid_feeds,
    make_pos_row,
    write_parquet,
)
from tests.support.compare import DuckDBOracle, assert_same_rows, with_read_counter
from tests.support.traffic import measuring_traffic
from tillmart import open_tables
from tillmart.incremental.lines import SalesLineStore
from tillmart.operators import joins
from tillmart.operators.counting import find_duplicate_numbers
from tillmart.plans.sound_build import ValidatedBuild
from tillmart.registry import REPORTS
from tillmart.sources.literals import create_small_dataframe
from tillmart.sources.scratch import temporary_table
from tillmart.sources.store import TableStore

SINGLE_LINES = 30_000


@pytest.fixture(scope="module")
def long_dir(tmp_path_factory):
    """Write the messy feeds plus many 100-line transactions with no duplicates."""
    feeds = make_messy_feeds()
    feeds["pos_sales"] += [
        make_pos_row(f"L{i // 100}", str(i % 100)) for i in range(SINGLE_LINES)
    ]
    return write_parquet(tmp_path_factory.mktemp("long"), **feeds)


@pytest.fixture
def few_rows_shuffled(spark, monkeypatch):
    """Treat every table as large, and fail if any stage shuffles ``SINGLE_LINES / 2`` rows or more."""
    monkeypatch.setattr(joins, "SHUFFLE_LIMIT_BYTES", -1)
    with measuring_traffic(spark) as metrics:
        yield
    assert 0 < metrics.shuffled_rows < SINGLE_LINES / 2


def test_duplicate_counts_are_exact_at_bitmap_word_boundaries(spark):
    unique_rows = [
        (key, number)
        for key in ("a", "b", None)
        for number in (None, -65, -64, -1, 0, 1, 63, 64, 9999)
    ]
    df = create_small_dataframe(
        spark,
        [*unique_rows, ("a", 63), ("a", 63), ("a", -1), (None, None)],
        "key string, number int",
    )
    assert_same_rows(
        find_duplicate_numbers(df, "key", "number").collect(),
        [("a", 2), ("a", 1), (None, 1)],
    )


def test_quarantines_duplicate_and_invalid_rows(spark, tmp_path, few_rows_shuffled):
    feeds = make_valid_feeds()
    feeds["pos_sales"] += [
        make_pos_row(f"L{i // 100}", str(i % 100)) for i in range(SINGLE_LINES)
    ]
    feeds["pos_sales"] += [
        make_pos_row(" L1", "01", qty="2"),
        make_pos_row("L2"),
        make_pos_row("L3", qty="x"),
    ]
    feeds["pos_sales"] += [
        make_pos_row("T7", qty="-2"),
        make_pos_row("T8", txn_type="?"),
        make_pos_row(None),
        make_pos_row(None),
    ]
    job = ValidatedBuild(
        spark,
        open_tables(spark, write_parquet(tmp_path / "raw", **feeds)),
        str(tmp_path),
    )
    job.separate()
    assert_same_rows(
        job.quarantine.read("pos_sales")
        .where("not with_branch")
        .select("txn_id", "reason")
        .collect(),
        [
            ("T1", "duplicate"),
            (" L1", "duplicate"),
            ("L2", "duplicate"),
            ("L3", "bad_number"),
            ("T5", "test"),
            ("T7", "wrong_sign"),
            ("T8", "bad_type"),
            (None, "bad_key"),
            (None, "bad_key"),
        ],
    )
    assert job.sound.read("pos_sales").count() == SINGLE_LINES + 6


def test_partitions_are_written_without_sorting(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    df = spark.range(0, 1000, 1, 1).selectExpr("id", "int(id % 36) as month")
    with measuring_traffic(spark) as metrics:
        store.write("rows", df, ["month"])
    assert metrics.memory == 0
    assert_same_rows(store.read("rows").collect(), df.collect())


def test_stored_tables_are_compressed_with_zstd(spark, tmp_path):
    TableStore(spark, str(tmp_path)).write("rows", spark.range(0, 10, 1, 1))
    (file,) = tmp_path.rglob("part-*")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_merge_inserts_new_lines_and_replaces_lower_ranked_duplicates(
    spark, long_dir, tmp_path, few_rows_shuffled
):
    raw_df = open_tables(spark, long_dir).raw_pos_sales
    store = SalesLineStore(spark, str(tmp_path))
    store.merge(0, raw_df.where("source_file != 'pos_sales_a.csv'"))
    store.merge(1, raw_df.where("source_file = 'pos_sales_a.csv'"))
    assert not store.table.withdrawn(1).isEmpty()
    DuckDBOracle(long_dir).assert_matches(store.sales(), "stg_sales")
    store.verify(raw_df)


@pytest.mark.parametrize(
    "name",
    [
        "profile_raw_extracts",
        "pos_row_accounting",
        "branch_pnl_by_month_wide",
        "budget_margin_gap",
        "budget_variance",
        "cashier_discount_rates",
        "category_mix",
    ],
)
def test_report_from_raw_feeds_matches_reference_sql(
    spark, long_dir, few_rows_shuffled, name
):
    DuckDBOracle(long_dir).assert_matches(REPORTS[name](spark, long_dir), name)


def test_batch_is_scanned_once_for_bitmap_and_once_for_key_ranges(
    spark, sound_dir, tmp_path
):
    raw_df = open_tables(spark, sound_dir).raw_pos_sales
    store = SalesLineStore(spark, str(tmp_path))
    store.merge(0, raw_df)
    batch_df, read_counter = with_read_counter(raw_df)
    assert len(store.of_same_transactions(batch_df, before=1).collect()) == 7
    assert read_counter.value == 2 * raw_df.count()


@pytest.mark.parametrize(
    "name", ["approx_ticket_quantiles", "approx_transactions_rollup", "branch_segments"]
)
def test_estimates_match_between_small_and_large_table_plans(
    spark, long_dir, request, name
):
    expected = REPORTS[name](spark, long_dir).collect()
    request.getfixturevalue("few_rows_shuffled")
    assert_same_rows(REPORTS[name](spark, long_dir).collect(), expected)


def test_temporary_table_uses_zstd_and_skips_dictionary_encoding_for_ids(
    spark, sound_dir
):
    with temporary_table(
        open_tables(spark, sound_dir).stg_sales.crossJoin(spark.range(99)).coalesce(1)
    ) as lines_df:
        (file,) = lines_df.inputFiles()
        row_group = pq.read_metadata(file).row_group(0)
    columns = {
        row_group.column(i).path_in_schema: row_group.column(i)
        for i in range(row_group.num_columns)
    }
    assert {column.compression for column in columns.values()} == {"ZSTD"}
    assert [
        columns[name].has_dictionary_page for name in ("txn_id", "txn_ts", "item_code")
    ] == [False, False, True]


@pytest.mark.parametrize(("long_history", "passes"), [(10**6, 3), (0, 5)])
def test_large_batch_prefilters_history_only_when_history_is_long(
    spark, messy_dir, tmp_path, monkeypatch, few_rows_shuffled, long_history, passes
):
    monkeypatch.setattr("tillmart.incremental.lines.LONG_HISTORY", long_history)
    raw_df = open_tables(spark, messy_dir).raw_pos_sales
    store = SalesLineStore(spark, str(tmp_path))
    store.merge(0, raw_df.where("source_file != 'pos_sales_a.csv'"))
    batch_df, read_counter = with_read_counter(raw_df)
    store.merge(1, batch_df)
    assert read_counter.value == passes * raw_df.count()
    DuckDBOracle(messy_dir).assert_matches(store.sales(), "stg_sales")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in tmp_path.rglob("part-*")
    } == {"ZSTD"}
