"""Verify that incremental loads produce the same result as a full rebuild."""

import pytest

from tests.support.chains import (
    make_feed_records,
    make_valid_feeds,
    make_pos_row,
    write_parquet,
)
from tests.support.compare import DuckDBOracle, get_file_mtimes
from tillmart import Warehouse, open_tables
from tillmart.errors import IntegrityError, TillmartError
from tillmart.incremental.costs import apply_costs
from tillmart.incremental.lines import SalesLineStore, merge_loads


def delivery(spark, base_dir, feed, *rows):
    return open_tables(
        spark,
        write_parquet(base_dir / "delivery", **{feed: make_feed_records(feed, *rows)}),
    )[f"raw_{feed}"]


def test_out_of_order_and_duplicate_loads_match_full_rebuild(
    spark, messy_dir, tmp_path
):
    raw_df = open_tables(spark, messy_dir).raw_pos_sales
    extract_a_df = raw_df.where("source_file = 'pos_sales_a.csv'")
    store = SalesLineStore(spark, str(tmp_path))
    loads = {
        1: raw_df.where("source_file != 'pos_sales_a.csv'"),
        2: extract_a_df,
        3: extract_a_df,
        4: raw_df.limit(0),
    }
    _, late, replayed, empty = merge_loads(store, loads).orderBy("load_no").collect()

    assert (
        late.keys_updated > 0
        and replayed.keys_inserted == replayed.keys_updated == empty.rows_read == 0
    )
    assert late.sales == replayed.sales == empty.sales
    oracle = DuckDBOracle(messy_dir)
    oracle.assert_matches(store.sales(), "stg_sales")
    oracle.assert_matches(store.quarantine.current(), "pos_rejects")
    store.verify(raw_df)
    with pytest.raises(IntegrityError):
        store.verify(extract_a_df)
    with pytest.raises(TillmartError, match="new number"):
        store.load(2, extract_a_df)


def test_cost_update_does_not_rewrite_unaffected_month_partitions(spark, tmp_path):
    rows = [make_pos_row("T1"), make_pos_row("T2", txn_datetime="2025-04-20 12:00:00")]
    tables = open_tables(
        spark, write_parquet(tmp_path, **{**make_valid_feeds(), "pos_sales": rows})
    )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    warehouse.write_all(
        {"stg_costs": tables.stg_costs, "fact_sales": tables.fact_sales}
    )
    march_partition = (
        f"{warehouse.store.path('fact_sales')}/fiscal_year=FY26/month_start=2025-03-01"
    )
    mtimes_before = get_file_mtimes(march_partition)
    apply_costs(
        warehouse,
        delivery(spark, tmp_path, "item_cost_history", ("PIE", "2025-04-15", "70")),
    )
    assert get_file_mtimes(march_partition) == mtimes_before
    assert dict(
        warehouse.tables().fact_sales.select("txn_id", "unit_cost_excl").collect()
    ) == {"T1": 45, "T2": 70}


def test_reusing_load_number_is_idempotent_and_rejects_different_rows(
    spark, sound_dir, tmp_path
):
    raw_df = open_tables(spark, sound_dir).raw_pos_sales
    store = SalesLineStore(spark, str(tmp_path))
    extract_a_df, extract_b_df = (
        raw_df.where(f"source_file = 'pos_sales_{name}.csv'") for name in "ab"
    )
    assert store.load(1, extract_a_df) == store.load(1, extract_a_df) == (2, 0, 2, 0)
    for conflicting_df in (extract_b_df, extract_a_df.replace("2", "3", "qty")):
        with pytest.raises(TillmartError, match="new number"):
            store.load(1, conflicting_df)
    store.verify(extract_a_df)
