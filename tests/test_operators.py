"""Test the generic operators and the table storage that the jobs are built on."""

import time

import pytest
from pyspark.sql.functions import lit

from tests.support.compare import assert_same_rows
from tillmart.operators import joins
from tillmart.operators.concurrency import run_concurrently
from tillmart.operators.dedupe import deduplicate, deduplicate_with_counts
from tillmart.sources import files
from tillmart.sources.batched import KeyedTable, AggregateTable
from tillmart.sources.literals import create_small_dataframe
from tillmart.sources.scratch import scratch_folder, temporary_table

KEY_VALUE_SCHEMA = "key string, value bigint"


def test_deduplicate_keeps_entire_first_row_sorted_nulls_last(spark):
    df = create_small_dataframe(
        spark,
        [(1, None, 0), (1, "b", None), (1, "b", 9), (2, None, None)],
        "k int, a string, b int",
    )
    assert_same_rows(
        deduplicate(df, ["k"], ["a", "b"]).collect(), [(1, "b", 9), (2, None, None)]
    )
    counted_df = deduplicate_with_counts(df, ["k"], ["a", "b"], nullable=["a", "b"])
    assert_same_rows(counted_df.collect(), [(1, "b", 9, 3), (2, None, None, 1)])


@pytest.mark.parametrize(("words", "at_most"), [(1, 10_000), (joins.BITMAP_WORDS, 110)])
def test_bitmap_filter_has_no_false_negatives(spark, words, at_most):
    matched_ids = {
        row.id
        for row in joins.filter_by_key_bitmap(
            spark.range(10_000), spark.range(100), ["id"], words
        ).collect()
    }
    assert set(range(100)) <= matched_ids and len(matched_ids) <= at_most


def test_only_small_dataframes_get_broadcast_hint(spark):
    def has_broadcast_hint(df):
        return "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()

    assert has_broadcast_hint(joins.broadcast_if_small(spark.range(10)))
    assert not has_broadcast_hint(joins.broadcast_if_small(spark.range(10**9)))
    assert has_broadcast_hint(
        joins.broadcast_if_few_rows(spark.range(10**7).where("id < 10"))
    )
    assert not has_broadcast_hint(joins.broadcast_if_few_rows(spark.range(10**7)))


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_small_dataframe(spark, [(None, 1), ("a", 2)], KEY_VALUE_SCHEMA)
    right_df = create_small_dataframe(
        spark, [(None, 3), ("b", 4)], "key string, other bigint"
    )
    joined_df = joins.join_null_safe(left_df, right_df, ["key"], "full")
    assert_same_rows(
        joined_df.collect(), [(None, 1, 3), ("a", 2, None), ("b", None, 4)]
    )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))]
        )
    assert completed


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert scratch_folder(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_temporary_table_is_deleted_on_exit(spark):
    with temporary_table(spark.range(3)) as df:
        part_file = df.inputFiles()[0]
        assert df.count() == 3 and files.exists(spark, part_file)
    assert not files.exists(spark, part_file)


def test_swap_deletes_only_earlier_rows_and_is_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    assert table.current().isEmpty()
    initial_df = create_small_dataframe(
        spark, [("a", 1), ("b", 1), ("c", 1)], KEY_VALUE_SCHEMA
    )
    table.add(0, initial_df)
    for _ in range(2):
        table.swap(
            1,
            initial_df.where("key < 'c'"),
            create_small_dataframe(spark, [("a", 2)], KEY_VALUE_SCHEMA),
        )
    assert_same_rows(table.current().collect(), [("a", 2), ("c", 1)])
    assert_same_rows(table.current(before=1).collect(), initial_df.collect())


def test_row_can_be_deleted_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    df = create_small_dataframe(spark, [("a", 1), ("b", 1)], KEY_VALUE_SCHEMA)
    table.add(0, df)
    table.compact()
    table.swap(1, table.matching(df.where("key = 'a'"), ["key"], before=1), df.limit(0))
    assert table.current().collect() == [("b", 1)]


def test_partially_written_batch_is_ignored(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    create_small_dataframe(spark, [("a", 1)], KEY_VALUE_SCHEMA).write.parquet(
        f"{tmp_path}/batches=1/batch_no=0/change=added"
    )
    assert table.current().isEmpty() and table.last_batch() is None


def test_reads_start_from_latest_compaction(spark, tmp_path):
    table = AggregateTable(spark, str(tmp_path), "key string", ["value"])
    for batch_no in range(3):
        table.add(
            batch_no,
            spark.range(2).select(lit("a").alias("key"), lit(5).alias("value")),
        )
        if batch_no == 1:
            table.compact()
    assert_same_rows(table.current().collect(), [("a", 30)])
    assert not any("batch_no=0" in file for file in table.current().inputFiles())


def test_fifty_batches_match_full_rebuild_with_bounded_directory_count(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    expected = {}
    for batch_no in range(50):
        upsert_key, delete_key = f"k{batch_no * 5 % 23}", f"k{batch_no * 3 % 19}"
        deleted_rows = [
            (key, expected.pop(key))
            for key in {upsert_key, delete_key} & expected.keys()
        ]
        expected[upsert_key] = batch_no
        table.swap(
            batch_no,
            create_small_dataframe(spark, deleted_rows, KEY_VALUE_SCHEMA),
            create_small_dataframe(spark, [(upsert_key, batch_no)], KEY_VALUE_SCHEMA),
        )
        assert (
            len(
                {file.partition("/change=")[0] for file in table.current().inputFiles()}
            )
            <= 8
        )
    assert_same_rows(table.current().collect(), expected.items())
