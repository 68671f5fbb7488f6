"""Tests for consistent-hash sharding, using a sequential hash ring traversal as the reference."""

import bisect
from collections import Counter

from pyspark.sql.functions import lit, xxhash64

from tests.llm.corpora import create_documents_df
from tillmart.llm.sharding import assign_shards
from tillmart.sources.literals import create_small_dataframe


def collect_shard_assignments(sharded_df) -> dict[int, tuple[int, int]]:
    return {
        row.doc_id: (row.shard, row.slot)
        for row in sharded_df.select("doc_id", "shard", "slot").collect()
    }


def test_assigns_rows_to_next_shard_on_ring_with_spare_capacity(spark):
    texts = ["hot" if i % 3 == 0 else f"text {i % 700}" for i in range(1003)]
    docs_df = create_documents_df(spark, enumerate(texts))
    nodes_df = create_small_dataframe(
        spark,
        [(shard, node) for shard in range(5) for node in range(4)],
        "shard int, node long",
    )
    ring = sorted(
        map(tuple, nodes_df.select(xxhash64("shard", "node"), "shard").collect())
    )
    positions = dict(docs_df.select("doc_id", xxhash64("text")).collect())
    text_counts = Counter(texts)
    shard_sizes, expected = Counter(), {}
    for doc_id in sorted(
        positions,
        key=lambda doc_id: (text_counts[texts[doc_id]] == 1, positions[doc_id], doc_id),
    ):
        start_index = bisect.bisect_left(ring, (positions[doc_id],))
        shard = next(
            shard
            for _, shard in ring[start_index:] + ring
            if shard_sizes[shard] < 200 + (shard < 3)
        )
        expected[doc_id] = shard, shard_sizes[shard]
        shard_sizes[shard] += 1
    assert (
        collect_shard_assignments(
            assign_shards(docs_df, "text", shards=5, virtual_nodes=4)
        )
        == expected
    )


def test_adding_shard_reassigns_few_rows_and_keeps_duplicates_colocated(spark):
    docs_df = create_documents_df(
        spark, ((doc_id, f"text {doc_id % 15_000}") for doc_id in range(17_000))
    )
    before, after = (
        collect_shard_assignments(assign_shards(docs_df, "text", num_shards))
        for num_shards in (16, 17)
    )
    assert set(Counter(shard for shard, _ in after.values()).values()) == {1000}
    assert sum(before[doc_id][0] != after[doc_id][0] for doc_id in before) < 2000
    assert all(after[doc_id][0] == after[doc_id + 15_000][0] for doc_id in range(2000))


def test_assigns_unique_slots_to_edge_case_rows(spark):
    rows = [
        (None, None),
        (None, None),
        (1, ""),
        (2, "same"),
        (2, "same"),
        (3, "long " * 500_000),
        (4, "x"),
    ]
    docs_df = create_documents_df(spark, rows).withColumn("shard", lit("old"))
    sharded_df = assign_shards(docs_df, "text", shards=3)
    assert sharded_df.columns == [*docs_df.columns, "slot"]
    assert sorted(map(tuple, sharded_df.select("shard", "slot").collect())) == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 1),
    ]
    assert sorted(
        row.shard for row in assign_shards(docs_df, "text", shards=16).collect()
    ) == list(range(7))
