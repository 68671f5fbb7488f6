"""Tests for near-duplicate clustering, using brute-force pairwise comparison as the reference."""

import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit, spark_partition_id, struct

from tests.llm.corpora import TextGenerator, create_documents_df
from tillmart.llm import bucket_links
from tillmart.llm.arrays import generate_salts
from tillmart.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tillmart.llm.weighted_sampling import weighted_minhash


def brute_force_clusters(texts: list[str]) -> list[int]:
    shingles = {}
    for text in texts:
        words = re.findall(r"\w+", text.casefold())
        shingles[text] = Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
    doc_frequency = Counter(itertools.chain(*shingles.values()))
    smoothed_doc_count = len(shingles) + 1

    def sum_tfidf(counts: Counter) -> float:
        return sum(
            (1 + math.log(count))
            * (
                1
                + math.log(
                    smoothed_doc_count / doc_frequency[shingle], smoothed_doc_count
                )
            )
            for shingle, count in counts.items()
        )

    clusters = {text: texts.index(text) for text in shingles}
    for left, right in itertools.combinations(shingles, 2):
        if sum_tfidf(shingles[left] & shingles[right]) >= 0.8 * sum_tfidf(
            shingles[left] | shingles[right]
        ):
            min_id, max_id = sorted((clusters[left], clusters[right]))
            clusters = {
                text: min_id if cluster_id == max_id else cluster_id
                for text, cluster_id in clusters.items()
            }
    return [clusters[text] for text in texts]


def test_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(bucket_links, "TILE_SETS", 8)
    generator = TextGenerator()
    texts = [generator.text(120) for _ in range(20)]
    texts += [generator.with_replaced(text, i % 6) for i, text in enumerate(texts)]
    texts += [generator.with_replaced(texts[0], i % 5) for i in range(50)]
    # Each text in this chain is similar only to its neighbours, so no pivot matches its entire bucket.
    texts += itertools.accumulate(
        range(50), lambda text, _: generator.with_replaced(text, 2), initial=texts[1]
    )
    boilerplate = generator.text(70)
    for body in (generator.text(25) for _ in range(15)):
        texts += [f"{boilerplate} {body}", f"{boilerplate} {body} again"]
    texts += [f"{text} {'ha ' * count}" for text in texts[2:4] for count in (900, 2000)]
    generator.random.shuffle(texts)
    rows = sorted(
        cluster_near_duplicates(create_documents_df(spark, enumerate(texts))).collect()
    )
    assert [row.class_id for row in rows] == brute_force_clusters(texts)
    assert all(row.is_duplicate == (row.doc_id != row.class_id) for row in rows)


def test_skewed_pivot_join_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    nodes_df = session.range(5001).toDF("node")
    sets_df = nodes_df.withColumns(
        {"elements": lit(b""), "weights": lit(b""), "weight": col("node") / 2}
    )
    members_df = nodes_df.where("node > 0").withColumn(
        "pivot", struct(floor(col("node") / 10_000).alias("node"))
    )
    pairs = (
        bucket_links._with_pivot_sets(members_df, sets_df)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    actual = sorted(
        (pair.one, pair.one_set.weight, pair.other, pair.other_set.weight)
        for pair in pairs
    )
    assert actual == [(node, node / 2, 0, 0) for node in range(1, 5001)]
    assert max(Counter(pair.task for pair in pairs).values()) < len(pairs) / 2


@pytest.fixture(scope="module")
def odd_rows():
    generator = TextGenerator()
    text = generator.text(50)
    long_text = generator.text(400_000)
    other_text = generator.text(50)
    return [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "two words"),
        (5, "Two, WORDS."),
        (6, text),
        (6, text),
        (None, text),
        (7, long_text),
        (8, f"{long_text} more"),
        (9, other_text),
        (9, text),
        (None, "no id at all"),
    ]


def test_handles_edge_case_rows(spark, odd_rows):
    assert Counter(
        map(
            tuple,
            cluster_near_duplicates(create_documents_df(spark, odd_rows)).collect(),
        )
    ) == Counter(
        [
            (1, 1, False),
            (2, 1, True),
            (3, 3, False),
            (4, 4, False),
            (5, 4, True),
            (6, 6, False),
            (6, 6, False),
            (None, 6, True),
            (7, 7, False),
            (8, 7, True),
            (9, 9, False),
            (9, 6, True),
            (None, None, False),
        ]
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark, odd_rows):
    docs_df = create_documents_df(spark, odd_rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 3, 4, 6, 7, 9, None]
    )


@pytest.mark.parametrize("factor", [1.0, 1.25, 3.0])
def test_minhash_match_rate_approximates_weighted_jaccard_similarity(factor):
    elements = generate_salts(np.arange(1200))
    left_weights = np.random.default_rng(0).uniform(1, 4, 1200).astype(np.float32)
    right_weights = left_weights * np.where(np.arange(1200) % 2, factor, 1).astype(
        np.float32
    )
    similarity = left_weights[100:].sum() / (
        left_weights[:100].sum() + right_weights[100:].sum()
    )
    match_rate = np.mean(
        weighted_minhash(elements, left_weights, 4000)
        == weighted_minhash(elements[100:], right_weights[100:], 4000)
    )
    assert match_rate == pytest.approx(similarity, abs=0.025)
