"""Tests for word splitting, ranking, connected components, sampling and lasso logistic regression."""

import random
import re
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, md5, when

from tests.llm.corpora import create_documents_df
from tillmart.llm.arrays import merge_ranges, concat_ranges
from tillmart.llm.components import connected_components
from tillmart.llm.corpus import KEY_COLUMNS, select_keyed_texts, sample_labelled_texts
from tillmart.llm.lineage import settled, workspace
from tillmart.llm.logistic import fit_logistic, sigmoid
from tillmart.llm.ordering import with_rank
from tillmart.llm.words import Words
from tillmart.sources.literals import create_small_dataframe


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from([*"ab\0é \t\n\xa0", "x" * 7, "y" * 31])).map("".join)
    )
)
def test_words_are_split_on_ascii_whitespace_and_hashed_by_content(texts):
    words = Words.verbatim(pa.array(texts, pa.string()))
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    vocabulary, word_ids = words.vocabulary()
    actual = [word.decode() for word in vocabulary.take(word_ids).to_pylist()]
    assert actual == sum(expected, []) and words.counts.tolist() == list(
        map(len, expected)
    )
    assert (
        len(set(zip(actual, words.hashes())))
        == len(set(actual))
        == len(set(words.hashes()))
    )


def test_normalised_words_ignore_case_punctuation_and_unicode_composition():
    words = Words.normalised(pa.array(["Straße, café—“ﬁne”!", "STRASSE\xa0CAFÉ fine"]))
    assert [word.decode() for word in words.vocabulary()[0].to_pylist()] == [
        "strasse",
        "café",
        "fine",
    ]
    assert words.counts.tolist() == [3, 3]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 8))))
def test_merge_ranges_combines_overlapping_and_adjacent_ranges(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    merged_starts, merged_ends = merge_ranges(starts, starts + lengths)
    assert concat_ranges(merged_starts, merged_ends - merged_starts).tolist() == sorted(
        set(concat_ranges(starts, lengths))
    )
    assert (merged_starts[1:] > merged_ends[:-1]).all()


def test_ranks_are_consecutive_with_skewed_sort_key(spark):
    df = spark.range(3000, numPartitions=4).withColumn(
        "group", when(col("id") % 10 == 0, 1).otherwise(0)
    )
    ranked_rows = sorted(
        with_rank(df, ["group", desc("id")]).collect(),
        key=lambda row: (row.group, -row.id),
    )
    assert [row["rank"] for row in ranked_rows] == list(range(3000))


def test_connected_components_on_long_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(500, 800)),
        (7, 7),
        (1000, 1000),
    ]
    with workspace(spark) as materialise:
        roots = dict(
            connected_components(
                create_small_dataframe(spark, edges, "one long, other long"),
                materialise,
            ).collect()
        )
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 800), 900], 500
    )


def test_workspace_uses_checkpoint_dir_and_only_checkpointed_results_survive_cleanup(
    spark,
):
    with workspace(spark) as materialise:
        numbers_df = materialise(spark.range(10).repartition(2))
        table_dir = Path(urlparse(numbers_df.inputFiles()[0]).path).parent
        result_df = settled(numbers_df.agg(F.sum("id")))
    assert (
        table_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        and not table_dir.exists()
    )
    assert result_df.first()[0] == 45


def test_distinct_texts_with_duplicate_or_null_ids_get_unique_keys(spark):
    doc_id = when(col("id") % 2 == 0, 7)
    text = md5(col("id").cast("string"))
    docs_df = spark.range(600_000).select(doc_id.alias("doc_id"), text.alias("text"))
    assert (
        select_keyed_texts(docs_df).select(*KEY_COLUMNS).distinct().count() == 600_000
    )


def test_sample_respects_size_limit_and_has_one_example_per_labelled_id(spark):
    docs_df = create_documents_df(
        spark, [*((doc_id, "b") for doc_id in range(500)), (1, "a"), (None, "c")]
    )
    label_rows = [
        *((doc_id, 0) for doc_id in range(3, 2000)),
        (0, None),
        (1, 0),
        (1, 1),
        (2, 7),
        (None, 1),
    ]
    labels_df = create_small_dataframe(spark, label_rows, "doc_id long, label int")
    examples_by_id = {
        row.doc_id: (row.text, row.label)
        for row in sample_labelled_texts(docs_df, labels_df, 1000).collect()
    }
    assert examples_by_id == dict.fromkeys(range(3, 500), ("b", 0)) | {1: ("a", 1)}
    assert sample_labelled_texts(docs_df, labels_df, 50).count() == 50


def test_lasso_recovers_sparse_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 12))
    labels = rng.random(20_000) < sigmoid(0.5 + 2 * features[:, 0] - features[:, 3])
    intercept, weights = fit_logistic(features, labels, penalty=0.01)
    assert np.flatnonzero(weights).tolist() == [0, 3]
    gradient = (
        (sigmoid(intercept + features @ weights) - labels) @ features / len(labels)
    )
    assert (
        np.allclose(gradient[[0, 3]], [-0.01, 0.01], atol=5e-4)
        and np.abs(gradient).max() < 0.0105
    )
