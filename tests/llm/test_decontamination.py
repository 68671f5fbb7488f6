"""Tests for benchmark decontamination, using brute-force edit distance as the reference."""

import pytest

from tests.llm.corpora import (
    TextGenerator,
    create_documents_df,
    with_conflicting_columns,
)
from tillmart.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tillmart.sources.literals import create_small_dataframe


def create_benchmark_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "item_id long, text string")
    )


def min_edit_distance(item_words: list[str], doc_words: list[str]) -> int:
    prev_row = [0] * (len(doc_words) + 1)
    for i, item_word in enumerate(item_words, 1):
        row = [i]
        for j, doc_word in enumerate(doc_words):
            row.append(
                min(
                    prev_row[j] + (doc_word != item_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
        prev_row = row
    return min(prev_row)


def test_recall_and_distances_against_brute_force(spark):
    generator = TextGenerator()
    items = [generator.words(size) for size in range(5, 65, 3)]
    texts = []
    for i in range(600):
        passage = list(items[i % len(items)])
        for _ in range(generator.random.randrange(len(passage) // 3 + 1)):
            position = generator.random.randrange(len(passage))
            passage[position : position + generator.random.randrange(2)] = (
                generator.words(generator.random.randrange(2))
            )
        texts.append(generator.words(i % 7) + passage + generator.words(i % 5))
    expected = {
        (doc_id, item_id, edits)
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(items)
        if 2 * sum(word in words for word in item) > len(item)
        and 5 * (edits := min_edit_distance(item, words)) <= len(item)
    }
    doc_rows, benchmark_rows = (
        enumerate(map(" ".join, word_lists)) for word_lists in (texts, items)
    )
    two_block_config = MatchConfig(block_words=400)
    rows = find_contamination(
        create_documents_df(spark, doc_rows),
        create_benchmark_df(spark, benchmark_rows),
        two_block_config,
    ).collect()
    actual = {
        (row.doc_id, match.item_id, match.edits)
        for row in rows
        for match in row.matches
    }
    assert actual <= expected and len(actual) >= 0.99 * len(expected) > 400
    assert all(edits for _, _, edits in expected - actual)


def test_handles_edge_case_rows(spark):
    generator = TextGenerator()
    item_words = generator.words(30)
    long_item = generator.text(1000)
    item_text = " ".join(item_words)
    benchmark_df = create_benchmark_df(
        spark,
        [
            (1, item_text),
            (1, item_text),
            (2, None),
            (3, "?"),
            (None, "lonely"),
            (4, long_item),
        ],
    )
    docs_df = create_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, f"Look: {', '.join(item_words).upper()}!"),
            (4, item_text),
            (4, item_text),
            (None, "so lonely"),
            (5, f"{generator.text(350_000)} {item_text}"),
            (6, " ".join(item_words[:15])),
            (7, " ".join(item_words[15:])),
            (8, long_item),
        ],
    )
    rows = find_contamination(docs_df, benchmark_df).orderBy("doc_id").collect()
    assert [(row.doc_id, list(map(tuple, row.matches))) for row in rows] == [
        (None, [(None, 1, 2, 0)]),
        (1, []),
        (2, []),
        (3, [(1, 1, 31, 0)]),
        (4, [(1, 0, 30, 0)]),
        (4, [(1, 0, 30, 0)]),
        (5, [(1, 350_000, 350_030, 0)]),
        (6, []),
        (7, []),
        (8, [(4, start, start + 125, 0) for start in range(0, 1000, 125)]),
    ]
    assert all(row.contaminated == bool(row.matches) for row in rows)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [1, 2, 6, 7]


def test_keeps_clean_document_with_null_id_despite_hash_collision(spark):
    # Two synthetic texts with the same 32-bit hash.
    contaminated_text = "154c136ce53bca362663e77542250a60"
    clean_text = "4234685dde7de62b5d41e162a3fd9098"
    clean_df = drop_contaminated(
        create_documents_df(spark, [(None, contaminated_text), (None, clean_text)]),
        create_benchmark_df(spark, [(1, contaminated_text)]),
    )
    assert [row.text for row in clean_df.collect()] == [clean_text]


def test_keeps_all_rows_when_benchmark_is_empty(spark):
    assert (
        drop_contaminated(
            create_documents_df(spark, [(1, "text"), (2, None)]),
            create_benchmark_df(spark, []),
        ).count()
        == 2
    )


def test_rejects_edit_share_that_matches_everything():
    with pytest.raises(ValueError, match="edit_share"):
        MatchConfig(edit_share=1)
