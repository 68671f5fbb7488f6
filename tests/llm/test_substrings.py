"""Tests for substring deduplication, using a brute-force sliding window scan as the reference."""

import re

import pytest

from tests.llm.corpora import TextGenerator, create_documents_df
from tillmart.llm.substrings import remove_repeated_passages


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assert_matches_brute_force(spark, texts: list[str | None], window: int) -> None:
    seen, expected = set(), []
    for words in map(words_of, texts):
        removed_indices = set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed_indices.update(range(start, start + window))
            seen.add(passage)
        expected.append(
            (
                len(words),
                len(removed_indices),
                [word for i, word in enumerate(words) if i not in removed_indices],
            )
        )
    actual = (
        remove_repeated_passages(create_documents_df(spark, enumerate(texts)), window)
        .orderBy("document.doc_id")
        .collect()
    )
    assert [
        (row.n_words, row.n_removed, words_of(row.text)) for row in actual
    ] == expected


@pytest.mark.parametrize(
    ("window", "alphabet"),
    [(1, "abcdefghijklmnopqrstuvwxyz"), (7, "abc"), (20, "aaaab")],
)
def test_removes_overlapping_repeats(spark, window, alphabet):
    rng = TextGenerator(window).random
    texts = [" ".join(rng.choices(alphabet, k=rng.randrange(700))) for _ in range(30)]
    assert_matches_brute_force(spark, texts, window)


def test_handles_injected_repeats_and_edge_case_texts(spark):
    generator = TextGenerator()
    words = generator.words(60)
    boilerplate = generator.text(25)
    long_text = generator.text(350_000)
    boundary_cases = [words[:30], words[30:], words[20:40], words[20:49]]
    texts = [
        None,
        "",
        " \n ",
        *map(" ".join, boundary_cases),
        " ".join(words[:19]),
        " ".join(words).upper(),
        "\xa0".join(words),
        "echo " * 21,
        "ho " * 20,
        f"{generator.text(30)} {'tick tock ' * 11} {generator.text(30)}",
        *(f"{generator.text(period)} " * 2 for period in (19, 20, 21)),
        *(f"{generator.text(period)} " * 3 for period in (9, 10, 13)),
        *(
            f"{generator.text(8)} {boilerplate}\t{generator.text(8)}"
            for _ in range(200)
        ),
        long_text,
        f"{long_text} {boilerplate} end",
    ]
    assert_matches_brute_force(spark, texts, 20)


def test_whitespace_and_removed_spans_with_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b c z"),
        (1, " a  b c "),
        (1, " a  b c "),
        (2, "x\n\ny\ta b c  z\n"),
        (3, None),
    ]
    actual = (
        remove_repeated_passages(create_documents_df(spark, rows), window=3)
        .orderBy("document.doc_id")
        .collect()
    )
    assert [
        (row.document.doc_id, row.text, list(map(tuple, row.removed))) for row in actual
    ] == [
        (None, "", [(0, 4)]),
        (1, " a  b c ", []),
        (1, " a  b c ", []),
        (2, "x\n\ny\tz", [(2, 5)]),
        (3, None, []),
    ]
    assert actual[0].document.spans == "spans"


def test_removes_shared_passage_from_only_one_of_two_texts_with_same_id(spark):
    actual = remove_repeated_passages(
        create_documents_df(spark, [(1, "a b c d"), (1, "a b c e")]), window=3
    ).collect()
    assert sorted(row.n_removed for row in actual) == [0, 3]
