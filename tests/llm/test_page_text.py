"""Tests for main text extraction from HTML. All sites and pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpora import TextGenerator, with_conflicting_columns
from tillmart.llm.alignment import longest_common_subsequence
from tillmart.llm.html_lines import extract_lines
from tillmart.llm.page_text import extract_main_text
from tillmart.sources.literals import create_small_dataframe


def extract_texts(spark, pages: list[tuple[str | None, str | None]]) -> list[str]:
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id long, url string, html string")
    )
    extracted_df = extract_main_text(pages_df.repartition(3).withColumn("text", lit(0)))
    assert extracted_df.columns == [*pages_df.columns, "text"]
    return [
        text for _, text in sorted(extracted_df.select("page_id", "text").collect())
    ]


def to_html_paragraphs(*texts: str) -> str:
    return "".join(f"<p>{text}</p>" for text in texts)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 4)), st.lists(st.integers(1, 5)))
def test_lcs_returns_common_subsequence_of_maximum_length(left, right):
    prev_row = [0] * (len(right) + 1)
    for left_value in left:
        row = [0]
        for j, right_value in enumerate(right):
            row.append(
                max(prev_row[j] + (left_value == right_value), prev_row[j + 1], row[-1])
            )
        prev_row = row
    indices = sorted(longest_common_subsequence(left, right))
    right_iter = iter(right)
    assert len(indices) == prev_row[-1] and all(left[i] in right_iter for i in indices)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<P>un<b>bro</b>ken &amp;\n\t whole &#233;<p>1 < 2 &lt;b&gt;",
            ["unbroken & whole é", "1 < 2 <b>"],
        ),
        (
            '<title>no</title><script>t="</p><p>no"</script>yes<!-- <p>no --><style>p{}</STYLE>',
            ["yes"],
        ),
        (
            "<p><b>one<br>line<br> <br>two<br><p>three</i></div>",
            ["one line", "two", "three"],
        ),
        ("<a title='a > b' href=x>link</a><div", ["link"]),
        ("shown<script>never closed<p>", ["shown"]),
    ],
)
def test_extracts_lines_from_malformed_html(page, expected):
    assert [line.text for line in extract_lines(page)] == expected


def test_page_diffing_removes_templates_without_markup_hints(spark):
    generator = TextGenerator()
    pages, expected = [], []
    for host, section in (
        ("a.example", "news"),
        ("a.example", "shop"),
        ("b.example", "news"),
    ):
        header = generator.text(4)
        footer = generator.text(6)
        for i in range(4):
            article = [
                generator.prose(3),
                "A line that all stories have.",
                generator.prose(3),
            ]
            pages.append(
                (
                    f"https://{host}/{section}/{i}#top",
                    to_html_paragraphs(header, *article, footer),
                )
            )
            expected.append("\n\n".join(article))
    pages.append(("http://A.example:80/news/1?from=feed", pages[1][1]))
    assert extract_texts(spark, pages) == [*expected, expected[1]]


def test_markup_hints_remove_varying_boilerplate_and_preserve_shared_article_text(
    spark,
):
    generator = TextGenerator()

    def render_page(title: str, *paragraphs: str) -> str:
        return (
            f"<body class='has-sidebar'><header><h1>Site</h1></header><nav>{generator.text(2)}</nav><main>"
            f"<h1>{title}</h1><article>{to_html_paragraphs(*paragraphs)}<div class=x7>Tell a friend</div>"
            f"<p class='ad'>{generator.text(3)}<section id=comments><article>{generator.prose(30)}</article></section>"
            f"</article><div>{generator.text(5)}</div></main><form>{generator.text(2)}</form>"
            f"<footer>{generator.text(2)}</footer>"
        )

    articles = [
        (title, "Same start.", generator.prose(2)) for title in ("First", "Second")
    ]
    articles += [(title, "A copy.") for title in ("Third", "Fourth")]
    actual = extract_texts(
        spark,
        [
            (f"https://a.example/{i}", render_page(*article))
            for i, article in enumerate(articles)
        ],
    )
    assert actual == ["\n\n".join(article) for article in articles]


def test_handles_edge_case_pages(spark):
    lines = [f"line {i}" for i in range(150_000)]
    standalone_page = "<div><a href=/>Home</a></div><p>Alone</p><p hidden>no</p>"
    pages = [
        ("https://a.example/1", None),
        ("https://a.example/2", ""),
        (None, standalone_page),
        ("no url", standalone_page),
        ("https://b.example", standalone_page),
        ("https://b.example", standalone_page),
        ("https://c.example/1", "<div>" * 50_000 + "Deep"),
        ("https://d.example/1", to_html_paragraphs("Menu", *lines)),
        ("https://d.example/2", to_html_paragraphs("Menu", "Short story")),
    ]
    assert extract_texts(spark, pages) == [
        "",
        "",
        *["Alone"] * 4,
        "Deep",
        "\n\n".join(lines),
        "Short story",
    ]
