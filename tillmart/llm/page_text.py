"""Extract the main text of web pages by diffing each page against the page with the closest URL on the same host.

Pages with adjacent URLs share a template, so a page's lines are aligned with those of its nearest neighbour by
longest common subsequence, and the shared lines are removed. The markup then handles two cases that a pairwise diff
cannot detect: paragraphs that two articles happen to share, and comments, teasers and adverts that vary between
pages but are not part of the article.

URLs are ranked globally rather than per host, so a host with a third of all pages does not cause partition skew.
"""

import os.path
import zlib
from array import array
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    length,
    lower,
    max_by,
    regexp_extract,
    struct,
)

from tillmart.llm.alignment import longest_common_subsequence
from tillmart.llm.html_lines import Line, extract_lines
from tillmart.llm.lineage import Materializer, settled, workspace
from tillmart.llm.ordering import with_rank
from tillmart.llm.tasks import make_arrow_udf

_URL_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)[^/?#]*([^#]*)"
_URL_KEY_COLUMNS = ["host", "path"]
# An ``article`` element is treated as a teaser only if the rest of ``main`` has this many times as much text.
_ARTICLE_PREFERENCE = 10


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column to rows with ``url`` and ``html``, replacing any existing column of that name.

    The text consists of the article's blocks, in order and separated by blank lines. Null or empty HTML yields an
    empty string. Extraction relies on markup alone if the page is the only URL on its host, its URL is null or
    malformed, or its neighbours are duplicates of it. Rows with the same URL are not neighbours of each other, so
    duplicate rows get the same text. Empty input returns an empty DataFrame.
    """
    keyed_pages = pages.select(struct("*").alias("page"), *_parse_url_columns())
    with workspace(pages.sparkSession) as materialize:
        neighbours = settled(_find_neighbour_pages(keyed_pages, materialize))
    text = make_arrow_udf(_extract_text_batch, "string")(
        "page.html", "path", "neighbours"
    )
    joined = keyed_pages.join(neighbours, _URL_KEY_COLUMNS, "left")
    return joined.select(col("page").withField("text", text).alias("page")).select(
        "page.*"
    )


def _parse_url_columns() -> list[Column]:
    """Parse ``url`` into a lowercase ``host`` and a ``path`` that includes the query string."""
    return [
        lower(regexp_extract("url", _URL_PATTERN, 1)).alias("host"),
        regexp_extract("url", _URL_PATTERN, 2).alias("path"),
    ]


def _find_neighbour_pages(
    keyed_pages: DataFrame, materialize: Materializer
) -> DataFrame:
    """For each URL, collect the ``path`` and ``outline`` (line hashes) of the adjacent URLs on the same host."""
    outline_udf = make_arrow_udf(_hash_pages, "binary")
    outlines = keyed_pages.where(col("host") != "").select(
        *_URL_KEY_COLUMNS, outline_udf("page.html").alias("outline")
    )
    longest = max_by("outline", struct(length("outline"), "outline"))
    ranked = with_rank(
        materialize(outlines.groupBy(*_URL_KEY_COLUMNS).agg(longest.alias("outline"))),
        _URL_KEY_COLUMNS,
        materialize,
    )
    adjacent_rank = explode(F.array(col("rank") - 1, col("rank") + 1))
    candidates = ranked.select(
        "host",
        adjacent_rank.alias("rank"),
        struct("path", "outline").alias("neighbour"),
    )
    grouped = ranked.join(candidates, ["host", "rank"]).groupBy(
        *_URL_KEY_COLUMNS, "rank"
    )
    return grouped.agg(collect_list("neighbour").alias("neighbours")).drop("rank")


def _hash_pages(pages: pa.Array) -> list[bytes]:
    return [_hash_lines(extract_lines(page)).tobytes() for page in pages.to_pylist()]


def _hash_lines(lines: list[Line]) -> array:
    return array("I", [zlib.crc32(line.text.encode()) for line in lines])


def _extract_text_batch(
    pages: pa.Array, paths: pa.Array, neighbours: pa.Array
) -> list[str]:
    texts = []
    for page, path, page_neighbours in zip(
        pages.to_pylist(), paths.to_pylist(), neighbours.to_pylist()
    ):
        lines = extract_lines(page)
        by_distance = sorted(
            page_neighbours or (),
            key=lambda neighbour: _path_distance(path, neighbour["path"]),
        )
        shared = _find_shared_lines(
            lines, [array("I", neighbour["outline"]) for neighbour in by_distance]
        )
        texts.append(
            "\n\n".join(
                line.text
                for line in _select_article_lines(_remove_template_lines(lines, shared))
            )
        )
    return texts


def _path_distance(path: str, other: str) -> tuple[int, str]:
    """Return a sort key that orders paths by their common prefix with ``path``, longest first."""
    return -len(os.path.commonprefix((path, other))), other


def _find_shared_lines(lines: list[Line], outlines: list[array]) -> set[int]:
    """Return the indices of the lines shared with the nearest neighbour.

    A neighbour that contains most of this page's text may be the same article, so the next one is used instead if
    it shares less. Duplicates of the page are skipped because they do not help identify the template.
    """
    line_hashes = _hash_lines(lines)
    sizes = [0 if line.is_furniture else len(line.text) for line in lines]
    candidates = []
    for outline in outlines:
        shared = longest_common_subsequence(line_hashes, outline)
        shared_size = sum(sizes[index] for index in shared)
        if 2 * shared_size <= sum(sizes):
            return shared
        if shared_size < sum(sizes) or len(outline) != len(line_hashes):
            candidates.append(shared)
    return min(candidates, key=len, default=set())


def _remove_template_lines(lines: list[Line], shared: set[int]) -> list[Line]:
    """Remove shared lines, except plain ``article`` paragraphs and lines surrounded by text unique to the page."""
    first_unique, last_unique = {}, {}
    for index, line in enumerate(lines):
        if index not in shared and not line.is_furniture and not line.is_links:
            first_unique.setdefault(line.block.wrapping, index)
            last_unique[line.block.wrapping] = index

    def is_content(index: int, line: Line) -> bool:
        wrapping = line.block.wrapping
        if line.block.article > 0:
            return not wrapping or wrapping in first_unique
        return (
            wrapping in first_unique
            and first_unique[wrapping] < index < last_unique[wrapping]
        )

    return [
        line
        for index, line in enumerate(lines)
        if index not in shared or is_content(index, line)
    ]


def _select_article_lines(lines: list[Line]) -> list[Line]:
    """Drop boilerplate and return the longest marked-up article with its headline.

    If no article is marked up, return all remaining lines except link lists.
    """
    lines = [line for line in lines if not line.is_furniture]
    sizes = Counter()
    for line in lines:
        sizes[line.block.article] += len(line.text) * (
            _ARTICLE_PREFERENCE if line.block.article > 0 else 1
        )
    article = max(
        sizes.keys() - {0},
        key=lambda article_id: (sizes[article_id], -article_id),
        default=0,
    )
    selected = [
        line
        for line in lines
        if line.block.article == article and (article > 0 or not line.is_links)
    ]
    if not selected or any(line.block.tag == "h1" for line in selected):
        return selected
    return [
        line
        for line in lines[: lines.index(selected[0])]
        if line.block.tag == "h1" and not line.is_links
    ][-1:] + selected
