"""Parse an HTML page into lines of text, one per block, each annotated with its markup context."""

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

# Elements whose content is never rendered as text, and void elements, which have no content.
_NON_RENDERED_TAGS = "script|style|title|noscript|template|textarea|iframe"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Block elements used for prose, and those used for page layout.
_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table thead tbody tr td th caption".split()
)
_LAYOUT_TAGS = frozenset(
    "html body main article section header footer nav aside div form fieldset figure figcaption address details "
    "summary center dialog menu hr".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _LAYOUT_TAGS
# Elements that are implicitly closed by the next start tag of the same name.
_IMPLIED_END_TAGS = frozenset("p li dt dd td th".split())
# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer form button select dialog menu svg".split()
)
_BOILERPLATE_NAME_RE = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:ad|advert|advertisement|banner|breadcrumb|comment|complementary|consent"
    r"|contentinfo|cookie|footer|masthead|menu|nav|navbar|navigation|newsletter|notice|popup|promo|related|share"
    r"|sidebar|social|sponsor|sponsored|subscribe)s?(?![a-z])"
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_RE = re.compile(
    rf"<(?:({_NON_RENDERED_TAGS})(?=[\s/>]).*?(?:</\1\s*>|\Z)|!--.*?(?:-->|\Z)|[!?][^>]*>?"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES_PATTERN})>?)",
    re.ASCII | re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


class Context(NamedTuple):
    """Markup context that text inherits from its enclosing elements."""

    tag: str = ""
    is_furniture: bool = False
    is_link: bool = False
    # Sequence number of the enclosing ``article`` (positive) or ``main`` (negative), or 0 if there is neither.
    article: int = 0
    # Hash of the enclosing layout elements, starting from the article if there is one. 0 if there are none.
    wrapping: int = 0


class Line(NamedTuple):
    text: str
    block: Context
    is_furniture: bool
    is_links: bool


def extract_lines(page: str | None) -> list[Line]:
    """Return the page's non-empty text blocks in order, with HTML entities decoded and whitespace collapsed.

    As in a browser, missing end tags are implied and unmatched ones are ignored. A single ``<br>`` becomes a space;
    two in a row end the block.
    """
    parser = _LineParser()
    parts = _MARKUP_RE.split(page or "")
    parser.add_text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_line()
    return parser.lines


class _LineParser:
    def __init__(self):
        self.lines: list[Line] = []
        self.pending: list[tuple[str, Context]] = []
        self.elements = [Context()]
        self.blocks = [Context()]
        self.open_tags = Counter()
        self.articles = 0
        self.follows_break = False

    def add_text(self, text: str) -> None:
        self.pending.append((html.unescape(text), self.elements[-1]))
        self.follows_break = self.follows_break and text.isspace()

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag == "br" and self.follows_break:
            self.end_line()
        if tag in _BLOCK_TAGS and self.blocks[-1].tag == "p":
            self.close("p")
        if tag in _IMPLIED_END_TAGS and self.blocks[-1].tag == tag:
            self.close(tag)
        if tag == "br":
            self.add_text(" ")
            self.follows_break = True
        if tag in _VOID_TAGS or tag == "svg" and attributes.endswith("/"):
            return
        self.articles += tag in ("article", "main")
        self.elements.append(
            _make_child_context(
                self.elements[-1],
                tag,
                _parse_element_names(attributes) if attributes else "",
                self.articles,
            )
        )
        self.open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self.blocks.append(self.elements[-1])

    def close(self, tag: str) -> None:
        while self.open_tags[tag]:
            innermost_tag = self.elements[-1].tag
            if innermost_tag in _BLOCK_TAGS:
                if tag not in _BLOCK_TAGS:
                    return
                self.end_line()
                self.blocks.pop()
            self.elements.pop()
            self.open_tags[innermost_tag] -= 1
            if innermost_tag == tag:
                return

    def end_line(self) -> None:
        if not self.pending:
            return
        content_parts = [
            (text, context)
            for text, context in self.pending
            if not context.is_furniture
        ]
        is_boilerplate = all(text.isspace() or not text for text, _ in content_parts)
        parts, self.pending = self.pending if is_boilerplate else content_parts, []
        if line := " ".join("".join([text for text, _ in parts]).split()):
            link_chars = sum([len(text) for text, context in parts if context.is_link])
            self.lines.append(
                Line(line, self.blocks[-1], is_boilerplate, 2 * link_chars > len(line))
            )


def _parse_element_names(attributes: str) -> str:
    """Return an element's class, id and role values. Hidden elements also get "popup" to mark them as boilerplate."""
    parsed_attrs = _ATTRIBUTE_RE.findall(attributes.lower())
    names = [value for name, value in parsed_attrs if name in ("class", "id", "role")]
    return " ".join(names + ["popup" for name, _ in parsed_attrs if name == "hidden"])


@lru_cache(maxsize=4096)
def _make_child_context(outer: Context, tag: str, names: str, articles: int) -> Context:
    if tag == "main":
        return Context(tag, article=-articles)
    is_boilerplate = (
        outer.is_furniture
        or tag in _BOILERPLATE_TAGS
        or tag == "header"
        and not outer.article
        or tag not in ("html", "body")
        and _BOILERPLATE_NAME_RE.search(names) is not None
    )
    if tag == "article" and outer.article <= 0:
        return Context(tag, is_boilerplate, outer.is_link, articles)
    is_wrapper = (
        tag in _LAYOUT_TAGS
        and tag not in ("header", "section")
        or tag in _BLOCK_TAGS
        and names
    )
    layout_hash = hash((outer.wrapping, tag, names)) if is_wrapper else outer.wrapping
    return Context(
        tag, is_boilerplate, outer.is_link or tag == "a", outer.article, layout_hash
    )
