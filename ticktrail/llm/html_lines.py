"""Parse an HTML page into text lines annotated with features of the enclosing markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from zlib import crc32

# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that start and end a line.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements whose content is not body text.
_SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template textarea
    title video""".split()
)
# Elements that contain prose.
_PROSE_TAGS = frozenset(
    "article blockquote dd dt h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags, landmark roles, and class or id tokens that indicate boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sidebar social
    sponsor sponsored subscribe widget""".split()
)
# Class name prefixes that describe an element's state or topic rather than its purpose.
_QUALIFIER_PREFIXES = frozenset("category has is no tag with without".split())

_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Matches a full line that introduces a comment section.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"""(?: (?P<count>\d+\s)? (?:(?:reader|user|visitor)s?['’]?\s)? comments (?P<total>\s\(\d+\))?
    | (?:what\s)? (?:our\s)? readers\ssay | (?:leave|add|post)\sa\s(?:comment|reply) ):?""",
    re.IGNORECASE | re.VERBOSE,
)


@dataclass(eq=False)
class _Element:
    tag: str
    parent: _Element | None
    style: int = 0
    depth: int = 0
    furniture: bool = False
    unread: bool = False
    in_article: bool = False
    block: _Element | None = None

    def lineage(self) -> list[_Element]:
        """Return this element and its ancestors, innermost first."""
        path, element = [], self
        while element:
            path.append(element)
            element = element.parent
        return path


def _tokenize_attributes(attributes: dict[str, str | None]) -> set[str]:
    names = " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role")
    ).split()
    tokenized = (
        [token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)] for name in names
    )
    return {
        token
        for tokens in tokenized
        if tokens and tokens[0] not in _QUALIFIER_PREFIXES
        for token in tokens
    }


class _PageParser(HTMLParser):
    """Collects a page's elements and its lines as (text, container element, is mostly links)."""

    def __init__(self):
        super().__init__()
        self.current = _Element("", None)
        self.current.block = self.current
        self.elements: list[_Element] = []
        self.lines: list[tuple[str, _Element, bool]] = []
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._holders: set[_Element] = set()
        self._link_length = 0

    def end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            container = (
                self._holders.pop() if len(self._holders) == 1 else self.current.block
            )
            self.lines.append((text, container, self._link_length > 0.8 * len(text)))
        self._parts, self._holders, self._link_length = [], set(), 0

    def _close_through(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self.current.tag
            if closed_tag in _BLOCK_TAGS and not self.current.unread:
                self.end_line()
            self._open[closed_tag] -= 1
            self.current = self.current.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block and not self.current.unread:
            self.end_line()
        if is_block and self.current.unread == self.current.block.unread:
            while tag != "br" and self.current.block.tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close_through(self.current.block.tag)
        if tag in _VOID_TAGS:
            return
        attributes, parent = dict(attrs), self.current
        tokens = _tokenize_attributes(attributes) if attrs else set()
        is_page_header = (tag == "header" or "header" in tokens) and not (
            self._open["article"]
            or self._open["main"]
            or tokens & {"article", "entry", "post"}
        )
        inline_style = (attributes.get("style") or "").replace(" ", "")
        is_hidden = "hidden" in attributes or "display:none" in inline_style
        self.current = element = _Element(
            tag,
            parent,
            style=crc32(f"{tag}.{attributes.get('class')}".encode(), parent.style),
            depth=parent.depth + 1,
            furniture=tag not in ("html", "body")
            and bool(
                is_page_header
                or tag in _BOILERPLATE_TAGS
                or tokens & _BOILERPLATE_WORDS
            ),
            unread=parent.unread or tag in _SKIPPED_TAGS or is_hidden,
        )
        element.block = element if is_block else parent.block
        self.elements.append(element)
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            self._close_through(tag)
        elif tag in _BLOCK_TAGS and not self.current.unread:
            self.end_line()

    def handle_data(self, data: str) -> None:
        if not self.current.unread:
            self._parts.append(data)
            self._link_length += len(data) if self._open["a"] else 0
            if not data.isspace():
                self._holders.add(self.current)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Browsers treat any "<![" as a comment, while the standard parser raises on unknown ones.
        return self.parse_bogus_comment(i, report)


def _select_least_boilerplate(
    candidates: list[_Element], elements: list[_Element]
) -> list[_Element]:
    """Return the ``candidates`` with the fewest boilerplate elements on their path to the root."""
    boilerplate_depths: dict[_Element, int] = {}
    for element in elements:
        boilerplate_depths[element] = (
            boilerplate_depths.get(element.parent, 0) + element.furniture
        )
    min_depth = min(
        (boilerplate_depths[candidate] for candidate in candidates), default=0
    )
    return [
        candidate
        for candidate in candidates
        if boilerplate_depths[candidate] == min_depth
    ]


def _find_comment_sections(
    lines: list[tuple], text_lengths: Counter[_Element]
) -> Iterator[_Element]:
    """Yield the elements that start with a heading such as "Comments" followed by more text."""
    for index, (text, container, is_mostly_links) in enumerate(lines):
        if (
            not index
            or is_mostly_links
            or not (heading_match := _COMMENTS_HEADING_PATTERN.fullmatch(text))
        ):
            continue
        # Outside a heading tag, "12 comments" is just a count and may appear above the article.
        if any(heading_match.groups()) and container.block.tag not in (
            "h2",
            "h3",
            "h4",
            "h5",
            "h6",
        ):
            continue
        section = next(
            element
            for element in container.lineage()
            if text_lengths[element] > len(text)
        )
        if section.tag != "tr" and section not in lines[index - 1][1].lineage():
            yield section


def extract_page_lines(html: str) -> list[dict]:
    """Extract each line's ``text`` and markup features. Malformed HTML is parsed leniently.

    ``style`` is a hash of the tags and classes on the path to the line. ``furniture`` flags
    boilerplate on that path, such as a menu, ad or comment. ``in_article`` flags lines inside the
    content that the page marks up as its article.
    """
    parser = _PageParser()
    parser.feed(html.removeprefix("\ufeff"))
    parser.close()
    parser.end_line()
    elements = parser.elements

    text_lengths: Counter[_Element] = Counter()
    boilerplate_ancestors: set[_Element] = set()
    for text, container, _ in parser.lines:
        text_lengths[container] += len(text)
    for element in reversed(elements):
        text_lengths[element.parent] += text_lengths[element]
        if element.furniture or element in boilerplate_ancestors:
            boilerplate_ancestors.add(element.parent)
    elements_by_tag = {
        tag: [
            element
            for element in elements
            if element.tag == tag and text_lengths[element]
        ]
        for tag in ("h1", "main", "article")
    }
    headlines, mains, articles = (
        _select_least_boilerplate(candidates, elements)
        for candidates in elements_by_tag.values()
    )
    headline_path = headlines[0].lineage() if headlines else []

    # A form or a "sidebar" layout around the main content is a wrapper, not boilerplate.
    total_length = sum(len(text) for text, _, _ in parser.lines)
    wrappers = [
        element for element in headline_path if 2 * text_lengths[element] > total_length
    ]
    wrappers += [
        element
        for element in boilerplate_ancestors
        if text_lengths[element] == total_length
    ]
    for element in wrappers + (mains[0].lineage() if mains else []):
        element.furniture = False

    headline_path_set = set(headline_path)
    if headlines and not mains and headline_path_set.isdisjoint(articles):
        for section in _find_comment_sections(parser.lines, text_lengths):
            section.furniture |= section not in headline_path_set and set(
                section.lineage()
            ).isdisjoint(articles)
    for element in elements:
        element.furniture |= element.parent.furniture
    articles = [article for article in articles if not article.furniture]
    headline_articles = [
        article for article in articles if article in headline_path_set
    ]
    content_roots = set(headline_articles[-1:] or articles or mains)
    for element in elements:
        # Per the HTML standard, a nested article is a comment on the enclosing article.
        inherited = element.parent.in_article and element.tag != "article"
        element.in_article = element in content_roots or inherited
    return [
        {
            "text": text,
            "style": container.block.style,
            "furniture": container.furniture,
            "in_article": container.in_article,
            "prose": container.block.tag in _PROSE_TAGS,
            "linked": is_mostly_links,
            "headline": container.block in headlines[:1],
        }
        for text, container, is_mostly_links in parser.lines
    ]
