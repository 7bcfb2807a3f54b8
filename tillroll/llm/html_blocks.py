"""Segment a web page into flat text blocks and compute numeric features for each block.

See Kohlschuetter, Fankhauser and Nejdl, "Boilerplate Detection using Shallow Text Features" (WSDM 2010). In addition
to word counts and link densities, the features include the page region inferred from the markup and, as a fallback
for pages without semantic markup, the distance from the element that contains the most body text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_heading",
    "is_prose",
    "in_furniture",
    "in_header",
    "in_form",
    "content_level",
    "levels_below_best",
    "distance_from_densest",
)

# HTML tags, grouped by their role in text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = set("blockquote p pre".split())
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _PROSE_TAGS
    | set(
        """address article aside body caption center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup hr legend li main menu nav ol section summary table tbody td tfoot th thead tr ul""".split()
    )
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

# Keywords in tag names, roles, classes and ids that identify page regions.
_BOILERPLATE_KEYWORDS = set(
    """ad ads adsense advert advertisement advertising adverts alert alertdialog aside banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog discussion foot footer gdpr
    login masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply respond search share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
_HEADER_KEYWORDS = {"head", "header"}
_MAIN_CONTENT_KEYWORDS = {"content", "main"}
_ARTICLE_KEYWORDS = {"article", "entry", "post", "story"}
# Names with one of these prefixes, such as "has-sidebar", are modifiers and do not identify a region.
_QUALIFIERS = {"category", "has", "is", "no", "tag", "with", "without"}

# Weight of each word in the page title (h1) when scoring its parent element.
_TITLE_WEIGHT = 10

_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Region(NamedTuple):
    """The page region of a piece of text. `content_level` is 2 in an article, 1 in other main content, otherwise 0."""

    unread: bool = False
    furniture: bool = False
    header: bool = False
    form: bool = False
    content_level: int = 0


@dataclass(eq=False)
class BlockContainer:
    """A block-level element, with the indices of the first and last text blocks it contains."""

    tag: str
    parent: BlockContainer | None
    first: int
    last: float = math.inf


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    box: BlockContainer
    region: Region


class _Element(NamedTuple):
    tag: str
    box: BlockContainer
    region: Region
    bounds_block: bool


def _classify_region(
    parent: Region, tag: str, attributes: dict[str, str | None]
) -> Region:
    if tag in ("html", "body"):
        return parent
    tokens = {tag}
    for name in " ".join(
        filter(None, map(attributes.get, ("class", "id", "role", "itemprop")))
    ).split():
        parts = [part.lower() for part in _NAME_PART_PATTERN.findall(name)]
        if (
            parts
            and parts[0] not in _QUALIFIERS
            and not (tag in _HEADING_TAGS and name == attributes.get("id"))
        ):
            tokens.update(parts)
    hidden = (
        tag in _IGNORED_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )
    if tag == "main" or attributes.get("role") == "main":
        return Region(
            parent.unread or hidden, content_level=max(parent.content_level, 1)
        )
    return Region(
        parent.unread or hidden,
        parent.furniture or bool(tokens & _BOILERPLATE_KEYWORDS),
        tag != "article" and (parent.header or bool(tokens & _HEADER_KEYWORDS)),
        not tokens & (_ARTICLE_KEYWORDS | _MAIN_CONTENT_KEYWORDS)
        and parent.form
        or tag == "form",
        max(
            parent.content_level,
            (
                0
                if tag not in _BLOCK_TAGS
                else (
                    2
                    if tokens & _ARTICLE_KEYWORDS
                    else int(bool(tokens & _MAIN_CONTENT_KEYWORDS))
                )
            ),
        ),
    )


class _BlockParser(HTMLParser):
    """A lenient HTML parser that, like a browser, infers missing end tags and ignores unmatched ones."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._path = [_Element("", BlockContainer("", None, 0), Region(), True)]
        self._open = Counter()
        self._texts: list[str] = []
        self._linked_words = 0

    def end_block(self) -> None:
        if words := "".join(self._texts).split():
            element = self._path[-1]
            link_density = min(self._linked_words / len(words), 1.0)
            self.blocks.append(
                Block(
                    " ".join(words),
                    len(words),
                    link_density,
                    element.box,
                    element.region,
                )
            )
        self._texts, self._linked_words = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._path[-1].region.unread:
            self.end_block()
            self._close("head")
            self._close("p")
            while self._path[-1].box.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._path[-1].box.tag)
        if tag in _VOID_TAGS:
            self.handle_data(" " if tag == "br" else "")
            return
        if tag == "a":
            self._close("a")
        parent = self._path[-1]
        region = _classify_region(parent.region, tag, dict(attrs))
        is_block_boundary = not region.unread and (
            tag in _BLOCK_TAGS or region != parent.region
        )
        if is_block_boundary:
            self.end_block()
        container = (
            BlockContainer(tag, parent.box, len(self.blocks))
            if tag in _BLOCK_TAGS
            else parent.box
        )
        self._path.append(_Element(tag, container, region, is_block_boundary))
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "p" and not self._path[-1].region.unread:
            self.end_block()
        self._close(tag)

    def _close(self, tag: str) -> None:
        remaining = max(self._open[tag] - 1, 0)
        while self._open[tag] > remaining:
            if self._path[-1].bounds_block:
                self.end_block()
            closed = self._path.pop()
            self._open[closed.tag] -= 1
            if closed.tag in _BLOCK_TAGS:
                closed.box.last = len(self.blocks) - 1

    def handle_data(self, data: str) -> None:
        if not self._path[-1].region.unread:
            self._texts.append(data)
            if self._open["a"]:
                self._linked_words += len(data.split())


def parse_blocks(html: str) -> list[Block]:
    """Return a page's visible text blocks in order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Avoid parser errors: like a browser, treat "<![" as a comment and an overlong numeric reference as invalid.
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html.replace("<![", "<! [")))
    # Flush buffered text with a trailing tag. close() would reparse an unterminated tag from each of its characters.
    parser.feed(" <br>")
    parser.end_block()
    return parser.blocks


def extract_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """Compute the `FEATURES` of each block of a page.

    Body text is any text outside links, boilerplate, headers and forms. The best content level is the highest with at
    least 20% of the body text. Paragraphs and headings add to their parent's score; other blocks add to their own
    element's score and, at half weight, to its parent's. Distances are measured in blocks and are negative before
    the densest (highest-scoring) element.
    """
    words_by_level = Counter()
    container_scores = Counter()
    for _, word_count, link_density, container, region in blocks:
        body_words = (
            0
            if region.furniture or region.header or region.form
            else word_count * (1 - link_density)
        )
        words_by_level[region.content_level] += body_words
        own_weight, parent_weight = (
            (0, 1)
            if container.tag in _PROSE_TAGS or container.tag in _HEADING_TAGS
            else (1, 0.5)
        )
        container_scores[container] += own_weight * body_words
        container_scores[container.parent or container] += (
            parent_weight * body_words * (_TITLE_WEIGHT if container.tag == "h1" else 1)
        )
    best_level = max(
        (
            level
            for level, word_count in words_by_level.items()
            if 5 * word_count >= words_by_level.total()
        ),
        default=0,
    )
    densest = max(container_scores, key=container_scores.get, default=None)

    shallow_features = [
        (0, 0.0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0.0),
    ]
    return [
        (
            *shallow_features[i + 1],
            *shallow_features[i],
            *shallow_features[i + 2],
            container.tag in _HEADING_TAGS,
            container.tag in _PROSE_TAGS,
            region.furniture,
            region.header,
            region.form,
            region.content_level,
            max(best_level - region.content_level, 0),
            min(i - densest.first, 0) + max(i - densest.last, 0),
        )
        for i, (*_, container, region) in enumerate(blocks)
    ]
