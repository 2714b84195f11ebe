"""Segmentation of web pages into text blocks with shallow features (Kohlschütter, Fankhauser and Nejdl, 2010)."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements grouped by how they affect text flow. All other elements start and end a block.
INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)

# Tags, ARIA roles and class or id keywords that indicate boilerplate or main content.
BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disclaimer foot footer header masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply respond share sharing side sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)
CONTENT_TAGS = {"article", "main"}
CONTENT_WORDS = set("article content entry main post story".split())

_NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# HTMLParser raises on unknown marked sections and on character references with thousands of digits.
_MARKED_SECTION = re.compile(r"<!\[")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class BlockFeatures(NamedTuple):
    """Classifier features for a text block. A missing neighbour has 0 words and a link density of 1."""

    in_furniture: bool
    content_zone: int  # 1 inside the page's marked content, -1 outside it, 0 if the page has no content markers
    link_density: float
    words: int
    previous_link_density: float
    previous_words: int
    next_link_density: float
    next_words: int
    container_share: float  # unlinked words in the block's container, divided by all those outside boilerplate
    is_title: bool


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: "_Element | None" = None
    depth: int = 0
    is_hidden: bool = False
    is_link: bool = False
    is_furniture: bool = False
    content_mark: int = 0  # 2 for <article>, 1 for any other content tag or keyword
    holds_title: bool = False
    plain_words: int = 0
    container: "_Element | None" = None


class _Block(NamedTuple):
    text: str
    words: int
    link_density: float
    element: _Element

    @property
    def plain_words(self) -> float:
        return self.words * (1 - self.link_density)


def extract_text_blocks(html: str) -> list[tuple[str, BlockFeatures]]:
    """Return each visible block's text and features in page order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(
        _OVERLONG_CHAR_REFERENCE.sub("\ufffd", _MARKED_SECTION.sub("<! [", html))
    )
    parser.close()
    parser.end_block()
    blocks = parser.blocks
    _propagate_flags(parser.elements, blocks)

    candidates = [block for block in blocks if not block.element.is_furniture]
    max_content_mark = max(
        (block.element.content_mark for block in candidates if block.plain_words),
        default=0,
    )
    container_words = Counter()
    for block in blocks:
        container_words[block.element.container] += block.plain_words
    total_words = sum(block.plain_words for block in candidates) or 1

    stats = [
        (1.0, 0),
        *((block.link_density, block.words) for block in blocks),
        (1.0, 0),
    ]
    results = []
    for (text, _, _, element), previous, current, next_ in zip(
        blocks, stats, stats[1:], stats[2:]
    ):
        zone = max_content_mark and (
            1 if element.content_mark >= max_content_mark else -1
        )
        share = container_words[element.container] / total_words
        is_title = "h1" in (element.tag, element.parent and element.parent.tag)
        results.append(
            (
                text,
                BlockFeatures(
                    element.is_furniture,
                    zone,
                    *current,
                    *previous,
                    *next_,
                    share,
                    is_title
                ),
            )
        )
    return results


def _propagate_flags(elements: list[_Element], blocks: list[_Block]) -> None:
    """Propagate flags to descendants, ignoring boilerplate markers on wrappers of the title and most of the text."""
    for block in blocks:
        block.element.plain_words += block.plain_words
    for element in reversed(elements[1:]):
        element.parent.plain_words += element.plain_words
        element.parent.holds_title |= element.holds_title
    for element in elements[1:]:
        has_most_text = 2 * element.plain_words > elements[0].plain_words
        is_wrapper = has_most_text and element.holds_title and element.tag != "header"
        element.is_furniture = (
            element.parent.is_furniture or element.is_furniture and not is_wrapper
        )
        element.content_mark = max(element.content_mark, element.parent.content_mark)
        inherits_container = element.tag in INLINE_TAGS or element.tag in PARAGRAPH_TAGS
        element.container = element.parent.container if inherits_container else element


class _BlockParser(HTMLParser):
    """HTML parser that tracks open elements with browser-like leniency and splits text at block boundaries."""

    def __init__(self) -> None:
        super().__init__()
        self.elements = [_Element("")]
        self.blocks: list[_Block] = []
        self._current = self.elements[0]
        self._open = Counter()
        self._pieces: list[tuple[str, _Element]] = []
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            # Treat a single <br> as whitespace and two in a row as a paragraph break.
            if self._after_break:
                self.end_block()
            self.handle_data(" ")
            self._after_break = True
            return
        if (
            tag not in INLINE_TAGS
            and tag not in INVISIBLE_TAGS
            and not self._current.is_hidden
        ):
            self.end_block()
            self._close("p")
        if (
            tag == "a"
            or tag == self._current.tag
            and tag in ("li", "dd", "dt", "td", "th")
        ):
            self._close(tag)
        if tag not in VOID_TAGS:
            self._current = self._element(tag, dict(attrs))
            self.elements.append(self._current)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS and tag != "br" and not self._current.is_hidden:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._current.is_hidden:
            self._pieces.append((data, self._current))
            self._after_break &= data.isspace()

    def end_block(self) -> None:
        pieces, self._pieces = self._pieces, []
        words = "".join(text for text, _ in pieces).split()
        if words:
            n_link_words = sum(
                len(text.split()) for text, element in pieces if element.is_link
            )
            outermost = min(
                (element for text, element in pieces if text.strip()),
                key=lambda element: element.depth,
            )
            self.blocks.append(
                _Block(
                    " ".join(words),
                    len(words),
                    min(1.0, n_link_words / len(words)),
                    outermost,
                )
            )

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        remaining = self._open[tag] - 1
        while self._open[tag] > max(remaining, 0):
            self._open[self._current.tag] -= 1
            self._current = self._current.parent

    def _element(self, tag: str, attrs: dict) -> _Element:
        parent = self._current
        attr_text = " ".join(
            attrs.get(name) or "" for name in ("class", "id", "role", "itemprop")
        )
        words = (
            set()
            if tag in ("html", "body")
            else set(map(str.lower, _NAME_WORDS.findall(attr_text)))
        )
        is_hidden = (
            tag in INVISIBLE_TAGS
            or "hidden" in attrs
            or _HIDDEN_STYLE.search(attrs.get("style") or "")
        )
        return _Element(
            tag,
            parent,
            parent.depth + 1,
            is_hidden=parent.is_hidden or bool(is_hidden),
            is_link=parent.is_link or tag == "a" and "href" in attrs,
            is_furniture=tag in BOILERPLATE_TAGS or bool(words & BOILERPLATE_WORDS),
            content_mark=(
                2
                if tag == "article"
                else int(tag in CONTENT_TAGS or bool(words & CONTENT_WORDS))
            ),
            holds_title=tag in ("h1", "main"),
        )
