"""Parse possibly malformed HTML into text blocks and compute their features."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import numpy as np

# Inline elements continue the current block. Any other tag ends it.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp"
    " rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose end tag may be omitted before another element of the same type.
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())
# Tags and class, id or role keywords that indicate boilerplate or article content.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select".split()
)
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright dialog footer header masthead menu"
    " modal nav navbar navigation newsletter notice pagination popup promo related replies reply"
    " search share sidebar social sponsor sponsored subscribe widget".split()
)
ARTICLE_NAMES = frozenset("article content entry main post story".split())
# Keywords indicating that a class describes a layout or topic, e.g. "has-sidebar" or "tag-social".
_QUALIFIERS = frozenset(("has", "with", "no"))
_TOPIC_PREFIXES = ("category-", "tag-")
# Keywords indicating that a header belongs to the article, e.g. "post-header".
_ARTICLE_HEADER_NAMES = frozenset(("article", "entry", "post", "story"))

FEATURES = (
    "in_furniture",
    "in_article",
    "beside_article",
    "is_heading",
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
)

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (script|style|title|textarea|noscript|template|svg|iframe)(?=[\s/>])
             [^>]*+(?:(?<=/)>|.*?(?:</\1\b[^>]*+>?|\Z))
           | (/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_LONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    in_furniture: bool
    # 2 inside <article>, 1 inside <main> or an element with an article keyword, otherwise 0.
    article_level: int
    is_heading: bool


class _Context(NamedTuple):
    tag: str = ""
    hidden: bool = False
    in_link: bool = False
    # Boilerplate tags and keywords from this element and its ancestors.
    marks: frozenset[str] = frozenset()
    in_furniture: bool = False
    article_level: int = 0
    is_heading: bool = False


def text_blocks(html: str | None) -> list[Block]:
    """Return visible text blocks in page order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parts = _MARKUP.split(html or "")
    parser.add_text(parts[0])
    for closing, tag, attributes, text in zip(
        *(parts[group::5] for group in range(2, 6))
    ):
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        parser.add_text(text)
    parser.end_block()
    return parser.blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """Build the ``FEATURES`` matrix for a page's blocks, zero-padding missing neighbours."""
    padded = np.zeros((len(blocks) + 2, 5))
    if blocks:
        padded[1:-1] = [block[1:] for block in blocks]
    _, _, in_boilerplate, level, is_heading = padded[1:-1].T
    max_level = level[in_boilerplate == 0].max(initial=0)
    article_flags = (level > 0) & (level >= max_level), level < max_level
    return np.column_stack(
        [
            in_boilerplate,
            *article_flags,
            is_heading,
            padded[1:-1, :2],
            padded[:-2, :2],
            padded[2:, :2],
        ]
    )


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack, self._open = [_Context()], Counter()
        self._texts: list[str] = []
        self._linked, self._context = 0, None

    def open(self, tag: str, attributes: str) -> None:
        if tag not in INLINE_TAGS:
            self.end_block()
            self.close("p")
        if tag == "br":
            self._texts.append(" ")
        if tag in IMPLICITLY_CLOSED_TAGS and self._stack[-1].tag == tag:
            self.close(tag)
        if tag not in VOID_TAGS:
            self._stack.append(_child_context(self._stack[-1], tag, attributes))
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self.end_block()
        closed_tag = None
        while closed_tag != tag and self._open[tag]:
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1

    def add_text(self, text: str) -> None:
        context = self._stack[-1]
        if not text or context.hidden:
            return
        if "&" in text:
            text = unescape(_LONG_REFERENCE.sub(r"&#\1", text))
        if not text.isspace():
            if self._context and self._context.in_furniture != context.in_furniture:
                self.end_block()
            self._context = context
        self._texts.append(text)
        if context.in_link:
            self._linked += len(text.split())

    def end_block(self) -> None:
        if not self._texts:
            return
        if words := "".join(self._texts).split():
            density = min(self._linked / len(words), 1.0)
            self.blocks.append(
                Block(" ".join(words), len(words), density, *self._context[4:])
            )
        self._texts, self._linked, self._context = [], 0, None


def _is_taxonomy_class(class_name: str, tag: str, attribute_value: str) -> bool:
    """Check whether a class only names a post's category or tag."""
    return class_name.startswith(_TOPIC_PREFIXES) and (
        tag == "article" or "post" in attribute_value
    )


def _child_context(parent: _Context, tag: str, attributes: str) -> _Context:
    """Derive an element's context from its tag, attributes and parent context."""
    hidden, keywords = False, set()
    for name, value in _ATTRIBUTE.findall(attributes) if attributes else ():
        name = name.lower()
        if name == "hidden" or name == "style" and _INVISIBLE.search(value):
            hidden = True
        # Skip html, body and main, whose keywords describe the page layout (e.g. having a sidebar).
        elif name in ("class", "id", "role") and tag not in ("html", "body", "main"):
            for token in value.strip("\"'").split():
                parts = [part.lower() for part in _NAME_PART.findall(token)]
                if _QUALIFIERS.isdisjoint(parts) and not _is_taxonomy_class(
                    token, tag, value
                ):
                    keywords.update(parts)
    markers = keywords & BOILERPLATE_NAMES | (
        {tag} if tag in BOILERPLATE_TAGS else set()
    )
    if parent.article_level == 2 or not keywords.isdisjoint(_ARTICLE_HEADER_NAMES):
        # An article's header contains its headline, so it is not boilerplate.
        markers.discard("header")
    if tag != "main":
        # Some sites wrap the whole page in a form, so articles do not inherit that marker.
        markers |= parent.marks - {"form"} if tag == "article" else parent.marks
    level = (
        2
        if tag == "article"
        else int(tag == "main" or not keywords.isdisjoint(ARTICLE_NAMES))
    )
    return _Context(
        tag,
        parent.hidden or hidden,
        parent.in_link or tag == "a",
        frozenset(markers),
        bool(markers),
        max(parent.article_level, level),
        parent.is_heading or tag in ("h1", "h2", "h3", "h4", "h5", "h6"),
    )
