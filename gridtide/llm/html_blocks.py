"""HTML segmentation into leaf blocks: runs of text, each with its enclosing elements.

A tag path is stored as a bitmask, with one bit per tag and per category of class, id and role
keywords.
"""

import html
import re
from collections import Counter
from itertools import count
from typing import NamedTuple

# Elements that begin a new block.
_BLOCK_TAGS = (
    "address article aside blockquote body button caption center dd details dialog div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main "
    "menu nav ol p pre section summary table td th tr ul"
).split()

# Keywords in class, id and role attributes, grouped by the kind of element they indicate.
_CUE_WORDS = {
    ".content": "article content entry main post story",
    ".menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar",
    ".header": "header masthead topbar",
    ".footer": "colophon contentinfo copyright footer",
    ".sidebar": "aside complementary recommended related share sharing sidebar social widget",
    ".notice": "alert banner consent cookie cookies modal newsletter notice popup subscribe",
    ".advert": "ad ads adsense advert advertisement promo sponsor sponsored",
    ".comments": "comment comments discussion replies reply respond",
}

PATH_BITS = {name: 1 << bit for bit, name in enumerate([*_BLOCK_TAGS, *_CUE_WORDS])}


def path_mask(names: str) -> int:
    """Return the path bitmask for a space-separated list of tags and cues."""
    return sum(PATH_BITS[name] for name in names.split())


_CUE_BITS = {
    word: PATH_BITS[cue] for cue, words in _CUE_WORDS.items() for word in words.split()
}

# Layouts wrap whole pages in forms or classes such as "sidebar-left"; these tags clear those bits.
_RESET_MASKS = {
    "main": path_mask(f"form {' '.join(_CUE_WORDS)}"),
    "article": path_mask("form"),
}

# Elements without content, and elements whose content is not rendered as page text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INVISIBLE_TAGS = "script|style|title|noscript|template|textarea|select|iframe|svg"

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|({_INVISIBLE_TAGS})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_STATE_CLASS = re.compile(r"\b(?:has|no|with|tag|category)-[\w-]*")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    """A run of text and its position in the DOM.

    ``path`` is the bitmask of all enclosing elements, and ``leaf`` that of the innermost one.
    ``n_closed`` and ``n_opened`` count the levels up and down the tree from the previous block.
    ``element`` and ``parent`` are the ids of the innermost element and its parent.
    """

    text: str
    path: int
    leaf: int
    link_share: float
    n_closed: int
    n_opened: int
    element: int
    parent: int


class _Element(NamedTuple):
    tag: str
    path: int
    leaf: int
    is_hidden: bool
    numbers: tuple[int, int] = (0, 0)


def extract_leaf_blocks(page: str) -> list[Block]:
    """Return the visible blocks in document order, with entities decoded and whitespace collapsed.

    A line break ends a block. Unclosed elements end with their parent, unmatched end tags are
    ignored, and truncated pages are accepted.
    """
    parser = _BlockParser()
    parts = _MARKUP.split(page)
    parser.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser.blocks


class _BlockParser:
    """Parser that tracks open elements and buffers text until the current block ends."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack = [_Element("", 0, 0, False)]
        self._n_open = Counter()
        self._texts: list[str] = []
        self._serial = count(1)
        self._in_link, self._n_linked = False, 0
        self._last_depth = self._least_depth = 1

    def add_text(self, text: str) -> None:
        if not self._stack[-1].is_hidden:
            self._texts.append(_unescape(text) if "&" in text else text)
            if self._in_link:
                self._n_linked += len(self._texts[-1].strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.end_block()
            return
        tag_bit = PATH_BITS.get(tag, 0)
        if tag_bit:
            self.end_block()
            open_tag = self._stack[-1].tag
            if (
                open_tag == "p"
                or open_tag == tag
                and tag in ("li", "dd", "dt", "td", "th", "tr")
            ):
                self.close(open_tag)
        self._in_link |= tag == "a"
        cue_bits, is_hidden = (
            _parse_attributes(attributes) if attributes else (0, False)
        )
        parent = self._stack[-1]
        if tag_bit:
            path = parent.path & ~_RESET_MASKS.get(tag, 0) | tag_bit | cue_bits
            is_hidden |= parent.is_hidden
            element_ids = next(self._serial), parent.numbers[0]
            self._stack.append(
                _Element(tag, path, tag_bit | cue_bits, is_hidden, element_ids)
            )
        elif is_hidden or parent.is_hidden and parent.tag == tag:
            self._stack.append(parent._replace(tag=tag, is_hidden=True))
        else:
            return
        self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in PATH_BITS:
            self.end_block()
        self._in_link &= tag not in ("a", "li", "nav", "p")
        if self._n_open.get(tag):
            while (closed_tag := self._stack.pop().tag) != tag:
                self._n_open[closed_tag] -= 1
            self._n_open[tag] -= 1
            self._least_depth = min(self._least_depth, len(self._stack))

    def end_block(self) -> None:
        if not self._texts:
            return
        if text := " ".join("".join(self._texts).split()):
            element = self._stack[-1]
            depth = len(self._stack)
            min_depth = self._least_depth
            link_density = min(self._n_linked / len(text), 1.0)
            position = self._last_depth - min_depth, depth - min_depth, *element.numbers
            self.blocks.append(
                Block(text, element.path, element.leaf, link_density, *position)
            )
            self._last_depth = self._least_depth = depth
        self._texts, self._n_linked = [], 0


def _unescape(text: str) -> str:
    # Python cannot parse integers with thousands of digits, and they are not valid code points.
    return html.unescape(re.sub(r"&#[0-9]{600,};?", "�", text))


def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return an element's cue bitmask and whether it is hidden."""
    cue_bits, is_hidden = 0, False
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            for word in _WORD.findall(_STATE_CLASS.sub("", value)):
                cue_bits |= _CUE_BITS.get(word.lower(), 0)
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "")
        ):
            is_hidden = True
    return cue_bits, is_hidden
