"""Parse HTML pages into text blocks, each annotated with a summary of its ancestor elements."""

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from itertools import batched, takewhile
from typing import NamedTuple

PATH_BITS = 192

# Tag names, grouped by how they are rendered.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio canvas iframe noframes noscript object svg template video".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_CONTROL_TAGS = frozenset("button label select".split())
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "head": ("body",),
    "li": ("li",),
    "option": ("option",),
    "td": ("td", "th", "tr"),
    "th": ("td", "th", "tr"),
    "tr": ("tr",),
}

# Tag names and class, id or role tokens that mark an element as content or boilerplate.
CONTENT_CUES = tuple("<article> <main> article content entry main post story".split())
BOILERPLATE_CUES = tuple(
    "<aside> <button> <dialog> <footer> <form> <header> <nav> <select> ad ads advert "
    "advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu nav navbar navigation newsletter "
    "notice popup promo related replies share sidebar social sponsor sponsored subscribe "
    "widget".split()
)
# Tokens after these words describe an element's contents or topic rather than its purpose,
# as in "has-sidebar" or "tag-ads".
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
_COMMON_ELEMENTS = tuple(
    "<blockquote> <body> <dd> <div> <dl> <dt> <figcaption> <figure> <h1> <h2> <h3> <h4> <html> "
    "<li> <ol> <p> <pre> <section> <table> <tbody> <td> <th> <tr> <ul>".split()
)
_RESERVED_TOKEN_BITS = {
    token: bit
    for bit, token in enumerate((*CONTENT_CUES, *BOILERPLATE_CUES, *_COMMON_ELEMENTS))
}

# Unterminated markup still matches, up to the end of the page if needed, to avoid backtracking.
_MARKUP_RE = re.compile(
    r"""<(?:
        (script|style|textarea|title)(?=[\s/>]) .*? (?:</\1(?=[\s/>])[^>]*>?|\Z)
      | (/?) ([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)? )*+) >?
      | !(?=--) .*? (?:-->|\Z)
      | [!?/] [^>]* >?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"?|'[^']*'?|\S*))?""")
# Out-of-range or zero-padded character references, which may have too many digits to convert.
_OVERLONG_CHAR_REF_RE = re.compile(r"&#0*+(\d{8})\d*|&#0+(?=\d)", re.ASCII)
_NAME_PART_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def encode_path(*tokens: str) -> int:
    """Encode tokens as a bitmask. Cues and common elements have reserved bits; others are hashed."""
    path = 0
    num_hash_buckets = PATH_BITS - len(_RESERVED_TOKEN_BITS)
    for token in tokens:
        path |= 1 << _RESERVED_TOKEN_BITS.get(
            token,
            len(_RESERVED_TOKEN_BITS) + zlib.crc32(token.encode()) % num_hash_buckets,
        )
    return path


CONTENT = encode_path(*CONTENT_CUES)
FURNITURE = encode_path(*BOILERPLATE_CUES)
_ARTICLE_MASK = encode_path("<article>", "article", "entry", "post", "story")
_HEADER_MASK = encode_path("<header>", "header")
_MAIN = encode_path("<main>")
_FORM = encode_path("<form>")


class Block(NamedTuple):
    """A run of text between two block-level boundaries.

    Attributes:
        path: ``encode_path`` bitmask of the tags, classes, ids and roles of block-level ancestors.
        depth: the number of block-level ancestors.
        shared: the number of those ancestors shared with the previous block.
        link_share: the fraction of the block's characters that are inside links.
    """

    text: str
    path: int
    depth: int
    shared: int
    link_share: float


class _Element(NamedTuple):
    tag: str
    block_tag: str
    path: int
    depth: int
    unseen: bool


class BlockParser:
    """A reusable HTML block parser that runs in linear time, even on malformed pages."""

    def __init__(self) -> None:
        self._described = lru_cache(4_096)(_parse_element)

    def read(self, html: str) -> list[Block]:
        """Return a page's non-empty blocks, with entities decoded and whitespace collapsed."""
        state, (leading_text, *parts) = _PageState(), _MARKUP_RE.split(html)
        state.add_text(leading_text.removeprefix("\N{BYTE ORDER MARK}"))
        for _, is_end_tag, tag, attributes, text in batched(parts, 5):
            if is_end_tag:
                state.end(tag.lower())
            elif tag:
                state.start(tag := tag.lower(), *self._described(tag, attributes))
                if tag in _HIDDEN_TAGS and attributes.endswith("/"):
                    state.end(tag)
            if text:
                state.add_text(text)
        state.end_block()
        return state.blocks


def _parse_element(tag: str, attributes: str) -> tuple[int, bool]:
    """Return an element's own path bits and whether it is hidden."""
    attrs = {name.lower(): value for name, value in _ATTRIBUTE_RE.findall(attributes)}
    # Skip <html> and <body>, whose classes describe the whole page.
    semantic_attrs = () if tag in ("html", "body") else ("class", "id", "role")
    names = " ".join(attrs.get(attribute, "") for attribute in semantic_attrs).split()
    element_bits = encode_path(
        f"<{tag}>",
        *(token for name in names for token in _extract_semantic_tokens(name)),
    )
    is_main = attrs.get("role", "").strip("\"'").lower() == "main"
    is_hidden = (
        tag in _HIDDEN_TAGS
        or "hidden" in attrs
        or _HIDDEN_STYLE_RE.search(attrs.get("style", ""))
    )
    return element_bits | _MAIN if is_main else element_bits, bool(is_hidden)


def _extract_semantic_tokens(name: str) -> Iterator[str]:
    """Split a class, id or role into lowercase tokens, stopping at the first modifier word."""
    return takewhile(
        lambda word: word not in _MODIFIER_WORDS,
        map(str.lower, _NAME_PART_RE.findall(name)),
    )


def _get_inherited_path(parent_path: int, tag: str, element_bits: int) -> int:
    """Return the path bits an element inherits, excluding cues from page layout wrappers.

    Ancestors of the main element are not boilerplate, and neither is a form wrapping an article.
    """
    if element_bits & _MAIN:
        return parent_path & ~FURNITURE
    return parent_path & ~_FORM if tag == "article" else parent_path


class _PageState:
    """Parser state for one page: completed blocks, buffered text and the stack of open elements."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack = [_Element("", "", 0, 0, False)]
        self._open: defaultdict[str, int] = defaultdict(int)
        self._pieces: list[str] = []
        self._linked = self._shared = 0

    def start(self, tag: str, element_bits: int, is_hidden: bool) -> None:
        is_block = tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS
        if is_block and not self._stack[-1].unseen:
            self.end_block()
        if tag in _VOID_TAGS:
            return
        while is_block and self._ends_open_block(tag):
            self.end(self._stack[-1].block_tag)
        _, block_tag, path, depth, is_parent_hidden = self._stack[-1]
        if is_block:
            # A header inside an article holds its headline, so it is not page boilerplate.
            element_bits &= (
                ~_HEADER_MASK if (path | element_bits) & _ARTICLE_MASK else element_bits
            )
            path = _get_inherited_path(path, tag, element_bits) | element_bits
            depth = depth + 1
        block_tag = block_tag if tag in _INLINE_TAGS else tag
        self._stack.append(
            _Element(tag, block_tag, path, depth, is_hidden or is_parent_hidden)
        )
        self._open[tag] += 1

    def end(self, tag: str) -> None:
        while self._open[tag]:
            parent, element = self._stack[-2:]
            if element.depth > parent.depth and not element.unseen:
                self.end_block()
                self._shared = min(self._shared, parent.depth)
            self._open[self._stack.pop().tag] -= 1
            if element.tag == tag:
                break

    def add_text(self, text: str) -> None:
        if not self._stack[-1].unseen:
            if "&" in text:
                text = unescape(_OVERLONG_CHAR_REF_RE.sub(r"&#\1", text))
            self._pieces.append(text)
            self._linked += len(text) if self._open["a"] else 0

    def end_block(self) -> None:
        if not self._pieces:
            return
        parent = self._stack[-1]
        raw_text = "".join(self._pieces)
        if text := " ".join(raw_text.split()):
            link_share = self._linked / len(raw_text)
            self.blocks.append(
                Block(text, parent.path, parent.depth, self._shared, link_share)
            )
            self._shared = parent.depth
        self._pieces, self._linked = [], 0

    def _ends_open_block(self, tag: str) -> bool:
        block_tag = self._stack[-1].block_tag
        return (
            block_tag == "p"
            and tag not in _CONTROL_TAGS
            or tag in _IMPLICITLY_CLOSED_BY.get(block_tag, ())
        )


def get_markup_labels(blocks: list[Block]) -> list[bool] | None:
    """Return whether the markup labels each block as content, or None if no block is content."""
    labels = [
        bool(block.path & CONTENT) and not block.path & FURNITURE for block in blocks
    ]
    return labels if any(labels) else None
