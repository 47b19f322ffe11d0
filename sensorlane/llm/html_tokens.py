"""HTML tokenizer that splits a page into opening tags, closing tags and text blocks.

Each token is a hash that includes its DOM path, so the same tag in different roles yields different tokens. Malformed
markup is tolerated: tags are closed roughly where a browser would close them, and unmatched closing tags are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh64_intdigest

# HTML tags grouped by category.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr picture q "
    "rp rt ruby s samp select small source span strike strong sub sup svg time tt u var wbr".split()
)
_CHILDLESS_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg video".split()
)
# Maps each tag to the open tags that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related share sidebar social sponsor sponsored subscribe".split()
)
# Class names with these prefixes describe a layout or topic (e.g. "has-sidebar") and do not indicate boilerplate.
_MODIFIER_CLASS_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(iframe|noscript|script|style|template|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile("[a-z]+")
# Python rejects integer strings with thousands of digits. Truncating to eight is safe, as that already exceeds Unicode.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning blocks ``start`` to ``end`` (exclusive). ``role`` is the token of its opening tag."""

    tag: str
    role: int
    start: int
    end: int = 0
    is_furniture: bool = False
    in_article: bool = False
    container: int = (
        0  # role of the nearest element (self or ancestor) whose tag is not in _PROSE_TAGS
    )


@dataclass(slots=True)
class Block:
    token: int
    text: str
    unlinked_chars: int
    element: Element


@dataclass(slots=True)
class Page:
    tokens: list[int] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)


def hash_token(text: str, role: int = 0) -> int:
    """Return a hash of ``text``, seeded with ``role``, that fits in a bigint."""
    return xxh64_intdigest(text.encode(errors="replace"), role) >> 1


def tokenize_page(html: str) -> Page:
    """Tokenize ``html``, skipping text inside boilerplate elements such as menus."""
    parser, position = _PageParser(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            parser.text(html[position : markup.start()])
        position = markup.end()
        _, closing, tag, attributes = markup.groups()
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes.lower())
    parser.text(html[position:])
    return parser.finish()


class _PageParser:
    def __init__(self):
        self._page = Page(elements=[Element("", 0, 0)])
        self._stack = self._page.elements[:]
        self._open = Counter()
        self._pieces = []
        self._linked_chars = 0
        self._in_link = False

    def text(self, raw: str) -> None:
        if not self._stack[-1].is_furniture:
            self._pieces.append(
                unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
            )
            self._linked_chars += self._in_link * len(self._pieces[-1])

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.text(" ")
        elif tag not in _INLINE_TAGS:
            self._end_block()
            while self._stack[-1].tag == "p" or self._stack[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
        self._in_link |= tag == "a"
        parent = self._stack[-1]
        is_plain_inline = tag in _INLINE_TAGS and not self._open[tag]
        if (
            tag in _CHILDLESS_TAGS
            or (is_plain_inline and parent.is_furniture)
            or _is_self_closing(attributes)
        ):
            return
        name, has_boilerplate_attrs = (
            _parse_attributes(tag, attributes) if attributes else ("", False)
        )
        is_boilerplate = (
            has_boilerplate_attrs
            or tag in _BOILERPLATE_TAGS
            or (tag == "header" and not parent.in_article)
        )
        if is_plain_inline and not is_boilerplate:
            return

        # Some sites wrap the whole page in a form, or name a wrapper after its sidebar.
        is_content = tag == "main" or (
            tag == "article" and self._open["form"] and not self._open["aside"]
        )
        element = Element(
            tag, hash_token(f"<{tag} {name}", parent.role), len(self._page.blocks)
        )
        element.is_furniture = is_boilerplate or (
            parent.is_furniture and not is_content
        )
        element.in_article = parent.in_article or tag in ("article", "main")
        element.container = parent.container if tag in _PROSE_TAGS else element.role
        self._stack.append(element)
        self._open[tag] += 1
        self._page.elements.append(element)
        self._page.tokens.append(element.role)

    def close(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag in _HEADING_TAGS and self._stack[-1].tag in _HEADING_TAGS:
            tag = self._stack[-1].tag
        if tag not in _INLINE_TAGS:
            self._end_block()
        if self._open[tag]:
            while self._pop() != tag:
                pass

    def finish(self) -> Page:
        while self._open["svg"]:
            self._pop()
        self._end_block()
        while len(self._stack) > 1:
            self._pop()
        self._stack[0].end = len(self._page.blocks)
        return self._page

    def _pop(self) -> str:
        element = self._stack.pop()
        element.end = len(self._page.blocks)
        self._open[element.tag] -= 1
        self._page.tokens.append(element.role ^ 1)
        return element.tag

    def _end_block(self) -> None:
        if self._open["svg"]:
            return
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element = self._stack[-1]
            block = Block(
                hash_token(f" {text}", element.role),
                text,
                max(len(text) - self._linked_chars, 0),
                element,
            )
            self._page.blocks.append(block)
            self._page.tokens.append(block.token)
        self._pieces, self._linked_chars = [], 0


def _is_self_closing(attributes: str) -> bool:
    return attributes == "/" or attributes.endswith((" /", '"/', "'/"))


def _parse_attributes(tag: str, attributes: str) -> tuple[str, bool]:
    """Return the element's name, stripped of page-specific numbers, and whether it is hidden or boilerplate."""
    values = {key: value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)}
    names = " ".join(values.get(key, "") for key in ("class", "id", "role")).split()
    words = (
        word
        for name in names
        if not name.startswith(_MODIFIER_CLASS_PREFIXES)
        for word in _NAME_WORD.findall(name)
    )
    # <article> and <main> need an exact name match to count as boilerplate: "comment", but not "comments-open".
    words = names if tag in ("article", "main") else words
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    name = re.sub(r"[-_]\d+|\d{3,}", "", names[0]) if names else ""
    return name, is_hidden or not _BOILERPLATE_NAMES.isdisjoint(words)
