"""Parse an HTML page into a tree of block elements with visible text nodes as leaves.

The parser accepts any input, runs in linear time and does not use recursion.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<closes>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
         (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{99,};?")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# HTML elements grouped by how their content is rendered.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre search section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_LINE_BREAK_TAGS = frozenset({"br", "hr"})
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_IMPLIED_TAGS = frozenset({"html", "head", "body"})
# Elements implicitly closed by each start tag, innermost first. Every block also closes a paragraph.
_AUTO_CLOSE_RULES = {
    "li": ("li",),
    "dt": ("dd", "dt"),
    "dd": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, and keywords in a class, id or role, that identify boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alertdialog banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disqus foot footer gdpr header masthead menu menubar modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply respond share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# A header with one of these keywords is part of the article rather than boilerplate.
_ARTICLE_WORDS = frozenset({"article", "entry", "post", "story"})


@dataclass(slots=True, eq=False)
class Node:
    """A block element, or a text node with an empty ``tag``. Counts include descendants."""

    tag: str
    parent: "Node | None"
    classes: str = ""
    is_furniture: bool = False
    text: str = ""
    children: list["Node"] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0


class _OpenElement(NamedTuple):
    """A parser stack entry: an open tag, its nearest block and whether its text is suppressed."""

    tag: str
    block: Node
    is_muted: bool


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE.findall(raw_attributes)
    }


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )


def _find_boilerplate_markers(tag: str, attributes: dict[str, str]) -> set[str]:
    names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    words = {part.lower() for part in _NAME_PART.findall(names)}
    markers = (words & _BOILERPLATE_WORDS) | ({tag} & _BOILERPLATE_TAGS)
    return markers - {"header"} if words & _ARTICLE_WORDS else markers


class _TreeBuilder:
    def __init__(self):
        self.body = Node("body", None)
        self._stack = [_OpenElement("body", self.body, False)]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._tags = self._link_tags = self._link_chars = 0

    def start(self, tag: str, raw_attributes: str) -> None:
        is_self_closing = (
            raw_attributes.endswith("/") and tag != "a" and tag not in _BLOCK_TAGS
        )
        if is_self_closing or tag in _VOID_TAGS or tag in _LINE_BREAK_TAGS:
            self._tags += 1
            if tag in _LINE_BREAK_TAGS:
                self.end_run()
            return
        attributes = _parse_attributes(raw_attributes) if raw_attributes else {}
        markers = (
            _find_boilerplate_markers(tag, attributes)
            if raw_attributes
            else {tag} & _BOILERPLATE_TAGS
        )
        if self._open["article"] or self._open["main"] or tag in _HEADING_TAGS:
            markers.discard("header")
        if self._open["pre"] or self._open["code"]:
            markers.clear()
        suppress_text = tag in _NON_CONTENT_TAGS or bool(
            attributes and _is_hidden(attributes)
        )
        if tag in _BLOCK_TAGS:
            block = self._start_block(tag, attributes.get("class", ""), bool(markers))
        else:
            if tag == "a":
                self.end("a")
                self._link_tags += "href" in attributes
            self._tags += 1
            block = self._stack[-1].block
            suppress_text = suppress_text or bool(markers)
        self._stack.append(
            _OpenElement(tag, block, suppress_text or self._stack[-1].is_muted)
        )
        self._open[tag] += 1

    def _start_block(self, tag: str, classes: str, is_boilerplate: bool) -> Node:
        self.end_run()
        for tag_to_close in ("p", *_AUTO_CLOSE_RULES.get(tag, ())):
            if self._stack[-1].block.tag == tag_to_close:
                self.end(tag_to_close)
        block = Node(tag, self._stack[-1].block, classes, is_boilerplate)
        block.parent.children.append(block)
        return block

    def end(self, tag: str) -> None:
        """Close the innermost open ``tag``. An inline end tag never crosses a block boundary."""
        if tag in _BLOCK_TAGS or tag in _LINE_BREAK_TAGS:
            self.end_run()
        remaining = self._open[tag] - 1
        while 0 <= remaining < self._open[tag]:
            if tag not in _BLOCK_TAGS and self._stack[-1].tag in _BLOCK_TAGS:
                return
            self._open[self._stack.pop().tag] -= 1

    def text(self, raw_text: str) -> None:
        if raw_text and not self._stack[-1].is_muted:
            self._parts.append(_decode_char_refs(raw_text))
            self._link_chars += len(self._parts[-1].strip()) if self._open["a"] else 0

    def end_run(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            node = Node(
                "", self._stack[-1].block, text=text, chars=len(text), tags=self._tags
            )
            node.link_chars, node.link_tags = (
                min(self._link_chars, len(text)),
                self._link_tags,
            )
            node.parent.children.append(node)
        self._parts.clear()
        self._tags = self._link_tags = self._link_chars = 0


def _decode_char_refs(raw_text: str) -> str:
    """Decode character references, replacing numeric ones too long for ``int`` with U+FFFD."""
    return html.unescape(_OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", raw_text))


def parse_page(page: str) -> Node:
    """Return the page's body node, omitting text in scripts, styles, controls and hidden elements."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(page, position):
        builder.text(page[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if not tag or tag in _IMPLIED_TAGS:
            continue
        if markup["closes"]:
            builder.end(tag)
        elif tag not in _RAW_TEXT_TAGS:
            builder.start(tag, markup["attributes"])
        elif not markup["attributes"].endswith("/"):
            end_tag = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(
                page, position
            )
            position = end_tag.start() if end_tag else len(page)
    builder.text(page[position:])
    builder.end_run()
    return builder.body
