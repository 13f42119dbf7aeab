"""Parse HTML into a tree of block-level nodes, with browser-like tolerance for malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

# Keywords in a tag name, class, id or role that hint at an element's purpose.
HINT_WORDS = {
    "menu": "nav navbar navigation menu menubar breadcrumb crumb pagination pager toolbar toc skip links",
    "header": "header masthead topbar hdr logo branding",
    "footer": "footer foot ftr copyright colophon legal contentinfo",
    "sidebar": "aside sidebar side rail widget complementary related recommended popular trending teaser",
    "notice": "notice cookie consent gdpr privacy alert modal popup dialog overlay disclaimer paywall notification",
    "advert": "ad adv advert advertisement advertising adsbygoogle adslot sponsor sponsored promo promotion banner",
    "form": "form fieldset newsletter subscribe signup login search",
    "comment": "comment commentlist reply replies respond response discussion thread feedback",
    "extra": "share sharing social tag byline meta bio",
    "content": "main content body text page",
    "article": "article post entry story prose",
}
HINTS = {name: 1 << index for index, name in enumerate(HINT_WORDS)}
MAIN_HINTS = HINTS["content"] | HINTS["article"]
BOILERPLATE_HINTS = sum(HINTS.values()) - MAIN_HINTS

# Block-level tags grouped by kind. Text between blocks becomes a node of kind "text".
KIND_TAGS = {
    "text": "",
    "paragraph": "p pre blockquote figcaption caption address summary",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6 legend",
    "item": "li dt dd",
    "list": "ul ol dl menu",
    "cell": "td th",
    "table": "table thead tbody tfoot tr",
    "article": "article main",
    "box": "div section header footer nav aside form fieldset figure details dialog center hgroup",
}
KINDS = {name: index for index, name in enumerate(KIND_TAGS)}

_HINT_BY_WORD = {
    word: HINTS[name] for name, words in HINT_WORDS.items() for word in words.split()
}
_KIND_BY_TAG = {
    tag: KINDS[name] for name, tags in KIND_TAGS.items() for tag in tags.split()
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CONTROL_TAGS = frozenset("button input select".split())
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Open elements that each start tag implicitly closes, innermost first, in addition to an open <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# As in browsers, elements nested beyond this depth are flattened into siblings.
_MAX_DEPTH = 256

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|iframe|noembed|noframes)(?![\w-]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
        | [!?][^>]*>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Node:
    """A block element, or a run of text between blocks. Only leaves have `text`.

    `parent` and `end` are indices into the page's node list; `end` is the exclusive end of the subtree.
    """

    tag: str
    kind: int
    hints: int
    signature: str
    parent: int
    depth: int
    end: int
    unread: bool = False
    text: str = ""
    link_chars: int = 0
    controls: int = 0


def parse(html: str) -> list[Node]:
    """Parse a page into a list of nodes in document order, starting with the root.

    Character references are decoded and whitespace is collapsed. Comments, scripts, styles, the
    title, form controls and hidden elements yield no text. Missing and unmatched end tags are tolerated.
    """
    builder, position = _TreeBuilder(), 0
    for markup in _MARKUP.finditer(html):
        start, end = markup.span()
        if start > position:
            builder.add_text(html[position:start])
        position = end
        _, is_end_tag, tag, attributes = markup.groups()
        if is_end_tag:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.add_text(html[position:])
    builder.close("")
    return builder.nodes


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node("", KINDS["box"], 0, "", 0, 0, 1)]
        self._stack = [0]
        self._open_tags = Counter([""])
        # Count open same-tag elements nested in each inline node, so that their end tags do not close it.
        self._namesakes: Counter[int] = Counter()
        self._run: list[str] = []
        self._link_chars = 0
        self._link_depth = 0

    def add_text(self, text: str) -> None:
        self._run.append(text)
        if self._link_depth:
            self._link_chars += len(text)

    def open(self, tag: str, attributes: str) -> None:
        current = self.nodes[self._stack[-1]]
        current.controls += tag in _CONTROL_TAGS
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag in _SKIPPED_TAGS):
            if tag in ("br", "hr"):
                self._run.append(" ")
            return
        hints, signature, is_hidden = _describe_element(tag, attributes)
        if tag in _KIND_BY_TAG:
            for implied_end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self.nodes[self._stack[-1]].tag == implied_end_tag:
                    self._pop()
            self._push(tag, hints, signature, is_hidden)
        elif tag not in ("html", "head", "body"):
            # Within running text, only an advert hint creates a separate node; in containers, any boilerplate hint does.
            boilerplate_mask = (
                BOILERPLATE_HINTS
                if current.kind in (KINDS["box"], KINDS["article"])
                else HINTS["advert"]
            )
            if is_hidden or hints & boilerplate_mask or tag in _SKIPPED_TAGS:
                self._push(tag, hints, signature, is_hidden or tag in _SKIPPED_TAGS)
            elif tag == current.tag and tag != "a" and not attributes.endswith("/"):
                self._namesakes[self._stack[-1]] += 1
        if tag == "a":
            self._link_depth = len(self._stack)

    def close(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        node_idx = self._stack[-1]
        if self._namesakes.get(node_idx) and self.nodes[node_idx].tag == tag:
            self._namesakes[node_idx] -= 1
        elif self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def _push(self, tag: str, hints: int, signature: str, skip_text: bool) -> None:
        if len(self._stack) > _MAX_DEPTH:
            self._pop()
        self._end_run(closing=False)
        parent_idx = self._stack[-1]
        node_idx = len(self.nodes)
        kind = _KIND_BY_TAG.get(tag, KINDS["box"])
        skip_text = skip_text or self.nodes[parent_idx].unread
        self.nodes.append(
            Node(
                tag,
                kind,
                hints,
                signature,
                parent_idx,
                len(self._stack),
                node_idx + 1,
                skip_text,
            )
        )
        self._stack.append(node_idx)
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        self._end_run(closing=True)
        node = self.nodes[self._stack.pop()]
        node.end = len(self.nodes)
        self._open_tags[node.tag] -= 1
        if self._link_depth > len(self._stack):
            self._link_depth = 0
        return node.tag

    def _end_run(self, closing: bool) -> None:
        if not self._run:
            return
        node_idx = self._stack[-1]
        text = " ".join("".join(map(_decode_char_refs, self._run)).split())
        node = self.nodes[node_idx]
        if text and not node.unread:
            if not closing or node_idx != len(self.nodes) - 1:
                node = Node(
                    "",
                    KINDS["text"],
                    0,
                    "",
                    node_idx,
                    len(self._stack),
                    len(self.nodes) + 1,
                )
                self.nodes.append(node)
            node.text, node.link_chars = text, min(self._link_chars, len(text))
        self._run, self._link_chars = [], 0


def _decode_char_refs(text: str) -> str:
    """Decode character references, replacing oversized numeric ones with U+FFFD to avoid Python's integer digit limit."""
    return unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text)) if "&" in text else text


@lru_cache(maxsize=1024)
def _describe_element(tag: str, attributes: str) -> tuple[int, str, bool]:
    """Return an element's hint bitmask, its tag-and-class signature, and whether it is hidden."""
    attr_values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    hints = 0
    for word in _NAME_WORD.findall(
        " ".join(
            [tag, *(attr_values.get(name, "") for name in ("class", "id", "role"))]
        )
    ):
        hints |= _HINT_BY_WORD.get(word.lower()) or _HINT_BY_WORD.get(
            word.lower().removesuffix("s"), 0
        )
    is_hidden = "hidden" in attr_values or bool(
        _HIDDEN_STYLE.search(attr_values.get("style", ""))
    )
    return hints, f"{tag} {attr_values.get('class', '')}", is_hidden
