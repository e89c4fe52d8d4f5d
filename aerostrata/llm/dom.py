"""Parse HTML into a tree of block elements, with each run of inline text as a leaf."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

TEXT_TAG = "#text"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block elements, split into prose tags and page layout tags.
PROSE_TAGS = HEADINGS | frozenset(
    "p pre blockquote address ul ol li dl dt dd table caption thead tbody tfoot tr td th figure"
    " figcaption details summary hgroup".split()
)
_LAYOUT_TAGS = frozenset(
    "div section article main center header footer nav aside menu form fieldset dialog".split()
)
# Elements whose content is not rendered as text.
_OPAQUE_TAGS = frozenset(
    "script style title noscript template iframe object svg canvas video audio textarea select"
    " button".split()
)
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# As in browsers, elements nested deeper than this are flattened. Their text is kept.
_MAX_DEPTH = 100

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?"""
    r"""|(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in _OPAQUE_TAGS
}
_STRIP_DIGITS = str.maketrans("", "", "0123456789")


class Node:
    """An element or text node.

    ``names`` holds its classes, id and role; ``label`` combines the tag with the first of them.

    Counts cover the whole subtree. ``shape`` hashes the subtree's labels, and ``content`` hashes
    its labels and texts. Both hashes are only stable within a single process.
    """

    __slots__ = (
        *("tag", "names", "label", "parent", "children", "text"),
        *("size", "chars", "link_chars", "links", "shape", "content"),
    )

    def __init__(
        self, tag: str, parent: "Node | None", names: tuple = (), text: str = ""
    ):
        self.tag = tag
        self.parent = parent
        self.names = names
        self.text = text
        self.children = []
        self.label = f"{tag}.{names[0].translate(_STRIP_DIGITS)}" if names else tag
        self.size = 1
        self.chars = len(text)
        self.link_chars = 0
        self.links = 0
        self.shape, self.content = hash(self.label), hash((self.label, text))

    def adopt(self, child: "Node") -> None:
        """Append a fully built child and update this node's counts and hashes."""
        self.children.append(child)
        self.size += child.size
        self.chars += child.chars
        self.link_chars += child.link_chars
        self.links += child.links
        self.shape = hash((self.shape, child.shape))
        self.content = hash((self.content, child.content))

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)

    def ancestors(self) -> Iterator["Node"]:
        """Yield this node's ancestors, nearest first."""
        node = self
        while node := node.parent:
            yield node


def parse_html(html: str) -> Node:
    """Parse a page into a tree, tolerating malformed HTML. The root's ``text`` is the page title.

    Character references are decoded, whitespace is collapsed, and elements that are hidden or
    contain no text are omitted.
    """
    builder = _TreeBuilder()
    pos = 0
    unclosed_tags = set()
    while match := _MARKUP_PATTERN.search(html, pos):
        if match.start() > pos:
            builder.add_text(html[pos : match.start()])
        pos = match.end()
        is_end_tag, tag, attributes = match.groups("")
        tag = tag.lower()
        if is_end_tag:
            builder.end(tag)
        elif tag not in _OPAQUE_TAGS:
            builder.start(tag, attributes)
        elif tag not in unclosed_tags and not attributes.endswith("/"):
            if end_match := _END_TAG_PATTERNS[tag].search(html, pos):
                if tag == "title":
                    builder.root.text = _collapse_whitespace(
                        unescape(html[pos : end_match.start()])
                    )
                pos = end_match.end()
            elif tag in ("script", "style"):
                pos = len(html)
            else:
                unclosed_tags.add(tag)
    builder.add_text(html[pos:])
    return builder.finish()


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = Node("body", None)
        self._open = [self.root]
        self._flattened: Counter[str] = Counter()
        self._hidden_blocks: set[Node] = set()
        self._hidden_inline = ""
        self._parts: list[str] = []
        self._in_link = False
        self._link_chars = 0
        self._links = 0

    def add_text(self, text: str) -> None:
        if not self._hidden_inline:
            self._parts.append(text := unescape(text))
            if self._in_link:
                self._link_chars += len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
            self._links += self._in_link
        elif tag in ("br", "hr"):
            self._end_text()
        elif _is_block(tag):
            self._start_block(tag, *_parse_attributes(attributes))
        elif tag == "span" and _parse_attributes(attributes)[1]:
            self._hidden_inline = tag

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag == self._hidden_inline:
            self._hidden_inline = ""
        elif _is_block(tag):
            self._end_text()
            if self._flattened.get(tag):
                self._flattened[tag] -= 1
            elif self._open[-1].tag == tag or any(
                node.tag == tag for node in self._open
            ):
                while self._close() != tag:
                    pass

    def finish(self) -> Node:
        self._end_text()
        while len(self._open) > 1:
            self._close()
        return self.root

    def _start_block(self, tag: str, names: tuple, is_hidden: bool) -> None:
        self._end_text()
        implied_ends = _IMPLIED_END_TAGS.get(tag, ())
        while (
            (open_tag := self._open[-1].tag) == "p"
            or open_tag in HEADINGS
            or open_tag in implied_ends
        ):
            self._close()
        if len(self._open) >= _MAX_DEPTH:
            self._flattened[tag] += 1
            return
        self._open.append(Node(tag, self._open[-1], names))
        if is_hidden:
            self._hidden_blocks.add(self._open[-1])

    def _close(self) -> str:
        node = self._open.pop()
        if node.chars and node not in self._hidden_blocks:
            node.parent.adopt(node)
        # An unclosed link ends with the element in which it was opened.
        self._in_link = self._in_link and not node.links
        return node.tag

    def _end_text(self) -> None:
        if self._parts and (text := _collapse_whitespace("".join(self._parts))):
            leaf = Node(TEXT_TAG, self._open[-1], text=text)
            leaf.link_chars, leaf.links = min(self._link_chars, len(text)), self._links
            leaf.parent.adopt(leaf)
        self._parts, self._link_chars, self._links, self._hidden_inline = [], 0, 0, ""


def _collapse_whitespace(text: str) -> str:
    """Trim the text and replace each run of whitespace with a single space."""
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def _is_block(tag: str) -> bool:
    return tag in PROSE_TAGS or tag in _LAYOUT_TAGS or "-" in tag


def _parse_attributes(attributes: str) -> tuple[tuple, bool]:
    """Return an element's names (classes, id and role) and whether it is hidden."""
    if not attributes:
        return (), False
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    has_hidden_style = bool(_HIDDEN_STYLE_PATTERN.search(values.get("style", "")))
    return (
        tuple(names),
        has_hidden_style or "hidden" in values or values.get("aria-hidden") == "true",
    )
