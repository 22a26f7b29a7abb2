"""Split the visible text of an HTML page into blocks and classify each by its markup."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Block zones: unclassified, article content, surrounding boilerplate, or hidden.
UNMARKED, ARTICLE, FURNITURE, _HIDDEN = range(4)

_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas noscript object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th".split())
# Keywords in a class, id or role that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter "
    "notice popup promo related share sidebar social sponsored subscribe".split()
)

# Every alternative can also terminate at end of input, so unclosed markup is scanned only once.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


class _Element(NamedTuple):
    tag: str
    zone: int
    block_tag: str


def extract_blocks(page: str) -> list[tuple[str, int]]:
    """Return each block's text and zone in page order, tolerating malformed HTML as browsers do.

    Character references are decoded, whitespace and ``<br>`` are collapsed to single spaces, and
    empty blocks are dropped.
    """
    parser, pos = _BlockParser(), 0
    for match in _MARKUP_PATTERN.finditer(page):
        if match.start() > pos:
            parser.add_text(page[pos : match.start()])
        pos = match.end()
        if match["end"]:
            parser.close(match["tag"].lower())
        elif match["tag"]:
            parser.open(match["tag"].lower(), match["rest"])
    parser.add_text(page[pos:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[tuple[str, int]] = []
        self._path = [_Element("", UNMARKED, "")]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._is_linked: set[bool] = set()

    def add_text(self, text: str) -> None:
        if self._path[-1].zone == _HIDDEN:
            return
        if "&" in text:
            # Very long numeric references exceed Python's int conversion limit and are invalid anyway.
            text = html.unescape(re.sub("&#[0-9]{100,};?", "\ufffd", text))
        self._parts.append(text)
        if re.search(r"\w", text):
            self._is_linked.add(self._n_open["a"] > 0)

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            if self._path[-1].block_tag == "p":
                self.close("p")
            if (
                tag in _IMPLICITLY_CLOSED_TAGS
                and self._path[-1].block_tag in _IMPLICITLY_CLOSED_TAGS
            ):
                self.close(self._path[-1].block_tag)
        elif tag == "br":
            self.add_text(" ")
        if tag in _VOID_TAGS or tag in _HIDDEN_TAGS and attributes.endswith("/"):
            return
        parent = self._path[-1]
        block_tag = tag if tag in _BLOCK_TAGS else parent.block_tag
        self._path.append(
            _Element(tag, _classify_zone(tag, attributes, parent.zone), block_tag)
        )
        self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        target_depth = self._n_open[tag] - 1
        while self._n_open[tag] > target_depth >= 0:
            # An inline end tag cannot close a block element that was opened inside it.
            if tag not in _BLOCK_TAGS and tag not in _HIDDEN_TAGS:
                if self._path[-1].tag in _BLOCK_TAGS:
                    return
            self._n_open[self._path.pop().tag] -= 1

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            zone = next(e.zone for e in reversed(self._path) if e.zone != _HIDDEN)
            is_menu = zone == UNMARKED and self._is_linked == {True}
            self.blocks.append((text, FURNITURE if is_menu else zone))
        self._parts, self._is_linked = [], set()


def _classify_zone(tag: str, attributes: str, parent_zone: int) -> int:
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    if parent_zone == _HIDDEN or tag in _HIDDEN_TAGS or is_hidden:
        return _HIDDEN
    if tag in ("html", "body"):
        return UNMARKED
    if tag == "main" or attrs.get("role") == "main":
        return ARTICLE
    labels = (
        word for key in ("class", "id", "role") for word in attrs.get(key, "").split()
    )
    # A class such as "has-sidebar" describes the layout, not the element.
    labels = (
        label
        for label in labels
        if not label.startswith(("has-", "with-", "no-", "tag-"))
    )
    keywords = {tag, *(part for label in labels for part in re.split("[-_]", label))}
    is_page_header = "header" in keywords and parent_zone != ARTICLE
    if tag in _BOILERPLATE_TAGS or is_page_header or keywords & _BOILERPLATE_NAMES:
        return FURNITURE if tag in _BLOCK_TAGS else _HIDDEN
    return ARTICLE if tag == "article" and parent_zone != FURNITURE else parent_zone
