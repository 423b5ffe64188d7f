"""Parse HTML into text blocks and fingerprints of the element subtrees that contain them."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from typing import NamedTuple

from govlake.llm.web.zones import Zone, classify_zone

# Element categories, based on the HTML standard.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_ELEMENTS = (
    "iframe noembed noframes noscript script style textarea title".split()
)
INLINE_ELEMENTS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr q rp rt"
    " ruby s samp select small span strike strong sub sup svg time tt u var".split()
)
# Maps each start tag to the open elements it implicitly closes when their end tags are omitted.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
    "body": {"head"},
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |(?P<raw>{"|".join(RAW_TEXT_ELEMENTS)})(?=[\s/>]){_ATTRIBUTES_PATTERN}
        (?:(?<=/)>|.*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z))
    |(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?
    |[!?/][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)


class Block(NamedTuple):
    text: str
    zone: Zone


class Subtree(NamedTuple):
    """A block-level element spanning the blocks from ``first`` to ``end`` (exclusive).

    The fingerprint covers the tag names and text of all block-level elements in the subtree.
    Attributes are excluded because templates use them for the active menu item or session state.
    """

    fingerprint: int
    first: int
    end: int


@dataclass(slots=True)
class _Element:
    name: str
    zone: Zone
    first: int
    # Index in the open-element stack of the nearest block-level element (self or ancestor).
    holder: int
    content: list[bytes] = field(default_factory=list)


class Page:
    """A page's text blocks in document order. Malformed HTML is parsed leniently, as in a browser."""

    def __init__(self, markup: str):
        self.blocks: list[Block] = []
        self.subtrees: list[Subtree] = []
        self._open = [_Element("", Zone.PLAIN, 0, 0)]
        self._open_names: Counter[str] = Counter()
        self._text: list[str] = []
        self._only_links = True
        for text, tag in _tokenize(markup):
            self._add_text(text)
            if tag is not None and tag["name"]:
                self._add_tag(
                    tag["name"].lower(), tag["attributes"], bool(tag["closing"])
                )
        self._close_from(0)

    def _add_text(self, text: str) -> None:
        current = self._open[-1]
        if text and (
            current.zone != Zone.CHROME
            or self._open[current.holder].zone == Zone.CHROME
        ):
            self._text.append(html.unescape(text))
            if self._only_links and not self._open_names["a"]:
                self._only_links = not any(map(str.isalnum, self._text[-1]))

    def _add_tag(self, name: str, attributes: str, is_end_tag: bool) -> None:
        if name == "br":
            self._text.append(" ")
        elif name == "hr":
            self._end_block()
        elif is_end_tag:
            self._close(name)
        elif name not in VOID_ELEMENTS:
            self._start(name, attributes)
            if name == "svg" and attributes.endswith("/"):
                self._close(name)

    def _start(self, name: str, attributes: str) -> None:
        is_inline = name in INLINE_ELEMENTS or self._open_names["svg"] > 0
        if not is_inline:
            self._end_block()
            tags_to_close = IMPLIED_END_TAGS.get(name, ())
            while (
                container := self._open[self._open[-1].holder]
            ).name == "p" or container.name in tags_to_close:
                self._close_from(container.holder)
        parent = self._open[-1]
        zone = classify_zone(name, attributes, parent.zone, is_inline)
        container = parent.holder if is_inline else len(self._open)
        self._open.append(_Element(name, zone, len(self.blocks), container))
        self._open_names[name] += 1

    def _close(self, name: str) -> None:
        if self._open_names[name]:
            indices = reversed(range(len(self._open)))
            self._close_from(next(i for i in indices if self._open[i].name == name))
        elif name == "p":
            self._end_block()

    def _close_from(self, stack_index: int) -> None:
        while len(self._open) > stack_index:
            element = self._open[-1]
            if element.holder == len(self._open) - 1:
                self._end_block()
            self._open_names[self._open.pop().name] -= 1
            if element.content:
                content = b"\0".join([element.name.encode(), *element.content])
                digest = blake2b(content, digest_size=8).digest()
                fingerprint = int.from_bytes(digest, signed=True)
                self.subtrees.append(
                    Subtree(fingerprint, element.first, len(self.blocks))
                )
                if self._open:
                    self._open[self._open[-1].holder].content.append(digest)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            container = self._open[self._open[-1].holder]
            is_menu = (
                self._only_links
                and container.zone == Zone.PLAIN
                and container.name != "h1"
            )
            is_menu = is_menu and any(map(str.isalnum, text))
            self.blocks.append(Block(text, Zone.CHROME if is_menu else container.zone))
            container.content.append(text.encode())
        self._text, self._only_links = [], True


def _tokenize(markup: str) -> Iterator[tuple[str, re.Match | None]]:
    """Yield (preceding text, match) for each tag, comment or script, then (trailing text, None)."""
    position = 0
    for tag in _MARKUP_PATTERN.finditer(markup):
        yield markup[position : tag.start()], tag
        position = tag.end()
    yield markup[position:], None
