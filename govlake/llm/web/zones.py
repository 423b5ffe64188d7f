"""Classify page regions as content or boilerplate using markup heuristics.

These heuristics complement frequency-based template detection, which misses boilerplate that varies
between pages (ads, reader comments, rotating menus) and has too few pages to work on small sites.
"""

import re
from enum import IntEnum


class Zone(IntEnum):
    """The type of page region. The highest-ranked zone on a page contains its main text."""

    CHROME = 0
    PLAIN = 1
    MAIN = 2
    ARTICLE = 3


# Elements, ARIA roles and class/id tokens that identify boilerplate around an article.
BOILERPLATE_ELEMENTS = frozenset(
    "aside button dialog footer form menu nav select svg template".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation"
    " search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent"
    " cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination"
    " popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)
# Class name prefixes that indicate a state or topic, as in "has-sidebar" or "tag-social".
MODIFIER_PREFIXES = frozenset("category has is no tag with without".split())

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


def classify_zone(
    tag: str, raw_attributes: str, parent_zone: Zone, is_inline: bool
) -> Zone:
    """Return an element's zone based on its tag, raw attribute string and parent zone."""
    if parent_zone == Zone.CHROME or tag in ("html", "body"):
        return parent_zone
    attributes = {
        key: "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes.lower())
    }
    role = attributes.get("role")
    if (
        tag in BOILERPLATE_ELEMENTS
        or role in BOILERPLATE_ROLES
        or _is_hidden(attributes)
    ):
        return Zone.CHROME
    if is_inline:
        return parent_zone
    if "main" in (tag, role):
        return max(parent_zone, Zone.MAIN)
    # Keep headers inside the article, since they contain its headline.
    tokens = _extract_name_tokens(attributes)
    if tokens & BOILERPLATE_WORDS or (
        parent_zone == Zone.PLAIN and "header" in {tag, *tokens}
    ):
        return Zone.CHROME
    return Zone.ARTICLE if "article" in (tag, role) else parent_zone


def _is_hidden(attributes: dict[str, str]) -> bool:
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    return (
        "style" in attributes
        and _HIDDEN_STYLE_PATTERN.search(attributes["style"]) is not None
    )


def _extract_name_tokens(attributes: dict[str, str]) -> set[str]:
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".replace(
        "_", "-"
    ).split()
    tokenized = (name.split("-") for name in names)
    return {
        token
        for tokens in tokenized
        if tokens[0] not in MODIFIER_PREFIXES
        for token in tokens
    }
