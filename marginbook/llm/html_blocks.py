"""An HTML parser that splits a page into text blocks, each linked to its ancestor elements.

Malformed markup is handled as in browsers: unmatched end tags are ignored and omitted ones are implied.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Inline elements continue the current text block. All other elements end it.
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s
    samp small source span strike strong sub sup time tt u var wbr""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is never rendered as text.
UNRENDERED_TAGS = (
    "script style title textarea noscript template iframe svg select".split()
)
# Maps each start tag to the open elements it implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "body": {"head"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | ({"|".join(UNRENDERED_TAGS)})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))
            | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)
            | [!?][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S++))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MODIFIER = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. `names` holds the tokens from its class, id, role and itemprop attributes."""

    tag: str
    names: tuple[str, ...]
    parent: "Element | None"
    depth: int = 0
    in_link: bool = False
    hidden: bool = False


class Block(NamedTuple):
    text: str
    link_share: float
    element: Element


class Page(NamedTuple):
    """A parsed page. `elements` lists parents before their children, starting with a synthetic root."""

    elements: list[Element]
    blocks: list[Block]


def parse_page(markup: str) -> Page:
    """Parse HTML into text blocks, decoding character references, collapsing whitespace and dropping empty blocks."""
    current = Element("", (), None)
    page = Page([current], [])
    open_tags = Counter()
    fragments = []
    parts = _MARKUP.split(markup)
    for text, closing, tag, attributes in zip(
        *(parts[offset::5] + [None] for offset in (0, 2, 3, 4)), strict=False
    ):
        if text and not current.hidden:
            fragments.append((text, current))
        if tag is None:
            continue
        tag = tag.lower()
        if fragments and tag not in INLINE_TAGS:
            _flush_block(fragments, page.blocks)
        if closing:
            current = _close_element(current, tag, open_tags)
        elif (
            tag not in VOID_TAGS
            and not attributes.endswith((" /", '"/', "'/"))
            and attributes != "/"
        ):
            if tag not in INLINE_TAGS:
                current = _close_implied(
                    current, IMPLIED_END_TAGS.get(tag, ()), open_tags
                )
            names, hidden = _read_attributes(attributes) if attributes else ((), False)
            hidden = current.hidden or (hidden and tag not in ("html", "body"))
            current = Element(
                tag,
                names,
                current,
                current.depth + 1,
                current.in_link or tag == "a",
                hidden,
            )
            page.elements.append(current)
            open_tags[tag] += 1
    _flush_block(fragments, page.blocks)
    return page


def _close_element(current: Element, tag: str, open_tags: Counter) -> Element:
    target_count = open_tags[tag] - 1
    while open_tags[tag] > target_count >= 0:
        open_tags[current.tag] -= 1
        current = current.parent
    return current


def _close_implied(current: Element, end_tags: set[str], open_tags: Counter) -> Element:
    ancestor = current
    while (end_tags or open_tags["p"]) and (
        ancestor.tag in INLINE_TAGS or ancestor.tag == "p" or ancestor.tag in end_tags
    ):
        if ancestor.tag not in INLINE_TAGS:
            current = _close_element(current, ancestor.tag, open_tags)
        ancestor = ancestor.parent
    return current


def _read_attributes(attributes: str) -> tuple[tuple[str, ...], bool]:
    names, hidden = [], False
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            names += _NAME_PART.findall(_MODIFIER.sub("", value))
        elif name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value)):
            hidden = True
    return tuple(name.lower() for name in names), hidden


def _flush_block(fragments: list[tuple[str, Element]], blocks: list[Block]) -> None:
    text = " ".join(
        "".join([html.unescape(fragment) for fragment, _ in fragments]).split()
    )
    if text:
        nonblank = [
            (len(fragment), element)
            for fragment, element in fragments
            if not fragment.isspace()
        ]
        link_share = sum([size for size, element in nonblank if element.in_link]) / sum(
            [size for size, _ in nonblank]
        )
        block_element = nonblank[0][1]
        if len(nonblank) > 1:
            while block_element.tag in INLINE_TAGS:
                block_element = block_element.parent
        blocks.append(Block(text, link_share, block_element))
    fragments.clear()
