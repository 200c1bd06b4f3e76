"""Parse HTML into a tree of block elements, flattening inline markup into the enclosing block's text.

Pages are rarely well-formed, so the parser infers omitted end tags and ignores unmatched ones.
The patterns use possessive quantifiers to keep parsing time linear on malformed input.
"""

import html
import re
from dataclasses import dataclass, field
from typing import NamedTuple

# Elements that begin a new block of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table td th tr
    ul""".split()
)
# Maps each element with an optional end tag to the start tags that implicitly close it.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"button"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Deeper elements still end blocks, but their text belongs to the ancestor at this depth.
MAX_DEPTH = 150

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
        | (script|style|title|textarea|select|noscript|template|iframe|svg)(?=[\s/>]){_ATTRIBUTES_PATTERN}
          (?:(?<=/)>|.*?(?:</\1\s*>|\Z))
        | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)
        | [!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?+"""
)
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True, eq=False)
class Element:
    """A block element. `names` holds its id, class and role attribute values."""

    tag: str
    names: str
    parent: "Element | None"
    children: list["Element"] = field(default_factory=list)


class TextBlock(NamedTuple):
    """Contiguous text directly inside an element, with an approximate count of link text characters."""

    element: Element
    text: str
    link_chars: int


class Page(NamedTuple):
    """A parsed page, with elements in preorder and text blocks in document order."""

    elements: list[Element]
    blocks: list[TextBlock]


def parse(markup: str | None) -> Page:
    """Parse a full HTML page, decoding character references and collapsing whitespace within each block."""
    page = Page([Element("", "", None)], [])
    open_elements, text_buffer, link_chars, in_link, offset = (
        page.elements[:1],
        [],
        0,
        False,
        0,
    )

    def flush_block() -> None:
        nonlocal link_chars
        if text := " ".join("".join(text_buffer).split()):
            page.blocks.append(
                TextBlock(open_elements[-1], text, min(link_chars, len(text)))
            )
        text_buffer.clear()
        link_chars = 0

    markup = (markup or "").removeprefix("\ufeff")
    for token in _MARKUP_RE.finditer(markup):
        if token.start() > offset:
            text_buffer.append(_decode_entities(markup[offset : token.start()]))
            link_chars += in_link * len(text_buffer[-1])
        offset = token.end()
        _, is_end_tag, tag, attributes = token.groups("")
        tag = tag.lower()
        if tag == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        elif tag in ("br", "hr"):
            flush_block()
        elif tag in BLOCK_TAGS:
            flush_block()
            if is_end_tag:
                in_link = False
                _close_element(open_elements, tag)
                continue
            while tag in IMPLICITLY_CLOSED_BY.get(open_elements[-1].tag, ()):
                open_elements.pop()
            if len(open_elements) < MAX_DEPTH:
                element = Element(
                    tag,
                    _extract_element_names(attributes) if attributes else "",
                    open_elements[-1],
                )
                element.parent.children.append(element)
                page.elements.append(element)
                open_elements.append(element)
    text_buffer.append(_decode_entities(markup[offset:]))
    flush_block()
    return page


def _close_element(open_elements: list[Element], tag: str) -> None:
    for depth in range(len(open_elements) - 1, 0, -1):
        if open_elements[depth].tag == tag:
            del open_elements[depth:]
            return


def _decode_entities(text: str) -> str:
    # Malicious numeric references can exceed Python's digit limit for int conversion, so replace them first.
    return html.unescape(
        re.sub(r"&#\d{100,};?", "\ufffd", text) if "&#" in text else text
    )


def _extract_element_names(attributes: str) -> str:
    values = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(attributes.lower())
    }
    names = [values[name] for name in ("id", "class", "role") if name in values]
    if "hidden" in values or _HIDDEN_STYLE_RE.search(values.get("style", "")):
        names.append("hidden")
    return " ".join(names)
