"""Parse HTML into a tree of visible elements, inferring omitted optional tags."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("ul ol menu dir".split())
PREFORMATTED = frozenset("pre listing xmp plaintext textarea".split())
CELLS = frozenset({"td", "th"})
ROW_GROUPS = frozenset({"thead", "tbody", "tfoot"})

# Element categories from the HTML standard.
BLOCKS = (
    HEADINGS
    | LISTS
    | PREFORMATTED
    | frozenset(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr legend li main nav p search section summary table""".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea xmp iframe noembed noframes".split()
)
_NON_RENDERED_TAGS = frozenset(
    "script style title template iframe noembed noframes datalist rp desc defs audio video".split()
)
_WRAPPER_TAGS = frozenset({"html", "head", "body"})
_SCOPES = CELLS | {"table", "caption", "template", "button", "object", "marquee"}
_INLINE_BARRIERS = _SCOPES | BLOCKS

# A start tag closes the innermost open element in the first set, unless one in the second set is nested deeper.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _SCOPES | LISTS),
    "option": ({"option"}, _SCOPES | {"select", "datalist"}),
    "optgroup": ({"optgroup"}, _SCOPES | {"select"}),
    "a": ({"a"}, _INLINE_BARRIERS),
    "tr": ({"tr", "caption"}, {"table", "template"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, _SCOPES | {"dl"})),
    **dict.fromkeys(("rt", "rp"), ({"rt", "rp"}, _SCOPES | {"ruby"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, _INLINE_BARRIERS)),
    **dict.fromkeys(CELLS, (CELLS | {"caption"}, {"table", "template"})),
    **dict.fromkeys(ROW_GROUPS, (ROW_GROUPS | {"caption"}, {"table", "template"})),
}

# Every branch matches unterminated markup through to the end of input, so no character is scanned twice.
_MARKUP = re.compile(
    r"""<(?:(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<attributes>(?:=\s*+(?:"[^"]*+"?|'[^']*+'?)|[^>])*+)>?
        |!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,}")
_DISPLAY_NONE = re.compile(r"(?:^|;)\s*+display\s*+:\s*+none", re.IGNORECASE)
_VISIBILITY = re.compile(
    r"(?:^|;)\s*+visibility\s*+:\s*+(visible|hidden|collapse)", re.IGNORECASE
)


@dataclass(slots=True)
class Element:
    """An HTML element. ``displayed=False`` hides the whole subtree; descendants can override ``visible``."""

    tag: str
    attributes: dict[str, str]
    displayed: bool = True
    visible: bool = True
    children: list[Element | str] = field(default_factory=list)


def build_tree(html: str) -> tuple[Element, str | None]:
    """Return the visible element tree and page title, without running scripts or applying style sheets."""
    builder, title = _TreeBuilder(), None
    for kind, name, content in _tokens(
        html.replace("\r\n", "\n").replace("\r", "\n").replace("\0", "")
    ):
        if kind == "start":
            builder.start(name, content)
        elif kind == "end":
            builder.end(name)
        else:
            builder.text(content)
            if (
                name == "title"
                and title is None
                and builder.nearest({"svg", "template"}) == 0
            ):
                title = " ".join(content.split())
    root = builder.open[0]
    return root if root.displayed else Element("body", {}), title


def _tokens(html: str) -> Iterator[tuple[str, str, str]]:
    """Tokenize HTML into start tags with attributes, end tags, and text with its enclosing raw text tag, if any."""
    position = 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            yield "text", "", _unescape_entities(html[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag:
            yield "end" if markup["end"] else "start", tag, markup["attributes"]
        if tag in _RAW_TEXT_TAGS and not markup["end"]:
            content = html[position : _RAW_TEXT_END[tag].search(html, position).start()]
            position += len(content)
            yield "text", tag, (
                _unescape_entities(content) if tag in ("title", "textarea") else content
            )
    yield "text", "", _unescape_entities(html[position:])


def _unescape_entities(text: str) -> str:
    return (
        unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", text)) if "&" in text else text
    )


class _TreeBuilder:
    """Maintains the stack of open elements, indexing their depths by tag to avoid scanning the stack."""

    def __init__(self):
        self.open = [Element("body", {})]
        self._depths: dict[str, list[int]] = {}

    def nearest(self, tags: set[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if there is none."""
        return max(
            (self._depths[tag][-1] for tag in self._depths.keys() & tags), default=0
        )

    def text(self, content: str) -> None:
        parent = self.open[-1]
        if parent.displayed and parent.visible and not _is_collapsed_details(parent):
            parent.children.append(content)

    def start(self, tag: str, attribute_text: str) -> None:
        if tag in _WRAPPER_TAGS:
            if tag != "head":
                root = self.open[0]
                wrapper = _create_element(tag, attribute_text, self.open[0])
                root.displayed, root.visible = wrapper.displayed, wrapper.visible
            return
        if tag in BLOCKS:
            self._close({"p"}, _SCOPES)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in CELLS and self.open[-1].tag in ROW_GROUPS | {"table"}:
            self.start("tr", "")
        if tag == "tr" and self.open[-1].tag == "table":
            self.start("tbody", "")

        element = _create_element(tag, attribute_text, self.open[-1])
        if element.displayed:
            self.open[-1].children.append(element)
        is_self_closing = attribute_text.endswith("/") and (
            tag == "svg" or "svg" in self._depths
        )
        if tag not in _VOID_TAGS and not is_self_closing:
            self._depths.setdefault(tag, []).append(len(self.open))
            self.open.append(element)

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start("br", "")
        elif (
            tag in CELLS
            or tag in ROW_GROUPS
            or tag in ("table", "tr", "caption", "template")
        ):
            self._close({tag}, {"table", "template"})
        elif tag in BLOCKS or tag in _SCOPES:
            scope_boundaries = _SCOPES | LISTS if tag == "li" else _SCOPES
            closed = self._close(
                HEADINGS if tag in HEADINGS else {tag}, scope_boundaries
            )
            if tag == "p" and not closed:
                self.start("p", "")
                self.end("p")
        elif tag not in _WRAPPER_TAGS:
            self._close(
                {tag}, _SCOPES if tag in _NON_RENDERED_TAGS else _INLINE_BARRIERS
            )

    def _close(self, tags: set[str], scope_boundaries: set[str]) -> bool:
        depth = self.nearest(tags)
        if depth == 0 or (
            depth < len(self.open) - 1 and depth < self.nearest(scope_boundaries)
        ):
            return False
        while len(self.open) > depth:
            tag = self.open.pop().tag
            self._depths[tag].pop()
            if not self._depths[tag]:
                del self._depths[tag]
        return True


def _create_element(tag: str, attribute_text: str, parent: Element) -> Element:
    attributes = {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(attribute_text))
    }
    style = attributes.get("style", "")
    hidden = (
        tag in _NON_RENDERED_TAGS
        or "hidden" in attributes
        or _DISPLAY_NONE.search(style)
        or (tag == "dialog" and "open" not in attributes)
        or (_is_collapsed_details(parent) and tag != "summary")
    )
    visibility = _VISIBILITY.search(style)
    visible = visibility[1].lower() == "visible" if visibility else parent.visible
    return Element(tag, attributes, parent.displayed and not hidden, visible)


def _is_collapsed_details(element: Element) -> bool:
    return element.tag == "details" and "open" not in element.attributes
