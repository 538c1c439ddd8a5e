"""Extract all visible text from HTML pages, laid out as in a text browser.

Block elements start new lines, paragraphs and headings are separated by blank lines, list items get
bullets or numbers with hanging indents, and table cells are padded into columns. Boilerplate such as
navigation and footers is not removed. Pages are processed independently, so no shuffle is needed.

List items and cells are measured as nested boxes and rendered once at the end. Layout steps are
generators that yield their child steps to an explicit stack, so deep nesting cannot hit the recursion limit.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from lakelevel.llm.batches import as_bytes, text_as_utf8, with_batch_columns
from lakelevel.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    PREFORMATTED,
    ROW_GROUPS,
    Element,
    build_tree,
)

_GUTTER = 2
_SPACED_TAGS = (
    HEADINGS | PREFORMATTED | {"p", "blockquote", "figure", "dl", "table", "hr"}
)
_LINE_BREAK_TAGS = BLOCKS | ROW_GROUPS | {"tr", "caption", "option"}
_INDENTED_TAGS = {"blockquote", "dd"}
_TABLE_WRAPPERS = ROW_GROUPS | {"form", "colgroup"}
_WHITE_SPACE = re.compile(r"[ \t\n\f]+")
_INTEGER_PATTERN = re.compile(r"\s*(-?[0-9]{1,9})")
_NON_LATIN_PATTERN = re.compile("[\u0300-\U0010ffff]")

type _Step = Iterator[_Step]


def extract_text(
    pages: DataFrame, html_column: str = "html", max_column_width: int | None = None
) -> DataFrame:
    """Add ``text`` and ``title`` columns extracted from each row's HTML.

    The text excludes the head, comments, scripts, styles, templates, collapsed details, and anything
    hidden by the ``hidden`` attribute or an inline style. Style sheets are not applied. Malformed markup
    is accepted. Null and empty pages produce empty text, and ``title`` is null if the page has none.

    Table columns are fully aligned, so one wide cell pads every row. ``max_column_width`` caps that
    padding: a wider cell then shifts only the remaining cells in its own row. Text is never truncated.
    """

    def render_batch(batch: pa.Array) -> dict:
        results = [
            render(page.decode(errors="replace"), max_column_width)
            for page in as_bytes(batch)
        ]
        return {
            "text": [text for text, _ in results],
            "title": [title for _, title in results],
        }

    return with_batch_columns(
        pages,
        text_as_utf8(pages, html_column),
        render_batch,
        "text string, title string",
    )


def render(html: str, max_column_width: int | None = None) -> tuple[str, str | None]:
    """Return the visible text and title of a single page."""
    root, title = build_tree(html.removeprefix("\ufeff"))
    flow = _Flow(max_column_width)
    stack = [_lay_out(root, flow, verbatim=False)]
    while stack:
        if child_step := next(stack[-1], None):
            stack.append(child_step)
        else:
            stack.pop()
    return flow.box.painted(), title


@dataclass(slots=True)
class _Box:
    """A layout box of strings and nested boxes positioned by line and column, ordered left to right per line."""

    width: int = 0
    height: int = 0
    contents: list[tuple[int, int, _Box | str]] = field(default_factory=list)

    def put(self, line: int, column: int, content: _Box | str) -> None:
        width, height = (
            (_width(content), 1)
            if isinstance(content, str)
            else (content.width, content.height)
        )
        self.height = max(self.height, line + height)
        if content != "":
            self.width = max(self.width, column + width)
            self.contents.append((line, column, content))

    def painted(self) -> str:
        lines = [[] for _ in range(self.height)]
        line_widths = [0] * self.height
        stack = [(0, 0, self)]
        while stack:
            line, column, content = stack.pop()
            if isinstance(content, str):
                lines[line] += " " * (column - line_widths[line]), content
                line_widths[line] = column + _width(content)
            else:
                stack += [
                    (line + dy, column + dx, child)
                    for dy, dx, child in content.contents[::-1]
                ]
        return "\n".join(map("".join, lines))


class _Flow:
    """Incremental box builder. Line breaks are deferred so that breaks from nested blocks collapse."""

    def __init__(self, max_column_width: int | None):
        self.box = _Box()
        self.max_column_width = max_column_width
        self._column = 0
        self._breaks = 1
        self._space = False

    def end_line(self, breaks: int = 1) -> None:
        self._breaks = max(self._breaks, breaks)

    def add_break(self) -> None:
        self._breaks += 1

    def write(self, text: str, verbatim: bool = False) -> None:
        if verbatim:
            for line_index, line in enumerate(text.split("\n")):
                self._breaks += line_index > 0
                self._append(line)
        else:
            collapsed = _WHITE_SPACE.sub(" ", text)
            self._space |= collapsed.startswith(" ")
            self._append(collapsed.strip(" "))
            self._space |= collapsed.endswith(" ")

    def write_box(self, box: _Box, marker: str = "") -> None:
        """Write a box on its own lines, prefixing the first with ``marker`` and indenting the rest to match."""
        self.end_line()
        if box.height:
            line = self._advance()
            self.box.put(line, 0, marker.rstrip(" "))
            self.box.put(line, len(marker), box)
            self.end_line()

    def _append(self, text: str) -> None:
        if text:
            line = self._advance()
            self.box.put(line, self._column, text.replace("\xa0", " ").rstrip(" "))
            self._column += _width(text)

    def _advance(self) -> int:
        """Flush any pending line breaks or space and return the index of the line to write on."""
        line = self.box.height - 1 + self._breaks if self.box.height else 0
        self._column = 0 if self._breaks else self._column + self._space
        self._breaks, self._space = 0, False
        return line


class _Cell(NamedTuple):
    first: int
    end: int
    box: _Box


def _lay_out(
    node: Element, flow: _Flow, verbatim: bool, in_item: bool = False
) -> _Step:
    tag = node.tag
    verbatim = verbatim or node.tag in PREFORMATTED
    breaks = (
        2
        if tag in _SPACED_TAGS or (tag in LISTS and not in_item)
        else int(tag in _LINE_BREAK_TAGS)
    )
    flow.end_line(breaks)
    if tag == "br":
        flow.add_break()
    elif tag == "table":
        yield _lay_out_table(node, flow, verbatim)
    elif tag in LISTS:
        yield _lay_out_list(node, flow, verbatim)
    elif tag == "li" or tag in _INDENTED_TAGS:
        yield _lay_out_indented(node, flow, verbatim, "* " if tag == "li" else "  ")
    else:
        yield from _lay_out_all(node.children, flow, verbatim, in_item)
        if tag in CELLS or tag == "button":
            flow.write(" ")
    flow.end_line(breaks)


def _lay_out_all(
    nodes: list[Element | str], flow: _Flow, verbatim: bool, in_item: bool = False
) -> _Step:
    for node in nodes:
        if isinstance(node, str):
            flow.write(node, verbatim)
        else:
            yield _lay_out(node, flow, verbatim, in_item)


def _lay_out_indented(
    element: Element, flow: _Flow, verbatim: bool, marker: str
) -> _Step:
    inner_flow = _Flow(flow.max_column_width)
    yield from _lay_out_all(
        element.children, inner_flow, verbatim, in_item=element.tag == "li"
    )
    flow.write_box(inner_flow.box, marker)


def _lay_out_list(element: Element, flow: _Flow, verbatim: bool) -> _Step:
    step = -1 if "reversed" in element.attributes else 1
    number = _get_int_attribute(
        element,
        "start",
        1 if step == 1 else sum(_has_tag(child, {"li"}) for child in element.children),
    )
    for child in element.children:
        if _has_tag(child, {"li"}):
            number = _get_int_attribute(child, "value", number)
            yield _lay_out_indented(
                child, flow, verbatim, f"{number}. " if element.tag == "ol" else "* "
            )
            number += step
        else:
            yield from _lay_out_all([child], flow, verbatim, in_item=True)


def _lay_out_table(table: Element, flow: _Flow, verbatim: bool) -> _Step:
    """Lay out a table, placing captions and any other content outside the cells above the grid."""
    non_cell_nodes, rows, rowspans = [], [], []
    for row_index, row in enumerate(
        _iter_table_children(table, {"tr"}, non_cell_nodes)
    ):
        rowspans = [
            (first, end, end_row)
            for first, end, end_row in rowspans
            if end_row > row_index
        ]
        occupied, cells, column = sorted(rowspans, reverse=True), [], 0
        for cell in _iter_table_children(row, CELLS, non_cell_nodes):
            while occupied and occupied[-1][0] <= column:
                column = max(column, occupied.pop()[1])
            cell_flow, end = _Flow(flow.max_column_width), column + max(
                _get_int_attribute(cell, "colspan", 1), 1
            )
            yield from _lay_out_all(cell.children, cell_flow, verbatim)
            rowspans.append(
                (column, end, row_index + _get_int_attribute(cell, "rowspan", 1))
            )
            cells.append(_Cell(column, end, cell_flow.box))
            column = end
        rows.append([cell for cell in cells if cell.box.height])
    yield from _lay_out_all(non_cell_nodes, flow, verbatim)

    grid = _Box()
    starts = _column_starts(
        [cell for cells in rows for cell in cells], flow.max_column_width
    )
    for cells in rows:
        line, column = grid.height, 0
        for cell in cells:
            column = max(column, starts[cell.first])
            grid.put(line, column, cell.box)
            column += cell.box.width + _GUTTER
    flow.write_box(grid)


def _column_starts(cells: list[_Cell], max_width: int | None) -> dict[int, int]:
    """Map each column at a cell boundary to the smallest start offset that fits the preceding cells."""
    cells_by_end = defaultdict(list, {cell.first: [] for cell in cells})
    for cell in cells:
        cells_by_end[cell.end].append(cell)
    starts, offset = {}, 0
    for boundary in sorted(cells_by_end):
        for cell in cells_by_end[boundary]:
            width = (
                cell.box.width if max_width is None else min(cell.box.width, max_width)
            )
            offset = max(offset, starts[cell.first] + width + _GUTTER)
        starts[boundary] = offset
    return starts


def _iter_table_children(
    element: Element, tags: set[str], unmatched_nodes: list[Element | str]
) -> Iterator[Element]:
    """Yield a table's rows or a row's cells, appending any other content to ``unmatched_nodes``."""
    stack = element.children[::-1]
    while stack:
        child = stack.pop()
        if _has_tag(child, tags):
            yield child
        elif _has_tag(child, _TABLE_WRAPPERS):
            stack += child.children[::-1]
        else:
            unmatched_nodes.append(child)


def _has_tag(node: Element | str, tags: set[str]) -> bool:
    return isinstance(node, Element) and node.tag in tags


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _width(text: str) -> int:
    """Return the display width in terminal columns: two per wide East Asian character, zero per combining mark."""
    if text.isascii():
        return len(text)
    non_latin = _NON_LATIN_PATTERN.findall(text)
    return len(text) + sum(
        -1 if unicodedata.combining(c) else unicodedata.east_asian_width(c) in "WF"
        for c in non_latin
    )
