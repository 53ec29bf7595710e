"""Extract the visible text of web pages, laid out as in a text browser.

Paragraphs are separated by blank lines and other blocks by line breaks, list items get markers and
hanging indents, and table cells are padded into columns. Rendering is a narrow transformation over
Arrow batches and needs no shuffle.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rinkhouse.llm.batches import map_texts
from rinkhouse.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse_html,
    tag_set,
)

BULLET = "* "
INDENT = "  "
COLUMN_GAP = 2
MAX_ALIGNED_WIDTH = 240
"""Wider tables are rendered tab-separated, since padding would dominate the output."""
MAX_COLSPAN = 1000
"""The HTML standard clamps ``colspan`` to this value."""

_PREFORMATTED_TAGS = tag_set("listing pre textarea xmp")
_INDENTED_TAGS = tag_set("blockquote dd")
_PARAGRAPH_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | tag_set("blockquote dl figure hr listing p pre table xmp")
)
_LINE_BREAKING_TAGS = (
    BLOCK_TAGS | CELL_TAGS | tag_set("caption optgroup option textarea tr")
)
_ALWAYS_BLOCK_TAGS = _PREFORMATTED_TAGS | LIST_TAGS | {"table"}
_BLOCK_DISPLAYS = frozenset(
    {"block", "flex", "flow-root", "grid", "list-item", "table"}
)
_IRREGULAR_WHITESPACE_PATTERN = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")
_INTEGER_PATTERN = re.compile(r"\s*(-?[0-9]{1,9})")


def extract_text(
    pages: DataFrame, html_col: str = "html", output_col: str = "text"
) -> DataFrame:
    """Add the visible text of each page as the column ``output_col``.

    Null, empty and fully hidden pages produce an empty string. Malformed or truncated pages produce
    what a browser would show. Invalid UTF-8 is replaced with U+FFFD. Rows are rendered
    independently.
    """

    def render_batch(sources: list[bytes]) -> pa.Array:
        return pa.array([render(source.decode(errors="replace")) for source in sources])

    return pages.withColumn(
        output_col, map_texts(col(html_col), "string", lambda: render_batch)
    )


def render(html: str) -> str:
    """Return the visible text of one page."""
    return "\n".join(_render_nodes(parse_html(html).children)).replace("\xa0", " ")


def _render_nodes(nodes: Iterable[Element | str], verbatim: bool = False) -> list[str]:
    box = _BlockBox()
    box.add_all(nodes, verbatim)
    return box.finish()


def _is_block(element: Element) -> bool:
    """Return whether an element is block-level. Its inline style overrides the tag's default."""
    if element.display == "inline":
        return element.tag in _ALWAYS_BLOCK_TAGS
    return element.tag in _LINE_BREAKING_TAGS or element.display in _BLOCK_DISPLAYS


class _BlockBox:
    """Accumulates the rendered lines of one block."""

    def __init__(self, is_item: bool = False):
        self._is_item = is_item
        self._lines: list[str] = []
        self._run: list[str] = []
        self._verbatim = False
        self._wants_blank = False

    def finish(self) -> list[str]:
        self._end_line()
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines

    def add_all(
        self,
        nodes: Iterable[Element | str],
        verbatim: bool,
        markers: "_Markers | None" = None,
    ) -> None:
        for node in nodes:
            if isinstance(node, str):
                self._run.append(node)
                self._verbatim = verbatim
            elif node.tag == "br" and verbatim:
                self.add_all(["\n"], verbatim)
            elif node.tag == "br":
                self._wants_blank = not self._end_line()
            elif _is_block(node):
                self._add_block(
                    node, verbatim or node.tag in _PREFORMATTED_TAGS, markers
                )
            else:
                self.add_all(node.children, verbatim, markers)

    def _add_block(
        self, block: Element, verbatim: bool, markers: "_Markers | None"
    ) -> None:
        is_sublist = block.tag in LIST_TAGS and (self._is_item or markers is not None)
        needs_blank_line = block.tag in _PARAGRAPH_TAGS and not is_sublist
        self._end_line()
        self._wants_blank |= needs_blank_line
        if block.tag == "li":
            item = _BlockBox(is_item=True)
            item.add_all(block.children, verbatim)
            self._add_lines(
                _apply_hanging_indent(
                    markers.next(block) if markers else BULLET, item.finish()
                )
            )
        elif block.tag == "table":
            self._add_lines(_render_table(block, verbatim))
        elif block.tag in _INDENTED_TAGS:
            self._add_lines(
                _apply_hanging_indent(INDENT, _render_nodes(block.children, verbatim))
            )
        elif block.tag in LIST_TAGS and markers:
            self._add_lines(
                _apply_hanging_indent(INDENT, _render_nodes([block], verbatim))
            )
        elif block.tag in LIST_TAGS:
            self.add_all(block.children, verbatim, _Markers(block))
        else:
            self.add_all(block.children, verbatim, markers)
        self._end_line()
        self._wants_blank |= needs_blank_line

    def _end_line(self) -> bool:
        """Flush the buffered text and return whether it had any non-whitespace content."""
        text, self._run = "".join(self._run), []
        if not text or text.isspace():
            return False
        if self._verbatim:
            self._add_lines(
                [line.rstrip() for line in text.rstrip().lstrip("\n").split("\n")]
            )
        elif "  " in text or not text.isprintable():
            self._add_lines(
                [_IRREGULAR_WHITESPACE_PATTERN.sub(" ", text).rstrip().lstrip(" ")]
            )
        else:
            self._add_lines([text.strip(" ")])
        return True

    def _add_lines(self, lines: list[str]) -> None:
        if lines:
            if self._wants_blank and self._lines:
                self._lines.append("")
            self._lines += lines
            self._wants_blank = False


class _Markers:
    """Generates the bullets or numbers for the items of one list."""

    def __init__(self, list_element: Element):
        self._numbered = list_element.tag == "ol"
        self._step, start = 1, 1
        if "reversed" in list_element.attributes:
            items = (
                child
                for child in list_element.children
                if getattr(child, "tag", "") == "li"
            )
            self._step, start = -1, len(list(items))
        self._upcoming = _number(list_element, "start", start)

    def next(self, item: Element) -> str:
        if not self._numbered:
            return BULLET
        number = _number(item, "value", self._upcoming)
        self._upcoming = number + self._step
        return f"{number}. "


class _TableCell(NamedTuple):
    lines: list[str]
    column: int
    end_column: int
    to_right: bool


def _render_table(table: Element, verbatim: bool) -> list[str]:
    """Render a table. As in browsers, the caption and other non-cell content precede the rows."""
    non_cell_nodes: list[Element | str] = []
    rows = [
        [
            (cell, _render_nodes(cell.children, verbatim))
            for cell in _parts(row, CELL_TAGS, non_cell_nodes)
        ]
        for row in _parts(table, {"tr"}, non_cell_nodes)
    ]
    grid = _build_cell_grid(rows)
    body = _render_aligned_rows(grid) or [
        line for row in grid for line in _render_tabbed_row(row)
    ]
    return _render_nodes(non_cell_nodes, verbatim) + body


def _parts(
    parent: Element, tags: set | frozenset, unmatched: list
) -> Iterator[Element]:
    for child in parent.children:
        tag = getattr(child, "tag", "")
        if tag in tags:
            yield child
        elif tag in ROW_GROUP_TAGS or tag == "form":
            yield from _parts(child, tags, unmatched)
        else:
            unmatched.append(child)


def _build_cell_grid(
    rows: list[list[tuple[Element, list[str]]]],
) -> list[list[_TableCell]]:
    """Return each row's non-empty cells with the column ranges they span."""
    grid, occupied_until = [], {}
    for row_idx, row in enumerate(rows):
        grid.append([])
        column = 0
        for cell, lines in row:
            while occupied_until.get(column, 0) > row_idx:
                column += 1
            end = column + min(max(_number(cell, "colspan", 1), 1), MAX_COLSPAN)
            if (rowspan := _number(cell, "rowspan", 1)) > 1:
                occupied_until |= dict.fromkeys(range(column, end), row_idx + rowspan)
            if lines:
                right_aligned = cell.attributes.get("align", "").lower() == "right"
                grid[-1].append(_TableCell(lines, column, end, right_aligned))
            column = end
    return grid


def _render_aligned_rows(grid: list[list[_TableCell]]) -> list[str] | None:
    """Render rows with cells padded to their column widths, or return None if too wide."""
    cells = [cell for row in grid for cell in row]
    widths = [0] * max((cell.end_column for cell in cells), default=0)
    for cell in sorted(cells, key=lambda cell: cell.end_column - cell.column):
        available_width = sum(widths[cell.column : cell.end_column]) - COLUMN_GAP
        widths[cell.end_column - 1] += max(
            max(map(_display_width, cell.lines)) - available_width, 0
        )
    column_offsets = list(accumulate(widths, initial=0))
    if column_offsets[-1] - COLUMN_GAP > MAX_ALIGNED_WIDTH:
        return None
    return [line for row in grid for line in _render_padded_row(row, column_offsets)]


def _render_padded_row(row: list[_TableCell], column_offsets: list[int]) -> list[str]:
    lines = [""] * max((len(cell.lines) for cell in row), default=0)
    for cell in row:
        for line_idx, text in enumerate(cell.lines):
            start = column_offsets[cell.column]
            if cell.to_right:
                start = (
                    column_offsets[cell.end_column] - COLUMN_GAP - _display_width(text)
                )
            lines[line_idx] += " " * (start - _display_width(lines[line_idx])) + text
    return [line.rstrip() for line in lines]


def _render_tabbed_row(row: list[_TableCell]) -> list[str]:
    """Render a tab-separated row without padding, with one tab per preceding column."""
    lines = [[] for _ in range(max((len(cell.lines) for cell in row), default=0))]
    last_column = [0] * len(lines)
    for cell in row:
        for line_idx, text in enumerate(cell.lines):
            lines[line_idx].append(
                "\t" * (cell.column - last_column[line_idx]) + text.expandtabs()
            )
            last_column[line_idx] = cell.column
    return ["".join(parts).rstrip() for parts in lines]


def _display_width(text: str) -> int:
    """Return the width of the text in monospace columns."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (east_asian_width(char) in "WF") for char in text if not combining(char)
    )


def _apply_hanging_indent(marker: str, lines: list[str]) -> list[str]:
    prefixes = [marker] + [" " * len(marker)] * len(lines)
    return [line and prefix + line for prefix, line in zip(prefixes, lines)]


def _number(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
