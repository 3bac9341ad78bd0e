"""Extract the visible text of web pages, laid out as in a text browser.

Block elements start new lines, and paragraphs, headings, lists and tables are separated by a blank line.
List items get a bullet or number and a hanging indent. Table cells are padded to align columns.
Preformatted text keeps its whitespace; all other runs of whitespace collapse to a single space.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from itertools import accumulate, zip_longest
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshot.llm.frames import with_struct_fields
from longshot.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    ROW_GROUP_TAGS,
    Element,
    build_tree,
)
from longshot.llm.words import apply_text_udf

# Elements whose content browsers do not display, and elements with a margin in the default stylesheet.
HIDDEN_TAGS = frozenset(
    "script style title template noscript iframe noembed noframes datalist audio video rp".split()
)
PARAGRAPH_BREAK_TAGS = HEADING_TAGS | frozenset(
    "p blockquote dl figure hr ol pre table ul".split()
)
PREFORMATTED_TAGS = frozenset("pre textarea xmp".split())

# Wider cells are not truncated, but other rows are not padded to match them.
MAX_COLUMN_WIDTH = 60
MAX_CELL_SPAN = 100
COLUMN_GAP = 2

_WHITE_SPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_DECLARATION = re.compile(r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([\w-]+)")


class _Style(NamedTuple):
    """Style properties that an element inherits from its ancestors."""

    visible: bool = True
    preformatted: bool = False
    in_item: bool = False


def _compute_style(element: Element, parent_style: _Style) -> tuple[str, _Style]:
    """Return an element's display type ('none', 'block' or 'inline') and the style of its content."""
    tag, attributes = element.tag, element.attributes
    display = (
        "none"
        if tag in HIDDEN_TAGS
        else "block" if tag in BLOCK_TAGS or tag in ("caption", "option") else "inline"
    )
    style = (
        parent_style._replace(preformatted=True)
        if tag in PREFORMATTED_TAGS
        else parent_style
    )
    if "hidden" in attributes or tag == "dialog" and "open" not in attributes:
        display = "none"
    for name, value in _DECLARATION.findall(attributes.get("style", "").lower()):
        if name == "visibility" and value != "inherit":
            style = style._replace(visible=value not in ("hidden", "collapse"))
        elif name == "white-space":
            style = style._replace(preformatted=value.startswith("pre"))
        elif name == "display" and tag not in HIDDEN_TAGS:
            display = (
                "none"
                if value == "none"
                else "inline" if value.startswith(("inline", "contents")) else "block"
            )
    return display, style


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _display_width(line: str) -> int:
    """Return the number of columns a line occupies in a monospace font."""
    if line.isascii():
        return len(line)
    return sum(
        (
            0
            if unicodedata.combining(c)
            else 2 if unicodedata.east_asian_width(c) in "WF" else 1
        )
        for c in line
    )


class _TextFlow:
    """Text buffer for a page, list item or cell. Line breaks are deferred until more text is written."""

    def __init__(self) -> None:
        self._parts: list[str] = []
        self._breaks, self._blank = 0, False
        self._item_number: int | None = None

    def lines(self) -> list[str]:
        return "".join(self._parts).split("\n") if self._parts else []

    def _write(self, text: str) -> None:
        if self._parts:
            self._parts.append("\n" * self._breaks or " " * self._blank)
        self._parts.append(text)
        self._breaks, self._blank = 0, False

    def _add_text(self, text: str, style: _Style) -> None:
        if not style.visible:
            self._blank = True
        elif style.preformatted:
            if lines := text.rstrip("\n"):
                self._write(lines)
            self._breaks += len(text) - len(lines)
        else:
            text = _WHITE_SPACE.sub(" ", text)
            self._blank |= text.startswith(" ")
            if stripped := text.strip(" "):
                self._write(stripped)
                self._blank = text.endswith(" ")

    def add_content(self, element: Element, style: _Style) -> _TextFlow:
        is_collapsed = element.tag == "details" and "open" not in element.attributes
        for index, child in enumerate(element.children):
            if isinstance(child, Element):
                if not is_collapsed or child.tag == "summary":
                    self.add(child, style)
            elif not is_collapsed:
                self._add_text(
                    (
                        child.removeprefix("\n")
                        if not index and element.tag in PREFORMATTED_TAGS
                        else child
                    ),
                    style,
                )
        return self

    def add(self, element: Element, parent_style: _Style) -> _TextFlow:
        tag, (display, style) = element.tag, _compute_style(element, parent_style)
        if display == "none":
            return self
        is_list = tag in ("ul", "ol", "menu")
        margin = (
            0
            if display == "inline"
            else (
                2
                if tag in PARAGRAPH_BREAK_TAGS and not (is_list and style.in_item)
                else 1
            )
        )
        self._breaks = max(self._breaks, margin)
        if tag == "br":
            self._breaks += 1
        elif tag == "table":
            self._add_table(element, style)
        elif tag == "li" and margin:
            self._add_item(element, style)
        elif is_list:
            outer_item_number, self._item_number = self._item_number, (
                _parse_int_attribute(element, "start", 1) if tag == "ol" else None
            )
            self.add_content(element, style)._item_number = outer_item_number
        else:
            self.add_content(element, style)
        self._breaks = max(self._breaks, margin)
        return self

    def _add_item(self, item: Element, style: _Style) -> None:
        marker = "- "
        if self._item_number is not None:
            number = _parse_int_attribute(item, "value", self._item_number)
            marker, self._item_number = f"{number}. ", number + 1
        if lines := _TextFlow().add_content(item, style._replace(in_item=True)).lines():
            self._write(
                "\n".join(
                    [
                        marker + lines[0],
                        *(line and " " * len(marker) + line for line in lines[1:]),
                    ]
                )
            )

    def _add_table(self, table: Element, style: _Style) -> None:
        for caption, _ in _iter_visible_children(table, {"caption"}, style):
            self.add(caption, style)
        rows = _layout_cells(table, style)
        widths = [0] * max((cell.end for row in rows for cell in row), default=0)
        for cell in sorted(
            (cell for row in rows for cell in row),
            key=lambda cell: cell.end - cell.start,
        ):
            required_width = (
                min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH) + COLUMN_GAP
            )
            widths[cell.end - 1] += max(
                0, required_width - sum(widths[cell.start : cell.end])
            )
        column_offsets = list(accumulate(widths, initial=0))
        for row in rows:
            for texts in zip_longest(*(cell.lines for cell in row)):
                parts, line_width = [], 0
                for cell, text in zip(row, texts, strict=True):
                    if text:
                        parts.append(
                            " "
                            * max(
                                column_offsets[cell.start] - line_width,
                                COLUMN_GAP * bool(parts),
                            )
                            + text
                        )
                        line_width += _display_width(parts[-1])
                self._write("".join(parts))
                self._breaks = 1


class _Cell(NamedTuple):
    start: int
    end: int
    lines: list[str]


def _iter_visible_children(
    parent: Element, tags: set[str] | frozenset[str], parent_style: _Style
) -> Iterator[tuple[Element, _Style]]:
    for child in parent.children:
        display, style = _compute_style(child, parent_style)
        if child.tag in tags and display != "none":
            yield child, style


def _layout_cells(table: Element, style: _Style) -> list[list[_Cell]]:
    """Return each row's non-empty cells and their column ranges, skipping columns occupied by earlier rowspans."""
    rows = []
    for group, group_style in _iter_visible_children(table, ROW_GROUP_TAGS, style):
        rowspan_ends: dict[int, int] = {}
        for row_index, (row, row_style) in enumerate(
            _iter_visible_children(group, {"tr"}, group_style)
        ):
            cells, start = [], 0
            for cell, cell_style in _iter_visible_children(row, CELL_TAGS, row_style):
                while rowspan_ends.get(start, 0) > row_index:
                    start += 1
                end = start + min(
                    max(_parse_int_attribute(cell, "colspan", 1), 1), MAX_CELL_SPAN
                )
                rowspan_ends |= dict.fromkeys(
                    range(start, end),
                    row_index + _parse_int_attribute(cell, "rowspan", 1),
                )
                if lines := _TextFlow().add_content(cell, cell_style).lines():
                    cells.append(_Cell(start, end, lines))
                start = end
            rows.append(cells)
    return rows


def render_page(html: str) -> dict[str, str | None]:
    """Return a page's `title` (None if missing) and its visible `text`."""
    tree = build_tree(html)
    titles = (
        child
        for child in tree.children
        if isinstance(child, Element) and child.tag == "title"
    )
    title = next(
        (
            " ".join(_TextFlow().add_content(element, _Style()).lines())
            for element in titles
        ),
        None,
    )
    return {"title": title, "text": "\n".join(_TextFlow().add(tree, _Style()).lines())}


def extract_text(pages: DataFrame) -> DataFrame:
    """Add the `title` and all visible `text` extracted from each row's `html`, without a shuffle.

    Visibility is determined by tags, the `hidden` attribute and inline styles; stylesheets and scripts
    are ignored. A null or empty page yields a null title and empty text. Malformed markup is repaired as
    in a browser, and duplicate rows get identical results. Pages are never truncated by length or depth.
    Existing `title` and `text` columns are replaced, and empty input returns an empty DataFrame.
    """
    result_type = pa.struct({"title": pa.string(), "text": pa.string()})

    def render_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [render_page(html or "") for html in html_batch.to_pylist()], result_type
        )

    return with_struct_fields(
        pages,
        apply_text_udf(
            render_batch, "title string, text string", F.make_valid_utf8("html")
        ),
    )
