"""Price rows from the HTML of one stored page.

A small tolerant reader over the standard library's HTMLParser that
follows the browser rules the pages rely on: cells and rows close
implicitly, rows outside thead/tfoot belong to an implied tbody, and
entities are decoded. Everything inside an element of class ``modal`` is
ignored. This is a per-page helper called from a Spark task.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

_VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr",
}
_RAW_TEXT = {"script", "style"}
_NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


# The open elements that each start tag ends, up to the table around it.
_ENDS = {
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "tbody": ("td", "th", "tr", "tbody", "thead", "tfoot"),
    "thead": ("td", "th", "tr", "tbody", "thead", "tfoot"),
    "tfoot": ("td", "th", "tr", "tbody", "thead", "tfoot"),
}


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[dict] = []
        self.tables: list[dict] = []
        self.rows: list[dict] = []
        self.raw_depth = 0

    def _flags(self) -> tuple[bool, bool]:
        top = self.stack[-1] if self.stack else None
        return (top["modal"], top["container"]) if top else (False, False)

    def _close_cell(self, table: dict) -> None:
        row = table.get("row")
        if row is not None and row.get("cell") is not None:
            cell = row.pop("cell")
            if cell["tag"] == "td":
                row["cells"].append("".join(cell["text"]).strip())

    def _close_row(self, table: dict) -> None:
        self._close_cell(table)
        table["row"] = None

    def _end_implied(self, tag: str) -> None:
        """Close what a new cell, row or section of the same table ends without a tag."""
        ends = _ENDS.get(tag, ())
        while self.stack and self.stack[-1]["tag"] != "table" and any(e["tag"] in ends for e in self._in_table()):
            self.stack.pop()

    def _in_table(self) -> list[dict]:
        inner = max((i for i, e in enumerate(self.stack) if e["tag"] == "table"), default=-1)
        return self.stack[inner + 1 :]

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Markup such as <![if x]> is a comment, as in browsers."""
        return self.parse_bogus_comment(i)

    def handle_starttag(self, tag: str, attrs) -> None:
        tag = tag.lower()
        if tag in _VOID:
            return
        self._end_implied(tag)
        attr = {k.lower(): (v or "") for k, v in attrs}
        modal, container = self._flags()
        modal = modal or "modal" in attr.get("class", "").split()
        container = container or attr.get("id") == "tableContainer1"
        if tag in _RAW_TEXT:
            self.raw_depth += 1
        table = self.tables[-1] if self.tables else None
        if tag in ("td", "th") and table is not None and table.get("row") is not None:
            self._close_cell(table)
            if not modal:
                table["row"]["cell"] = {"tag": tag, "text": []}
        elif tag == "tr" and table is not None:
            self._close_row(table)
            table["row"] = {
                "cells": [],
                "tbody": table["section"] in (None, "tbody"),
                "modal": modal,
                "container": container,
            }
            self.rows.append(table["row"])  # rows count in the order they open
        elif tag in ("tbody", "thead", "tfoot") and table is not None:
            self._close_row(table)
            table["section"] = tag
        self.stack.append({"tag": tag, "modal": modal, "container": container})
        if tag == "table":
            self.tables.append({"section": None, "row": None, "depth": len(self.stack)})

    def handle_endtag(self, tag: str) -> None:
        tag = tag.lower()
        if tag in _VOID:
            return
        if not any(e["tag"] == tag for e in self.stack):
            return
        table = self.tables[-1] if self.tables else None
        if table is not None:
            if tag in ("td", "th"):
                self._close_cell(table)
            elif tag == "tr":
                self._close_row(table)
            elif tag in ("tbody", "thead", "tfoot"):
                self._close_row(table)
                table["section"] = None
            elif tag == "table":
                self._close_row(table)
        while self.stack:
            e = self.stack.pop()
            if e["tag"] in _RAW_TEXT:
                self.raw_depth = max(0, self.raw_depth - 1)
            if e["tag"] == "table" and self.tables:
                inner = self.tables.pop()
                self._close_row(inner)
            if e["tag"] == tag:
                break

    def handle_data(self, data: str) -> None:
        if self.raw_depth or not self.tables or self._flags()[0]:
            return
        row = self.tables[-1].get("row")
        if row is not None and row.get("cell") is not None:
            row["cell"]["text"].append(data)

    def finish(self) -> list[dict]:
        self.close()
        while self.tables:
            self._close_row(self.tables.pop())
        return self.rows


def cell_number(text: str) -> float | None:
    """A price cell as a finite number after removing $, commas and spaces."""
    s = text.replace("$", "").replace(",", "").replace(" ", "").strip()
    if not _NUMBER.fullmatch(s):
        return None
    value = float(s)
    return value if math.isfinite(value) else None


def table_rows(html: str | None) -> list[list[str]]:
    """The td texts of the page's price table rows, in document order.

    Rows come from the first source that has any: tbody rows inside
    #tableContainer1, then tbody rows of any table; rows inside a modal
    element never count.
    """
    if not html:
        return []
    reader = _Reader()
    reader.feed(html)
    rows = reader.finish()
    body = [r for r in rows if r["tbody"] and not r["modal"]]
    inside = [r for r in body if r["container"]]
    chosen = inside if inside else body
    return [r["cells"] for r in chosen]


def price_rows(html: str | None) -> list[tuple[int, str, float]]:
    """(row_no, date_text, price) for rows with two or more cells, a
    non-empty first cell and a numeric second cell."""
    out = []
    for no, cells in enumerate(table_rows(html), start=1):
        if len(cells) < 2 or not cells[0]:
            continue
        value = cell_number(cells[1])
        if value is not None:
            out.append((no, cells[0], value))
    return out
