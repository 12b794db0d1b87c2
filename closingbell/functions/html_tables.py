"""Tables of an HTML page as a reader sees them, from one pass over its tags.

Follows the HTML standard where it matters for tables: end tags of rows and cells may be
missing, tables can stand inside cells, comments and scripts hold none, and merged cells
cover several places. Cells come back as markup-free text whose character references are
still written out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

#: A comment, a tag with its name and attributes, or another declaration.
_TAG = re.compile(r"""<!--(?:>|->|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>""", re.DOTALL)
_SPAN = r"""(?is)(?:^|[\s/"'])%s\s*=\s*["']?\s*\+?([0-9]+)"""
_SPANS = {name: re.compile(_SPAN % name) for name in ("colspan", "rowspan")}
#: Elements whose content is text, tags in it included.
_RAW = ("script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes")
#: Elements whose content no reader sees as text.
_UNSEEN = ("script", "style")
_GROUPS = ("thead", "tbody", "tfoot")
#: The standard's largest spans.
_MOST = {"colspan": 1000, "rowspan": 65534}


@dataclass
class Cell:
    is_data: bool
    colspan: int
    rowspan: int
    texts: list[str] = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(self.texts)


@dataclass
class Table:
    """Rows of cells, each row with the number of its row group."""

    rows: list[tuple[int, list[Cell]]] = field(default_factory=list)
    group: int = 0
    row: list[Cell] | None = None
    cell: Cell | None = None
    footnote: int = 0

    def open_row(self) -> None:
        self.cell, self.row, self.footnote = None, [], 0
        self.rows.append((self.group, self.row))

    def open_cell(self, is_data: bool, attributes: str) -> None:
        if self.row is None:
            self.open_row()
        self.cell, self.footnote = Cell(is_data, _span(attributes, "colspan"), _span(attributes, "rowspan")), 0
        self.row.append(self.cell)

    def end_group(self) -> None:
        self.cell = self.row = None
        self.group += 1

    def grid(self) -> Iterator[list[str | None]]:
        """All places of each row, equally many; merged cells stand in every place they cover."""
        covered: list[dict[int, Cell]] = [{} for _ in self.rows]
        ends = {group: k + 1 for k, (group, _) in enumerate(self.rows)}
        for at, (group, cells) in enumerate(self.rows):
            column, below = 0, ends[group]
            for cell in cells:
                while column in covered[at]:
                    column += 1
                for row in covered[at : min(below, at + cell.rowspan) if cell.rowspan else below]:
                    for place in range(column, column + cell.colspan):
                        row.setdefault(place, cell)
                column += cell.colspan
        width = max((max(row) + 1 for row in covered if row), default=0)
        for row in covered:
            yield [row[k].text if k in row else None for k in range(width)]


def _span(attributes: str, name: str) -> int:
    found = _SPANS[name].search(attributes)
    size = min(int(found[1][:9]), _MOST[name]) if found else 1
    return size if size or name == "rowspan" else 1


def page_tables(html: str) -> list[Table]:
    """All tables of a page in the order of their start tags."""
    found: list[Table] = []
    inside: list[Table] = []
    at = 0

    def read(text: str) -> None:
        if text and inside and inside[-1].cell and not inside[-1].footnote:
            inside[-1].cell.texts.append(text)

    while tag := _TAG.search(html, at):
        read(html[at : tag.start()])
        at, name = tag.end(), (tag[2] or "").lower()
        table = inside[-1] if inside else None
        if not name:
            continue
        if tag[1]:
            if name == "table" and inside:
                inside.pop()
            elif table and name in _GROUPS:
                table.end_group()
            elif table and name == "tr":
                table.cell = table.row = None
            elif table and name in ("td", "th", "caption"):
                table.cell = None
            elif table and name == "sup":
                table.footnote = max(0, table.footnote - 1)
        elif name in _RAW:
            end = re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE).search(html, at)
            if name not in _UNSEEN:
                read(html[at : end.start() if end else len(html)])
            at = end.start() if end else len(html)
        elif name == "table":
            if table and not table.cell:
                inside.pop()  # a table that starts between cells ends the one around it
            inside.append(Table())
            found.append(inside[-1])
        elif table and name in _GROUPS:
            table.end_group()
        elif table and name == "caption":
            table.cell = Cell(False, 1, 1)  # has text, and tables of its own, but no place in a row
        elif table and name == "tr":
            table.open_row()
        elif table and name in ("td", "th"):
            table.open_cell(name == "td", tag[3])
        elif table and name == "sup":
            table.footnote += 1
    read(html[at:])
    return found
