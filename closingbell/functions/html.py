"""Cell text out of HTML table markup, with built-in Spark expressions only.

Rows, cells and tags are found with regular expressions, the first table by
following which tables open and close inside it. Character references that end in a semicolon are decoded in place as HTML5 defines them:
all named ones, and numeric ones (``&#233;``, ``&#x263A;``) with its
replacements for invalid numbers. Unknown names are left as written. White space, including no-break spaces, is
then collapsed and trimmed.
"""

from __future__ import annotations

import html
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Comments, scripts and styles: tags in them don't count.
UNSEEN = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)"
TABLE_START = r"(?i)<table[\s/>]"
_ROW_END = r"</?(?:tr|thead|tbody|tfoot|table)\b|\z"
TABLE_ROW = rf"(?is)<tr\b.*?(?={_ROW_END})"
DATA_CELL = rf"(?is)<td\b[^>]*>(.*?)(?=</?t[dh]\b|{_ROW_END})"

CHARACTER_REFERENCE = r"&(#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);"
NAMED_REFERENCES = {name[:-1]: text for name, text in html5.items() if name.endswith(";")}

# Numbers that stand for another character than their own, or for none: controls and non-characters.
_ODD_NUMBERS = [*range(0xA0), *range(0xFDD0, 0xFDF0), *(plane << 16 | low for plane in range(17) for low in (0xFFFE, 0xFFFF))]
_ODD_REFERENCES = {str(n): text for n in _ODD_NUMBERS if (text := html.unescape(f"&#{n};")) != chr(n)}


def _lookup(table: dict[str, str], key: Column) -> Column:
    """The value of a key in a table that becomes one literal of the plan; NULL without one."""
    keys, values = (F.split(F.lit("\x01".join(x)), "\x01", -1) for x in (table.keys(), table.values()))
    return F.try_element_at(F.map_from_arrays(keys, values), key)


def _reference_text(ref: Column) -> Column:
    """The text a reference body ('amp', '#233', '#x263A') stands for."""
    is_hex = F.lower(F.substring(ref, 2, 1)) == "x"
    digits = F.regexp_replace(ref, "^#[xX]?0*", "")
    number = F.when(F.length(digits) > 7, F.lit(1 << 32)).when(digits == "", F.lit(0)).when(is_hex, F.conv(digits, 16, 10).cast("long")).otherwise(digits.try_cast("long"))
    invalid = (number > 0x10FFFF) | number.between(0xD800, 0xDFFF)
    own = F.decode(F.unhex(F.lpad(F.hex(F.when(~invalid, number)), 8, "0")), "UTF-32")
    from_number = F.when(invalid, "\ufffd").otherwise(F.coalesce(_lookup(_ODD_REFERENCES, number.cast("string")), own))
    from_name = F.coalesce(_lookup(NAMED_REFERENCES, ref), F.concat(F.lit("&"), ref, F.lit(";")))
    return F.when(ref.startswith("#"), from_number).otherwise(from_name)


def decode_references(text: Column) -> Column:
    """Replaces character references in ``text`` by the characters they stand for."""
    pieces = F.split(text, CHARACTER_REFERENCE, -1)
    refs = F.regexp_extract_all(text, F.lit(CHARACTER_REFERENCE), 1)
    decoded = F.transform(refs, _reference_text)
    rest = F.zip_with(decoded, F.slice(pieces, 2, F.size(pieces)), lambda d, p: F.concat(d, p))
    return F.concat(F.get(pieces, 0), F.array_join(rest, ""))


def strip_markup(c: Column) -> Column:
    """Drops <sup> footnotes, then every other tag."""
    no_sup = F.regexp_replace(c, r"(?is)<sup\b.*?</sup>", "")
    return F.regexp_replace(no_sup, r"(?s)<[^>]*>", "")


def plain_text(c: Column) -> Column:
    """Text without markup as a reader sees it: references decoded, white space collapsed and trimmed."""
    decoded = F.when(c.contains("&"), decode_references(c)).otherwise(c)
    return F.trim(F.regexp_replace(decoded, r"(?U)\s+", " "))


def cell_text(c: Column) -> Column:
    """Visible text of a cell's markup."""
    return plain_text(strip_markup(c))


def has_table(html: Column | str) -> Column:
    """Whether a page has a table outside comments, scripts and styles."""
    html = F.col(html) if isinstance(html, str) else html
    return html.rlike(TABLE_START) & F.regexp_replace(html, UNSEEN, "").rlike(TABLE_START)


def first_table(html: Column | str) -> Column:
    """Markup of the first <table> of a page, without tables inside it; '' when there is none.

    The page is cut before each start and end of a table. One pass over the parts counts
    how many tables are open and keeps what lies directly in the first.
    """
    html = F.col(html) if isinstance(html, str) else html
    parts = F.split(F.regexp_replace(html, UNSEEN, ""), r"(?i)(?=</?table[\s/>])")
    start = F.struct(F.lit(0).alias("depth"), F.array().cast("array<string>").alias("kept"))

    def step(state, part):
        change = F.when(part.rlike(r"(?i)\A<table[\s/>]"), 1).when(part.rlike(r"(?i)\A</table[\s/>]"), -1).otherwise(0)
        ended = (state["depth"] < 0) | ((state["depth"] == 1) & (change == -1))
        depth = F.when(ended, -1).otherwise(F.greatest(state["depth"] + change, F.lit(0)))
        inner = F.regexp_replace(part, r"(?i)\A</?table[^>]*>", "")
        return F.struct(depth.alias("depth"), F.when(depth == 1, F.array_append(state["kept"], inner)).otherwise(state["kept"]).alias("kept"))

    return F.aggregate(parts, start, step, lambda state: F.array_join(state["kept"], ""))


def data_rows(table: Column) -> Column:
    """The <tr> elements of a table that hold <td> cells, in document order."""
    rows = F.regexp_extract_all(table, F.lit(TABLE_ROW), 0)
    return F.filter(rows, lambda r: r.rlike(r"(?i)<td\b"))


def row_cells(row: Column) -> Column:
    """Cell texts of a row, in order."""
    return F.transform(F.regexp_extract_all(row, F.lit(DATA_CELL), 1), cell_text)
