"""Tables of made-up pages, written the ways that browsers accept."""

from datetime import date, datetime

import pytest

from closingbell.functions.html_tables import page_tables as parse_tables
from closingbell.plans.companies import membership_history
from closingbell.sources.pages import extract_html_table, page_tables

from rowcheck import data_dir

PAGE = "page_id long, url string, fetched_at timestamp, http_status int, html string"

OMITTED = "<TABLE><tr><th>Symbol<th>Name<tr><td>AAA<td>First &amp; Co<tr><td>BBB<td> Second<sup>[1]</sup></table>"
NESTED = """<table id=a><tr><td>AAA</td><td>x<table><tr><td>inner</td></tr></table> y</td></tr>
<tr><td>BBB</td><td>z</td></tr></table><table><tr><td>later</td></tr></table>"""
HIDDEN = "<!-- <table><tr><td>old</td></tr></table> --><script>var t = '<table><tr><td>s</td>';</script><table><tr><td>AAA</td></tr></table>"
UNCLOSED = "<table><tbody><tr><td>AAA<tbody><tr><td>BBB"


def pages(spark, *texts):
    return spark.createDataFrame([(k, "u", datetime(2024, 1, 1 + k), 200, x) for k, x in enumerate(texts)], PAGE)


@pytest.mark.parametrize(("html", "rows"), [
    (OMITTED, [["AAA", "First & Co"], ["BBB", "Second"]]),
    (NESTED, [["AAA", "x y"], ["BBB", "z"]]),
    (HIDDEN, [["AAA"]]),
    (UNCLOSED, [["AAA"], ["BBB"]]),
    ("<tablet><tr><td>no table</td></tr></tablet>", []),
    ("<!-- <table><tr><td>only here</td></tr></table> -->", []),
])
def test_first_table(spark, html, rows):
    assert [r.cells for r in extract_html_table(pages(spark, html)).orderBy("row_no").collect()] == rows


def grids(html):
    return [list(table.grid()) for table in parse_tables(html)]


def test_merged_cells_stand_in_every_place():
    html = """<table><thead><tr><th rowspan=2>Date</th><th colspan="2">Added</th></tr><tr><th>Ticker<th>Name</tr></thead>
    <tbody><tr><td rowspan=9>1<td>a<td>b<tr><td>c</tr></tbody><tr><td colspan=0>x</tr></table>"""
    assert grids(html) == [[["Date", "Added", "Added"], ["Date", "Ticker", "Name"], ["1", "a", "b"], ["1", "c", None], ["x", None, None]]]


def test_rows_reach_down_to_the_end_of_their_group():
    assert grids("<table><tr><td rowspan=0>a<td>b<tr><td>c<tbody><tr><td>d</table>") == [[["a", "b"], ["a", "c"], ["d", None]]]


def test_of_overlapping_cells_the_earlier_counts():
    assert grids("<table><tr><td>a<td rowspan=2>b<tr><td colspan=2>c<td>d</table>") == [[["a", "b", None], ["c", "b", "d"]]]


def test_nested_and_stray_markup():
    assert grids(NESTED) == [[["AAA", "x y"], ["BBB", "z"]], [["inner"]], [["later"]]]
    assert grids(HIDDEN) == [[["AAA"]]]
    assert grids("<td>stray</td><table><caption>title<table><tr><td>in title</table></caption><td title='a>b'>no row<table></table></table>") == [[["no row"]], [["in title"]], []]
    assert grids("<table><tr><td>a</td><table><tr><td>b</table>") == [[["a"]], [["b"]]]
    assert grids("") == grids("a < b <!-- never closed <table><tr><td>") == []


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_both_readers_agree_on_stored_pages(spark, scale):
    stored = spark.read.parquet(f"{data_dir(scale)}/listing_pages.parquet")
    first = {(r.page_id, tuple(r.cells)) for r in extract_html_table(stored).collect()}
    every = page_tables(stored).where("table_no = 1").collect()
    assert first and first <= {(r.page_id, tuple(r.cells)) for r in every}
    assert len(every) - len(first) == len({r.page_id for r in every})  # one header row a page


def test_membership_is_traced_back(spark):
    """Made-up changes: joined, left, came back, both on one day, and a row listed twice."""
    changes = [("2024-01-10 (a note)", "NEW", "OUT"), ("2023-05-01", "BACK", ""), ("2022-03-01", "", "BACK"), ("2021-01-01", "SAME", "SAME"),
               ("2024-01-10", "NEW", "OUT"), ("2020-06-01", "SAME", ""), ("soon", "X", "Y")]
    html = "<table><tr><th>Symbol</th></tr>" + "".join(f"<tr><td>{x}</td><td>n</td></tr>" for x in ("NEW", "BACK", "SAME", "OLD")) + "</table>"
    html += "<table><tr><th>Date<th>Added<th>Removed" + "".join("<tr>" + "".join(f"<td>{x}" for x in row) for row in changes) + "</table>"
    found = {(r.symbol, r.member_from, r.member_to) for r in membership_history(pages(spark, "<table></table>", html)).collect()}
    assert found == {
        ("NEW", date(2024, 1, 10), None), ("OUT", None, date(2024, 1, 10)), ("BACK", None, date(2022, 3, 1)),
        ("BACK", date(2023, 5, 1), None), ("SAME", date(2020, 6, 1), None), ("OLD", None, None),
    }
