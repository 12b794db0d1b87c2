"""Constituent pages: fetched HTML whose first table lists the index members."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.functions.html import data_rows, first_table, has_table, plain_text, row_cells
from closingbell.functions.html_tables import page_tables as parse_tables


def extract_html_table(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rows of cell texts from the first table of every page that has one.

    ``row_no`` numbers the <td> rows from 1 in document order; header rows of
    <th> cells are skipped. ``keep`` names page columns carried along.
    """
    keep = keep or []
    with_table = pages.where(has_table("html"))
    rows = with_table.select(
        "page_id", *keep, F.posexplode(data_rows(first_table("html"))).alias("pos", "row")
    )
    return rows.select(
        "page_id", *keep, (F.col("pos") + 1).cast("int").alias("row_no"), row_cells(F.col("row")).alias("cells")
    )


def good_pages(pages: DataFrame) -> DataFrame:
    """Snapshots that can be used: status 200 and a table in the html."""
    return pages.where((F.col("http_status") == 200) & has_table("html"))


def newest_good_pages(pages: DataFrame) -> DataFrame:
    """Per url, the good page with the latest fetched_at (ties: larger page_id).

    The choice is made on the small (url, fetched_at, page_id) projection;
    only the chosen pages' html is carried on.
    """
    good = good_pages(pages)
    chosen = good.groupBy("url").agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")
    )
    return good.join(chosen, ["url", "page_id"], "left_semi")


def page_tables(pages: DataFrame) -> DataFrame:
    """Every row of every table of every page, as a reader sees it: page_id, table_no, row_no, cells.

    Tables are numbered by their start tags, nested ones included, and header rows count as
    rows. Merged cells stand in each place they cover; places that no cell covers are NULL.
    Pages whose html is NULL have no tables. A task holds one page's tables at a time.
    """

    def parse(batches):
        for batch in batches:
            for page_id, html in zip(batch.column("page_id"), batch.column("html"), strict=True):
                for number, table in enumerate(parse_tables(html.as_py() or ""), 1):
                    rows = list(table.grid())
                    if rows:
                        columns = [[page_id.as_py()] * len(rows), [number] * len(rows), range(1, len(rows) + 1), rows]
                        types = [pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.string())]
                        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], ["page_id", "table_no", "row_no", "cells"])

    found = pages.select("page_id", "html").mapInArrow(parse, "page_id long, table_no int, row_no int, cells array<string>")
    return found.withColumn("cells", F.transform("cells", plain_text))
