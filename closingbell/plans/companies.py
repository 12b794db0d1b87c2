"""Company dimension and ticker universe from fetched constituent pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closingbell import schemas
from closingbell.functions.market import normalize_symbol
from closingbell.functions.parsing import empty_to_null, parse_digits_long, parse_leading_date
from closingbell.operators.dedup import keep_latest
from closingbell.sources import landing
from closingbell.sources.pages import extract_html_table, good_pages, newest_good_pages, page_tables
from closingbell.sources.sinks import read_company_csv, write_company_csv
from closingbell.sources.tables import Warehouse


def company_rows(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Company rows of the first table of each page, before any correction.

    Cells map in order to the company columns; text cells that are empty are
    NULL, the date is the leading yyyy-MM-dd and the CIK the digits as a long.
    """
    rows = extract_html_table(pages, keep)
    cols = []
    for i, (name, _) in enumerate(schemas.COMPANY_COLUMNS):
        cell = F.get(F.col("cells"), i)
        if name == "Date_First_Added":
            cols.append(parse_leading_date(cell).alias(name))
        elif name == "CIK":
            cols.append(parse_digits_long(cell).alias(name))
        else:
            cols.append(empty_to_null(cell).alias(name))
    return rows.select("page_id", "row_no", *(keep or []), *cols)


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """The winning CIK fix per symbol: newest recorded_at, ties to the larger cik.

    Symbols are compared trimmed and upper-cased (``symbol_key``).
    """
    key = F.upper(F.trim(F.col("symbol")))
    return (
        corrections.withColumn("symbol_key", key)
        .groupBy("symbol_key")
        .agg(F.max_by(F.struct("cik", "recorded_at"), F.struct("recorded_at", "cik")).alias("w"))
        .select("symbol_key", F.col("w.cik").alias("cik"), F.col("w.recorded_at").alias("recorded_at"))
    )


def _with_correction(rows: DataFrame, corrections: DataFrame) -> DataFrame:
    fixes = latest_corrections(corrections).withColumnsRenamed({"cik": "fix_cik", "recorded_at": "fix_recorded_at"})
    return rows.join(fixes, F.upper(rows["Symbol"]) == fixes["symbol_key"], "left")


def benchmark_company(spark: SparkSession) -> DataFrame:
    """The constant company row of the benchmark ticker."""
    values = [
        F.lit(v).cast(t).alias(n) for v, (n, t) in zip(schemas.BENCHMARK_COMPANY_ROW, schemas.COMPANY_COLUMNS)
    ]
    return spark.range(1).select(*values)


def company_table(pages: DataFrame, corrections: DataFrame) -> DataFrame:
    """The company dimension: page rows with keyed CIK corrections, plus the benchmark row."""
    fixed = _with_correction(company_rows(newest_good_pages(pages)), corrections)
    rows = fixed.withColumn("CIK", F.coalesce(F.col("fix_cik"), F.col("CIK"))).select(
        *schemas.names(schemas.COMPANY_COLUMNS)
    )
    return rows.unionByName(benchmark_company(pages.sparkSession))


def cik_patches(pages: DataFrame, corrections: DataFrame) -> DataFrame:
    """Page rows whose CIK a correction changes: Symbol, page_cik, cik, recorded_at."""
    fixed = _with_correction(company_rows(newest_good_pages(pages)), corrections)
    changed = F.col("fix_cik").isNotNull() & ~F.col("fix_cik").eqNullSafe(F.col("CIK"))
    return fixed.where(changed).select(
        "Symbol",
        F.col("CIK").alias("page_cik"),
        F.col("fix_cik").alias("cik"),
        F.col("fix_recorded_at").alias("recorded_at"),
    )


def ticker_universe(pages: DataFrame) -> DataFrame:
    """Tickers to load: first-column symbols of the newest good page per url in the
    vendor's form ('.' -> '-'), plus the benchmark; one row per ticker."""
    rows = extract_html_table(newest_good_pages(pages))
    symbols = rows.select(normalize_symbol(F.get(F.col("cells"), 0)).alias("ticker"))
    bench = pages.sparkSession.range(1).select(F.lit(schemas.BENCHMARK_TICKER).alias("ticker"))
    return symbols.where(F.col("ticker").isNotNull() & (F.col("ticker") != "")).unionByName(bench).distinct()


def universe_changes(pages: DataFrame) -> DataFrame:
    """Symbols added and removed between consecutive good snapshots of each url.

    Snapshots are ordered per url by (fetched_at, page_id). A symbol was added where the
    snapshot before lacks it, and removed where the next one does; each page is parsed once.
    """
    good = good_pages(pages)
    in_time = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    snapshots = good.select(
        "page_id", "url", "fetched_at",
        F.row_number().over(in_time).alias("snap"), F.lead("fetched_at").over(in_time).alias("next_at"),
    )
    members = extract_html_table(good).select("page_id", F.get("cells", 0).alias("symbol"))
    members = members.where(F.col("symbol") != "").distinct().join(snapshots, "page_id")
    by_snapshot = Window.partitionBy("url", "symbol").orderBy("snap")
    before, after = F.lag("snap").over(by_snapshot), F.lead("snap").over(by_snapshot)
    added = (F.col("snap") > 1) & ~before.eqNullSafe(F.col("snap") - 1)
    removed = F.col("next_at").isNotNull() & ~after.eqNullSafe(F.col("snap") + 1)
    changes = F.array(
        F.when(added, F.struct("fetched_at", "symbol", F.lit("added").alias("change"))),
        F.when(removed, F.struct(F.col("next_at").alias("fetched_at"), "symbol", F.lit("removed").alias("change"))),
    )
    return members.select("url", F.array_compact(changes).alias("changes")).select("url", F.inline("changes"))


def snapshot_companies(pages: DataFrame) -> DataFrame:
    """The companies of every snapshot: url, its number ``snap``, fetched_at, next_at and the company columns.

    The snapshots of a url are its good pages by fetched_at (of equal times the largest
    page_id); ``next_at`` is the time of the one after, NULL for the newest.
    """
    good = good_pages(pages)
    in_time = Window.partitionBy("url").orderBy("fetched_at")
    snapshots = good.groupBy("url", "fetched_at").agg(F.max("page_id").alias("page_id")).select(
        "url", "fetched_at", "page_id",
        F.row_number().over(in_time).alias("snap"), F.lead("fetched_at").over(in_time).alias("next_at"),
    )
    members = company_rows(good, keep=["url", "fetched_at"]).where(F.col("Symbol").isNotNull())
    members = members.join(snapshots, ["url", "fetched_at", "page_id"])
    return keep_latest(members, ["url", "snap", "Symbol"], ["row_no"])


def company_versions(pages: DataFrame) -> DataFrame:
    """Each company's data over time: one row per unbroken run of snapshots that agree on it.

    A run is valid from its first snapshot until the one after its last. Windows
    hold one row per snapshot of a url, or per snapshot of one of its symbols.
    """
    columns = schemas.names(schemas.COMPANY_COLUMNS)
    data = F.struct(*columns[1:])
    by_snapshot = Window.partitionBy("url", "Symbol").orderBy("snap")
    continues = (F.lag("snap").over(by_snapshot) == F.col("snap") - 1) & F.lag("data").over(by_snapshot).eqNullSafe(F.col("data"))
    starts = snapshot_companies(pages).withColumn("data", data).withColumn("starts", F.when(continues, 0).otherwise(1))
    runs = starts.withColumn("run", F.sum("starts").over(by_snapshot)).groupBy("url", "Symbol", "run").agg(
        F.min_by("data", "snap").alias("data"),
        F.min("fetched_at").alias("valid_from"),
        F.max_by("next_at", "snap").alias("valid_to"),
    )
    return runs.select("url", "Symbol", "data.*", "valid_from", "valid_to")


def symbol_changes(pages: DataFrame) -> DataFrame:
    """Companies that changed their symbol between consecutive snapshots of a url: old, new, changed_at.

    The old symbol left and the new one joined with the same CIK, and no other symbol of
    that CIK did either. ``changed_at`` is the time of the later snapshot.
    """
    members = snapshot_companies(pages)
    around = Window.partitionBy("url", "Symbol").orderBy("snap")
    moves = F.array_compact(F.array(
        F.when((F.col("snap") > 1) & ~F.lag("snap").over(around).eqNullSafe(F.col("snap") - 1), F.struct(F.col("fetched_at").alias("changed_at"), F.lit(True).alias("joined"))),
        F.when(F.col("next_at").isNotNull() & ~F.lead("snap").over(around).eqNullSafe(F.col("snap") + 1), F.struct(F.col("next_at").alias("changed_at"), F.lit(False).alias("joined"))),
    ))
    found = members.select("url", "Symbol", "CIK", moves.alias("moves")).select("url", "Symbol", "CIK", F.inline("moves"))
    pairs = found.where("CIK is not null").groupBy("url", "changed_at", "CIK").agg(
        F.count_if("joined").alias("new_ones"), F.count_if(~F.col("joined")).alias("old_ones"),
        F.max(F.when(~F.col("joined"), F.col("Symbol"))).alias("old"), F.max(F.when(F.col("joined"), F.col("Symbol"))).alias("new"),
    )
    return pairs.where("new_ones = 1 and old_ones = 1").select("old", "new", "changed_at").distinct()


def membership_history(pages: DataFrame) -> DataFrame:
    """Each unbroken stay of a symbol in the index, traced back from the newest good page per url.

    The first table lists today's members, the second the changes: date, symbol added,
    symbol removed. After its last change a symbol is in if it is a member today; before a
    change it was in if the change removed it. member_from and member_to are the dates of
    the changes that began and ended the stay, NULL if none is listed.
    """
    newest = newest_good_pages(pages)
    urls = newest.select("page_id", "url")
    today = extract_html_table(newest, ["url"]).select("url", F.get("cells", 0).alias("symbol")).where("symbol != ''").distinct()
    listed = page_tables(newest).where("table_no = 2").select("page_id", parse_leading_date(F.get("cells", 0)).alias("date"), "cells").join(urls, "page_id")
    sides = F.array(*(F.struct(F.get("cells", k).alias("symbol"), F.lit(k == 2).alias("was_in")) for k in (1, 2)))
    changes = listed.where("date is not null").select("url", "date", F.inline(sides)).where("symbol != ''")
    # A symbol that one day both added and removed was in before that day.
    changes = changes.groupBy("url", "symbol", "date").agg(F.max("was_in").alias("was_in"))
    ends = today.withColumns({"date": F.lit(None).cast("date"), "was_in": F.lit(True)})
    gone = changes.select("url", "symbol").distinct().join(today, ["url", "symbol"], "left_anti")
    ends = ends.unionByName(gone.withColumns({"date": F.lit(None).cast("date"), "was_in": F.lit(False)}))
    in_time = Window.partitionBy("url", "symbol").orderBy(F.col("date").asc_nulls_last())
    periods = changes.unionByName(ends).withColumn("since", F.lag("date").over(in_time)).where("was_in")
    starts = F.when(F.lag("date").over(in_time).eqNullSafe(F.col("since")) & F.col("since").isNotNull(), 0).otherwise(1)
    stays = periods.withColumn("starts", starts).withColumn("stay", F.sum("starts").over(in_time))
    first, last = F.min_by("since", F.coalesce("since", F.lit("0001-01-01").cast("date"))), F.max_by("date", F.coalesce("date", F.lit("9999-12-31").cast("date")))
    return stays.groupBy("url", "symbol", "stay").agg(first.alias("member_from"), last.alias("member_to")).drop("stay")


# ---------------------------------------------------------------- jobs


def company_dimension_build(spark: SparkSession, source: str, workspace: str | None = None) -> DataFrame:
    """Builds the company table from the newest good page per url and replaces it."""
    wh = Warehouse(spark, source, workspace)
    return wh.replace(company_table(wh.base("listing_pages"), wh.base("cik_corrections")), "stock_info")


def company_history(spark: SparkSession, source: str, workspace: str | None = None) -> DataFrame:
    """Builds the history of company data from all stored pages and replaces it."""
    wh = Warehouse(spark, source, workspace)
    return wh.replace(company_versions(wh.base("listing_pages")), "company_history")


def land_company_csv(spark: SparkSession, source: str, workspace: str | None = None) -> DataFrame:
    """Lands the company table as the CSV file 'Company Info' and reads it back."""
    wh = Warehouse(spark, source, workspace)
    path = wh.path(f"landing/{landing.COMPANY_OBJECT_NAME}")
    write_company_csv(company_table(wh.base("listing_pages"), wh.base("cik_corrections")), path)
    return read_company_csv(spark, path)


def patch_company_cik(spark: SparkSession, source: str) -> DataFrame:
    """Which companies' CIK the keyed corrections change, and to what."""
    wh = Warehouse(spark, source)
    return cik_patches(wh.base("listing_pages"), wh.base("cik_corrections"))


def ticker_universe_job(spark: SparkSession, source: str) -> DataFrame:
    """The tickers to load from the stored constituent pages."""
    return ticker_universe(Warehouse(spark, source).base("listing_pages"))


def universe_changes_job(spark: SparkSession, source: str) -> DataFrame:
    """Index additions and removals between consecutive snapshots."""
    return universe_changes(Warehouse(spark, source).base("listing_pages"))


def extract_html_table_job(spark: SparkSession, source: str) -> DataFrame:
    """Rows of cell texts from the first table of every stored page."""
    return extract_html_table(Warehouse(spark, source).base("listing_pages"))


def index_membership_history(spark: SparkSession, source: str) -> DataFrame:
    """When each company was in the index, from the newest page's members and changes."""
    return membership_history(Warehouse(spark, source).base("listing_pages"))


def page_tables_job(spark: SparkSession, source: str) -> DataFrame:
    """Every table of every stored page as a reader sees it."""
    return page_tables(Warehouse(spark, source).base("listing_pages"))


def company_csv_load(spark: SparkSession, source: str, workspace: str | None = None) -> DataFrame:
    """Loads the 'Company Info' landing objects into the typed company table, replacing it."""
    wh = Warehouse(spark, source, workspace)
    rows = landing.parse_company_objects(wh.base("landing_objects"))
    return wh.replace(rows.select(*schemas.names(schemas.COMPANY_COLUMNS)).distinct(), "stock_info")
