"""Landing objects: headed CSV text stored one object per row.

Objects are named ``{T} Three Year Daily Price History`` (history),
``{T} Updated Data as of {yyyy-MM-dd}`` (one day's update) or
``Company Info``. Each price body has a header whose first cell is empty, a
leading row-index column, then the columns of the equity or crypto layout.

Everything here is one scan over the object table: bodies are split into
lines with ``posexplode`` and cells are bound by position, so the number of
Spark jobs does not grow with the number of tickers or objects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbell import schemas
from closingbell.functions.parsing import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    empty_to_null,
    parse_double,
    parse_leading_date,
    parse_long,
    parse_truncated_long,
)

HISTORY_NAME = r"^(.+) Three Year Daily Price History$"
UPDATE_NAME = r"^(.+) Updated Data as of ([0-9]{4}-[0-9]{2}-[0-9]{2})$"
COMPANY_OBJECT_NAME = "Company Info"

# Value columns of each price layout after the row index, with the text rule
# used to read each cell: 'date', 'double', 'long', 'truncated' (a number
# truncated to a long) or 'text'.
EQUITY_LAYOUT = [
    ("date", "date"),
    ("close", "double"),
    ("high", "double"),
    ("low", "double"),
    ("open", "double"),
    ("volume", "long"),
    ("adjClose", "double"),
    ("adjHigh", "double"),
    ("adjLow", "double"),
    ("adjOpen", "double"),
    ("adjVolume", "long"),
    ("divCash", "double"),
    ("splitFactor", "double"),
    ("ticker", "text"),
]
CRYPTO_LAYOUT = [
    ("date", "date"),
    ("open", "double"),
    ("high", "double"),
    ("low", "double"),
    ("close", "double"),
    ("volume", "double"),
    ("volumeNotional", "double"),
    ("tradesDone", "truncated"),
    ("ticker", "text"),
]
LAYOUTS = {"equity": EQUITY_LAYOUT, "crypto": CRYPTO_LAYOUT}

_PARSERS = {
    "date": parse_leading_date,
    "double": parse_double,
    "long": parse_long,
    "truncated": parse_truncated_long,
    "text": empty_to_null,
}


def classify_objects(objects: DataFrame) -> DataFrame:
    """Adds ``kind`` ('equity', 'crypto', 'company' or NULL), ``name_ticker``,
    ``batch`` (update date, NULL for history) and ``is_history`` from the object name."""
    name = F.col("object_name")
    hist_t = F.regexp_extract(name, HISTORY_NAME, 1)
    upd_t = F.regexp_extract(name, UPDATE_NAME, 1)
    name_ticker = F.when(hist_t != "", hist_t).when(upd_t != "", upd_t)
    kind = (
        F.when(name == COMPANY_OBJECT_NAME, F.lit("company"))
        .when(name_ticker == schemas.CRYPTO_TICKER, F.lit("crypto"))
        .when(name_ticker.isNotNull(), F.lit("equity"))
    )
    batch = F.when(upd_t != "", F.regexp_extract(name, UPDATE_NAME, 2).try_cast("date"))
    return objects.withColumns(
        {"kind": kind, "name_ticker": name_ticker, "batch": batch, "is_history": hist_t != ""}
    )


def price_objects(objects: DataFrame, kind: str) -> DataFrame:
    """Equity or crypto landing objects, with name fields."""
    return classify_objects(objects).where(F.col("kind") == kind)


#: Stands before line breaks outside quotes while a body is cut; no CSV writer puts it there.
_CUT = "\x1e\n"


def quoted_lines(body: str) -> Column:
    """The records of a CSV text: line breaks inside quotes belong to their cell."""
    # Every other part between quotes is inside them; a doubled quote leaves an empty part, which keeps the count.
    parts = F.transform(F.split(F.col(body), '"', -1), lambda x, k: F.when(k % 2 == 0, F.replace(x, F.lit("\n"), F.lit(_CUT))).otherwise(x))
    return F.split(F.array_join(parts, '"'), _CUT, -1)


def body_lines(objects: DataFrame, lines: Column | None = None) -> DataFrame:
    """One row per data line after the header: ``line_no`` counts from 1 and
    ``line`` is its raw text. The empty remainder after a final newline is not a line."""
    lines = F.split(F.col("body"), "\n") if lines is None else lines
    exploded = objects.select(
        *[c for c in objects.columns if c != "body"],
        F.size(lines).alias("_n"),
        F.posexplode(lines).alias("line_no", "line"),
    )
    is_tail = (F.col("line_no") == F.col("_n") - 1) & (F.col("line") == "")
    return exploded.where((F.col("line_no") > 0) & ~is_tail).drop("_n")


def bind_cells(lines: DataFrame, layout) -> DataFrame:
    """Binds the cells of each line by position (the row index cell is dropped).

    Unparsable or missing cells are NULL; extra cells are ignored. Adds
    ``n_cells`` and ``type_error``: true when a non-empty cell breaks its type.
    """
    cells = F.split(F.col("line"), ",", -1)
    raw = {name: F.get(cells, i + 1) for i, (name, _) in enumerate(layout)}
    typed = {name: _PARSERS[rule](raw[name]).alias(name) for name, rule in layout}
    errors = [_type_error(raw[name], rule) for name, rule in layout if rule != "text"]
    return lines.select(
        *lines.columns,
        F.size(cells).alias("n_cells"),
        F.coalesce(*[F.when(e, F.lit(True)) for e in errors], F.lit(False)).alias("type_error"),
        *typed.values(),
    )


def _type_error(cell, rule):
    present = cell.isNotNull() & (cell != "")
    if rule == "date":
        return present & parse_leading_date(cell).isNull()
    if rule in ("long", "truncated"):
        return present & ~cell.rlike(INTEGER_PATTERN)
    return present & ~cell.rlike(NUMBER_PATTERN)


def parse_price_objects(objects: DataFrame, kind: str) -> DataFrame:
    """Every data line of every equity (or crypto) object, typed by the fixed layout.

    Output: the object columns (without body), ``line_no``, ``line``, ``n_cells``,
    ``type_error`` and the layout columns.
    """
    layout = LAYOUTS[kind]
    return bind_cells(body_lines(price_objects(objects, kind)), layout)


def scan_equity_csv(objects: DataFrame) -> DataFrame:
    """Typed rows of all equity landing objects, one per data line."""
    parsed = parse_price_objects(objects, "equity")
    return parsed.select(
        "object_id", F.col("line_no").cast("int"), *schemas.names(schemas.EQUITY_COLUMNS)
    )


def scan_crypto_csv(objects: DataFrame) -> DataFrame:
    """Typed rows of all crypto landing objects, one per data line."""
    parsed = parse_price_objects(objects, "crypto")
    return parsed.select(
        "object_id", F.col("line_no").cast("int"), *schemas.names(schemas.CRYPTO_COLUMNS)
    )


def scan_landing_batch(objects: DataFrame, batch: str) -> DataFrame:
    """One day's equity update batch for all tickers in a single scan, picked by object name."""
    picked = price_objects(objects, "equity").where(F.col("batch") == F.lit(batch).cast("date"))
    parsed = bind_cells(body_lines(picked), EQUITY_LAYOUT)
    values = [n for n in schemas.names(schemas.EQUITY_COLUMNS) if n != "ticker"]
    return parsed.select("object_id", "batch", F.col("name_ticker").alias("ticker"), *values)


def reject_rows(objects: DataFrame) -> DataFrame:
    """Price lines that do not fit their layout: wrong width, or a non-empty cell of the wrong type."""
    out = []
    for kind, layout in LAYOUTS.items():
        parsed = parse_price_objects(objects, kind)
        width = len(layout) + 1
        reason = F.when(F.col("n_cells") != width, F.lit("width")).when(F.col("type_error"), F.lit("type"))
        out.append(
            parsed.select(
                "object_id", "object_name", F.col("line_no").cast("int"), "line", reason.alias("reason")
            ).where(F.col("reason").isNotNull())
        )
    return out[0].unionByName(out[1])


# Company CSV: a row index, then the company columns; fields may be quoted.
_COMPANY_CSV_SCHEMA = "_c0 string, " + ", ".join(f"{n} string" for n in schemas.names(schemas.COMPANY_COLUMNS))


def parse_company_objects(objects: DataFrame) -> DataFrame:
    """Typed company rows from every object named 'Company Info' (row index dropped)."""
    picked = objects.where(F.col("object_name") == COMPANY_OBJECT_NAME)
    rec = F.from_csv(F.col("line"), _COMPANY_CSV_SCHEMA, {"escape": '"', "mode": "PERMISSIVE"})
    parsed = body_lines(picked, quoted_lines("body")).select("object_id", "line_no", rec.alias("r"))
    return parsed.select("object_id", "line_no", *company_cells(lambda name: F.col("r")[name]))


def company_cells(cell_of) -> list[Column]:
    """The typed company columns, from a function that gives the text cell of each."""
    cols = []
    for name, _ in schemas.COMPANY_COLUMNS:
        cell = cell_of(name)
        if name == "Date_First_Added":
            cols.append(parse_leading_date(cell).alias(name))
        elif name == "CIK":
            cols.append(parse_long(cell).alias(name))
        else:
            cols.append(empty_to_null(cell).alias(name))
    return cols


# ---------------------------------------------------------------- landing files


def landing_glob(folder: str, batch: str | None = None, history: bool = False) -> str:
    """A file-name pattern that picks one batch (or the history files) out of a landing folder.

    The pattern is resolved when files are listed, so only matching objects are read.
    """
    folder = folder.rstrip("/")
    if history:
        return f"{folder}/* Three Year Daily Price History"
    if batch is not None:
        return f"{folder}/* Updated Data as of {batch}"
    return f"{folder}/*"


def read_landing_files(spark, path: str, kind: str) -> DataFrame:
    """Headed landing CSV files (one object per file, named like landing objects).

    Cells are read as text with a fixed schema bound by position (the header
    is skipped, not matched), then typed with the same rules as stored
    objects; the ticker and batch come from the URL-decoded file name. A
    pattern that matches nothing gives an empty result instead of an error.
    """
    from pyspark.errors import AnalysisException

    layout = LAYOUTS[kind]
    text_schema = "_c0 string, " + ", ".join(f"`{n}` string" for n, _ in layout)
    try:
        raw = (
            spark.read.schema(text_schema)
            .option("header", True)
            .option("escape", '"')
            .option("mode", "PERMISSIVE")
            .csv(path)
            .select("*", F.url_decode(F.col("_metadata.file_name")).alias("object_name"))
        )
    except AnalysisException:
        raw = spark.createDataFrame([], text_schema + ", object_name string")
    named = classify_objects(raw).where(F.col("kind") == kind)
    typed = [_PARSERS[rule](F.col(name)).alias(name) for name, rule in layout]
    return named.select("object_name", "name_ticker", "batch", "is_history", *typed)
