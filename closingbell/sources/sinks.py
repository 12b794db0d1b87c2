"""CSV files in the landing area.

Every landing writes into a folder of its own and is recorded once it is
complete. Readers take each batch from its newest recorded landing, so a batch
that is landed again is replaced as a whole (tickers it no longer holds are
gone), and a landing that fails halfway changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from closingbell import schemas
from closingbell.sources.landing import company_cells

#: Quotes are doubled inside quoted cells, and no cell is trimmed. NULL is an empty cell.
_EXACT_TEXT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "",
}

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _record(batches: DataFrame, path: str, landing: str) -> None:
    recorded = batches.select("batch", F.lit(landing).alias("landing"), F.current_timestamp().alias("landed_at"))
    recorded.coalesce(1).write.mode("append").parquet(f"{path}/landed")


def _newest_landings(spark: SparkSession, path: str) -> DataFrame:
    """The landing that counts for each batch."""
    landed = spark.read.schema("batch date, landing string, landed_at timestamp").parquet(f"{path}/landed")
    return landed.groupBy("batch").agg(F.max_by("landing", F.struct("landed_at", "landing")).alias("landing"))


def write_landing_csv(df: DataFrame, path: str, columns: list[str]) -> None:
    """Headed CSV per (batch, ticker) in a fixed column order, in one distributed write.

    Files are small and many, so the work is spread by their number: partitions that are
    asked for by number are not put together because they hold few bytes. Which batches
    there are is noted while they are written, as reading them would open every file again.
    """
    spark, landing, written = df.sparkSession, uuid.uuid4().hex, Observation()
    files = f"{path}/files/landing={landing}"
    (
        df.select("batch", "ticker", *columns)
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "batch", "ticker")
        .observe(written, F.collect_set(F.coalesce(F.unix_date("batch").cast("string"), F.lit(""))).alias("days"))
        .write.mode("errorifexists")
        .option("header", True)
        .partitionBy("batch", "ticker")
        .csv(files)
    )
    days = spark.createDataFrame([(int(day) if day else None,) for day in written.get["days"]], "day int")
    _record(days.select(F.date_from_unix_date("day").alias("batch")), path, landing)


def read_landing_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of :func:`write_landing_csv`, each batch as it was landed last."""
    files = read_csv_folders(spark, f"{path}/files", schema, ["landing"])
    newest = _newest_landings(spark, path)
    current = files["batch"].eqNullSafe(newest["batch"]) & (files["landing"] == newest["landing"])
    return files.join(newest, current, "left_semi").drop("landing")


def read_csv_folders(spark: SparkSession, path: str, schema: StructType, above: list[str] | None = None) -> DataFrame:
    """Headed CSV files in ``batch=/ticker=`` folders; ``above`` names text-valued folders over them."""
    folders = [StructField(name, StringType()) for name in above or []]
    folders += [StructField("batch", DateType()), StructField("ticker", StringType())]
    reader = spark.read.schema(StructType(schema.fields + folders)).option("header", True).option("escape", '"')
    # Folders are listed here; by default each has a task of its own, which takes longer than the listing.
    usual = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        return reader.csv(path)
    finally:
        spark.conf.set(_LISTING_TASKS, usual)


def write_company_csv(companies: DataFrame, path: str) -> None:
    """The company table as one headed CSV file with a leading row index.

    The table holds a row for each index member, so one task writes the file.
    """
    landing = uuid.uuid4().hex
    rows = companies.select(*schemas.names(schemas.COMPANY_COLUMNS)).repartition(1)
    numbered = rows.select(F.monotonically_increasing_id().alias("row"), "*")
    numbered.write.mode("errorifexists").options(**_EXACT_TEXT, emptyValue="").csv(f"{path}/files/landing={landing}")
    _record(companies.sparkSession.range(1).select(F.lit(None).cast("date").alias("batch")), path, landing)


def read_company_csv(spark: SparkSession, path: str) -> DataFrame:
    """The company file that :func:`write_company_csv` landed last, one row per line."""
    text = [StructField(n, StringType()) for n in ["row", *schemas.names(schemas.COMPANY_COLUMNS), "landing"]]
    files = spark.read.schema(StructType(text)).options(**_EXACT_TEXT, multiLine=True).csv(f"{path}/files")
    newest = files.join(_newest_landings(spark, path), "landing", "left_semi")
    return newest.select(*company_cells(F.col))
