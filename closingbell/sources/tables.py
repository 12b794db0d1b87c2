"""Reading the stored market tables and writing derived ones.

A :class:`Warehouse` names where tables live. Base tables are read from a
source folder (one Parquet dataset per table). Derived tables and appends go
to a workspace folder, by default a fresh folder under the shared directory
the cluster configures (``spark.checkpoint.dir``, else the SQL warehouse
directory), so that every run writes to storage all executors can reach.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

APPEND_LOG_SUFFIX = "__appended"
VERSIONS_SUFFIX = "__versions"
MARKS_SUFFIX = "__marks"

#: Tables of daily prices: each ticker's first and newest date are kept with every append.
PRICE_TABLES = ("equity_bars", "crypto_bars")
#: The column by which tables stored by month are split into folders; readers never see it.
_MONTH = "_month"

#: Spark's conditions for a folder that is not there, or holds no files yet.
_NOTHING_THERE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for materialized data.

    Without a checkpoint folder this is the warehouse folder, which must not be a local disk
    where executors run on other machines: each would write to its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a SparkContext (Spark Connect) have no such setting
            root = None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if root.startswith("file:") and not spark.conf.get("spark.master", "local").startswith("local"):
            raise ValueError(f"Set spark.checkpoint.dir to a folder that all executors share; {root} may be a local disk")
    return root.rstrip("/")


def fresh_workspace(spark: SparkSession, label: str = "run") -> str:
    """A new, empty folder for one run's outputs."""
    return f"{shared_root(spark)}/closingbell/{label}-{uuid.uuid4().hex[:12]}"


def read_if_there(spark: SparkSession, path: str, schema: str | None = None, base: str | None = None) -> DataFrame | None:
    """A Parquet folder, or None where it is missing or holds no files yet."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return (reader if base is None else reader.option("basePath", base)).parquet(path)
    except AnalysisException as err:
        if err.getCondition() not in _NOTHING_THERE:
            raise
        return None


def date_marks(prices: DataFrame) -> DataFrame:
    """Per ticker the first and the newest stored date and the number of rows."""
    return prices.groupBy("ticker").agg(F.min("date").alias("first_date"), F.max("date").alias("last_loaded"), F.count("*").alias("row_count"))


def _load_batches(df: DataFrame) -> set[str]:
    """Which appends a table's files come from; lists files, reads none."""
    return {path.split("/load_batch=")[1].split("/")[0] for path in df.inputFiles()}


class Warehouse:
    """Base tables under ``source``; replaced tables and appended rows under ``workspace``.

    Neither touches the base files. A replaced table is a new version in a folder of
    its own, recorded as current only once it is complete, so a failed write leaves the
    one before readable. :meth:`table` reads the current version, or the base table
    where there is none, together with every row appended to it since.
    """

    def __init__(self, spark: SparkSession, source: str, workspace: str | None = None):
        self.spark = spark
        self.source = source.rstrip("/")
        # A fresh workspace holds only what this object writes.
        self._reused = workspace is not None
        self._appended: set[str] = set()
        self._versions: dict[str, tuple[int, str]] = {}
        self.workspace = (workspace or fresh_workspace(spark)).rstrip("/")

    def base_path(self, name: str) -> str:
        return f"{self.source}/{name}.parquet"

    def path(self, name: str) -> str:
        return f"{self.workspace}/{name}"

    def base(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.base_path(name))

    def _current(self, name: str) -> tuple[int, str | None]:
        """Number and folder of the current version; (0, None) if the table was never replaced."""
        if self._reused and name not in self._versions:
            recorded = read_if_there(self.spark, f"{self.path(name + VERSIONS_SUFFIX)}/recorded")
            if recorded is not None:
                self._versions[name] = tuple(recorded.orderBy("version", "folder", ascending=False).select("version", "folder").first())
        return self._versions.get(name, (0, None))

    def _append_log(self, name: str) -> str:
        """Where rows appended to the current version go; a new version starts without any."""
        version, folder = self._current(name)
        return self.path(name + APPEND_LOG_SUFFIX) + (f"_to_{folder}" if version else "")

    def table(self, name: str, since=None, until=None) -> DataFrame:
        """The current rows of a table; with ``since`` or ``until`` only those dated from or to that day.

        Of a table stored by month, only the folders of these months are read.
        """
        df = self._version(name) if self._current(name)[0] else self.base(name)
        if self._reused or name in self._appended:
            extra = read_if_there(self.spark, self._append_log(name))
        else:
            extra = None
        for day, within in ((since, Column.__ge__), (until, Column.__le__)):
            if day is not None:
                day = F.lit(day).cast("date")
                df = df.where(within(F.col("date"), day))
                if _MONTH in df.columns:
                    df = df.where(within(F.col(_MONTH), F.trunc(day, "month")))
                extra = extra if extra is None else extra.where(within(F.col("date"), day))
        df = df.drop(_MONTH)
        return df if extra is None else df.unionByName(extra.select(*df.columns))

    def by_month(self, name: str) -> bool:
        """Whether the current version of a table has a folder for each month."""
        return self._current(name)[0] > 0 and _MONTH in self._version(name).columns

    def date_marks(self, name: str) -> DataFrame:
        """:func:`date_marks` of a price table, put together from those kept with its version and each append.

        No price is read for this, but for the version's own marks when they are first asked
        for, and for appends that stopped before theirs were kept.
        """
        if not self._reused:
            return date_marks(self.table(name))
        found = [self._version_marks(name)]
        log = self._append_log(name)
        rows, kept = read_if_there(self.spark, log), read_if_there(self.spark, log + MARKS_SUFFIX)
        if rows is not None:
            unmarked = _load_batches(rows) - (set() if kept is None else _load_batches(kept))
            if kept is not None:
                found.append(kept.select(*found[0].columns))
            if unmarked:
                found.append(date_marks(self.spark.read.parquet(*(f"{log}/load_batch={x}" for x in sorted(unmarked)))))
        return reduce(DataFrame.unionByName, found).groupBy("ticker").agg(
            F.min("first_date").alias("first_date"), F.max("last_loaded").alias("last_loaded"), F.sum("row_count").alias("row_count")
        )

    def _version_marks(self, name: str) -> DataFrame:
        folder = self._current(name)[1]
        rows = self.derived if folder else self.base
        return self.kept(f"{name}{MARKS_SUFFIX}" + (f"_of_{folder}" if folder else ""), lambda: date_marks(rows(name)))

    def appended(self, name: str) -> DataFrame:
        """The rows appended to the current version of a table, without the version itself."""
        return self.spark.read.parquet(self._append_log(name)).drop("load_batch")

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Appends rows to a table and returns exactly the rows this call wrote."""
        log, batch = self._append_log(name), f"load_batch={uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(f"{log}/{batch}")
        self._appended.add(name)
        rows = self.spark.read.schema(df.schema).parquet(f"{log}/{batch}")
        if self._reused and name in PRICE_TABLES:
            date_marks(rows).coalesce(1).write.parquet(f"{log}{MARKS_SUFFIX}/{batch}")
        return rows

    def replace(self, df: DataFrame, name: str, by_month: bool | None = None) -> DataFrame:
        """Makes ``df`` the current version of a table and returns the stored rows.

        With ``by_month`` each month of its dates gets a folder; by default it is stored
        like the version before.
        """
        by_month = self.by_month(name) if by_month is None else by_month
        version, folder = self._current(name)[0] + 1, uuid.uuid4().hex[:12]
        target = f"{self.path(name + VERSIONS_SUFFIX)}/rows/{folder}"
        if by_month:
            # Rebalancing gives a month few files, but spreads a large one over many tasks.
            months = df.withColumn(_MONTH, F.trunc("date", "month")).hint("rebalance", _MONTH)
            months.write.mode("errorifexists").partitionBy(_MONTH).parquet(target)
        else:
            df.write.mode("errorifexists").parquet(target)
        record = self.spark.range(1).selectExpr(f"{version} AS version", f"'{folder}' AS folder")
        record.coalesce(1).write.mode("append").parquet(f"{self.path(name + VERSIONS_SUFFIX)}/recorded")
        self._versions[name] = version, folder
        self._appended.discard(name)
        if self._reused and name in PRICE_TABLES:
            self._version_marks(name)
        return self.spark.read.schema(df.schema).parquet(target).select(*df.columns)

    def kept(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """A table of this workspace that is made on first use and stays as it was then."""
        return self.derived(name) if self._current(name)[0] else self.replace(make(), name)

    def derived(self, name: str) -> DataFrame:
        """The current version of a table that was replaced in this workspace."""
        return self._version(name).drop(_MONTH)

    def _version(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path(name + VERSIONS_SUFFIX)}/rows/{self._current(name)[1]}")
