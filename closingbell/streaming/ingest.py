"""Structured Streaming jobs over arriving files.

Each job reads a folder of arriving Parquet files with ``readStream`` and
keeps its progress in a checkpoint, so a stopped job resumes where it left off
and every file is processed once. Sinks are idempotent: a micro-batch that is
replayed after a failure finds its rows already in the target (keyed
anti-join) and writes nothing twice. Nothing is kept in Spark state that grows
with the feed: the target tables are the memory of what was written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell import schemas
from closingbell.operators.bars import distinct_trades, finish_bars, first_prints, merge_partial_bars, partial_bars
from closingbell.operators.dedup import keep_latest
from closingbell.plans.loads import high_water_marks, landing_rows
from closingbell.sources import payloads
from closingbell.sources.tables import Warehouse, read_if_there

TRADE_SCHEMA = (
    "trade_id long, pair string, venue string, ts timestamp, price double, size double, "
    "side string, received_at timestamp"
)
TRADE_COLUMNS = ["trade_id", "pair", "venue", "ts", "price", "size", "side", "received_at"]


def _file_stream(spark: SparkSession, feed: str, schema, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed)


def _run(query_builder, checkpoint: str, available_now: bool = True):
    q = query_builder.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="1 minute")
    handle = q.start()
    if available_now:
        handle.awaitTermination()
    return handle


# ---------------------------------------------------------------- trades


def with_hour(trades: DataFrame) -> DataFrame:
    """Adds ``hour``, the hours from 1970 to the trade in any time zone: the folder of the store it belongs to."""
    hour = F.floor(F.unix_seconds("ts") / 3600).cast("long")
    return trades.withColumn("hour", F.coalesce(hour, F.lit(-1)))


def new_trades(spark: SparkSession, batch: DataFrame, store: str) -> DataFrame:
    """First deliveries in a micro-batch whose trade_id is not yet in the store.

    A redelivery shares its trade's ts, so only the store's folders of the
    batch's hours are listed and read: the cost follows the batch, not the
    trades that a day or the store has collected.
    """
    first = with_hour(distinct_trades(batch.select(*TRADE_COLUMNS)))
    hours = [str(r.hour) for r in first.select("hour").distinct().collect()]
    stored = read_if_there(spark, f"{store}/hour={{{','.join(hours)}}}", "trade_id long, hour long", store) if hours else None
    return first if stored is None else first.join(stored, ["hour", "trade_id"], "left_anti").select(*first.columns)


def _append_trades(rows: DataFrame, store: str) -> None:
    rows.hint("rebalance", "hour").write.mode("append").partitionBy("hour").parquet(store)


def stream_trade_dedup(spark: SparkSession, feed: str, store: str, checkpoint: str,
                       files_per_batch: int | None = None, available_now: bool = True):
    """Writes each trade once to ``store`` from a feed that redelivers prints."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _append_trades(new_trades(spark, batch, store), store)
        finally:
            batch.unpersist()

    stream = _file_stream(spark, feed, TRADE_SCHEMA, files_per_batch)
    return _run(stream.writeStream.foreachBatch(write), checkpoint, available_now)


def read_trade_store(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(store).select(*TRADE_COLUMNS)


def stream_daily_bars(spark: SparkSession, feed: str, workspace: str, checkpoint: str,
                      files_per_batch: int | None = None, available_now: bool = True):
    """Maintains 24-hour bars per pair and UTC day from the trade feed.

    Each micro-batch turns its new trades into mergeable partial bars, stored
    under the batch id, then records the trades as seen. Bars of past days are
    updated by late prints because :func:`read_daily_bars` merges all
    partials. A batch's partial bars are one file, so they are there completely
    or not at all, and they are written before its trades are recorded. A
    replayed batch therefore either finds them, and only records the trades
    that are still missing, or starts over.
    """
    store = f"{workspace}/trades"
    partials = f"{workspace}/partial_bars"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        fresh = new_trades(spark, batch, store).persist()
        try:
            target = f"{partials}/batch_id={batch_id}"
            if read_if_there(spark, target) is None:
                partial_bars(first_prints(fresh)).repartition(1).write.mode("append").parquet(target)
            _append_trades(fresh, store)
        finally:
            fresh.unpersist()
            batch.unpersist()

    stream = _file_stream(spark, feed, TRADE_SCHEMA, files_per_batch)
    return _run(stream.writeStream.foreachBatch(write), checkpoint, available_now)


PARTIAL_COLUMNS = [
    "pair", "date", "first_ts", "first_id", "open", "last_ts", "last_id", "close",
    "high", "low", "volume", "volumeNotional", "tradesDone",
]


def _latest_compaction(spark: SparkSession, workspace: str) -> tuple[int, DataFrame | None]:
    """(batch id covered, rows) of the newest compaction recorded as complete, or (-1, None)."""
    recorded = read_if_there(spark, f"{workspace}/compactions", "upto long, folder string")
    newest = None if recorded is None else recorded.orderBy("upto", "folder", ascending=False).first()
    if newest is None:
        return -1, None
    return newest.upto, spark.read.parquet(f"{workspace}/compacted_bars/{newest.folder}")


def _union_partials(compacted: DataFrame | None, parts: DataFrame | None) -> DataFrame | None:
    pieces = [p.select(*PARTIAL_COLUMNS) for p in (compacted, parts) if p is not None]
    if not pieces:
        return None
    out = pieces[0]
    for p in pieces[1:]:
        out = out.unionByName(p)
    return out


def _later_partials(spark: SparkSession, workspace: str, covered: int) -> DataFrame | None:
    parts = read_if_there(spark, f"{workspace}/partial_bars")
    return None if parts is None else parts.where(F.col("batch_id") > covered)


def read_daily_bars(spark: SparkSession, workspace: str) -> DataFrame:
    """Current bars: the newest compaction merged with the partial bars of later batches."""
    covered, compacted = _latest_compaction(spark, workspace)
    current = _union_partials(compacted, _later_partials(spark, workspace, covered))
    if current is None:
        raise ValueError(f"no bars under {workspace}")
    return finish_bars(merge_partial_bars(current))


def compact_daily_bars(spark: SparkSession, workspace: str) -> int:
    """Merges the stored partial bars into one compaction and returns the batch id it covers.

    It is written to a new folder, which is recorded once it is complete;
    nothing is deleted. Reads then use it plus the partials of later batches.
    It can run while the stream is running: later batches have larger ids.
    """
    covered, compacted = _latest_compaction(spark, workspace)
    later = _later_partials(spark, workspace, covered)
    upto = None if later is None else later.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return covered
    merged = merge_partial_bars(_union_partials(compacted, later.where(F.col("batch_id") <= upto)))
    folder = uuid.uuid4().hex
    merged.write.mode("errorifexists").parquet(f"{workspace}/compacted_bars/{folder}")
    record = spark.range(1).select(F.lit(upto).cast("long").alias("upto"), F.lit(folder).alias("folder"))
    record.coalesce(1).write.mode("append").parquet(f"{workspace}/compactions")
    return upto


# ---------------------------------------------------------------- landing


def stream_landing_ingest(spark: SparkSession, feed: str, warehouse: Warehouse, checkpoint: str,
                          as_of: str = "2023-01-31", files_per_batch: int | None = None,
                          available_now: bool = True):
    """Appends each equity update object's new rows once to the equity price table.

    A row is appended when it is dated after its ticker's newest date at the
    time the stream first ran and not after ``as_of``, and the table doesn't
    hold its key yet. Across objects the earlier upload wins; within one object
    the later line wins.

    The first run's high-water marks (one small row per ticker) are kept in the
    workspace, so that late objects still count after newer ones were appended.
    """
    objects_schema = "object_id long, object_name string, uploaded_at timestamp, size_bytes long, body string"
    marks = warehouse.kept("equity_bars__stream_marks", lambda: high_water_marks(warehouse.table("equity_bars")))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = landing_rows(batch, "equity").where(F.col("batch").isNotNull())
        rows = rows.where(F.col("date").isNotNull() & (F.col("date") <= F.lit(as_of).cast("date")))
        rows = rows.join(marks, "ticker", "left").where(
            F.col("last_loaded").isNull() | (F.col("date") > F.col("last_loaded"))
        )
        first_upload = F.struct(
            (-F.unix_micros("uploaded_at")).alias("u"), (-F.col("object_id")).alias("o"), F.col("line_no").alias("l")
        )
        winners = keep_latest(rows.drop("last_loaded").withColumn("_p", first_upload), ["ticker", "date"], ["_p"])
        out = winners.select(*schemas.names(schemas.EQUITY_COLUMNS)).persist()
        try:
            # The dates of a micro-batch are few; the filter on them reaches the scan of the table.
            dates = [r.date for r in out.select("date").distinct().collect()]
            stored = warehouse.table("equity_bars").where(F.col("date").isin(dates)).select("ticker", "date")
            warehouse.append(out.join(stored, ["ticker", "date"], "left_anti").select(*out.columns), "equity_bars")
        finally:
            out.unpersist()

    stream = _file_stream(spark, feed, objects_schema, files_per_batch)
    return _run(stream.writeStream.foreachBatch(write), checkpoint, available_now)


# ---------------------------------------------------------------- payloads


def stream_payload_landing(spark: SparkSession, feed: str, target: str, checkpoint: str,
                           files_per_batch: int | None = None, available_now: bool = True):
    """Lands equity vendor responses as headed CSV per (batch, ticker), each response once.

    Copies of a response share its id. All ids ever landed are kept as state (a
    few bytes for each ticker and request), so a response that arrives days late
    is landed once and its copies never are. The file sink's commit log makes
    each micro-batch's files appear exactly once, across restarts.
    """
    responses_schema = (
        "response_id long, ticker string, start_date string, end_date string, "
        "requested_at timestamp, http_status int, body string"
    )
    values = [n for n in schemas.names(schemas.EQUITY_COLUMNS) if n != "ticker"]
    stream = _file_stream(spark, feed, responses_schema, files_per_batch)
    unique = stream.dropDuplicates(["response_id"])
    ok = unique.where(
        (F.col("http_status") == 200) & (F.col("ticker") != schemas.CRYPTO_PAIR) & payloads.is_json_array("body")
    )
    recs = payloads.flatten_equity_rows(ok).withColumn("batch", payloads.request_batch("requested_at"))
    writer = (
        recs.select("batch", "ticker", *values)
        .writeStream.format("csv")
        .option("header", True)
        .option("path", target)
        .partitionBy("batch", "ticker")
        .outputMode("append")
    )
    return _run(writer, checkpoint, available_now)
