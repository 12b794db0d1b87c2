"""Outages of trading venues, noticed while their trades stream in.

A venue that delivers nothing for a while is silent. A timer for each venue raises an
alert once that has lasted too long, and the next delivery records the whole outage.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from closingbell.streaming.ingest import TRADE_SCHEMA, _file_stream, _run

SILENCE = timedelta(minutes=15)
#: How far deliveries may arrive out of order before they are left out.
DISORDER = timedelta(seconds=10)

_NOTICES = "venue string, silent_from timestamp, silent_to timestamp"

#: Successive deliveries of a venue that lie more than 15 minutes apart.
VENUE_OUTAGES_SQL = """
SELECT venue, silent_from, silent_to, epoch_us(silent_to) / 1e6 - epoch_us(silent_from) / 1e6 AS seconds
FROM (
  SELECT venue, received_at AS silent_to, lag(received_at) OVER (PARTITION BY venue ORDER BY received_at) AS silent_from
  FROM crypto_trades
)
WHERE silent_to - silent_from > INTERVAL 15 MINUTE
"""


def delivery_spans(deliveries: DataFrame, silence: timedelta = SILENCE) -> DataFrame:
    """First and last delivery, in microseconds, of each venue in each stretch as long as ``silence``.

    An outage never fits into one such stretch, so these few rows show the same outages as
    all deliveries. Each Arrow batch is reduced where it is read, before anything is shuffled.
    """
    length = silence // timedelta(microseconds=1)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table.append_column("stretch", pc.divide(table["at"], length))
            spans = table.group_by(["venue", "stretch"]).aggregate([("at", "min"), ("at", "max")])
            yield from spans.select(["venue", "at_min", "at_max"]).rename_columns(["venue", "first", "last"]).to_batches()

    rows = deliveries.where("received_at IS NOT NULL").select("venue", F.unix_micros("received_at").alias("at"))
    return rows.mapInArrow(reduce, "venue string, first long, last long")


def stream_venue_outages(spark: SparkSession, feed: str, target: str, checkpoint: str, silence: timedelta = SILENCE,
                         files_per_batch: int | None = None, available_now: bool = True):
    """Writes an alert for each venue that falls silent, and its outage once it is back.

    Every delivery counts at its ``received_at``, redelivered and late trades too. More
    than ``silence`` between two successive ones of a venue is an outage. Deliveries
    arrive in order, but for DISORDER. State is one time per venue; the file sink's commit
    log keeps notices from being lost or repeated across restarts.
    """
    limit = silence // timedelta(microseconds=1)

    def follow(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last = state.get[0] if state.exists else None
        if state.hasTimedOut:
            yield pd.DataFrame({"venue": [key[0]], "silent_from": [last], "silent_to": pd.array([None], "Int64")})
            return
        notices = []
        for first, end in sorted(span for part in parts for span in zip(part["first"].tolist(), part["last"].tolist(), strict=True)):
            if last is not None and first - last > limit:
                notices.append((key[0], last, first))
            last = end if last is None else max(last, end)
        state.update((last,))
        # Watermarks are in whole milliseconds; the timer is never early.
        state.setTimeoutTimestamp((last + limit) // 1000 + 1)
        yield pd.DataFrame(notices, columns=["venue", "silent_from", "silent_to"]).astype({"silent_from": "Int64", "silent_to": "Int64"})

    spans = delivery_spans(_file_stream(spark, feed, TRADE_SCHEMA, files_per_batch), silence)
    spans = spans.withColumn("at", F.timestamp_micros("last")).withWatermark("at", f"{DISORDER.total_seconds()} seconds")
    notices = spans.groupBy("venue").applyInPandasWithState(
        follow, "venue string, silent_from long, silent_to long", "last long", "append", GroupStateTimeout.EventTimeTimeout
    )
    times = [F.timestamp_micros(x).alias(x) for x in ("silent_from", "silent_to")]
    writer = notices.select("venue", *times).writeStream.format("parquet").option("path", target).outputMode("append")
    return _run(writer, checkpoint, available_now)


def read_outage_alerts(spark: SparkSession, target: str) -> DataFrame:
    """Venues that had been silent for too long while they still were: venue and silent_from."""
    return spark.read.schema(_NOTICES).parquet(target).where("silent_to IS NULL").select("venue", "silent_from")


def read_venue_outages(spark: SparkSession, target: str) -> DataFrame:
    """Outages that are over: venue, silent_from, silent_to and the seconds between them."""
    seconds = (F.unix_micros("silent_to") - F.unix_micros("silent_from")) / 1e6
    return spark.read.schema(_NOTICES).parquet(target).where("silent_to IS NOT NULL").withColumn("seconds", seconds)
