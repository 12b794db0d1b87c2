"""Streaming jobs on small feeds built here: resume, late prints, replays."""

import os
from datetime import date, datetime, timedelta, timezone

import pandas as pd
from closingbell.sources.tables import Warehouse
from closingbell.streaming import ingest

UTC = timezone.utc
TRADE_COLS = ["trade_id", "pair", "venue", "ts", "price", "size", "side", "received_at"]


def trade(tid, pair, ts, price, size=1.0, side="buy", delay=timedelta(seconds=1)):
    return (tid, pair, "venue-a", ts, price, size, side, ts + delay)


def drop_file(feed, n, rows, columns):
    """Writes one arriving file into the feed folder, newer than the ones before."""
    os.makedirs(feed, exist_ok=True)
    frame = pd.DataFrame(rows, columns=columns)
    for c in columns:
        if pd.api.types.is_datetime64_any_dtype(frame[c]):
            frame[c] = frame[c].astype("datetime64[us, UTC]")
    path = os.path.join(feed, f"{n:04d}.parquet")
    frame.to_parquet(path, index=False)
    os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))


D1 = datetime(2023, 1, 3, 10, 0, tzinfo=UTC)
D2 = datetime(2023, 1, 4, 10, 0, tzinfo=UTC)


def test_trade_dedup_keeps_first_delivery_across_restarts(spark, workspace):
    feed, store, ckpt = f"{workspace}/feed", f"{workspace}/store", f"{workspace}/ckpt"
    drop_file(feed, 1, [trade(1, "AUSD", D1, 10.0), trade(2, "AUSD", D1, 11.0)], TRADE_COLS)
    drop_file(feed, 2, [trade(1, "AUSD", D1, 10.0, side=None, delay=timedelta(hours=2)), trade(3, "BUSD", D2, 5.0)],
              TRADE_COLS)
    ingest.stream_trade_dedup(spark, feed, store, ckpt, files_per_batch=1)
    # Made-up redelivery of trade 2 arriving three days late, after a restart.
    drop_file(feed, 3, [trade(2, "AUSD", D1, 11.0, delay=timedelta(days=3))], TRADE_COLS)
    ingest.stream_trade_dedup(spark, feed, store, ckpt, files_per_batch=1)
    rows = {r.trade_id: r for r in ingest.read_trade_store(spark, store).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1].side == "buy" and rows[2].received_at == (D1 + timedelta(seconds=1)).replace(tzinfo=None)


def test_replayed_batch_adds_nothing(spark, workspace):
    rows = [trade(1, "AUSD", D1, 10.0), trade(2, "AUSD", D1, 11.0)]
    batch = spark.createDataFrame(rows, ingest.TRADE_SCHEMA)
    store = f"{workspace}/store"
    ingest._append_trades(ingest.new_trades(spark, batch, store), store)
    assert ingest.new_trades(spark, batch, store).collect() == []


def test_daily_bars_update_past_days(spark, workspace):
    feed, ws, ckpt = f"{workspace}/feed", f"{workspace}/bars", f"{workspace}/ckpt"
    drop_file(feed, 1, [trade(1, "AUSD", D1, 10.0, size=2.0), trade(2, "AUSD", D1 + timedelta(hours=1), 12.0)],
              TRADE_COLS)
    drop_file(feed, 2, [trade(3, "AUSD", D2, 20.0), trade(2, "AUSD", D1 + timedelta(hours=1), 12.0,
                                                           delay=timedelta(hours=5))], TRADE_COLS)
    ingest.stream_daily_bars(spark, feed, ws, ckpt, files_per_batch=1)
    # A print for the first day arrives a day late, after a restart; a zero price is ignored.
    drop_file(feed, 3, [trade(4, "AUSD", D1 + timedelta(hours=3), 9.0, size=None, delay=timedelta(days=1)),
                        trade(5, "AUSD", D1 + timedelta(hours=4), 0.0, delay=timedelta(days=1))], TRADE_COLS)
    ingest.stream_daily_bars(spark, feed, ws, ckpt, files_per_batch=1)
    bars = {(r.pair, r.date): r for r in ingest.read_daily_bars(spark, ws).collect()}
    b1 = bars[("AUSD", date(2023, 1, 3))]
    assert (b1.open, b1.high, b1.low, b1.close, b1.tradesDone) == (10.0, 12.0, 9.0, 9.0, 3)
    assert (b1.volume, b1.volumeNotional) == (3.0, 32.0)
    assert bars[("AUSD", date(2023, 1, 4))].tradesDone == 1


EQ_HEADER = ",date,close,high,low,open,volume,adjClose,adjHigh,adjLow,adjOpen,adjVolume,divCash,splitFactor,ticker\n"
OBJ_COLS = ["object_id", "object_name", "uploaded_at", "size_bytes", "body"]


def line(i, d, adj):
    return f"{i},{d}T00:00:00.000Z,{adj},{adj},{adj},{adj},100,{adj},{adj},{adj},{adj},100,0.0,1.0,AAA\n"


def test_landing_ingest_appends_each_key_once(spark, workspace):
    feed, ckpt = f"{workspace}/feed", f"{workspace}/ckpt"
    prices = spark.createDataFrame(
        [(date(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 1, 1.0, 1.0, 1.0, 1.0, 1, 0.0, 1.0, "AAA")], ingest_schema()
    )
    prices.write.parquet(f"{workspace}/source/equity_bars.parquet")

    def run():
        table = Warehouse(spark, f"{workspace}/source", f"{workspace}/tables")
        ingest.stream_landing_ingest(spark, feed, table, ckpt, as_of="2024-01-31", files_per_batch=1)

    t = datetime(2024, 1, 4, 23, 0, tzinfo=UTC)
    first = EQ_HEADER + line(0, "2024-01-02", 5.0) + line(1, "2024-01-03", 6.0) + line(2, "2024-01-03", 7.0)
    drop_file(feed, 1, [(1, "AAA Updated Data as of 2024-01-03", t, len(first), first)], OBJ_COLS)
    run()
    second = EQ_HEADER + line(0, "2024-01-03", 8.0) + line(1, "2024-01-05", 9.0)
    drop_file(feed, 2, [(2, "AAA Updated Data as of 2024-01-04", t + timedelta(days=1), len(second), second)], OBJ_COLS)
    run()
    # A late object fills the day before the newest one appended.
    late = EQ_HEADER + line(0, "2024-01-04", 10.0)
    drop_file(feed, 3, [(3, "AAA Updated Data as of 2024-01-04", t + timedelta(days=2), len(late), late)], OBJ_COLS)
    run()
    table = Warehouse(spark, f"{workspace}/source", f"{workspace}/tables")
    expected = [(date(2024, 1, 3), 7.0), (date(2024, 1, 4), 10.0), (date(2024, 1, 5), 9.0)]
    assert sorted((r.date, r.adjClose) for r in table.appended("equity_bars").collect()) == expected
    # Later jobs read the streamed rows as part of the price table.
    assert sorted((r.date, r.adjClose) for r in table.table("equity_bars").collect()) == [(date(2024, 1, 2), 1.0), *expected]


def ingest_schema():
    from closingbell.schemas import EQUITY_SCHEMA

    return EQUITY_SCHEMA


def test_compaction_keeps_bars_and_later_batches(spark, workspace):
    feed, ws, ckpt = f"{workspace}/feed", f"{workspace}/bars", f"{workspace}/ckpt"
    drop_file(feed, 1, [trade(1, "AUSD", D1, 10.0), trade(2, "AUSD", D1 + timedelta(hours=1), 12.0)], TRADE_COLS)
    drop_file(feed, 2, [trade(3, "AUSD", D2, 20.0)], TRADE_COLS)
    ingest.stream_daily_bars(spark, feed, ws, ckpt, files_per_batch=1)
    before = sorted(tuple(r) for r in ingest.read_daily_bars(spark, ws).collect())
    assert ingest.compact_daily_bars(spark, ws) == 1
    assert sorted(tuple(r) for r in ingest.read_daily_bars(spark, ws).collect()) == before
    # A late print for the first day after the compaction.
    drop_file(feed, 3, [trade(4, "AUSD", D1 + timedelta(hours=2), 9.0, delay=timedelta(days=1))], TRADE_COLS)
    ingest.stream_daily_bars(spark, feed, ws, ckpt, files_per_batch=1)
    bars = {(r.pair, r.date): r for r in ingest.read_daily_bars(spark, ws).collect()}
    first_day = bars[("AUSD", date(2023, 1, 3))]
    assert (first_day.open, first_day.close, first_day.low, first_day.tradesDone) == (10.0, 9.0, 9.0, 3)
    assert ingest.compact_daily_bars(spark, ws) == 2
    assert {(r.pair, r.date): r.tradesDone for r in ingest.read_daily_bars(spark, ws).collect()} == {
        ("AUSD", date(2023, 1, 3)): 3, ("AUSD", date(2023, 1, 4)): 1}
