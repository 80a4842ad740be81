"""The live price board over messages that arrive in any order, late and repeatedly. All messages are made up for the tests."""

import datetime as dt
import json
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from marketlake.operators.price_board import DAY, merge_minutes
from marketlake.plans import streams

FEED = pa.schema([("msg_id", pa.int64()), ("received_at", pa.timestamp("us", tz="UTC")), ("value", pa.string())])
START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def land(folder, number, ticks):
    """One more file of the feed, with ticks given as (pair, minute, price)."""
    values = [json.dumps({"bars": {pair: {"c": price, "t": (START + dt.timedelta(minutes=minute)).strftime("%Y-%m-%dT%H:%M:%SZ")}}})
              for pair, minute, price in ticks]
    pq.write_table(pa.table({"msg_id": range(len(ticks)), "received_at": [START] * len(ticks), "value": values}, schema=FEED),
                   f"{folder}/bar_feed.parquet/part-{number}.parquet")


def expected(ticks):
    quotes = {}
    for pair, minute, price in ticks:
        if price is not None:
            at = quotes.setdefault(pair, {})
            at[minute] = max(price, at.get(minute, price))
    board = {}
    for pair, at in quotes.items():
        newest = max(at)
        day = [price for minute, price in at.items() if minute > newest - DAY]
        before = max((minute for minute in at if minute <= newest - DAY), default=None)
        board[pair] = (newest, at[newest], at.get(before), max(day), min(day))
    return board


def test_board_follows_all_messages_over_restarts(spark, tmp_path):
    chance = random.Random(11)
    (tmp_path / "bar_feed.parquet").mkdir()
    icons = spark.createDataFrame([(1, START, 200, '[{"asset_id": "BTC", "url": "https://icons.example/btc"}]')],
                                  "load_id long, requested_at timestamp, status_code int, body string")
    icons.write.parquet(f"{tmp_path}/icon_loads.parquet")
    ticks = [(pair, chance.randrange(3 * DAY), float(chance.randrange(5))) for pair in ("BTC/USD", "btc/USD", "ETH") for _ in range(60)]
    ticks += [("BTC/USD", 3 * DAY, 7.0), ("BTC/USD", 2 * DAY, 3.0), ("NONE/USD", 5, None)]
    chance.shuffle(ticks)
    lake = ("price_board_test", f"{tmp_path}/lake")
    parts = [ticks[:70], ticks[70:], ticks[:30], []]  # the third repeats messages, the last brings none
    for number, part in enumerate(parts):
        if part:
            land(tmp_path, number, part)
        rows = streams.live_price_board(spark, str(tmp_path), lake).collect()
        got = {(r.asset_id if r.asset_type is None else f"{r.asset_id}/{r.asset_type}"):
               ((r.start_window.replace(tzinfo=dt.timezone.utc) - START) // dt.timedelta(minutes=1), r.price_crypto, r.price_24h_ago, r.high_24h, r.low_24h)
               for r in rows}
        assert len(rows) == len(got) and got == expected(sum(parts[: number + 1], []))
    assert {r.asset_id: r.url for r in rows} == {"BTC": "https://icons.example/btc", "btc": None, "ETH": None}
    assert all((r.change_pct is None) == (not r.price_24h_ago) for r in rows)


def test_kept_minutes_are_bounded():
    minutes, prices = merge_minutes(np.arange(10 * DAY), np.ones(10 * DAY))
    assert len(minutes) == len(prices) == DAY + 1 and minutes[0] == minutes[-1] - DAY
