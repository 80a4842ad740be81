"""Small hand-built inputs shared by the tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

FEED_SCHEMA = "msg_id bigint, received_at timestamp, value string"

# Bar messages: repeated closes of one minute, a pair without '/', a bar without a time, an empty
# bars object, an error body and text that is not JSON.
BAR_MESSAGES = [
    '{"bars":{"BTC/USD":{"c":100.0,"h":120.0,"l":90.0,"n":3,"o":95.0,"t":"2024-01-01T10:00:00Z","v":1.5,"vw":101.0},'
    '"LTC/USD":{"c":10.0,"t":"2024-01-01T10:00:00Z"}}}',
    '{"bars":{"BTC/USD":{"c":105.0,"t":"2024-01-01T10:00:00Z"}}}',
    '{"bars":{"BTC/USD":{"c":103.0,"t":"2024-01-01T10:00:00Z"}}}',
    '{"bars":{"BTC/USD":{"c":110.0,"t":"2024-01-01T10:01:00Z"}}}',
    '{"bars":{"ETH":{"c":7.0,"t":"2024-01-01T10:01:00Z"}}}',
    '{"bars":{"BTC/USD":{"c":999.0}}}',
    '{"bars":{}}',
    '{"message":"forbidden"}',
    "not json",
]

TRADE_MESSAGES = [
    '{"transaction_id":1,"document_id":"11","asset_id":"BTC","asset_type":"USD","transaction_timestamp":"2024-01-01 10:00:30","trade_type":"BUY","quantity":2,"ref_date":"2024-01-01"}',
    '{"transaction_id":-2,"document_id":"12","asset_id":"BTC","asset_type":"USD","transaction_timestamp":"2024-01-01 10:01:00","trade_type":"SELL","quantity":1,"ref_date":"2024-01-01"}',
    '{"transaction_id":3,"document_id":"13","asset_id":"LTC","asset_type":"USD","transaction_timestamp":"2024-01-01 10:00:59","trade_type":"BUY","quantity":0,"ref_date":"2024-01-01"}',
    '{"transaction_id":4,"document_id":"14","asset_id":"LTC","asset_type":"USD","transaction_timestamp":"2024-01-01 10:05:00","trade_type":"SELL","quantity":9,"ref_date":"2024-01-01"}',
    '{"transaction_id":5,"document_id":"15","asset_id":"BTC","asset_type":"USD","transaction_timestamp":"2024-01-01 10:02:00","trade_type":"BUY","quantity":3,"ref_date":"2024-01-01"}',
    '{"transaction_id":6,"document_id":"16","asset_id":"BTC","asset_type":"USD","transaction_timestamp":"soon","trade_type":"BUY","quantity":1,"ref_date":"never"}',
]

ASSET_ROWS = [
    ("BTC", "btc-old", dt.datetime(2023, 12, 31, 2, 0, 0)),
    ("LTC", "ltc", dt.datetime(2023, 12, 31, 2, 0, 1)),
    ("BTC", "btc-a", dt.datetime(2024, 1, 1, 2, 0, 0)),
    ("BTC", "btc-b", dt.datetime(2024, 1, 1, 9, 0, 0)),
]
ASSET_SCHEMA = "asset_id string, url string, load_date timestamp"

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def feed(spark, values, start=T0, step_seconds=1):
    rows = [(i + 1, start + dt.timedelta(seconds=i * step_seconds), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, FEED_SCHEMA)
