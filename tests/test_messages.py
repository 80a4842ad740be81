import datetime as dt

from pyspark.sql import functions as F

from fixtures import BAR_MESSAGES, TRADE_MESSAGES, feed
from marketlake.operators import messages, quotes


def test_bar_ticks_and_minute_quotes(spark):
    ticks = messages.bar_ticks(feed(spark, BAR_MESSAGES + [None]))
    assert ticks.count() == 7
    q = quotes.minute_quotes(ticks)
    got = {(r.asset_id, r.asset_type, r.start_window.strftime("%H:%M"), r.price_crypto) for r in q.collect()}
    # The 10:00 price is the largest close, neither the high (120) nor the last close (103).
    assert got == {("BTC", "USD", "10:00", 105.0), ("LTC", "USD", "10:00", 10.0),
                   ("BTC", "USD", "10:01", 110.0), ("ETH", None, "10:01", 7.0)}
    row = q.where(F.col("asset_id") == "ETH").first()
    assert row.end_window - row.start_window == dt.timedelta(minutes=1)
    assert row.ref_date == dt.date(2024, 1, 1)


def test_bar_pairs_keep_case_and_missing_fields(spark):
    ticks = messages.bar_ticks(feed(spark, ['{"bars":{"orb/usd":{"t":"2024-01-01T10:00:00Z"},"ORB/USD":{"c":1}}}']))
    rows = sorted(ticks.collect(), key=lambda r: r.pair)
    assert [(r.asset_id, r.asset_type) for r in rows] == [("ORB", "USD"), ("orb", "usd")]
    assert rows[0].event_time is None and rows[0].price_crypto == 1.0
    assert rows[1].price_crypto is None and rows[1].event_time == dt.datetime(2024, 1, 1, 10, 0)


def test_repeated_ticks_leave_quotes_unchanged(spark):
    ticks = messages.bar_ticks(feed(spark, BAR_MESSAGES))
    once = sorted(quotes.minute_quotes(ticks).collect())
    twice = sorted(quotes.minute_quotes(ticks.unionByName(ticks)).collect())
    assert once == twice


def test_trade_records_are_permissive(spark):
    rows = messages.trade_records(feed(spark, TRADE_MESSAGES + [None, "transaction_id=7;status=partial"])).collect()
    assert len(rows) == 8
    last_valid = rows[5]
    assert last_valid.transaction_id == 6 and last_valid.transaction_timestamp is None and last_valid.ref_date is None
    assert rows[1].transaction_timestamp == dt.datetime(2024, 1, 1, 10, 1, 0)
    for r in rows[6:]:
        assert r.msg_id is not None and all(v is None for v in list(r)[1:])


def test_unparsed_bar_reasons(spark):
    df = feed(spark, BAR_MESSAGES + [None, "[1,2]", '{"bars":5}'])
    got = {r.msg_id: r.reason for r in messages.unparsed_bar_messages(df).collect()}
    assert got == {7: "empty", 8: "no_bars", 9: "not_json", 10: "null", 11: "not_json", 12: "no_bars"}


def test_unparsed_trade_first_failing_check(spark):
    # Made-up trade messages, each broken in one way.
    base = '"document_id":"1","asset_id":"A","asset_type":"USD","transaction_timestamp":"2024-01-01 10:00:00"'
    values = [
        None,
        "oops",
        "{" + base + ',"trade_type":"BUY","quantity":1,"ref_date":"2024-01-01"}',
        '{"transaction_id":1,' + base.replace("2024-01-01 10:00:00", "soon") + ',"trade_type":"BUY","quantity":1,"ref_date":"2024-01-01"}',
        '{"transaction_id":1,' + base + ',"trade_type":"BUY","quantity":1,"ref_date":"never"}',
        '{"transaction_id":1,' + base + ',"trade_type":"BUY","quantity":1,"ref_date":"2024-01-02"}',
        '{"transaction_id":1,' + base + ',"trade_type":"Buy ","quantity":1,"ref_date":"2024-01-01"}',
        '{"transaction_id":1,' + base + ',"trade_type":"SELL","ref_date":"2024-01-01"}',
        '{"transaction_id":1,' + base + ',"trade_type":"SELL","quantity":3,"ref_date":"2024-01-01"}',
        '{"transaction_id":1,' + base + ',"quantity":3,"ref_date":"2024-01-01"}',
    ]
    got = {r.msg_id: r.reason for r in messages.unparsed_trade_messages(feed(spark, values)).collect()}
    assert got == {1: "unreadable", 2: "unreadable", 3: "no_transaction_id", 4: "bad_timestamp", 5: "bad_date",
                   6: "date_mismatch", 7: "bad_side", 8: "no_quantity", 10: "bad_side"}


def test_decoding_takes_whole_json_objects_only(spark):
    """Made-up malformed messages: text behind the object, single quotes, a list, a time without a date."""
    good = '{"transaction_id":1,"quantity":2}'
    feed_of = lambda values: spark.createDataFrame([(i, None, v) for i, v in enumerate(values)], "msg_id long, received_at timestamp, value string")
    trades = messages.trade_records(feed_of([good, good + " junk", good.replace('"', "'"), f"[{good}]", f"{good},{good}", "1", None]))
    assert [r.transaction_id for r in trades.orderBy("msg_id").collect()] == [1] + [None] * 6
    bars = messages.bar_ticks(feed_of(['{"bars":{"A/USD":{"c":1.0,"t":"10:00"},"B/USD":{"c":1.0,"t":"2024-05-06T10:00:00Z"}}}']))
    assert {r.pair: r.event_time is None for r in bars.collect()} == {"A/USD": True, "B/USD": False}


def test_a_string_that_holds_an_object_is_no_asset(spark):
    from marketlake.operators import assets
    body = '["{\\"asset_id\\":\\"X\\"}", {"asset_id":"Y","url":"it\'s"}, 3, null]'
    loads = spark.createDataFrame([(1, None, 200, body)], "load_id long, requested_at timestamp, status_code int, body string")
    assert [(r.asset_id, r.url) for r in assets.load_assets(loads).collect()] == [("Y", "it's")]
