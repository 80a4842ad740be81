import datetime as dt

from pyspark.sql import functions as F

from marketlake.operators import messages, quotes
from marketlake.plans.upkeep import bar_messages, trade_messages

from fixtures import BAR_MESSAGES, feed

TRADE_SCHEMA = ("transaction_id long, document_id string, asset_id string, asset_type string, "
                "transaction_timestamp timestamp, trade_type string, quantity int, ref_date date")


def test_trade_messages_round_trip(spark):
    # Made-up trades; the 16-digit trader id only imitates a card-like number.
    rows = [(-9223372036854775808, "1234567812345678", "A", "USD", dt.datetime(2024, 1, 1, 23, 59, 59), "Buy ", 0,
             dt.date(2024, 1, 2)),
            (7, None, "B", None, None, "SELL", None, None),
            (None, None, None, None, None, None, None, None)]
    table = spark.createDataFrame(rows, TRADE_SCHEMA)
    values = [r.value for r in trade_messages(table).collect()]
    assert values[2] == "{}"
    assert values[1] == '{"transaction_id":7,"asset_id":"B","trade_type":"SELL"}'
    decoded = messages.trade_rows(feed(spark, values)).collect()
    assert [tuple(r) for r in decoded] == [tuple(r) for r in table.collect()]


def test_bar_messages_round_trip(spark):
    q = quotes.minute_quotes(messages.bar_ticks(feed(spark, BAR_MESSAGES + ['{"bars":{"X/Y":{"c":0.1,"t":"2024-01-01T10:00:00Z"}}}'])))
    replayed = bar_messages(q)
    values = [r.value for r in replayed.collect()]
    again = quotes.minute_quotes(messages.bar_ticks(feed(spark, values)))
    kept = q.where("asset_type IS NOT NULL AND price_crypto IS NOT NULL")
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in kept.collect())


def test_trade_messages_round_trip_property(spark):
    """Random trade rows (made up for the test) survive encoding and decoding exactly."""
    from hypothesis import given, settings
    from hypothesis import strategies as st

    text = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12))
    row = st.tuples(
        st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1)), text, text, text,
        st.one_of(st.none(), st.datetimes(dt.datetime(1990, 1, 1), dt.datetime(2090, 1, 1)).map(lambda d: d.replace(microsecond=0))),
        text, st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)),
        st.one_of(st.none(), st.dates(dt.date(1990, 1, 1), dt.date(2090, 1, 1))),
    )

    @settings(max_examples=6, deadline=None)
    @given(st.lists(row, min_size=1, max_size=20))
    def check(rows):
        table = spark.createDataFrame(rows, TRADE_SCHEMA)
        values = [r.value for r in trade_messages(table).collect()]
        decoded = messages.trade_rows(feed(spark, values)).collect()
        assert [tuple(r) for r in decoded] == [tuple(r) for r in table.collect()]

    check()


def test_bar_messages_round_trip_property(spark):
    """Random quotes (made up for the test) replayed as bar messages give back exactly those quotes."""
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from marketlake.functions.timebins import shift

    code = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="/"), max_size=6)
    price = st.floats(allow_nan=False, allow_infinity=False, width=64)
    minute = st.integers(0, 60 * 24 * 365 * 50)
    quote = st.tuples(code, code, minute, price)

    @settings(max_examples=6, deadline=None)
    @given(st.lists(quote, min_size=1, max_size=20, unique_by=lambda q: (q[0], q[1], q[2])))
    def check(rows):
        base = dt.datetime(2000, 1, 1)
        q = spark.createDataFrame(
            [(a, c, base + dt.timedelta(minutes=m), p) for a, c, m, p in rows],
            "asset_id string, asset_type string, start_window timestamp, price_crypto double",
        ).withColumn("end_window", shift("start_window", 60)).withColumn("ref_date", F.to_date("start_window"))
        q = q.select("asset_id", "asset_type", "start_window", "end_window", "price_crypto", "ref_date")
        values = [r.value for r in bar_messages(q).collect()]
        again = quotes.minute_quotes(messages.bar_ticks(feed(spark, values)))
        assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in q.collect())

    check()
