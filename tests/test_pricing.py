import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import ASSET_ROWS, ASSET_SCHEMA, BAR_MESSAGES, TRADE_MESSAGES, feed
from marketlake.functions.timebins import shift
from marketlake.operators import messages, pricing, quotes


@pytest.fixture(scope="module")
def inputs(spark):
    trades = messages.trade_records(feed(spark, TRADE_MESSAGES))
    q = quotes.minute_quotes(messages.bar_ticks(feed(spark, BAR_MESSAGES)))
    assets = spark.createDataFrame(ASSET_ROWS, ASSET_SCHEMA)
    return trades, q, assets


@pytest.mark.parametrize(
    "bounds, rule, rows, total",
    [("closed", "latest_per_asset", 5, 755), ("half_open", "latest_per_asset", 3, 320),
     ("closed", "latest_day", 8, 1510), ("half_open", "latest_day", 4, 640)],
)
def test_bounds_and_asset_rules(inputs, bounds, rule, rows, total):
    trades, q, assets = inputs
    priced = pricing.priced_trades(trades, q, assets, bounds, rule).collect()
    assert len(priced) == rows
    assert sum(r.total_price_transaction for r in priced) == pytest.approx(total)


def test_latest_per_asset_takes_newest_row(inputs):
    trades, q, assets = inputs
    urls = {r.url for r in pricing.priced_trades(trades, q, assets).collect()}
    assert urls == {"btc-b", "ltc"}


def test_binned_join_equals_plain_range_join(spark):
    # Trades on, just before and just after window edges, for two pairs; quotes on every minute.
    base = dt.datetime(2024, 1, 1, 10, 0, 0)
    trades = spark.createDataFrame(
        [(i, "A" if i % 2 else "B", "USD", base + dt.timedelta(seconds=s), 1)
         for i, s in enumerate([0, 1, 59, 60, 61, 119, 120, 180, 3600, 30, 90, 150])],
        "msg_id long, asset_id string, asset_type string, transaction_timestamp timestamp, quantity int",
    )
    quotes_df = spark.createDataFrame(
        [(a, "USD", base + dt.timedelta(minutes=m), float(m)) for a in "AB" for m in range(0, 4) if (m + ord(a)) % 3]
        + [("A", "USD", base + dt.timedelta(minutes=60), 60.0)],
        "asset_id string, asset_type string, start_window timestamp, price_crypto double",
    ).withColumn("end_window", shift("start_window", 60))
    for bounds in pricing.BOUNDS:
        binned = pricing.match_quotes(trades, quotes_df, bounds).select("msg_id", "start_window").collect()
        ts = F.col("t.transaction_timestamp")
        upper = ts <= F.col("q.end_window") if bounds == "closed" else ts < F.col("q.end_window")
        plain = (
            trades.alias("t").join(
                quotes_df.alias("q"),
                (F.col("t.asset_id") == F.col("q.asset_id")) & (F.col("t.asset_type") == F.col("q.asset_type"))
                & (F.col("q.start_window") <= ts) & upper,
            ).select("t.msg_id", "q.start_window").collect()
        )
        assert sorted(binned) == sorted(plain)


def test_plan_has_no_cartesian_product_or_python(inputs):
    trades, q, assets = inputs
    plan = pricing.priced_trades(trades, q, assets)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_unpriced_accounts_for_every_trade(inputs, spark):
    trades, q, assets = inputs
    reasons = {r.transaction_id: r.reason for r in pricing.unpriced_trades(trades, q, assets).collect()}
    assert reasons == {4: "no_quote", 6: "no_timestamp"}


def test_double_matched(inputs):
    trades, q, _ = inputs
    rows = pricing.double_matched_trades(pricing.match_quotes(trades, q, "closed")).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.earlier_price, r.later_price, r.excess_value) == (105.0, 110.0, 105.0)


@pytest.mark.parametrize("bounds", ["closed", "half_open"])
@pytest.mark.parametrize("rule", ["latest_per_asset", "latest_day"])
def test_sql_view_equals_operator(spark, inputs, bounds, rule):
    from marketlake.sources import tables
    trades, q, assets = inputs
    trades.createOrReplaceTempView("t_view_trades")
    q.createOrReplaceTempView("t_view_quotes")
    assets.createOrReplaceTempView("t_view_assets")
    for _ in range(2):  # creating the view again replaces it
        view = tables.create_trade_view_sql(spark, "t_view_trades", "t_view_quotes", "t_view_assets", "t_priced",
                                            bounds, rule, temporary=True)
    expected = pricing.priced_trades(trades, q, assets, bounds, rule)
    assert view.columns == expected.columns
    assert sorted(view.collect()) == sorted(expected.collect())


def test_binned_join_property(spark):
    """Random trades and quotes (made up for the test): the binned join returns exactly the rows of
    the plain range join, for both bound rules."""
    from hypothesis import given, settings
    from hypothesis import strategies as st

    base = dt.datetime(2024, 1, 1, 10, 0, 0)
    trade = st.tuples(st.sampled_from(["A", "B", None]), st.sampled_from(["USD", "EUR"]),
                      st.one_of(st.none(), st.integers(0, 600)))
    quote = st.tuples(st.sampled_from(["A", "B"]), st.sampled_from(["USD", "EUR"]), st.integers(0, 10))

    @settings(max_examples=8, deadline=None)
    @given(st.lists(trade, max_size=25), st.lists(quote, max_size=15, unique=True))
    def check(trade_rows, quote_rows):
        trades = spark.createDataFrame(
            [(i, a, c, None if s is None else base + dt.timedelta(seconds=s)) for i, (a, c, s) in enumerate(trade_rows)],
            "msg_id long, asset_id string, asset_type string, transaction_timestamp timestamp",
        )
        quotes_df = spark.createDataFrame(
            [(a, c, base + dt.timedelta(minutes=m), float(m)) for a, c, m in quote_rows],
            "asset_id string, asset_type string, start_window timestamp, price_crypto double",
        ).withColumn("end_window", shift("start_window", 60))
        for bounds in pricing.BOUNDS:
            got = sorted(tuple(r) for r in pricing.match_quotes(trades, quotes_df, bounds).select("msg_id", "start_window").collect())
            want = []
            for i, (a, c, s) in enumerate(trade_rows):
                if a is None or s is None:
                    continue
                ts = base + dt.timedelta(seconds=s)
                for qa, qc, m in quote_rows:
                    start = base + dt.timedelta(minutes=m)
                    end = start + dt.timedelta(minutes=1)
                    if qa == a and qc == c and start <= ts and (ts <= end if bounds == "closed" else ts < end):
                        want.append((i, start))
            assert got == sorted(want)

    check()
