import datetime as dt
import random
import tempfile
import uuid

import pytest

from compare import assert_same_rows, duckdb_rows, spark_rows
from fixtures import TRADE_MESSAGES, feed
from marketlake.functions.detectors import DETECTORS, match_count
from marketlake.operators import governance, investing, messages, traders
from marketlake.operators.intervals import interval_join
from marketlake.plans import investing as jobs, investing_sql
from pyspark.sql import functions as F

DAY = dt.datetime(2024, 1, 1)
QUOTES = "asset_id string, asset_type string, start_window timestamp, end_window timestamp, price_crypto double"


def a_lake():
    return f"lake_{uuid.uuid4().hex[:8]}", tempfile.mkdtemp(prefix="investing-")


def minutes(asset, currency, prices, first=0):
    return [(asset, currency, DAY + dt.timedelta(minutes=first + i), DAY + dt.timedelta(minutes=first + i + 1), p) for i, p in enumerate(prices)]


def test_interval_join_equals_range_join(spark):
    draw = random.Random(5)
    at = lambda: DAY + dt.timedelta(seconds=draw.randrange(400 * 86400))
    points = [(draw.choice("ab"), i, at()) for i in range(400)] + [("a", 400, None), (None, 401, DAY)]
    spans = []
    for i in range(200):
        start = at()
        spans.append((draw.choice("ab"), i, start, start + dt.timedelta(seconds=int(10 ** draw.uniform(0, 7.5)))))
    spans += [("a", 200, points[0][2], points[0][2]), ("a", 201, None, DAY)]
    for levels in (2, 8):  # with two levels, long intervals take many bins
        got = interval_join(spark.createDataFrame(points, "k string, p int, at timestamp"),
                            spark.createDataFrame(spans, "k string, s int, start timestamp, end timestamp"),
                            ["k"], "at", "start", "end", finest="1 hour", levels=levels).select("p", "s").collect()
        want = [(p, s) for k, p, t in points for j, s, a, b in spans if k and k == j and t and a and a <= t < b]
        assert sorted(map(tuple, got)) == sorted(want) and want


def test_comovement_of_scaled_opposite_and_steady_assets(spark):
    rows = minutes("a", "USD", [1.0, 2.0, 1.0, 4.0, 2.0]) + minutes("b", "USD", [7.0, 14.0, 7.0, 28.0, 14.0]) \
        + minutes("c", "USD", [4.0, 2.0, 4.0, 1.0, 2.0]) + minutes("steady", "USD", [1.0, 1.1, 1.21, 1.331, 1.4641]) \
        + minutes("gap", "USD", [1.0, 2.0, 0.0, 3.0, 4.0]) + minutes("lower", "usd", [1.0, 2.0, 3.0, 4.0])
    found = {(r.asset_a, r.asset_b): (r.n_minutes, r.correlation)
             for r in investing.comovement(investing.minute_returns(spark.createDataFrame(rows, QUOTES))).collect()}
    assert set(found) == {("a", "b"), ("a", "c"), ("b", "c"), ("a", "steady"), ("b", "steady"), ("c", "steady")}
    assert found["a", "b"] == (4, pytest.approx(1)) and found["a", "c"] == (4, pytest.approx(-1))
    assert found["a", "steady"] == (4, None)


def test_moves_share_their_turning_row_and_end_at_equal_prices(spark):
    quotes = spark.createDataFrame(minutes("a", "USD", [10.0, 11.0, 12.0, 9.0, 9.0, 9.01]) + minutes("a", None, [1.0, 2.0]), QUOTES)
    trades = spark.createDataFrame(
        [("a", "USD", DAY + dt.timedelta(minutes=2, seconds=5), "7", "BUY", 3), ("a", "USD", DAY + dt.timedelta(minutes=4), "7", "SELL", 1),
         ("a", "USD", DAY, None, "SELL", 2)],
        "asset_id string, asset_type string, transaction_timestamp timestamp, document_id string, trade_type string, quantity int")
    rows = investing.move_trading(investing.price_moves(quotes), trades).orderBy("move_start").collect()
    minute = lambda t: int((t - DAY).total_seconds() // 60)
    assert [(r.direction, minute(r.move_start), minute(r.move_end), r.first_price, r.last_price, r.n_trades, r.n_traders, r.buy_quantity,
             r.sell_quantity) for r in rows] == [("rise", 0, 3, 10.0, 12.0, 2, 1, 3, 2), ("fall", 2, 4, 12.0, 9.0, 1, 1, 3, 0)]


def test_turnover_rerun_replaces_days(spark, sf0001):
    given = a_lake()
    first = spark_rows(jobs.daily_usd_turnover(spark, sf0001, given))
    assert_same_rows(spark_rows(jobs.daily_usd_turnover(spark, sf0001, given)), first)


def test_active_traders_within_error(spark, landed):
    given = a_lake()
    jobs.active_traders_by_period(spark, landed, given)
    got = jobs.active_traders_by_period(spark, landed, given)  # a repeated delivery changes nothing
    columns, exact = duckdb_rows(landed, investing_sql.EXACT_ACTIVE_TRADERS_SQL)
    assert got.columns == columns
    found = {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()}
    assert len(found) == len(exact)
    for *key, n_trades, week, so_far in exact:
        n, w, s = found[tuple(key)]
        assert n == n_trades and abs(w - week) <= max(1, 0.05 * week) and abs(s - so_far) <= max(1, 0.05 * so_far)


def test_late_trades_count_on_their_own_day(spark):
    trades = messages.trade_records(feed(spark, TRADE_MESSAGES))
    whole = traders.active_traders(traders.daily_summaries(trades))
    parts = traders.daily_summaries(trades.where("transaction_id > 2")).union(traders.daily_summaries(trades.where("transaction_id <= 2")))
    assert_same_rows(spark_rows(traders.active_traders(traders.merged_summaries(parts))), spark_rows(whole))


def test_many_traders_stay_within_error(spark):
    ids = spark.range(300_000).select(F.lit("a").alias("asset_id"), F.lit("USD").alias("asset_type"), F.col("id").cast("string").alias("document_id"),
                                      F.timestamp_seconds(F.col("id") % 10 * 86400).alias("transaction_timestamp"))
    for r in traders.active_traders(traders.daily_summaries(ids)).collect():
        n = (r.day - dt.date(1970, 1, 1)).days + 1
        assert r.traders_to_date == pytest.approx(30_000 * n, rel=0.05) and r.traders_7d == pytest.approx(30_000 * min(n, 7), rel=0.05)


def test_pseudonyms(spark, sf0001):
    # Ids made up for the test, among them one like an address and one like a card.
    ids = spark.createDataFrame([(i,) for i in ["7", "7 ", "a@b.co", "4111111111111111", "", None, "7"]], "id string")
    names = lambda secret: [r[0] for r in ids.select(traders.pseudonym(F.col("id"), secret)).collect()]
    one, other = names("one"), names("other")
    assert one == names("one") and one[0] == one[6] and one[5] is None and len(set(one)) == 6
    assert not (set(one) & set(other)) - {None} and all(n is None or n.isalpha() for n in one)

    shared = jobs.shareable_trades(spark, sf0001, "one", a_lake())
    assert shared.columns == ["transaction_id", "trader", "asset_id", "asset_type", "transaction_timestamp", "trade_type", "quantity", "ref_date"]
    assert shared.select(F.sum(sum((match_count(F.col("trader"), d) for d in DETECTORS), F.lit(0)))).first()[0] == 0


def test_forecast_edges(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    rows = [("grows", day(0), 7e8, False), ("grows", day(2), 9e8, False), ("once", day(0), 2e9, True),
            ("shrinks", day(0), 9e8, False), ("shrinks", day(1), 8e8, False), ("slow", day(0), 0.0, False), ("slow", day(1), 1.0, False)]
    alarms = spark.createDataFrame(rows, "resource string, day date, avg_value double, alarm boolean")
    found = {r.resource: (r.growth_per_day, r.alarm_day) for r in governance.alarm_forecast(alarms, 1e9).collect()}
    # The line of the first is exactly at the threshold on day 3, and above it on day 4.
    assert found == {"grows": (pytest.approx(1e8), day(4)), "once": (None, None), "shrinks": (pytest.approx(-1e8), None), "slow": (1.0, None)}
