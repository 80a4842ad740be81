"""Lakes kept up to date delivery by delivery: stops, late ticks, repairs and compactions lose and repeat nothing."""

import datetime as dt
import json
import tempfile
import uuid
from collections import Counter

import pytest

from marketlake import session
from marketlake.plans import lake as lake_jobs, streams
from marketlake.sources import live_tables
from marketlake.streaming import refresh

START = dt.datetime(2024, 5, 6, 23, 50)
FEED_DDL = "msg_id long, received_at timestamp, value string"


def at(minute: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minute)


def bar(number, minute, pair, price, received=None):
    value = {"bars": {pair: {"c": price, "t": at(minute).strftime("%Y-%m-%dT%H:%M:%SZ")}}}
    return number, at(minute if received is None else received), json.dumps(value)


def trade(number, minute, quantity=1, side="BUY", asset="ORB"):
    time = at(minute)
    return number, time, json.dumps({
        "transaction_id": number, "document_id": "7", "asset_id": asset, "asset_type": "USD", "trade_type": side, "quantity": quantity,
        "transaction_timestamp": time.strftime("%Y-%m-%d %H:%M:%S"), "ref_date": time.strftime("%Y-%m-%d")})


class Landing:
    """A folder of made-up feeds and the lake they fill."""

    def __init__(self, spark):
        session.configure(spark)
        self.spark, root = spark, tempfile.mkdtemp(prefix="refresh-")
        self.folder, self.lake = f"{root}/landing", (f"refresh_{uuid.uuid4().hex[:8]}", f"{root}/lake")
        self.land()

    def land(self, bars=(), trades=(), icons=()):
        for name, rows, ddl in (("bar_feed", bars, FEED_DDL), ("trade_feed", trades, FEED_DDL),
                                ("icon_loads", icons, "load_id long, requested_at timestamp, status_code int, body string")):
            self.spark.createDataFrame(list(rows), ddl).coalesce(1).write.mode("append").parquet(f"{self.folder}/{name}.parquet")

    def refresh(self):
        return sorted(tuple(r)[1:] for r in lake_jobs.refresh_lake(self.spark, self.folder, self.lake).collect())

    def rows(self, table, *columns):
        return Counter(map(tuple, self.spark.table(f"{self.lake[0]}.{table}").select(*columns).collect()))


ICONS = [(1, at(0), 200, '[{"asset_id": "ORB", "url": "u"}, {"asset_id": "KEP", "url": null}]')]


def test_a_stopped_call_is_taken_up_without_loss_or_repeat(spark, monkeypatch):
    landing = Landing(spark)
    landing.land([bar(1, 0, "ORB/USD", 1.0), bar(2, 5, "ORB/USD", 2.0)], [trade(1, 0), trade(1, 0), trade(2, 11)], ICONS)
    append, calls = live_tables.append, []

    def stops(spark, name, rows, delivery):
        done = append(spark, name, rows, delivery)
        calls.append(name)
        if name.endswith("crypto_trader"):
            raise OSError("stopped for the test")
        return done

    monkeypatch.setattr(live_tables, "append", stops)
    with pytest.raises(OSError):
        landing.refresh()
    assert calls
    monkeypatch.setattr(live_tables, "append", append)
    landing.land(trades=[trade(3, 1)])
    want = [("assets", 1, 2, 0), ("quotes", 2, 1, 0), ("trades", 4, 4, 0)]
    assert landing.refresh() == want
    assert landing.refresh() == want  # nothing new has landed
    assert landing.rows("crypto_trader", "transaction_id") == {(1,): 2, (2,): 1, (3,): 1}
    assert landing.rows("crypto_quote", "price_crypto") == {(1.0,): 1}


def test_late_ticks_are_counted_and_repaired(spark):
    landing = Landing(spark)
    landing.land([bar(1, 0, "ORB/USD", 1.0), bar(2, 1, "KEP/EUR", None), bar(3, 8, "ORB/USD", 8.0)])
    landing.refresh()
    # For minute 0 a higher and a lower price, a price where none was, a window without a row, a pair without currency.
    late = [bar(4, 0, "ORB/USD", 3.0), bar(5, 0, "ORB/USD", 0.5), bar(6, 1, "KEP/EUR", 4.0), bar(7, 2, "ORB/USD", 5.0), bar(8, 2, "odd", 6.0)]
    landing.land([*late, bar(9, 8, "ORB/USD", 9.0), bar(10, 30, "ORB/USD", 1.0)])
    assert landing.refresh()[-1] == ("quotes", 7, 1, 5)
    before = live_tables.layout(spark, f"{landing.lake[0]}.crypto_quote").collect()
    got = {tuple(r) for r in refresh.repair_late_quotes(spark, landing.lake).collect()}
    assert got == {("ORB", "USD", at(0), 1.0, 3.0, False), ("KEP", "EUR", at(1), None, 4.0, False),
                   ("ORB", "USD", at(2), None, 5.0, True), ("odd", None, at(2), None, 6.0, True)}
    quotes = {(3.0,): 1, (4.0,): 1, (5.0,): 1, (6.0,): 1, (9.0,): 1}
    assert landing.rows("crypto_quote", "price_crypto") == quotes
    assert refresh.repair_late_quotes(spark, landing.lake).isEmpty()
    assert before and all(r.value == dt.date(2024, 5, 6) for r in before)
    # A late tick for another date leaves the repaired one's files alone.
    landing.land([bar(11, 11, "KEP/USD", 1.0), bar(12, 40, "ORB/USD", 1.0)])
    landing.refresh()
    folders = lambda: {r.folder for r in live_tables.layout(spark, f"{landing.lake[0]}.crypto_quote").collect() if r.value == dt.date(2024, 5, 6)}
    untouched = folders()
    assert refresh.repair_late_quotes(spark, landing.lake).count() == 1 and folders() == untouched


def test_ingest_goes_on_after_compactions_and_failed_ones(spark, monkeypatch):
    landing = Landing(spark)
    for i in range(3):
        landing.land([bar(i, 4 * i, f"P{j}/USD", 1.0) for j in range(5)], [trade(10 * i + j, 4 * i + j) for j in range(5)], ICONS)
        landing.refresh()
    table = f"{landing.lake[0]}.crypto_trader"
    rows, places = landing.rows("crypto_trader", "*"), live_tables.layout(spark, table).collect()
    show = live_tables._show
    monkeypatch.setattr(live_tables, "_show", lambda *_: (_ for _ in ()).throw(OSError("stopped for the test")))
    with pytest.raises(OSError):
        refresh.compact_lake(spark, landing.lake)
    assert landing.rows("crypto_trader", "*") == rows and len(live_tables.layout(spark, table).collect()) == len(places)
    monkeypatch.setattr(live_tables, "_show", show)
    done = refresh.compact_lake(spark, landing.lake)
    assert done["trades"][0] == 15 and done["trades"][1] > done["trades"][2] == 2
    assert landing.rows("crypto_trader", "*") == rows
    assert all(before == after for _, before, after in refresh.compact_lake(spark, landing.lake).values())
    landing.land(trades=[trade(99, 1)])
    landing.refresh()
    assert landing.rows("crypto_trader", "*") - rows == Counter({(99, "7", "ORB", "USD", at(1), "BUY", 1, dt.date(2024, 5, 6)): 1})
    plan = spark.table(table).where("ref_date = DATE'2024-05-07'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ref_date" in plan


def test_volume_goes_on_after_a_stop(spark):
    landing = Landing(spark)
    landing.land([bar(1, 0, "ORB/USD", 2.0), bar(2, 1, "ORB/USD", None), bar(3, 5, "ORB/USD", 3.0)],
                 [trade(1, 0, 2), trade(2, 0.5, 3), trade(3, 1, 4, " sell"), trade(4, 0, 1, asset="none"), trade(5, 5, 1)], ICONS)
    got = lambda: {tuple(r) for r in streams.live_trade_volume(spark, landing.folder, landing.lake).collect()}
    first = {("ORB", "USD", "BUY", at(0), 2, 5, 10.0), ("ORB", "USD", " sell", at(1), 1, 4, None)}
    assert got() == first
    landing.land([bar(4, 20, "ORB/USD", 1.0), bar(5, 5, "ORB/USD", 4.0)], [trade(6, 5.5, 1), trade(7, 20, 1), trade(8, 0, 50)])
    assert got() == first | {("ORB", "USD", "BUY", at(5), 2, 2, 8.0)} == got()
    late = spark.table(f"{landing.lake[0]}.volume_stream_progress").agg({"rows_dropped_by_watermark": "sum"}).first()[0]
    assert late == 1


def test_silver_trades_are_the_same_after_a_rerun(spark):
    landing = Landing(spark)
    rows = [trade(1, 5, 9), trade(1, 1, 2, " buy "), trade(2, 1, 3, "Sell"), trade(3, 1, None), trade(4, 1, 1, "ſell"), (5, at(1), None)]
    landing.land(trades=[(i, *r[1:]) for i, r in enumerate(rows)])
    for _ in range(2):
        silver = {(r.transaction_id, r.trade_type, r.quantity, r.n_messages) for r in lake_jobs.silver_trades(spark, landing.folder, landing.lake).collect()}
        assert silver == {(1, "BUY", 2, 2), (2, "SELL", 3, 1)}
        assert landing.rows("unusable_trades", "msg_id", "reason") == {(3, "no_quantity"): 1, (4, "bad_side"): 1, (5, "no_transaction_id"): 1}


def test_profit_of_a_worked_example(spark):
    landing = Landing(spark)
    # Bought 3 for 2.00 and sold 1 for 5.00; the 2 left are worth 5.00 each. One trade has no price.
    landing.land([bar(1, 0, "ORB/USD", 2.0), bar(2, 9, "ORB/USD", 5.0)], [trade(1, 0, 3), trade(2, 9, 1, "SELL"), trade(3, 4)])
    assert [tuple(r) for r in lake_jobs.trader_profit(spark, landing.folder).collect()] == [("7", "USD", 2, 1, 6.0, 5.0, 10.0, 9.0)]
