"""Streams driven from landed files, one file per micro-batch, with ``availableNow`` triggers.
All messages are made up for the tests."""

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from marketlake.operators import messages, quotes
from marketlake.plans import streams
from marketlake.sources.feeds import stream_feed
from marketlake.streaming import jobs

ONCE = {"availableNow": True}
FEED = pa.schema([("msg_id", pa.int64()), ("received_at", pa.timestamp("us", tz="UTC")), ("value", pa.string())])


def _bar(pair, t, c):
    return json.dumps({"bars": {pair: {"c": c, "t": t.strftime("%Y-%m-%dT%H:%M:%SZ")}}})


def _land(folder, name, batch_no, rows):
    """Write one feed file; modification times increase with the batch number."""
    os.makedirs(f"{folder}/bar_feed.parquet", exist_ok=True)
    path = f"{folder}/bar_feed.parquet/batch-{batch_no:04d}.parquet"
    table = pa.table({"msg_id": [r[0] for r in rows], "received_at": [r[1] for r in rows], "value": [r[2] for r in rows]},
                     schema=FEED)
    pq.write_table(table, path)
    stamp = 1_700_000_000 + batch_no * 10
    os.utime(path, (stamp, stamp))


def _table(spark, name, root):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{root}/lake'")
    return f"{name}.crypto_quote"


def test_late_data_follows_the_watermark(spark):
    root = tempfile.mkdtemp(prefix="late-")
    day = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    events = [(dt.time(10, 0, 10), 1.0), (dt.time(10, 3, 0), 2.0), (dt.time(10, 0, 20), 5.0), (dt.time(10, 0, 30), 9.0),
              (dt.time(10, 10, 0), 3.0)]
    for i, (t, price) in enumerate(events):
        ts = dt.datetime.combine(day.date(), t)
        _land(root, "bar_feed", i, [(i, day.replace(hour=12, minute=i), _bar("BTC/USD", ts, price))])
    feed = stream_feed(spark, root, "bar_feed", max_files_per_trigger=1)
    table = _table(spark, "late_test", root)
    q = jobs.start_quote_table(spark, feed, table, f"{root}/lake/q", f"{root}/ck", ONCE)
    jobs.run_until_idle(q)
    got = {(r.start_window.strftime("%H:%M"), r.price_crypto) for r in spark.table(table).collect()}
    assert got == {("10:00", 5.0), ("10:03", 2.0)}
    report = {r.batch_id: r for r in jobs.progress_report(spark, q).collect()}
    assert report[3].rows_dropped_by_watermark == 1
    assert sum(r.rows_dropped_by_watermark for r in report.values()) == 1


def test_restart_resumes_without_loss_or_repeats(spark):
    root = tempfile.mkdtemp(prefix="restart-")
    base = dt.datetime(2024, 1, 1, 10, 0)
    rows = [(i, base + dt.timedelta(seconds=10 * i), _bar(pair, base + dt.timedelta(minutes=i // 6), float(i)))
            for i in range(60) for pair in ["AAA/USD"]]
    rows += [(100 + i, base + dt.timedelta(seconds=10 * i), _bar("BBB/EUR", base + dt.timedelta(minutes=i // 6), float(-i)))
             for i in range(60)]
    first = [r for r in rows if r[1] < base + dt.timedelta(minutes=5)]
    second = [r for r in rows if r[1] >= base + dt.timedelta(minutes=5)]
    table = _table(spark, "restart_test", root)

    def run():
        q = jobs.start_quote_table(spark, stream_feed(spark, root, "bar_feed"), table, f"{root}/lake/q", f"{root}/ck", ONCE)
        jobs.run_until_idle(q)

    _land(root, "bar_feed", 0, first)
    run()
    _land(root, "bar_feed", 1, second)
    run()
    got = sorted((r.asset_id, r.start_window, r.price_crypto) for r in spark.table(table).collect())
    assert len(got) == len(set((a, s) for a, s, _ in got))
    batch = quotes.minute_quotes(messages.bar_ticks(spark.read.parquet(f"{root}/bar_feed.parquet")))
    newest = base + dt.timedelta(minutes=9)
    closed = batch.where(F.col("end_window") <= F.lit(newest - dt.timedelta(minutes=2)))
    assert got == sorted((r.asset_id, r.start_window, r.price_crypto) for r in closed.collect())


def test_trade_stream_keeps_late_and_repeated_trades(spark):
    root = tempfile.mkdtemp(prefix="trades-")
    os.makedirs(f"{root}/trade_feed.parquet")
    msg = {"transaction_id": 1, "asset_id": "A", "asset_type": "USD", "transaction_timestamp": "2024-01-01 10:00:00",
           "trade_type": "BUY", "quantity": 1, "ref_date": "2024-01-01"}
    late = dict(msg, transaction_timestamp="2023-12-30 10:00:00", ref_date="2023-12-30")
    now = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
    for i, vals in enumerate([[json.dumps(msg), json.dumps(msg)], [json.dumps(late), None]]):
        path = f"{root}/trade_feed.parquet/b{i}.parquet"
        pq.write_table(pa.table({"msg_id": [10 * i, 10 * i + 1], "received_at": [now, now], "value": vals}, schema=FEED), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS trade_test LOCATION '{root}/lake'")
    q = jobs.start_trade_table(spark, stream_feed(spark, root, "trade_feed", 1), "trade_test.crypto_trader",
                               f"{root}/lake/t", f"{root}/ck", ONCE, watermark="1 minute")
    jobs.run_until_idle(q)
    rows = spark.table("trade_test.crypto_trader").collect()
    assert len(rows) == 4
    assert sum(1 for r in rows if r.ref_date is None and r.transaction_id is None) == 1


def test_fanout_outputs_progress_independently(spark):
    root = tempfile.mkdtemp(prefix="fanout-")
    base = dt.datetime(2024, 1, 1, 10, 0)
    rows = [(i, base + dt.timedelta(seconds=10 * i), _bar("AAA/USD", base + dt.timedelta(minutes=i // 6), float(i)))
            for i in range(60)]
    _land(root, "bar_feed", 0, rows[:30])
    table = _table(spark, "fanout_test", root)

    def start_table():
        return jobs.start_quote_table(spark, stream_feed(spark, root, "bar_feed"), table, f"{root}/lake/q",
                                      f"{root}/ck/quotes", ONCE)

    def start_serving():
        return jobs.start_serving(jobs.quote_stream(stream_feed(spark, root, "bar_feed")), f"{root}/serving",
                                  f"{root}/ck/serving", ONCE)

    jobs.run_until_idle(start_table(), start_serving())
    quotes_before = sorted(tuple(r) for r in spark.table(table).collect())
    docs_before = spark.read.parquet(f"{root}/serving").count()
    _land(root, "bar_feed", 1, rows[30:])
    jobs.run_until_idle(start_serving())  # only the serving output resumes
    spark.catalog.refreshTable(table)
    assert sorted(tuple(r) for r in spark.table(table).collect()) == quotes_before
    assert spark.read.parquet(f"{root}/serving").count() > docs_before
    jobs.run_until_idle(start_table())  # the quote table then catches up from its own checkpoint
    spark.catalog.refreshTable(table)
    served = spark.read.parquet(f"{root}/serving").count()
    assert spark.table(table).count() == served


def test_trade_stream_resumes_without_loss_or_repeats(spark):
    root = tempfile.mkdtemp(prefix="trade-restart-")
    os.makedirs(f"{root}/trade_feed.parquet")
    now = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)

    def land(i, ids):
        vals = [json.dumps({"transaction_id": t, "asset_id": "A", "asset_type": "USD", "trade_type": "BUY",
                            "transaction_timestamp": "2024-01-01 10:00:00", "quantity": 1, "ref_date": "2024-01-01"})
                for t in ids]
        path = f"{root}/trade_feed.parquet/b{i}.parquet"
        pq.write_table(pa.table({"msg_id": ids, "received_at": [now] * len(ids), "value": vals}, schema=FEED), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))

    spark.sql(f"CREATE DATABASE IF NOT EXISTS trade_restart LOCATION '{root}/lake'")

    def run():
        q = jobs.start_trade_table(spark, stream_feed(spark, root, "trade_feed"), "trade_restart.crypto_trader",
                                   f"{root}/lake/t", f"{root}/ck", ONCE)
        jobs.run_until_idle(q)

    land(0, list(range(10)))
    run()
    land(1, list(range(10, 25)))
    run()
    spark.catalog.refreshTable("trade_restart.crypto_trader")
    ids = sorted(r.transaction_id for r in spark.table("trade_restart.crypto_trader").collect())
    assert ids == list(range(25))


def test_quote_stream_with_rocksdb_state(spark):
    from marketlake import session

    previous = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    session.use_rocksdb_state_store(spark)
    try:
        root = tempfile.mkdtemp(prefix="rocksdb-")
        base = dt.datetime(2024, 1, 1, 10, 0)
        rows = [(i, base + dt.timedelta(seconds=10 * i), _bar("AAA/USD", base + dt.timedelta(minutes=i // 6), float(i)))
                for i in range(60)]
        _land(root, "bar_feed", 0, rows[:30])
        table = _table(spark, "rocksdb_test", root)

        def run():
            q = jobs.start_quote_table(spark, stream_feed(spark, root, "bar_feed"), table, f"{root}/lake/q", f"{root}/ck", ONCE)
            jobs.run_until_idle(q)

        run()
        _land(root, "bar_feed", 1, rows[30:])
        run()
        spark.catalog.refreshTable(table)
        got = sorted((r.start_window.minute, r.price_crypto) for r in spark.table(table).collect())
        assert got == [(m, float(6 * m + 5)) for m in range(7)]  # newest bar 10:09: windows ending by 10:07
    finally:
        if previous is None:
            spark.conf.unset("spark.sql.streaming.stateStore.providerClass")
        else:
            spark.conf.set("spark.sql.streaming.stateStore.providerClass", previous)


def test_named_job_called_twice_continues_one_table_and_reports_every_batch(spark):
    root = tempfile.mkdtemp(prefix="named-")
    base = dt.datetime(2024, 1, 1, 10, 0)
    rows = [(i, base + dt.timedelta(minutes=i), _bar("AAA/USD", base + dt.timedelta(minutes=i), float(i))) for i in range(20)]
    rows[15] = (15, rows[15][1], _bar("AAA/USD", base, 99.0))  # fifteen minutes late
    lake = ("named_test", f"{root}/lake")
    _land(root, "bar_feed", 0, rows[:10])
    assert streams.quote_table_stream(spark, root, lake).count() == 7  # newest bar 10:09: windows ending by 10:07
    _land(root, "bar_feed", 1, rows[10:])
    got = sorted((r.start_window.minute, r.price_crypto) for r in streams.quote_table_stream(spark, root, lake).collect())
    assert got == [(m, float(m)) for m in range(17) if m != 15]
    assert streams.quote_table_stream(spark, root, lake).count() == len(got)  # nothing new
    report = spark.table("named_test.quote_stream_progress").collect()
    assert sum(r.input_rows for r in report) == 20 and sum(r.rows_dropped_by_watermark for r in report) == 1


def test_every_batch_is_reported_beyond_those_remembered(spark):
    root = tempfile.mkdtemp(prefix="batches-")
    base = dt.datetime(2024, 1, 1, 10, 0)
    for i in range(12):
        _land(root, "bar_feed", i, [(i, base, _bar("AAA/USD", base + dt.timedelta(minutes=i), 1.0))])
    table = _table(spark, "batches_test", root)
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "5")
    try:
        q = jobs.start_quote_table(spark, stream_feed(spark, root, "bar_feed", 1), table, f"{root}/lake/q", f"{root}/ck", ONCE)
        jobs.run_recorded(spark, q, "batches_test.progress", every_seconds=0.1)
        remembered = len(q.recentProgress)
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    report = spark.table("batches_test.progress").collect()
    assert remembered <= 5 < len(report)
    assert sum(r.input_rows for r in report) == 12
    assert sorted(r.batch_id for r in report) == list(range(len(report)))
