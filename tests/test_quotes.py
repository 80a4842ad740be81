import datetime as dt
import json


from fixtures import feed
from marketlake.operators import messages, quotes


def _ticks(spark, rows):
    """rows: (received_at, pair, bar time, close); one message per row."""
    values = [json.dumps({"bars": {p: {"c": c, "t": t.strftime("%Y-%m-%dT%H:%M:%SZ")}}}) for _, p, t, c in rows]
    df = spark.createDataFrame([(i, r[0], v) for i, (r, v) in enumerate(zip(rows, values))],
                               "msg_id long, received_at timestamp, value string")
    return messages.bar_ticks(df)


def test_processing_date_splits_a_window_at_midnight(spark):
    t = dt.datetime(2024, 1, 1, 23, 59, 10)
    ticks = _ticks(spark, [(t, "A/USD", t, 1.0)])
    day1 = quotes.minute_quotes(ticks, ref_date=dt.date(2024, 1, 1))
    day2 = quotes.minute_quotes(ticks, ref_date=dt.date(2024, 1, 2))
    by_processing = day1.unionByName(day2)
    assert by_processing.count() == 2
    by_event = quotes.minute_quotes(ticks.unionByName(ticks))
    assert [(r.ref_date, r.price_crypto) for r in by_event.collect()] == [(dt.date(2024, 1, 1), 1.0)]


def test_hourly_quotes_count_minutes(spark):
    base = dt.datetime(2024, 1, 1, 10, 0)
    rows = [(base, "A/USD", base + dt.timedelta(minutes=m, seconds=s), float(m)) for m in (0, 0, 5, 59) for s in (0, 30)]
    rows.append((base, "A/USD", base + dt.timedelta(hours=1), 100.0))
    got = sorted((r.start_window.hour, r.price_crypto, r.n_minutes) for r in quotes.hourly_quotes(_ticks(spark, rows)).collect())
    assert got == [(10, 59.0, 3), (11, 100.0, 1)]


def test_late_ticks_match_brute_force(spark):
    r0 = dt.datetime(2024, 1, 1, 12, 0)
    e = dt.datetime(2024, 1, 1, 10, 0)
    rows = [
        (r0, "A/USD", e + dt.timedelta(minutes=10), 1.0),          # sets the high mark
        (r0, "B/USD", e, 1.0),                                      # same arrival: never late because of it
        (r0 + dt.timedelta(seconds=1), "A/USD", e + dt.timedelta(minutes=7, seconds=59), 1.0),  # window end 10:08 = 10:10 - 2
        (r0 + dt.timedelta(seconds=2), "A/USD", e + dt.timedelta(minutes=8), 1.0),              # window end 10:09: on time
        (r0 + dt.timedelta(seconds=3), "C/EUR", e, 1.0),
        (r0 + dt.timedelta(seconds=3), "D/EUR", e + dt.timedelta(minutes=30), 1.0),
        (r0 + dt.timedelta(seconds=4), "D/EUR", e + dt.timedelta(minutes=27), 1.0),
    ]
    ticks = _ticks(spark, rows)
    got = {(r.pair, r.event_time, r.prior_max, r.lateness_seconds) for r in quotes.late_bar_ticks(ticks, span="2 seconds").collect()}
    expected = set()
    for i, (rec, pair, ev, _) in enumerate(rows):
        earlier = [x[2] for x in rows if x[0] < rec]
        if not earlier:
            continue
        prior = max(earlier)
        end = ev.replace(second=0) + dt.timedelta(minutes=1)
        if end <= prior - dt.timedelta(minutes=2):
            expected.add((pair, ev, prior, int((prior - ev).total_seconds())))
    assert got == expected
    assert ("B/USD", e, None, None) not in got and len(got) == 3


def test_latest_quotes(spark):
    base = dt.datetime(2024, 1, 1, 10, 0)
    ticks = _ticks(spark, [(base, "A/USD", base, 1.0), (base, "A/USD", base + dt.timedelta(minutes=3), 2.0)])
    no_price = messages.bar_ticks(feed(spark, ['{"bars":{"A/USD":{"t":"2024-01-01T10:09:00Z"}}}']))
    rows = quotes.latest_quotes(quotes.minute_quotes(ticks.unionByName(no_price))).collect()
    assert [(r.start_window, r.price_crypto, r.n_windows) for r in rows] == [(base + dt.timedelta(minutes=3), 2.0, 2)]


def test_unaligned_period_keeps_whole_windows(spark):
    base = dt.datetime(2024, 1, 1, 10, 0)
    ticks = _ticks(spark, [(base, "A/USD", base + dt.timedelta(seconds=10), 1.0),
                           (base, "A/USD", base + dt.timedelta(seconds=50), 9.0)])
    start, end = base, base + dt.timedelta(seconds=30)
    cut = quotes.filter_period(quotes.minute_quotes(quotes.ticks_for_windows(ticks, start, end)), start, end)
    assert [r.price_crypto for r in cut.collect()] == [9.0]


def test_processing_date_job_keys_every_quote_by_that_date(spark, sf0001):
    from marketlake.plans import market

    day = dt.date(2030, 1, 1)
    by_processing = market.quotes_by_processing_date(spark, sf0001, processing_date=day)
    by_event = market.minute_quotes(spark, sf0001)
    assert by_processing.count() == by_event.count()
    assert {r.ref_date for r in by_processing.select("ref_date").distinct().collect()} == {day}


def test_late_ticks_property(spark):
    """Random arrivals (made up for the test), several sharing an arrival time, checked against a
    brute-force scan for several span lengths."""
    from hypothesis import given, settings
    from hypothesis import strategies as st

    base = dt.datetime(2024, 1, 1, 10, 0)
    arrival = st.tuples(st.integers(0, 40), st.sampled_from(["A/USD", "B/USD", "C/EUR"]), st.integers(0, 900))

    @settings(max_examples=6, deadline=None)
    @given(st.lists(arrival, min_size=1, max_size=30), st.integers(1, 50))
    def check(rows, span):
        made = [(base + dt.timedelta(seconds=r), p, base + dt.timedelta(seconds=e), 1.0) for r, p, e in rows]
        got = sorted((r.msg_id, r.prior_max, r.lateness_seconds)
                     for r in quotes.late_bar_ticks(_ticks(spark, made), span=f"{span} seconds").collect())
        expected = []
        for i, (rec, _, ev, _) in enumerate(made):
            earlier = [m[2] for m in made if m[0] < rec]
            if not earlier:
                continue
            prior = max(earlier)
            end = ev.replace(second=0) + dt.timedelta(minutes=1)
            if end <= prior - dt.timedelta(minutes=2):
                expected.append((i, prior, int((prior - ev).total_seconds())))
        assert got == sorted(expected)

    check()
