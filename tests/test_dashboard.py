import datetime as dt

from marketlake.operators import dashboard, quotes


def _quotes(spark):
    # Quotes worked by hand: 2024-01-01 in USD, one BTC quote on the next day, and one EUR quote.
    d1, d2 = dt.datetime(2024, 1, 1, 10, 0), dt.datetime(2024, 1, 2, 10, 0)
    rows = [("BTC", "USD", d1, 105.0), ("ETH", "USD", d1, 50.0), ("SOL", "USD", d1, 20.0), ("LTC", "USD", d1, 10.0),
            ("BTC", "USD", d1 + dt.timedelta(minutes=1), 110.0), ("BTC", "USD", d2, 200.0), ("BTC", "EUR", d1, 999.0)]
    df = spark.createDataFrame(rows, "asset_id string, asset_type string, start_window timestamp, price_crypto double")
    return df


def test_price_series(spark):
    docs = quotes.filter_currency(quotes.serving_documents(_quotes(spark)))
    got = {(r.start_window, r.series, r.is_other, r.rank, r.price) for r in dashboard.price_series(docs).collect()}
    assert got == {("10:00", "LTC", False, 1, 10.0), ("10:00", "SOL", False, 2, 20.0), ("10:00", "ETH", False, 3, 50.0),
                   ("10:00", "Other", True, 4, 200.0), ("10:01", "BTC", False, 1, 110.0)}


def test_peak_tile(spark):
    docs = quotes.filter_currency(quotes.serving_documents(_quotes(spark)))
    got = {(r.series, r.is_other, r.rank, r.price) for r in dashboard.peak_prices(docs).collect()}
    assert got == {("BTC", False, 1, 200.0), ("ETH", False, 2, 50.0), ("Other", True, 3, 20.0)}
    day = {(r.series, r.price) for r in dashboard.peak_prices(docs, ref_date="2024-01-01").collect()}
    assert ("BTC", 110.0) in day
    assert dashboard.peak_prices(docs, ref_date="2030-01-01").count() == 0


def test_series_stats_and_labels(spark):
    docs = quotes.filter_currency(quotes.serving_documents(_quotes(spark)))
    stats = {r.series: r for r in dashboard.series_stats(dashboard.price_series(docs)).collect()}
    assert stats["BTC"].last_label == "10:01" and stats["BTC"].n_points == 1
    labels = dashboard.top_labels(docs).collect()
    assert [(r.start_window, r.label_rank, r.n_docs, r.n_days) for r in labels] == [("10:00", 1, 5, 2), ("10:01", 2, 1, 1)]
    top = dashboard.top_assets(docs, 1).collect()
    assert [(r.asset_id, r.rank, r.price) for r in top] == [("BTC", 1, 200.0)]


def test_price_series_matches_brute_force_with_nulls_and_ties(spark):
    import random

    rng = random.Random(7)
    labels = [f"10:{m:02d}" for m in range(6)]
    # Made-up documents: few or many assets per label, NULL prices, tied prices, NULL assets.
    rows = []
    for label in labels:
        for a in range(rng.randint(1, 8)):
            for _ in range(rng.randint(1, 3)):
                price = rng.choice([None, 1.0, 2.0, float(rng.randint(1, 9))])
                rows.append(("A%d" % a, "USD", label, price, "2024-01-01"))
        rows.append((None, "USD", label, 99.0, "2024-01-01"))
    docs = spark.createDataFrame(rows, "asset_id string, asset_type string, start_window string, price_crypto double, ref_date string")
    got = sorted((r.start_window, r.series, r.is_other, r.rank, r.price) for r in dashboard.price_series(docs, 4).collect())

    expected = []
    for label in sorted(labels)[:4]:
        values = {}
        for a, _, lab, p, _ in rows:
            if lab == label and a is not None:
                values.setdefault(a, None)
                if p is not None and (values[a] is None or p > values[a]):
                    values[a] = p
        ranked = sorted(values.items(), key=lambda kv: (kv[1] is None, kv[1] if kv[1] is not None else 0, kv[0]))
        for i, (a, v) in enumerate(ranked[:3]):
            expected.append((label, a, False, i + 1, v))
        rest = [v for _, v in ranked[3:] if v is not None]
        if len(ranked) > 3:
            expected.append((label, "Other", True, 4, max(rest) if rest else None))
    assert got == sorted(expected, key=lambda r: (r[0], r[1], r[2], r[3], r[4] if r[4] is not None else -1))
