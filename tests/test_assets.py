import datetime as dt
from collections import Counter

from marketlake.operators import assets

LOAD_SCHEMA = "load_id long, requested_at timestamp, status_code int, body string"
T = dt.datetime(2024, 1, 1, 2, 0, 0, 123456)


def _loads(spark):
    # Made-up icon-service pages: a data page with odd entries, an error page, bodies that are not
    # arrays, and an array without objects.
    pages = [
        (1, T, 200, '[{"asset_id":"A","url":"a1","size":1},{"asset_id":"B"},{"asset_id":"C","url":null},'
                    '{"asset_id":"D","url":"it\'s.png","extra":1},7,{"asset_id":"A","url":"a1"}]'),
        (2, T + dt.timedelta(days=1), 503, '{"error":"quota"}'),
        (3, T + dt.timedelta(days=1), 200, '{"asset_id":"X","url":"x"}'),
        (4, T + dt.timedelta(days=1, hours=1), 200, "[1, 2]"),
        (5, T + dt.timedelta(days=1, hours=2), 200, '[{"asset_id":"A","url":"a2"},{"asset_id":"A","url":null}]'),
        (6, T + dt.timedelta(days=1, hours=3), 200, "<html>"),
    ]
    return spark.createDataFrame(pages, LOAD_SCHEMA)


def test_load_assets_keeps_history_and_real_nulls(spark):
    rows = assets.load_assets(_loads(spark)).collect()
    got = Counter((r.asset_id, r.url, r.load_date) for r in rows)
    day1, day2 = dt.datetime(2024, 1, 1, 2, 0, 0), dt.datetime(2024, 1, 2, 4, 0, 0)
    assert got == Counter([("A", "a1", day1), ("B", None, day1), ("C", None, day1), ("D", "it's.png", day1),
                           ("A", "a1", day1), ("A", "a2", day2), ("A", None, day2)])


def test_failed_icon_loads(spark):
    got = {r.load_id: r.reason for r in assets.failed_icon_loads(_loads(spark)).collect()}
    assert got == {2: "http_error", 3: "bad_body", 4: "empty", 6: "bad_body"}


def test_latest_rules(spark):
    rows = assets.load_assets(_loads(spark))
    latest = {r.asset_id: (r.url, r.n_loads) for r in assets.latest_per_asset(rows).collect()}
    assert latest["A"] == ("a2", 4)  # same load time: text url outranks NULL
    day = assets.latest_load_date(rows).first()
    assert (day.latest_day, day.n_rows_that_day, day.n_assets_that_day) == (dt.date(2024, 1, 2), 2, 1)
    assert sorted(r.url or "" for r in assets.latest_day_assets(rows).collect()) == ["", "a2"]


def test_latest_load_date_of_empty_history(spark):
    empty = spark.createDataFrame([], "asset_id string, url string, load_date timestamp")
    r = assets.latest_load_date(empty).collect()
    assert [(x.latest_day, x.n_rows_that_day, x.n_assets_that_day) for x in r] == [(None, 0, 0)]


def test_icon_url_changes(spark):
    rows = spark.createDataFrame(
        [("A", "u1", T), ("A", "u1", T), ("A", None, T + dt.timedelta(days=1)), ("A", "u2", T + dt.timedelta(days=2)),
         ("B", "v", T)],
        "asset_id string, url string, load_date timestamp",
    )
    got = [(r.asset_id, r.previous_url, r.url) for r in assets.icon_url_changes(rows).orderBy("load_date").collect()]
    assert got == [("A", "u1", None), ("A", None, "u2")]


def test_one_load_time_per_run(spark):
    stamp = dt.datetime(2024, 2, 1, 2, 0, 0, 987654)
    rows = assets.load_assets(_loads(spark), load_time=stamp).collect()
    assert len(rows) == 7 and {r.load_date for r in rows} == {dt.datetime(2024, 2, 1, 2, 0, 0)}
