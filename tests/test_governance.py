import datetime as dt

import regex

from marketlake.functions.detectors import DETECTORS
from marketlake.operators import governance

# Made-up text with look-alike personal data; none of it belongs to anyone.
TEXTS = [
    "mail ops.desk@example-mail.test or call +1 555 0142 0199 now",
    "host 10.44.227.9, not 1.2.3.4.5 nor 999.1.1",
    "card 4111111111111111 but not 41111111111111112 or 411111111111111",
    "two: a@b.co, c@d.org; +44-207-946-0958x",
    None,
]


def _expected(detector):
    pat = regex.compile(DETECTORS[detector])
    counts = [len(pat.findall(t)) if t else 0 for t in TEXTS]
    return sum(1 for c in counts if c), sum(counts)


def test_detector_counts(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "value string")
    found = {r.detector: (r.n_rows, r.n_matches)
             for r in governance.scan_sensitive(spark, [(df, "feed", "value")]).collect()}
    assert found == {d: _expected(d) for d in DETECTORS}
    assert found["email"] == (2, 3) and found["card"] == (1, 1) and found["phone"] == (2, 2)
    assert found["ipv4"] == (1, 1)


def test_scan_reports_zeros_for_empty_tables(spark):
    df = spark.createDataFrame([(None,)], "value string")
    rows = governance.scan_sensitive(spark, [(df, "empty", "value")]).collect()
    assert len(rows) == len(DETECTORS) and all(r.n_rows == 0 and r.n_matches == 0 for r in rows)


def test_alarm_edges(spark):
    day = dt.datetime(2024, 1, 1, 0, 5)
    rows = [("bucket_size_bytes", "edge", day, 1e9), ("bucket_size_bytes", "edge", day, 1e9),
            ("bucket_size_bytes", "over", day, 1e9 + 1), ("bucket_size_bytes", "over", day, None),
            ("sensitive_findings", "ten", day, 4.0), ("sensitive_findings", "ten", day, 6.0),
            ("sensitive_findings", "nine", day, 9.0)]
    samples = spark.createDataFrame(rows, "metric string, resource string, ts timestamp, value double")
    size = {r.resource: (r.n_samples, r.alarm) for r in governance.threshold_alarm(samples, "bucket_size_bytes", "avg", ">", 1e9).collect()}
    assert size == {"edge": (2, False), "over": (1, True)}
    found = {r.resource: r.alarm for r in governance.threshold_alarm(samples, "sensitive_findings", "sum", ">=", 10).collect()}
    assert found == {"ten": True, "nine": False}


def test_storage_by_day_counts_each_file_once(spark):
    t = dt.datetime(2024, 1, 1, 1)
    rows = [("f1", "bronze", 10, 1, t), ("f1", "bronze", 10, 1, t), ("f2", "bronze", 5, 2, t + dt.timedelta(days=1)),
            ("f3", "gold", 7, 3, t)]
    files = spark.createDataFrame(rows, "file_path string, layer string, file_size_bytes long, record_count long, committed_at timestamp")
    got = sorted((r.layer, str(r.day), r.n_files, r.bytes, r.cumulative_bytes) for r in governance.lake_storage_by_day(files).collect())
    assert got == [("bronze", "2024-01-01", 1, 10, 10), ("bronze", "2024-01-02", 1, 5, 15), ("gold", "2024-01-01", 1, 7, 7)]
