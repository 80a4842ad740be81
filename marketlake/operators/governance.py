"""Governance jobs: a sensitive-data scan of landed text, threshold alarms on metric samples, and
storage accounting from the lake's file listing. Findings are counts; matched text is never output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.detectors import DETECTORS, match_count
from marketlake.functions.numeric import ACCUMULATOR
from marketlake.functions.timebins import utc_date


def scan_source(df: DataFrame, table_name: str, column: str, time_column: str | None = None) -> DataFrame:
    """One text column of one table prepared for scanning: ``table_name, column_name, day, text``.
    NULL text is skipped."""
    day = utc_date(time_column) if time_column else F.lit(None).cast("date")
    return df.select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
        day.alias("day"), F.col(column).cast("string").alias("text"),
    ).where(F.col("text").isNotNull())


def _counted(sources: list[DataFrame]) -> DataFrame:
    union = sources[0]
    for s in sources[1:]:
        union = union.unionByName(s)
    return union.select(
        "table_name", "column_name", "day", *[match_count(F.col("text"), d).alias(d) for d in DETECTORS]
    )


def scan_sensitive(spark: SparkSession, targets: list[tuple[DataFrame, str, str]]) -> DataFrame:
    """Matches per table, column and detector over every scanned row: ``n_rows`` with at least one
    match and ``n_matches`` in total, zeros included.

    ``targets`` are ``(df, table_name, column)``. Rows are reduced to per-column totals before the
    result is unpivoted to one row per detector; the report skeleton is built from the target names.
    """
    counted = _counted([scan_source(df, t, c) for df, t, c in targets])
    agg = counted.groupBy("table_name", "column_name").agg(
        *[F.count_if(F.col(d) > 0).cast("long").alias(f"r_{d}") for d in DETECTORS],
        *[F.sum(F.col(d)).cast("long").alias(f"m_{d}") for d in DETECTORS],
    )
    stack = ", ".join(f"'{d}', r_{d}, m_{d}" for d in DETECTORS)
    found = agg.selectExpr("table_name", "column_name", f"stack({len(DETECTORS)}, {stack}) AS (detector, n_rows, n_matches)")
    names = [(t, c, d) for _, t, c in targets for d in DETECTORS]
    skeleton = spark.createDataFrame(names, "table_name string, column_name string, detector string")
    return skeleton.join(F.broadcast(found), ["table_name", "column_name", "detector"], "left").select(
        "table_name", "column_name", "detector",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_matches", F.lit(0)).cast("long").alias("n_matches"),
    )


def daily_findings(targets: list[tuple[DataFrame, str, str, str]]) -> DataFrame:
    """Matches per day, table and detector; ``targets`` are ``(df, table_name, column, time_column)``
    and a row is dated by the UTC date of its time column. Days and detectors without a match give
    no row."""
    counted = _counted([scan_source(df, t, c, ts) for df, t, c, ts in targets])
    pairs = F.array(*[F.struct(F.lit(d).alias("detector"), F.col(d).alias("k")) for d in DETECTORS])
    long = counted.select("day", "table_name", F.explode(pairs).alias("x")).where(F.col("x.k") > 0)
    return long.groupBy("day", "table_name", F.col("x.detector").alias("detector")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("x.k").cast("long").alias("n_matches")
    )


def threshold_alarm(samples: DataFrame, metric: str, statistic: str, op: str, threshold: float) -> DataFrame:
    """A daily alarm per resource over one metric's non-NULL samples, repeats included.

    ``statistic`` is ``avg`` or ``sum``; ``op`` is ``>`` or ``>=``. Values are summed as decimals and
    the average is compared as ``sum > threshold * count``, so the edge value itself is decided exactly.
    """
    rows = samples.where((F.col("metric") == F.lit(metric)) & F.col("value").isNotNull())
    agg = rows.groupBy("resource", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_samples"), F.sum(F.col("value").cast(ACCUMULATOR)).alias("total")
    )
    limit = F.lit(threshold).cast(ACCUMULATOR)
    base = limit * F.col("n_samples") if statistic == "avg" else limit
    fires = {">": F.col("total") > base, ">=": F.col("total") >= base}[op]
    if statistic == "avg":
        mean = (F.col("total") / F.col("n_samples")).cast("double")
        return agg.select("resource", "day", "n_samples", mean.alias("avg_value"), fires.alias("alarm"))
    if statistic == "sum":
        return agg.select("resource", "day", "n_samples", F.col("total").cast("double").alias("total"), fires.alias("alarm"))
    raise ValueError("statistic must be avg or sum")


def alarm_forecast(alarms: DataFrame, threshold: float, horizon: int = 365, margin: float = 1.0) -> DataFrame:
    """When each resource will pass a threshold if it goes on as it has, from its daily averages.

    A straight line is fitted to all its days, each with the same weight. ``alarm_day`` is the first date within ``horizon``
    days after the last one on which the line lies more than ``margin`` above the threshold. One day alone gives no line.
    """
    x = F.unix_date("day")
    lines = alarms.groupBy("resource").agg(
        F.count("*").alias("n_days"), F.max("day").alias("last_day"), F.max_by("avg_value", "day").alias("last_avg_value"),
        F.max_by("alarm", "day").alias("over_limit"), F.regr_slope("avg_value", x).alias("growth_per_day"),
        F.avg("avg_value").alias("mean"), F.avg(x).alias("middle"))
    ahead = F.unix_date("last_day") - F.col("middle")
    passed = F.filter(F.sequence(F.lit(1), F.lit(horizon)),
                      lambda day: F.col("mean") + F.col("growth_per_day") * (ahead + day) > threshold + margin)
    return lines.select("resource", "n_days", "last_day", "last_avg_value", "over_limit", "growth_per_day",
                        F.date_add("last_day", F.get(passed, F.lit(0))).alias("alarm_day"))


def distinct_files(files: DataFrame) -> DataFrame:
    """The file listing with each path once (a page listed twice repeats identical rows)."""
    return files.dropDuplicates(["file_path"])


def lake_storage_by_day(files: DataFrame) -> DataFrame:
    """Files, bytes and records committed per layer and UTC day, with the layer's running byte total.
    The running total is a window over one layer's days, a series that grows with time, not files."""
    per_day = distinct_files(files).groupBy("layer", utc_date("committed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("file_size_bytes").cast("long").alias("bytes"),
        F.sum("record_count").cast("long").alias("records"),
    )
    running = Window.partitionBy("layer").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("cumulative_bytes", F.sum("bytes").over(running).cast("long"))
