"""A join of points in time to intervals of any width.

Bins of one width serve intervals of one width: longer ones would need many bins, and shorter ones share a bin with many
others. Here each interval is filed under bins about as wide as itself, so it needs two at most, and each point is looked
up once per bin width in use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.timebins import duration_seconds

GROWTH = 8


def interval_join(points: DataFrame, intervals: DataFrame, keys: list[str], at: str, start: str, end: str,
                  finest: str = "1 minute", levels: int = 8) -> DataFrame:
    """Inner join on ``keys`` and ``start <= at < end``, with all columns of both sides and ``keys`` once.

    Bins of level n are ``8 ** n`` times as wide as ``finest``. Intervals longer than the widest bins take as many of them as
    they touch. NULL keys or times match nothing, and an interval that ends by its start holds no point. Which levels are in
    use is counted first, so ``intervals`` should be stored if costly.
    """
    widths = [duration_seconds(finest) * 1_000_000 * GROWTH**n for n in range(levels)]
    first, last = F.unix_micros(start), F.unix_micros(end) - 1
    width = F.lit(widths[-1])
    for narrower in reversed(widths[:-1]):
        width = F.when(last - first < narrower, F.lit(narrower)).otherwise(width)
    bin_of = lambda micros, width: F.floor(micros / width).cast("long")
    filed = intervals.where(F.col(start) < F.col(end)).withColumn("_width", width) \
        .withColumn("_bin", F.explode(F.sequence(bin_of(first, F.col("_width")), bin_of(last, F.col("_width")))))
    used = [r["_width"] for r in filed.select("_width").distinct().collect()]  # one row per level at most
    looked_up = points.withColumn("_width", F.explode(F.array(*map(F.lit, used)).cast("array<bigint>"))) \
        .withColumn("_bin", bin_of(F.unix_micros(at), F.col("_width")))
    return looked_up.join(filed.withColumn("_width", F.col("_width").cast("long")), [*keys, "_width", "_bin"]) \
        .where((F.col(start) <= F.col(at)) & (F.col(at) < F.col(end))).drop("_width", "_bin")
