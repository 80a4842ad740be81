"""The price dashboard's panels, computed from minute quotes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import dashboard, quotes
from marketlake.plans import inputs
from marketlake.plans.market import DEFAULT_PERIOD


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    inputs.prepare(spark)
    return dashboard.usd_documents(inputs.minute_quotes(spark, folder))


def price_series_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest 50 minute labels, three lowest-priced assets each and an Other bucket."""
    return dashboard.price_series(_docs(spark, folder))


def peak_price_tile(spark: SparkSession, folder: str) -> DataFrame:
    """The two highest-priced assets over all days, and the rest as Other."""
    return dashboard.peak_prices(_docs(spark, folder))


def peak_price_tile_for_day(spark: SparkSession, folder: str, ref_date: str = "2024-05-12") -> DataFrame:
    """The peak-price tile over one date's documents."""
    return dashboard.peak_prices(_docs(spark, folder), ref_date=ref_date)


def series_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Legend statistics of each price-chart series."""
    return dashboard.series_stats(dashboard.price_series(_docs(spark, folder)))


def earliest_minute_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The chart's first 50 labels with document and day counts."""
    return dashboard.top_labels(_docs(spark, folder))


def lowest_assets_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Every label's three lowest-priced assets."""
    return dashboard.lowest_per_label(_docs(spark, folder))


def top_peak_assets(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """The ``n`` highest-priced assets in US dollars, without Other."""
    return dashboard.top_assets(_docs(spark, folder), n)


def price_series_for_period(spark: SparkSession, folder: str, period_start: dt.datetime = DEFAULT_PERIOD[0],
                            period_end: dt.datetime = DEFAULT_PERIOD[1]) -> DataFrame:
    """The price chart over quotes whose window starts in ``[period_start, period_end)``."""
    inputs.prepare(spark)
    t = quotes.ticks_for_windows(inputs.ticks(spark, folder), period_start, period_end)
    in_period = quotes.filter_period(quotes.minute_quotes(t), period_start, period_end)
    return dashboard.price_series(dashboard.usd_documents(in_period))
