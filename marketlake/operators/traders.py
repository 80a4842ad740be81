"""Who trades: lasting pseudonyms, and daily summaries that answer how many traders any period saw."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.timebins import utc_date

PAIR = ["asset_id", "asset_type"]
LETTERS = str.maketrans("0123456789", "ghijklmnop")
SKETCH_BITS = 14  # 2 ** 14 registers: a standard error of 0.8 %
SUMMARY_DDL = "asset_id STRING, asset_type STRING, n_trades BIGINT, traders BINARY, day DATE"


def pseudonym(trader: Column, secret: str) -> Column:
    """A keyed digest of a trader's id in 32 letters; NULL stays NULL.

    Equal ids get equal pseudonyms under one secret, and without it a guessed id can't be tried. Letters alone can't look like
    a card, phone or network number. The digest is taken in Python because a secret inside a Spark expression would show in
    query plans and event logs.
    """
    key = secret.encode()

    @F.pandas_udf("string")
    def digest(ids: pd.Series) -> pd.Series:
        known = {i: hmac.digest(key, i.encode(), hashlib.sha256).hex()[:32].translate(LETTERS) for i in ids.dropna().unique()}
        return ids.map(known).astype(object).where(ids.notna(), None)

    return digest(trader)


def daily_summaries(trades: DataFrame) -> DataFrame:
    """One row per pair and UTC date with trades: their number, and a mergeable sketch of the traders (ids that aren't NULL).

    The letter before each id makes an empty id count like any other.
    """
    return trades.where("transaction_timestamp IS NOT NULL").groupBy(*PAIR, utc_date("transaction_timestamp").alias("day")).agg(
        F.count("*").alias("n_trades"), F.hll_sketch_agg(F.concat(F.lit("t"), "document_id"), SKETCH_BITS).alias("traders"),
    ).select(*PAIR, "n_trades", "traders", "day")


def merged_summaries(summaries: DataFrame) -> DataFrame:
    """One summary per pair and date from those of several deliveries, so late trades count on their own date."""
    return summaries.groupBy(*PAIR, "day").agg(F.sum("n_trades").alias("n_trades"), F.hll_union_agg("traders").alias("traders"))


def active_traders(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Trades and traders of each pair in the ``days`` up to each of its dates, and traders since the start.

    Reads one summary per pair and date and no trades.
    """
    by_day = Window.partitionBy(*PAIR).orderBy(F.unix_date("day"))
    period, so_far = by_day.rangeBetween(1 - days, 0), by_day.rowsBetween(Window.unboundedPreceding, 0)
    traders = lambda window: F.hll_sketch_estimate(F.hll_union_agg("traders").over(window))
    return summaries.select(*PAIR, "day", F.sum("n_trades").over(period).alias(f"n_trades_{days}d"),
                            traders(period).alias(f"traders_{days}d"), traders(so_far).alias("traders_to_date"))
