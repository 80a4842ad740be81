"""The live price board: one document per pair with its newest price, 24-hour range and change.

The stream keeps, for each pair, the largest price of every minute of the last 24 hours before its newest one, and of the
last minute before them. Older minutes can't matter again, since a pair's newest minute never moves back. So late and
repeated messages change the board just as they would change the quotes, and the state stays below 1,442 minutes a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from marketlake.operators.quotes import KEYS

DAY = 24 * 60
STATE_DDL = "version bigint, minutes array<bigint>, prices array<double>"
UPDATE_DDL = """asset_id string, asset_type string, minute bigint, price_crypto double, price_24h_ago double, high_24h double,
    low_24h double, version bigint"""


def merge_minutes(minutes: np.ndarray, prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The largest price of each minute that the board of the newest one needs, by minute."""
    order = np.lexsort((prices, minutes))
    minutes, prices = minutes[order], prices[order]
    largest = np.append(minutes[1:] != minutes[:-1], True)
    minutes, prices = minutes[largest], prices[largest]
    first = max(np.searchsorted(minutes, minutes[-1] - DAY, side="right") - 1, 0)
    return minutes[first:], prices[first:]


def _largest_per_minute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fewer ticks that give the same minutes, so that a busy pair's repeats are gone before its one task gets them."""
    keys = [*KEYS, "minute"]
    for batch in batches:
        largest = pa.Table.from_batches([batch]).group_by(keys).aggregate([("price_crypto", "max")])
        yield from largest.select([*keys, "price_crypto_max"]).rename_columns([*keys, "price_crypto"]).to_batches()


def _follow_pair(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    version, minutes, prices = state.get if state.exists else (0, [], [])
    old = minutes, prices = np.array(minutes, np.int64), np.array(prices, np.float64)
    for frame in frames:
        if len(frame):
            minutes, prices = merge_minutes(np.append(minutes, frame["minute"].to_numpy(np.int64)),
                                            np.append(prices, frame["price_crypto"].to_numpy(np.float64)))
    if np.array_equal(old[0], minutes) and np.array_equal(old[1], prices):
        return
    state.update((version + 1, minutes.tolist(), prices.tolist()))
    before = int(minutes[0] <= minutes[-1] - DAY)
    day = np.sort(prices[before:])
    yield pd.DataFrame([(*key, minutes[-1], prices[-1], prices[0] if before else None, day[-1], day[0], version + 1)],
                       columns=[*KEYS, "minute", "price_crypto", "price_24h_ago", "high_24h", "low_24h", "version"])


def board_updates(ticks: DataFrame) -> DataFrame:
    """From a stream of ticks, a new version of a pair's document whenever a batch changes what it says or rests on.

    Versions of a pair count up from 1, and a retried batch gives the same ones. Ticks without a time or price, and so
    pairs without any price, have no document.
    """
    minute = F.floor(F.unix_micros("event_time") / F.lit(60_000_000)).cast("long")
    return ticks.where("event_time IS NOT NULL AND price_crypto IS NOT NULL").select(*KEYS, minute.alias("minute"), "price_crypto") \
        .mapInArrow(_largest_per_minute, "asset_id string, asset_type string, minute bigint, price_crypto double") \
        .groupBy(*KEYS).applyInPandasWithState(_follow_pair, UPDATE_DDL, STATE_DDL, "append", "NoTimeout")


def newest_documents(*versions: DataFrame) -> DataFrame:
    """Each pair's document of the highest version among some tables of them."""
    first, *others = versions
    for other in others:
        first = first.unionByName(other)
    values = [c for c in first.columns if c not in KEYS]
    newest = F.max(F.struct("version", *(c for c in values if c != "version"))).alias("newest")
    return first.groupBy(*KEYS).agg(newest).select(*KEYS, *(f"newest.{c}" for c in values))


def price_board(documents: DataFrame, icons: DataFrame) -> DataFrame:
    """The board as shown: documents with the icon of each asset and the change over 24 hours in percent."""
    change = F.when(F.col("price_24h_ago") != 0, 100 * (F.col("price_crypto") / F.col("price_24h_ago") - 1))
    return documents.join(icons.select("asset_id", "url"), "asset_id", "left").select(
        *KEYS, "url", F.timestamp_micros(F.col("minute") * 60_000_000).alias("start_window"), "price_crypto", "price_24h_ago",
        change.alias("change_pct"), "high_24h", "low_24h")
