"""Pricing: every trade against the quote of its minute, with the asset's icon attached.

The interval join ``start_window <= ts <= end_window`` is binned. Quote windows are epoch-aligned and
of one width, so a trade can only match the window holding its time, plus, with both ends included
and the trade exactly on a boundary, the window before. Those one or two window starts are exploded
and joined as an equality key next to asset and currency, so Spark runs a plain hash-partitioned
equi-join instead of testing every trade against every quote of its pair; hot pairs spread over
their minutes instead of landing in one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.timebins import bin_start, duration_seconds, shift
from marketlake.operators import assets as asset_ops

BOUNDS = ("closed", "half_open")
ASSET_RULES = ("latest_per_asset", "latest_day")
JOIN_KEYS = ["asset_id", "asset_type", "start_window"]


def candidate_windows(trades: DataFrame, bounds: str = "closed", window: str = "1 minute") -> DataFrame:
    """Trades with a timestamp, asset and currency, one row per window start they can match."""
    if bounds not in BOUNDS:
        raise ValueError(f"bounds must be one of {BOUNDS}")
    width = duration_seconds(window)
    ts = F.col("transaction_timestamp")
    own = bin_start(ts, width)
    starts = F.array(own)
    if bounds == "closed":
        starts = F.when(ts == own, F.array(shift(own, width, -1), own)).otherwise(F.array(own))
    usable = trades.where(ts.isNotNull() & F.col("asset_id").isNotNull() & F.col("asset_type").isNotNull())
    return usable.withColumn("start_window", F.explode(starts))


def match_quotes(trades: DataFrame, quotes: DataFrame, bounds: str = "closed", window: str = "1 minute") -> DataFrame:
    """Inner interval join of trades to quotes on asset, currency and window.

    ``closed`` includes both window ends, so a trade exactly on a minute matches both adjacent quotes;
    ``half_open`` excludes the end, so a trade matches at most one quote. Trades without a quote or
    with a NULL time vanish. Output: the trade's columns plus ``start_window`` and ``price_crypto``.
    """
    ts = F.col("transaction_timestamp")
    q = quotes.select(*JOIN_KEYS, "end_window", "price_crypto")
    joined = candidate_windows(trades, bounds, window).join(q, JOIN_KEYS, "inner")
    upper = ts <= F.col("end_window") if bounds == "closed" else ts < F.col("end_window")
    return joined.where((F.col("start_window") <= ts) & upper).drop("end_window")


def asset_side(assets: DataFrame, rule: str = "latest_per_asset") -> DataFrame:
    """The asset rows a priced trade joins: each asset's newest row, or every row of the newest day."""
    if rule == "latest_per_asset":
        return asset_ops.latest_per_asset(assets).select("asset_id", "url")
    if rule == "latest_day":
        return asset_ops.latest_day_assets(assets).where(F.col("asset_id").isNotNull()).select("asset_id", "url")
    raise ValueError(f"assets_rule must be one of {ASSET_RULES}")


def with_trade_value(matched: DataFrame, *others: str) -> DataFrame:
    """The priced-trade view's columns, then ``others``; the value is price times quantity, unrounded and unsigned."""
    value = (F.col("price_crypto") * F.col("quantity")).alias("total_price_transaction")
    return matched.select(
        "document_id", "asset_id", "asset_type", "url", "price_crypto", "quantity", value,
        "trade_type", "transaction_timestamp", *others,
    )


def priced_trades(
    trades: DataFrame,
    quotes: DataFrame,
    assets: DataFrame,
    bounds: str = "closed",
    assets_rule: str = "latest_per_asset",
    window: str = "1 minute",
    with_window: bool = False,
) -> DataFrame:
    """Priced trades: the quote join, then the asset join, then the value. ``with_window`` keeps ``start_window``.

    The asset side is a dimension and is joined first. Spark broadcasts it while its measured size allows, and
    then the only shuffle of the trade stream is the one on the quote keys.
    """
    with_url = trades.join(asset_side(assets, assets_rule), "asset_id", "inner")
    return with_trade_value(match_quotes(with_url, quotes, bounds, window), *["start_window"] * with_window)


def quote_flags(trades: DataFrame, quotes: DataFrame, window: str = "1 minute") -> DataFrame:
    """Every trade row once, with ``has_quote``: whether any quote window includes the trade, both
    ends counted (false without a timestamp, asset or currency).

    Quote keys are reduced to minutes, each with two flags: a quote starts here, and one ends here, which only
    counts for a trade exactly on the minute. So each trade is joined once, on its own minute. Rows that cannot
    match carry a NULL join key salted with the message id, so they spread over the shuffle instead of piling
    into one partition.
    """
    width = duration_seconds(window)
    ts = F.col("transaction_timestamp")
    own = bin_start(ts, width)
    usable = ts.isNotNull() & F.col("asset_id").isNotNull() & F.col("asset_type").isNotNull()
    edges = F.array(
        F.struct(F.col("start_window").alias("at"), F.lit(True).alias("starts")),
        F.struct(F.col("end_window").alias("at"), F.lit(False).alias("starts")),
    )
    minutes = quotes.select("asset_id", "asset_type", F.explode(edges).alias("edge")).groupBy(
        F.col("asset_id").alias("_k_asset"), F.col("asset_type").alias("_k_type"), F.col("edge.at").alias("_k_start"),
    ).agg(F.max("edge.starts").alias("_starts"), F.max(~F.col("edge.starts")).alias("_ends"))
    keyed = trades.select(
        "*",
        F.when(usable, F.col("asset_id")).alias("_k_asset"),
        F.when(usable, F.col("asset_type")).otherwise(F.col("msg_id").cast("string")).alias("_k_type"),
        F.when(usable, own).alias("_k_start"),
    )
    found = F.col("_starts") | (F.col("_ends") & (ts == own))
    return keyed.join(minutes, ["_k_asset", "_k_type", "_k_start"], "left").select(
        *trades.columns, F.coalesce(found, F.lit(False)).alias("has_quote"))


def _with_asset_flag(flagged: DataFrame, assets: DataFrame) -> DataFrame:
    dim = asset_side(assets).select("asset_id").withColumn("_asset", F.lit(True))
    return flagged.join(dim, "asset_id", "left").withColumn("has_asset", F.col("_asset").isNotNull()).drop("_asset")


def unpriced_trades(trades: DataFrame, quotes: DataFrame, assets: DataFrame) -> DataFrame:
    """Trades the priced-trade view drops, with the first reason that applies: ``no_timestamp``,
    ``no_quote`` (no quote window includes it, both ends counted) or ``no_asset``. Together with the
    view, every trade row is accounted for once."""
    cols = ["msg_id", "transaction_id", "asset_id", "asset_type", "transaction_timestamp"]
    flagged = _with_asset_flag(quote_flags(trades.select(*cols), quotes), assets)
    reason = (
        F.when(F.col("transaction_timestamp").isNull(), F.lit("no_timestamp"))
        .when(~F.col("has_quote"), F.lit("no_quote"))
        .when(~F.col("has_asset"), F.lit("no_asset"))
    )
    return flagged.select(*cols, reason.alias("reason")).where(F.col("reason").isNotNull())


def pricing_coverage(trades: DataFrame, quotes: DataFrame, assets: DataFrame) -> DataFrame:
    """Share of timed trades that receive a price, per asset, currency and UTC day."""
    cols = ["msg_id", "asset_id", "asset_type", "transaction_timestamp"]
    timed = trades.where(F.col("transaction_timestamp").isNotNull()).select(*cols)
    flagged = _with_asset_flag(quote_flags(timed, quotes), assets)
    priced = (F.col("has_quote") & F.col("has_asset")).cast("long")
    agg = flagged.groupBy("asset_id", "asset_type", F.to_date("transaction_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_trades"), F.sum(priced).alias("n_priced")
    )
    return agg.select(
        "asset_id", "asset_type", "day", "n_trades", "n_priced",
        (F.col("n_priced") / F.col("n_trades")).cast("double").alias("coverage"),
    )


def double_matched_trades(matches_closed: DataFrame, window: str = "1 minute") -> DataFrame:
    """Trades priced twice under the closed join: only trades exactly on a window boundary can match
    two quotes, so just those are regrouped by message."""
    ts = F.col("transaction_timestamp")
    on_edge = matches_closed.where(ts == bin_start(ts, duration_seconds(window)))
    agg = on_edge.groupBy("msg_id", "transaction_timestamp", "quantity").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("start_window").alias("earlier_window"),
        F.max("start_window").alias("later_window"),
        F.min_by("price_crypto", "start_window").alias("earlier_price"),
        F.max_by("price_crypto", "start_window").alias("later_price"),
    )
    return agg.where(F.col("n") == 2).select(
        "msg_id", "transaction_timestamp", "earlier_window", "later_window", "earlier_price", "later_price",
        (F.col("earlier_price") * F.col("quantity")).alias("excess_value"),
    )

