"""What investors ask of quotes and trades: which assets move together, who trades through strong moves, and what an
asset turns over in US dollars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.timebins import bin_start, utc_date
from marketlake.operators.intervals import interval_join

PAIR = ["asset_id", "asset_type"]
SAME_RETURN = 1e-12  # returns closer than this differ by rounding only


def minute_returns(quotes: DataFrame, currency: str = "USD") -> DataFrame:
    """``asset_id``, ``start_window`` and the logarithmic return since the minute before, where both have a price above 0."""
    priced = quotes.where((F.col("asset_type") == currency) & (F.col("price_crypto") > 0))
    none = F.lit(None).cast("double")
    # Each price is the later one of its own minute and the earlier one of the next.
    ends = F.inline(F.array(
        F.struct(F.col("start_window").alias("minute"), F.col("price_crypto").alias("later"), none.alias("earlier")),
        F.struct(F.col("end_window").alias("minute"), none.alias("later"), F.col("price_crypto").alias("earlier"))))
    both = priced.select("asset_id", ends).groupBy("asset_id", "minute").agg(F.max("later").alias("later"), F.max("earlier").alias("earlier"))
    return both.where("later IS NOT NULL AND earlier IS NOT NULL").select(
        "asset_id", F.col("minute").alias("start_window"), F.ln(F.col("later") / F.col("earlier")).alias("change"))


def comovement(returns: DataFrame, min_minutes: int = 3) -> DataFrame:
    """Correlation of the minute returns of every two assets over their common minutes, if there are ``min_minutes``.

    It is NULL if the returns of either asset are all equal. A minute holds each asset once, so what meets there is bounded
    by the number of assets, and sums per two assets leave each task instead of their minutes.
    """
    one = returns.select("start_window", F.col("asset_id").alias("asset_a"), F.col("change").alias("a"))
    other = returns.select("start_window", F.col("asset_id").alias("asset_b"), F.col("change").alias("b"))
    sums = one.join(other, "start_window").where("asset_a < asset_b").groupBy("asset_a", "asset_b").agg(
        F.count("*").alias("n_minutes"), F.covar_pop("a", "b").alias("together"),
        (F.stddev_pop("a") * F.stddev_pop("b")).alias("apart"),
        F.least(F.max("a") - F.min("a"), F.max("b") - F.min("b")).alias("spread"))
    exact = F.when(F.col("spread") > SAME_RETURN, F.try_divide("together", "apart"))
    bounded = F.when(exact.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), exact)))
    return sums.where(F.col("n_minutes") >= min_minutes).select("asset_a", "asset_b", "n_minutes", bounded.alias("correlation"))


def price_moves(quotes: DataFrame, min_change: float = 0.01) -> DataFrame:
    """Every longest run of successive quotes of a pair whose prices all rise or all fall, if it changes the price by
    ``min_change`` of the first one. Quotes without currency or price are passed over.

    A pair's quotes are read in order by one task: one row per minute, however many ticks and trades there are.
    """
    in_order = Window.partitionBy(*PAIR).orderBy("start_window")
    steps = quotes.where("asset_type IS NOT NULL AND price_crypto IS NOT NULL").select(
        *PAIR, "start_window", "end_window", "price_crypto",
        F.lag("start_window").over(in_order).alias("from_window"), F.lag("price_crypto").over(in_order).alias("from_price"),
    ).withColumn("way", F.when(F.col("price_crypto") > F.col("from_price"), 1).when(F.col("price_crypto") < F.col("from_price"), -1).otherwise(0))
    turns = steps.withColumn("turn", (F.col("way") != F.lag("way", 1, 0).over(in_order)).cast("int"))
    moves = turns.withColumn("move", F.sum("turn").over(in_order)).where("way != 0").groupBy(*PAIR, "move", "way").agg(
        F.min("from_window").alias("move_start"), F.max("end_window").alias("move_end"),
        F.min_by("from_price", "start_window").alias("first_price"), F.max_by("price_crypto", "start_window").alias("last_price"))
    strong = (F.col("first_price") > 0) & (F.abs(F.col("last_price") - F.col("first_price")) >= min_change * F.col("first_price"))
    return moves.where(strong).select(
        *PAIR, F.when(F.col("way") > 0, "rise").otherwise("fall").alias("direction"), "move_start", "move_end", "first_price", "last_price")


def move_trading(moves: DataFrame, trades: DataFrame) -> DataFrame:
    """The moves with what was traded from their start to their end, 0 without trades. ``moves`` are read three times."""
    key = [*PAIR, "move_start"]
    during = interval_join(trades.select(*PAIR, "transaction_timestamp", "document_id", "trade_type", "quantity"),
                           moves.select(*key, "move_end"), PAIR, "transaction_timestamp", "move_start", "move_end")
    side = lambda name: F.sum(F.when(F.col("trade_type") == name, F.col("quantity").cast("long")))
    traded = during.groupBy(*key).agg(F.count("*").alias("n_trades"), F.count_distinct("document_id").alias("n_traders"),
                                      side("BUY").alias("buy_quantity"), side("SELL").alias("sell_quantity"))
    return moves.join(traded, key, "left").select(
        *moves.columns, *(F.coalesce(c, F.lit(0)).alias(c) for c in ["n_trades", "n_traders", "buy_quantity", "sell_quantity"]))


def dollar_rates(quotes: DataFrame) -> DataFrame:
    """``asset_type``, ``day`` and ``rate``: the mean dollar price of a currency on a date, from its own quotes in dollars, or
    else from assets quoted in both currencies in the same minute. Only prices above 0 count. Dollars have no row."""
    priced = quotes.where("price_crypto > 0").select(*PAIR, "start_window", "price_crypto")
    dollars = priced.where("asset_type = 'USD'").select("asset_id", "start_window", F.col("price_crypto").alias("dollars"))
    day = utc_date("start_window").alias("day")
    own = dollars.groupBy(F.col("asset_id").alias("asset_type"), day).agg(F.avg("dollars").alias("own"))
    shared = priced.where("asset_type != 'USD'").join(dollars, ["asset_id", "start_window"]) \
        .groupBy("asset_type", day).agg(F.avg(F.col("dollars") / F.col("price_crypto")).alias("shared"))
    return own.join(shared, ["asset_type", "day"], "full").where("asset_type != 'USD'") \
        .select("asset_type", "day", F.coalesce("own", "shared").alias("rate"))


def daily_usd_turnover(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Turnover per asset and UTC date in US dollars, from clean trades. Trades without a price are left out; those without a
    dollar rate count in ``n_unconverted`` only. Rates meet sums per pair and date, not single trades."""
    priced = trades.withColumn("start_window", bin_start("transaction_timestamp", "1 minute")).join(
        quotes.where("price_crypto IS NOT NULL").select(*PAIR, "start_window", "price_crypto"), [*PAIR, "start_window"])
    per_pair = priced.groupBy(*PAIR, utc_date("transaction_timestamp").alias("day")).agg(
        F.count("*").alias("n"), F.sum(F.col("price_crypto") * F.col("quantity")).alias("value"))
    rate = F.when(F.col("asset_type") == "USD", 1.0).otherwise(F.col("rate"))
    return per_pair.join(dollar_rates(quotes), ["asset_type", "day"], "left").withColumn("rate", rate).groupBy("asset_id", "day").agg(
        F.sum("n").alias("n_trades"), F.sum(F.when(F.col("rate").isNull(), F.col("n")).otherwise(0)).alias("n_unconverted"),
        F.coalesce(F.sum(F.col("value") * F.col("rate")), F.lit(0.0)).alias("turnover_usd"))
