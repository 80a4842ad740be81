"""The price dashboard's panels as aggregations over serving documents.

Documents carry the window start as ``HH:mm`` text, so a label merges that minute of every day. The
price chart takes the earliest labels and, per label, the lowest-priced assets plus an "Other" bucket;
the tile takes the highest-priced assets. Ties go by asset id, NULL values rank last, and "Other" comes
after the named terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators import quotes as quote_ops
from marketlake.session import checkpoint_root

OTHER = "Other"


def top_labels(docs: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` smallest distinct labels with their document and day counts, ranked 1 to ``n``.

    Counting per label is a partial aggregation; the top-``n`` is a distributed take-ordered, and
    the rank is numbered over those ``n`` rows only.
    """
    per_label = docs.groupBy("start_window").agg(
        F.count(F.lit(1)).alias("n_docs"), F.count_distinct("ref_date").alias("n_days")
    )
    top = per_label.orderBy("start_window").limit(n)
    rank = F.row_number().over(Window.orderBy("start_window"))
    return top.select("start_window", rank.alias("label_rank"), "n_docs", "n_days")


def _asset_values(docs: DataFrame, by: list[str]) -> DataFrame:
    named = docs.where(F.col("asset_id").isNotNull())
    return named.groupBy(*by, "asset_id").agg(F.max("price_crypto").alias("value"))


def lowest_per_label(docs: DataFrame, n: int = 3) -> DataFrame:
    """For every label, the ``n`` assets with the lowest maximum price: ``start_window, asset_id,
    rank, price``. Each label is one window partition holding one row per asset."""
    values = _asset_values(docs, ["start_window"])
    order = Window.partitionBy("start_window").orderBy(F.col("value").asc_nulls_last(), "asset_id")
    ranked = values.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select("start_window", "asset_id", "rank", F.col("value").alias("price"))


def price_series(docs: DataFrame, buckets: int = 50, series: int = 3, other: bool = True) -> DataFrame:
    """The price chart: for the ``buckets`` earliest labels, the ``series`` lowest-priced assets of
    each label and, with ``other``, one "Other" row (rank ``series + 1``) holding the largest value of
    the remaining assets. Columns: ``start_window, series, is_other, rank, price``.

    The feed is read once: one aggregate per label and asset is checkpointed and feeds the label pick,
    the ranks and the label statistics. The named rows are a rank filter, which Spark evaluates with a
    partial per-task limit, so no task holds all assets of a label. Assets are ranked by value with
    NULL last, so when a label has more than ``series`` non-NULL values its largest value lies among
    the rest, and otherwise the rest are all NULL: the "Other" price is a plain per-label aggregate.
    """
    checkpoint_root(docs.sparkSession)
    # NULL assets stay in the aggregate so that labels holding only those still count as labels.
    per_asset = docs.groupBy("start_window", "asset_id").agg(F.max("price_crypto").alias("value")).checkpoint()
    labels = per_asset.select("start_window").distinct().orderBy("start_window").limit(buckets)
    values = per_asset.where(F.col("asset_id").isNotNull()).join(F.broadcast(labels), "start_window", "left_semi")
    order = Window.partitionBy("start_window").orderBy(F.col("value").asc_nulls_last(), "asset_id")
    named = values.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= series).select(
        "start_window", F.col("asset_id").alias("series"), F.lit(False).alias("is_other"), "rank",
        F.col("value").alias("price"),
    )
    if not other:
        return named
    stats = values.groupBy("start_window").agg(
        F.count(F.lit(1)).alias("n_assets"), F.count("value").alias("n_valued"), F.max("value").alias("top")
    )
    folded = stats.where(F.col("n_assets") > series).select(
        "start_window", F.lit(OTHER).alias("series"), F.lit(True).alias("is_other"), F.lit(series + 1).alias("rank"),
        F.when(F.col("n_valued") > series, F.col("top")).alias("price"),
    )
    return named.unionByName(folded)


def top_assets(docs: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` assets with the highest maximum price: ``asset_id, rank, price``.

    The per-asset maxima are reduced with a distributed take-ordered; only the ``n`` winners are
    numbered."""
    return _ranked_top(_asset_values(docs, []), n)


def _ranked_top(values: DataFrame, n: int) -> DataFrame:
    order = [F.col("value").desc_nulls_last(), F.col("asset_id").asc()]
    top = values.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select("asset_id", rank.alias("rank"), F.col("value").alias("price"))


def peak_prices(docs: DataFrame, n: int = 2, ref_date: str | None = None, other: bool = True) -> DataFrame:
    """The peak-price tile: the ``n`` highest-priced assets and, with ``other``, one "Other" row
    (rank ``n + 1``) with the largest value among the rest. ``ref_date`` scopes it to one day.

    Assets are ranked by value, largest first and NULL last, so the largest value among the rest is
    the value ranked ``n + 1``: one take-ordered of ``n + 1`` rows gives the whole tile."""
    if ref_date is not None:
        docs = docs.where(F.col("ref_date") == F.lit(ref_date))
    top = _ranked_top(_asset_values(docs, []), n + 1 if other else n)
    is_other = F.col("rank") > n
    return top.select(
        F.when(is_other, F.lit(OTHER)).otherwise(F.col("asset_id")).alias("series"),
        is_other.alias("is_other"), "rank", "price",
    )


def series_stats(series: DataFrame) -> DataFrame:
    """Legend statistics per plotted series: point count, maximum, minimum, mean and last value."""
    return series.groupBy("series", "is_other").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
        F.avg("price").alias("avg_price"),
        F.max(F.struct("start_window", "price")).alias("last"),
    ).select(
        "series", "is_other", "n_points", "max_price", "min_price", "avg_price",
        F.col("last.start_window").alias("last_label"), F.col("last.price").alias("last_price"),
    )


def usd_documents(quotes: DataFrame, currency: str = "USD") -> DataFrame:
    """Serving documents of quotes in ``currency``, the filter both panels apply."""
    return quote_ops.filter_currency(quote_ops.serving_documents(quotes), currency)
