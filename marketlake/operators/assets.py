"""The asset icon dimension: loading icon-service pages, and picking the rows a join should use.

The asset table is append-only history: every load adds one row per returned element, stamped with
the load time, and nothing is deduplicated or overwritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions.decoding import is_json_object
from marketlake.functions.timebins import utc_date, utc_time


def _page_elements(loads: DataFrame) -> DataFrame:
    """Data pages exploded to one row per array element, each element kept as its JSON text: a string that
    holds an object's text stays a string."""
    ok = loads.where((F.col("status_code") == 200) & F.json_array_length("body").isNotNull())
    return ok.select(
        "load_id", "requested_at", F.explode(F.try_variant_get(F.try_parse_json("body"), "$", "array<variant>")).alias("element")
    ).withColumn("element", F.to_json("element"))


def load_assets(loads: DataFrame, load_time=None) -> DataFrame:
    """Asset rows from icon-service pages: ``asset_id, url, load_date``.

    Only pages with status 200 whose body is a JSON array count, and within them only elements that
    are JSON objects. Missing keys and JSON nulls give real NULLs and text is stored exactly as written,
    apostrophes included. ``load_date`` is the page's request time truncated to the second, or, when
    ``load_time`` is given, that one time (truncated to the second) for every row of the run.
    """
    elements = _page_elements(loads).where(is_json_object(F.col("element")))
    parsed = elements.select("requested_at", F.from_json("element", schemas.ASSET_ELEMENT).alias("a"))
    stamp = F.col("requested_at") if load_time is None else utc_time(load_time)
    return parsed.select(
        F.col("a.asset_id").alias("asset_id"),
        F.col("a.url").alias("url"),
        F.date_trunc("second", stamp).alias("load_date"),
    )


def failed_icon_loads(loads: DataFrame) -> DataFrame:
    """Pages that loaded nothing: ``http_error`` (status not 200), ``bad_body`` (not a JSON array) or
    ``empty`` (an array without any object)."""
    objects = (
        _page_elements(loads)
        .where(is_json_object(F.col("element")))
        .groupBy("load_id")
        .agg(F.count(F.lit(1)).alias("n_objects"))
    )
    reason = (
        F.when(F.col("status_code") != 200, F.lit("http_error"))
        .when(F.json_array_length("body").isNull(), F.lit("bad_body"))
        .when(F.coalesce(F.col("n_objects"), F.lit(0)) == 0, F.lit("empty"))
    )
    return (
        loads.join(objects, "load_id", "left")
        .select("load_id", "requested_at", "status_code", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def _newest_first(load_date: Column, url: Column) -> Column:
    """Ordering key of an asset row: newer load first, then the larger url, NULL url last."""
    return F.struct(load_date.alias("load_date"), url.isNotNull().alias("has_url"), url.alias("url"))


def latest_per_asset(assets: DataFrame) -> DataFrame:
    """The newest row of each asset: ``asset_id, url, load_date, n_loads``.

    Rows are ranked by load time, then by url with NULL below any text; rows tied on both are
    identical, so the pick is unique. A max over a struct keeps this a partial aggregation: each asset
    is reduced map-side before the shuffle, however many loads it has.
    """
    named = assets.where(F.col("asset_id").isNotNull())
    agg = named.groupBy("asset_id").agg(
        F.max(_newest_first(F.col("load_date"), F.col("url"))).alias("newest"),
        F.count(F.lit(1)).alias("n_loads"),
    )
    return agg.select("asset_id", "newest.url", "newest.load_date", "n_loads")


def latest_load_day(assets: DataFrame) -> Column:
    """Scalar subquery: the newest UTC load date over the whole asset history."""
    return assets.select(F.max(utc_date("load_date"))).scalar()


def latest_load_date(assets: DataFrame) -> DataFrame:
    """One row: the newest load date, the rows loaded on it and the distinct assets among them."""
    day = utc_date("load_date")
    latest = latest_load_day(assets)
    on_latest = day == latest
    return assets.agg(
        F.max(day).alias("latest_day"),
        F.count_if(on_latest).cast("long").alias("n_rows_that_day"),
        F.count_distinct(F.when(on_latest, F.col("asset_id"))).cast("long").alias("n_assets_that_day"),
    )


def latest_day_assets(assets: DataFrame) -> DataFrame:
    """Every asset row loaded on the newest load date, repeats kept."""
    return assets.where(utc_date("load_date") >= latest_load_day(assets)).select("asset_id", "url", "load_date")


def missing_from_latest_load(assets: DataFrame) -> DataFrame:
    """Each non-NULL asset absent from the newest load day, with its last load time. One row per
    asset of the dimension at most."""
    named = assets.where(F.col("asset_id").isNotNull())
    last = named.groupBy("asset_id").agg(F.max("load_date").alias("last_load_date"))
    return last.join(latest_day_assets(assets).select("asset_id"), "asset_id", "left_anti")


def assets_missing_latest_load(missing: DataFrame, trade_matches: DataFrame) -> DataFrame:
    """Missing assets (from :func:`missing_from_latest_load`) with the number of trade-quote matches
    the newest-day rule loses for each (0 if none)."""
    per_asset = trade_matches.groupBy("asset_id").agg(F.count(F.lit(1)).alias("n"))
    return missing.join(per_asset, "asset_id", "left").select(
        "asset_id", "last_load_date", F.coalesce("n", F.lit(0)).cast("long").alias("trades_dropped")
    )


def icon_url_changes(assets: DataFrame) -> DataFrame:
    """Rows whose url differs from the previous row of the same asset, ordered by load time, then url
    ascending with NULL first; NULL equals NULL. One asset's history is one window partition, which
    grows with the number of loads, not with trade or bar volume."""
    named = assets.where(F.col("asset_id").isNotNull())
    order = Window.partitionBy("asset_id").orderBy(F.col("load_date"), F.col("url").asc_nulls_first())
    prev = named.withColumn("prev", F.lag(F.struct("url")).over(order))
    changed = prev.where(F.col("prev").isNotNull() & ~F.col("prev.url").eqNullSafe(F.col("url")))
    return changed.select("asset_id", "load_date", F.col("prev.url").alias("previous_url"), "url")
