"""Jobs over the asset icon dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake import session
from marketlake.operators import assets
from marketlake.plans import inputs
from marketlake.sources import tables


def asset_icon_load(spark: SparkSession, folder: str, database: str | None = None, location: str | None = None) -> DataFrame:
    """Load every fetched icon page into the asset table and return the table.

    Creates the lake's tables if missing, skips pages whose status is not 200, and appends all rows
    of the run in one write, so a run is never half-applied. Without ``database`` and ``location`` the
    run gets a fresh namespace under the session's lake root.
    """
    inputs.prepare(spark)
    database = database or session.run_database("assets")
    location = location or session.run_folder(spark, "asset_icon_load")
    created = tables.create_tables(spark, database, location)
    target = created[tables.ASSET_TABLE]
    tables.append(inputs.asset_rows(spark, folder), target)
    return spark.table(target)


def latest_asset_icons(spark: SparkSession, folder: str) -> DataFrame:
    """The newest icon row of each asset."""
    inputs.prepare(spark)
    return assets.latest_per_asset(inputs.asset_rows(spark, folder))


def latest_asset_load_date(spark: SparkSession, folder: str) -> DataFrame:
    """The newest load date and what was loaded on it."""
    inputs.prepare(spark)
    return assets.latest_load_date(inputs.asset_rows(spark, folder))


def latest_day_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Every asset row of the newest load day."""
    inputs.prepare(spark)
    return assets.latest_day_assets(inputs.asset_rows(spark, folder))


def icon_url_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Icon URL changes per asset over the load history."""
    inputs.prepare(spark)
    return assets.icon_url_changes(inputs.asset_rows(spark, folder))


def failed_icon_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Icon pages that loaded nothing, with the reason."""
    inputs.prepare(spark)
    return assets.failed_icon_loads(inputs.icon_loads(spark, folder))
