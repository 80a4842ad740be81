"""The lake's catalog objects: database, the three tables and the priced-trade view.

Tables are Snappy Parquet by default; ``provider`` passes another table format through when its
connector is installed. Creating twice is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake import schemas

QUOTE_TABLE = "crypto_quote"
TRADE_TABLE = "crypto_trader"
ASSET_TABLE = "crypto_assets"
TRADE_VIEW = "crypto_trader_view"

TABLES = {
    QUOTE_TABLE: (schemas.QUOTE_TABLE_DDL, "ref_date"),
    TRADE_TABLE: (schemas.TRADE_TABLE_DDL, "ref_date"),
    ASSET_TABLE: (schemas.ASSET_TABLE_DDL, None),
}


def create_table(spark: SparkSession, name: str, ddl: str, location: str, partition: str | None = None,
                 provider: str = "parquet") -> str:
    """``CREATE TABLE IF NOT EXISTS`` at an explicit location; returns the table name."""
    parts = f" PARTITIONED BY ({partition})" if partition else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING {provider}{parts} LOCATION '{location}'"
        + (" OPTIONS ('compression' 'snappy')" if provider == "parquet" else "")
    )
    return name


def create_tables(spark: SparkSession, database: str, location: str, provider: str = "parquet") -> dict[str, str]:
    """The database and its three tables; quotes and trades are partitioned by ``ref_date``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    created = {}
    for table, (ddl, partition) in TABLES.items():
        created[table] = create_table(
            spark, f"{database}.{table}", ddl, f"{location}/{table}", partition, provider
        )
    return created


def register_partitions(spark: SparkSession, table: str) -> None:
    """Pick up partition folders written straight into a partitioned table's location."""
    spark.sql(f"MSCK REPAIR TABLE {table}")


def append(df: DataFrame, table: str) -> None:
    """Append all rows of ``df`` to ``table`` in one write (one job, one commit)."""
    df.write.insertInto(table)


def create_trade_view(spark: SparkSession, priced: DataFrame, name: str = TRADE_VIEW) -> DataFrame:
    """Register a priced-trade DataFrame under a view name and return the view."""
    priced.createOrReplaceTempView(name)
    return spark.table(name)


# The priced-trade view in Spark SQL. The interval join is binned: each trade is exploded to the
# window starts that can hold it (its own minute and, with both ends included and the trade exactly
# on a minute, the one before), which become an equality key next to asset and currency.
TRADE_VIEW_SQL = """
CREATE OR REPLACE {temporary} VIEW {view} AS
WITH candidates AS (
  SELECT t.document_id, t.asset_id, t.asset_type, t.quantity, t.trade_type, t.transaction_timestamp,
         explode(CASE WHEN {closed} AND t.transaction_timestamp = date_trunc('MINUTE', t.transaction_timestamp)
                      THEN array(date_trunc('MINUTE', t.transaction_timestamp) - INTERVAL 1 MINUTE,
                                 date_trunc('MINUTE', t.transaction_timestamp))
                      ELSE array(date_trunc('MINUTE', t.transaction_timestamp)) END) AS start_window
  FROM {trades} t
  WHERE t.transaction_timestamp IS NOT NULL AND t.asset_id IS NOT NULL AND t.asset_type IS NOT NULL
),
latest_per_asset AS (
  SELECT asset_id, max(struct(load_date, url IS NOT NULL AS has_url, url)).url AS url
  FROM {assets} WHERE asset_id IS NOT NULL GROUP BY asset_id
),
latest_day AS (
  SELECT asset_id, url FROM {assets}
  WHERE asset_id IS NOT NULL AND to_date(load_date) >= (SELECT max(to_date(load_date)) FROM {assets})
)
SELECT t.document_id, t.asset_id, t.asset_type, a.url, q.price_crypto, t.quantity,
       q.price_crypto * t.quantity AS total_price_transaction, t.trade_type, t.transaction_timestamp
FROM candidates t
JOIN {quotes} q
  ON q.asset_id = t.asset_id AND q.asset_type = t.asset_type AND q.start_window = t.start_window
 AND t.transaction_timestamp >= q.start_window AND t.transaction_timestamp {upper} q.end_window
JOIN {asset_rule} a ON a.asset_id = t.asset_id
"""


def create_trade_view_sql(spark: SparkSession, trades: str, quotes: str, assets: str, name: str = TRADE_VIEW,
                          bounds: str = "closed", assets_rule: str = "latest_per_asset",
                          temporary: bool = False) -> DataFrame:
    """``CREATE OR REPLACE VIEW`` of the priced trades over three tables (or temporary views) of
    one-minute quotes. How the sides are joined is left to Spark, which sees their sizes whenever the view is
    read. Creating the view again replaces it."""
    if bounds not in ("closed", "half_open") or assets_rule not in ("latest_per_asset", "latest_day"):
        raise ValueError("unknown bounds or assets rule")
    spark.sql(TRADE_VIEW_SQL.format(
        temporary="TEMPORARY" if temporary else "", view=name, trades=trades, quotes=quotes, assets=assets,
        closed="true" if bounds == "closed" else "false", upper="<=" if bounds == "closed" else "<",
        asset_rule=assets_rule,
    ))
    return spark.table(name)
