"""Wire formats of the two topics and the schemas of the lake tables."""

from __future__ import annotations

from pyspark.sql import types as T

# One bar per pair: close, high, low, trade count, open, bar minute (ISO-8601 text), volume, VWAP.
BAR_FIELDS = T.StructType(
    [
        T.StructField("c", T.DoubleType()),
        T.StructField("h", T.DoubleType()),
        T.StructField("l", T.DoubleType()),
        T.StructField("n", T.DoubleType()),
        T.StructField("o", T.DoubleType()),
        T.StructField("t", T.StringType()),
        T.StructField("v", T.DoubleType()),
        T.StructField("vw", T.DoubleType()),
    ]
)

# The full bar message: {"bars": {"BASE/QUOTE": bar, ...}}.
BAR_MESSAGE = T.StructType([T.StructField("bars", T.MapType(T.StringType(), BAR_FIELDS))])

# What the quote job reads from a bar message: only the close and the bar time. Declaring the two
# fields keeps the JSON parser from materialising the other six.
BAR_MESSAGE_PRICE = T.StructType(
    [
        T.StructField(
            "bars",
            T.MapType(
                T.StringType(),
                T.StructType([T.StructField("c", T.DoubleType()), T.StructField("t", T.StringType())]),
            ),
        )
    ]
)

# One trade per message; times and dates travel as text.
TRADE_MESSAGE = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("document_id", T.StringType()),
        T.StructField("asset_id", T.StringType()),
        T.StructField("asset_type", T.StringType()),
        T.StructField("transaction_timestamp", T.StringType()),
        T.StructField("trade_type", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("ref_date", T.StringType()),
    ]
)

# One element of an icon-service page; other keys of the element are ignored.
ASSET_ELEMENT = T.StructType([T.StructField("asset_id", T.StringType()), T.StructField("url", T.StringType())])

TRADE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"
LABEL_FORMAT = "HH:mm"
BAR_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

# Stored tables (all columns nullable).
QUOTE_TABLE_DDL = (
    "asset_id STRING, asset_type STRING, start_window TIMESTAMP, end_window TIMESTAMP, "
    "price_crypto DOUBLE, ref_date DATE"
)
TRADE_TABLE_DDL = (
    "transaction_id BIGINT, document_id STRING, asset_id STRING, asset_type STRING, "
    "transaction_timestamp TIMESTAMP, trade_type STRING, quantity INT, ref_date DATE"
)
ASSET_TABLE_DDL = "asset_id STRING, url STRING, load_date TIMESTAMP"
VOLUME_TABLE_DDL = (
    "asset_id STRING, asset_type STRING, trade_type STRING, start_window TIMESTAMP, n_trades BIGINT, total_quantity BIGINT, "
    "total_value DOUBLE"
)
SERVING_DOCUMENT_DDL = (
    "asset_id STRING, asset_type STRING, start_window STRING, price_crypto DOUBLE, ref_date STRING"
)
FINDINGS_DDL = "table_name STRING, column_name STRING, detector STRING, n_rows BIGINT, n_matches BIGINT"

TRADE_COLUMNS = [
    "transaction_id",
    "document_id",
    "asset_id",
    "asset_type",
    "transaction_timestamp",
    "trade_type",
    "quantity",
    "ref_date",
]
QUOTE_COLUMNS = ["asset_id", "asset_type", "start_window", "end_window", "price_crypto", "ref_date"]
PRICED_TRADE_COLUMNS = [
    "document_id",
    "asset_id",
    "asset_type",
    "url",
    "price_crypto",
    "quantity",
    "total_price_transaction",
    "trade_type",
    "transaction_timestamp",
]
