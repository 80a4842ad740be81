"""Encoders for the two topics' wire formats, used to replay stored tables onto a topic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake import schemas


def trade_message(
    transaction_id: Column, quantity: Column, document_id: Column, asset_id: Column, asset_type: Column,
    trade_type: Column, transaction_timestamp: Column, ref_date: Column,
) -> Column:
    """The producer's flat trade JSON. NULL fields are left out, so a row of NULLs encodes as ``{}``."""
    return F.to_json(
        F.struct(
            transaction_id.alias("transaction_id"),
            quantity.alias("quantity"),
            document_id.alias("document_id"),
            asset_id.alias("asset_id"),
            asset_type.alias("asset_type"),
            trade_type.alias("trade_type"),
            F.date_format(transaction_timestamp, schemas.TRADE_TIME_FORMAT).alias("transaction_timestamp"),
            F.date_format(ref_date, schemas.DATE_FORMAT).alias("ref_date"),
        ),
        {"ignoreNullFields": "true"},
    )


def bar_message(asset_id: Column, asset_type: Column, close: Column, bar_time: Column) -> Column:
    """A one-pair bar message ``{"bars":{"BASE/QUOTE":{"c":close,"t":"...Z"}}}``. Doubles are written
    in a form that reads back as the same double."""
    bar = F.struct(close.alias("c"), F.date_format(bar_time, schemas.BAR_TIME_FORMAT).alias("t"))
    return F.to_json(F.struct(F.create_map(F.concat_ws("/", asset_id, asset_type), bar).alias("bars")))
