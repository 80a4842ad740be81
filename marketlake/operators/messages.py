"""Decoding of landed topic messages into ticks and trades, and quarantine reports for the rest.

A feed DataFrame has one row per message with at least ``msg_id``, ``received_at`` and ``value``
(text, or binary as a topic source delivers it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import decoding as D
from marketlake.functions.timebins import utc_date


def bar_ticks(feed: DataFrame) -> DataFrame:
    """One row per pair in each bar message: ``msg_id, received_at, pair, asset_id, asset_type,
    price_crypto, event_time``.

    The pair is split at its first ``/`` (case and spaces kept; no ``/`` gives a NULL currency). The
    price is the bar's close and the event time its minute. Error bodies, non-JSON text, NULL values
    and empty ``bars`` objects give no rows; re-sent messages give repeated ticks under their own id.
    """
    parsed = feed.select(
        "msg_id", "received_at", D.parse_bar_message(D.message_text(F.col("value"))).alias("m")
    )
    entries = parsed.select("msg_id", "received_at", F.explode("m.bars").alias("pair", "bar"))
    return entries.select(
        "msg_id",
        "received_at",
        "pair",
        D.pair_base(F.col("pair")).alias("asset_id"),
        D.pair_quote(F.col("pair")).alias("asset_type"),
        F.col("bar.c").alias("price_crypto"),
        D.iso_timestamp(F.col("bar.t")).alias("event_time"),
    )


def _trade_fields(feed: DataFrame, keep: list[str]) -> DataFrame:
    # The parsed struct is produced by a one-row generator, so each message is parsed exactly once:
    # filters on trade fields stay above it instead of re-parsing the text for every condition.
    parsed = feed.select(*keep, F.inline(F.array(D.parse_trade_message(D.message_text(F.col("value"))))))
    return parsed.select(
        *keep,
        "transaction_id",
        "document_id",
        "asset_id",
        "asset_type",
        D.trade_timestamp(F.col("transaction_timestamp")).alias("transaction_timestamp"),
        "trade_type",
        "quantity",
        D.trade_date(F.col("ref_date")).alias("ref_date"),
    )


def trade_records(feed: DataFrame, with_received_at: bool = False) -> DataFrame:
    """One typed trade row per message, permissively: ``msg_id`` then the eight trade columns.

    Nothing is validated, corrected or deduplicated. A NULL or non-object message gives NULL in every
    trade column; unreadable times and dates give NULL; extra keys are ignored.
    """
    keep = ["msg_id", "received_at"] if with_received_at else ["msg_id"]
    return _trade_fields(feed, keep)


def trade_rows(feed: DataFrame) -> DataFrame:
    """The trade table's rows: the typed trade columns without the message id."""
    return _trade_fields(feed, [])


def unparsed_bar_messages(feed: DataFrame) -> DataFrame:
    """Bar messages that yield no tick, with the reason: ``null``, ``not_json`` (not a JSON object),
    ``no_bars`` (no usable ``bars`` object, as in error bodies) or ``empty``."""
    text = D.message_text(F.col("value"))
    bars = D.parse_bar_message(text).getField("bars")
    reason = (
        F.when(text.isNull(), F.lit("null"))
        .when(~D.is_json_object(text), F.lit("not_json"))
        .when(bars.isNull(), F.lit("no_bars"))
        .when(F.size(bars) == 0, F.lit("empty"))
    )
    return feed.select("msg_id", "received_at", reason.alias("reason")).where(F.col("reason").isNotNull())


TRADE_CHECKS = [
    "unreadable",
    "no_transaction_id",
    "bad_timestamp",
    "bad_date",
    "date_mismatch",
    "bad_side",
    "no_quantity",
]


def unparsed_trade_messages(feed: DataFrame) -> DataFrame:
    """Trade messages that are unreadable or carry unusable fields, with the first failing check in
    the order of ``TRADE_CHECKS``. Trade sides must be exactly ``BUY`` or ``SELL``."""
    text = D.message_text(F.col("value"))
    rows = _trade_fields(feed.withColumn("_obj", D.is_json_object(text)), ["msg_id", "received_at", "_obj"])
    ts, rd = F.col("transaction_timestamp"), F.col("ref_date")
    reason = (
        F.when(F.col("_obj").isNull() | ~F.col("_obj"), F.lit("unreadable"))
        .when(F.col("transaction_id").isNull(), F.lit("no_transaction_id"))
        .when(ts.isNull(), F.lit("bad_timestamp"))
        .when(rd.isNull(), F.lit("bad_date"))
        .when(rd != utc_date(ts), F.lit("date_mismatch"))
        .when(~F.coalesce(F.col("trade_type").isin("BUY", "SELL"), F.lit(False)), F.lit("bad_side"))
        .when(F.col("quantity").isNull(), F.lit("no_quantity"))
    )
    return rows.select("msg_id", "received_at", reason.alias("reason")).where(F.col("reason").isNotNull())
