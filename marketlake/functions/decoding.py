"""Permissive decoding of the two topics' JSON messages.

Malformed input never raises: unreadable text, missing keys and unparseable times all become NULL,
which is how the ingest jobs treat a bad message (ANSI mode stays on; only tolerant functions are used).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake import schemas


def message_text(value: Column | str) -> Column:
    """The message payload as text; topic sources deliver it as binary."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def _only_object(text: Column, schema: T.DataType) -> Column:
    """``text`` read as one JSON object of ``schema``, NULL if it is anything else.

    Inside brackets the text must be a list of exactly one object, so that text behind it, which the parser
    would pass over, makes it unreadable. Single quotes are not JSON.
    """
    read = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), {"allowSingleQuotes": "false"})
    # The lambda uses the list twice, but it is read once.
    return F.get(F.transform(F.array(read), lambda found: F.when(F.size(found) == 1, F.get(found, 0))), 0)


def is_json_object(text: Column) -> Column:
    """True when ``text`` is a JSON object, NULL when the text itself is NULL."""
    return F.when(text.isNull(), F.lit(None)).otherwise(_only_object(text, T.MapType(T.StringType(), T.StringType())).isNotNull())


def parse_bar_message(text: Column) -> Column:
    """``struct<bars: map<pair, struct<c, t>>>``; the bars map is NULL for error bodies and non-JSON."""
    return _only_object(text, schemas.BAR_MESSAGE_PRICE)


def parse_full_bar_message(text: Column) -> Column:
    """The bar message with every field of its bars."""
    return _only_object(text, schemas.BAR_MESSAGE)


def parse_trade_message(text: Column) -> Column:
    """The flat trade struct; every field is NULL for a message that is not a JSON object."""
    return _only_object(text, schemas.TRADE_MESSAGE)


def pair_base(pair: Column) -> Column:
    """``BTC/USD`` gives ``BTC``; a pair without ``/`` is all base."""
    return F.substring_index(pair, "/", 1)


def pair_quote(pair: Column) -> Column:
    """``BTC/USD`` gives ``USD``; NULL when the pair has no ``/``."""
    return F.get(F.split(pair, "/"), 1)


def iso_timestamp(text: Column) -> Column:
    """An ISO-8601 timestamp such as ``2024-05-06T10:00:00Z``; NULL when absent, unreadable or without a full
    date (a time alone would be taken for one of today)."""
    return F.when(text.rlike(r"^\s*\d{4,6}-\d{1,2}-\d{1,2}"), text.try_cast("timestamp"))


def trade_timestamp(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read as UTC; NULL when the text does not match."""
    return F.try_to_timestamp(text, F.lit(schemas.TRADE_TIME_FORMAT))


def trade_date(text: Column) -> Column:
    """``yyyy-MM-dd``; NULL when the text does not match."""
    return F.try_to_date(text, schemas.DATE_FORMAT)
