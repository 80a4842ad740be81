r"""Chat transcripts as single training strings, with a mask of the assistant's words.

Template: ``<|turn|>`` role ``<|text|>`` text ``<|end|>`` per turn. Adjacent turns of one role are merged
into one, their texts set apart by ``<|more|>``. Wherever a text or role holds ``<|``, a backslash goes
between the two characters (and one more if some are there already), so that no text can forge a marker
and every text can be read back exactly. Only Spark expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, MORE, END = "<|turn|>", "<|text|>", "<|more|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted`` and ``loss_spans``, an array of (start, length) in code points
    of ``formatted`` that covers the texts of ``learned_role`` and no markers.

    Turns are ordered by ``turn`` (nulls first), then role and text, so that ties and repeated rows have one
    order; repeated rows are kept. Null roles and texts are empty strings. Turns without a ``conv_id`` form
    one conversation. An empty table gives an empty result. Other columns are ignored.
    """
    collected = turns.select(
        "conv_id",
        F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
                 F.coalesce("text", F.lit("")).alias("text")).alias("one"),
    ).groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("turns"))
    # A turn opens a block unless the one before has its role; else it continues that block.
    pieces = F.transform("turns", lambda t, i: F.struct(
        F.when((i > 0) & (F.get(F.col("turns"), i - 1)["role"] == t["role"]), F.lit(MORE))
        .otherwise(F.concat(F.when(i > 0, F.lit(END)).otherwise(F.lit("")), F.lit(TURN), escape(t["role"]), F.lit(TEXT)))
        .alias("marker"),
        escape(t["text"]).alias("text"), (t["role"] == learned_role).alias("learned")))
    formatted = F.concat(
        F.array_join(F.transform("pieces", lambda p: F.concat(p["marker"], p["text"])), ""), F.lit(END))
    no_spans = F.array().cast("array<struct<start:bigint,length:bigint>>")
    spans = F.aggregate(
        "pieces", F.struct(F.lit(0).cast("long").alias("at"), no_spans.alias("spans")),
        lambda a, p: F.struct(
            (a["at"] + F.length(p["marker"]) + F.length(p["text"])).alias("at"),
            F.when(p["learned"], F.concat(a["spans"], F.array(F.struct(
                (a["at"] + F.length(p["marker"])).alias("start"), F.length(p["text"]).cast("long").alias("length")))))
            .otherwise(a["spans"]).alias("spans")),
        lambda a: a["spans"])
    return collected.withColumn("pieces", pieces).select(
        "conv_id", formatted.alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted string, as an array of (role, text), merged turns taken apart again."""
    blocks = F.filter(F.split(formatted, r"<\|turn\|>"), lambda _, i: i > 0)
    return F.flatten(F.transform(blocks, lambda block: F.transform(
        F.split(F.substring_index(F.substring_index(block, END, 1), TEXT, -1), r"<\|more\|>"),
        lambda text: F.struct(unescape(F.substring_index(block, TEXT, 1)).alias("role"), unescape(text).alias("text")))))


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order and with nothing between."""
    return F.array_join(F.transform(
        spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats all conversations and describes, for audits, what can be read back from the strings: the
    number and digest of the turns, and the length and digest of the learned text."""
    rows = format_conversations(turns)
    rows = rows.withColumn("back", read_turns(F.col("formatted"))) \
        .withColumn("learned", learned_text(F.col("formatted"), F.col("loss_spans")))
    line = F.array_join(F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select(
        "conv_id", F.size("back").cast("long").alias("n_turns"), F.sha2(line, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
