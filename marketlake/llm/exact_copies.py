"""Exact copies of texts, found by comparing lists of chunk identifiers instead of the texts.

A text is cut where its own characters say so, hence equal stretches of different texts give equal chunks. Chunks
are deduplicated once, text against text, which shows how many bytes of their digests name them apart. After that a
text is its recipe: the list of its chunks' identifiers. Only recipes are moved to find and join copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.tables import stored, text_or_empty

# A chunk has 256 to 4,096 characters. It ends at a white space between certain letters, about every 300 characters of
# Latin text, else at its full length; the end of a text may leave less.
CHUNK = r"(?s).{255,4095}?(?<=[dklnt])\s(?=[abdfm])|.{1,4096}"


def chunks(text: Column) -> Column:
    """The text cut into chunks, which give the text again when joined; none for an empty text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def digest(chunk: Column) -> Column:
    return F.unhex(F.sha2(chunk, 256))


def recipe(text: Column, width: int) -> Column:
    """The identifiers of a text's chunks in order: the first ``width`` bytes of each digest."""
    return F.transform(chunks(text), lambda chunk: F.substring(digest(chunk), 1, width))


def chunk_store(documents: DataFrame) -> DataFrame:
    """Every distinct chunk of all texts once, with its ``digest`` and the number of ``copies``."""
    pieces = documents.select(F.explode_outer(chunks(text_or_empty())).alias("chunk")).where("chunk IS NOT NULL")
    return pieces.groupBy(digest(F.col("chunk")).alias("digest"), "chunk").agg(F.count("*").alias("copies"))


def identifier_width(store: DataFrame, widths: tuple[int, ...] = (8, 16, 32)) -> int:
    """The first of some widths in bytes at which no two chunks of the store share an identifier."""
    digests = stored(store.select("digest"), "chunk-digests")
    for width in widths:
        if digests.groupBy(F.substring("digest", 1, width)).count().where("count > 1").isEmpty():
            return width
    raise ValueError("different chunks have the same digest")


def exact_copies(documents: DataFrame, salts: int = 256) -> DataFrame:
    """Every document with the copy of its text that stays, which is the one with the largest id.

    Adds ``keep_id``, ``group_size`` and ``kept`` to ``doc_id`` and ``text_sha256``. A null text is empty; a null id is
    smaller than all others. Of rows alike in id and text one stays. Copies of one text are dealt over ``salts`` parts
    by their id and counted there first, so a text that a third of all rows share burdens no single task.
    """
    width = identifier_width(chunk_store(documents))
    part = Window.partitionBy("recipe", "part")
    rows = stored(documents.select(
        "doc_id", F.sha2(text_or_empty(), 256).alias("text_sha256"), recipe(text_or_empty(), width).alias("recipe"),
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("part"),
    ).select("*", F.row_number().over(part.orderBy(F.desc_nulls_last("doc_id"))).alias("place"), F.count("*").over(part).alias("size")),
        "recipes")
    parts = rows.where("place = 1")  # has the part's largest id
    groups = parts.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.sum("size").alias("group_size"))
    return rows.join(parts.select("recipe", "part").join(groups, "recipe"), ["recipe", "part"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("place") == 1)).alias("kept"),
        "text_sha256")
