"""Benchmark passages inside training documents, found by winnowing.

Every run of seven words is hashed, and of seven neighbouring hashes the smallest is kept. Two texts that
share 13 words in a row therefore always keep a common hash, while only a quarter of all hashes is compared.
Documents that share one are then checked word by word: the hits are extended to every 13-word window that
a benchmark item holds too. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import carried, lower_ascii, row_key, stored, text_or_empty

SPAN = 13  # words that a shared passage has at least
GRAM = 7
NEIGHBOURS = SPAN - GRAM + 1


def plain_words(text: Column) -> Column:
    """Lower-case words of ASCII letters, digits and any characters beyond ASCII."""
    return F.array_remove(F.split(lower_ascii(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def grams(length: int) -> Column:
    """The hash of each run of ``length`` words in ``words``, in order."""
    return F.when(
        F.size("words") >= length,
        F.transform(F.sequence(F.lit(1), F.size("words") - (length - 1)),
                    lambda i: F.xxhash64(F.slice("words", i, length))),
    ).otherwise(F.array().cast("array<bigint>"))


def winnowed(rows: DataFrame) -> DataFrame:
    """Adds ``prints``: the smallest hash of each ``NEIGHBOURS`` neighbouring ones."""
    smallest = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("grams") - (NEIGHBOURS - 1), F.lit(1))),
        lambda i: F.array_min(F.slice("grams", i, NEIGHBOURS)))
    return rows.withColumn("grams", grams(GRAM)).withColumn(
        "prints", F.when(F.size("grams") > 0, F.array_distinct(smallest)).otherwise(F.col("grams"))).drop("grams")


def _windows(rows: DataFrame, lengths: list[int]) -> DataFrame:
    """One row per window: its ``start``, ``length`` and two independent hashes."""
    found = None
    for length in lengths:
        one = rows.where(F.size("words") >= length).select(
            *[c for c in rows.columns if c != "words"], F.lit(length).alias("length"),
            F.posexplode_outer(F.transform(
                F.sequence(F.lit(1), F.size("words") - (length - 1)),
                lambda i: F.struct(F.xxhash64(F.slice("words", i, length)).alias("a"),
                                   F.hash(F.slice("words", i, length)).alias("b")))).alias("start", "w"))
        found = one if found is None else found.unionByName(one)
    return found.select("*", "w.a", "w.b").drop("w").where("a IS NOT NULL")


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document that holds a benchmark window: its ``key`` (see ``row_key``), ``n_hit`` (words
    inside such windows) and ``items`` (the sorted ids of the items they come from, as strings).

    A benchmark item of fewer than 13 words is one window as a whole; it is looked up by its own length.
    Null and wordless texts hold nothing, on either side. Benchmark rows without an id are listed as "".
    """
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
        plain_words(text_or_empty()).alias("words")).where(F.size("words") > 0)
    # At most one length for each number of words below 13.
    short = [r[0] for r in items.where(F.size("words") < SPAN).select(F.size("words").alias("n")).distinct().collect()]
    wanted = _windows(items.where(F.size("words") >= SPAN), [SPAN])
    for n in short:
        wanted = wanted.unionByName(_windows(items.where(F.size("words") == n), [n]))
    wanted = wanted.groupBy("length", "a", "b").agg(F.sort_array(F.collect_set("item")).alias("items"))

    rows = documents.select(row_key().alias("key"), plain_words(text_or_empty()).alias("words"))
    marked = winnowed(rows)
    prints = winnowed(items.where(F.size("words") >= SPAN)).select(F.explode_outer("prints").alias("print")).distinct()
    if short:
        marked = marked.withColumn("prints", F.concat("prints", *[grams(n) for n in short]))
        for n in short:
            prints = prints.union(items.where(F.size("words") == n).select(F.explode_outer(grams(n))))
    candidates = stored(
        marked.select("key", F.explode_outer("prints").alias("print")).where("print IS NOT NULL").join(prints.distinct(), "print", "left_semi")
        .select("key").distinct(), "suspects")

    suspects = documents.select(row_key().alias("key"), text_or_empty().alias("body")) \
        .join(candidates, "key", "left_semi").dropDuplicates(["key"]) \
        .select("key", plain_words(F.col("body")).alias("words"))
    hits = _windows(suspects, [SPAN, *short]).join(wanted, ["length", "a", "b"])
    spans = F.sort_array(F.collect_set(F.struct("start", "length")))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("total")),
        lambda a, s: F.struct(
            F.greatest(a["end"], s["start"] + s["length"]).alias("end"),
            (a["total"] + F.greatest(s["start"] + s["length"] - F.greatest(a["end"], s["start"]), F.lit(0))).alias("total")),
        lambda a: a["total"])
    return hits.groupBy("key").agg(spans.alias("spans"), F.collect_set("items").alias("items")).select(
        "key", covered.alias("n_hit"), F.sort_array(F.array_distinct(F.flatten("items"))).alias("items"))


def judge_contamination(documents: DataFrame, benchmark: DataFrame, carry: list[str],
                        least_share: int = 20) -> DataFrame:
    """Every document as the struct ``document`` of the carried columns, with ``n_words``, ``n_hit``,
    ``items`` and ``contaminated``: whether at least one word in ``least_share`` lies in a hit."""
    found = find_contamination(documents, benchmark)
    rows = documents.select(carried(carry), row_key().alias("key"),
                            F.size(plain_words(text_or_empty())).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return rows.join(found, "key", "left").select(
        "document", "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (least_share * n_hit >= F.col("n_words"))).alias("contaminated"))
