"""Spelling variants: words one edit apart, each led to its most frequent form.

Every word, closed by a marker, is written in all its rotations. Two words that differ in one replaced letter have
rotations that start alike, right behind that letter, and only end in it. If one word lacks the letter, its whole
rotation is that start. So the rotations are grouped by what remains without their last letter: all words of a group
are neighbours, and every two neighbours meet in a group. A group holds one word per letter of the alphabet at most.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import stored

LETTER = "[A-Za-z\u00C0-\u00FF]"
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
MARK = "$"  # stands in no word
WORDS_HELD = 200_000


def word_counts(documents: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """How often each word (``word``, ``n``) stands in all texts, without short and rare ones.

    Words are runs of Latin letters with A to Z in lower case. Null and empty texts have none.
    """
    long_run = re.compile(f"{LETTER}{{{least_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                for run, n in Counter(long_run.findall(text.as_py() or "")).items():
                    counts[run if run.islower() else run.translate(LOWER)] += n
                if len(counts) >= WORDS_HELD:
                    yield counted()
                    counts.clear()
        yield counted()

    return documents.select(F.col("text").cast("string")).mapInArrow(count, "word string, n bigint") \
        .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def neighbours(words: DataFrame) -> DataFrame:
    """Each word with ``n_near``, the number of words one edit away, and ``best``, the most frequent of them (the
    first in code-point order among equals) as a struct of ``less`` (its count, negative) and ``word``."""
    w, size = F.col("word"), F.length("word")
    behind = lambda i: F.concat(F.substring(w, i + 1, size), F.lit(MARK), F.substring(w, F.lit(1), i - 1))
    letter = lambda i: F.substring(w, i, F.lit(1))
    # Without one of two equal letters side by side, a word is the same whichever goes: only the first counts as missing.
    without = F.transform(F.sequence(F.lit(1), size), lambda i: F.struct(
        behind(i).alias("start"), letter(i).alias("last"), ((i == 1) | (letter(i) != letter(F.greatest(i - 1, F.lit(1))))).alias("lacking")))
    whole = F.transform(F.sequence(F.lit(0), size), lambda i: F.struct(
        F.concat(F.substring(w, i + 1, size), F.lit(MARK), F.substring(w, F.lit(1), i)).alias("start"),
        F.lit("").alias("last"), F.lit(False).alias("lacking")))
    rotations = words.select("word", "n", F.inline(F.concat(without, whole)))
    groups = rotations.groupBy("start").agg(F.array_sort(F.collect_list(
        F.struct((-F.col("n")).alias("less"), "word", "last", "lacking"))).alias("found"))
    is_whole = lambda m: m["last"] == ""
    groups = groups.select("found", F.size(F.filter("found", lambda m: ~is_whole(m))).alias("cut"),
                           F.size(F.filter("found", lambda m: m["lacking"])).alias("lacking"))
    has_whole = (F.size("found") > F.col("cut")).cast("int")
    first, second = F.get("found", 0), F.get("found", 1)
    near = F.transform("found", lambda m: F.struct(
        m["word"].alias("word"), (-m["less"]).alias("n"),
        F.when(is_whole(m), F.col("lacking")).otherwise(F.col("cut") - 1 + F.when(m["lacking"], has_whole).otherwise(0)).alias("near"),
        F.when(first["word"] != m["word"], first).otherwise(second).alias("other")))
    return groups.select(F.inline(near)).groupBy("word", "n").agg(
        F.sum("near").cast("long").alias("n_near"),
        F.min(F.when(F.col("other").isNotNull(), F.struct("other.less", "other.word"))).alias("best"))


def spelling_forms(documents: DataFrame, dominance: int = 5) -> DataFrame:
    """Every frequent word with its ``form``, the most frequent word one edit away if that is ``dominance`` times as
    frequent, and its ``root``, where following the forms ends. Without such a form, it is null and the root the word."""
    found = neighbours(word_counts(documents))
    accepted = -F.col("best.less") >= dominance * F.col("n")
    found = stored(found.select("word", F.when(accepted, F.col("best.word")).alias("form"), "n", "n_near",
                                F.when(accepted, -F.col("best.less")).alias("form_n")), "spellings")
    # Each step doubles how far a word sees along its forms. Counts grow with every form, so there are no circles.
    ahead = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = ahead.alias("a").join(ahead.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
        further = stored(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        ahead = further.select("word", "root")
        if further.where("moved").isEmpty():
            break
    return found.join(ahead, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
