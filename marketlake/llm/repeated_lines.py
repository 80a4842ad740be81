"""Paragraphs that occur in the corpus more than once: the earliest occurrence stays, the others go.

A paragraph here is a line with enough words, or the shortest run of neighbouring lines from one line on that has enough
together. So long repeats are found however they are broken into lines, and short lines that recur by themselves, such as
greetings and headings, can be left alone. Within a line, neighbouring sentences with enough words are paragraphs too: a
passage is also found where a longer line quotes it, and where one word of its line was edited. Each paragraph is normalised
(case, and runs of white space) and hashed; only digests travel. A digest's earliest occurrence is found with a partial
aggregate, so a paragraph in a third of all documents costs no more than one row per task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from marketlake.llm.tables import carried, row_key, stored, text_or_empty

BATCH_ROWS = 100_000
REMOVED = "array<struct<line:int,start:int,length:int>>"
BETWEEN_SENTENCES = re.compile(r""" (?:(?<=[.!?…] )|(?<=[.!?…]["'”’»)\]] ))""")


def _shortest_runs(sizes: list[int], least: int) -> Iterator[tuple[int, int]]:
    """The shortest run from each part on, as (first, end), whose sizes add up to ``least``, if they do before the end."""
    end = total = 0
    for start, size in enumerate(sizes):
        while total < least and end < len(sizes):
            total += sizes[end]
            end += 1
        if total < least:
            return
        yield start, end
        total -= size


def _places(parts: list[str], at: int) -> tuple[list[int], list[int]]:
    """How many words each part has, and the number of the word where each starts, and the last one ends."""
    sizes = [part.count(" ") + 1 for part in parts]
    return sizes, list(accumulate(sizes, initial=at))


def paragraphs(text: str, min_words: int) -> Iterator[tuple[int, int, bytes]]:
    """Each paragraph once: the number of its first word in the text, that of the word after it, and its digest."""
    lines = [" ".join(words) for line in text.split("\n") if (words := line.lower().split())]
    sizes, places = _places(lines, 0)
    digest = lambda normal: xxhash.xxh3_128_digest(normal.encode(errors="replace"))
    for a, b in _shortest_runs(sizes, min_words):
        yield places[a], places[b], digest("\n".join(lines[a:b]))
    for line, size, at in zip(lines, sizes, places):
        if size <= min_words:
            continue
        sentences = BETWEEN_SENTENCES.split(line)
        inner, starts = _places(sentences, at)
        n = len(sentences)
        # Runs from each sentence on and runs up to each one: together they cover all of a repeated passage.
        found = {*_shortest_runs(inner, min_words), *((n - b, n - a) for a, b in _shortest_runs(inner[::-1], min_words))}
        for a, b in found - {(0, n)}:  # the whole line is one already
            yield starts[a], starts[b], digest(" ".join(sentences[a:b]))


def _units(text: str, min_words: int) -> list[tuple[int, int, bytes | None]]:
    """The text's different paragraphs, each where it stands first; then, without a digest, what repeats one of them.

    Repeats that touch are one, so a text that says the same over and over has few units.
    """
    first: dict[bytes, tuple[int, int, bytes]] = {}
    again: list[tuple[int, int, None]] = []
    for start, end, digest in sorted(paragraphs(text, min_words)):
        if digest not in first:
            first[digest] = start, end, digest
        elif again and start <= again[-1][1]:
            again[-1] = again[-1][0], max(end, again[-1][1]), None
        else:
            again.append((start, end, None))
    return [*first.values(), *again]


def _digests(documents: DataFrame, min_words: int) -> DataFrame:
    """``key``, ``start``, ``end`` and the digest (``a``, ``b``) of every text's units."""
    rows = documents.select(row_key().alias("key"), text_or_empty().alias("body"))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows_, starts, ends, digests = batch.column(0), [], [], [], []

            def flushed() -> pa.RecordBatch:
                halves = np.frombuffer(b"".join(digest or bytes(16) for digest in digests), "<i8").reshape(-1, 2)
                none = np.array([digest is None for digest in digests])
                out = pa.record_batch([keys.take(pa.array(rows_, pa.int64())), pa.array(starts, pa.int32()), pa.array(ends, pa.int32()),
                                       *(pa.array(half, mask=none) for half in halves.T)], ["key", "start", "end", "a", "b"])
                for column in (rows_, starts, ends, digests):
                    column.clear()
                return out

            for i, text in enumerate(batch.column(1)):
                for start, end, digest in _units(text.as_py(), min_words):
                    rows_.append(i), starts.append(start), ends.append(end), digests.append(digest)
                if len(rows_) >= BATCH_ROWS:
                    yield flushed()
            if rows_:
                yield flushed()

    schema = StructType([rows.schema["key"]])
    for name, kind in (("start", IntegerType()), ("end", IntegerType()), ("a", LongType()), ("b", LongType())):
        schema = schema.add(name, kind)
    return rows.mapInArrow(found, schema)


def _without(texts: pd.Series, gone: pd.Series) -> pd.DataFrame:
    """Texts without the words of some paragraphs, and where those stood. Null where no text is given."""
    kept, removed = [], []
    for text, spans in zip(texts, gone):
        if text is None:
            kept.append(None), removed.append(None)
            continue
        out = bytearray(max(span["end"] for span in spans))
        for span in spans:
            out[span["start"] : span["end"]] = b"\1" * (span["end"] - span["start"])
        left, places, at, word = [], [], 0, 0
        for number, line in enumerate(text.split("\n")):
            size = len(line.split())
            marks = out[word : word + size]
            if size and marks == b"\1" * size:
                places.append({"line": number, "start": at, "length": len(line)})
            elif 1 in marks:
                starts, end, rest = [*(m.start() for m in re.finditer(r"\S+", line)), len(line)], 0, []
                for run in re.finditer(b"\1+", marks):
                    start = starts[run.start()]
                    rest.append(line[end:start])
                    end = starts[run.end()]
                    places.append({"line": number, "start": at + start, "length": end - start})
                left.append("".join(rest) + line[end:])
            else:
                left.append(line)
            at += len(line) + 1
            word += size
        kept.append("\n".join(left)), removed.append(places)
    return pd.DataFrame({"kept_text": pd.Series(kept, dtype=object), "removed": pd.Series(removed, dtype=object)})


def remove_repeated_lines(documents: DataFrame, carry: list[str], min_words: int = 5) -> DataFrame:
    """Every document as the struct ``document`` of the carried columns, with ``kept_text`` and ``removed``:
    an array of (line, start, length), the numbers of the lines that lost something and the places of what they lost in the
    original text in code points. A line that loses all of its words goes as a whole; from others, sentences go with the white
    space after them.

    A paragraph has ``min_words`` words at least; with 1, each line and each sentence is one. Documents rank by ``doc_id``
    (nulls first), then by text. Each sentence that goes has an equal one before it, so none vanishes from the corpus. Lines
    without words stay. Rows alike in id and text count as one document, so each of them keeps the same. Null texts are empty,
    and an empty table gives an empty result.
    """
    units = stored(_digests(documents, min_words), "paragraphs")
    # Renamed digests make Spark deal both sides of the join anew, so that it can split a frequent paragraph's rows.
    repeated = units.where("a IS NOT NULL").groupBy("a", "b").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1") \
        .select((F.col("a") + F.lit(0)).alias("c"), (F.col("b") + F.lit(0)).alias("d"), "first")
    later = units.join(repeated, (F.col("a") == F.col("c")) & (F.col("b") == F.col("d"))).where(F.col("key") != F.col("first"))
    gone = later.select("key", "start", "end").union(units.where("a IS NULL").select("key", "start", "end")) \
        .groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("gone"))

    rows = documents.select(carried(carry), row_key().alias("key"), text_or_empty().alias("body")).join(gone, "key", "left")
    # Only texts that lose something go through Python.
    without = F.pandas_udf(_without, f"kept_text string, removed {REMOVED}")
    changed = rows.withColumn("changed", without(F.when(F.col("gone").isNotNull(), F.col("body")), F.col("gone")))
    return changed.select("document", F.coalesce("changed.kept_text", "body").alias("kept_text"),
                          F.coalesce("changed.removed", F.array().cast(REMOVED)).alias("removed"))
