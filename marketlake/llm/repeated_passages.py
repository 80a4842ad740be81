"""Byte strings of a given length that occur anywhere else in the corpus, removed wherever they stand.

Every string of ``length`` bytes has an anchor: of the shorter grams in it, the one with the smallest hash.
Equal strings have equal anchors, so only passages around one anchor need comparing, and most anchors occur
once in the corpus and are done with. Neighbouring strings with one anchor form a stretch. Equal stretches
are repeats as a whole; of the others one copy each goes to a shard, where a suffix array (see ``suffixes``)
puts equal strings side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketlake.llm.groups import join_groups, meetings, n_blocks, runs
from marketlake.llm.suffixes import common_prefixes, suffix_array
from marketlake.llm.tables import carried, row_key, stored

SEGMENT = 1 << 19  # strings looked at together
SHARD = 1 << 20  # bytes in a suffix array

_random = np.random.default_rng(40)
_BYTES = _random.integers(0, 2**63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    inverse = pow(_BASE, -1, 2**64)
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(n, base, np.uint64)], dtype=np.uint64) for base in (_BASE, inverse))


def _blend(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _window_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of each window, from running minima to both ends of blocks of one width."""
    n = len(values)
    padded = np.full(-(-n // width) * width, 2**64 - 1, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


class Stretches:
    """Finds the stretches of texts: (start, number of strings, anchor hash, hash of all their bytes)."""

    def __init__(self, length: int):
        self.length, self.gram = length, max(1, length * 5 // 16)
        self.up, self.down = _powers(1)

    def of(self, text: bytes) -> np.ndarray:
        found = [self._segment(np.frombuffer(text, np.uint8, min(SEGMENT + self.length - 1, len(text) - at), at), at)
                 for at in range(0, len(text) - self.length + 1, SEGMENT)]
        return np.hstack(found) if found else np.zeros((4, 0), np.int64)

    def _segment(self, text: np.ndarray, at: int) -> np.ndarray:
        n = len(text)
        if n >= len(self.up):
            self.up, self.down = _powers(max(2 * n, 1 << 14) if n < SEGMENT // 2 else SEGMENT + self.length)
        sums = np.r_[np.uint64(0), np.cumsum(_BYTES[text] * self.up[:n], dtype=np.uint64)]
        grams = _blend((sums[self.gram :] - sums[: -self.gram]) * self.down[: n - self.gram + 1])
        # The low bits hold the place, so that of equal grams the first is taken.
        low = np.uint64((1 << 20) - 1)
        least = _window_min((grams & ~low) | np.arange(len(grams), dtype=np.uint64), self.length - self.gram + 1) & low
        starts = np.r_[0, np.flatnonzero(least[1:] != least[:-1]) + 1]
        counts = np.diff(np.r_[starts, len(least)])
        ends = starts + counts - 1 + self.length
        whole = _blend((sums[ends] - sums[starts]) * self.down[starts] + counts.astype(np.uint64))
        return np.stack([starts + at, counts, grams[least[starts].astype(np.int64)].view(np.int64), whole.view(np.int64)])


def repeated_starts(texts: list[bytes], counts: list[int], length: int) -> list[np.ndarray]:
    """Which of the first ``counts`` strings of each text also start elsewhere among those of all texts."""
    sizes = np.array([len(t) + 1 for t in texts])
    begins = np.cumsum(sizes) - sizes
    # Bytes of valid UTF-8 never reach 255, which ends each text.
    joined = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8)
    wanted = np.zeros(len(joined), bool)
    for begin, count in zip(begins, counts):
        wanted[begin : begin + count] = True
    order = suffix_array(joined)
    order = order[wanted[order]]
    same = common_prefixes(joined, order, length)
    same[:-1] |= same[1:]
    repeated = np.zeros(len(joined), bool)
    repeated[order[same]] = True
    return [np.flatnonzero(repeated[begin : begin + count]) for begin, count in zip(begins, counts)]


def _spans(starts: np.ndarray) -> list[tuple[int, int]]:
    """Runs of consecutive numbers, as (first, how many)."""
    if not len(starts):
        return []
    cuts = np.r_[0, np.flatnonzero(np.diff(starts) != 1) + 1, len(starts)]
    return [(int(starts[a]), int(b - a)) for a, b in zip(cuts[:-1], cuts[1:])]


def find_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """Where repeated strings start: ``key`` (see ``row_key``), ``start`` and ``count``, in bytes; each row stands
    for ``count`` strings that start one after the other. Rows alike in id and text count as one document
    that occurs as often."""
    texts = documents.select(row_key().alias("key"), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("body"))
    numbers = lambda *names: StructType([texts.schema["key"], *(StructField(n, LongType()) for n in names)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Stretches(length)
        for batch in batches:
            found = [finder.of(text.as_py()) for text in batch.column("body")]
            rows = np.repeat(np.arange(len(found)), [f.shape[1] for f in found])
            yield pa.record_batch([batch.column("key").take(pa.array(rows)), *map(pa.array, np.hstack(found))],
                                  names=["key", "start", "count", "anchor", "whole"])

    stretches = stored(texts.mapInArrow(scan, numbers("start", "count", "anchor", "whole")), "stretches")
    common = stretches.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    stretches = stored(join_groups(stretches, common, ["anchor"]).drop("n"), "common-stretches")
    kinds = stored(stretches.groupBy("anchor", "whole", "count").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "start")).alias("one")), "kinds")
    copied = kinds.where("copies > 1").select("anchor", "whole", "count", F.col("copies").alias("n"))
    whole = join_groups(stretches, copied, ["anchor", "whole", "count"]).select("key", "start", "count")

    # Anchors with stretches of several kinds: one copy of each kind is compared string by string.
    kinds = kinds.select("anchor", "copies", "count", F.col("one.key").alias("key"), F.col("one.start").alias("start"))
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("n"), n_blocks(F.col("count") + length, SHARD)).where("n > 1")
    met = meetings(join_groups(kinds, mixed, ["anchor"]).withColumn("row", F.struct("key", "start")), "anchor", "row")
    wanted = met.groupBy("key").agg(F.collect_list(F.struct("meeting", "start", "count", "copies")).alias("wanted"))
    passages = texts.join(wanted, "key").dropDuplicates(["key"]).select("key", "body", F.explode_outer("wanted").alias("w")).select(
        "key", "w.*", F.substring("body", (F.col("w.start") + 1).cast("int"), (F.col("w.count") + length - 1).cast("int")).alias("body"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        size = 0

        def flush() -> pa.RecordBatch:
            table = pa.concat_tables(held).combine_chunks()
            # Blocks of an anchor are in several meetings; a stretch that stood here twice would match itself.
            places = [*table.column("key").combine_chunks().flatten(), table.column("start")]
            table = table.take(np.unique(np.stack([p.to_numpy() for p in places]), axis=1, return_index=True)[1])
            counts = table.column("count").to_pylist()
            found = repeated_starts(table.column("body").to_pylist(), counts, length)
            rows, starts, many = [], [], []
            for row, (start, copies, at) in enumerate(zip(table.column("start").to_pylist(), table.column("copies").to_pylist(), found)):
                for first, count in _spans(at) if copies == 1 else []:  # the others are repeats already
                    rows.append(row)
                    starts.append(start + first)
                    many.append(count)
            keys = table.column("key").combine_chunks().take(pa.array(rows, pa.int64()))
            return pa.record_batch([keys, pa.array(starts, pa.int64()), pa.array(many, pa.int64())], names=["key", "start", "count"])

        # Small meetings share a suffix array; strings of different anchors are never equal.
        for table in runs(batches, "meeting"):
            held.append(table)
            size += table.column("body").nbytes
            if size >= SHARD:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    parts = passages.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(compare, numbers("start", "count"))
    return whole.union(parts)


def remove_repeats(documents: DataFrame, carry: list[str], length: int = 400) -> DataFrame:
    """Every document as the struct ``document`` of the carried columns, with ``kept`` (the bytes that no
    repeated string covers), ``n_bytes`` and ``removed``, an array of (start, end) in bytes.

    Repeats are judged on the texts as they come, so every copy of a passage goes, and matches never cross
    documents. Null texts are empty. What is left may not be valid UTF-8, since strings end at any byte.
    """
    found = find_repeats(documents, length).groupBy("key").agg(F.collect_set(F.struct("start", "count")).alias("found"))
    rows = documents.select(carried(carry), row_key().alias("key"),
                            F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("body")).join(found, "key", "left")
    schema = rows.select("document", F.col("body").alias("kept"), F.lit(0).cast("long").alias("n_bytes"),
                         F.expr("CAST(NULL AS array<struct<start:bigint,end:bigint>>)").alias("removed")).schema
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for body, found in zip(batch.column("body"), batch.column("found").to_pylist()):
                text, spans = body.as_py(), []
                for x in sorted(found or [], key=lambda x: x["start"]):
                    end = x["start"] + x["count"] + length - 1
                    if spans and x["start"] <= spans[-1]["end"]:
                        spans[-1]["end"] = max(spans[-1]["end"], end)
                    else:
                        spans.append({"start": x["start"], "end": end})
                edges = [0, *(e for s in spans for e in (s["start"], s["end"])), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append(spans)
            yield pa.record_batch([batch.column("document"), pa.array(kept, pa.binary()), pa.array([len(b) for b in batch.column("body").to_pylist()], pa.int64()),
                                   pa.array(removed, spans_type)], names=["document", "kept", "n_bytes", "removed"])

    return rows.mapInArrow(cut, schema)


def removal_digests(documents: DataFrame) -> DataFrame:
    """What ``remove_repeats`` does to each document, in numbers and a digest of what it leaves."""
    rows = remove_repeats(documents, ["doc_id"])
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["start"])
    return rows.select("document.doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
