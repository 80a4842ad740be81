"""Token ids in binary shard files, with an index for keyed access in constant time.

A shard file holds the ids of consecutive documents, raw and without gaps, and a minimal perfect hash over
their keys: a cascade of bit arrays in which each key has a bit of its own. The number of set bits before it
is the key's slot, where a fingerprint (to turn away unknown keys) and the key's first record are stored.

Layout, all numbers little-endian: the magic ``TOKSHARD``; seven unsigned 64-bit numbers (records, keys, bytes
per id, levels, 64-bit words of bits, ids, 0); then arrays: bits per level (u64), bits (u64), set bits before
each word (u32), fingerprints (u32), first record (u32) and number of records (u32) by slot, record keys
(i64), first id of each record and the end (u64), and the ids.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.tables import scratch_folder, stored
from marketlake.llm.tokens import id_width, process_encoder, tokenizer_path

MAGIC = b"TOKSHARD"
NO_KEY = -(2**63)  # stands for a missing document id
SHARD_BYTES = 32 << 20


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    x = keys.view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps each of a set of distinct 64-bit keys to a slot of its own, from 0 without gaps."""

    def __init__(self, levels: np.ndarray, words: np.ndarray, before: np.ndarray):
        self.levels, self.words, self.before = levels, words, before

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, parts, left = [], [], keys
        while len(left):
            size = -(-int(1.6 * len(left) + 1) // 64) * 64
            at = (_mix(left, len(levels)) % np.uint64(size)).astype(np.int64)
            counts = np.bincount(at, minlength=size)
            parts.append(np.packbits(counts == 1, bitorder="little").view("<u8"))
            levels.append(size)
            left = left[counts[at] > 1]
        words = np.concatenate(parts) if parts else np.zeros(0, "<u8")
        ones = np.bitwise_count(words).astype(np.int64)
        return cls(np.array(levels, "<u8"), words, (np.cumsum(ones) - ones).astype("<u4"))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; for a key outside the set any slot, or -1."""
        found, open_, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.levels.tolist()):
            at = (_mix(keys[open_], level) % np.uint64(size)).astype(np.int64) + base
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[open_[hit]] = (self.before[at >> 6] + below)[hit]
            open_, base = open_[~hit], base + size
        return found


def shard_bytes(keys: list[int], texts: list[np.ndarray], id_bytes: int) -> bytes:
    """One shard file. Records with equal keys must follow each other."""
    records = np.array(keys, "<i8")
    distinct, first, count = np.unique(records, return_index=True, return_counts=True)
    index = PerfectHash.build(distinct)
    slots = index.slots(distinct)
    by_slot = np.empty_like(slots)
    by_slot[slots] = np.arange(len(slots))
    starts = np.cumsum([0, *map(len, texts)]).astype("<u8")
    head = np.array([len(records), len(distinct), id_bytes, len(index.levels), len(index.words), starts[-1], 0], "<u8")
    prints = (_mix(distinct, 99) >> np.uint64(32)).astype("<u4")
    arrays = [head, index.levels, index.words, index.before, prints[by_slot], first.astype("<u4")[by_slot],
              count.astype("<u4")[by_slot], records, starts, *texts]
    return MAGIC + b"".join(a.tobytes() for a in arrays)


class Shard:
    """A shard file in memory."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a token shard")
        records, keys, id_bytes, levels, words, ids, _ = np.frombuffer(data, "<u8", 7, 8).tolist()
        at = 64

        def take(kind: str, n: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(data, kind, n, at)
            at += found.nbytes
            return found

        self.index = PerfectHash(take("<u8", levels), take("<u8", words), take("<u4", words))
        self.prints, self.first, self.count = take("<u4", keys), take("<u4", keys), take("<u4", keys)
        self.keys, self.starts = take("<i8", records), take("<u8", records + 1)
        self.ids = take(f"<u{id_bytes}", ids)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each key its first record and number of records; 0 records for an unknown key."""
        slots = self.index.slots(keys)
        known = slots >= 0
        known[known] = self.prints[slots[known]] == (_mix(keys[known], 99) >> np.uint64(32)).astype(np.uint32)
        slots = np.where(known, slots, 0)
        return self.first[slots].astype(np.int64), np.where(known, self.count[slots], 0).astype(np.int64)

    def document(self, record: int) -> np.ndarray:
        return self.ids[int(self.starts[record]) : int(self.starts[record + 1])]


def write_store(documents: DataFrame, end_id: int, tokenizer: str | None = None) -> DataFrame:
    """Encodes documents in ascending order of ``doc_id`` (missing ids first) into shard files in shared storage.

    Returns the list of shards: ``path``, ``first_id``, ``last_id``, ``n_ids`` and ``start``, the number of ids
    in all shards before. Only listed files count: an attempt of a task that was lost or repeated leaves a
    file that no list names. No documents give an empty list.
    """
    path = tokenizer_path(tokenizer)
    id_bytes = id_width(path, end_id)
    folder = scratch_folder(documents.sparkSession, "tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = process_encoder(path), TaskContext.get().partitionId(), 0
        keys: list[int] = []
        texts: list[np.ndarray] = []
        size = 0

        def flush() -> pa.RecordBatch:
            store, base = fs.FileSystem.from_uri(folder)
            store.create_dir(base, recursive=True)
            name = f"{part:06d}-{number:06d}-{uuid.uuid4().hex}.tokens"
            with store.open_output_stream(f"{base}/{name}") as out:
                out.write(shard_bytes(keys, texts, id_bytes))
            row = {"path": f"{folder}/{name}", "part": part, "number": number, "first_id": keys[0], "last_id": keys[-1],
                   "n_ids": sum(map(len, texts))}
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            for key, encoded in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1), end_id)):
                ids = np.frombuffer(encoded, "<u4").astype(f"<u{id_bytes}")
                keys.append(key)
                texts.append(ids)
                size += ids.nbytes
                if size >= SHARD_BYTES:
                    yield flush()
                    keys, texts, size, number = [], [], 0, number + 1
        if keys:
            yield flush()

    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_KEY)).alias("key"), F.col("text").cast("string"))
    shards = stored(
        rows.repartitionByRange("key").sortWithinPartitions("key", F.xxhash64("text"))
        .mapInArrow(write, "path string, part bigint, number bigint, first_id bigint, last_id bigint, n_ids bigint"), "shards")
    # One row per shard file, so a single task can number them.
    before = F.sum("n_ids").over(Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1))
    return shards.withColumn("start", F.coalesce(before, F.lit(0))).drop("part", "number")


def read_store(shards: DataFrame) -> DataFrame:
    """Reads all shards back through their indexes, one row per document: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32`` (of the ids as unsigned 32-bit numbers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["path"])
                with store.open_input_stream(path) as file:
                    shard = Shard(file.read())
                keys = np.unique(shard.keys)
                first, count = shard.find(keys)
                records = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                ids = [shard.document(r) for r in records]
                found = np.repeat(keys, count)
                yield pa.record_batch([
                    pa.array(found, pa.int64(), mask=found == NO_KEY),
                    pa.array(row["start"] + shard.starts[records].astype(np.int64)),
                    pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in ids], pa.int64()),
                ], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    spark = shards.sparkSession
    return shards.select("path", "start").repartition(spark.sparkContext.defaultParallelism * 4) \
        .mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
