"""Documents packed into training sequences of one length.

Documents are encoded, cut into pieces of at most the sequence length, and packed first-fit decreasing: the
longest pieces first, each into the first sequence with room. A tournament tree over the sequences' free
space finds that sequence in logarithmic time. Documents are packed in random groups of bounded size, each
on its own, so packing scales with the number of groups.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import stored
from marketlake.llm.tokens import process_encoder, tokenizer_path

PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


def first_fit_decreasing(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """For each length, its bin and the offset there. Lengths must not exceed the capacity."""
    size = 1 << max(len(lengths) - 1, 0).bit_length()
    free = [capacity] * (2 * size)  # a winner tree: each node holds the most free space below it
    places: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        need, node = lengths[item], 1
        while node < size:
            node *= 2
            if free[node] < need:
                node += 1
        places[item] = (node - size, capacity - free[node])
        free[node] -= need
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return places


def cut_documents(documents: DataFrame, capacity: int, end_id: int, tokenizer: str | None = None,
                  with_ids: bool = False) -> DataFrame:
    """Encodes documents, each closed by ``end_id``, and cuts them into full pieces and a rest.

    One row per piece: ``doc_id``, ``start`` (the document's ids before it), ``length``, ``ids_crc32``,
    ``doc_tokens`` and, if asked for, ``ids`` as little-endian unsigned 32-bit numbers. A null text is empty
    and gives the end id alone.
    """
    path = tokenizer_path(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = process_encoder(path)
        for batch in batches:
            encoded = encoder.encode_all(batch.column(1), end_id)
            for at in range(0, batch.num_rows, 200):  # bounds what is held at a time
                rows: list[tuple] = []
                for doc_id, ids in zip(batch.column(0).slice(at, 200).to_pylist(), encoded):
                    total = len(ids) // 4
                    for start in range(0, total, capacity):
                        piece = ids[4 * start : 4 * (start + capacity)]
                        row = (doc_id, start, len(piece) // 4, zlib.crc32(piece), total)
                        rows.append((*row, piece) if with_ids else row)
                types = [pa.int64()] * 5 + [pa.binary()] * with_ids
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(cut, PIECES + ", ids binary" * with_ids)


def pack(pieces: DataFrame, capacity: int, group_pieces: int = 20_000) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` of at most ``capacity``.
    ``group_pieces`` is at most 32,768.

    Pieces are dealt into random groups of about ``group_pieces``; a group that came out larger is packed in
    parts of that size, so memory is bounded whatever the keys. Sequences of different groups have different
    ids. An empty table gives an empty result.
    """
    pieces = stored(pieces, "pieces")
    groups = max(1, -(-pieces.count() // group_pieces))
    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        group, part = None, 0

        def packed() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held)
            places = first_fit_decreasing(table.column("length").to_pylist(), capacity)
            first = ((group << 24) + part) << 15  # a part has fewer than 2^15 sequences
            table = table.select(names).append_column("sequence_id", pa.array([first + b for b, _ in places], pa.int64()))
            yield from table.append_column("offset", pa.array([o for _, o in places], pa.int64())).to_batches(5_000)

        for batch in batches:
            of = batch.column("pack_group").to_pylist()
            at = 0
            while at < len(of):
                if held and (of[at] != group or sum(b.num_rows for b in held) >= group_pieces):
                    yield from packed()
                    part = part + 1 if of[at] == group else 0
                    held = []
                group = of[at]
                room = group_pieces - sum(b.num_rows for b in held)
                end = at
                while end < len(of) and of[end] == group and end - at < room:
                    end += 1
                held.append(batch.slice(at, end - at))
                at = end
        if held:
            yield from packed()

    schema = pieces.withColumn("sequence_id", F.lit(0).cast("long")).withColumn("offset", F.lit(0).cast("long")).schema
    chance = F.xxhash64("doc_id", "start", "ids_crc32", F.lit(7))
    # The same order on every attempt gives the same sequences if a task is run again.
    return pieces.withColumn("pack_group", F.pmod(chance, F.lit(groups))) \
        .repartition("pack_group").sortWithinPartitions("pack_group", "doc_id", "start", "ids_crc32") \
        .mapInArrow(place, schema)


def pack_documents(documents: DataFrame, capacity: int = 4096, end_id: int = 2, tokenizer: str | None = None,
                   with_ids: bool = False) -> DataFrame:
    """Encodes, cuts and packs documents: ``cut_documents``, then ``pack``."""
    return pack(cut_documents(documents, capacity, end_id, tokenizer, with_ids), capacity)
