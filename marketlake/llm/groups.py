"""Help for tasks that work on groups of sorted rows, however large a group is."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import stored


def runs(batches: Iterator[pa.RecordBatch], key: str, most_rows: int | None = None) -> Iterator[pa.Table]:
    """The runs of rows with one value of ``key`` (never null), over all batches of a sorted partition.

    With ``most_rows`` a longer run comes in parts, so what is held at a time is bounded.
    """
    held: list[pa.RecordBatch] = []
    rows, current = 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(key)
        changes = np.flatnonzero(pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)) + 1
        for start, end in pairwise([0, *changes.tolist(), batch.num_rows]):
            value = column[start].as_py()
            if held and value != current:
                yield pa.Table.from_batches(held)
                held, rows = [], 0
            current = value
            while start < end:
                take = end - start if most_rows is None else min(end - start, most_rows - rows)
                held.append(batch.slice(start, take))
                rows, start = rows + take, start + take
                if rows == most_rows:
                    yield pa.Table.from_batches(held)
                    held, rows = [], 0
    if held:
        yield pa.Table.from_batches(held)


def join_groups(rows: DataFrame, groups: DataFrame, on: list[str]) -> DataFrame:
    """The rows that have a group in ``groups``, with its columns; ``n`` there is the group's number of rows.

    Groups with more than a 10,000th of all rows are sent to every task instead, so that no task gets all rows
    of a large one. There are fewer than 10,000 of them. ``rows`` is read three times and had best be stored.
    """
    most = rows.count() // 10_000
    large = F.broadcast(groups.where(F.col("n") > most))
    return rows.join(large, on).unionByName(
        rows.join(large, on, "left_anti").join(groups.where(F.col("n") <= most), on))


def in_blocks(rows: DataFrame, group: str, member: str, weight: str, most: int) -> DataFrame:
    """Deals the rows of each group so that every two of them meet in some task of bounded weight.

    Adds ``meeting``, the number of such a task. A group of at most ``most`` has one. A heavier one is cut into
    blocks by a hash of ``member``, and each two blocks meet, so its rows are repeated once per block.
    """
    blocks = rows.groupBy(group).agg(n_blocks(weight, most))
    return meetings(rows.join(blocks, group), group, member)


def n_blocks(weight: Column | str, most: int) -> Column:
    """Into how many blocks ``in_blocks`` cuts a group, as the aggregate ``blocks``."""
    return F.ceil(F.sum(weight) / most).cast("int").alias("blocks")


def meetings(rows: DataFrame, group: str, member: str) -> DataFrame:
    """What ``in_blocks`` does, for rows that have the number of their group's blocks in ``blocks``."""
    own = F.pmod(F.xxhash64(member), F.col("blocks")).cast("int")
    meeting = lambda other: F.xxhash64(F.col(group), F.least("own", other), F.greatest("own", other))
    return rows.withColumn("own", own) \
        .withColumn("meeting", F.explode_outer(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), meeting))) \
        .drop("own", "blocks")


def forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fewer links that connect the same nodes: within each 200,000 or so, or 1,000 batches, every node to its smallest one."""
    def contracted() -> pa.RecordBatch:
        ends = np.concatenate([np.concatenate([b.column(c).to_numpy() for b in held]) for c in ("u", "v")])
        nodes, places = np.unique(ends, return_inverse=True)
        a, b = np.split(places, 2)
        label, before = np.arange(len(nodes)), None
        while before is None or (label != before).any():
            before = label.copy()
            least = np.minimum(label[a], label[b])
            np.minimum.at(label, before[a], least)
            np.minimum.at(label, before[b], least)
            label = label[label]
        tied = label != np.arange(len(nodes))
        return pa.record_batch([pa.array(nodes[tied]), pa.array(nodes[label[tied]])], names=["u", "v"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if len(held) >= 1_000 or sum(b.num_rows for b in held) >= 200_000:
            yield contracted()
            held = []
    if held:
        yield contracted()


def connect(links: DataFrame) -> DataFrame:
    """The connected components of links between numbers ``u`` and ``v``: every node but the smallest of its
    component as ``node``, with that smallest one as ``root``.

    Alternates two steps until nothing changes: all larger neighbours of a node, then all smaller ones, are
    tied to its smallest neighbour. Nothing is gathered per node but that minimum. Tasks that make many links
    had best thin them out by ``forest`` themselves: as a step of its own it takes each task a second Python process.
    """
    def tidy(df: DataFrame) -> DataFrame:
        return df.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v").distinct()

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    links = stored(tidy(links), "links")
    before = state(links)
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("w"), F.least("u", "m").alias("m"))
        large = tidy(both.where("v > u").join(least, F.col("u") == F.col("w")).select(F.col("v").alias("u"), F.col("m").alias("v")))
        least = large.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("w"), "m")
        small = large.join(least, F.col("u") == F.col("w")).select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .union(least.select(F.col("w").alias("u"), F.col("m").alias("v")))
        links = stored(tidy(small), "links")
        after = state(links)
        if after == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = after

