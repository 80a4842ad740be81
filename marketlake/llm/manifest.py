"""A manifest of a dataset: a hash tree over all rows, whose root tells whether any row was changed.

The rows of each source form a tree of their own, in the order of their ids; the sources' roots form the tree on top.
Three neighbours at a time are hashed into one node. Seven such levels make a block, which one task builds. Blocks
are aligned, so the blocks above are built from their results in the same way, and no task sees a whole tree.

A changed row gets a version of its block's tree that shares all untouched nodes and copies only the row's ancestors.
The version goes on through the nodes above, whose other children are known from the original.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.groups import runs
from marketlake.llm.tables import stored

FAN = 3
LEVELS = 7  # in a block
Node = tuple[str, tuple]  # a digest, and the nodes below


def combine(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def height(leaves: int) -> int:
    """How many levels stand above so many leaves."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FAN), levels + 1
    return levels


def _parent(nodes: list[Node]) -> Node:
    return combine(*(digest for digest, _ in nodes)), tuple(nodes)


def build(digests: list[str], levels: int) -> Node:
    """The tree over some leaves. A node without neighbours is hashed alone."""
    nodes: list[Node] = [(digest, ()) for digest in digests]
    for _ in range(levels):
        nodes = [_parent(nodes[i : i + FAN]) for i in range(0, len(nodes), FAN)]
    return nodes[0]


def changed(tree: Node, levels: int, leaf: int, digest: str) -> Node:
    """The version of a tree in which one leaf differs. It shares all nodes but the leaf's ancestors."""
    if not levels:
        return digest, ()
    child, leaf = divmod(leaf, FAN ** (levels - 1))
    below = tree[1]
    return _parent([*below[:child], changed(below[child], levels - 1, leaf, digest), *below[child + 1 :]])


def siblings(tree: Node, levels: int, leaf: int) -> list[str]:
    """From the leaf up, the digests that are hashed before and behind its ancestor on each level, parted by a colon."""
    found = []
    for level in reversed(range(levels)):
        child, leaf = divmod(leaf, FAN**level)
        digests = [digest for digest, _ in tree[1]]
        found.append("".join(digests[:child]) + ":" + "".join(digests[child + 1 :]))
        tree = tree[1][child]
    return found[::-1]


def field(value: Column) -> Column:
    """A value as it enters a row's digest: its length in bytes and its text, so that no two rows read alike."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    return F.sha2(F.concat(*map(field, values)), 256)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """The rows with their ``position`` in their ``tree`` by some columns, from 0 without gaps, and the tree's ``size``.

    Rows are sorted in ranges. Positions follow from the number of rows that each range has of each tree.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = stored(ranged.withColumn("place", F.monotonically_increasing_id()), "ranges") \
        .withColumn("range", F.shiftright("place", 33))
    tree = Window.partitionBy("tree")
    ranges = ranged.groupBy("tree", "range").agg(F.count("*").alias("rows"), F.min("place").alias("first")).select(
        "tree", "range", "first", F.sum("rows").over(tree).alias("size"),
        (F.sum("rows").over(tree.orderBy("range")) - F.col("rows")).alias("before"))
    return ranged.join(ranges, ["tree", "range"]).select(
        *rows.columns, (F.col("before") + F.col("place") - F.col("first")).alias("position"), "size")


def _by_block(nodes: DataFrame, *order: str) -> DataFrame:
    """The nodes with ``block``, which is never null and names the block of a tree; each block in order in one task."""
    return nodes.withColumn("block", F.concat_ws(":", F.floor(F.col("position") / FAN**LEVELS).cast("string"), "tree")) \
        .repartition("block").sortWithinPartitions("block", *order)


def _tops(nodes: DataFrame) -> DataFrame:
    """The digest on top of each block of nodes (``tree``, ``position``, ``size``, ``digest``), as nodes of the next block."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches, "block"):
            first = block.slice(0, 1).to_pylist()[0]
            levels = height(min(first["size"], FAN**LEVELS))
            yield pa.RecordBatch.from_pylist([{
                "tree": first["tree"], "position": first["position"] // FAN**LEVELS, "size": -(-first["size"] // FAN**LEVELS),
                "digest": build(block.column("digest").to_pylist(), levels)[0]}])

    nodes = nodes.select("tree", "position", "size", "digest")
    return stored(_by_block(nodes, "position").mapInArrow(hashed, "tree string, position bigint, size bigint, digest string"), "tops")


def _ways_up(nodes: DataFrame) -> DataFrame:
    """For each node its tree's ``root`` and the ``siblings`` on the way there, from few enough nodes to write that down."""
    if nodes.where("size > 1").isEmpty():
        return nodes.select("tree", "position", F.col("digest").alias("root"), F.expr("CAST(array() AS array<string>)").alias("siblings"))

    def inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches, "block"):
            digests, sizes = block.column("digest").to_pylist(), block.column("size")
            levels = height(min(sizes[0].as_py(), FAN**LEVELS))
            tree = build(digests, levels)
            yield from pa.table({
                "tree": block.column("tree"), "position": block.column("position"),
                "inner": pa.array([siblings(tree, levels, i) for i in range(len(digests))], pa.list_(pa.string()))}).to_batches()

    within = _by_block(nodes, "position").mapInArrow(inside, "tree string, position bigint, inner array<string>")
    above = _ways_up(_tops(nodes)).select("tree", F.col("position").alias("top"), "root", "siblings")
    return within.withColumn("top", F.floor(F.col("position") / FAN**LEVELS)).join(above, ["tree", "top"]) \
        .select("tree", "position", "root", F.concat("inner", "siblings").alias("siblings"))


def verify_rows(rows: DataFrame) -> DataFrame:
    """Builds the manifest of some rows and checks a second state of each against it.

    Takes ``source``, ``doc_id``, ``leaf`` (the row's digest) and ``seen`` (the digest of the row as found now). Returns
    ``doc_id``, ``leaf``, ``subroot`` of its source, ``root``, ``proof_sha256`` (digest of all siblings on the way up),
    ``folded_root`` (the root that follows from ``seen`` and those siblings) and ``verified``. Null sources form a tree
    that comes first; null ids come first in their tree; rows with equal ids are ordered by their digest. No rows give none.
    """
    tree = F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("/"), "source"))
    leaves = stored(numbered(rows.select(tree.alias("tree"), "doc_id", "leaf", "seen"), "doc_id", "leaf"), "leaves")
    blocks = stored(_ways_up(_tops(leaves.withColumnRenamed("leaf", "digest"))), "blocks")
    subroots = blocks.where("position = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest"))
    subroots = numbered(subroots, "name")
    top = _ways_up(subroots).drop("tree").join(subroots.select("position", "name"), "position")
    above = blocks.withColumnRenamed("root", "subroot").join(
        top.select(F.col("name").alias("tree"), "root", F.col("siblings").alias("last")), "tree") \
        .select("tree", (F.col("position") * FAN**LEVELS).alias("position"), "subroot", "root", F.concat("siblings", "last").alias("siblings"))

    def folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(batches, "block"):
            up = block.slice(0, 1).to_pylist()[0]  # what stands above this block
            ids, block = block.column("doc_id").slice(1), block.slice(1)
            leaves, levels = block.column("leaf").to_pylist(), height(min(block.column("size")[0].as_py(), FAN**LEVELS))
            tree = build(leaves, levels)
            sides = [side.split(":") for side in up["siblings"]]
            proofs, roots = [], []
            for i, seen in enumerate(block.column("seen").to_pylist()):
                proofs.append(combine("".join(siblings(tree, levels, i) + up["siblings"]).replace(":", "")))
                node = changed(tree, levels, i, seen)[0]
                for before, behind in sides:
                    node = combine(before, node, behind)
                roots.append(node)
            yield from pa.table({
                "doc_id": ids, "leaf": block.column("leaf"), "subroot": [up["subroot"]] * len(leaves), "root": [up["root"]] * len(leaves),
                "proof_sha256": proofs, "folded_root": roots, "verified": [root == up["root"] for root in roots]}).to_batches()

    schema = leaves.select("doc_id", "leaf", *(F.lit("").alias(n) for n in ("subroot", "root", "proof_sha256", "folded_root")),
                           F.lit(True).alias("verified")).schema
    both = leaves.unionByName(above, allowMissingColumns=True)
    return _by_block(both, "position", F.col("leaf").isNotNull()).mapInArrow(folded, schema)
