"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its shingles, the runs of a few words in it. Two small collections of partial keys, each made of two
minhashes, are combined pairwise into table keys: 32 minhashes serve 64 tables, where separate keys would take
256. Within a table's bucket each document is compared, by a small sketch, with a few leaders, never with all
others; what looks roughly alike forms a neighbourhood. Inside a neighbourhood links are then confirmed on the full sets, by a search that visits each document once and compares it only
with those not reached yet.

A pair at the threshold of 80 % is missed by all 64 tables with a probability of 0.06 %; the closer a pair,
the rarer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from marketlake.llm.groups import connect, forest, in_blocks, runs
from marketlake.llm.tables import row_key, stored

PERCENT = 80
PARTS = 8  # partial keys in each of the two collections
HASHES = 4 * PARTS
BLOCK_SHINGLES = 3_000_000
BUCKET_ROWS = 500_000

_random = np.random.default_rng(20)
_FLIPS = _random.integers(0, 2**63, HASHES, np.uint64)[:, None]
_FACTORS = (_random.integers(0, 2**63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1))[:, None]
_PLACE = np.uint64(0xD6E8FEB86659FD93)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def shingle_set(text: bytes, known: dict[bytes, int], length: int) -> np.ndarray:
    """Sorted distinct hashes of the shingles of ``length`` words of UTF-8 text: A-Z lower-cased, words between ASCII white space.

    Fewer words than a shingle count as one shingle; no words give an empty set.
    """
    words = text.lower().split()  # for bytes, both concern ASCII only
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = min(length, len(words))
    joined = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        joined *= _PLACE
        joined += hashes[i : i + len(joined)]
    joined = (joined ^ (joined >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return np.unique(joined ^ (joined >> np.uint64(29)))


def minhashes(shingles: np.ndarray) -> np.ndarray:
    lowest = np.full(HASHES, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 4096):
        np.minimum(lowest, ((shingles[at : at + 4096] ^ _FLIPS) * _FACTORS).min(axis=1), out=lowest)
    return lowest


def _sign(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    known = _WordHashes()
    for batch in batches:
        texts = batch.column("body").cast(pa.binary())
        sizes, names, parts, sketches = [], [], [], []
        for text in texts:
            shingles = shingle_set(text.as_py() or b"", known, shingle)
            sizes.append(len(shingles))
            names.append(xxhash.xxh3_64_intdigest(shingles.tobytes()))
            lowest = minhashes(shingles)
            pairs = lowest.reshape(-1, 2)
            parts.append((pairs[:, 0] * np.uint64(3) ^ pairs[:, 1]) + np.arange(2 * PARTS, dtype=np.uint64))
            # Four bits of each minhash, taken from the middle, where they are evenly spread.
            nibbles = ((lowest >> np.uint64(23)) & np.uint64(15)).reshape(2, 16) << (np.arange(16, dtype=np.uint64) * np.uint64(4))
            sketches.append(np.bitwise_or.reduce(nibbles, axis=1))
        parts, sketches = np.array(parts).view(np.int64), np.array(sketches).view(np.int64)
        as_list = lambda a: pa.FixedSizeListArray.from_arrays(pa.array(a.ravel()), a.shape[1]).cast(pa.list_(pa.int64()))
        yield pa.record_batch([
            batch.column("key"), batch.column("doc_id"), pa.array(sizes, pa.int64()),
            pa.array(np.array(names, np.uint64).view(np.int64)), as_list(parts[:, :PARTS]), as_list(parts[:, PARTS:]),
            pa.array(sketches[:, 0]), pa.array(sketches[:, 1]),
        ], names=["key", "doc_id", "n_shingles", "set_id", "left", "right", "s1", "s2"])


def _alike(s: np.ndarray, t: np.ndarray) -> np.ndarray:
    """How many of 16 nibbles agree."""
    x = s ^ t
    x |= x >> np.uint64(2)
    x |= x >> np.uint64(1)
    return 16 - np.bitwise_count(x & np.uint64(0x1111111111111111)).astype(int)


def _leader_links(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between the rows of each bucket and its leaders, and the leaders of the last bucket."""
    last = rows[0, -1]
    open_ = np.ones(rows.shape[1], bool)
    links, leading = [np.zeros((2, 0), np.int64)], []
    while rows.shape[1]:
        starts = np.r_[True, rows[0, 1:] != rows[0, :-1]]
        place = np.where(open_, np.arange(len(open_)), len(open_))
        lead = np.minimum.reduceat(place, np.flatnonzero(starts))[np.cumsum(starts) - 1]
        going = lead < len(open_)
        if not going.all():
            rows, open_ = rows[:, going], open_[going]
            continue
        leaders = rows[:, lead]
        if rows[0, -1] == last:
            leading.append(leaders[:, -1])
        near = _alike(rows[2].view(np.uint64), leaders[2].view(np.uint64)) \
            + _alike(rows[3].view(np.uint64), leaders[3].view(np.uint64)) >= 16
        links.append(np.stack([leaders[1, near], rows[1, near]]))
        open_ &= ~near  # a leader is like itself
    return np.unique(np.hstack(links), axis=1), np.stack(leading, axis=1)


def _bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links the rows of each bucket to all its leaders with which half of their sketches agree.

    The first row leads; as long as rows are left that no leader is like, the first of them leads too. In order
    of ``set_id``, alike buckets have the same leaders, so a large group gives few different links. A bucket is
    held until it ends; of one with more than ``BUCKET_ROWS`` only the leaders are held on.
    """
    def as_batch(links: np.ndarray) -> pa.RecordBatch:
        u, v = links[:, links[0] != links[1]]
        return pa.record_batch([pa.array(u), pa.array(v)], names=["u", "v"])

    held = np.zeros((4, 0), np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        held = np.hstack([held, np.stack([batch.column(c).to_numpy() for c in ("table_key", "set_id", "s1", "s2")])])
        ended = np.searchsorted(held[0], held[0, -1])
        if ended:
            yield as_batch(_leader_links(held[:, :ended])[0])
            held = held[:, ended:]
        if held.shape[1] > BUCKET_ROWS:
            links, held = _leader_links(held)
            yield as_batch(links)
    if held.shape[1]:
        yield as_batch(_leader_links(held)[0])


def linked(sets: list[np.ndarray], percent: int = PERCENT) -> list[int]:
    """For each set the first one of its component, where sets that share ``percent`` of their union are linked."""
    sizes = np.array([len(s) for s in sets])
    _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    parts = np.split(numbers, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(numbers), bool)
    root = np.full(len(sets), -1)
    left, owners = numbers, np.repeat(np.arange(len(sets)), sizes)  # of sets not reached, and a few more
    for seed in range(len(sets)):
        if root[seed] >= 0:
            continue
        root[seed], queue = seed, [seed]
        while queue:
            one = queue.pop()
            marked[parts[one]] = True
            shared = np.bincount(owners[marked[left]], minlength=len(sets))
            marked[parts[one]] = False
            found = np.flatnonzero((100 * shared >= percent * (sizes + sizes[one] - shared)) & (root < 0))
            root[found] = seed
            queue += found.tolist()
            if len(found) > 10 or one % 32 == 0:
                still = root[owners] < 0
                left, owners = left[still], owners[still]
    return root.tolist()


def _confirm(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    known = _WordHashes()
    for table in runs(batches, "meeting"):
        ids = table.column("set_id").to_numpy()
        root = linked([shingle_set(t.as_py(), known, shingle) for t in table.column("body").cast(pa.binary())])
        tied = np.flatnonzero(ids != ids[root])
        yield pa.record_batch([pa.array(ids[tied]), pa.array(ids[np.array(root)[tied]])], names=["u", "v"])


def near_duplicates(documents: DataFrame, shingle: int = 4) -> DataFrame:
    """One row per document: its ``key`` (see ``row_key``), ``doc_id``, ``n_shingles``, ``component_id``, the
    smallest ``doc_id`` that links lead to, ``kept``: whether that is its own, and ``chosen``: whether its key is
    the one to keep of the component, also where ids are missing or repeated. A shingle has ``shingle`` words.

    Documents without words are linked with nothing. A missing ``doc_id`` never names a component unless all
    its documents lack one. Rows that repeat an id are all kept if that id names the component. An empty
    table gives an empty result.
    """
    texts = documents.select(row_key().alias("key"), F.col("doc_id").cast("long"),
                             F.coalesce(F.col("text").cast("string"), F.lit("")).alias("body"))
    schema = StructType(texts.schema.fields[:2])
    for name in ("n_shingles", "set_id", "left", "right", "s1", "s2"):
        schema.add(name, ArrayType(LongType()) if name in ("left", "right") else LongType())
    signed = stored(texts.mapInArrow(lambda batches: _sign(batches, shingle), schema), "signatures")

    # Exact copies share a set; one document stands for it. Those that share no partial key have no near copy.
    sets = stored(
        signed.where("n_shingles > 0").groupBy("set_id").agg(
            F.min(F.struct("key", "n_shingles", "left", "right", "s1", "s2")).alias("one")).select("set_id", "one.*"), "sets")
    halves = sets.select("set_id", F.explode_outer("left").alias("part"))
    common = halves.groupBy("part").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b")).where("a < b").select("part")
    near = sets.join(halves.join(common, "part").select("set_id").distinct(), "set_id", "left_semi")
    tables = near.select("set_id", "s1", "s2", F.explode_outer(F.flatten(F.transform(
        "left", lambda a: F.transform("right", lambda b: F.xxhash64(a, b))))).alias("table_key"))
    # Ranges with a second key cut a very large bucket into several tasks.
    rough = tables.repartitionByRange("table_key", "set_id").sortWithinPartitions("table_key", "set_id") \
        .mapInArrow(lambda batches: forest(_bucket_links(batches)), "u bigint, v bigint")
    rough = connect(rough)

    hoods = rough.union(rough.select(F.col("root").alias("node"), "root").distinct()) \
        .join(sets.select(F.col("set_id").alias("node"), "key", "n_shingles"), "node")
    members = in_blocks(hoods.withColumnRenamed("node", "set_id"), "root", "set_id", "n_shingles", BLOCK_SHINGLES)
    bodies = texts.select("key", "body").join(hoods.select("key"), "key", "left_semi").dropDuplicates(["key"])
    links = members.select("key", "set_id", "meeting").join(bodies, "key").select("set_id", "meeting", "body") \
        .repartition("meeting").sortWithinPartitions("meeting", "set_id") \
        .mapInArrow(lambda batches: forest(_confirm(batches, shingle)), "u bigint, v bigint")
    components = connect(links)

    rows = signed.select("key", "doc_id", "n_shingles", "set_id").join(components, F.col("set_id") == F.col("node"), "left")
    # A document without words is a group of its own.
    rows = rows.select("key", "doc_id", "n_shingles", F.coalesce("root", "set_id").alias("class"))
    names = rows.where("n_shingles > 0").groupBy("class").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")).alias("first"))
    wordless = F.col("n_shingles") == 0
    component = F.when(wordless, F.col("doc_id")).otherwise(F.col("first.doc_id"))
    return rows.join(names, "class", "left").select(
        "key", "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"),
        (wordless | (F.col("key") == F.col("first.key"))).alias("chosen"))
