"""The manifest against a plain tree over all rows, and against rows that were changed."""

import hashlib
from collections import Counter, defaultdict

import pytest
import rows as made
from pyspark.sql import functions as F

from marketlake.llm import manifest


def combine(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """All levels of a tree, the leaves first."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([combine(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def plain_sides(levels, i):
    sides = []
    for level in levels[:-1]:
        first = i - i % 3
        sides.append((level[first:i], level[i + 1 : first + 3]))
        i //= 3
    return sides


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    sizes = {None: 4, "": 1, "a": 28, "b": 2, "é": 10, "z": 9}
    rows = [(s, None if i == 0 else i // 2, combine(str(s), str(i)), combine("new", str(i)) if i % 3 == 1 else combine(str(s), str(i)))
            for s, n in sizes.items() for i in range(n)]
    got = manifest.verify_rows(spark.createDataFrame(rows, "source string, doc_id long, leaf string, seen string")).collect()

    trees = defaultdict(list)
    for source, doc_id, leaf, seen in rows:
        trees[source].append((doc_id is not None, doc_id or 0, leaf, seen))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    lower = {s: plain_tree([r[2] for r in sorted(trees[s])]) for s in names}
    upper = plain_tree([lower[s][-1][0] for s in names])
    want = Counter()
    for at, source in enumerate(names):
        for i, (known, doc_id, leaf, seen) in enumerate(sorted(trees[source])):
            sides = plain_sides(lower[source], i) + plain_sides(upper, at)
            node = seen
            for before, behind in sides:
                node = combine(*before, node, *behind)
            want[doc_id if known else None, leaf, lower[source][-1][0], upper[-1][0],
                 combine(*(d for before, behind in sides for d in before + behind)), node, seen == leaf] += 1
    assert Counter(map(tuple, got)) == want


def test_a_version_shares_all_nodes_but_the_ancestors():
    leaves = [combine(str(i)) for i in range(20)]
    tree = manifest.build(leaves, 3)
    version = manifest.changed(tree, 3, 11, "x")
    assert version == manifest.build([*leaves[:11], "x", *leaves[12:]], 3)
    old, new = tree[1], version[1]
    assert new[0] is old[0] and new[2] is old[2] and new[1] is not old[1]
    assert [a is b for a, b in zip(old[1][1], new[1][1])] == [False if i == 0 else True for i in range(3)]


def test_any_change_of_a_row_shows(spark):
    digest = manifest.row_digest(F.col("doc_id"), F.col("lang"), F.col("text"))
    documents = made.documents(spark).where("doc_id IS NOT NULL")
    rows = documents.select("source", "doc_id", digest.alias("leaf"), F.when(F.col("doc_id") % 4 == 0, manifest.row_digest(
        F.col("doc_id"), F.col("text"), F.col("lang"))).otherwise(digest).alias("seen"))
    changed = {r.doc_id for r in documents.collect() if r.doc_id % 4 == 0 and r.lang != r.text}
    assert {r.doc_id for r in manifest.verify_rows(rows).collect() if not r.verified} == changed


def test_null_differs_from_a_dash_and_no_rows_give_none(spark):
    pairs = spark.createDataFrame([(None, "-"), ("-", None), ("a", "b"), ("ab", "")], "a string, b string")
    assert pairs.select(manifest.row_digest(F.col("a"), F.col("b"))).distinct().count() == 4
    none = spark.createDataFrame([], "source string, doc_id long, leaf string, seen string")
    assert manifest.verify_rows(none).collect() == []
