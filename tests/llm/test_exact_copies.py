"""Exact copies against plain comparison of the texts."""

import hashlib
from collections import Counter, defaultdict

import pytest
import rows as made
from pyspark.sql import functions as F

from marketlake.llm import exact_copies


def test_copies_equal_plain_comparison(spark):
    documents = made.documents(spark)
    plain = [(r.doc_id, r.text or "") for r in documents.collect()]
    groups = defaultdict(list)
    for doc_id, text in plain:
        groups[text].append(doc_id)
    largest = {text: max((i for i in ids if i is not None), default=None) for text, ids in groups.items()}
    want = Counter((i, largest[t], len(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in plain)
    got = exact_copies.exact_copies(documents, salts=3).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    stay = Counter(r.text_sha256 for r in got if r.kept)
    assert set(stay.values()) == {1} and len(stay) == len(groups)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_chunks_give_the_text_again_and_meet_after_an_edit(spark):
    text = " ".join(made.words(1, 20_000)) + "\n\U0001f600 ä\r\n" + "x" * 10_000
    rows = spark.createDataFrame([(text,), ("inserted " + text,), ("",), ("short",)], "text string")
    cut = [r[0] for r in rows.select(exact_copies.chunks(F.col("text"))).collect()]
    assert ["".join(c) for c in cut] == [text, "inserted " + text, "", "short"]
    assert len(set(cut[0]) & set(cut[1])) > 0.9 * len(cut[0]) > 20


def test_identifiers_grow_until_they_name_every_chunk(spark):
    store = exact_copies.chunk_store(spark.createDataFrame([(w,) for w in set(made.words(5, 600))], "text string"))
    assert exact_copies.identifier_width(store, (1, 32)) == 32
    with pytest.raises(ValueError):
        exact_copies.identifier_width(store, (1,))


def test_no_documents_give_no_rows(spark):
    assert exact_copies.exact_copies(made.empty(spark)).collect() == []
