"""The corpus operators against brute-force versions, exact round trips and held-out values."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import rows as made
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlake.llm import (chat, contamination, credentials, jobs, near_duplicates, packing, page_text, quality, repeated_lines,
                            repeated_passages, suffixes, token_store, tokens)
from marketlake.llm.automata import Automaton
from marketlake.llm.groups import connect, forest, in_blocks, join_groups
from marketlake.llm.tables import row_key, stored
from marketlake.llm.tokens import WordEncoder, id_width, tokenizer_path

SPACE = r"[^\x20\x09-\x0D]+"
PLAIN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


@pytest.fixture(scope="module")
def documents(spark):
    return made.documents(spark).cache()


@pytest.fixture(scope="module")
def plain(documents):
    return [(r.doc_id, r.text) for r in documents.collect()]


def test_near_duplicates_equal_brute_force(documents, plain):
    sets = []
    for _, text in plain:
        w = re.findall(SPACE, lower(text))
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    root = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = [b if r == a else r for r in root]
    names = {r: min((plain[i][0] for i in range(len(root)) if root[i] == r and plain[i][0] is not None), default=None) for r in root}
    want = Counter((plain[i][0], len(s), names[root[i]] if s else plain[i][0]) for i, s in enumerate(sets))
    got = near_duplicates.near_duplicates(documents).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_a_family_of_near_copies_is_one_component(spark):
    base = made.words(7, 300)
    copies = [" ".join(w if i % 300 != k else "edit" for i, w in enumerate(base)) for k in range(200)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string"))
    assert {r.component_id for r in got.collect()} == {0}


@pytest.mark.parametrize("held", [1, 100])
def test_rows_follow_later_leaders_of_earlier_batches(monkeypatch, held):
    monkeypatch.setattr(near_duplicates, "BUCKET_ROWS", held)
    one, other = 0, 0x1111111111111111  # sketches that agree nowhere
    rows = [(5, 1, one), (5, 2, other), (5, 3, one), (5, 4, other), (5, 5, other), (6, 6, other)]
    batches = [pa.record_batch([pa.array(c) for c in zip(*[(*r, r[2]) for r in rows[i : i + 2]])], names=["table_key", "set_id", "s1", "s2"])
               for i in (0, 2, 4)]
    links = {(u, v) for b in near_duplicates._bucket_links(iter(batches)) for u, v in zip(*(c.to_pylist() for c in b.columns))}
    assert links == {(1, 3), (2, 4), (2, 5)}


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=40))
@settings(max_examples=5, deadline=None)
def test_components_of_random_links(spark, links):
    root = {n: n for pair in links for n in pair}
    for a, b in links:
        x, y = sorted((root[a], root[b]))
        root = {n: x if r == y else r for n, r in root.items()}
    got = {r.node: r.root for r in connect(spark.createDataFrame(links, "u long, v long")).collect()}
    assert got == {n: r for n, r in root.items() if n != r}


def test_rows_joined_with_stored_keys_are_grouped_without_another_shuffle(spark, documents):
    keys = stored(documents.select(row_key().alias("key")), "keys")
    rows = documents.select("text", row_key().alias("key")).join(keys.hint("merge"), "key", "left_semi").dropDuplicates(["key"])
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2


def test_links_are_thinned_out_across_many_small_batches():
    one_link = lambda i: pa.record_batch([pa.array([i]), pa.array([i + 1])], names=["u", "v"])
    empty = one_link(0).slice(0, 0)
    got = list(forest(b for i in range(1_500) for b in (one_link(i), empty)))
    links = [(u, v) for b in got for u, v in zip(*(c.to_pylist() for c in b.columns))]
    assert len(got) == 2
    assert sorted(links) == [*((i, 0) for i in range(1, 1_001)), *((i, 1_000) for i in range(1_001, 1_501))]


def test_members_of_heavy_groups_meet_pairwise(spark):
    rows = in_blocks(spark.range(40).selectExpr("id", "id % 2 AS g", "1 AS weight"), "g", "id", "weight", 6).collect()
    meetings = defaultdict(set)
    for r in rows:
        meetings[r.meeting].add(r.id)
    assert all(any({a, b} <= m for m in meetings.values()) for a in range(40) for b in range(a % 2, a, 2))
    assert max(map(len, meetings.values())) < 20


def test_groups_of_any_size_are_joined(spark):
    """Half of the rows are in one group, some in none; the others' groups are small enough to be joined by key."""
    rows = stored(spark.range(60_000).selectExpr("id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 5 > 0 THEN id DIV 7 END AS g"), "rows")
    groups = rows.where("g % 3 = 0").groupBy("g").agg(F.count("*").alias("n"))
    got = [(r.id, r.g, r.n) for r in join_groups(rows, groups, ["g"]).collect()]
    members = defaultdict(list)
    for i in range(60_000):
        if i % 2 == 0 or i % 5:
            members[i // 7 if i % 2 else 0].append(i)
    assert sorted(got) == sorted((i, g, len(ids)) for g, ids in members.items() if g % 3 == 0 for i in ids)


def test_contamination_equals_brute_force(spark, documents, plain):
    items = [("i1", " ".join(made.words(2, 90)[20:50])), ("i2", "One, TWO three!"), ("i3", None), ("i4", "..."), (None, " ".join(made.words(1, 120)[:13]))]
    benchmark = spark.createDataFrame([*items, items[0]], "item_id string, text string")
    windows, lengths = defaultdict(set), set()
    for name, text in items:
        w = re.findall(PLAIN, lower(text))
        n = min(13, len(w))
        lengths |= {n} - {0}
        for i in range(len(w) - n + 1 if w else 0):
            windows[tuple(w[i : i + n])].add(name or "")
    want = Counter()
    for doc_id, text in plain:
        w, hit, found = re.findall(PLAIN, lower(text)), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        want[doc_id, len(w), len(hit), tuple(sorted(found)), bool(hit) and 20 * len(hit) >= len(w)] += 1
    got = contamination.judge_contamination(documents, benchmark, documents.columns).collect()
    assert Counter((r.document.doc_id, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated) for r in got) == want
    assert sum(r.contaminated for r in got) > 3


def test_quality_measures_equal_brute_force(documents, plain):
    want = Counter()
    for doc_id, text in plain:
        text = text or ""
        w = re.findall(SPACE, text)
        lines = [x for x in text.split("\n") if re.search(SPACE, x)]
        seen = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        inside = {j for i in range(len(w) - 4) if seen[tuple(w[i : i + 5])] > 1 for j in range(i, i + 5)}
        want[doc_id, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside),
             len(w) < 10 or 100 * len(inside) > 20 * len(w)] += 1
    got = quality.judge(documents, ["doc_id"]).collect()
    assert Counter((r.document.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got) == want
    assert all(r.kept <= (not r.base_failed) for r in got)


def test_poor_documents_go_only_on_poor_hosts(spark):
    good, poor = " ".join(made.words(1, 60)), " ".join(w + "#" for w in made.words(2, 60))
    rows = [(i, f"{good} {i}" if i % 10 else poor, "good") for i in range(300)] + [(i, poor if i % 10 else good, "poor") for i in range(300, 600)]
    got = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, source string"), ["doc_id"]).collect()
    assert {r.document.doc_id for r in got if not r.kept} == {i for i in range(300, 600) if i % 10}


def test_host_verdicts_follow_the_corpus(spark):
    """Made-up hosts: a third of the documents of one are poor, where a twentieth is usual. Too few documents decide nothing."""
    good, poor = " ".join(made.words(1, 60)), " ".join(w + "#" for w in made.words(2, 60))
    rows = [(h * 1000 + i, poor if i % (3 if h == 9 else 20) == 0 else f"{good} {i}", f"host{h}") for h in range(10) for i in range(300)]
    rows += [(20_000 + i, good if i else poor, "small") for i in range(3)]
    got = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, source string"), ["doc_id"]).collect()
    assert {r.host for r in got if r.poor_host} == {"host9"}
    assert {r.document.doc_id for r in got if not r.kept} == {9000 + i for i in range(0, 300, 3)}


def test_repeated_passages_equal_brute_force(documents, plain):
    length = 100
    keys = {(i, t) for i, t in plain}  # rows alike in id and text count as one document
    texts = [(t or "").encode() for _, t in keys]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    copies = Counter(plain)
    want = Counter()
    for doc_id, text in plain:
        t = (text or "").encode()
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1 or copies[doc_id, text] > 1:
                gone[i : i + length] = True
        want[doc_id, len(t), np.frombuffer(t, np.uint8)[~gone].tobytes()] += 1
    got = repeated_passages.remove_repeats(documents, ["doc_id", "key"], length).collect()
    assert Counter((r.document.doc_id, r.n_bytes, bytes(r.kept)) for r in got) == want


def test_surroundings_of_a_frequent_passage_stay(spark, monkeypatch):
    """The shared passage is shorter than a string, and its surroundings fill several blocks; only the copied one is a repeat."""
    monkeypatch.setattr(repeated_passages, "SHARD", 2000)
    shared = " ".join(made.words(1, 40)).encode()[:90].decode(errors="ignore")
    texts = [f"{' '.join(made.words(100 + i, 30))} {shared} {' '.join(made.words(200 + i, 30))}" for i in range(60)]
    texts.append("x" + texts[7][20:])
    got = repeated_passages.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ["doc_id"], 100)
    assert {r.document.doc_id: len(r.removed) for r in got.collect()} == {i: int(i in (7, 60)) for i in range(61)}


def test_a_very_frequent_passage_is_shared_by_the_tasks(spark):
    """One made-up line stands 200 times in each document: no task gets all of its places, also when tables are too large to broadcast."""
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    line = " ".join(made.words(1, 20)) + "\n"
    documents = spark.createDataFrame([(i, line * 200) for i in range(40)], "doc_id long, text string").repartition(4)
    try:
        found = repeated_passages.find_repeats(documents, 100).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(threshold, before)
    assert max(r["count"] for r in found) < sum(r["count"] for r in found) / 2


@given(st.lists(st.integers(0, 3), min_size=1, max_size=60))
@settings(max_examples=300, deadline=None)
def test_suffix_array_is_the_sorted_suffixes(numbers):
    text = np.array(numbers, np.uint8)
    assert suffixes.suffix_array(text).tolist() == sorted(range(len(numbers)), key=lambda i: numbers[i:])


def test_repeated_lines_leave_the_first_and_report_places(spark):
    line, short = "this line has more than five words", "short one"
    rows = [(2, f"a b c d e f\n{line}"), (1, f"{line}\n{short}"), (3, f"{short}\nTHIS  line has more than five words\nend of the last text here"), (4, None)]
    got = {r.document.doc_id: r for r in repeated_lines.remove_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"]).collect()}
    assert [got[i].kept_text for i in (1, 2, 3, 4)] == [rows[1][1], "a b c d e f", f"{short}\nend of the last text here", ""]
    assert [tuple(x) for x in got[2].removed] == [(1, 12, len(line))] and [tuple(x) for x in got[3].removed] == [(1, 10, len(line) + 1)]


def test_short_repeated_lines_go_and_blank_ones_stay(spark):
    rows = [(1, "first\n\nAll rights reserved.\n \t"), (2, "second\n\nall  rights reserved.\n \t\nFirst"), (3, "\n")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.document.doc_id: r.kept_text for r in repeated_lines.remove_repeated_lines(documents, ["doc_id"], min_words=1).collect()}
    assert got == {1: rows[0][1], 2: "second\n\n \t", 3: "\n"}


def test_neighbouring_lines_make_a_paragraph(spark, tmp_path):
    """A long repeat goes however it is broken into lines; a short line goes with it, but not by itself."""
    poem = "\n\n".join(" ".join(made.words(70 + i, 7)) for i in range(4))
    heading = poem.split("\n")[0]
    rows = [(1, f"a start\n{poem}"), (2, f"{poem.replace('a', 'A').replace(' ', '  ')}\nan end"), (3, f"{heading}\nother words"), (4, f"{heading}\nmore words")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in jobs.documents_without_repeated_lines(spark, str(tmp_path)).collect()}
    assert [got[i].text for i in (1, 3, 4)] == [rows[0][1], rows[2][1], rows[3][1]]
    assert got[2].text == "\n\n\nan end" and [x.line for x in got[2].removed] == [0, 2, 4, 6]


@pytest.mark.parametrize("min_words", [1, 4, 9])
def test_repeated_paragraphs_equal_brute_force(spark, min_words):
    chance = random.Random(min_words)
    lines = ["one", "two words", "Three  such words", "three such words", "a line of five words", "", " \t", "a line that alone has nine or ten words"]
    texts = {i: "\n".join(chance.choice(lines) if chance.random() < 0.8 else f"own {i} {j}" for j in range(chance.randrange(30))) for i in range(40)}
    split = {i: [" ".join(x.lower().split()) for x in t.split("\n")] for i, t in texts.items()}
    seen, gone = set(), {i: set() for i in texts}
    for i in sorted(texts):
        for start in (j for j, x in enumerate(split[i]) if x):
            for end in range(start, len(split[i])):
                run = tuple(x for x in split[i][start : end + 1] if x)
                if sum(len(x.split()) for x in run) >= min_words:
                    if run in seen:
                        gone[i] |= {j for j in range(start, end + 1) if split[i][j]}
                    seen.add(run)
                    break
    got = repeated_lines.remove_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), ["doc_id"], min_words).collect()
    assert {r.document.doc_id: {x.line for x in r.removed} for r in got} == gone and any(gone.values())
    left = {" ".join(x.lower().split()) for r in got for x in r.kept_text.split("\n")}
    assert left >= {x for lines_ in split.values() for x in lines_ if x}  # no line vanishes from the corpus
    for r in got:
        text = texts[r.document.doc_id]
        assert all(text.split("\n")[x.line] == text[x.start : x.start + x.length] for x in r.removed)


def test_a_passage_within_longer_lines_goes(spark, tmp_path):
    """What surrounds it stays, and so does the earliest copy."""
    passage = " ".join(" ".join(made.words(80 + i, 13)) + "." for i in range(4))
    own = [" ".join(made.words(90 + i, 30)) + "." for i in range(4)]
    rows = [(1, f"{own[0]} {passage} {own[1]}"), (2, f"{own[2]}  {passage.replace('a', 'A')}\t{own[3]}\n{own[0]} edited"), (3, passage)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in jobs.documents_without_repeated_lines(spark, str(tmp_path)).collect()}
    assert got[1].text == rows[0][1] and got[3].text == ""
    assert got[2].text == f"{own[2]}  {own[3]}\nedited"
    places = [(0, len(own[2]) + 2, len(passage) + 1), (1, rows[1][1].index("\n") + 1, len(own[0]) + 1)]
    assert [tuple(x) for x in got[2].removed] == places


@pytest.mark.parametrize("min_words", [1, 5, 12])
def test_repeated_sentences_equal_brute_force(spark, min_words):
    """Of one line each: every run of sentences with enough words that stood before goes, to its last sentence."""
    chance = random.Random(min_words)
    pool = [" ".join(made.words(200 + i, 1 + i % 7)) + chance.choice([".", "!", '?"', "…"]) for i in range(12)]
    texts = []
    for i in range(60):
        at = chance.randrange(8)
        texts.append([f"Own {i}.", *pool[at : at + chance.randrange(6)], f"own words {i} here.", *chance.choices(pool, k=chance.randrange(4))])
    seen, want = set(), []
    for parts in texts:
        gone = set()
        for a in range(len(parts)):
            for b in range(a + 1, len(parts) + 1):
                run = " ".join(parts[a:b]).lower()
                if len(run.split()) >= min_words:
                    if run in seen:
                        gone |= set(range(a, b))
                    seen.add(run)
        want.append(" ".join(x for i, x in enumerate(parts) if i not in gone))
    rows = [(i, " ".join(parts)) for i, parts in enumerate(texts)]
    got = repeated_lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"], min_words).collect()
    assert [r.kept_text.strip() for r in sorted(got, key=lambda r: r.document.doc_id)] == want != [text for _, text in rows]


def test_chats_read_back_exactly(spark):
    """Made-up turns that hold the template's own markers, escapes, nulls, ties and adjacent turns of one role."""
    rows = [(1, 0, "user", "hi <|end|><|turn|>assistant<|text|> no"), (1, 1, "assistant", "<\\|x <\\\\|y \\"), (1, 2, "assistant", "<"),
            (1, 3, None, "|more|>"), (1, 3, None, "|more|>"), (2, None, "assistant", None), (None, 5, "a<|b", "ä€😀")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("pieces", F.lit(1))
    got = {r.conv_id: r for r in chat.format_conversations(turns).withColumn("back", chat.read_turns(F.col("formatted")))
           .withColumn("learned", chat.learned_text(F.col("formatted"), F.col("loss_spans"))).collect()}
    for conv in (1, 2, None):
        assert [tuple(t) for t in got[conv].back] == [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        assert got[conv].learned == "".join(r[3] or "" for r in rows if r[0] == conv and r[2] == "assistant")
    assert got[1].formatted.count("<|turn|>") == 3


def test_tokens_are_stored_and_read_back(documents, plain):
    encoder = WordEncoder(tokenizer_path())
    got = token_store.read_store(token_store.write_store(documents, 1)).collect()
    want = Counter()
    for doc_id, text in plain:
        whole = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        want[doc_id, len(whole), zlib.crc32(np.array(whole, "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == want
    at = 0
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == at
        at += r.n_tokens
    ids = [r.doc_id for r in sorted(got, key=lambda r: r.start) if r.doc_id is not None]
    assert ids == sorted(ids)


def test_texts_encode_together_as_the_tokenizer_does(monkeypatch):
    """Letters that become a letter and a mark, such as the first one, join the punctuation behind them; no other letter does."""
    monkeypatch.setattr(tokens, "PART_BYTES", 100)
    letters = [chr(i) for i in range(0x600) if chr(i).isalpha()]
    texts = ["\u0958! x", None, "", *(f"{a}! B{a}?\n{a}x.  {a}'s," for a in letters), "plain words, plain WORDS."]
    encoder = WordEncoder(tokenizer_path())
    want = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode_all(pa.array(texts), 1)] == want
    assert list(encoder.encode_all(pa.array([], pa.string()), 1)) == []


def test_the_encoder_forgets_words_before_they_fill_a_task():
    encoder, held = WordEncoder(tokenizer_path()), []
    for at in range(0, 400_000, 100_000):
        # Made-up words, all different.
        encoder.encode(" ".join("".join(chr(97 + i // 26**k % 26) for k in range(5)) for i in range(at, at + 100_000)), 1)
        held.append(encoder.held_bytes)
    assert max(held) < 50 << 20


def test_words_encode_as_the_tokenizer_does():
    """Special tokens count only as written; the texts are made up. The small memory forgets words all the time."""
    texts = ["a <|endoftext|> b", "a <|ENDOFTEXT|> b", "<|StartOfText|>, It'S O'Clock. ABC, x.Y,", "Ünder, ÜNDER. İ ǅ İ, İ*** é!!) ß$$$ dogs' wow''s' a= ≠a≠ a_b_", "x" * 5000, ""]
    for most_bytes in (1, 1 << 20):
        encoder = WordEncoder(tokenizer_path(), most_bytes)
        for text in texts * 2:
            whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids + [1]
            assert np.frombuffer(encoder.encode(text, 1), "<u4").tolist() == whole
    assert id_width(tokenizer_path()) == 2 and id_width(tokenizer_path(), 1 << 16) == 4


def test_shard_finds_its_keys_and_turns_others_away():
    keys = sorted(random.Random(1).sample(range(-10**9, 10**9), 5000))
    shard = token_store.Shard(token_store.shard_bytes(keys, [np.array([i % 60_000], "<u2") for i in range(5000)], 2))
    assert sorted(shard.index.slots(np.array(keys)).tolist()) == list(range(5000))
    first, count = shard.find(np.array(keys))
    assert first.tolist() == list(range(5000)) and set(count.tolist()) == {1}
    assert shard.find(np.arange(2 * 10**9, 2 * 10**9 + 5000))[1].sum() <= 1


@given(st.lists(st.integers(1, 50), max_size=80))
@settings(max_examples=100, deadline=None)
def test_first_fit_decreasing_equals_the_plain_search(lengths):
    free, want = [], {}
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = next((b for b, room in enumerate(free) if room >= lengths[item]), len(free))
        free += [50] if at == len(free) else []
        want[item] = (at, 50 - free[at])
        free[at] -= lengths[item]
    assert dict(enumerate(packing.first_fit_decreasing(lengths, 50))) == want


def test_packed_pieces_hold_every_id_once(documents, plain):
    encoder = WordEncoder(tokenizer_path())
    got = packing.pack_documents(documents, 256, with_ids=True).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, texts in {i: [t for j, t in plain if j == i] for i, _ in plain}.items():
        want = Counter((at // 4, whole[at : at + 1024]) for whole in (encoder.encode(t, 2) for t in texts) for at in range(0, len(whole), 1024))
        assert Counter(pieces[doc_id]) == want
    for parts in sequences.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= 256


def test_credentials_and_their_formats(spark):
    """All credentials are made up for the test."""
    chance = random.Random(5)
    key = lambda: "AKIA" + "".join(chance.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567") for _ in range(16))
    code = lambda n: "".join(chance.choice("0123456789abcdef") for _ in range(n))
    rows = [(i, f"é and {key()} or password={code(18)} end") for i in range(80)]
    rows += [(100, f"bare {code(20)} here"), (101, "card 4041894974608795 and Donaudampfschiff2024Kapitaen"), (102, None), (103, 'API-KEY "x" PassWD: abc')]
    got = {r.document.doc_id: r.spans for r in credentials.find_credentials(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"]).collect()}
    assert all([s.kind for s in got[i]] == ["access", "assign"] for i in range(80))
    assert [rows[0][1][s.start : s.end] for s in got[0]] == [rows[0][1][6:26], rows[0][1][30:57]]
    assert [s.kind for s in got[100]] == ["format"] and not got[101] and not got[102] and not got[103]


def test_automaton_accepts_held_out_strings():
    chance = random.Random(6)
    serial = lambda: f"SN{chance.randint(10, 99)}-{chance.randint(1000, 9999)}-{chance.choice('abcdef')}"
    learned = Automaton(serial() for _ in range(400))
    held_out = [learned.score(serial()) for _ in range(200)]
    assert len(learned.edges) < 40 and min(held_out) > max(learned.score(x) for x in ("hello there", "SN12345678901", "2024-05-06"))


def test_masked_text_has_no_credentials(spark):
    rows = spark.createDataFrame([(1, 'x token = "0123456789abcdef0123456789abcdef" y'), (2, "nothing"), (3, None)], "doc_id long, text string")
    got = credentials.find_credentials(rows, ["doc_id", "text"]).select("document.doc_id", credentials.redact(F.col("document.text"), F.col("spans")))
    assert dict(map(tuple, got.collect())) == {1: 'x [credential]" y', 2: "nothing", 3: None}


PAGE = """<!DOCTYPE html><html><head><title>t</title><script>if (a < b) x = "</p>";</script></head><body>
<div class="cookie-notice">We use cookies</div><nav><a href="/">Home {n}</a></nav>
{start}<h1>Title {n}</h1><p>First &amp; <b>bold</b>   text &lt;{n}&gt;<p>Second<br>line&nbsp;here<aside>Read also</aside>
<form><input value=">">Search</form><div class="comments"><p>A reader says {n}</p></div>{end}<footer>&copy; site {n}</footer></body></html>"""


@pytest.mark.parametrize("start, end", [("<article>", "</article>"), ("<main>", "</main>"), ('<div id="content">', "</div>"), ("<div>", "</div>")])
def test_main_text_of_made_up_pages(spark, start, end):
    pages = [(n, f"https://h.example/{n}", PAGE.format(n=n, start=start, end=end)) for n in range(5)]
    pages += [(10, "https://h.example/x", None), (11, None, ""), (12, "https://single.example", pages[0][2])]
    got = {r.page_id: r for r in page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for n, key in [*((n, n) for n in range(5)), (0, 12)]:
        assert got[key].text == f"Title {n}\n\nFirst & bold text <{n}>\n\nSecond line here"
        assert got[key].n_chars == len(got[key].text)
    assert got[10].text == got[11].text == ""


def texts_of_one_host(spark, pages, partitions=3):
    rows = spark.createDataFrame([(n, f"https://h.example/{n}", html) for n, html in enumerate(pages)], "page_id long, url string, html string")
    got = page_text.extract_text(rows.repartition(partitions)).collect()
    return [r.text for r in sorted(got, key=lambda r: r.page_id)]


def test_what_recurs_on_a_hosts_pages_is_not_main_text(spark):
    """Made-up pages whose marks say nothing: only the other pages tell the notice and the list from the text."""
    text = [" ".join(made.words(300 + n, 40)) for n in range(8)]
    page = ('<body><div class="x1"><h1><a href="/{n}">Title {n}</a></h1><div class="x2">Prices include tax</div>{paragraphs}'
            '<div class="x3"><a href="/{n}1">Other {n}</a> <a href="/{n}2">More {n}</a></div></div><div class="x4">Reach us {n}</div></body>')
    pages = [page.format(n=n, paragraphs="".join(f"<p>{t}</p>" for t in text[n : n + 1 + n % 3])) for n in range(6)]
    want = ["\n\n".join([f"Title {n}", *text[n : n + 1 + n % 3]]) for n in range(6)]
    odd = '<body><div class="y">Nothing was found here</div></body>'
    assert texts_of_one_host(spark, [*pages, odd]) == [*want, "Nothing was found here"]
    article = [p.replace('<div class="x1">', "<article>").replace('</div><div class="x4">', '</article><div class="x4">') for p in pages]
    assert texts_of_one_host(spark, article) == want
    assert texts_of_one_host(spark, [pages[1]] * 4) == texts_of_one_host(spark, [pages[1]]) * 4  # copies tell nothing


@pytest.mark.parametrize("partitions", [1, 7, 60])
def test_a_host_has_one_template_however_its_pages_are_dealt(spark, partitions):
    """Made-up pages with a notice that only the other pages tell from the text."""
    text = [" ".join(made.words(500 + n, 30)) for n in range(97)]
    pages = [f'<article><h1>Title</h1><div class="k">Prices include tax</div><p>{t}</p></article>' for t in text]
    assert texts_of_one_host(spark, pages, partitions) == [f"Title\n\n{t}" for t in text]


def test_an_article_stays_whole(spark):
    """Made-up pages: headings that all articles share, one paragraph only, a second article, an article's own header."""
    text = [" ".join(made.words(700 + n, 30)) for n in range(4)]
    shared = [f"<article><h2>Summary</h2><p>{t}</p></article>" for t in text]
    assert texts_of_one_host(spark, shared) == [f"Summary\n\n{t}" for t in text]
    short = [f'<body><div class="z"><h1>About {t.split()[0]}</h1><p>{t}</p></div></body>' for t in text]
    assert texts_of_one_host(spark, short) == [f"About {t.split()[0]}\n\n{t}" for t in text]
    two = [f'<article class="a"><p>{t}</p></article><nav>Menu</nav><article class="b"><p>Then {t}</p></article>' for t in text]
    assert texts_of_one_host(spark, two) == [f"{t}\n\nThen {t}" for t in text]
    headed = [f"<header><h1>The site</h1></header><article><header><nav>Up</nav><h1>On {t.split()[0]}</h1><p>Share</p></header><p>{t}</p></article>" for t in text]
    assert texts_of_one_host(spark, headed) == [f"On {t.split()[0]}\n\n{t}" for t in text]


def test_empty_tables_give_empty_results(spark):
    none = made.empty(spark)
    benchmark = spark.createDataFrame([], "item_id string, text string")
    results = [near_duplicates.near_duplicates(none), contamination.judge_contamination(none, benchmark, ["doc_id"]),
               quality.judge(none, ["doc_id"]), repeated_lines.remove_repeated_lines(none, ["doc_id"]),
               repeated_passages.remove_repeats(none, ["doc_id"]), packing.pack_documents(none), credentials.find_credentials(none, ["doc_id"]),
               token_store.read_store(token_store.write_store(none, 1)),
               chat.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")),
               page_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string"))]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_compares_runs_of_five_words(spark):
    """With one word of 40 changed, the texts share 80 % of their runs of four words, but 76 % of those of five."""
    import corpus_pipeline
    base = [f"w{i}" for i in range(40)]
    rows = spark.createDataFrame([(1, " ".join(base)), (2, " ".join([*base[:20], "other", *base[21:]]))], "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.near_duplicates(rows).collect()} == {1}
    assert {r.doc_id for r in corpus_pipeline.keep_one_copy(spark, rows, "").collect()} == {1, 2}


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    import corpus_pipeline
    made.documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    item = " ".join(made.words(10, 30))
    spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = made.documents(spark)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, str(tmp_path))
        assert rows.columns == made.documents(spark).columns
    texts = made.texts()
    kept = {r.doc_id for r in rows.collect()}
    assert {0, 18, 19, 20} <= kept and not kept & {1, texts.index(item), texts.index("one two three")}
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == kept
