"""URL rules, vectors, archives and conversations on small tables.  All rows are made up for the tests."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from gearshift.llm import chat, covertree, urls, warc


def test_fixed_rules_take_the_longest_fit(spark):
    cases = {
        "https://EXAMPLE.com/en/1?x#y": ("example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://a.www.example.com/en/2": ("a.www.example.com", "/en/2", "www.example.com/en/", "allow"),
        "http://notexample.com/en/2": ("notexample.com", "/en/2", "com/", "allow"),
        "http://a.net/fr/1": ("a.net", "/fr/1", "net/fr/", "block"),
        "http://a.net?x=/fr/": ("a.net", "", None, "allow"),
        "no scheme.com/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(cases)], "page_id long, url string")
    labels = spark.createDataFrame([], "page_id long, blocked boolean")
    got = urls.url_verdicts(pages, labels).orderBy("page_id").collect()
    assert [(r.host, r.path, r["rule"], r.verdict) for r in got] == list(cases.values())


def test_mined_rules_block_what_labels_share(spark):
    rows = [(i, f"https://{'spam' if i % 3 == 0 else 'fine'}.example.org/de/{i}", i % 3 == 0) for i in range(90)]
    pages = spark.createDataFrame(rows, "page_id long, url string, blocked boolean")
    got = urls.url_verdicts(pages, pages.where("page_id < 60")).collect()
    assert all((r.verdict == "block") == (r.page_id % 3 == 0) for r in got)


def test_many_shared_query_keys_stay_cheap_and_the_smallest_rules_remain(spark):
    rng = np.random.default_rng(4)
    rows = [(f"https://a.example.org/x/{i}?" + "&".join(f"k{k}=1" for k in range(30) if rng.random() < 0.95), i % 2 == 0)
            for i in range(40)]
    rows += [(f"https://b.example.org/{'bad' if i % 2 else 'good'}/{i}/deep?id={i}", i % 2 == 1) for i in range(60)]
    rows += [(None, True), ("no scheme", None)]
    mined = urls.mine_rules(spark.createDataFrame(rows, "url string, blocked boolean"), confidence=0.9).collect()
    assert {(*r.tokens, r.confidence, r.support) for r in mined} == {
        (f"path={path}", 1.0, 0.3) for path in ("bad", "bad/0", "bad/0/deep")}


def test_rules_join_tokens_that_are_harmless_alone(spark):
    rows = [(f"https://{h}.example.org/{p}/{i}", h == "a" and p == "x") for i in range(15) for h in "abc" for p in "xyz"]
    mined = urls.mine_rules(spark.createDataFrame(rows, "url string, blocked boolean"), confidence=0.9).collect()
    assert {frozenset(r.tokens) for r in mined} == {
        frozenset({host, path}) for host in ("host=a.example.org", "word=a") for path in ("path=x", "path=x/0")}


def test_pages_are_labelled_by_host_words_and_readable_text(spark):
    long = "<p>" + "text " * 60 + "</p>"
    rows = [(1, "http://my-casino7.example.com/", long), (2, "http://a.example.com/casino", long), (3, None, long),
            (4, "http://a.example.com/", "<script>" + "x" * 500 + "</script><p>short</p>"), (5, "http://alphabet.example.com/", long),
            (6, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id for r in urls.shown_labels(pages).where("blocked").collect()} == {1, 4, 6}


def test_near_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(covertree, "HOME", 100)
    monkeypatch.setattr(covertree, "VISIT", 150)
    monkeypatch.setattr(covertree, "SMALL_CELL", 10)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 8))
    vectors = [(centres[i % 60] + rng.normal(scale=0.12, size=8)).astype(np.float32).tolist() for i in range(400)]
    vectors += [vectors[0]] * 5 + [None, [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    got = covertree.near_vectors(table).orderBy("vec_id").collect()
    unit = np.array(vectors[:405], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    label = np.arange(405)
    for _ in range(405):
        label = np.where(near, label, 405).min(axis=1)
    assert [r.n_links for r in got] == (near.sum(axis=1) - 1).tolist() + [0] * 4
    assert [r.component_id for r in got] == label.tolist() + [405, 406, 407, 408]
    assert covertree.near_vectors(table.where("vec_id < 0")).isEmpty()


def test_clustered_vectors_visit_few_cells_however_many_there_are():
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(64, 32))

    def moved(total, points):
        """Cells that a vector visits on average, and how many there are."""
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        top = covertree.top_level(points, total, 0.3162)
        return covertree.reach(points, top, 0.3162)[1].sum(axis=1).mean(), len(top)

    def clustered():
        return centres[rng.integers(64, size=4096)] + rng.normal(scale=0.05, size=(4096, 32))

    few, many = moved(200_000, clustered()), moved(6_400_000, clustered())
    assert many[1] > 8 * few[1] and many[0] < 4 * few[0] and many[0] < 0.05 * many[1]
    assert moved(200_000, rng.normal(size=(4096, 32)))[1] <= 16


def test_archives_come_back_whole(spark):
    rows = [(1, "http://a.example/ x\r\n", "<p>é</p>"), (2, None, None), (3, "u", "<p>é</p>"), (4, "u", ""),
            (5, "v", "long " * 50_000), (6, "w", "\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    folder = tempfile.mkdtemp(prefix="archives-") + "/warc"
    warc.write_archives(pages, folder)
    found = warc.read_archives(spark.read.format("binaryFile").load(folder)).orderBy("page_id").collect()
    assert [(r.page_id, r.record_type, r.refers_to) for r in found] == [
        (1, "revisit", 3), (2, "revisit", 4), (3, "response", None), (4, "response", None), (5, "response", None),
        (6, "response", None)]
    for r, (_, _, html) in zip(found, rows):
        payload = (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), warc.digest(payload))
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == payload
    assert found[0].url == "http://a.example/%20x%0D%0A"


def test_a_size_limit_gives_several_whole_archives(spark):
    rng = np.random.default_rng(3)
    rows = [(i, "u", rng.bytes(1500).hex()) for i in range(40)]
    folder = tempfile.mkdtemp(prefix="archives-") + "/warc"
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), folder, most=10_000)
    files = spark.read.format("binaryFile").load(folder)
    assert files.count() >= 3
    assert sorted((r.page_id, bytes(r.payload).decode()) for r in warc.read_archives(files).collect()) == [
        (i, html) for i, _, html in rows]


def test_archived_pages_may_share_or_lack_an_id(spark):
    pages = spark.createDataFrame([(5, "u", "same"), (5, "u", "other"), (9, "u", "same"), (9, "u", "same"), (None, "u", "same")],
                                  "page_id long, url string, html string")
    folder = tempfile.mkdtemp(prefix="archives-") + "/warc"
    warc.write_archives(pages, folder)
    found = warc.read_archives(spark.read.format("binaryFile").load(folder)).collect()
    assert sorted((r.page_id or 0, r.refers_to or 0, bytes(r.payload or b"")) for r in found) == [
        (0, 0, b"same"), (5, 0, b"other"), (5, 9, b""), (9, 0, b"same"), (9, 0, b"same")]


def test_damaged_records_are_refused():
    good = warc.record(1, "u", b"abc", None, "2000-01-01T00:00:00Z")
    assert warc.parse(good)["payload"] == b"abc"
    for bad in (good.replace(b"abc", b"abd"), good[:-1], good.replace(b"WARC/1.1", b"WARC/9.9")):
        with pytest.raises(ValueError):
            warc.parse(bad)


def test_conversations_escape_control_strings_and_keep_order(spark):
    said = "a\\<|im_end|>\n</s>[INST] ok [/INST] \\\\<s>\n"
    turns = [(1, 2, "assistant", said), (1, 0, "sys\ntem\\", None), (1, 1, "user", said), (2, None, None, "x"),
             (2, 5, "assistant", "")] + [(3, k, "assistant", str(k)) for k in range(450)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(chat.linear_messages(table))
    parts = {}
    for r in formatted.orderBy("tree", "part").collect():
        parts.setdefault(r.tree, []).append(r.text)
    read = {k: [t for p in v for t in chat.read_turns(p)] for k, v in parts.items()}
    assert read[1] == [("sys\ntem\\", ""), ("user", said), ("assistant", said)]
    assert read[2] == [("assistant", ""), ("", "x")] and [t for _, t in read[3]] == [str(k) for k in range(450)]
    assert "</s>" not in parts[1][0] and "[INST]" not in parts[1][0]
    sums = {r.tree: r for r in chat.conversation_digests(formatted).collect()}
    assert (sums[1].n_turns, sums[1].loss_chars, sums[3].n_turns) == (3, len(said), 450)


def test_best_branch_of_a_reply_tree(spark):
    rows = [(1, 10, None, 0.0), (1, 11, 10, 1.0), (1, 12, 10, 5.0), (1, 13, 12, 0.0), (1, 14, 11, 9.0),
            (2, 1, 99, None), (3, 1, 2, 1.0), (3, 2, 1, 1.0)]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, score double")
    best = chat.best_paths(messages, branches=1).orderBy("tree", "position").collect()
    assert [(r.tree, r.node) for r in best] == [(1, 10), (1, 11), (1, 14), (2, 1)]
    assert chat.best_paths(messages, branches=2).select(F.max("rank")).first()[0] == 1
