"""Document operators on small tables, against plain versions of the same rules.

All texts, credentials and insults here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from gearshift.llm import language, neardup, packing, phrases, secrets, text, toxicity
from gearshift.llm.components import connected_components
from gearshift.llm.sampling import hashed_rows
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, found string, size int"
ODD = [None, "", " \n\t ", "!!! ...", "one", "é", "İstanbul ÉCOLE école", "a b", "x" * 30_000]


def documents(spark, texts):
    """Documents with extra columns whose names operators use inside."""
    return spark.createDataFrame([(i, t, "kept", 1) for i, t in enumerate(texts)], DOCS)


def prose(seed, n, words=200):
    rng = random.Random(seed)
    return [f"w{rng.randrange(words)}" for _ in range(n)]


def lowered(value):
    return re.sub("[A-Z]", lambda m: m[0].lower(), value or "")


def test_words_and_hashes_match_plain_splitting():
    texts = ["Ab ab AB", None, "", "  x  ", "é É", "a\tb"]
    data, offsets = text.text_bytes(pa.array(texts))
    starts, ends, first = text.find_words(data, offsets, text.NOT_SPACE)
    words = [bytes(data[a:b]).decode() for a, b in zip(starts, ends)]
    assert words == [w for t in texts for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
    assert np.diff(first).tolist() == [3, 0, 0, 1, 2, 2]
    hashes = text.hash_words(data, starts, ends)
    assert hashes[0] == hashes[1] == hashes[2] and len(set(hashes.tolist())) == 6


def test_components_of_a_chain_a_star_and_a_pair(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (None, 3), (900, 800)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)} | {800: 800, 900: 800}
    assert got == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def similar_groups(texts, size, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", lowered(t))
        sets.append({tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return root, [len(s) for s in sets]


def test_near_duplicates_match_all_pairs(spark):
    texts = list(ODD) + ["one two three", "ONE two  three", "one two three four"]
    for seed in range(6):
        base = prose(seed, 60)
        for k in (0, 1, 2, 4, 30):
            copy = list(base)
            for at in range(k):
                copy[(at * 13) % 60] = f"new{k}-{at}"
            texts.append(" ".join(copy))
    got = sorted(neardup.near_duplicates(documents(spark, texts), shingle=4).collect())
    groups, sizes = similar_groups(texts, 4, 80)
    assert [(r.doc_id, r.component_id, r.n_shingles, r.kept) for r in got] == [
        (i, g, n, i == g) for i, (g, n) in enumerate(zip(groups, sizes))]


def test_one_large_group_of_near_copies_stays_one_group(spark):
    base = prose(1, 300)
    texts = []
    for k in range(300):
        copy = list(base)
        copy[k] = f"new{k}"
        texts.append(" ".join(copy))
    got = neardup.near_duplicates(documents(spark, texts + texts[:50]), shingle=5).collect()
    assert len(got) == 350 and {r.component_id for r in got} == {0}


def edited_copies(base, count, changes):
    """Copies of a text, each with other words changed, so far apart that every change costs five runs."""
    rng, texts = random.Random(11), []
    for k in range(count):
        copy = list(base)
        for slot in rng.sample(range(len(base) // 6), changes):
            copy[slot * 6 + 3] = f"new{k}-{slot}"
        texts.append(" ".join(copy))
    return texts


def test_copies_that_are_similar_only_to_their_original_join_it(spark):
    base = prose(2, 200, 5_000)
    texts = edited_copies(base, 300, 4)
    texts.insert(150, " ".join(base))
    got = neardup.near_duplicates(documents(spark, texts), shingle=5).collect()
    assert len(got) == 301 and {r.component_id for r in got} == {0}


def test_pairs_inside_a_large_family_on_one_template_are_found(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK_SETS", 20)
    family = edited_copies(prose(4, 200, 5_000), 150, 6)
    texts = family + [f"{t} end" for t in family]
    got = neardup.near_duplicates(documents(spark, texts), shingle=5).collect()
    assert {r.doc_id: r.component_id for r in got} == {k: k % 150 for k in range(300)}


def test_contamination_matches_every_window(spark):
    items = [" ".join(prose(k, n, 40)) for k, n in enumerate((30, 12, 10, 4, 1, 0))] + [" ".join(prose(0, 30, 40)), None]
    clean = [" ".join(prose(100 + k, 80, 40)) for k in range(10)]
    texts = list(ODD) + clean + [
        f"{clean[0]}, {items[0].upper()}! {clean[1]} {items[1]}", items[2] + " " + items[2], items[3],
        " ".join(items[0].split()[5:15]), " ".join(items[0].split()[5:14]), clean[3].replace(" ", "-")]
    table = spark.createDataFrame([(k, t) for k, t in enumerate(items)], "item_id long, text string")
    got = {r.doc_id: r for r in phrases.contamination(documents(spark, texts), table).collect()}
    find = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    for i, t in enumerate(texts):
        words, hit, found = find(lowered(t)), set(), set()
        for item, value in enumerate(items):
            w = find(lowered(value))
            n = min(10, len(w))
            windows = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if n else set()
            for k in range(len(words) - n + 1 if n else 0):
                if tuple(words[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    found.add(str(item))
        names = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert (got[i].n_words, got[i].n_hit, got[i].n_items, got[i].items_sha256, got[i].contaminated) == (
            len(words), len(hit), len(found), names, bool(hit)), (i, t)


def test_many_search_terms_are_joined_without_word_lists(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b c d e"), (1, "a b c d e"), (None, "x c d"), (2, None), (3, "c c")], "doc_id long, text string")
    terms = spark.createDataFrame([("c",), ("e",)], "word string")
    few = sorted(tuple(r) for r in phrases.build_index(docs, terms).fillna(0).collect())
    monkeypatch.setattr(phrases, "BROADCAST_TERMS", 0)
    index = phrases.build_index(docs, terms)
    assert sorted(tuple(r) for r in index.fillna(0).collect()) == few and len(few) == 7
    plan = index._jdf.queryExecution().optimizedPlan().toString()
    semi = plan[plan.index("LeftSemi"):]
    assert "position" in semi and "tokens" not in semi.split("Relation")[0].split("Generate")[0]


def test_secrets_are_scanned_once_and_masked(spark):
    key = "AKIA" + "ABCD1234" * 2
    texts = [f"é token = 'abcdef-123' {key}", f"é token = 'abcdef-123' {key}", "password: short", None,
             "secret: token: abcdefgh", "f" * 24 + "g" + "a" * 23, "paſsword=abcdefgh", "API_KEY=abcdef"]
    docs = documents(spark, texts)
    found, ledger = secrets.secrets_by_document(docs)
    spans = {r.doc_id: r.s for r in found.select("doc_id", secrets.listed(F.col("findings")).alias("s")).collect()}
    assert spans == {0: "assign:2:21,access:23:43", 1: "assign:2:21,access:23:43", 2: "", 3: "", 4: "",
                     5: "hex:0:24", 6: "", 7: "assign:0:14"}
    assert ledger.count() == 7
    again, new = secrets.secrets_by_document(docs.union(documents(spark, texts + ["fresh"]).where("doc_id = 8")), ledger)
    assert new.count() == 1 and again.count() == 9
    # Rows may repeat an id with the same text or another one, or lack an id.
    repeats = spark.createDataFrame([(1, texts[0]), (1, texts[0]), (1, "a" * 24), (None, texts[7]), (None, texts[7])],
                                    "doc_id long, text string")
    several, once = secrets.secrets_by_document(repeats)
    assert sorted(r.s for r in several.select(secrets.listed(F.col("findings")).alias("s")).collect()) == sorted(
        [spans[0], spans[0], "hex:0:24", spans[7], spans[7]])
    assert once.count() == 3
    both = docs.join(found, "doc_id").select("doc_id", secrets.masked(F.col("text"), F.col("findings")).alias("t"))
    masked = {r.doc_id: r.t for r in both.collect()}
    assert masked[0] == "é [secret]' [secret]" and masked[2] == "password: short" and masked[3] is None


def test_a_second_run_scans_only_new_texts(spark, tmp_path):
    """The credentials are made up."""
    path = str(tmp_path / "ledger")
    first = spark.createDataFrame([(1, "token=abcdefgh"), (2, "token=abcdefgh"), (3, None)], "doc_id long, text string")
    more = first.unionByName(spark.createDataFrame([(4, "password: 12345678")], first.schema))
    for docs, entries in ((first, 2), (first, 2), (more, 3)):
        found = {r.doc_id: len(r.findings) for r in secrets.secrets_with_ledger(docs, path).collect()}
        assert found == {r.doc_id: int(r.doc_id != 3) for r in docs.collect()}
        assert spark.read.parquet(path).count() == entries


def test_bucket_bounds_waste_least():
    lengths, counts = np.array([1, 2, 5, 9, 10]), np.array([5, 1, 4, 2, 1])

    def waste(bounds):
        return sum(n * (min(b for b in bounds if b >= k) - k) for k, n in zip(lengths, counts))

    got = packing.bucket_bounds(lengths, counts, lengths * counts, 3)
    assert waste(got) == min(waste([a, b, 10]) for a in lengths for b in lengths)


def test_batches_keep_every_document_and_the_budget(spark):
    texts = list(ODD) + ["y" * n for n in range(1, 400, 7)]
    got = packing.pack(documents(spark, texts), packing.byte_tokens(F.col("text")), budget=1000, buckets=4).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    batches = {}
    for r in got:
        assert r.n_tokens == len((texts[r.doc_id] or "").encode()) + 1 <= r.padded_length
        batches.setdefault(r.batch, []).append(r)
    for rows in batches.values():
        assert len(rows) == 1 or sum(r.padded_length for r in rows) <= 1000
        assert sorted(r.place for r in rows) == list(range(len(rows)))
    assert packing.pack(documents(spark, []), packing.byte_tokens(F.col("text"))).isEmpty()


def test_toxic_words_are_learned_and_located(spark):
    rng = random.Random(3)
    texts, toxic = [], []
    for k in range(400):
        words = prose(k, 40, 3000)
        if k % 4 == 0:
            words[rng.randrange(40)] = rng.choice(["grumblefoe", "snarlbag"])
            words[rng.randrange(40)] = rng.choice(["grumblefoe", "Snarlbag,"])
        texts.append(" ".join(words))
        toxic.append(k % 4 == 0)
    docs = documents(spark, texts + ODD + ["é a snarlbag, b"])
    labels = spark.createDataFrame([(k, int(t)) for k, t in enumerate(toxic) if k < 300], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    rows = {r.doc_id: r.t for r in docs.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("t")).collect()}
    assert all((rows[k].score >= 0.5) == t for k, t in enumerate(toxic))
    assert all(rows[400 + k].score < 0.5 and not rows[400 + k].spans for k in range(len(ODD)))
    assert [(s.start, s.end) for s in rows[400 + len(ODD)].spans] == [(4, 12)]
    nothing = toxicity.train(docs, labels.where("toxic = 0"))
    assert docs.select(toxicity.toxicity(F.col("text"), nothing)["score"].alias("s")).where("s >= 0.5").isEmpty()


def test_chain_marginals_match_enumeration():
    rng = np.random.default_rng(0)
    score, chain = rng.normal(size=7).astype(np.float32), np.array([-0.5, 0.4, -0.3, 0.8])
    total, toxic = 0.0, np.zeros(7)
    step = {(0, 0): 0.0, (0, 1): 0.4, (1, 0): -0.3, (1, 1): 0.8}
    for states in np.ndindex(*[2] * 7):
        weight = np.exp(sum(s * (x - 0.5) for s, x in zip(states, score)) + sum(step[p] for p in zip(states, states[1:])))
        total, toxic = total + weight, toxic + weight * np.array(states)
    assert toxicity._marginals(score, np.array([0, 7]), chain) == pytest.approx(toxic / total, abs=1e-5)


def test_marginals_of_long_texts_are_those_of_uncut_chains(monkeypatch):
    rng = np.random.default_rng(8)
    sizes = [200, 0, 1, 64, 65, 700]
    first, score = np.append(0, np.cumsum(sizes)), rng.normal(scale=2, size=sum(sizes)).astype(np.float32)
    chain = np.array([-0.5, -1.0, -0.7, 1.5])
    cut = toxicity._marginals(score, first, chain)
    monkeypatch.setattr(toxicity, "CHAIN", 1000)
    assert np.allclose(cut, toxicity._marginals(score, first, chain), atol=1e-4)


def test_without_labels_nothing_is_toxic(spark):
    docs = documents(spark, ["some text", None, ""])
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r.score < 0.5 for r in docs.select(toxicity.toxicity(F.col("text"), model)["score"].alias("score")).collect())


def test_language_network_gradient_and_accuracy(spark):
    rng = random.Random(5)
    parts = {"aa": ["ba", "lo", "mi"], "bb": ["xer", "zud", "qok"]}
    labels = ["aa", "bb"] * 60
    texts = [" ".join("".join(rng.choices(parts[k], k=3)) for _ in range(30)) for k in labels]
    net = language.fit_network(pa.array(texts), np.array(labels, object), steps=60, batch=32)
    blocks, truth = np.random.default_rng(1).integers(97, 110, (5, 4)).astype(np.uint8), np.array([0, 1, 1, 0])
    every = np.ones(blocks.shape, bool)
    assert net.read(blocks, every, 0).transpose(0, 2, 1) == pytest.approx(net.probabilities(net.states(blocks)), abs=1e-5)
    # A text of several spans is read as if it were never cut, also where its language changes.
    long = [" ".join(texts[:40]), "x" * 511, " ".join(texts[0:40:2] + texts[1:40:2]) * 2]
    for text, found in zip(long, language._predict(pa.array(long), net).to_pylist()):
        whole = net.probabilities(net.states(np.frombuffer(text.encode(), np.uint8)[:, None])).mean(axis=(0, 1))
        assert found["score"] == pytest.approx(whole.max(), abs=1e-4) and found["language"] == net.languages[whole.argmax()]
    grads = language._gradients(net, blocks, truth)
    for grad, weight in zip(grads, (net.inputs, net.recurrent, net.output)):
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        values = []
        for shift in (0.01, -0.02):
            weight[at] += shift
            values.append(np.log(net.probabilities(net.states(blocks))[:, np.arange(4), truth]).mean())
        weight[at] += 0.01
        assert grad[at] == pytest.approx((values[0] - values[1]) / 0.02, rel=0.05)
    docs = documents(spark, texts + ODD)
    rows = docs.select("doc_id", language.language(F.col("text"), net).alias("t")).orderBy("doc_id").collect()
    assert [r.t.language for r in rows[:120]] == labels
    assert [r.t.language for r in rows[120:124]] == ["und"] * 4 and all(0 <= r.t.score <= 1 for r in rows)


def test_samples_hold_one_row_per_key(spark):
    table = spark.createDataFrame([(k, "a") for k in range(40)] + [(None, "b")], "id long, text string")
    assert len({r.id for r in hashed_rows(table, "id", 7).collect()} - {None}) == 7
    found = [r.id for r in hashed_rows(table.unionByName(table), "id", 1_000).collect()]
    assert sorted(found) == list(range(40))


@pytest.mark.parametrize("newline", ["\n", "\r\n", "\\n", "\n> "])
@pytest.mark.parametrize("header", [[], ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0123456789ABCDEF", ""]])
@pytest.mark.parametrize("end", [["-----END RSA PRIVATE KEY-----"], []])
def test_private_keys_are_found_whole(newline, header, end):
    # A made-up key: random characters, no real credential.
    rng = random.Random(8)
    lines = ["".join(rng.choices("abcXYZ0189+/", k=n)) for n in (64, 64, 64, 21)]
    lines[-1] += "=="
    key = newline.join(["-----BEGIN RSA PRIVATE KEY-----", *header, *lines, *end])
    value = f"Before it.\n{key}\n\nText after the key stays."
    spans = [(f["start"], f["end"]) for f in secrets.find_secrets(value) if f["kind"] == "private_key"]
    assert spans == [(11, 11 + len(key))]


def test_long_texts_of_key_markers_are_scanned_quickly():
    begin = "-----BEGIN PRIVATE KEY-----"
    assert len(secrets.find_secrets(f"{begin} - see\n" * 20_000)) == 20_000
    assert len(secrets.find_secrets(begin + " \n" * 200_000)) == 1


def test_every_language_of_many_is_learned(spark):
    names = [f"l{k:02}" for k in range(80)]
    rows = [(k * 10 + n, " ".join([chr(0x4E00 + 64 * k) * 3] * 20), name) for k, name in enumerate(names) for n in range(3)]
    docs = spark.createDataFrame(rows + [(9_000, "no label", None)], "doc_id long, text string, lang string")
    net = language.train(docs, total=160)
    assert net.languages == names
    found = docs.where("lang is not null").select("lang", language.language(F.col("text"), net)["language"].alias("got"))
    assert found.where("lang = got").count() >= 0.9 * 240


def test_long_documents_of_one_length_need_no_padding(spark):
    got = packing.pack(documents(spark, ["z" * 65_536] * 3 + ["z" * 999]), packing.byte_tokens(F.col("text"))).collect()
    assert sorted((r.n_tokens, r.padded_length) for r in got) == [(1_000, 1_000)] + [(65_537, 65_537)] * 3
