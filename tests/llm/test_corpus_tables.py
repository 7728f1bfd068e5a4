"""Manifests, spelling variants and token ids on small tables.  All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from gearshift.llm import merkle, pieces, queries, spelling


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes, fanout):
    """Root and the siblings of every leaf, level by level, of a tree built by hand."""
    proofs, held = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), fanout)
        for start in runs:
            run = nodes[start:start + fanout]
            for k in range(len(run)):
                for leaf in held[start + k]:
                    proofs[leaf].append(("".join(run[:k]), "".join(run[k + 1:])))
        nodes, held = [H(*nodes[s:s + fanout]) for s in runs], [sum(held[s:s + fanout], []) for s in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("fanout, part", [(2, 4), (3, 9), (2, 4096)])
def test_manifest_equals_trees_built_by_hand(spark, monkeypatch, fanout, part):
    monkeypatch.setattr(merkle, "PART", part)
    sizes = {None: 1, "": 5, "b": 37, "é": 16, "a": 2}
    rows = [(i, group, f"text {i}", "kept") for group, size in sizes.items() for i in range(size)]
    random.Random(3).shuffle(rows)
    table = spark.createDataFrame(rows, "place long, tree string, text string, root_of_text string")
    leaf = merkle.row_digest(F.col("place"), F.col("tree"), F.col("text"))
    got = merkle.manifest(table, leaf, F.col("tree"), F.col("place"), fanout)
    assert got.columns == ["place", "tree", "text", "root_of_text", "subroot", "root", "proof"]
    found = {(r.tree, r.place): r for r in got.withColumn("folded", merkle.folded(leaf, F.col("proof"))).collect()}
    assert len(found) == len(rows)

    order = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    leaves = {g: [H(f"{len(str(i))}:{i}", "-" if g is None else f"{len(g.encode())}:{g}", f"{len(f'text {i}')}:text {i}")
                  for i in range(sizes[g])] for g in order}
    trees = {g: tree(leaves[g], fanout) for g in order}
    root, above = tree([trees[g][0] for g in order], fanout)
    for k, g in enumerate(order):
        for i in range(sizes[g]):
            r = found[g, i]
            assert (r.subroot, r.root, r.folded) == (trees[g][0], root, root)
            assert [tuple(step) for step in r.proof] == trees[g][1][i] + above[k]


def test_changed_rows_fail_their_proof(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, None), (2, ""), (3, "long " * 30_000)], "id long, text string")
    leaf = merkle.row_digest(F.col("id"), F.col("text"))
    proven = merkle.manifest(rows, leaf, F.lit("all"), F.col("id"))
    changed = merkle.row_digest(F.col("id"), F.concat(F.coalesce("text", F.lit("")), F.lit(" ")))
    checked = proven.select((merkle.folded(leaf, F.col("proof")) == F.col("root")).alias("same"),
                            (merkle.folded(changed, F.col("proof")) == F.col("root")).alias("other")).collect()
    assert [tuple(r) for r in checked] == [(True, False)] * 5
    assert merkle.manifest(rows.where("id > 9"), leaf, F.lit("all"), F.col("id")).isEmpty()


def near(a, b):
    """Whether one inserted, deleted or replaced character turns one word into the other."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)):] == b[k + (len(b) >= len(a)):]


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(1, 7))) for _ in range(400)}
    # A beginning that most words share, so that borders between the sorted pieces run through it.
    counts = {w: rng.randrange(1, 30) for w in words | {"prefix" + w for w in words} | {"x" * 3000, "x" * 2999}}
    rows = [*counts.items(), ("aaa", None), (None, 3), ("", 3)]
    got = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long").repartition(3)).collect()
    assert len(got) == len(counts)
    found = {r.word: r for r in got}
    forms = {}
    for word in counts:
        others = [o for o in counts if near(word, o)]
        assert found[word].n_near == len(others)
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        assert (found[word].form, found[word].root, found[word].form_n) == (form, root, counts.get(form))


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Straße, ÉTÉ's x1y"), (2, None), (3, ""), (4, "straße ... STRAßE")], "doc_id long, text string")
    words = spelling.text_words(docs)
    assert sorted(r.word for r in words.collect()) == ["s", "straße", "straße", "straße", "x", "y", "ÉtÉ"]
    assert [tuple(r) for r in spelling.frequent_words(words).collect()] == [("straße", 3)]
    assert spelling.spelling_variants(spelling.frequent_words(words.where("word = ''"))).isEmpty()


MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
needs_model = pytest.mark.skipif(not os.path.exists(MODEL), reason="no tokenizer files in TOKENIZER_DIR")


@needs_model
def test_tokens_equal_the_library_and_come_back(spark, tmp_path):
    with open(MODEL, "rb") as file:
        model = file.read()
    rng = random.Random(7)
    marks = [" ", "  ", "▁", "a", "th", "ing", "\n", "é", "</s>", "<s>", "<0x0A>", "😀", "한", "\x00", "�", "aaaa", "    "]
    texts = [None, "", " ", "ab" * 20_000] + ["".join(rng.choice(marks) for _ in range(rng.randrange(30))) for _ in range(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ids = docs.select("doc_id", pieces.encoded(F.col("text"), model, end=False).alias("ids"))
    rows = ids.select("*", pieces.decoded(F.col("ids"), model).alias("text")).orderBy("doc_id").collect()
    library = pieces.vocabulary(model).library
    assert [r.ids for r in rows] == library.encode([t or "" for t in texts])
    assert [r.text for r in rows] == [library.decode(r.ids) for r in rows]

    docs.limit(4).write.parquet(f"{tmp_path}/documents.parquet")
    for r in queries.tokenized_documents(spark, str(tmp_path), MODEL).collect():
        want = library.encode(texts[r.doc_id] or "", add_eos=True)
        assert (r.n_tokens, r.ids_sha256) == (len(want), H(" ".join(map(str, want))))
        assert r.decoded_sha256 == H(library.decode(want))


@needs_model
def test_any_ids_decode_as_in_the_library():
    with open(MODEL, "rb") as file:
        known = pieces.vocabulary(file.read())
    rng = random.Random(11)
    for _ in range(2000):
        ids = [rng.choice([rng.randrange(260), rng.randrange(32_000), 28705]) for _ in range(rng.randrange(10))]
        assert known.decode(pieces.np.array(ids, int)) == known.library.decode(ids)
