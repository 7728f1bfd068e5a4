"""The corpus pipeline on a small folder.  All texts, insults and credentials are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, blob string, findings int"
ODD = [None, "", " \n\t ", "!!! ...", "one", "x" * 30_000]


def prose(seed, n=40):
    rng = random.Random(seed)
    return [f"w{rng.randrange(3000)}" for _ in range(n)]


def folder_of(spark, path, docs, labels, items):
    rows = [(i, t, None, "s", None if t is None else len(t), "kept", 1) for i, t in docs]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_pipeline_drops_what_each_stage_rejects_and_keeps_the_rest(spark, tmp_path):
    insulted = {k for k in range(200) if k % 4 == 0}
    docs = [(k, " ".join(prose(k) + ["grumblefoe", "Snarlbag,"] * (k in insulted))) for k in range(200)]
    labels = [(k, 1, int(k in insulted)) for k in range(200)]
    item = " ".join(prose(900, 12))
    docs += [(300, " ".join(prose(1)[:-1] + ["changed"])), (301, docs[2][1]), (302, " ".join(prose(901)) + " " + item)]
    docs += [(400 + k, t) for k, t in enumerate(ODD)]
    folder = folder_of(spark, tmp_path / "tables", docs, labels, [(1, item), (2, None), (3, "")])
    packed = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id for r in packed) == sorted(
        {k for k in range(200)} - insulted | {400 + k for k in range(len(ODD))})


def test_secrets_are_masked_by_text_where_ids_repeat(spark):
    key = "AKIA" + "ABCD1234" * 2
    rows = [(1, f"a {key} b"), (1, "token=abcdefgh"), (1, f"a {key} b"), (None, f"a {key} b"), (2, None), (3, "plain")]
    docs = spark.createDataFrame([(i, t, None, None, 99, "kept", 1) for i, t in rows], DOCS)
    got = corpus_pipeline.mask_secrets(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "", r.n_chars, r.blob, r.findings) for r in got.collect()) == [
        (0, "a [secret] b", 12, "kept", 1), (1, "[secret]", 8, "kept", 1), (1, "a [secret] b", 12, "kept", 1),
        (1, "a [secret] b", 12, "kept", 1), (2, "", 99, "kept", 1), (3, "plain", 99, "kept", 1)]


def test_near_duplicates_are_dropped_by_row_where_ids_repeat(spark):
    a, b, c, d = (" ".join(prose(seed)) for seed in range(4))
    rows = [(1, a), (1, a), (2, b), (2, a), (None, b), (None, c), (None, c), (3, d), (4, d), (5, None), (5, None)]
    docs = spark.createDataFrame([(i, t, None, None, 99, "kept", 1) for i, t in rows], DOCS)
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in got.collect()) == [(0, c), (1, a), (2, b), (3, d), (5, "")]


def test_contaminated_rows_go_whatever_their_id(spark, tmp_path):
    item, clean = " ".join(prose(900, 12)), " ".join(prose(1))
    rows = [(1, clean), (1, clean + " " + item), (None, clean), (None, item), (2, None), (3, clean)]
    folder = folder_of(spark, tmp_path / "tables", [], [], [(1, item)])
    docs = spark.createDataFrame([(i, t, None, None, 99, "kept", 1) for i, t in rows], DOCS)
    got = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert got.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in got.collect()) == [(0, clean), (1, clean), (2, ""), (3, clean)]


def test_stages_keep_columns_named_like_their_own(spark, tmp_path):
    text = " ".join(prose(5)) + " token=abcdefgh"
    folder = folder_of(spark, tmp_path / "tables", [], [], [(1, None)])
    names = ("row", "score", "hit", "clean", "number_of_row", "toxicity_of_text", "secrets_of_text", "tokens", "component_id")
    docs = spark.createDataFrame([(1, text, 9, *names), (1, text + " x", 9, *names)],
                                 "doc_id long, text string, n_chars long, " + ", ".join(f"{n} string" for n in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
    row, = docs.collect()
    assert tuple(row)[3:] == names and row.text.endswith("[secret]")


def test_pipeline_of_empty_tables_is_empty(spark, tmp_path):
    assert corpus_pipeline.run(spark, folder_of(spark, tmp_path / "tables", [], [], [])).isEmpty()
