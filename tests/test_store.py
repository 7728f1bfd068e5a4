"""Merging collected batches into the listing store, in batch and as a stream."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from gearshift.operators import store as S
from gearshift.operators.store import write_batch
from gearshift.sources.tables import LISTING_COLUMNS, LISTING_SCHEMA
from gearshift.streaming import listings as ST


def row(snapshot, url, price):
    values = {c: None for c in LISTING_COLUMNS}
    values.update({"snapshot_date": snapshot, "url": url, "price": price, "source": "s", "archive_url": "a",
                   "source_page": "p"})
    return tuple(values[c] for c in LISTING_COLUMNS)


STORE = [row("2024-01-01", "u1", "store"), row("2024-01-02", "u2", "store")]
BATCH = [row("2024-01-01", "u1", "batch-dup"), row(None, "u3", "first-null"), row(None, "u3", "second-null"),
         row("2024-01-02", "u4", "first"), row("2024-01-02", "u4", "second"), row("2024-01-03", "u2", "new-date")]


def as_set(df):
    return {(r.snapshot_date, r.url, r.price) for r in df.collect()}


def _write_batches(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, LISTING_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
        src = [f for f in os.listdir(os.path.join(folder, f"part{i}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(folder, f"part{i}", src), os.path.join(folder, f"b{i}.parquet"))


def _tables(spark):
    schema = T.StructType(list(LISTING_SCHEMA.fields) + [T.StructField("_order", T.LongType())])
    batch = spark.createDataFrame([r + (i,) for i, r in enumerate(BATCH)], schema)
    return spark.createDataFrame([*STORE, row(None, "u3", "stored-null")], LISTING_SCHEMA), batch


MANY = [row(day, f"u{i}", "1") for day in ("2024-01-01", "2024-02-01", None) for i in range(600)]


def _rows_per_file(store):
    return [r["count"] for r in store.groupBy(F.input_file_name()).count().collect()]


def test_tasks_of_a_merge_stay_small_when_the_batch_is_large(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "TASK_ROWS", 100)
    path = str(tmp_path / "store")
    write_batch(spark.createDataFrame(MANY[:50], LISTING_SCHEMA), path, 0)
    batch = spark.createDataFrame(MANY * 2, LISTING_SCHEMA).withColumn("_order", F.monotonically_increasing_id())
    added = S.merge_batch(spark, path, batch, ["_order"], 1)
    assert added.count() == len(MANY) - 50 == added.select("snapshot_date", "url").distinct().count()
    assert max(_rows_per_file(added)) <= 200


def test_a_restarted_collection_keeps_small_tasks_and_its_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "TASK_ROWS", 100)
    src, path, ck = (str(tmp_path / name) for name in ("incoming", "store", "ck"))
    write_batch(spark.createDataFrame(MANY[:50], LISTING_SCHEMA), path, 0)
    os.makedirs(src)
    _write_batches(spark, src, [MANY])
    files = []
    for _ in range(2):
        ST.stream_merge_listings(ST.read_listing_stream(spark, src, file_glob="b*.parquet"), path, ck)
        added = S.read_store(spark, path).where("batch > 0")
        assert added.count() == len(MANY) - 50 and max(_rows_per_file(added)) <= 200
        files.append(sorted(added.inputFiles()))
    assert files[0] == files[1]


def test_every_streamed_batch_is_merged_in_small_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "TASK_ROWS", 100)
    src, path = str(tmp_path / "incoming"), str(tmp_path / "store")
    write_batch(spark.createDataFrame(MANY[:50], LISTING_SCHEMA), path, 0)
    os.makedirs(src)
    _write_batches(spark, src, [MANY[:900], MANY[800:]])
    stream = ST.read_listing_stream(spark, src, file_glob="b*.parquet", max_files_per_trigger=1)
    assert ST.stream_merge_listings(stream, path, str(tmp_path / "ck")).count() == len(MANY)
    added = S.read_store(spark, path).where("batch > 0")
    assert added.select("batch").distinct().count() == 2 and max(_rows_per_file(added)) <= 200


def _rows_per_reader(store):
    return [r["count"] for r in store.where("batch > 0").groupBy("price").count().collect()]


def test_tasks_that_read_a_batch_stay_small(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "READ_BYTES", 1000, raising=False)
    src, path = str(tmp_path / "incoming"), str(tmp_path / "store")
    write_batch(spark.createDataFrame([row("2023-01-01", "u0", "1")], LISTING_SCHEMA), path, 0)
    os.makedirs(src)
    _write_batches(spark, src, [MANY[i:i + 100] for i in range(0, 1200, 100)])
    # The price tells which task read the row.
    listings = spark.read.parquet(f"{src}/b*.parquet").withColumn("price", F.spark_partition_id().cast("string"))
    S.merge_batch(spark, path, listings.withColumn("_order", F.monotonically_increasing_id()), ["_order"], 1)
    assert _rows_per_reader(S.read_store(spark, path)) == [100] * 12


def test_tasks_that_read_a_stream_stay_small_after_a_restart(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "READ_BYTES", 1000, raising=False)
    src, path = str(tmp_path / "incoming"), str(tmp_path / "store")
    write_batch(spark.createDataFrame([row("2023-01-01", "u0", "1")], LISTING_SCHEMA), path, 0)
    os.makedirs(src)
    _write_batches(spark, src, [MANY[i:i + 100] for i in range(0, 1200, 100)])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for _ in range(2):
        stream = ST.read_listing_stream(spark, src, file_glob="b*.parquet")
        ST.stream_merge_listings(stream.withColumn("price", F.spark_partition_id().cast("string")), path, str(tmp_path / "ck"))
        assert _rows_per_reader(S.read_store(spark, path)) == [100] * 12
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before
