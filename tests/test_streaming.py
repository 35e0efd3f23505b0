"""Streaming jobs: exactly-once landing ingest and Silver upkeep across restarts.

All workbooks and records here are made up for the tests.
"""

import os
import time

import pytest

from compare import spark_rows
from govlens.operators import clean
from govlens.sources.store import TableStore
from govlens.sources.tables import RAW_COLUMNS, RAW_SCHEMA
from govlens.streaming import current_silver, start_landing_ingest, start_silver_stream, streamed_log, streamed_records
from test_jobs import RECORDS, catalog_book


def put(folder, name, content, mtime):
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(content)
    os.utime(path, (mtime, mtime))


def raw_df(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_COLUMNS) for r in rows], RAW_SCHEMA)


def test_silver_stream_keeps_the_chosen_record_across_batches(spark, scratch):
    folder = os.path.join(scratch, "raw")
    store = TableStore(spark, os.path.join(scratch, "store"))
    progress = os.path.join(scratch, "progress")
    waves = [
        [{"column_id": "C1", "table_id": "T1", "column_desc": "b"}, {"column_id": "C2", "table_id": "T1", "column_desc": "x"}],
        # A late copy that comes first in the dedupe order replaces C1's record;
        # one that comes later does not change C2's.
        [{"column_id": " C1", "table_id": "T1", "column_desc": "a"}, {"column_id": "C2 ", "table_id": "T1", "column_desc": "y"}],
        # An exact repeat of C2's record changes nothing either.
        [{"column_id": "C2", "table_id": "T1", "column_desc": "x"}, {"column_id": None, "table_id": "T1"}],
    ]
    stamps = []
    for wave in waves:
        raw_df(spark, wave).coalesce(1).write.mode("append").parquet(folder)
        start_silver_stream(spark, folder, store, progress).awaitTermination()
        stamps.append({r["column_id"]: r["_silver_loaded_at"] for r in current_silver(store).collect()})
    everything = raw_df(spark, [r for w in waves for r in w])
    want = sorted(map(str, spark_rows(clean.silver_columns(everything).drop("_silver_loaded_at"))))
    got = sorted(map(str, spark_rows(current_silver(store).drop("_silver_loaded_at"))))
    assert got == want
    assert stamps[1]["C1"] > stamps[0]["C1"]
    assert stamps[2]["C2"] == stamps[1]["C2"] == stamps[0]["C2"]


def test_a_batch_that_fails_after_writing_is_replayed_without_duplicates(spark, scratch, monkeypatch):
    from govlens.streaming import landing_stream

    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    store = TableStore(spark, os.path.join(scratch, "store"))
    progress = os.path.join(scratch, "progress")
    now = time.time()
    for i in range(3):
        put(folder, f"export_{i}.xlsx", catalog_book(RECORDS[: i + 1]), now - 100 + i)

    real = landing_stream.ingest_batch

    def fails_after_writing(batch, batch_id, *where):
        real(batch, batch_id, *where)
        if batch_id == 1:
            raise RuntimeError("stopped after writing, before the batch was committed")

    monkeypatch.setattr(landing_stream, "ingest_batch", fails_after_writing)
    with pytest.raises(Exception):
        start_landing_ingest(spark, folder, store, progress, files_per_batch=1).awaitTermination()
    monkeypatch.setattr(landing_stream, "ingest_batch", real)
    start_landing_ingest(spark, folder, store, progress, files_per_batch=1).awaitTermination()

    counts = {r["source_file"].split("/")[-1]: r["count"] for r in streamed_records(store).groupBy("source_file").count().collect()}
    assert counts == {"export_0.xlsx": 1, "export_1.xlsx": 2, "export_2.xlsx": 3}
    assert streamed_log(store).count() == 3


def test_silver_stream_replays_a_failed_batch(spark, scratch, monkeypatch):
    from govlens.streaming import silver_stream

    folder = os.path.join(scratch, "raw")
    store = TableStore(spark, os.path.join(scratch, "store"))
    progress = os.path.join(scratch, "progress")
    rows = [{"column_id": f"C{i}", "table_id": "T1", "column_desc": f"d{i}"} for i in range(4)]
    raw_df(spark, rows[:2]).coalesce(1).write.mode("append").parquet(folder)
    raw_df(spark, rows[2:] + [{"column_id": "C0 ", "table_id": "T1", "column_desc": "a"}]).coalesce(1).write.mode(
        "append"
    ).parquet(folder)

    real = silver_stream.write_changes

    def fails_after_writing(batch, store):
        real(batch, store)
        if len(store.commits(silver_stream.CHANGES_TABLE)) == 2:
            raise RuntimeError("stopped after writing, before the batch was committed")

    monkeypatch.setattr(silver_stream, "write_changes", fails_after_writing)
    with pytest.raises(Exception):
        start_silver_stream(spark, folder, store, progress, files_per_batch=1).awaitTermination()
    monkeypatch.setattr(silver_stream, "write_changes", real)
    start_silver_stream(spark, folder, store, progress).awaitTermination()

    everything = raw_df(spark, rows + [{"column_id": "C0 ", "table_id": "T1", "column_desc": "a"}])
    want = sorted(map(str, spark_rows(clean.silver_columns(everything).drop("_silver_loaded_at"))))
    assert sorted(map(str, spark_rows(current_silver(store).drop("_silver_loaded_at")))) == want


def test_silver_stream_merges_changes_and_reuses_their_folders(spark, scratch):
    from govlens.streaming import silver_stream

    store = TableStore(spark, os.path.join(scratch, "store"))
    rows = [{"column_id": f"C{i % 4}", "table_id": "T1", "column_desc": f"d{(7 * i) % 10}"} for i in range(10)]
    for i, row in enumerate(rows):
        # The number of sets to merge after may change between runs.
        merge_after = 4 if i < 3 else 3
        silver_stream.write_changes(silver_stream.best_records(raw_df(spark, [row])), store, merge_after)
        assert len(store.commits(silver_stream.CHANGES_TABLE)) <= 3
        want = clean.silver_columns(raw_df(spark, rows[: i + 1])).drop("_silver_loaded_at")
        assert sorted(map(str, spark_rows(current_silver(store).drop("_silver_loaded_at")))) == sorted(map(str, spark_rows(want)))
    assert store.commits(silver_stream.MERGED_TABLE)["rall"].figures == {"merged_to": 9}


def test_silver_stream_keeps_no_record_in_its_progress(spark, scratch):
    folder, progress = os.path.join(scratch, "raw"), os.path.join(scratch, "progress")
    raw_df(spark, [{"column_id": "C1", "table_id": "T1"}]).write.parquet(folder)
    store = TableStore(spark, os.path.join(scratch, "store"))
    start_silver_stream(spark, folder, store, progress).awaitTermination()
    assert current_silver(store).count() == 1
    # Spark keeps the rows that a stream remembers in this folder.
    assert not os.path.exists(os.path.join(progress, "state"))
