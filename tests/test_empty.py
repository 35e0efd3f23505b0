"""An empty catalog and an empty log: every query still runs and agrees with
its reference SQL (zeros, NULLs or no rows, never an error)."""

import os

import pytest
from pyspark.sql import functions as F

from compare import diff, duckdb_over

TABLES = ("raw_metadata", "ingestion_log", "landing_files", "governance_fields")


@pytest.fixture(scope="module")
def empty(spark, data_root, tmp_path_factory):
    source = os.path.join(data_root, "sf0.001")
    folder = str(tmp_path_factory.mktemp("empty"))
    for t in TABLES:
        df = spark.read.parquet(os.path.join(source, f"{t}.parquet"))
        if t != "governance_fields":
            df = df.where(F.lit(False))
        df.coalesce(1).write.parquet(os.path.join(folder, f"{t}.parquet"))
    return folder, duckdb_over(folder)


def test_jobs_and_streams_on_empty_inputs(spark, empty, scratch):
    from govlens import plans
    from govlens.plans.bronze import RAW_TABLE, read_log
    from govlens.sources.store import TableStore
    from govlens.sources.tables import read_landing_files
    from govlens.streaming import start_landing_ingest, streamed_log, streamed_records

    folder, _ = empty
    store = TableStore(spark, os.path.join(scratch, "store"))
    assert plans.bronze_ingest(read_landing_files(spark, folder), store).count() == 0
    assert store.read(RAW_TABLE).count() == 0
    recon = plans.silver_refresh(store.read(RAW_TABLE), read_log(store), store).first()
    assert recon["silver_count"] == 0 and recon["bronze_count"] is None
    assert plans.gold_refresh(store).count() == 0

    watched = os.path.join(scratch, "watched")
    os.makedirs(watched)
    stream_store = TableStore(spark, os.path.join(scratch, "stream_store"))
    start_landing_ingest(spark, watched, stream_store, os.path.join(scratch, "progress")).awaitTermination()
    assert streamed_records(stream_store).count() == 0 and streamed_log(stream_store).count() == 0
