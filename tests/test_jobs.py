"""Refresh jobs: Bronze, Silver, Gold and the daily refresh, including reruns.

All workbooks here are made up for the tests.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from govlens import plans, queries as q
from govlens.operators import audit
from govlens.plans.bronze import RAW_TABLE, read_log
from govlens.plans.gold import DETAIL_TABLE, SCHEMA_SUMMARY_TABLE, SUMMARY_TABLE
from govlens.plans.silver import PROFILE_TABLE, QUARANTINE_TABLE, SILVER_TABLE
from govlens.sources.store import TableStore
from govlens.sources.tables import LANDING_SCHEMA, RAW_COLUMNS, read_ingestion_log, read_raw
from workbooks import letters, workbook

T1 = dt.datetime(2026, 12, 1, 7, 0, 0)
T2 = dt.datetime(2026, 12, 2, 7, 0, 0)
TABLES = (RAW_TABLE, SILVER_TABLE, QUARANTINE_TABLE, PROFILE_TABLE, DETAIL_TABLE, SUMMARY_TABLE, SCHEMA_SUMMARY_TABLE)


def catalog_book(records):
    head = (1, {letters(i): c for i, c in enumerate(RAW_COLUMNS)})
    rows = [head] + [
        (n + 2, {letters(RAW_COLUMNS.index(k)): v for k, v in rec.items() if v is not None}) for n, rec in enumerate(records)
    ]
    return workbook([rows])


RECORDS = [
    {"column_id": "C1", "table_id": "T1", "table_name": "orders", "system_name": "erp", "data_steward": "ann"},
    {"column_id": "C1 ", "table_id": "T1", "table_name": "orders", "system_name": "erp"},
    {"column_id": "C2", "table_id": "T2", "table_name": "orders", "system_name": "erp", "pii_flag": "Y"},
    {"column_id": None, "table_id": "T3", "table_name": "orders", "system_name": "erp"},
]

FILES = {
    "/landing/x/export_1.xlsx": catalog_book(RECORDS),
    "/landing/x/export_2.xlsx": catalog_book([]),
    "/landing/x/readme.txt": b"not a workbook",
}


@pytest.fixture()
def landing_df(spark):
    when = dt.datetime(2026, 11, 30, 7, 0, 0)
    return spark.createDataFrame([(p, when, len(c), bytearray(c)) for p, c in FILES.items()], LANDING_SCHEMA)


def snapshot(store):
    return {t: sorted(map(str, spark_rows(store.read(t).drop("_silver_loaded_at")))) for t in TABLES}


def test_bronze_ingest_logs_each_accepted_file_once_per_run(spark, scratch, landing_df):
    store = TableStore(spark, scratch)
    log = plans.bronze_ingest(landing_df, store, T1).collect()
    assert sorted((r["source_file"], r["record_count"]) for r in log) == [("export_1.xlsx", 4), ("export_2.xlsx", 0)]
    assert all(r["ingested_at"] == T1 for r in log)
    assert store.read(RAW_TABLE).count() == 4 and store.read(RAW_TABLE).columns == list(RAW_COLUMNS)
    plans.bronze_ingest(landing_df, store, T1)  # a restart of the same run
    assert read_log(store).count() == 2
    plans.bronze_ingest(landing_df, store, T2)  # the next run
    assert read_log(store).count() == 4
    assert store.read(RAW_TABLE).count() == 4


def test_silver_and_gold_refresh(spark, scratch, landing_df):
    store = TableStore(spark, scratch)
    plans.bronze_ingest(landing_df, store, T1)
    recon = plans.silver_refresh(store.read(RAW_TABLE), read_log(store), store, T1).first()
    assert (recon["bronze_count"], recon["silver_count"], recon["dropped"], recon["counts_match"]) == (4, 2, 2, False)
    assert store.read(QUARANTINE_TABLE).groupBy("reason").count().orderBy("reason").collect() == [
        ("duplicate", 1),
        ("null_id", 1),
    ]
    schema = plans.gold_refresh(store).collect()
    assert len(schema) == 1 and schema[0]["total_columns"] == 2 and schema[0]["total_pii_noncompliant"] == 1
    before = snapshot(store)
    plans.silver_refresh(store.read(RAW_TABLE), read_log(store), store, T2)
    plans.gold_refresh(store)
    assert snapshot(store) == before


def test_silver_refresh_stores_no_second_copy_of_the_kept_records(spark, scratch, landing_df):
    store = TableStore(spark, scratch)
    plans.bronze_ingest(landing_df, store, T1)
    plans.silver_refresh(store.read(RAW_TABLE), read_log(store), store, T1)
    assert not store.exists("working/kept_records")


def test_silver_refresh_reports_an_empty_log(spark, scratch, landing_df):
    store = TableStore(spark, scratch)
    plans.bronze_ingest(landing_df, store, T1)
    empty_log = read_log(store).where(F.lit(False))
    recon = plans.silver_refresh(store.read(RAW_TABLE), empty_log, store, T1).first()
    assert recon["bronze_count"] is None and recon["dropped"] is None and recon["counts_match"] is None


def write_folder(folder, files):
    for path, content in files.items():
        target = folder + path
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as f:
            f.write(content)


def test_jobs_return_what_the_queries_compute(spark, data_root):
    from govlens import queries as q

    folder = os.path.join(data_root, "sf0.001")
    assert sorted(map(str, spark_rows(q.gold_refresh(spark, folder)))) == sorted(
        map(str, spark_rows(q.database_governance_summary(spark, folder)))
    )
    assert spark_rows(q.silver_refresh(spark, folder)) == spark_rows(q.reconcile_layers(spark, folder))


def test_reports_from_the_stored_layers_equal_those_from_raw(spark, scratch, landing_df):
    from govlens.operators import reports
    from govlens.queries import Layers

    store = TableStore(spark, scratch)
    plans.bronze_ingest(landing_df, store, T1)
    plans.silver_refresh(store.read(RAW_TABLE), read_log(store), store, T1)
    plans.gold_refresh(store)
    stored = Layers.from_store(store)
    fresh = Layers(store.read(RAW_TABLE))
    for report in (reports.exec_summary, reports.grain_comparison):
        args_stored = (stored.summary, stored.detail) if report is reports.exec_summary else (stored.table_id_summary(), stored.summary)
        args_fresh = (fresh.summary, fresh.detail) if report is reports.exec_summary else (fresh.table_id_summary(), fresh.summary)
        assert spark_rows(report(*args_stored)) == spark_rows(report(*args_fresh))
    assert sorted(map(str, spark_rows(stored.schema_summary))) == sorted(map(str, spark_rows(fresh.schema_summary)))


def test_audit_of_stored_layers_reports_a_stale_schema_table(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    store = TableStore(spark, scratch)
    store.overwrite(read_raw(spark, folder), RAW_TABLE)
    plans.silver_refresh(store.read(RAW_TABLE), read_ingestion_log(spark, folder), store)
    summary = plans.gold_refresh(store)

    def failed():
        checks = audit.gold_consistency_check(q.Layers.from_store(store).as_dict())
        return checks.where("NOT passed").count()

    assert failed() == 0
    older = TableStore(spark, scratch + "/older")
    older.overwrite(summary.limit(1), SCHEMA_SUMMARY_TABLE)
    store.overwrite(older.read(SCHEMA_SUMMARY_TABLE), SCHEMA_SUMMARY_TABLE)
    assert failed() > 0


def test_audits_from_figures_equal_audits_of_the_layers(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    store = TableStore(spark, scratch)
    store.overwrite(read_raw(spark, folder), RAW_TABLE, audit.layer_measures("raw"))
    plans.silver_refresh(store.read(RAW_TABLE), read_ingestion_log(spark, folder), store)
    plans.gold_refresh(store)
    layers = q.Layers.from_store(store).as_dict()
    assert sorted(plans.stored_row_counts(store).collect()) == sorted(audit.layer_row_counts(layers).collect())
    assert sorted(plans.stored_consistency(store).collect()) == sorted(audit.gold_consistency_check(layers).collect())
    # A summary of other records, written with its figures or without them.
    stale = store.read(SCHEMA_SUMMARY_TABLE).limit(1)
    for measures in (None, audit.layer_measures("schema_summary")):
        store.overwrite(stale, SCHEMA_SUMMARY_TABLE, measures)
        assert plans.stored_consistency(store).where("NOT passed").count() > 0
