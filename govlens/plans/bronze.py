"""Bronze job: landing workbooks into the raw table and the ingestion log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from govlens.operators.audit import layer_measures
from govlens.sources import landing as landing_src
from govlens.sources.store import TableStore
from govlens.sources.tables import INGESTION_LOG_SCHEMA, RAW_COLUMNS

RAW_TABLE = "raw_metadata"
LOG_TABLE = "ingestion_log"


def utc_now() -> dt.datetime:
    """The current time as an instant in UTC, to the microsecond."""
    return dt.datetime.now(dt.timezone.utc)


def log_rows(checks: DataFrame, run_time: dt.datetime) -> DataFrame:
    """One log row per accepted file: its record count, the run time and the
    file's name (the last path segment)."""
    return checks.where(F.col("accepted")).select(
        F.col("data_rows").cast("bigint").alias("record_count"),
        F.lit(run_time).cast("timestamp").alias("ingested_at"),
        F.regexp_extract(F.col("path"), r"([^/]*)/*$", 1).alias("source_file"),
    )


def bronze_ingest(landing: DataFrame, store: TableStore, run_time: dt.datetime | None = None) -> DataFrame:
    """Load every accepted landing workbook into the raw table as a full
    snapshot, then append one log row per ingested file.

    Workbooks are decoded once, into a working table of the store, so the raw
    write and the log rows read the same result without decoding again. The log rows of a run are written only
    after the raw table, into the run's own folder: a stopped run leaves no
    log rows, and a restarted run replaces its own rows instead of adding
    more. Returns this run's log rows.
    """
    run_time = run_time or utc_now()
    decoded = store.staged(landing_src.decode_landing(landing), "decoded_landing")
    raw = landing_src.records_of(decoded).select(*RAW_COLUMNS)
    store.overwrite(raw, RAW_TABLE, layer_measures("raw"))
    log = log_rows(landing_src.checks_of(decoded), run_time)
    store.write_run(log, LOG_TABLE, run_time.isoformat())
    return run_log(store, run_time)


def run_log(store: TableStore, run_time: dt.datetime) -> DataFrame:
    """The log rows one run appended."""
    return store.read_run(LOG_TABLE, run_time.isoformat()).select(*[f.name for f in INGESTION_LOG_SCHEMA.fields])


def read_log(store: TableStore) -> DataFrame:
    """The whole ingestion log kept in the store."""
    return store.read(LOG_TABLE).select(*[f.name for f in INGESTION_LOG_SCHEMA.fields])


def seed_log(store: TableStore, log: DataFrame, label: str = "existing") -> None:
    """Put an existing ingestion log into the store as one run folder, so the
    store continues a log kept elsewhere."""
    store.write_run(log.select(*[f.name for f in INGESTION_LOG_SCHEMA.fields]), LOG_TABLE, label)
