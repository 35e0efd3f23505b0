"""Silver job: clean the raw table, quarantine what cleaning drops, profile
the logical tables and reconcile with the ingestion log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from govlens.operators import audit, clean, profile
from govlens.plans.bronze import utc_now
from govlens.sources.store import TableStore

SILVER_TABLE = "silver_metadata_columns"
QUARANTINE_TABLE = "silver_rejected_records"
PROFILE_TABLE = "silver_table_profile"


def silver_refresh(
    raw: DataFrame, log: DataFrame, store: TableStore, run_time: dt.datetime | None = None
) -> DataFrame:
    """Replace the Silver table with the cleaned records, the quarantine with
    the rows cleaning drops, and the profile with the profile of the stored
    Silver table. Returns the reconciliation of the latest logged Bronze count
    with the Silver row count; a mismatch is reported, never raised.

    The Silver table and the quarantine both start from the raw records. Which of them
    are kept does not depend on the run, so no copy of those is stored in between.
    Every write replaces its table, so rerunning gives the same tables apart from the
    load stamp. The profile is computed from the stored Silver
    table, which cuts the lineage back to the raw records.
    """
    run_time = run_time or utc_now()
    store.overwrite(clean.silver_columns(raw, run_time), SILVER_TABLE, audit.layer_measures("silver"))
    store.overwrite(clean.rejected_records(raw), QUARANTINE_TABLE, audit.layer_measures("rejected"))
    silver = store.read(SILVER_TABLE)
    store.overwrite(profile.table_profile(silver), PROFILE_TABLE, audit.layer_measures("table_profile"))
    return audit.reconcile_layers(log, store.read(SILVER_TABLE))
