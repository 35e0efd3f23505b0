"""Audits of a stored refresh, from the figures taken while its layers were written."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from govlens.operators import audit
from govlens.plans.bronze import RAW_TABLE
from govlens.plans.gold import DETAIL_TABLE, SCHEMA_SUMMARY_TABLE, SUMMARY_TABLE
from govlens.plans.silver import PROFILE_TABLE, QUARANTINE_TABLE, SILVER_TABLE
from govlens.sources.store import TableStore

LAYER_TABLES = {
    "raw": RAW_TABLE,
    "rejected": QUARANTINE_TABLE,
    "silver": SILVER_TABLE,
    "column_detail": DETAIL_TABLE,
    "table_profile": PROFILE_TABLE,
    "table_summary": SUMMARY_TABLE,
    "schema_summary": SCHEMA_SUMMARY_TABLE,
}


def stored_facts(store: TableStore) -> DataFrame:
    """What the audits need to know of each stored layer, as rows (measure, value).
    The figures belong to the version that is stored now; a table written without them
    is read instead."""
    known, read = [], []
    for layer, table in LAYER_TABLES.items():
        figures = store.figures(table)
        if figures:
            known += figures.items()
        else:
            read.append(audit.layer_facts(layer, store.read(table)))
    return reduce(DataFrame.unionByName, read, store.spark.createDataFrame(known, "measure string, value long"))


def stored_row_counts(store: TableStore) -> DataFrame:
    """Row counts of every layer of the stored refresh, without reading the layers."""
    return audit.row_counts_of(stored_facts(store))


def stored_consistency(store: TableStore) -> DataFrame:
    """The totals that must agree across the stored layers, one row per check,
    without reading the layers. A layer left over from another refresh shows."""
    return audit.consistency_of(stored_facts(store))
