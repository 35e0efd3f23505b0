"""Gold job: score the stored Silver records and write the column detail, the
logical-table summary and the schema-level summary."""

from __future__ import annotations

from pyspark.sql import DataFrame

from govlens.operators import rollups, rules
from govlens.operators.audit import layer_measures
from govlens.plans.silver import PROFILE_TABLE, SILVER_TABLE
from govlens.policy import DEFAULT_RULES, RuleSet
from govlens.sources.store import TableStore

DETAIL_TABLE = "column_governance_detail"
SUMMARY_TABLE = "table_governance_summary"
SCHEMA_SUMMARY_TABLE = "database_governance_summary"


def gold_refresh(store: TableStore, rule_set: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Replace the three Gold tables from the stored Silver and profile tables.

    The table summary is aggregated from the detail this run stored, and the
    schema summary from the table summary this run stored, so each layer
    reads the previous one from storage. Returns the schema summary rows.
    """
    silver = store.read(SILVER_TABLE)
    store.overwrite(rules.column_governance_detail(silver, rule_set), DETAIL_TABLE, layer_measures("column_detail"))
    detail = store.read(DETAIL_TABLE)
    profile = store.read(PROFILE_TABLE)
    store.overwrite(rollups.table_governance_summary(detail, profile, rule_set), SUMMARY_TABLE, layer_measures("table_summary"))
    summary = store.read(SUMMARY_TABLE)
    store.overwrite(rollups.database_governance_summary(summary), SCHEMA_SUMMARY_TABLE, layer_measures("schema_summary"))
    return store.read(SCHEMA_SUMMARY_TABLE)
