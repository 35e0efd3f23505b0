"""Ready-made governance questions over a table directory.

Each function takes a ``SparkSession`` and the directory that holds the
catalog's tables (``raw_metadata``, ``ingestion_log``, ``landing_files``,
``governance_fields``), builds the layers it needs from the raw records, and
returns a lazy DataFrame; nothing is collected to the driver.

The jobs that write layers (``bronze_ingest``, ``silver_refresh``,
``gold_refresh``) keep their tables in the session's shared table store
(see ``govlens.sources.store``).
"""

from __future__ import annotations

import posixpath
import zlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from govlens import plans
from govlens.plans.bronze import RAW_TABLE
from govlens.plans.gold import DETAIL_TABLE, SCHEMA_SUMMARY_TABLE, SUMMARY_TABLE
from govlens.plans.silver import PROFILE_TABLE, QUARANTINE_TABLE, SILVER_TABLE
from govlens.operators import audit, clean, corrections, history, personal_data, profile, reports, rollups, rules
from govlens.policy import DEFAULT_RULES, RuleSet
from govlens.sources import reviews
from govlens.sources.store import TableStore
from govlens.sources.tables import (
    read_governance_fields,
    read_ingestion_log,
    read_landing_files,
    read_raw,
    read_raw_history,
    read_review_files,
)


class Layers:
    """The layers of one refresh, built lazily from raw records; a layer is
    only planned when a query asks for it."""

    def __init__(self, raw: DataFrame, rule_set: RuleSet = DEFAULT_RULES, loaded_at=None):
        self.rules = rule_set
        self.raw = raw
        self._loaded_at = loaded_at

    @classmethod
    def of(cls, spark: SparkSession, tables_dir: str) -> "Layers":
        return cls(read_raw(spark, tables_dir))

    @classmethod
    def from_store(cls, store: TableStore, rule_set: RuleSet = DEFAULT_RULES) -> "Layers":
        """The layers a refresh stored, read back instead of recomputed, so
        reports on a large catalog read the Gold tables only."""
        layers = cls(store.read(RAW_TABLE), rule_set)
        layers.silver = store.read(SILVER_TABLE)
        layers.detail = store.read(DETAIL_TABLE)
        layers.profile = store.read(PROFILE_TABLE)
        layers.summary = store.read(SUMMARY_TABLE)
        layers.schema_summary = store.read(SCHEMA_SUMMARY_TABLE)
        layers.rejected = store.read(QUARANTINE_TABLE)
        return layers

    @cached_property
    def silver(self) -> DataFrame:
        return clean.silver_columns(self.raw, self._loaded_at)

    @cached_property
    def detail(self) -> DataFrame:
        return rules.column_governance_detail(self.silver, self.rules)

    @cached_property
    def profile(self) -> DataFrame:
        return profile.table_profile(self.silver)

    @cached_property
    def summary(self) -> DataFrame:
        return rollups.table_governance_summary(self.detail, self.profile, self.rules)

    @cached_property
    def schema_summary(self) -> DataFrame:
        return rollups.database_governance_summary(self.summary)

    def table_id_summary(self) -> DataFrame:
        return rollups.table_id_summary(self.detail, self.rules)

    @cached_property
    def rejected(self) -> DataFrame:
        return clean.rejected_records(self.raw)

    def as_dict(self) -> dict:
        return {
            "raw": self.raw,
            "rejected": self.rejected,
            "silver": self.silver,
            "column_detail": self.detail,
            "table_profile": self.profile,
            "table_summary": self.summary,
            "schema_summary": self.schema_summary,
        }


def _rules(spark: SparkSession, tables_dir: str) -> RuleSet:
    return RuleSet.from_fields_table(read_governance_fields(spark, tables_dir))


# ------------------------------------------------------------ Silver layer


def dedupe_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw record per trimmed id pair, raw values untouched."""
    return clean.dedupe_records(read_raw(spark, tables_dir))


def silver_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned, deduplicated Silver records with their logical table key."""
    return Layers.of(spark, tables_dir).silver


def rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row cleaning drops, with the reason and the kept record's ids."""
    return clean.rejected_records(read_raw(spark, tables_dir))


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Silver profile per logical table, with structural compliance."""
    return Layers.of(spark, tables_dir).profile


def standard_column_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog's standard table width and how many tables have it."""
    return profile.standard_width(profile.profile_attributes(Layers.of(spark, tables_dir).silver))


def structural_noncompliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logical tables whose width differs from the standard, largest gap first."""
    return profile.structural_noncompliance(Layers.of(spark, tables_dir).profile)


def key_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether table_id identifies a table or a single column."""
    return reports.key_cardinality(Layers.of(spark, tables_dir).silver)


def shared_column_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column ids registered more than once within one logical table."""
    return reports.shared_column_ids(Layers.of(spark, tables_dir).silver)


def logical_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logical table keys produced by more than one name path."""
    return reports.logical_key_collisions(Layers.of(spark, tables_dir).silver)


def approx_catalog_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct tables, column ids, table names and stewards."""
    return reports.approx_catalog_shape(Layers.of(spark, tables_dir).silver)


# -------------------------------------------------------------- Gold layer


def column_governance_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Silver record scored and flagged."""
    return Layers.of(spark, tables_dir).detail


def row_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each Silver record's completeness over the rule set's scored fields."""
    fields = _rules(spark, tables_dir).tier2_fields
    silver = Layers.of(spark, tables_dir).silver
    return rules.row_completeness(silver, fields).select(
        "table_id", "column_id", "filled_count", "row_completeness_pct"
    )


def default_certification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The column detail with missing certifications shown as Uncertified."""
    return rules.default_certification(Layers.of(spark, tables_dir).detail)


def table_governance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The official per-logical-table summary."""
    return Layers.of(spark, tables_dir).summary


def database_governance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The schema-level rollup of the table summary."""
    return Layers.of(spark, tables_dir).schema_summary


def table_id_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy rollup by source table_id."""
    return Layers.of(spark, tables_dir).table_id_summary()


def grain_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table counts, mean score and tier shares at both grains."""
    layers = Layers.of(spark, tables_dir)
    return reports.grain_comparison(layers.table_id_summary(), layers.summary)


# ------------------------------------------------------ reports and KPIs


def compliance_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logical tables with any governance violation."""
    return reports.compliance_risk(Layers.of(spark, tables_dir).summary)


def unknown_database_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logical tables and records with no database recorded."""
    return reports.unknown_database_report(Layers.of(spark, tables_dir).summary)


def column_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column-level findings with what, why and fix texts."""
    return reports.column_findings(Layers.of(spark, tables_dir).detail)


def table_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table-level findings with affected columns and what, why and fix texts."""
    return reports.table_findings(Layers.of(spark, tables_dir).summary)


def tier_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier counts under candidate maturity thresholds."""
    return reports.tier_sensitivity(Layers.of(spark, tables_dir).summary)


def completeness_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of table scores."""
    return reports.completeness_quantiles(Layers.of(spark, tables_dir).summary)


def column_drilldown(spark: SparkSession, tables_dir: str, key: str = reports.DEFAULT_DRILLDOWN_KEY) -> DataFrame:
    """All column records of one logical table."""
    return reports.column_drilldown(Layers.of(spark, tables_dir).detail, key)


def tables_by_name(spark: SparkSession, tables_dir: str, name: str = reports.DEFAULT_TABLE_NAME) -> DataFrame:
    """Every logical table carrying one table name."""
    return reports.tables_by_name(Layers.of(spark, tables_dir).summary, name)


def table_name_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logical tables aggregated by table name."""
    return reports.table_name_rollup(Layers.of(spark, tables_dir).summary)


def completeness_by_table(spark: SparkSession, tables_dir: str, n: int | None = 50) -> DataFrame:
    """The n worst-scoring logical tables first (all of them if n is None)."""
    return reports.completeness_by_table(Layers.of(spark, tables_dir).summary, n)


def low_maturity_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many logical tables are in the Low tier."""
    return reports.low_maturity_count(Layers.of(spark, tables_dir).summary)


def avg_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unweighted mean of table scores."""
    return reports.avg_completeness(Layers.of(spark, tables_dir).summary)


def pii_non_compliant_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many records hold personal data without a classification."""
    return reports.pii_non_compliant_count(Layers.of(spark, tables_dir).detail)


def maturity_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logical tables per maturity tier."""
    return reports.maturity_distribution(Layers.of(spark, tables_dir).summary)


def maturity_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of logical tables per maturity tier."""
    return reports.maturity_share(Layers.of(spark, tables_dir).summary)


def widest_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The logical table with the most column records."""
    return reports.widest_table(Layers.of(spark, tables_dir).summary)


def pct_owned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of column records with a data steward."""
    return reports.pct_owned(Layers.of(spark, tables_dir).detail)


def pct_certified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of column records with a certification level."""
    return reports.pct_certified(Layers.of(spark, tables_dir).detail)


def exec_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's KPI row."""
    layers = Layers.of(spark, tables_dir)
    return reports.exec_summary(layers.summary, layers.detail)


def full_ownership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logical tables with a steward on every column, and the rest."""
    return reports.full_ownership(Layers.of(spark, tables_dir).summary)


def duplicate_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names registered more than once within a logical table."""
    return reports.duplicate_column_names(Layers.of(spark, tables_dir).detail)


def steward_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, tables and open violations per data steward."""
    return reports.steward_workload(Layers.of(spark, tables_dir).detail)


def classification_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names classified differently within one schema."""
    return reports.classification_consistency(Layers.of(spark, tables_dir).detail)


def catalog_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables, columns, distinct names and table widths."""
    return reports.catalog_shape(Layers.of(spark, tables_dir).summary)


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first raw records in a repeatable order."""
    return reports.preview(read_raw(spark, tables_dir))


# ------------------------------------------------------------------ audits


def cast_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw flag and count values cleaning cannot parse."""
    return audit.cast_failures(read_raw(spark, tables_dir))


def label_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned labels and the raw spellings that collapse into them."""
    return audit.label_values(read_raw(spark, tables_dir))


def tier1_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing structural fields in Silver records."""
    return audit.tier1_integrity(Layers.of(spark, tables_dir).silver, _rules(spark, tables_dir))


def missing_rate_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed missing rates of scored fields against their baselines."""
    return audit.missing_rate_regression(Layers.of(spark, tables_dir).silver, _rules(spark, tables_dir))


def rules_by_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four governance rules on raw and on Silver records."""
    layers = Layers.of(spark, tables_dir)
    return audit.rules_by_layer(layers.raw, layers.silver)


def reconcile_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest logged Bronze count against the Silver row count."""
    return audit.reconcile_layers(read_ingestion_log(spark, tables_dir), Layers.of(spark, tables_dir).silver)


def layer_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of every layer of one refresh."""
    return audit.layer_row_counts(Layers.of(spark, tables_dir).as_dict())


def gold_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals that must agree across the layers."""
    return audit.gold_consistency_check(Layers.of(spark, tables_dir).as_dict())


# -------------------------------------------------------------- corrections


def fix_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most common value among similar records for each missing one."""
    return corrections.fix_suggestions(Layers.of(spark, tables_dir).silver)


def likely_pii(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each record holds personal data, learned from the flagged ones."""
    return personal_data.likely_pii(Layers.of(spark, tables_dir).silver)


# ------------------------------------------------------ archive of refreshes


def governance_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's key figures for every archived refresh."""
    return history.governance_trend(read_raw_history(spark, tables_dir))


def refresh_diff(spark: SparkSession, tables_dir: str, from_time=None, to_time=None) -> DataFrame:
    """Logical tables whose score or tier changed between two refreshes."""
    return history.refresh_diff(read_raw_history(spark, tables_dir), from_time, to_time)


def stale_tables(spark: SparkSession, tables_dir: str, max_age_days: int = 30) -> DataFrame:
    """Logical tables not ingested, or not counted, for too long."""
    return history.stale_tables(read_raw_history(spark, tables_dir), read_ingestion_log(spark, tables_dir), max_age_days)


# ------------------------------------------------------------ ingestion log


# ----------------------------------------------------------- landing files


def review_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewed records decoded from the reviewers' workbooks."""
    return reviews.review_ingest(read_review_files(spark, tables_dir))


# -------------------------------------------------------------------- jobs


def job_store(spark: SparkSession, tables_dir: str) -> TableStore:
    """The table store the jobs write for one table directory: a folder named
    after it under the session's shared folder, so a rerun replaces the
    tables of the previous run."""
    path = tables_dir.rstrip("/")
    # Folders of the same name in different places get stores of their own.
    name = f"{posixpath.basename(path) or 'tables'}-{zlib.crc32(path.encode()):08x}"
    return TableStore.default(spark, f"govlens/{name}")


def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the accepted landing workbooks into the store's raw table and
    append their log rows; returns the appended rows."""
    return plans.bronze_ingest(read_landing_files(spark, tables_dir), job_store(spark, tables_dir))


def silver_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean and profile the raw table into the store; returns the reconciliation."""
    return plans.silver_refresh(
        read_raw(spark, tables_dir), read_ingestion_log(spark, tables_dir), job_store(spark, tables_dir)
    )


def gold_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh Silver from the raw table, then Gold from the stored Silver
    tables; returns the stored schema summary."""
    store = job_store(spark, tables_dir)
    plans.silver_refresh(read_raw(spark, tables_dir), read_ingestion_log(spark, tables_dir), store)
    return plans.gold_refresh(store)


def archive_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the current raw records to the archive; returns every refresh's size."""
    return plans.archive_refresh(
        read_raw(spark, tables_dir),
        read_ingestion_log(spark, tables_dir),
        job_store(spark, tables_dir),
        earlier=read_raw_history(spark, tables_dir),
    )


def column_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the versions of every archived column record and return them."""
    return plans.history_refresh(read_raw_history(spark, tables_dir), job_store(spark, tables_dir))


def apply_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corrected catalog; returns the records that reviewers changed."""
    silver = Layers.of(spark, tables_dir).silver
    return plans.apply_reviews(silver, review_ingest(spark, tables_dir), job_store(spark, tables_dir))


def publish_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Make every layer a named SQL table; returns their sizes."""
    return plans.publish_layers(
        read_raw(spark, tables_dir), read_ingestion_log(spark, tables_dir), job_store(spark, tables_dir)
    )


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the dashboard's datasets from the stored Gold tables, which are built
    first if there are none yet; returns their sizes."""
    store = job_store(spark, tables_dir)
    if not store.exists(SCHEMA_SUMMARY_TABLE):
        gold_refresh(spark, tables_dir)
    return plans.dashboard_refresh(store)
