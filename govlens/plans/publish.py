"""Jobs that hand results on: corrected records, named tables for SQL users and the
datasets of the dashboard."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from govlens.operators import clean, corrections, profile, reports, rollups, rules
from govlens.plans.gold import DETAIL_TABLE, SUMMARY_TABLE
from govlens.policy import DEFAULT_RULES, RuleSet
from govlens.sources.store import TableStore

CORRECTED_TABLE = "silver_corrected_columns"
UNMATCHED_TABLE = "unmatched_reviews"


def apply_reviews(silver: DataFrame, reviews: DataFrame, store: TableStore, rule_set: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Write the Silver records with the reviewers' corrections applied, and the
    reviews that match no record. Returns the records that changed."""
    silver = store.staged(silver, "records_to_correct")
    reviews = store.staged(reviews, "reviews")
    corrected = store.staged(corrections.corrected_records(silver, reviews, rule_set), "corrected_records")
    store.overwrite(corrected.select(*silver.columns), CORRECTED_TABLE)
    store.overwrite(corrections.unmatched_reviews(silver, reviews), UNMATCHED_TABLE)
    return corrected.where(F.size("corrected_fields") > 0).select(
        "table_id",
        "column_id",
        "data_steward",
        "security_classification",
        "certification_level",
        "corrected_fields",
        "completeness_before",
        "completeness_after",
    )


def _sizes(tables: dict[str, DataFrame], label: str) -> DataFrame:
    counts = [df.agg(F.lit(name).alias(label), F.count(F.lit(1)).alias("row_count")) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def publish_layers(raw: DataFrame, log: DataFrame, store: TableStore, rule_set: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Build every layer and make it a named table that SQL can select from. The
    files lie in the store; sessions that share the catalog see the same tables.
    Each layer is built from the published one before it. Returns their sizes."""
    spark = raw.sparkSession
    published: dict[str, DataFrame] = {}

    def publish(name: str, layer: DataFrame) -> DataFrame:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.split('.')[0]}")
        path = store.path(f"published/{name}")
        layer.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
        published[name] = spark.table(name)
        return published[name]

    raw = publish("bronze.raw_metadata", raw)
    publish("bronze.ingestion_log", log)
    silver = publish("silver.silver_metadata_columns", clean.silver_columns(raw))
    profiled = publish("silver.silver_table_profile", profile.table_profile(silver))
    detail = publish("gold.column_governance_detail", rules.column_governance_detail(silver, rule_set))
    summary = publish("gold.table_governance_summary", rollups.table_governance_summary(detail, profiled, rule_set))
    publish("gold.database_governance_summary", rollups.database_governance_summary(summary))
    return _sizes(published, "table_name")


def dashboard_refresh(store: TableStore) -> DataFrame:
    """Replace the dashboard's five datasets, from the stored Gold tables alone.
    Returns their sizes."""
    summary, detail = store.read(SUMMARY_TABLE), store.read(DETAIL_TABLE)
    datasets = {
        "exec_summary": reports.exec_summary(summary, detail),
        "maturity_distribution": reports.maturity_distribution(summary),
        "completeness_by_table": reports.completeness_by_table(summary, None),
        "compliance_risk": reports.compliance_risk(summary),
        # Sorted files let the dashboard read one table's records alone.
        "column_drilldown": detail.sort("logical_table_key"),
    }
    for name, dataset in datasets.items():
        store.overwrite(dataset, f"dashboard/{name}")
    return _sizes({name: store.read(f"dashboard/{name}") for name in datasets}, "dataset")
