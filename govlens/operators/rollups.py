"""Gold rollups: per logical table, per legacy table_id and per schema.

Scores are computed from integer counts and rounded half up exactly
(``functions.rounding``): a table's score is the mean of its records' scores
rounded to 2 places, and the schema-level score is the unweighted mean of
those rounded table scores, rounded to 1 place.

Scale: every rollup is a ``groupBy`` whose aggregates are sums and counts, so
Spark combines them map-side and a key holding a third of all records (such
as the bucket of records that export no hierarchy) shrinks to one row per
task before the shuffle. The one join attaches the profile (one row per key)
to the summary (a few rows per key): both sides are already aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from govlens.functions import half_up_div, half_up_pct, hundredths_of
from govlens.operators.profile import TABLE_PROFILE_SQL
from govlens.operators.rules import COLUMN_GOVERNANCE_DETAIL_SQL, tier_of
from govlens.policy import DEFAULT_RULES, RuleSet

NAME_PATH = ("table_name", "schema_name", "database_name", "system_name")
SUMMARY_KEYS = ("logical_table_key",) + NAME_PATH

SUMMARY_COLUMNS = SUMMARY_KEYS + (
    "table_completeness_pct",
    "total_columns",
    "pii_non_compliant_count",
    "unowned_count",
    "uncertified_count",
    "maturity_tier",
    "column_count",
    "standard_column_count",
    "is_structurally_compliant",
)

TABLE_ID_SUMMARY_COLUMNS = (
    "table_id",
    "table_completeness_pct",
    "total_columns",
    "pii_non_compliant_count",
    "unowned_count",
    "uncertified_count",
    "maturity_tier",
)

SCHEMA_SUMMARY_COLUMNS = (
    "database_name",
    "system_name",
    "schema_name",
    "total_tables",
    "total_columns",
    "avg_completeness_pct",
    "total_pii_noncompliant",
    "total_unowned_columns",
    "total_uncertified_columns",
    "high_maturity_table_count",
    "medium_maturity_table_count",
    "low_maturity_table_count",
    "pct_structurally_compliant",
)


def _filled_of(detail_pct: Column, fields: int) -> Column:
    """Recover a record's filled-field count from its unrounded score."""
    return F.round(detail_pct * F.lit(fields) / F.lit(100)).cast("bigint")


def score_measures(detail: DataFrame, keys, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Group detail rows by ``keys`` and compute the table-grain measures:
    rounded score, rows, the three violation counts and the tier."""
    k = len(rules.tier2_fields)
    agg = detail.groupBy(*keys).agg(
        F.sum(_filled_of(F.col("row_completeness_pct"), k)).alias("_filled"),
        F.count(F.lit(1)).alias("total_columns"),
        F.count_if(F.col("pii_non_compliant")).alias("pii_non_compliant_count"),
        F.count_if(F.col("unowned")).alias("unowned_count"),
        F.count_if(F.col("uncertified")).alias("uncertified_count"),
    )
    score = (
        half_up_div(F.col("_filled") * F.lit(10000), F.col("total_columns") * F.lit(k)).cast("double")
        / F.lit(100.0)
    )
    return (
        agg.withColumn("table_completeness_pct", score)
        .withColumn("maturity_tier", tier_of(F.col("table_completeness_pct"), rules.high_min, rules.medium_min))
        .drop("_filled")
    )


def table_governance_summary(detail: DataFrame, profile: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """The official summary: one row per logical table key and name path.

    Colliding name paths (several paths giving one key) form separate rows
    that share the one profile row of their key.
    """
    scored = score_measures(detail, SUMMARY_KEYS, rules)
    structure = profile.select(
        "logical_table_key", "column_count", "standard_column_count", "is_structurally_compliant"
    )
    return scored.join(structure, "logical_table_key", "left").select(*SUMMARY_COLUMNS)


def table_id_summary(detail: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Legacy rollup by source ``table_id`` ('' is an id), with the same
    measures as the official summary."""
    return score_measures(detail, ("table_id",), rules).select(*TABLE_ID_SUMMARY_COLUMNS)


def mean_score_tenths(pct_col: str = "table_completeness_pct") -> Column:
    """Aggregate: unweighted mean of rounded 2-place scores, rounded half up to
    1 place, as a double; NULL over no rows."""
    return half_up_div(F.sum(hundredths_of(F.col(pct_col))), F.count(F.lit(1)) * F.lit(10)).cast(
        "double"
    ) / F.lit(10.0)


def database_governance_summary(summary: DataFrame) -> DataFrame:
    """Schema-level rollup of the table summary.

    Groups by database (NULL shown as, and merged with, 'unknown_database'),
    system and schema (their NULLs stay NULL and group together).
    """
    n = F.count(F.lit(1))
    return (
        summary.groupBy(
            F.coalesce(F.col("database_name"), F.lit("unknown_database")).alias("database_name"),
            "system_name",
            "schema_name",
        )
        .agg(
            n.alias("total_tables"),
            F.sum("total_columns").cast("bigint").alias("total_columns"),
            mean_score_tenths().alias("avg_completeness_pct"),
            F.sum("pii_non_compliant_count").cast("bigint").alias("total_pii_noncompliant"),
            F.sum("unowned_count").cast("bigint").alias("total_unowned_columns"),
            F.sum("uncertified_count").cast("bigint").alias("total_uncertified_columns"),
            F.count_if(F.col("maturity_tier") == "High").alias("high_maturity_table_count"),
            F.count_if(F.col("maturity_tier") == "Medium").alias("medium_maturity_table_count"),
            F.count_if(F.col("maturity_tier") == "Low").alias("low_maturity_table_count"),
            half_up_pct(F.count_if(F.col("is_structurally_compliant")), n, 1).alias(
                "pct_structurally_compliant"
            ),
        )
        .select(*SCHEMA_SUMMARY_COLUMNS)
    )


# DuckDB reference SQL over a view named raw_metadata.

def _score_sql(keys: str) -> str:
    return f"""
SELECT {keys},
       CAST((20000 * sum(CAST(round(row_completeness_pct * 6 / 100) AS BIGINT)) + 6 * count(*)) // (12 * count(*)) AS DOUBLE) / 100
           AS table_completeness_pct,
       CAST(count(*) AS BIGINT) AS total_columns,
       CAST(count(*) FILTER (WHERE pii_non_compliant) AS BIGINT) AS pii_non_compliant_count,
       CAST(count(*) FILTER (WHERE unowned) AS BIGINT) AS unowned_count,
       CAST(count(*) FILTER (WHERE uncertified) AS BIGINT) AS uncertified_count
FROM ({COLUMN_GOVERNANCE_DETAIL_SQL}) detail
GROUP BY {keys}
"""


_TIER_SQL = (
    "CASE WHEN table_completeness_pct >= 90 THEN 'High' "
    "WHEN table_completeness_pct >= 50 THEN 'Medium' ELSE 'Low' END"
)

TABLE_GOVERNANCE_SUMMARY_SQL = f"""
SELECT s.logical_table_key, s.table_name, s.schema_name, s.database_name, s.system_name,
       s.table_completeness_pct, s.total_columns, s.pii_non_compliant_count, s.unowned_count,
       s.uncertified_count, {_TIER_SQL} AS maturity_tier,
       p.column_count, p.standard_column_count, p.is_structurally_compliant
FROM ({_score_sql("logical_table_key, table_name, schema_name, database_name, system_name")}) s
LEFT JOIN ({TABLE_PROFILE_SQL}) p ON s.logical_table_key = p.logical_table_key
"""

TABLE_ID_SUMMARY_SQL = f"""
SELECT table_id, table_completeness_pct, total_columns, pii_non_compliant_count, unowned_count,
       uncertified_count, {_TIER_SQL} AS maturity_tier
FROM ({_score_sql("table_id")}) s
"""


def mean_tenths_sql(pct: str = "table_completeness_pct") -> str:
    return f"CAST((2 * sum(CAST(round({pct} * 100) AS BIGINT)) + 10 * count(*)) // (20 * count(*)) AS DOUBLE) / 10"


def pct_tenths_sql(part: str, whole: str) -> str:
    return f"CAST((2000 * ({part}) + ({whole})) // (2 * ({whole})) AS DOUBLE) / 10"


DATABASE_GOVERNANCE_SUMMARY_SQL = f"""
SELECT coalesce(database_name, 'unknown_database') AS database_name, system_name, schema_name,
       CAST(count(*) AS BIGINT) AS total_tables,
       CAST(sum(total_columns) AS BIGINT) AS total_columns,
       {mean_tenths_sql()} AS avg_completeness_pct,
       CAST(sum(pii_non_compliant_count) AS BIGINT) AS total_pii_noncompliant,
       CAST(sum(unowned_count) AS BIGINT) AS total_unowned_columns,
       CAST(sum(uncertified_count) AS BIGINT) AS total_uncertified_columns,
       CAST(count(*) FILTER (WHERE maturity_tier = 'High') AS BIGINT) AS high_maturity_table_count,
       CAST(count(*) FILTER (WHERE maturity_tier = 'Medium') AS BIGINT) AS medium_maturity_table_count,
       CAST(count(*) FILTER (WHERE maturity_tier = 'Low') AS BIGINT) AS low_maturity_table_count,
       {pct_tenths_sql("count(*) FILTER (WHERE is_structurally_compliant)", "count(*)")} AS pct_structurally_compliant
FROM ({TABLE_GOVERNANCE_SUMMARY_SQL}) summary
GROUP BY coalesce(database_name, 'unknown_database'), system_name, schema_name
"""
