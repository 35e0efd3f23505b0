"""Governance rules on cleaned column records.

Each rule adds columns with built-in expressions; they compose through
``DataFrame.transform`` and Catalyst collapses them into one projection, so
scoring is a single narrow pass with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from govlens.policy import DEFAULT_RULES, RuleSet
from govlens.operators.clean import SILVER_COLUMNS_SQL

DETAIL_COLUMNS = (
    "column_id",
    "column_name",
    "table_id",
    "logical_table_key",
    "table_name",
    "schema_name",
    "database_name",
    "system_name",
    "pii_flag",
    "critical_data_element_flag",
    "security_classification",
    "data_steward",
    "certification_level",
    "row_completeness_pct",
    "pii_non_compliant",
    "unowned",
    "uncertified",
)


def row_completeness(df: DataFrame, fields=None) -> DataFrame:
    """Add ``filled_count`` (non-NULL values among ``fields``) and
    ``row_completeness_pct`` (filled / fields * 100, unrounded).

    Only NULL counts as missing: score cleaned records, or '' counts as filled.
    """
    fields = tuple(DEFAULT_RULES.tier2_fields if fields is None else fields)
    if not fields:
        raise ValueError("row_completeness needs at least one field")
    if len(set(fields)) != len(fields):
        raise ValueError("row_completeness fields must be distinct")
    filled = sum((F.col(f).isNotNull().cast("int") for f in fields), F.lit(0))
    return df.withColumn("filled_count", filled.cast("int")).withColumn(
        "row_completeness_pct", (F.col("filled_count") / F.lit(len(fields))) * F.lit(100)
    )


def flag_pii_non_compliant(df: DataFrame) -> DataFrame:
    """``pii_non_compliant``: personal data without a security classification.
    A NULL flag counts as not personal; the result is never NULL."""
    return df.withColumn(
        "pii_non_compliant",
        F.col("pii_flag").eqNullSafe(F.lit(True)) & F.col("security_classification").isNull(),
    )


def flag_unowned(df: DataFrame) -> DataFrame:
    """``unowned``: no data steward."""
    return df.withColumn("unowned", F.col("data_steward").isNull())


def flag_uncertified(df: DataFrame) -> DataFrame:
    """``uncertified``: no certification level."""
    return df.withColumn("uncertified", F.col("certification_level").isNull())


def maturity_tier(df: DataFrame, score_col: str = "table_completeness_pct", rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """``maturity_tier``: High from ``rules.high_min``, Medium from
    ``rules.medium_min``, otherwise Low."""
    return df.withColumn("maturity_tier", tier_of(F.col(score_col), rules.high_min, rules.medium_min))


def tier_of(score, high_min, medium_min):
    return (
        F.when(score >= F.lit(float(high_min)), F.lit("High"))
        .when(score >= F.lit(float(medium_min)), F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )


def column_governance_detail(silver: DataFrame, rules: RuleSet = DEFAULT_RULES, keep=()) -> DataFrame:
    """Score every Silver record and flag its violations (17 columns, after
    those named in ``keep``)."""
    return (
        silver.transform(lambda d: row_completeness(d, rules.tier2_fields))
        .transform(flag_pii_non_compliant)
        .transform(flag_unowned)
        .transform(flag_uncertified)
        .select(*keep, *DETAIL_COLUMNS)
    )


def default_certification(detail: DataFrame, rules: RuleSet = DEFAULT_RULES) -> DataFrame:
    """Display view of the detail: a missing certification reads as
    ``rules.default_certification``. Score and ``uncertified`` keep the gap,
    because they were computed before the substitution."""
    return detail.withColumn(
        "certification_level",
        F.coalesce(F.col("certification_level"), F.lit(rules.default_certification)),
    ).select(*DETAIL_COLUMNS)


# DuckDB reference SQL over a view named raw_metadata.

_FILLED_SQL = " + ".join(
    f"(CASE WHEN {f} IS NOT NULL THEN 1 ELSE 0 END)" for f in DEFAULT_RULES.tier2_fields
)

ROW_COMPLETENESS_SQL = f"""
SELECT table_id, column_id, CAST({_FILLED_SQL} AS INTEGER) AS filled_count,
       (({_FILLED_SQL}) / 6) * 100 AS row_completeness_pct
FROM ({SILVER_COLUMNS_SQL}) silver
"""

COLUMN_GOVERNANCE_DETAIL_SQL = f"""
SELECT column_id, column_name, table_id, logical_table_key, table_name, schema_name,
       database_name, system_name, pii_flag, critical_data_element_flag,
       security_classification, data_steward, certification_level,
       (({_FILLED_SQL}) / 6) * 100 AS row_completeness_pct,
       (coalesce(pii_flag, false) AND security_classification IS NULL) AS pii_non_compliant,
       data_steward IS NULL AS unowned,
       certification_level IS NULL AS uncertified
FROM ({SILVER_COLUMNS_SQL}) silver
"""

DEFAULT_CERTIFICATION_SQL = f"""
SELECT column_id, column_name, table_id, logical_table_key, table_name, schema_name,
       database_name, system_name, pii_flag, critical_data_element_flag,
       security_classification, data_steward, coalesce(certification_level, 'Uncertified') AS certification_level,
       row_completeness_pct, pii_non_compliant, unowned, uncertified
FROM ({COLUMN_GOVERNANCE_DETAIL_SQL}) detail
"""
