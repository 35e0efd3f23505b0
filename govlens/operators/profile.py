"""Silver profile per logical table and the catalog's standard width.

The profile has one row per ``logical_table_key``: representative attributes,
record counts, gap counts, presence flags and structural compliance. The
standard width is the width most logical tables have; it is attached to every
profile row as a scalar subquery, so no table is crossed with another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from govlens.operators.clean import SILVER_COLUMNS_SQL

# Attributes represented by their smallest non-NULL value in code point order,
# which is repeatable and prefers a real value over NULL.
REPRESENTATIVE_FIELDS = (
    "table_name",
    "table_desc",
    "schema_name",
    "database_name",
    "system_name",
    "location",
)

PROFILE_COLUMNS = (
    "logical_table_key",
    "table_name",
    "table_desc",
    "schema_name",
    "database_name",
    "system_name",
    "location",
    "domain",
    "certification_level",
    "total_record_count",
    "invalid_record_count",
    "column_count",
    "columns_missing_desc",
    "pii_column_count",
    "has_data_steward",
    "has_table_desc",
    "has_source_tag",
    "has_security_classification",
    "standard_column_count",
    "is_structurally_compliant",
)


def profile_attributes(silver: DataFrame) -> DataFrame:
    """Aggregate Silver records per logical table (no standard width yet).

    Column ids are counted apart, so only they are shuffled for each record; all
    else is first combined inside each task."""
    widths = silver.groupBy("logical_table_key").agg(F.count_distinct("column_id").alias("column_count"))
    attributes = silver.groupBy("logical_table_key").agg(
        *[F.min(c).alias(c) for c in REPRESENTATIVE_FIELDS],
        F.max(F.when(F.col("tag_name") == F.lit("domain"), F.col("tag_value"))).alias("domain"),
        F.min("certification_level").alias("certification_level"),
        F.max("total_record_count").alias("total_record_count"),
        F.max("invalid_record_count").alias("invalid_record_count"),
        F.count_if(F.col("column_desc").isNull()).alias("columns_missing_desc"),
        F.count_if(F.col("pii_flag")).alias("pii_column_count"),
        F.bool_or(F.col("data_steward").isNotNull()).alias("has_data_steward"),
        F.bool_or(F.col("table_desc").isNotNull()).alias("has_table_desc"),
        F.bool_or(F.col("tag_name").isNotNull()).alias("has_source_tag"),
        F.bool_or(F.col("security_classification").isNotNull()).alias("has_security_classification"),
    )
    return attributes.join(widths, "logical_table_key")


def width_histogram(profile: DataFrame) -> DataFrame:
    """Logical tables per width: (column_count, tables). At most one row per
    distinct width, however large the catalog."""
    return profile.groupBy("column_count").agg(F.count(F.lit(1)).alias("tables"))


def standard_width(profile: DataFrame) -> DataFrame:
    """One row: the width held by the most logical tables (ties go to the
    larger width), how many tables have it, and how many tables there are.
    No row for an empty catalog."""
    hist = width_histogram(profile)
    top = hist.orderBy(F.desc("tables"), F.desc("column_count")).limit(1)
    return top.select(
        F.col("column_count").cast("int").alias("standard_column_count"),
        F.col("tables").alias("tables_with_standard"),
        hist.agg(F.sum("tables")).scalar().cast("bigint").alias("logical_tables"),
    )


def check_structural_compliance(profile: DataFrame, standard_column_count=None) -> DataFrame:
    """Add ``standard_column_count`` and ``is_structurally_compliant``
    (width exactly equals the standard). The standard is a given number, or
    computed from ``profile`` itself as a scalar subquery."""
    if standard_column_count is None:
        std = standard_width(profile).select("standard_column_count").scalar()
    else:
        std = F.lit(int(standard_column_count))
    return profile.withColumn("standard_column_count", std.cast("int")).withColumn(
        "is_structurally_compliant", F.col("column_count") == F.col("standard_column_count")
    )


def table_profile(silver: DataFrame) -> DataFrame:
    """The Silver quality profile per logical table, with structural compliance."""
    return check_structural_compliance(profile_attributes(silver)).select(*PROFILE_COLUMNS)


def structural_noncompliance(profile: DataFrame) -> DataFrame:
    """Profile rows whose width differs from the standard, largest gap first."""
    gap = (F.col("column_count") - F.col("standard_column_count")).cast("bigint")
    return (
        profile.where(~F.col("is_structurally_compliant"))
        .select(
            "logical_table_key",
            "column_count",
            "standard_column_count",
            gap.alias("gap"),
        )
        .orderBy(F.abs(F.col("gap")).desc(), F.col("logical_table_key").asc())
    )


# DuckDB reference SQL over a view named raw_metadata.

PROFILE_ATTRIBUTES_SQL = f"""
SELECT logical_table_key,
       min(table_name) AS table_name, min(table_desc) AS table_desc,
       min(schema_name) AS schema_name, min(database_name) AS database_name,
       min(system_name) AS system_name, min(location) AS location,
       max(CASE WHEN tag_name = 'domain' THEN tag_value END) AS domain,
       min(certification_level) AS certification_level,
       max(total_record_count) AS total_record_count,
       max(invalid_record_count) AS invalid_record_count,
       CAST(count(DISTINCT column_id) AS BIGINT) AS column_count,
       CAST(count(*) FILTER (WHERE column_desc IS NULL) AS BIGINT) AS columns_missing_desc,
       CAST(count(*) FILTER (WHERE pii_flag) AS BIGINT) AS pii_column_count,
       bool_or(data_steward IS NOT NULL) AS has_data_steward,
       bool_or(table_desc IS NOT NULL) AS has_table_desc,
       bool_or(tag_name IS NOT NULL) AS has_source_tag,
       bool_or(security_classification IS NOT NULL) AS has_security_classification
FROM ({SILVER_COLUMNS_SQL}) silver
GROUP BY logical_table_key
"""

STANDARD_COLUMN_COUNT_SQL = f"""
WITH profile AS ({PROFILE_ATTRIBUTES_SQL}),
hist AS (SELECT column_count, count(*) AS tables FROM profile GROUP BY column_count)
SELECT CAST(column_count AS INTEGER) AS standard_column_count,
       CAST(tables AS BIGINT) AS tables_with_standard,
       CAST((SELECT sum(tables) FROM hist) AS BIGINT) AS logical_tables
FROM hist ORDER BY tables DESC, column_count DESC LIMIT 1
"""

TABLE_PROFILE_SQL = f"""
WITH profile AS ({PROFILE_ATTRIBUTES_SQL}),
std AS (SELECT column_count AS standard_column_count
        FROM (SELECT column_count, count(*) AS tables FROM profile GROUP BY column_count)
        ORDER BY tables DESC, column_count DESC LIMIT 1)
SELECT profile.*, CAST((SELECT standard_column_count FROM std) AS INTEGER) AS standard_column_count,
       profile.column_count = (SELECT standard_column_count FROM std) AS is_structurally_compliant
FROM profile
"""

STRUCTURAL_NONCOMPLIANCE_SQL = f"""
SELECT logical_table_key, column_count, standard_column_count,
       CAST(column_count - standard_column_count AS BIGINT) AS gap
FROM ({TABLE_PROFILE_SQL}) p
WHERE NOT is_structurally_compliant
ORDER BY abs(column_count - standard_column_count) DESC, logical_table_key ASC
"""
