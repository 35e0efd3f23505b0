"""Reading the catalog's tables.

A table directory holds one Parquet dataset per table, named ``<table>.parquet``.
Readers return lazy DataFrames; Catalyst prunes columns and pushes filters into
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 26 raw catalog columns, in the order catalog exports write them.
RAW_COLUMNS = (
    "column_id",
    "column_name",
    "column_desc",
    "term_name",
    "term_description",
    "security_classification",
    "critical_data_element_flag",
    "pii_flag",
    "term_subdomain",
    "data_steward",
    "table_id",
    "table_name",
    "table_desc",
    "table_owner_in_source",
    "schema_id",
    "schema_name",
    "database_id",
    "database_name",
    "system_id",
    "system_name",
    "location",
    "total_record_count",
    "invalid_record_count",
    "tag_name",
    "tag_value",
    "certification_level",
)

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

INGESTION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("record_count", T.LongType(), True),
        T.StructField("ingested_at", T.TimestampType(), True),
        T.StructField("source_file", T.StringType(), True),
    ]
)

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("modified_at", T.TimestampType(), True),
        T.StructField("length", T.LongType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a table directory."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Bronze table of raw catalog records: 26 nullable strings."""
    return read_table(spark, tables_dir, "raw_metadata").select(*RAW_COLUMNS)


def read_ingestion_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ingestion_log").select(
        *[f.name for f in INGESTION_LOG_SCHEMA.fields]
    )


def read_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files kept as a table (path, modified_at, length, content)."""
    return read_table(spark, tables_dir, "landing_files").select(
        *[f.name for f in LANDING_SCHEMA.fields]
    )


def read_raw_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive of earlier refreshes: their time and the 26 raw columns."""
    return read_table(spark, tables_dir, "raw_history").select("ingested_at", *RAW_COLUMNS)


def read_review_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbooks that reviewers filled in, with the columns of landing files."""
    return read_table(spark, tables_dir, "review_files").select(*[f.name for f in LANDING_SCHEMA.fields])


def read_governance_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "governance_fields")
