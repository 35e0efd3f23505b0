"""Hot keys: a pair repeated across a third of the rows and a logical table
holding another third must give the same results as the reference SQL."""

import os

import pytest
from pyspark.sql import functions as F

from compare import diff, duckdb_over
from govlens import queries as q
from govlens.operators import clean, rollups
from govlens.sources.tables import RAW_COLUMNS, RAW_SCHEMA


@pytest.fixture(scope="module")
def skewed(spark, data_root, tmp_path_factory):
    base = spark.read.parquet(os.path.join(data_root, "sf0.001", "raw_metadata.parquet")).select(*RAW_COLUMNS)
    n = base.count()
    # One record copied n // 2 times, with a few padded variants of its ids.
    hot = tuple("H1" if c == "column_id" else "TH" if c == "table_id" else f"{c} value" for c in RAW_COLUMNS)
    padded = tuple(" H1 " if c == "column_id" else v for c, v in zip(RAW_COLUMNS, hot))
    copies = spark.createDataFrame([hot] * (n // 2) + [padded] * 7, RAW_SCHEMA)
    # n // 2 distinct records with no hierarchy at all: one very large logical table.
    nameless = spark.range(n // 2).select(
        *[
            (F.concat(F.lit("B"), F.col("id").cast("string")) if c == "column_id"
             else F.concat(F.lit("TB"), F.col("id").cast("string")) if c == "table_id"
             else F.when(F.col("id") % 3 == 0, F.lit("x")) if c in ("column_desc", "data_steward")
             else F.lit(None).cast("string")).alias(c)
            for c in RAW_COLUMNS
        ]
    )
    folder = str(tmp_path_factory.mktemp("skewed"))
    base.unionByName(copies).unionByName(nameless).repartition(6).write.parquet(os.path.join(folder, "raw_metadata.parquet"))
    return folder


@pytest.mark.parametrize(
    "name,sql",
    [
        ("dedupe_records", clean.DEDUPE_RECORDS_SQL),
        ("rejected_records", clean.REJECTED_RECORDS_SQL),
        ("table_governance_summary", rollups.TABLE_GOVERNANCE_SUMMARY_SQL),
        ("database_governance_summary", rollups.DATABASE_GOVERNANCE_SUMMARY_SQL),
    ],
)
def test_hot_keys_match_reference_sql(spark, skewed, name, sql):
    problem = diff(getattr(q, name)(spark, skewed), duckdb_over(skewed), sql)
    assert not problem, problem


def test_hot_pair_keeps_one_record(spark, skewed):
    kept = q.dedupe_records(spark, skewed).where(F.trim("column_id") == "H1").collect()
    assert len(kept) == 1 and kept[0]["column_id"] == " H1 "
