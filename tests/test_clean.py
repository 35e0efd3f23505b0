"""Deduplication, cleaning and quarantine on small hand-built rows."""

from pyspark.sql import functions as F

from govlens.operators import clean, profile, rollups, rules
from govlens.sources.tables import RAW_COLUMNS, RAW_SCHEMA


def raw_rows(spark, rows):
    """Rows given as dicts of the raw columns they set; other columns are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_COLUMNS) for r in rows], RAW_SCHEMA)


def test_padding_variants_collapse_to_the_smallest_raw_id(spark):
    df = raw_rows(
        spark,
        [
            {"column_id": "C1 ", "table_id": "T1", "column_desc": "b"},
            {"column_id": " C1", "table_id": "T1", "column_desc": "c"},
            {"column_id": "C1", "table_id": "T1 ", "column_desc": "a"},
        ],
    )
    kept = clean.dedupe_records(df).collect()
    assert len(kept) == 1 and kept[0]["column_id"] == " C1" and kept[0]["column_desc"] == "c"
    silver = clean.silver_columns(df).first()
    assert silver["column_id"] == "C1" and silver["table_id"] == "T1"


def test_choice_does_not_depend_on_partitioning(spark):
    rows = [{"column_id": "C1", "table_id": "T1", "column_desc": d} for d in ("z", None, "m", "a")]
    df = raw_rows(spark, rows)
    a = clean.dedupe_records(df).collect()
    b = clean.dedupe_records(df.repartition(7)).collect()
    c = clean.dedupe_records(df.orderBy(F.desc("column_desc"))).collect()
    assert a == b == c
    assert a[0]["column_desc"] == "a"


def test_null_sorts_after_every_value(spark):
    df = raw_rows(spark, [{"column_id": "C1", "table_id": "T1", "column_name": None}, {"column_id": "C1", "table_id": "T1", "column_name": "zz"}])
    assert clean.dedupe_records(df).first()["column_name"] == "zz"


def test_null_ids_are_dropped_and_blank_ids_kept(spark):
    df = raw_rows(
        spark,
        [
            {"column_id": None, "table_id": "T1"},
            {"column_id": "C1", "table_id": None},
            {"column_id": "  ", "table_id": "T2"},
            {"column_id": " ", "table_id": "T2"},
        ],
    )
    silver = clean.silver_columns(df).collect()
    assert [(r["table_id"], r["column_id"]) for r in silver] == [("T2", "")]


def test_rejected_records_account_for_every_row(spark):
    base = {"column_id": "C1", "table_id": "T1", "column_desc": "same"}
    df = raw_rows(
        spark,
        [
            base, base, base,  # an exact repeat, three copies
            {"column_id": "C1 ", "table_id": "T1", "column_desc": "other"},
            {"column_id": None, "table_id": "T1"},
            {"column_id": "C2", "table_id": "T1"},
        ],
    )
    rejected = clean.rejected_records(df)
    kept = clean.dedupe_records(df)
    assert kept.count() + rejected.count() == df.count()
    reasons = sorted((r["reason"], r["column_id"], r["kept_column_id"]) for r in rejected.collect())
    assert reasons == [
        ("duplicate", "C1", "C1"),
        ("duplicate", "C1", "C1"),
        ("duplicate", "C1 ", "C1"),
        ("null_id", None, None),
    ]


def test_rejected_copies_of_a_heavily_repeated_row(spark):
    # More copies than one expansion chunk holds.
    n = clean.COPY_CHUNK * 2 + 5
    row = tuple("C9" if c == "column_id" else "T9" if c == "table_id" else None for c in RAW_COLUMNS)
    df = spark.createDataFrame([row] * n, RAW_SCHEMA)
    assert clean.rejected_records(df).count() == n - 1


def test_cleaning_rules(spark):
    df = raw_rows(
        spark,
        [
            {
                "column_id": " C1 ",
                "table_id": "T1",
                "column_name": " name ",
                "column_desc": "   ",
                "security_classification": " highly CONFIDENTIAL ",
                "certification_level": "",
                "pii_flag": " true ",
                "critical_data_element_flag": "maybe",
                "total_record_count": "12.0",
                "invalid_record_count": " 12 ",
                "data_steward": "\tsteward ",
                "system_name": " alpha ",
                "table_name": "t",
            }
        ],
    )
    r = clean.silver_columns(df).first()
    assert r["column_id"] == "C1" and r["column_name"] == "name"
    assert r["column_desc"] is None and r["certification_level"] is None
    assert r["security_classification"] == "Highly Confidential"
    assert r["pii_flag"] is True and r["critical_data_element_flag"] is None
    assert r["total_record_count"] is None and r["invalid_record_count"] == 12
    assert r["data_steward"] == "\tsteward"
    assert r["logical_table_key"] == "alpha.unknown_database.unknown_schema.t"
    assert r["_silver_loaded_at"] is not None


def test_colliding_name_paths_share_one_profile_row(spark):
    df = raw_rows(
        spark,
        [
            {"column_id": "C1", "table_id": "T1", "system_name": "s", "schema_name": "c", "table_name": "t"},
            {"column_id": "C2", "table_id": "T2", "system_name": "s", "database_name": "unknown_database", "schema_name": "c", "table_name": "t"},
        ],
    )
    silver = clean.silver_columns(df)
    prof = profile.table_profile(silver)
    summary = rollups.table_governance_summary(rules.column_governance_detail(silver), prof)
    assert prof.count() == 1 and summary.count() == 2
    assert {r["column_count"] for r in summary.collect()} == {2}


def test_one_id_under_two_table_ids(spark):
    df = raw_rows(
        spark,
        [
            {"column_id": "C1", "table_id": "T1", "system_name": "s", "database_name": "d", "schema_name": "c", "table_name": "t"},
            {"column_id": "C1", "table_id": "T2", "system_name": "s", "database_name": "d", "schema_name": "c", "table_name": "t"},
        ],
    )
    silver = clean.silver_columns(df)
    summary = rollups.table_governance_summary(rules.column_governance_detail(silver), profile.table_profile(silver)).first()
    assert summary["total_columns"] == 2 and summary["column_count"] == 1


def test_table_score_rounds_half_up_exactly(spark):
    # 16 records with 3 filled fields in total: 3 / 96 = 3.125%, which rounds to 3.13.
    rows = []
    for i in range(16):
        r = {"column_id": f"C{i}", "table_id": f"T{i}", "system_name": "s", "database_name": "d", "schema_name": "c", "table_name": "t"}
        if i < 3:
            r["column_desc"] = "described"
        rows.append(r)
    silver = clean.silver_columns(raw_rows(spark, rows))
    summary = rollups.table_governance_summary(rules.column_governance_detail(silver), profile.table_profile(silver)).first()
    assert summary["table_completeness_pct"] == 3.13 and summary["maturity_tier"] == "Low"


def test_only_rows_of_repeated_pairs_are_ranked(spark):
    rows = spark.range(3_000).select(F.concat(F.lit("t"), "id").alias("table_id"), F.lit("c").alias("column_id"), "id")
    raw = rows.union(rows.where("id % 100 = 0").withColumn("table_id", F.concat("table_id", F.lit(" "))))
    marked = [r["id"] for r in clean._mark_repeated(raw, raw).where("_repeated").collect()]
    assert all(marked.count(i) == 2 for i in range(0, 3_000, 100)) and len(marked) < 90
