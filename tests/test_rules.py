"""Scoring and tiers over small catalogs, with results worked out by hand."""

import pytest

from govlens.operators import profile, rules
from govlens.policy import DEFAULT_RULES, TIER2_FIELDS


def catalog(spark):
    """Three records made up for the test: complete, half filled and bare."""
    ddl = "name string, pii_flag boolean, " + ", ".join(f"{f} string" for f in TIER2_FIELDS)
    full = ["text"] * 6
    half = [None if f in ("data_steward", "certification_level", "table_desc") else "text" for f in TIER2_FIELDS]
    rows = [["full", True, *full], ["half", True, *half], ["bare", True, *[None] * 6], ["plain", None, *[None] * 6]]
    return spark.createDataFrame(rows, ddl)


def by_name(df, *columns):
    return {r["name"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_completeness_and_flags_of_a_catalog(spark):
    scored = rules.row_completeness(catalog(spark))
    flagged = rules.flag_uncertified(rules.flag_unowned(rules.flag_pii_non_compliant(scored)))
    columns = ("filled_count", "row_completeness_pct", "pii_non_compliant", "unowned", "uncertified")
    assert by_name(flagged, *columns) == {
        "full": (6, 100.0, False, False, False),
        "half": (3, 50.0, False, True, True),
        "bare": (0, 0.0, True, True, True),
        "plain": (0, 0.0, False, True, True),
    }


def test_chosen_fields(spark):
    scored = rules.row_completeness(catalog(spark), ["data_steward", "column_desc"])
    assert by_name(scored, "row_completeness_pct")["half"] == (50.0,)
    for wrong in ([], ["data_steward", "data_steward"]):
        with pytest.raises(ValueError):
            rules.row_completeness(catalog(spark), wrong)


def test_tiers_change_with_the_thresholds(spark):
    tables = spark.createDataFrame([("a", 95.0), ("b", 70.0), ("c", 12.5)], "name string, table_completeness_pct double")
    assert by_name(rules.maturity_tier(tables), "maturity_tier") == {"a": ("High",), "b": ("Medium",), "c": ("Low",)}
    lenient = rules.maturity_tier(tables, rules=DEFAULT_RULES.with_thresholds(70, 10))
    assert by_name(lenient, "maturity_tier") == {"a": ("High",), "b": ("High",), "c": ("Medium",)}


def test_standard_width(spark):
    # Widths 4 and 6 are equally common; the larger one is the standard.
    ddl = "logical_table_key string, column_count bigint"
    tables = spark.createDataFrame([("a", 4), ("b", 6), ("c", 9), ("d", 6), ("e", 4)], ddl)
    row = profile.standard_width(tables).first()
    assert (row["standard_column_count"], row["tables_with_standard"], row["logical_tables"]) == (6, 2, 5)
    checked = profile.check_structural_compliance(tables).where("is_structurally_compliant").collect()
    assert {r["logical_table_key"] for r in checked} == {"b", "d"}
    assert profile.standard_width(tables.limit(0)).count() == 0
