"""Reports whose result is not one exact table, checked by their laws or by a
brute-force computation over the same rows."""

import math
import os

import pytest
from pyspark.sql import functions as F
from govlens.operators import reports
from govlens.queries import Layers


@pytest.fixture(scope="module")
def layers(spark, data_root):
    return Layers.of(spark, os.path.join(data_root, "odd"))


def test_column_findings_follow_the_flags(layers):
    findings = reports.column_findings(layers.detail)
    counts = {r["finding"]: r["count"] for r in findings.groupBy("finding").count().collect()}
    for kind in reports.FINDING_KINDS:
        assert counts.get(kind, 0) == layers.detail.where(F.col(kind)).count()
    blank = findings.where(
        F.col("what").isNull() | F.col("why").isNull() | F.col("fix").isNull() | (F.length("what") == 0)
    )
    assert blank.count() == 0
    only_unowned = reports.column_findings(layers.detail, ["unowned"])
    assert {r["finding"] for r in only_unowned.select("finding").distinct().collect()} == {"unowned"}
    with pytest.raises(ValueError):
        reports.column_findings(layers.detail, ["nonsense"])


def test_table_findings_follow_the_counts(layers):
    findings = reports.table_findings(layers.summary)
    for kind, col in reports.FINDING_COUNT_COLUMNS.items():
        got = findings.where(F.col("finding") == kind).agg(F.count(F.lit(1)), F.sum("affected_columns")).first()
        want = layers.summary.where(F.col(col) > 0).agg(F.count(F.lit(1)), F.sum(col)).first()
        assert tuple(got) == tuple(want)


def test_quantiles_are_scores_within_the_rank_error(layers):
    scores = sorted(r[0] for r in layers.summary.select("table_completeness_pct").collect())
    n = len(scores)
    for r in reports.completeness_quantiles(layers.summary).collect():
        target = math.ceil(r["probability"] * n)
        positions = [i + 1 for i, s in enumerate(scores) if s == r["completeness_pct"]]
        assert positions, r
        assert min(abs(p - target) for p in positions) <= 0.01 * n


def test_quantiles_of_an_empty_summary(layers):
    assert reports.completeness_quantiles(layers.summary.where(F.lit(False))).count() == 0


def test_approximate_distinct_counts_are_close(layers):
    approx = reports.approx_catalog_shape(layers.silver).first()
    for col, name in (
        ("logical_table_key", "approx_logical_tables"),
        ("column_id", "approx_column_ids"),
        ("table_name", "approx_table_names"),
        ("data_steward", "approx_stewards"),
    ):
        exact = layers.silver.select(col).where(F.col(col).isNotNull()).distinct().count()
        assert abs(approx[name] - exact) <= 0.1 * exact, (name, approx[name], exact)
    empty = reports.approx_catalog_shape(layers.silver.where(F.lit(False))).first()
    assert all(v == 0 for v in empty)


def test_maturity_shares_cover_the_summary(layers):
    share = reports.maturity_share(layers.summary).collect()
    assert sum(r["table_count"] for r in share) == layers.summary.count()
    pairs = reports.tier_sensitivity(layers.summary).where((F.col("high_min") == 90.0) & (F.col("medium_min") == 50.0))
    assert {r["maturity_tier"]: r["table_count"] for r in pairs.collect()} == {r["maturity_tier"]: r["table_count"] for r in share} | {
        t: 0 for t in reports.TIERS if t not in {r["maturity_tier"] for r in share}
    }
