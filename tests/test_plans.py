"""Shapes of the physical plans: what a large catalog depends on."""

import contextlib
import io
import os

import pytest

from govlens import queries as q
from govlens.operators import clean
from govlens.sources.tables import read_raw

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize(
    "name",
    [
        "silver_columns",
        "column_governance_detail",
        "table_profile",
        "table_governance_summary",
        "database_governance_summary",
        "exec_summary",
        "rejected_records",
        "gold_consistency_check",
        "tier_sensitivity",
    ],
)
def test_no_python_and_no_pairwise_joins(spark, folder, name):
    plan = plan_of(getattr(q, name)(spark, folder))
    assert not [n for n in PYTHON_NODES if n in plan], name
    assert not [n for n in PAIR_NODES if n in plan], name


def test_dedupe_limits_each_pair_before_the_shuffle(spark, folder):
    plan = plan_of(clean.dedupe_records(read_raw(spark, folder)))
    tree = plan.split("\n\n")[0]
    lines = [l for l in tree.splitlines() if "WindowGroupLimit" in l or "Exchange" in l]
    # Printed top-down: final limit, exchange, partial limit below it.
    kinds = ["limit" if "WindowGroupLimit" in l else "exchange" for l in lines]
    assert kinds[:3] == ["limit", "exchange", "limit"], tree
