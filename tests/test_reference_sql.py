"""Each query against its DuckDB reference SQL over the same tables."""

import os

import pytest

from compare import diff, duckdb_over
from govlens import queries as q
from govlens.operators import clean, profile, rules

SCALES = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=SCALES)
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, duckdb_over(folder)


def test_silver_matches_reference_sql_apart_from_the_stamp(spark, tables):
    folder, con = tables
    df = q.silver_columns(spark, folder).drop("_silver_loaded_at")
    assert not diff(df, con, clean.SILVER_COLUMNS_SQL)
