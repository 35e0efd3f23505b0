"""Reviewers' workbooks, corrections, suggestions and the jobs that hand results on,
on inputs made up for the tests with results worked out by hand."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from govlens import plans, queries as q
from govlens.operators import clean, corrections, personal_data
from govlens.plans.publish import CORRECTED_TABLE, UNMATCHED_TABLE
from govlens.sources import reviews
from govlens.sources.store import TableStore
from govlens.sources.tables import LANDING_SCHEMA, RAW_SCHEMA
from workbooks import workbook


def catalog(spark, *records):
    return clean.silver_columns(spark.createDataFrame([tuple(r.get(c) for c in RAW_SCHEMA.names) for r in records], RAW_SCHEMA))


def reviewed(spark, *rows):
    fields = ("table_id", "column_id", "data_steward", "security_classification", "certification_level", "reviewed_on")
    return spark.createDataFrame([tuple(r.get(c) for c in fields) for r in rows], ", ".join(f"{c} string" for c in fields[:5]) + ", reviewed_on date")


def test_dates_and_texts_of_cells():
    assert reviews.date_of_cell(("n", "46000.75")) == dt.date(2025, 12, 9)
    assert reviews.date_of_cell(("str", "2026-02-28")) == dt.date(2026, 2, 28)
    for cell in (None, ("str", "2026-02-30"), ("s", "46000"), ("s", "1.2.2026"), ("n", "1"), ("n", "1e+30"), ("n", "nan"), ("b", "true"), ("e", "#N/A")):
        assert reviews.date_of_cell(cell) is None
    assert reviews.text_of_cell(("e", "#REF!")) is None and reviews.text_of_cell(("s", "N/A")) is None


def test_reviews_of_odd_workbooks(spark):
    good = workbook(
        [
            [
                (1, {"A": " COLUMN_ID ", "B": "table_id", "C": "reviewed_on", "D": "table_id", "E": "notes"}),
                (2, {"A": "c1", "B": "t1", "C": 46000, "D": "other"}),
                (4, {"E": "only a note"}),
                (5, {"A": "c1", "B": "t1", "C": "soon"}),
            ]
        ]
    )
    files = [("/r/_a.xlsx", good), ("/r/cut.xlsx", good[: len(good) // 2]), ("/r/empty.xlsx", b""), ("/r/a.txt", b"text")]
    table = spark.createDataFrame([(p, None, len(c), bytearray(c)) for p, c in files], LANDING_SCHEMA)
    found = sorted((tuple(r) for r in reviews.review_ingest(table).collect()), key=repr)
    assert found == sorted(
        [
            ("t1", "c1", None, None, None, dt.date(2025, 12, 9), None, "/r/_a.xlsx"),
            (None, None, None, None, None, None, None, "/r/_a.xlsx"),
            ("t1", "c1", None, None, None, None, None, "/r/_a.xlsx"),
        ],
        key=repr,
    )


def test_latest_review_wins_and_a_second_run_changes_nothing(spark, scratch):
    silver = catalog(
        spark,
        {"table_id": "t1", "column_id": "c1", "data_steward": "ann"},
        {"table_id": "t1", "column_id": "c2", "data_steward": "ann"},
    )
    given = reviewed(
        spark,
        {"table_id": " t1", "column_id": "c1", "data_steward": "bob", "reviewed_on": dt.date(2026, 1, 2)},
        {"table_id": "t1", "column_id": "c1 ", "data_steward": "cat", "reviewed_on": dt.date(2026, 1, 2)},
        {"table_id": "t1", "column_id": "c1", "data_steward": "zoe", "security_classification": " PUBLIC "},
        {"table_id": "t1", "column_id": "c1", "data_steward": " ", "reviewed_on": dt.date(2026, 1, 9)},
        {"table_id": "t1", "column_id": "c2", "data_steward": " ann"},
        {"table_id": "t1", "column_id": "C1", "data_steward": "eve"},
        {"column_id": "c1", "data_steward": "eve"},
    )
    store = TableStore(spark, scratch)
    for _ in range(2):
        changed = [tuple(r) for r in plans.apply_reviews(silver, given, store).collect()]
        assert len(changed) == 1
        assert changed[0][:6] == ("t1", "c1", "cat", "Public", None, ["data_steward", "security_classification"])
        assert changed[0][6:] == (pytest.approx(100 / 6), pytest.approx(200 / 6))
        assert store.read(UNMATCHED_TABLE).count() == 2
    corrected = store.read(CORRECTED_TABLE)
    assert corrected.columns == silver.columns and corrected.count() == 2
    assert plans.apply_reviews(corrected, given, store).count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_suggestions_against_brute_force(spark, data_root, tables):
    silver = q.silver_columns(spark, os.path.join(data_root, tables)).cache()
    rows = silver.collect()
    keys = {
        "security_classification": lambda r: (r["column_name"] or "").lower(),
        "data_steward": lambda r: r["logical_table_key"],
        "certification_level": lambda r: r["logical_table_key"],
    }
    peers = defaultdict(Counter)
    for r in rows:
        for field, key in keys.items():
            if r[field] is not None:
                peers[field, key(r)][r[field]] += 1
    expected = set()
    for r in rows:
        for field, key in keys.items():
            named = r["column_name"] if field == "security_classification" else r["table_name"]
            if r[field] is None and named and (values := peers.get((field, key(r)))):
                value, count = min(values.items(), key=lambda v: (-v[1], v[0].encode()))
                expected.add((r["table_id"], r["column_id"], field, r["logical_table_key"], value, count, sum(values.values())))
    found = [tuple(r) for r in corrections.fix_suggestions(silver).collect()]
    assert set(found) == expected and len(found) == len(expected)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_personal_data_estimates_fit_the_flags(spark, data_root, tables):
    import numpy as np

    silver = q.silver_columns(spark, os.path.join(data_root, tables)).cache()
    found = personal_data.likely_pii(silver).toPandas()
    assert len(found) == silver.count() and found["pii_probability"].between(0, 1).all()
    known = found[found["pii_flag"].notna()]
    flag, p = known["pii_flag"].astype(float), known["pii_probability"].clip(1e-9, 1 - 1e-9)
    share = flag.mean()
    assert abs(p.mean() - share) < 0.02

    def loss(p):
        return -(flag * np.log(p) + (1 - flag) * np.log(1 - p)).mean()

    assert loss(p) < loss(share)


def test_personal_data_follows_names_and_needs_flags(spark):
    flags = {"email": "true", "Email": "false", "amount": "false"}
    records = [
        {"table_id": "t", "column_id": f"{n}{i}", "column_name": n, "pii_flag": f if i < 20 else None}
        for n, f in flags.items()
        for i in range(21)
    ]
    found = {r["column_id"]: r["pii_probability"] for r in personal_data.likely_pii(catalog(spark, *records)).collect()}
    assert found["email20"] > 0.95 and found["Email20"] < 0.05 and found["amount20"] < 0.05
    assert personal_data.likely_pii(catalog(spark, {"table_id": "t", "column_id": "c"})).count() == 0


def test_personal_data_under_unseen_names_follows_descriptions(spark):
    """Every name is borne by one record; the descriptions tell, and some flags are wrong."""
    private, plain = ("home address of the customer", "customer phone at home"), ("total of the invoice", "invoice line total")
    records = []
    for i in range(200):
        private_one = i % 4 == 0
        flag = None if i >= 160 else str(private_one != (i % 20 == 7 or i % 40 == 8)).lower()
        text = (private if private_one else plain)[i // 4 % 2]
        records.append({"table_id": "t", "column_id": str(i), "column_name": f"c{i}", "column_desc": text, "pii_flag": flag})
    found = {int(r["column_id"]): r["pii_probability"] for r in personal_data.likely_pii(catalog(spark, *records)).collect()}
    assert min(p for i, p in found.items() if i % 4 == 0) > 0.5 > max(p for i, p in found.items() if i % 4)


def test_personal_data_when_all_flags_agree(spark):
    for flag, sure in (("true", 1.0), ("false", 0.0)):
        records = [{"table_id": "t", "column_id": str(i), "column_name": f"c{i}", "pii_flag": flag if i else None} for i in range(4)]
        found = personal_data.likely_pii(catalog(spark, *records)).collect()
        assert len(found) == 4 and all(abs(r["pii_probability"] - sure) < 0.02 for r in found)


def test_personal_data_after_an_observed_query(spark):
    observed = Observation()
    spark.range(3).observe(observed, F.count(F.lit(1)).alias("rows")).count()
    assert observed.get == {"rows": 3}
    records = [{"table_id": "t", "column_id": str(i), "column_name": f"c{i % 2}", "pii_flag": str(i % 2 == 0).lower()} for i in range(20)]
    found = personal_data.likely_pii(catalog(spark, *records)).collect()
    assert len(found) == 20 and all((r["pii_probability"] > 0.5) == r["pii_flag"] for r in found)


def test_published_tables_and_dashboard(spark, data_root):
    folder = os.path.join(data_root, "odd")
    for _ in range(2):
        sizes = {r["table_name"]: r["row_count"] for r in q.publish_layers(spark, folder).collect()}
        assert len(sizes) == 7
        for name, size in sizes.items():
            assert spark.sql(f"SELECT count(*) FROM {name}").first()[0] == size
    datasets = {r["dataset"]: r["row_count"] for r in q.dashboard_refresh(spark, folder).collect()}
    assert datasets["exec_summary"] == 1 and datasets["column_drilldown"] == sizes["gold.column_governance_detail"]
    assert datasets["completeness_by_table"] == sizes["gold.table_governance_summary"]
