"""The archive of refreshes: each refresh must give what the ordinary queries give
for its records alone, and a history that grows must equal one built at once."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from govlens import plans, queries as q
from govlens.operators import history as hist, reports
from govlens.plans.archive import ARCHIVE_TABLE
from govlens.sources.store import TableStore
from govlens.sources.tables import RAW_COLUMNS, read_raw_history

DAYS = [dt.datetime(2026, 1, d) for d in range(1, 6)]


def record(day, column="c1", table="t1", **values):
    """An archived record made up for the test."""
    base = {"ingested_at": DAYS[day - 1], "column_id": column, "table_id": table, "table_name": "orders", "system_name": "erp"}
    return tuple((base | values).get(c) for c in ("ingested_at", *RAW_COLUMNS))


def archive(spark, *records):
    return spark.createDataFrame(records, "ingested_at timestamp, " + ", ".join(f"{c} string" for c in RAW_COLUMNS))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def stored(request, spark, data_root):
    history = read_raw_history(spark, os.path.join(data_root, request.param))
    times = [r[0] for r in history.select("ingested_at").distinct().orderBy(F.desc("ingested_at")).limit(2).collect()]
    return history.where(F.col("ingested_at").isin(times)).cache(), times


def test_trend_equals_the_summary_of_each_refresh(stored):
    history, times = stored
    trend = {r["ingested_at"]: r for r in hist.governance_trend(history).collect()}
    assert set(trend) == set(times)
    for time in times:
        layers = q.Layers(history.where(F.col("ingested_at") == time).select(*RAW_COLUMNS))
        expected = reports.exec_summary(layers.summary, layers.detail).first().asDict()
        assert {c: trend[time][c] for c in expected} == expected
        tiers = {r["maturity_tier"]: r["table_count"] for r in reports.maturity_distribution(layers.summary).collect()}
        assert [trend[time][f"{t.lower()}_tables"] for t in ("High", "Medium", "Low")] == [tiers.get(t, 0) for t in ("High", "Medium", "Low")]


def test_diff_equals_two_summaries(stored):
    history, (latest, before) = stored
    keys = ("logical_table_key", "table_name", "schema_name", "database_name", "system_name")

    def scores(time):
        summary = q.Layers(history.where(F.col("ingested_at") == time).select(*RAW_COLUMNS)).summary
        return {tuple(r[k] for k in keys): (r["table_completeness_pct"], r["maturity_tier"]) for r in summary.collect()}

    old, new = scores(before), scores(latest)
    expected = {k: (old.get(k), new.get(k)) for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    found = {}
    for r in hist.refresh_diff(history).collect():
        was = None if r["change"] == "added" else (r["from_completeness_pct"], r["from_tier"])
        now = None if r["change"] == "removed" else (r["to_completeness_pct"], r["to_tier"])
        found[tuple(r[k] for k in keys)] = was, now
    assert found == expected
    swapped = hist.refresh_diff(history, latest, before)
    assert sorted(r["completeness_change"] or 0 for r in swapped.collect()) == sorted(
        -(r["completeness_change"] or 0) for r in hist.refresh_diff(history).collect()
    )


def test_one_refresh_has_no_changes_and_one_without_ids_keeps_its_row(spark):
    assert hist.refresh_diff(archive(spark, record(1))).count() == 0
    trend = hist.governance_trend(archive(spark, record(1, column=None), record(2))).orderBy("ingested_at").collect()
    assert tuple(trend[0])[1:] == (0, 0, None, None, None, 0, 0, 0, 0)
    assert trend[1]["total_tables"] == trend[1]["low_tables"] == 1


def test_stale_tables(spark):
    history = archive(
        spark,
        record(1, table_name="gone", total_record_count="7"),
        record(1, "c2", table_name="uncounted", total_record_count="9"),
        record(5, "c2", table_name="uncounted", total_record_count="N/A"),
        record(3, table_name="old enough", total_record_count="1"),
        record(5, "c9", table_name="never counted"),
    )
    log = spark.createDataFrame([(5, DAYS[4], "a.xlsx")], "record_count long, ingested_at timestamp, source_file string")
    found = {r["logical_table_key"].split(".")[-1]: tuple(r)[2:] for r in hist.stale_tables(history, log, 2).collect()}
    assert found == {
        "gone": (DAYS[0], DAYS[0], 7, True, True),
        "uncounted": (DAYS[4], DAYS[0], 9, False, True),
        "never counted": (DAYS[4], None, None, False, True),
    }
    assert hist.stale_tables(history, log.limit(0), 2).count() == 0


def test_versions_of_a_record(spark):
    history = archive(
        spark,
        record(1, data_steward="ann"),
        record(2, data_steward=" ann "),
        record(3, data_steward="bob"),
        record(4, "c2"),
        record(5, data_steward="bob"),
        record(5, "c2"),
    )
    found = sorted((r["column_id"], r["valid_from"], r["valid_to"], r["is_current"], r["data_steward"]) for r in hist.column_history(history).collect())
    assert found == [
        ("c1", DAYS[0], DAYS[2], False, "ann"),
        ("c1", DAYS[2], DAYS[3], False, "bob"),
        ("c1", DAYS[4], None, True, "bob"),
        ("c2", DAYS[3], None, True, None),
    ]


def test_history_extended_equals_history_built_at_once(spark, data_root, scratch):
    history = read_raw_history(spark, os.path.join(data_root, "sf0.001"))
    times = sorted(r[0] for r in history.select("ingested_at").distinct().collect())
    whole = sorted(map(repr, spark_rows(hist.column_history(history))))
    store = TableStore(spark, scratch)
    for last in (times[3], times[5], times[-1], times[-1]):
        result = plans.history_refresh(history.where(F.col("ingested_at") <= last), store)
    assert sorted(map(repr, spark_rows(result))) == whole
    # An older refresh that turns up later makes the history start anew.
    plans.history_refresh(history.where(F.col("ingested_at") != times[2]), store)
    assert sorted(map(repr, spark_rows(plans.history_refresh(history, store)))) == whole


def test_history_notices_changed_records_of_equal_number(spark, scratch):
    store = TableStore(spark, scratch)
    plans.history_refresh(archive(spark, record(1, data_steward="ann"), record(2, data_steward="ann")), store)
    # The value moves to another column, so even the values are the same.
    changed = archive(spark, record(1, term_subdomain="ann"), record(2, data_steward="ann"))
    assert sorted(map(repr, spark_rows(plans.history_refresh(changed, store)))) == sorted(map(repr, spark_rows(hist.column_history(changed))))


def test_an_empty_log_and_no_archive(spark, scratch):
    log = spark.createDataFrame([], "record_count long, ingested_at timestamp, source_file string")
    raw = archive(spark, record(1)).drop("ingested_at")
    assert plans.archive_refresh(raw, log, TableStore(spark, scratch)).collect() == []


def test_archiving_writes_only_what_is_missing_and_survives_a_stop(spark, scratch, monkeypatch):
    store = TableStore(spark, scratch)
    log = spark.createDataFrame([(1, DAYS[3], "a")], "record_count long, ingested_at timestamp, source_file string")
    raw = archive(spark, record(4)).drop("ingested_at")
    earlier = archive(spark, record(1), record(2), record(2, "c2"), record(3))
    written, write = [], TableStore.write_run

    def limited(self, rows, name, run, figures=None):
        if len(written) == limited.stop:
            raise RuntimeError("stopped")
        write(self, rows, name, run, figures)
        written.append(run)

    limited.stop = 2
    monkeypatch.setattr(TableStore, "write_run", limited)
    with pytest.raises(RuntimeError):
        plans.archive_refresh(raw, log, store, earlier)
    assert store.read(ARCHIVE_TABLE).select("ingested_at").distinct().count() == 2
    limited.stop = None
    for _ in range(2):
        assert plans.archive_refresh(raw, log, store, earlier).count() == 4
        assert len(written) == len(set(written)) == 4
    changed = archive(spark, record(1, data_steward="ann"), record(2), record(2, "c2"), record(3))
    plans.archive_refresh(raw, log, store, changed)
    assert len(written) == 5 and store.read(ARCHIVE_TABLE).where("data_steward = 'ann'").count() == 1


def test_archiving_again_changes_nothing_and_leaves_other_refreshes(spark, scratch):
    store = TableStore(spark, scratch)
    earlier = archive(spark, record(1), record(1), record(2))
    raw = archive(spark, record(1), record(1, "c2"), record(1, "c2")).drop("ingested_at")
    log = spark.createDataFrame(
        [(3, DAYS[1], "a"), (3, DAYS[1], "a"), (5, DAYS[0], "a")], "record_count long, ingested_at timestamp, source_file string"
    )
    for _ in range(2):
        sizes = plans.archive_refresh(raw, log, store, earlier).orderBy("ingested_at").collect()
        assert [tuple(r) for r in sizes] == [(DAYS[0], 2, 5, False), (DAYS[1], 3, 3, True)]
    next_day = spark.createDataFrame([(1, DAYS[2], "a")], log.schema)
    plans.archive_refresh(raw.limit(1), next_day, store)
    assert store.read(ARCHIVE_TABLE).count() == 6
    assert plans.archive_refresh(raw, log.limit(0), store).count() == 3
