"""Versions of stored tables: whole ones only, whatever happens to a writer."""

import pytest
from pyspark.sql import functions as F

from govlens.sources.store import KEPT_VERSIONS, ConcurrentWrite, TableStore


def test_a_reader_keeps_its_version_while_others_are_written(spark, scratch):
    store = TableStore(spark, scratch)
    store.overwrite(spark.range(3), "t")
    old = store.read("t")
    for i in range(1, KEPT_VERSIONS):
        store.overwrite(spark.range(10 * i).withColumnRenamed("id", "other"), "t")
        assert old.count() == 3
    assert store.read("t").columns == ["other"]


def test_a_write_that_stops_midway_leaves_the_old_table(spark, scratch):
    store = TableStore(spark, scratch)
    store.overwrite(spark.range(5), "t")
    # Some partitions are written before one fails.
    failing = spark.range(0, 100, 1, 4).select(F.when(F.col("id") == 99, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    for _ in range(2):
        with pytest.raises(Exception, match="stop"):
            store.overwrite(failing, "t")
        assert store.read("t").count() == 5
        with pytest.raises(Exception, match="stop"):
            store.write_run(failing, "log", "day 2")
        assert not store.exists("log")
    store.overwrite(store.read("t").where("id > 2"), "t")
    assert store.read("t").count() == 2


def test_runs_replace_only_themselves(spark, scratch):
    store = TableStore(spark, scratch)
    for run, rows in (("a", 1), ("b", 2), ("a", 4)):
        store.write_run(spark.range(rows), "log", run)
    assert store.read("log").count() == 6 and store.read_run("log", "a").count() == 4


def test_two_writers_cannot_both_replace_a_table(spark, scratch):
    store, other = TableStore(spark, scratch), TableStore(spark, scratch)

    def meanwhile(name):
        found = TableStore.commits(store, name)
        if meanwhile.first:
            meanwhile.first = False
            other.overwrite(spark.range(7), "t")
        return found

    meanwhile.first = True
    store.commits = meanwhile
    with pytest.raises(ConcurrentWrite):
        store.overwrite(spark.range(2), "t")


def test_figures_belong_to_a_version(spark, scratch):
    store = TableStore(spark, scratch)
    assert store.figures("t") == {}
    store.overwrite(spark.range(4), "t", {"rows": F.count(F.lit(1)), "total": F.sum("id")})
    assert store.figures("t") == {"rows": 4, "total": 6}
    store.overwrite(spark.range(0), "t", {"rows": F.count(F.lit(1)), "total": F.sum("id")})
    assert store.figures("t") == {"rows": 0, "total": 0}
    store.overwrite(spark.range(4), "t")
    assert store.figures("t") == {}
