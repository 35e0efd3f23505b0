"""The table store: where refresh jobs keep the layers they write.

A table is replaced as a whole. Each new version is written to a folder that no
reader uses, and becomes the table's content when an empty file with its number
appears among the table's commits, which is the last step. So a reader sees the whole
old or the whole new table, also while a job writes, and after one that stopped midway.
Versions take turns in a few folders: whoever began to read one can go on until the
table has been replaced ``KEPT_VERSIONS - 1`` more times.

The ingestion log, the archive and streamed tables grow by runs. Each run is kept
like a table of its own, so writing the same run again (a restart) replaces its rows
instead of duplicating them.

Figures measured while a version is written, such as its number of rows, are part of
its commit, so audits need not read the table again.

Tables live under a root folder that every executor can reach. By default
that is the folder the cluster names in ``spark.checkpoint.dir`` (falling back
to the session's warehouse folder), never a machine-local temporary folder.
"""

from __future__ import annotations

import re

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F

from govlens.sources.files import Folder

#: Folders that the versions of a table take turns in.
KEPT_VERSIONS = 3
#: The run of tables that have only one.
_WHOLE = "all"


class Commit(NamedTuple):
    """A finished version of a table's run, with what was measured on writing it."""

    version: int
    figures: dict[str, int]


class ConcurrentWrite(Exception):
    """Another job replaced the table at the same time."""


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and lineage cuts: the session's
    ``spark.checkpoint.dir``, else its SQL warehouse folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure reliable checkpoints have a folder: keep the one the session
    names; only when none is set, use a folder under the shared root."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_root(spark)}/govlens_checkpoints")


def run_key(value: object) -> str:
    """A folder-safe, order-preserving key for a run or batch label."""
    return "r" + re.sub(r"[^0-9A-Za-z]", "", str(value))


class TableStore:
    """Parquet tables under one root folder, addressed by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def default(cls, spark: SparkSession, name: str = "govlens") -> "TableStore":
        return cls(spark, f"{shared_root(spark)}/{name}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def commits(self, name: str) -> dict[str, Commit]:
        """The newest finished version of each run of a table."""
        found: dict[str, Commit] = {}
        for marker in Folder(self.spark, f"{self.path(name)}/_commits").names():
            if marker.count(".") != 2 or marker.startswith("."):
                continue
            run, version, figures = marker.split(".")
            if run not in found or int(version) > found[run].version:
                pairs = (f.split("=") for f in figures.split(",") if f)
                found[run] = Commit(int(version), {k: int(v) for k, v in pairs})
        return found

    def _version_path(self, name: str, run: str, version: int) -> str:
        return f"{self.path(name)}/{run}/{version % KEPT_VERSIONS}"

    def _write(self, df: DataFrame, name: str, run: str, measures: dict[str, Column] | None, known: dict[str, int]) -> None:
        before = self.commits(name).get(run)
        version = before.version + 1 if before else 0
        path = self._version_path(name, run, version)
        if measures:
            observed = Observation()
            df = df.observe(observed, *[F.coalesce(m, F.lit(0)).cast("long").alias(k) for k, m in measures.items()])
        df.write.mode("overwrite").parquet(path)
        figures = {**known, **(observed.get if measures else {})}
        marker = f"{run}.{version:09d}.{','.join(f'{k}={v}' for k, v in figures.items())}"
        after = self.commits(name).get(run)
        if after != before or not Folder(self.spark, f"{self.path(name)}/_commits").create(marker):
            raise ConcurrentWrite(f"{self.path(name)}, {run}")

    def overwrite(self, df: DataFrame, name: str, measures: dict[str, Column] | None = None) -> None:
        """Replace a table's rows and schema with ``df``. ``measures`` are aggregates
        to take on the way; ``figures`` returns them."""
        self._write(df, name, _WHOLE, measures, {})

    def figures(self, name: str) -> dict[str, int]:
        """What was measured when the table's present content was written."""
        found = self.commits(name).get(_WHOLE)
        return found.figures if found else {}

    def staged(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` read back from a working table, so that several later steps
        share one result that outlives lost executors. Later runs replace it."""
        name = f"working/{name}"
        self.overwrite(df, name)
        return self._read(name, df.schema)

    def write_run(self, df: DataFrame, name: str, run: str, figures: dict[str, int] | None = None) -> None:
        """Write one run's rows of an append-only table. Writing the same run again
        replaces that run's rows only. ``figures`` are kept in its commit."""
        self._write(df, name, run_key(run), None, figures or {})

    def read_run(self, name: str, run: str) -> DataFrame:
        """The rows one run wrote into an append-only table."""
        run = run_key(run)
        return self.spark.read.parquet(self._version_path(name, run, self.commits(name)[run].version))

    def _read(self, name: str, schema=None, commits: dict[str, Commit] | None = None) -> DataFrame:
        found = self.commits(name) if commits is None else commits
        paths = [self._version_path(name, run, c.version) for run, c in sorted(found.items())]
        if not paths:
            raise FileNotFoundError(f"no table {self.path(name)}")
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(*paths)

    def read(self, name: str) -> DataFrame:
        """A table's rows, of all its runs."""
        return self._read(name)

    def read_commits(self, name: str, commits: dict[str, Commit]) -> DataFrame:
        """The rows of some of the runs that ``commits`` gave."""
        return self._read(name, commits=commits)

    def exists(self, name: str) -> bool:
        return bool(self.commits(name))
