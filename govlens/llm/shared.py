"""Small helpers that several corpus operators use."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govlens.sources.store import ensure_checkpoint_dir

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def fresh(df: DataFrame, name: str) -> str:
    """A column name based on ``name`` that ``df`` does not use."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def text_of(column: str = "text") -> Column:
    """The text, with null counting as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and go on from
    there, so that what follows neither recomputes it nor depends on the disks
    of single executors. Spark deletes the files once nothing refers to them if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


#: Most values that ``join_uneven`` treats as frequent.
FREQUENT = 1_000


def join_uneven(rows: DataFrame, sizes: DataFrame, on: list[str], count: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``sizes`` for values of ``on`` of which a few may
    hold most rows.

    ``sizes`` has one row per value, whose column ``count`` tells how many of the
    ``total`` rows have it. At most FREQUENT values can hold more than one in
    FREQUENT rows each; they are sent to every task, so their rows stay where they
    are. The others are joined by a shuffle, which they load evenly.
    """
    often = F.col(count) > total / FREQUENT
    frequent = F.broadcast(sizes.where(often))
    others = rows.join(F.broadcast(sizes.where(often).select(*on)), on, "left_anti")
    return rows.join(frequent, on).unionByName(others.join(sizes.where(~often), on))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, by default the one that the environment
    variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
