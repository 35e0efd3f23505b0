"""Mixing sources to target weights by pivotal dependent rounding.

Each source has a target, a number of words, and so each of its documents an
expected number of copies: a whole part, taken as it is, and a fraction. Pivotal
rounding settles the fractions in pairs. Of two documents one passes mass to the
other, at random but without bias, until one of the two is whole; the other goes
on to the next pair. So each document keeps its expected copies, while the total
of a source hardly moves.

Tasks settle their own documents first, neighbours in size with each other, which
keeps the words near the target and not just the copies. At most one document per
source is left undecided in each task. These are settled further in a reduction
tree, whose groups join a fixed number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from govlens.llm.shared import cut_lineage, fresh, text_of
from govlens.sources.tables import read_table

#: Weights of the sources in turn, by ascending name.
WEIGHTS = (5.0, 2.0, 1.0)
#: Size of the mix as a share of all words, and most copies of a document.
MIX_SHARE, MOST_COPIES = 1.5, 2.0
#: Tasks whose undecided documents meet in one group of the reduction tree.
FAN_IN = 64


def word_count(text: Column) -> Column:
    """Number of words, separated by ASCII white space."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(
    sizes: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = MIX_SHARE,
    most_copies: float = MOST_COPIES,
) -> DataFrame:
    """Target words per source from ``sizes`` (source, size): source,
    source_size, target.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    ``share`` of all words. None gets more than ``most_copies`` times its own
    words; what is over is shared again among the others by weight. The result is
    found at once: sources in ascending order of own words per weight reach their
    limit first, so those at the limit are a beginning of that order.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int"))
    everything = Window.partitionBy()
    reached_first = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = reached_first.rowsBetween(Window.unboundedPreceding, -1)
    onward = reached_first.rowsBetween(0, Window.unboundedFollowing)
    # What a unit of weight gets if just the sources before this one are at their
    # limit. It rises up to the first source whose own limit covers it, and that
    # is the true level; after that it falls.
    level = (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return (
        totals.withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * F.lit(most_copies))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(share))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("limit") >= F.col("level") * F.col("weight"), F.col("level"))).over(everything))
        .select(
            "source",
            "source_size",
            F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"),
        )
    )


def settle(fractions: np.ndarray, random: np.ndarray) -> tuple[np.ndarray, int]:
    """Pivotal rounding of ``fractions`` in the order given.

    Returns them with all settled to 0 or 1 but one at most, and the place of
    that one (-1 if none). ``random`` holds as many uniform numbers.
    """
    out = fractions.tolist()
    held = -1
    for i, draw in enumerate(random.tolist()):
        here = out[i]
        if here <= 1e-9 or here >= 1 - 1e-9:
            out[i] = float(round(here))
            continue
        if held < 0:
            held = i
            continue
        there = out[held]
        both = there + here
        if both <= 1:  # one of them gives all it has
            winner, loser = (held, i) if draw * both < there else (i, held)
            out[winner], out[loser] = both, 0.0
            held = winner
        else:  # one of them is filled
            full, rest = (held, i) if draw * (2 - both) < 1 - here else (i, held)
            out[full], out[rest] = 1.0, both - 1
            held = rest
        if not 1e-9 < out[held] < 1 - 1e-9:
            out[held] = float(round(out[held]))
            held = -1
    return np.array(out), held


def _settled(seed: int):
    """Settle the ``extra`` copies of a task's rows, source by source; rows that
    stay undecided keep a fraction and the number of their task."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId()
        held: dict = {}
        for rows in batches:
            # What an earlier batch left open is settled with this one.
            rows = pd.concat([*held.values(), rows], ignore_index=True) if held else rows
            held = {}
            rows = rows.sort_values(["source", "size", "key"], na_position="last", ignore_index=True)
            random = np.random.default_rng([seed, len(rows), int(rows["key"].iloc[0]) & 0xFFFFFFFF]).random(len(rows))
            extra = rows["extra"].to_numpy(float).copy()
            open_rows = []
            for source, at in rows.groupby("source", dropna=False, sort=False).indices.items():
                extra[at], left = settle(extra[at], random[at])
                if left >= 0:
                    open_rows.append((source, at[left]))
            rows = rows.assign(extra=extra, task=task)
            for source, at in open_rows:
                held[source if isinstance(source, str) else None] = rows.iloc[[at]]
            yield rows.drop(index=[at for _, at in open_rows])
        for row in held.values():
            yield row

    return run


def copies(docs: DataFrame, targets: DataFrame, seed: int = 7) -> DataFrame:
    """How often the mix takes each document of ``docs`` (key, source, size).

    ``key`` is a number that identifies a row. Returns the columns of ``docs`` and
    of ``targets`` with ``copies``. The same input gives the same mix.
    """
    joined = docs.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (
        joined.select("d.*", "source_size", "target", expected.alias("expected"))
        .withColumn("whole", F.floor("expected"))
        .withColumn("extra", F.col("expected") - F.col("whole"))
        .drop("expected")
        .withColumn("task", F.lit(0))
        # Equal shares of every source in each task, whatever order rows come in.
        .repartition(F.xxhash64("key"))
        .sortWithinPartitions("source", "size", "key")
    )
    schema = rows.schema
    rows = cut_lineage(rows.mapInPandas(_settled(seed), schema))
    undecided = (F.col("extra") > 0) & (F.col("extra") < 1)
    settled, rest = rows.where(~undecided), rows.where(undecided)
    groups = rows.rdd.getNumPartitions()
    while groups > 1:
        groups = -(-groups // FAN_IN)
        rest = (
            rest.withColumn("task", F.floor(F.col("task") / FAN_IN).cast("int"))
            .groupBy("task", "source")
            .applyInPandas(_settle_group(seed + groups), schema)
        )
    # A last fraction of each source is drawn by itself.
    draw = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rest = rest.withColumn("extra", F.when(undecided, (draw < F.col("extra")).cast("double")).otherwise(F.col("extra")))
    return settled.unionByName(rest).withColumn("copies", (F.col("whole") + F.round("extra")).cast("long")).drop("whole", "extra", "task")


def _settle_group(seed: int):
    """Settle the undecided rows of one source from up to FAN_IN tasks."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "key"], ignore_index=True)
        random = np.random.default_rng([seed, int(rows["key"].iloc[0]) & 0xFFFFFFFF]).random(len(rows))
        return rows.assign(extra=settle(rows["extra"].to_numpy(float), random)[0])

    return run


def mix(docs: DataFrame, seed: int = 7) -> DataFrame:
    """``docs`` (doc_id, text, source and any others) as the mix takes them:
    each row as many times as it has copies, columns unchanged.

    A null text has no words. Documents without words are taken by the same
    chance as others. Ids may be null or repeated. Rows alike in id, source and text
    count as one document as long as all of them, so each is taken equally often; no row
    is taken more than twice.
    """
    row, taken = fresh(docs, "row_key"), fresh(docs, "copies")
    keyed = docs.withColumn(row, _row_key())
    sizes = cut_lineage(keyed.groupBy(F.col(row).alias("key"), "source").agg(F.sum(word_count(text_of())).alias("size")))
    chosen = copies(sizes, source_targets(sizes), seed).select(F.col("key").alias(row), F.col("copies").alias(taken))
    return (
        keyed.join(chosen.where(F.col(taken) > 0), row)
        .withColumn(taken, F.explode(F.sequence(F.lit(1), F.col(taken))))
        .select(*docs.columns)
    )


def _row_key() -> Column:
    """A number for each row; equal if id, source and text are."""
    return F.xxhash64(*[part for c in ("doc_id", "source", "text") for part in (F.col(c).isNull(), F.col(c))])


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of each document, beside its source's target. Each row
    counts for itself, also if its id is null or repeated."""
    return taken_words(read_table(spark, tables_dir, "documents"))


def taken_words(docs: DataFrame) -> DataFrame:
    """The documents' sizes and the words that the mix takes of each (doc_id, size,
    source_size, target, taken)."""
    key = F.coalesce("doc_id", _row_key())
    sizes = cut_lineage(docs.select("doc_id", key.alias("key"), "source", word_count(text_of()).alias("size")))
    return copies(sizes, source_targets(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
