"""Exact search for the vectors with the highest inner product.

Queries and candidates are dealt into blocks, and each pair of blocks is one
group of work, so no task holds more than two blocks. Inside, candidates lie in
vertical layout, dimension by dimension, widest dimensions first. Products are
summed up over a few dimensions at a time. The lengths of what remains of the
query and of the candidate bound the rest of the sum; a candidate whose best case
falls short of the k-th best worst case is dropped, and the others move together
for the next dimensions. Nothing that could be in the result is ever dropped.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from govlens.sources.tables import read_table

#: Vectors in a block of candidates and in a block of queries.
CANDIDATES, QUERIES = 16_384, 2_048
#: Dimensions added at a time, and queries looked at together.
STEP, TOGETHER = 16, 128


def integer_codes(vector: str, scale: int = 64) -> Column:
    """Each component times ``scale``, rounded down; null for a vector that is
    null or holds a null, infinite or undefined component."""
    values = F.transform(F.col(vector), lambda x: x.cast("double"))
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(values, lambda x: F.floor(x * scale).cast("double")))


def best_in_block(query_ids, queries, ids, vectors, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of each query in one block, and those that tie
    with the last only if their id is smaller."""
    spread = np.argsort(-np.square(vectors).sum(axis=0), kind="stable")
    columns, queries = np.ascontiguousarray(vectors[:, spread].T), queries[:, spread]
    starts = range(0, max(1, len(columns)), STEP)

    def lengths_from(rows: np.ndarray) -> np.ndarray:
        """Length of each vector's remaining part after every step."""
        return np.array([np.sqrt(np.square(rows[:, s + STEP :]).sum(axis=1)) for s in starts])

    rest, query_rest = lengths_from(columns.T), lengths_from(queries)
    out = []
    for at in range(0, len(queries), TOGETHER):
        some = queries[at : at + TOGETHER]
        first = some[:, :STEP] @ columns[:STEP]
        for i, sums in enumerate(first):
            alive = np.flatnonzero(ids != query_ids[at + i])
            sums = sums[alive]
            for step, start in enumerate(starts):
                if step:
                    sums = sums + some[i, start : start + STEP] @ columns[start : start + STEP, alive]
                if len(alive) > k:
                    slack = rest[step][alive] * query_rest[step][at + i] * (1 + 1e-9)
                    worst = sums - slack
                    keep = sums + slack >= np.partition(worst, len(worst) - k)[len(worst) - k]
                    alive, sums = alive[keep], sums[keep]
            order = np.lexsort((ids[alive], -sums))[:k]
            out.append(pd.DataFrame({"query_id": query_ids[at + i], "vec_id": ids[alive][order], "score": sums[order].astype(np.int64)}))
    return pd.concat(out, ignore_index=True)


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` other vectors with the highest inner product for every query.

    ``vectors`` has vec_id and code, whole numbers as doubles; products must stay
    below 2**53. Rows with a null id or code take no part, and neither do vectors
    of another length than the query's. Ties go to the smaller id; rows that
    share the query's id count as its own. Returns query_id, rank (from 1), vec_id
    and score; fewer rows if there are fewer candidates.
    """
    rows = vectors.select("vec_id", "code").where(F.col("vec_id").isNotNull() & F.col("code").isNotNull())
    count = max(1, vectors.count())
    n_candidates, n_queries = -(-count // CANDIDATES), -(-count // (20 * QUERIES))
    number = F.xxhash64("vec_id", F.lit(3))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    size = F.size("code").alias("size")
    candidates = rows.select("*", size, F.pmod(number, F.lit(n_candidates)).cast("int").alias("c"), each(n_queries).alias("q"))
    queries = rows.where(is_query).select(
        "*", size, F.pmod(number, F.lit(n_queries)).cast("int").alias("q"), each(n_candidates).alias("c")
    )

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return best_in_block(
            left["vec_id"].to_numpy(), np.stack(left["code"]), right["vec_id"].to_numpy(), np.stack(right["code"]), k
        )

    cell = ("c", "q", "size")
    found = (
        queries.groupBy(*cell)
        .cogroup(candidates.groupBy(*cell))
        .applyInPandas(search, "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best partners of every twentieth embedding among all others."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", integer_codes("embedding").alias("code"))
    return nearest(vectors, F.col("vec_id") % 20 == 0, k=20)
