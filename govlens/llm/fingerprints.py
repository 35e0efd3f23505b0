"""Document fingerprints by SimHash, and search within a Hamming radius.

The terms of a text are its runs of five words. The hash of each term votes on
every bit, for a one or against it, as often as the term occurs; the majority
decides. Texts that share most terms differ in few bits.

To find fingerprints within a radius, the 64 bits are cut into blocks, more than
the radius. Two fingerprints that differ in no more bits than the radius agree in
at least all blocks but that many. So there is one table for each choice of that
number of blocks, keyed by them, and near fingerprints meet in at least one table.

All of it is DataFrame operations.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govlens.llm.shared import text_of

BITS = 64
TERM_WORDS = 5
#: Radius of the search, and blocks that fingerprints are cut into for it.
RADIUS, BLOCKS = 3, 6


def _terms(words: str) -> Column:
    """Hashes of the runs of five words in an array; of all words if it is shorter."""
    last = F.greatest(F.size(words) - F.lit(TERM_WORDS - 1), F.lit(1))
    return F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, F.lit(TERM_WORDS))))


def _bit(value: Column, place: int) -> Column:
    return F.shiftrightunsigned(value, place).bitwiseAND(F.lit(1))


def fingerprints(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``bits``, the fingerprint of each whole text as a 64-bit
    number. ``keys`` identify a row; rows that repeat them count as one text. A
    null text is empty; all empty texts have one fingerprint."""
    # The outer explode yields the words once; without it each term would split
    # the text again.
    words = docs.select(*keys, F.explode(F.array(F.split(text_of(text), r"\s+"))).alias("_words"))
    votes = (
        words.select(*keys, F.explode(_terms("_words")).alias("_term"))
        .groupBy(*keys)
        .agg(F.count("*").alias("_all"), *[F.sum(_bit(F.col("_term"), i)).alias(f"_{i}") for i in range(BITS)])
    )
    bits = F.lit(0).cast("long")
    for i in range(BITS):
        bits = bits.bitwiseOR(F.shiftleft((2 * F.col(f"_{i}") > F.col("_all")).cast("long"), i))
    return votes.select(*keys, bits.alias("bits"))


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two fingerprints from 0 to 1: the cosine of the angle that
    their differing bits tell of, about the share of terms that the texts have in
    common. Unrelated texts are near 0."""
    angle = F.bit_count(a.bitwiseXOR(b)) * F.lit(3.141592653589793 / BITS)
    return F.when(a == b, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.cos(angle)))


def as_text(bits: Column) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lower(F.lpad(F.hex(bits), 16, "0"))


def block_masks(radius: int = RADIUS, blocks: int = BLOCKS) -> list[int]:
    """The bits that key each table, as signed numbers."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - radius)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def within_radius(queries: DataFrame, all_bits: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """All pairs (bits, near) of a fingerprint in ``queries`` and one in
    ``all_bits`` that differ in at most ``radius`` bits, each pair once. Both
    inputs have a column ``bits``; repeated and null values count once and never."""
    masks = block_masks(radius, blocks)

    def tables(df: DataFrame, name: str) -> DataFrame:
        distinct = df.select(F.col("bits").alias(name)).where(F.col(name).isNotNull()).distinct()
        keys = F.array(*[F.col(name).bitwiseAND(F.lit(m)) for m in masks])
        return distinct.select(name, F.posexplode(keys).alias("table", "key"))

    differ = F.col("bits").bitwiseXOR(F.col("near"))
    # The first table in which a pair meets reports it.
    first = F.coalesce(*[F.when(differ.bitwiseAND(F.lit(m)) == 0, F.lit(i)) for i, m in enumerate(masks)])
    left, right = tables(queries, "bits"), tables(all_bits, "near")
    near = (left["table"] == right["table"]) & (left["key"] == right["key"]) & (F.bit_count(differ) <= radius)
    return left.join(right, near & (left["table"] == first)).select("bits", "near")


def near_counts(documents: DataFrame, is_query: Column, radius: int = RADIUS) -> DataFrame:
    """For the fingerprint of every query row of ``documents`` (column ``bits``),
    the number of rows within ``radius`` of it, itself included: bits, n_near."""
    rows = documents.groupBy(F.col("bits").alias("near")).agg(F.count("*").alias("rows"))
    found = within_radius(documents.where(is_query), documents, radius)
    return found.join(rows, "near").groupBy("bits").agg(F.sum("rows").alias("n_near"))
