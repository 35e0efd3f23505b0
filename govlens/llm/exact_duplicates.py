"""Exact copies of documents by deterministic block naming.

Texts are cut into blocks of a fixed number of bytes. All different blocks of the
corpus are sorted and numbered: the number is the block's name. Then neighbouring
names of a text are paired, all different pairs are sorted and numbered in turn,
and so on, until each text has a single name. Two texts end with the same name at
the same level if, and only if, they are equal byte by byte.

Names have to find their way back to the places where a block stands. Blocks are
long, so places carry a 128-bit address of theirs instead. Whether two different
blocks share an address is checked, and if so another address is taken, so equality
never rests on it.

All of it is DataFrame operations. The corpus is shuffled once; later levels handle
only names of texts longer than a block. A text that a large part of the corpus
repeats makes a few names frequent; tables of names have one row for each, and
Spark's adaptive execution splits the frequent ones' other side.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from govlens.llm.shared import cut_lineage, fresh, text_of
from govlens.sources.tables import read_table

#: Most texts of a web corpus fit one block; a text of a gigabyte takes 18 levels.
BLOCK_BYTES = 4096


def _blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """``docs`` (with a column ``bytes``) once for each block of its text: place,
    that of the last block, and the block. An empty text has an empty block."""
    last = F.floor(F.greatest(F.octet_length("bytes") - 1, F.lit(0)) / block_bytes).cast("int")
    placed = docs.withColumn("last", last).withColumn("place", F.explode(F.sequence(F.lit(0), "last")))
    return placed.withColumn("block", F.substring("bytes", F.col("place") * block_bytes + 1, F.lit(block_bytes)))


def _address(block: str, seed: int) -> list[Column]:
    return [F.xxhash64(F.lit(2 * seed + i), block).alias(f"address_{i}") for i in range(2)]


def _numbered(different: DataFrame) -> DataFrame:
    """Distinct rows, sorted and numbered: ``name`` differs from row to row."""
    return different.sortWithinPartitions(*different.columns).withColumn("name", F.monotonically_increasing_id())


def _named_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """row, doc_id, text_sha256, place, last and name for each block of each text."""
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("bytes"))
    for seed in count():
        different = _blocks(texts.select("bytes"), block_bytes).select("block").distinct()
        names = cut_lineage(_numbered(different).select("name", *_address("block", seed)))
        if names.groupBy("address_0", "address_1").count().where("count > 1").isEmpty():
            break
    rows = texts.withColumn("row", F.monotonically_increasing_id()).withColumn("text_sha256", F.sha2("bytes", 256))
    placed = _blocks(rows, block_bytes).select("row", "doc_id", "text_sha256", "place", "last", *_address("block", seed))
    return placed.join(names, ["address_0", "address_1"]).drop("address_0", "address_1")


def text_names(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): row (a number of its own),
    doc_id, text_sha256, and the text's identity, which is (level, name)."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    named = cut_lineage(_named_blocks(docs, block_bytes))
    found = []
    for level in count():
        found.append(named.where("last = 0").select("row", "doc_id", "text_sha256", F.lit(level).alias("level"), "name"))
        longer = named.where("last > 0")
        if longer.isEmpty():
            break
        is_left = F.col("place") % 2 == 0
        pairs = longer.groupBy("row", "doc_id", "text_sha256", F.shiftright("place", 1).alias("place"), F.shiftright("last", 1).alias("last")).agg(
            F.max(F.when(is_left, F.col("name"))).alias("left"),
            # The last name of an odd number has no partner; names are not negative.
            F.coalesce(F.max(F.when(~is_left, F.col("name"))), F.lit(-1)).alias("right"),
        )
        names = cut_lineage(_numbered(pairs.select("left", "right").distinct()))
        named = cut_lineage(pairs.join(names, ["left", "right"]).drop("left", "right"))
    names_of_all = found[0]
    for more in found[1:]:
        names_of_all = names_of_all.union(more)
    return names_of_all


def copy_groups(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For each row of ``docs`` (doc_id, text), the group of equal texts it is in:
    doc_id, keep_id (the document that stays), group_size, kept, text_sha256.

    The row with the largest id stays. If rows repeat that id, one of them stays; a
    null id is smaller than all others. A null text is empty, and all empty texts
    are equal. An empty input gives no row.
    """
    names = text_names(docs, block_bytes)
    groups = cut_lineage(
        names.groupBy("level", "name").agg(F.count("*").alias("group_size"), F.max(F.struct("doc_id", "row")).alias("stays"))
    )
    return names.join(groups, ["level", "name"]).select(
        "doc_id",
        F.col("stays.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("stays.row")).alias("kept"),
        "text_sha256",
    )


def keep_one_each(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and any others) that stay when of equal
    texts only the one with the largest id does, columns unchanged."""
    stay = copy_groups(docs, block_bytes).where("kept")
    own_id, own_text = fresh(docs, "stays_id"), fresh(docs, "stays_text")
    stay = stay.select(F.col("doc_id").alias(own_id), F.col("text_sha256").alias(own_text))
    keyed = docs.withColumn(own_text, F.sha2(text_of().cast("binary"), 256))
    is_same = keyed["doc_id"].cast("long").eqNullSafe(stay[own_id]) & (keyed[own_text] == stay[own_text])
    return keyed.dropDuplicates(["doc_id", own_text]).join(stay, is_same, "left_semi").select(*docs.columns)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts that each document is in, and which one stays."""
    return copy_groups(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
