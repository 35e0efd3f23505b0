"""Near-duplicate documents by weighted MinHash sketches.

A document is a set of five-word shingles, each weighing as often as it occurs.
Sketches are made by throwing darts: every unit of a shingle's weight is a region
of its own, on which a hash of the region throws darts, one on average for each
unit of rank. A dart has a rank and hits one of the sketch's coordinates; each
coordinate keeps its earliest dart. Documents that share a region share its
darts, so two sketches agree in a coordinate as often as the documents are alike
(weighted Jaccard). The work is a few darts for each coordinate and shingle, not
their product.

Documents with the same shingles are set aside first; one of them stands for all.
Sketches are cut into bands, and documents that agree in a whole band are
candidates. The members of a band's bucket are first compared with the most central
of them, the one that shares buckets with the most documents, which in a group of
copies is the text that the others derive from. Linked documents form classes. Then
the members of a bucket that are not in one class yet are compared with each other,
so no link between classes is missed, and large groups of copies cost little.

Texts are compared in groups that are sent to one task with each text once, so pairs
are never rows of a table. What decides is the exact likeness of their shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govlens.functions.marking import mark_listed
from govlens.llm.shared import cut_lineage, join_uneven, text_of
from govlens.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Coordinates of a sketch: BANDS bands of ROWS. At a similarity of 0.8 two
#: documents agree in at least one band with a probability of 0.997.
BANDS, ROWS = 32, 8
COORDINATES = BANDS * ROWS
#: Texts compared with a center in one group of work, on average.
TOGETHER = 64
#: Members of a bucket in one block, on average. Blocks are compared two by two.
BLOCK = 1_000

_DARTS = COORDINATES * (math.log(COORDINATES) + 2)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_THROWS = np.arange(1, 21, dtype=np.uint64) * _ODD
_POISSON = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(20)])
_BAND_FACTORS = np.array([pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i in range(ROWS)], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that all bits depend on all."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def regions(text: str) -> np.ndarray:
    """One number for each unit of weight of a text's shingles. A text of fewer
    words than a shingle has is one shingle; so is an empty one."""
    words = text.lower().split() or [""]
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    width = min(SHINGLE_WORDS, len(hashes))
    count = len(hashes) - width + 1
    shingles = np.zeros(count, np.uint64)
    for i in range(width):
        shingles = shingles * _ODD + hashes[i : i + count]
    shingles.sort()
    place = np.arange(count)
    starts = np.concatenate([[True], shingles[1:] != shingles[:-1]])
    repeat = place - np.maximum.accumulate(np.where(starts, place, 0))
    return _mixed(shingles + repeat.astype(np.uint64) * _ODD)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two texts, given their regions."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common)


def sketch(units: np.ndarray) -> np.ndarray:
    """The earliest dart of each coordinate, as a 32-bit number, for the regions
    of a text."""
    out = np.zeros(COORDINATES, np.uint32)
    open_ = np.ones(COORDINATES, bool)
    low, high = 0, math.ceil(_DARTS / len(units))
    while open_.any():
        ranks = np.arange(low, high, dtype=np.uint64)
        cells = _mixed((units[:, None] + (ranks + np.uint64(1)) * np.uint64(0xD1342543DE82EF95)).ravel())
        rank = np.tile(ranks, len(units))
        darts = np.searchsorted(_POISSON, (cells >> np.uint64(11)) * 2.0**-53)
        thrown = []
        for i in range(int(darts.max(initial=0))):
            hit = darts > i
            cells, rank, darts = cells[hit], rank[hit], darts[hit]
            dart = _mixed(cells + _THROWS[i])
            coordinate = ((dart >> np.uint64(32)) * np.uint64(COORDINATES)) >> np.uint64(32)
            thrown.append((coordinate << np.uint64(52)) | (rank << np.uint64(32)) | (dart & np.uint64(0xFFFFFFFF)))
        order = np.sort(np.concatenate(thrown)) if thrown else np.zeros(0, np.uint64)
        coordinate = (order >> np.uint64(52)).astype(np.int64)
        first = np.concatenate([[True], coordinate[1:] != coordinate[:-1]])[: len(order)]
        new = first & open_[coordinate]
        out[coordinate[new]] = (order[new] & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        open_[coordinate[new]] = False
        low, high = high, 2 * high
    return out


def merging_links(ids: list[int], classes: list[int], units: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Pairs of ``ids`` that join all those of their ``classes`` between which some texts,
    given by their regions, are at least as alike as ``similarity``."""
    own, sizes = np.unique(classes, return_inverse=True, return_counts=True)[1:]
    # Members of small classes come first, as a large one then has nothing left to compare.
    order = np.lexsort((own, sizes[own]))
    own, lengths = own[order], np.array([len(units[i]) for i in order])
    codes = np.unique(np.concatenate([units[i] for i in order]), return_inverse=True)[1]
    starts = np.cumsum(lengths) - lengths
    has, found = np.zeros(len(codes), np.int32), []
    for i in range(len(order) - 1):
        later = own[i + 1 :]
        if (later == own[i]).all():
            continue
        unit = codes[starts[i] : starts[i + 1]]
        has[unit] = 1
        common = np.add.reduceat(has[codes[starts[i + 1] :]], starts[i + 1 :] - starts[i + 1])
        has[unit] = 0
        alike = common / (lengths[i] + lengths[i + 1 :] - common) >= similarity
        for other, at in zip(*np.unique(np.where(alike, later, own[i]), return_index=True)):
            if other != own[i]:
                found.append((ids[order[i]], ids[order[i + 1 + at]]))
                own[own == other] = own[i]
    return found


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, bands (a hash of each band of the sketch and its number), content (a hash
    of all shingles) and print (a hash of the sketch) of whole texts."""
    numbers = np.arange(BANDS, dtype=np.uint64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            made, content = [], []
            for text in rows["text"]:
                units = regions(text)
                made.append(sketch(units))
                content.append(_mixed(units).sum(dtype=np.uint64).astype(np.int64))
            keys = [_mixed((s.reshape(BANDS, ROWS) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64) + numbers).view(np.int64) for s in made]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "sketch": [s.tobytes() for s in made], "bands": keys, "content": content})

    return (
        docs.where(F.col("doc_id").isNotNull())
        .select(F.col("doc_id").cast("long"), text_of().alias("text"))
        .mapInPandas(run, "doc_id long, sketch binary, bands array<long>, content long")
        .select("doc_id", "bands", "content", F.xxhash64("sketch").alias("print"))
    )


def same_shingles(sketched: DataFrame) -> DataFrame:
    """Groups of documents with the same shingles: content, print, the smallest id
    (first) and the number of rows (copies). Two hashes tell shingles apart, their
    sum and that of the sketch, 128 bits together."""
    return sketched.groupBy("content", "print").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))


def shared_buckets(sketched: DataFrame, groups: DataFrame) -> DataFrame:
    """Buckets that hold several texts: key, doc_id of each member and the number of
    documents (members). Only the first document of each group takes part, and counts
    as often as it has copies."""
    firsts = groups.select(F.col("first").alias("doc_id"), "content", "print", "copies")
    bands = sketched.join(firsts, ["doc_id", "content", "print"])
    keys = bands.select("doc_id", "copies", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.sum("copies").alias("members"), F.count("*").alias("texts")).where("texts > 1")
    shared = cut_lineage(shared.drop("texts"))
    # Most keys occur once. They are left out before the others are shuffled.
    likely = mark_listed(keys.drop("copies"), F.col("key"), shared.select("key"), "_shared").where("_shared")
    return likely.drop("_shared").join(shared, "key")


def texts_of(docs: DataFrame, members: DataFrame) -> DataFrame:
    """doc_id and text of the documents in ``members``, and of a few others."""
    texts = docs.select(F.col("doc_id").cast("long"), text_of().alias("text"))
    ids = members.select("doc_id").distinct().select(F.xxhash64("doc_id"))
    return mark_listed(texts, F.xxhash64("doc_id"), ids, "_member").where("_member").select("doc_id", "text")


def groups_around_centers(members: DataFrame) -> DataFrame:
    """Groups of texts to compare first (group, part, doc_id, class_id): each member of a
    bucket with its most central one, ties going to the smallest id. The texts around
    a center are dealt out to several groups if they are many."""
    central = members.groupBy("doc_id").agg(F.sum("members").alias("reach"))
    ranked = members.join(central, "doc_id").select("key", F.struct("reach", (-F.col("doc_id")).alias("id")).alias("place"))
    centers = ranked.groupBy("key").agg((-F.max("place")["id"]).alias("center"))
    pairs = members.join(centers, "key").where("doc_id != center").select("doc_id", "center").distinct()
    pairs = cut_lineage(pairs)
    sizes = pairs.groupBy("center").agg(F.count("*").alias("pairs"))
    dealt = join_uneven(pairs, sizes, ["center"], "pairs", pairs.count()).select(
        F.col("center").alias("group"), F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("pairs") / TOGETHER)).alias("part"), "doc_id"
    )
    both = dealt.union(dealt.select("group", "part", "group").distinct())
    return both.withColumn("class_id", F.col("doc_id"))


def groups_between_classes(members: DataFrame, found: DataFrame) -> DataFrame:
    """Groups of texts still to compare (group, part, doc_id, class_id): the members of
    each bucket that holds several classes, given the classes ``found`` so far (node,
    to). Buckets with the same members are one. A large one is cut into blocks, and each
    two of them make a group."""
    classed = members.join(found.select(F.col("node").alias("doc_id"), "to"), "doc_id", "left").select(
        "key", "doc_id", F.coalesce("to", "doc_id").alias("class_id")
    )
    classed = cut_lineage(classed)
    buckets = classed.groupBy("key").agg(
        F.min("class_id").alias("low"),
        F.max("class_id").alias("high"),
        F.count("*").alias("texts"),
        F.bit_xor(F.xxhash64("doc_id")).alias("hash"),
        F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("other_hash"),
    )
    mixed = buckets.where("low < high").groupBy("texts", "hash", "other_hash").agg(F.min("key").alias("key"))
    blocks = F.ceil(F.col("texts") / BLOCK)
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    return (
        classed.join(mixed.select("key", blocks.alias("blocks")), "key")
        .select("key", "doc_id", "class_id", "blocks", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"))
        .select(
            F.col("key").alias("group"),
            (F.least("block", "with") * F.col("blocks") + F.greatest("block", "with")).alias("part"),
            "doc_id",
            "class_id",
        )
    )


def links(texts: DataFrame, groups: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs (a, b) of documents that join the classes in each of ``groups`` between which
    some texts are at least as alike as ``similarity``."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        units = [regions(text) for text in rows["text"]]
        found = merging_links(rows["doc_id"].tolist(), rows["class_id"].tolist(), units, similarity)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return groups.join(texts, "doc_id").groupBy("group", "part").applyInPandas(compare, "a long, b long")


def components(pairs: DataFrame) -> DataFrame:
    """Connected components of ``pairs`` (a, b): node and the smallest node that
    it is connected with, for every node but the smallest itself.

    Each round links the neighbours of a node to the smallest of them, first
    those above the node, then those below, until nothing changes. That takes few
    rounds, as paths get shorter by more than half.
    """
    edges = pairs.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).where("node != to").distinct()
    edges, before = cut_lineage(edges), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state
        both = edges.union(edges.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("least")).withColumn("least", F.least("node", "least"))
        edges = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        least = edges.groupBy("node").agg(F.min("to").alias("least"))
        below = edges.join(least, "node").where("to != least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        edges = cut_lineage(below.union(least).distinct())


def duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id and class_id, the smallest id among its near duplicates, for every
    row of ``docs`` (doc_id, text).

    Null texts are empty, and all empty texts are duplicates. A row with a null
    id is in no class (class_id null). Rows that repeat an id are in one class.
    """
    sketched = cut_lineage(sketches(docs))
    groups = cut_lineage(same_shingles(sketched))
    rows = sketched.select("doc_id", "content", "print")
    member = join_uneven(rows, groups, ["content", "print"], "copies", sketched.count()).select("doc_id", "first")
    member = cut_lineage(member.distinct())
    # An id that several texts share ties their groups together.
    own = member.groupBy("doc_id").agg(F.min("first").alias("first"), F.max("first").alias("last"))
    ties = member.join(own.where("first != last").select("doc_id"), "doc_id", "left_semi")
    members = cut_lineage(shared_buckets(sketched, groups))
    texts = cut_lineage(texts_of(docs, members))
    found = components(links(texts, groups_around_centers(members), similarity).union(ties).toDF("a", "b"))
    more = links(texts, groups_between_classes(members, found), similarity)
    found = components(found.union(more).toDF("a", "b"))
    classes = (
        own.groupBy("first")
        .agg(F.count("*").alias("members"))
        .join(found.select(F.col("node").alias("first"), "to"), "first", "left")
        .select("first", "members", F.coalesce("to", "first").alias("class_id"))
    )
    classed = join_uneven(own, classes, ["first"], "members", member.count()).select("doc_id", "class_id")
    return docs.select(F.col("doc_id").cast("long")).join(classed, "doc_id", "left")


def keep_one_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each class, the one with the smallest id, columns
    unchanged. Rows with a null id stay."""
    copies = duplicate_classes(docs, similarity).where("class_id != doc_id").select("doc_id").distinct()
    rest = docs.where(F.col("doc_id").isNotNull()).join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return rest.select(*docs.columns).union(docs.where(F.col("doc_id").isNull()))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return duplicate_classes(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
