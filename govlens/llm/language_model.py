"""Language-model scores from a weighted backoff automaton.

The model counts every word and every pair of neighbouring words of its training
text. Each word is a state: "this word was just read". A pair is an arc from its
first word's state, weighted with the smoothed probability of the second. Where a
state has no arc for the next word, its failure arc leads, at a cost, to the root,
which has an arc for every word and one for words never seen.

The automaton grows with the training text, so no task holds it whole. Documents
are read into blocks; each block gets the part of the automaton that its own words
and pairs need and runs its texts through it once, from left to right:

1. ``read_blocks`` numbers the words of a block;
2. ``count_parts`` counts the block's words and pairs, spread over parts by hash;
3. ``add_up`` sums each part over all blocks and answers every block;
4. ``score_block`` builds the block's automaton from the answers and scores.

What moves between tasks is one entry per block for a word or pair, however often
the block repeats it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from govlens.llm.shared import cut_lineage, fold, text_of
from govlens.sources.tables import read_table

#: Tokens of a block (a longer document is a block of its own) and of a part.
BLOCK_TOKENS = 1_000_000
PART_TOKENS = 1_000_000
#: Share of a state's probability that its failure arc passes on to the root.
FAILURE = 0.5
#: The token that ends a document; no word holds a line break.
END = b"\n"
_MIX = np.uint64(0x9E3779B97F4A7C15)

BLOCKS = "doc_ids array<long>, learn array<boolean>, lengths array<int>, kinds int, words binary, codes binary"
PARTS = "part long, block long, size int, keys binary, counts binary"
ANSWERS = "block long, part long, size int, totals binary, kinds long, tokens long"
SCORES = "doc_id long, learn boolean, n_tokens long, n_known long, base_score double, score double"


def tokens_of(text: str) -> list[bytes]:
    """The words of a text between ASCII white space, A-Z in lower case."""
    return text.encode("utf-8", "replace").lower().split()


def packed(values: np.ndarray) -> bytes:
    """Compressed integers, the first byte of all of them first, then the second..."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * width, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).ravel()


def read_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of whole documents: hashes of their distinct words, the end first,
    and for each token the number of its word."""

    def block(rows: list[tuple], tokens: list[bytes]) -> pd.DataFrame:
        codes, words = pd.factorize(np.array(tokens, object))
        ids, learn, lengths = map(list, zip(*rows))
        hashes = pd.util.hash_array(words, categorize=False)
        fields = (ids, learn, lengths, len(words), packed(hashes), packed(codes[1:].astype(np.int32)))
        return pd.DataFrame([fields], columns=["doc_ids", "learn", "lengths", "kinds", "words", "codes"])

    rows, tokens = [], [END]
    for batch in batches:
        for doc_id, learn, text in zip(batch["doc_id"], batch["learn"], batch["text"]):
            found = tokens_of(text)
            tokens += found
            tokens.append(END)
            rows.append((int(doc_id), bool(learn), len(found) + 1))
            if len(tokens) > BLOCK_TOKENS:
                yield block(rows, tokens)
                rows, tokens = [], [END]
    if rows:
        yield block(rows, tokens)


class BlockCounts:
    """The words and pairs of one block, each with a key that is the same in all
    blocks (even for words, odd for pairs) and its count in the training texts."""

    def __init__(self, row):
        self.lengths = np.asarray(row.lengths, np.int64)
        self.words = unpacked(row.words, row.kinds, np.uint64)
        self.codes = unpacked(row.codes, int(self.lengths.sum()), np.int32).astype(np.int64)
        # Every document starts in the state of an end.
        before = np.concatenate([[0], self.codes[:-1]])
        pairs = before * row.kinds + self.codes
        order = np.argsort(pairs, kind="stable")
        new = np.diff(pairs[order], prepend=-1) > 0
        self.pair_at = np.empty(len(pairs), np.int64)
        self.pair_at[order] = np.cumsum(new) - 1
        self.first, self.second = np.divmod(pairs[order][new], row.kinds)
        learn = np.repeat(np.asarray(row.learn, float), self.lengths)
        self.counts = np.concatenate(
            [np.bincount(self.codes, learn, row.kinds), np.bincount(self.pair_at, learn, len(self.first))]
        ).astype(np.int64)
        keys = np.concatenate(
            [self.words & ~np.uint64(1), (self.words[self.first] * _MIX + self.words[self.second]) | np.uint64(1)]
        )
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]


def count_parts(batches: Iterator[pd.DataFrame], parts: int) -> Iterator[pd.DataFrame]:
    """Each block's keys and counts, cut into ``parts`` ranges of keys."""
    for blocks in batches:
        for row in blocks.itertuples():
            block = BlockCounts(row)
            part = ((block.keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            starts = np.flatnonzero(np.diff(part.astype(np.int64), prepend=-1))
            counts = block.counts[block.order]
            yield pd.DataFrame(
                [
                    (int(part[a]), row.block, b - a, packed(np.diff(block.keys[a:b], prepend=np.uint64(0))), packed(counts[a:b]))
                    for a, b in zip(starts, [*starts[1:], len(part)])
                ],
                columns=["part", "block", "size", "keys", "counts"],
            )


def add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """Total counts of one part's keys, in each block's own order, and how many
    words and tokens of training text the part holds (on its first row)."""
    keys = np.concatenate([np.cumsum(unpacked(k, n, np.uint64), dtype=np.uint64) for k, n in zip(rows["keys"], rows["size"])])
    counts = np.concatenate([unpacked(c, n, np.int64) for c, n in zip(rows["counts"], rows["size"])])
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) > 0]))
    sums = np.add.reduceat(counts[order], starts)
    totals = np.empty(len(keys), np.int64)
    totals[order] = np.repeat(sums, np.diff([*starts, len(keys)]))
    words = sums[keys[order][starts] & np.uint64(1) == 0]
    out = rows[["block", "part", "size"]].reset_index(drop=True)
    out["totals"] = [packed(t) for t in np.split(totals, np.cumsum(rows["size"])[:-1])]
    out["kinds"] = [int((words > 0).sum())] + [0] * (len(rows) - 1)
    out["tokens"] = [int(words.sum())] + [0] * (len(rows) - 1)
    return out


class BackoffAutomaton:
    """States and arcs for the words and pairs of one block.

    ``word`` and ``pair`` hold total counts, ``first`` and ``second`` the words of
    each pair, ``tokens`` and ``kinds`` the size of the training text and its
    vocabulary."""

    def __init__(self, word: np.ndarray, pair: np.ndarray, first: np.ndarray, second: np.ndarray, tokens: int, kinds: int):
        root = (word + 1) / (tokens + kinds + 1)
        self.root_arc = np.log10(root)
        self.failure_arc = np.where(word > 0, np.log10(FAILURE), 0.0)
        self.seen = pair > 0
        seen = (1 - FAILURE) * pair / np.maximum(word[first], 1) + FAILURE * root[second]
        self.arc = np.log10(np.where(self.seen, seen, 1.0))

    def read(self, codes: np.ndarray, pair_at: np.ndarray) -> np.ndarray:
        """Log10-probability of each token of a stream of documents. The state
        before a token is that of the word before it, or an end at the start."""
        state = np.concatenate([[0], codes[:-1]])
        return np.where(self.seen[pair_at], self.arc[pair_at], self.failure_arc[state] + self.root_arc[codes])


def score_block(blocks: pd.DataFrame, answers: pd.DataFrame, tokens: int, kinds: int) -> pd.DataFrame:
    """Scores of one block's documents."""
    row = next(blocks.itertuples())
    block = BlockCounts(row)
    answers = answers.sort_values("part")
    totals = np.empty(len(block.keys), np.int64)
    totals[block.order] = np.concatenate([unpacked(t, n, np.int64) for t, n in zip(answers["totals"], answers["size"])])
    word, pair = totals[: row.kinds], totals[row.kinds :]
    automaton = BackoffAutomaton(word, pair, block.first, block.second, tokens, kinds)
    begins = np.cumsum(block.lengths) - block.lengths
    return pd.DataFrame(
        {
            "doc_id": row.doc_ids,
            "learn": row.learn,
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat((word > 0)[block.codes].astype(np.int64), begins),
            "base_score": np.add.reduceat(automaton.root_arc[block.codes], begins),
            "score": np.add.reduceat(automaton.read(block.codes, block.pair_at), begins),
        }
    )


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text) by a model of those texts
    for which ``learn`` is true.

    Returns one row per document: doc_id, learn, n_tokens (words and the end),
    n_known (those that occur in training), train_tokens, base_score
    (log10-probability by single words, one added to each count) and score (that of
    the automaton). A null text is empty: just an end. Rows without an id are left
    out; rows that repeat an id are scored one by one. With no training text every
    token has a probability of 1.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), F.coalesce(learn, F.lit(False)).alias("learn"), text_of().alias("text")
    )
    blocks = cut_lineage(texts.mapInPandas(read_blocks, BLOCKS).withColumn("block", F.monotonically_increasing_id()))
    size = blocks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n))).first()[0] or 0
    parts = 1 + size // PART_TOKENS
    answers = cut_lineage(
        blocks.mapInPandas(lambda batches: count_parts(batches, parts), PARTS).groupBy("part").applyInPandas(add_up, ANSWERS)
    )
    tokens, kinds = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()

    def score(blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        return score_block(blocks, answers, tokens, kinds)

    scores = blocks.groupBy("block").cogroup(answers.drop("kinds", "tokens").groupBy("block")).applyInPandas(score, SCORES)
    return scores.select("doc_id", "learn", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model that has not seen the held-out fold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scores = score_texts(docs, fold(F.col("doc_id"), 7) != 2)
    return scores.select("doc_id", (~F.col("learn")).alias("held_out"), *scores.columns[2:])
