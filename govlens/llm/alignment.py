"""Alignment of two tokenizers' tokens over the same text.

Both tokenizers cut the same bytes. Where tokens of both end, a group of tokens
closes; tokens whose bytes overlap are linked. How often a pair of ids is linked
over the corpus tells which ids stand for each other.

A range of bytes alone gives a fragment: the groups that close within it, and on
either side tokens whose group may go on outside. Fragments of neighbouring ranges
compose to the fragment of both, in any nesting. So a very long document is cut into
ranges that different tasks work on, and composed in a tree.
"""

from __future__ import annotations

import hashlib
import json
import pickle
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govlens.llm.shared import cut_lineage, text_of, tokenizer_path
from govlens.sources.tables import read_table

#: Code points of a range; longer texts are cut.
RANGE = 200_000
#: Fragments composed at once at each level of the tree.
FANOUT = 8
#: A block of documents is closed after so many links, equal ones of a document
#: counted once.
BLOCK_LINKS = 4_000_000
#: Words remembered in each of two generations.
KNOWN_WORDS = 300_000

#: How a text is cut before bytes are merged.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Neither tokenizer has a token across the place where a space follows other
#: characters than white space, so words cut there can be encoded by themselves.
_WORD_START = re.compile(r"(?<=\S)(?= )")
#: New words encoded in one call.
_AT_ONCE = 300


class Fragment(NamedTuple):
    """What a range of bytes tells of the alignment. Tokens are pairs of id arrays,
    one for each tokenizer, and belong to the range in which they end.

    Without a common end in the range, all tokens are in ``head``."""

    head: tuple[np.ndarray, np.ndarray]
    tail: tuple[np.ndarray, np.ndarray]
    has_end: bool
    groups: str
    links: np.ndarray
    counts: tuple[int, int, int]


_NONE = (np.zeros(0, np.int64), np.zeros(0, np.int64))


def _join(left: tuple, right: tuple) -> tuple:
    return np.concatenate([left[0], right[0]]), np.concatenate([left[1], right[1]])


class Aligner:
    """Two tokenizers: byte-level merges from a JSON file of the tokenizers library,
    and a sentencepiece model."""

    def __init__(self, byte_path: str, piece_path: str):
        import sentencepiece
        import tiktoken

        with open(byte_path, encoding="utf-8") as file:
            model = json.load(file)
        special = {t["content"] for t in model["added_tokens"]}
        # In byte-level vocabularies a printable byte is its own character; the other
        # bytes follow from code point 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in printable}
        byte_of |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printable)))}
        ranks = {bytes(map(byte_of.get, t)): i for t, i in model["model"]["vocab"].items() if t not in special}
        # Ids are in the order of merges. This library merges in that order too and is
        # several times faster on words seen for the first time.
        self.bytes_encoder = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.first = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.first[i] = token
        self.second = [
            bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(self.pieces.id_to_piece, range(self.pieces.get_piece_size())))
        ]
        if any(b" " in p.lstrip(b" ") for p in self.second):
            raise ValueError(f"{piece_path} has pieces that go on after a space")
        self.sizes = [np.array([len(t) for t in table], np.int64) for table in (self.first, self.second)]
        # How each id is written: followed by another of its kind, or the last of them.
        self.written = [
            np.array([f"{i}{end}" for end in ends for i in range(len(table))], object)
            for table, ends in ((self.first, ",|"), (self.second, ",;"))
        ]
        self.known: dict[str, tuple[bytes, bytes] | None] = {}
        self.older: dict[str, tuple[bytes, bytes] | None] = {}

    def _encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        first = self.bytes_encoder.encode_ordinary(text)
        # The library puts a space before a text, but not before an empty one.
        second = self.pieces.encode(text[1:], num_threads=1) or [self.pieces.piece_to_id("▁")]
        data = text.encode()
        if b"".join(map(self.first.__getitem__, first)) != data or b"".join(map(self.second.__getitem__, second)) != data:
            return None
        return np.array(first, "<u4"), np.array(second, "<u4")

    def _learn(self, words: list[str]) -> None:
        """Encode new words, which all begin with a space, together."""
        ids = self._encode("".join(words))
        if ids is None:
            for word in words:
                alone = self._encode(word)
                self.known[word] = alone and (alone[0].tobytes(), alone[1].tobytes())
            return
        ends = np.cumsum([len(w.encode()) for w in words])
        cuts = [[0, *(4 * np.searchsorted(np.cumsum(s[i]), ends, "right")).tolist()] for s, i in zip(self.sizes, ids)]
        data = [i.tobytes() for i in ids]
        for at, word in enumerate(words):
            self.known[word] = tuple(d[c[at] : c[at + 1]] for d, c in zip(data, cuts))

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both tokenizers for a text that begins with a space, or None if it has
        nothing else or the bytes of either one's tokens are not those of the text."""
        if text == " ":
            return None
        words = _WORD_START.split(text)
        new = []
        for word in set(words).difference(self.known):
            if word in self.older:
                self.known[word] = self.older[word]
            elif word[-1].isspace():
                self._learn([word])
            else:
                new.append(word)
        for at in range(0, len(new), _AT_ONCE):
            self._learn(new[at : at + _AT_ONCE])
        found = list(map(self.known.__getitem__, words))
        if len(self.known) > KNOWN_WORDS:
            # Words still in use come back from the older generation.
            self.known, self.older = {}, self.known
        if None in found:
            return None
        return tuple(np.frombuffer(b"".join(ids), "<u4").astype(np.int64) for ids in zip(*found))

    def _closed(self, tokens: tuple) -> tuple[str, np.ndarray, tuple[int, int, int]]:
        """Groups as text, links and counts of tokens that begin and end together."""
        first, second = tokens
        ends, others = np.cumsum(self.sizes[0][first]), np.cumsum(self.sizes[1][second])
        # Tokens overlap from one end of either kind to the next: one link for each end.
        is_end = np.zeros(int(ends[-1]) + 1 if len(ends) else 1, np.int8)
        is_end[ends] += 1
        is_end[others] += 2
        every = np.flatnonzero(is_end)
        kinds = is_end[every]
        i = np.cumsum(kinds & 1) - (kinds & 1)
        j = np.cumsum(kinds >> 1) - (kinds >> 1)
        links = (first[i] << 32) | second[j]
        last = is_end[ends] == 3, is_end[others] == 3
        # In a group the first kind's ids come before the second's.
        group = np.cumsum(last[0]) - last[0], np.cumsum(last[1]) - last[1]
        until = np.append(0, np.flatnonzero(last[0]) + 1), np.append(0, np.flatnonzero(last[1]) + 1)
        order = np.empty(len(first) + len(second), object)
        order[np.arange(len(first)) + until[1][group[0]]] = self.written[0][first + last[0] * len(self.first)]
        order[np.arange(len(second)) + until[0][group[1] + 1]] = self.written[1][second + last[1] * len(self.second)]
        return "".join(order.tolist()), links, (len(first), len(second), len(until[0]) - 1)

    def fragment(self, tokens: tuple, start: int | None = None, end: int | None = None) -> Fragment:
        """The fragment of the tokens that end after byte ``start`` and up to ``end``.
        Without ``start``, the range is the first and nothing is open before it."""
        low, high = (0 if start is None else start), end
        ends = [np.cumsum(s[t]) for s, t in zip(self.sizes, tokens)]
        common = np.intersect1d(*ends, assume_unique=True)
        common = common[(common > low) & (common <= (high if high is not None else common[-1]))] if len(common) else common
        cuts = [np.searchsorted(e, [low, *(common[[0, -1]] if len(common) else [low, low]), high if high is not None else e[-1]], "right") for e in ends]
        if start is None:
            # The text's beginning is a common end.
            cuts = [np.array([c[0], c[0], c[2], c[3]]) for c in cuts]
        head, middle, tail = (tuple(t[c[k] : c[k + 1]] for t, c in zip(tokens, cuts)) for k in range(3))
        if start is not None and not len(common):
            return Fragment(tail, _NONE, False, "", _NONE[0], (0, 0, 0))
        return Fragment(head, tail, True, *self._closed(middle))

    def compose(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two neighbouring ranges together."""
        if not right.has_end:
            if not left.has_end:
                return left._replace(head=_join(left.head, right.head))
            return left._replace(tail=_join(left.tail, right.head))
        if not left.has_end:
            return right._replace(head=_join(left.head, right.head))
        groups, links, counts = self._closed(_join(left.tail, right.head))
        return Fragment(
            left.head,
            right.tail,
            True,
            left.groups + groups + right.groups,
            np.concatenate([left.links, links, right.links]),
            tuple(map(sum, zip(left.counts, counts, right.counts))),
        )


@lru_cache(maxsize=1)
def aligner(byte_path: str, piece_path: str) -> Aligner:
    """The aligner that all tasks of a Python worker share."""
    return Aligner(byte_path, piece_path)


def ranges(text: str, size: int) -> Iterator[tuple[str, int | None, int | None]]:
    """Ranges of ``size`` code points of a text that begins with a space: the words
    in which the range lies, and the bytes of them at which it begins and ends (None
    at the text's own ends). A word longer than a range is not cut."""
    starts = np.array([0, *(m.start() for m in _WORD_START.finditer(text)), len(text)])
    begin = before = 0
    while before < len(text):
        end = begin + size
        after = int(starts[np.searchsorted(starts, min(end, len(text)))])
        last_start = int(starts[np.searchsorted(starts, min(end, len(text)), "right") - 1])
        if after - last_start > size:
            end = last_start = after
        words = text[before:after]
        yield (
            words,
            len(text[before:begin].encode()) if begin else None,
            len(text[before:end].encode()) if end < len(text) else None,
        )
        if end >= len(text):
            return
        begin, before = end, last_start


class Block:
    """Documents gathered with their links, each of which is stored once."""

    COLUMNS = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")

    def __init__(self):
        self.rows, self.links, self.times = [], [], []
        self.size = 0

    def add(self, doc_id: int | None, fragment: Fragment | None) -> None:
        if fragment is None:
            fragment = Fragment(_NONE, _NONE, True, "", _NONE[0], (0, 0, 0))
        links, times = np.unique(fragment.links, return_counts=True)
        digest = hashlib.sha256(fragment.groups[:-1].encode()).hexdigest() if fragment.groups else ""
        self.rows.append((doc_id, *fragment.counts, len(fragment.links), digest))
        self.links.append(links)
        self.times.append(times)
        self.size += len(links)

    def packed(self, number: int) -> pd.DataFrame:
        """The block as a row: its different links, how many documents have each, and
        the documents with places of their links among them."""
        links, places, n_docs = np.unique(np.concatenate(self.links), return_inverse=True, return_counts=True)
        ends = np.cumsum([len(x) for x in self.links])
        content = pickle.dumps((self.rows, ends, places.astype(np.uint32), np.concatenate(self.times).astype(np.uint32)))
        return pd.DataFrame({"block": [number], "links": [links], "n_docs": [n_docs], "content": [content]})


BLOCK_SCHEMA = "block long, links array<long>, n_docs array<long>, content binary"


def _blocks(aligned: Iterable[tuple[int | None, Fragment | None]], first: int) -> Iterator[pd.DataFrame]:
    """Blocks, numbered from ``first``, of documents with their fragments."""
    block, made = Block(), 0
    for doc_id, fragment in aligned:
        block.add(None if pd.isna(doc_id) else int(doc_id), fragment)
        if block.size >= BLOCK_LINKS:
            yield block.packed(first + made)
            block, made = Block(), made + 1
    if block.rows:
        yield block.packed(first + made)


def _composed(docs: DataFrame, paths: tuple[str, str], size: int) -> DataFrame:
    """doc_id and pickled fragment of each document, cut into ranges for many tasks
    and composed level by level."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for rows in batches:
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                for place, (words, begin, end) in enumerate(ranges(" " + text, size)):
                    row = (number, doc_id, place, words, begin, end)
                    yield pd.DataFrame([row], columns=["number", "doc_id", "place", "words", "begin", "end"]).astype({"doc_id": "Int64", "begin": "Int64", "end": "Int64"})
                number += 1

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = aligner(*paths)
        for rows in batches:
            made = []
            for words, begin, end in zip(rows["words"], rows["begin"], rows["end"]):
                tokens = own.tokens(words)
                limits = [None if pd.isna(x) else int(x) for x in (begin, end)]
                made.append(pickle.dumps(tokens and own.fragment(tokens, *limits)))
            yield rows[["number", "doc_id", "place"]].assign(fragment=made)

    def compose(rows: pd.DataFrame) -> pd.DataFrame:
        own = aligner(*paths)
        parts = [pickle.loads(f) for f in rows.sort_values("place")["fragment"]]
        whole = parts[0]
        for part in parts[1:]:
            whole = whole and part and own.compose(whole, part)
        return rows.head(1).assign(place=rows["place"].iloc[0] // FANOUT, fragment=[pickle.dumps(whole)])

    schema = "number long, doc_id long, place long, fragment binary"
    words = cut_lineage(docs.mapInPandas(cut, "number long, doc_id long, place long, words string, begin long, end long"))
    fragments = cut_lineage(words.repartition("number", "place").mapInPandas(align, schema))
    last = fragments.agg(F.max("place")).first()[0] or 0
    while last:
        fragments = fragments.groupBy("number", F.floor(F.col("place") / FANOUT)).applyInPandas(compose, schema)
        last //= FANOUT
    return fragments.select("doc_id", "fragment")


def _scored(blocks: DataFrame) -> DataFrame:
    """Documents in ``blocks``, with how common their links are in the corpus."""
    each = blocks.select("block", F.posexplode(F.arrays_zip("links", "n_docs"))).select("block", F.col("pos").alias("place"), "col.links", "col.n_docs")
    pairs = cut_lineage(each.groupBy("links").agg(F.sum("n_docs").alias("total")).withColumn("first", F.shiftright("links", 32)))
    highest = pairs.groupBy("first").agg(F.max("total").alias("highest"))
    known = pairs.join(highest, "first").select("links", "total", (F.col("total") == F.col("highest")).alias("is_best"))

    def score(_: tuple, blocks: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("place")
        found = []
        for content in blocks["content"]:
            rows, ends, places, times = pickle.loads(content)
            out = pd.DataFrame(rows, columns=Block.COLUMNS).astype({"doc_id": "Int64"})
            for name, worth in (("n_best", "is_best"), ("count_sum", "total")):
                until = np.append(0, np.cumsum(known[worth].to_numpy(np.int64)[places] * times.astype(np.int64)))
                out[name] = until[ends] - until[np.append(0, ends[:-1])]
            found.append(out)
        return pd.concat(found)

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    places = each.join(known, "links").select(F.col("block").alias("of_block"), "place", "total", "is_best")
    return blocks.select("block", "content").groupBy("block").cogroup(places.groupBy("of_block")).applyInPandas(score, schema)


def align_documents(docs: DataFrame, byte_path: str, piece_path: str, size: int = RANGE) -> DataFrame:
    """For each row of ``docs`` (doc_id, text), how the tokens A of a byte-level
    tokenizer and B of a sentencepiece model cover its whole text, a space before it:
    doc_id, n_a and n_b (tokens), n_groups, n_links, groups_sha256 (of the groups'
    ids, like ``1,2|3;4|5``), n_best (links to the id of B that the id of A is most
    often linked with) and count_sum. A link counts once for each document that has it.

    Texts that are null or empty, or that either tokenizer changes, have no tokens:
    all counts are 0 and groups_sha256 is empty. Rows that repeat an id, or have none,
    count each for itself. An empty input gives no row. ``size`` is the number of code
    points beyond which a text is cut for several tasks.
    """
    paths = byte_path, piece_path
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = aligner(*paths)

        def aligned() -> Iterator[tuple]:
            for rows in batches:
                for doc_id, text in zip(rows["doc_id"], rows["text"]):
                    tokens = own.tokens(" " + text)
                    yield doc_id, tokens and own.fragment(tokens)

        yield from _blocks(aligned(), TaskContext.get().partitionId() << 32)

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        loaded = ((doc_id, pickle.loads(f)) for rows in batches for doc_id, f in zip(rows["doc_id"], rows["fragment"]))
        # Numbers below zero, so that they differ from those of short texts.
        yield from _blocks(loaded, -(TaskContext.get().partitionId() + 1) << 32)

    short = texts.where(F.length("text") <= size).mapInPandas(align, BLOCK_SCHEMA)
    long = _composed(texts.where(F.length("text") > size), paths, size).mapInPandas(gather, BLOCK_SCHEMA)
    return _scored(cut_lineage(short.union(long)))


def aligned_documents(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Alignment of all documents between the tokenizers ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model`` in ``folder``."""
    docs = read_table(spark, tables_dir, "documents")
    return align_documents(docs, tokenizer_path("byte_bpe_50k.json", folder), tokenizer_path("piece_bpe_32k.model", folder))
