"""Token ids in files of directly addressable codes.

An id is cut into 8-bit chunks, lowest first. Level 0 holds the first chunk of
every id, level 1 the second chunk of those ids that have one, and so on. A
bitmap beside each level marks the ids that go on, and a rank directory counts
its ones up to every 512th bit, which gives the place in the next level. So any
token can be read from its position by a few lookups, without decoding others.

A block holds the ids of consecutive documents, with the documents' ids and
lengths. Blocks are rows of a Parquet dataset, whose writers and readers work on
any file system that Spark knows and survive lost executors.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from govlens.llm.pieces import piece_encoder
from govlens.llm.shared import text_of, tokenizer_path
from govlens.sources.store import shared_root
from govlens.sources.tables import read_table

#: Ids after which a block is closed.
BLOCK_TOKENS = 2_000_000
_RANK_BITS = 512
BLOCK_SCHEMA = "block_id long, n_docs long, n_tokens long, codes binary"


class TokenCodes:
    """The ids of a block, read in place."""

    def __init__(self, data: bytes):
        self.data = data
        n_docs, self.n_tokens, n_levels = np.frombuffer(data, "<i8", 3)
        at = 24
        self.doc_ids = np.frombuffer(data, "<i8", n_docs, at)
        self.lengths = np.frombuffer(data, "<i8", n_docs, at + 8 * n_docs)
        at += 16 * int(n_docs)
        self.levels = []
        size = int(self.n_tokens)
        for _ in range(n_levels):
            n_bits, n_ranks = -(-size // 8), size // _RANK_BITS + 1
            chunks = np.frombuffer(data, np.uint8, size, at)
            bits = np.frombuffer(data, np.uint8, n_bits, at + size)
            ranks = np.frombuffer(data, "<i8", n_ranks, at + size + n_bits)
            at += size + n_bits + 8 * n_ranks
            self.levels.append((chunks, bits, ranks))
            size = int(np.bitwise_count(bits).sum())

    @staticmethod
    def pack(doc_ids: list[int], lengths: list[int], ids: np.ndarray) -> bytes:
        """The bytes of a block: ``ids`` are those of all its documents in turn."""
        levels = []
        rest = ids.astype(np.uint32)
        while True:
            more = rest >> 8
            goes_on = more > 0
            bits = np.packbits(goes_on, bitorder="little")
            ranks = np.concatenate([[0], np.cumsum(goes_on, dtype=np.int64)])[::_RANK_BITS]
            levels += [(rest & 255).astype(np.uint8).tobytes(), bits.tobytes(), ranks.astype("<i8").tobytes()]
            if not goes_on.any():
                break
            rest = more[goes_on]
        head = np.array([len(doc_ids), len(ids), len(levels) // 3], "<i8").tobytes()
        return b"".join([head, np.array(doc_ids, "<i8").tobytes(), np.array(lengths, "<i8").tobytes(), *levels])

    def __getitem__(self, position: int) -> int:
        """The id at ``position``, from one chunk, bit and rank per level."""
        if not 0 <= position < self.n_tokens:
            raise IndexError(position)
        value, shift = 0, 0
        for chunks, bits, ranks in self.levels:
            value |= int(chunks[position]) << shift
            if not bits[position >> 3] >> (position & 7) & 1:
                break
            start = position // _RANK_BITS * _RANK_BITS
            before = np.bitwise_count(bits[start >> 3 : position >> 3]).sum()
            partial = int(bits[position >> 3]) & ((1 << (position & 7)) - 1)
            position = int(ranks[position // _RANK_BITS]) + int(before) + partial.bit_count()
            shift += 8
        return value

    def ids(self) -> np.ndarray:
        """All ids of the block."""
        value = np.zeros(0, np.uint32)
        for chunks, bits, _ in reversed(self.levels):
            higher, value = value, chunks.astype("<u4")
            if len(higher):
                value[np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)] |= higher << np.uint32(8)
        return value


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Blocks of the whole texts of ``docs`` (doc_id, text), in ascending doc_id
    order: block ids ascend with document ids.

    ``tokenizer`` is a tokenizer file that every executor can open. A null text
    is empty: it gives the end id alone. Rows with a null doc_id have no place
    in the order and are left out; rows that repeat an id are all kept, one
    after the other, ordered by text. An empty input gives no block.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = piece_encoder(tokenizer, end_id)
        first = TaskContext.get().partitionId() << 32
        made, doc_ids, parts, held = 0, [], [], 0

        def block() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(parts), "<u4")
            codes = TokenCodes.pack(doc_ids, [len(p) // 4 for p in parts], ids)
            return pd.DataFrame({"block_id": [first + made], "n_docs": [len(doc_ids)], "n_tokens": [len(ids)], "codes": [codes]})

        for rows in batches:
            for doc_id, ids in zip(rows["doc_id"], encoder.encode(rows["text"])):
                doc_ids.append(doc_id)
                parts.append(ids)
                held += len(ids) // 4
                if held >= BLOCK_TOKENS:
                    yield block()
                    made, doc_ids, parts, held = made + 1, [], [], 0
        if doc_ids:
            yield block()

    return (
        docs.select("doc_id", text_of().alias("text"))
        .where(F.col("doc_id").isNotNull())
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInPandas(encode, BLOCK_SCHEMA)
    )


def documents_in(blocks: DataFrame) -> DataFrame:
    """What the blocks hold per document: doc_id, start (ids of all documents
    before it in all blocks), n_tokens and the checksum of its ids."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for block_id, data in zip(rows["block_id"], rows["codes"]):
                codes = TokenCodes(data)
                ids, ends = codes.ids(), np.cumsum(codes.lengths)
                starts = ends - codes.lengths
                yield pd.DataFrame(
                    {
                        "block_id": block_id,
                        "doc_id": codes.doc_ids,
                        "within": starts,
                        "n_tokens": codes.lengths,
                        "ids_crc32": [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)],
                    }
                )

    # One small row per block of two million ids.
    order = Window.orderBy("block_id").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("block_id", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("before"))
    return (
        blocks.select("block_id", "codes")
        .mapInPandas(read, "block_id long, doc_id long, within long, n_tokens long, ids_crc32 long")
        .join(before, "block_id")
        .select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
    )


def write_and_read(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode all documents into a new folder of code blocks under the session's
    shared folder, and return what the files hold per document."""
    path = f"{shared_root(spark)}/token_codes/{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    encode_documents(docs, tokenizer or tokenizer_path("byte_bpe_50k.json")).write.parquet(path)
    return documents_in(spark.read.parquet(path))
