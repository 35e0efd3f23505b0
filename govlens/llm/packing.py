"""Packing tokenized documents into training sequences.

Documents are placed one by one, as they come. Whole windows of a long document
are sequences of their own; the rest of it goes to the window whose fill level
keeps the sum of squared counts of partly filled windows smallest. An array of
those counts by fill level is all that the choice needs. Even counts mean that
for any length some window is about to be filled exactly.

Each task packs its own documents, so nothing is shuffled. The few windows that
a task leaves open are joined and cut again into full ones. What then remains is
cut at powers of two, lengths that need no padding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govlens.llm.pieces import piece_encoder
from govlens.llm.shared import text_of, tokenizer_path
from govlens.sources.tables import read_table

SEQUENCE_TOKENS = 2048
PIECE_SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
#: Pieces handed to Spark at a time: at most this many sequences' worth.
_PIECES_AT_ONCE = 1000


class SequencePacker:
    """Places documents into windows of ``size`` tokens. A piece is a tuple
    (doc_id, start, ids, doc_tokens), with ids as 4-byte values."""

    def __init__(self, size: int, first_sequence: int = 0):
        self.size = size
        self.sequence = first_sequence
        #: Open windows by fill level, and their counts; level ``size`` is full.
        self.windows: dict[int, list[list[tuple]]] = defaultdict(list)
        self.counts = np.zeros(size + 1, np.int64)
        self.done: list[tuple] = []

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.done.append((*piece, self.sequence, offset))
            offset += len(piece[2]) // 4
        self.sequence += 1

    def add(self, doc_id: int, ids: bytes) -> None:
        total = len(ids) // 4
        whole = total // self.size * self.size
        for start in range(0, whole, self.size):
            self._close([(doc_id, start, ids[4 * start : 4 * (start + self.size)], total)])
        length = total - whole
        if not length:
            return
        # Growth of the sum of squares when a window at level h gains `length`;
        # level 0 stands for a new window, and a full window no longer counts.
        after = self.counts[length:].copy()
        after[-1] = 0
        cost = 2 * (after - self.counts[: self.size + 1 - length]) + 2
        cost[0] = 2 * self.counts[length] + 1
        cost[-1] -= 1
        cost[1:][self.counts[1 : self.size + 1 - length] == 0] = np.iinfo(np.int64).max
        level = int(cost.argmin())
        window = []
        if level:
            window = self.windows[level].pop()
            self.counts[level] -= 1
        window.append((doc_id, whole, ids[4 * whole :], total))
        if level + length == self.size:
            self._close(window)
        else:
            self.windows[level + length].append(window)
            self.counts[level + length] += 1

    def finish(self) -> None:
        """Join the open windows and cut them into full sequences, and the last
        one at powers of two."""
        left = [p for level in sorted(self.windows, reverse=True) for w in self.windows[level] for p in w]
        rest = sum(len(p[2]) // 4 for p in left)
        self.windows.clear()
        self.counts[:] = 0
        room, window = 0, []
        for doc_id, start, ids, total in left:
            while ids:
                if not room:
                    room = self.size if rest >= self.size else 1 << (rest.bit_length() - 1)
                part, ids = ids[: 4 * room], ids[4 * room :]
                window.append((doc_id, start, part, total))
                taken = len(part) // 4
                start, room, rest = start + taken, room - taken, rest - taken
                if not room:
                    self._close(window)
                    window = []


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of all whole texts of ``docs`` (doc_id, text), packed into
    sequences of at most ``size`` tokens: doc_id, start (ids of the document
    before the piece), ids (little-endian unsigned 32-bit), doc_tokens,
    sequence_id and offset in the sequence.

    A null text is empty and gives its end id alone. Rows that repeat an id are
    packed each for itself. An empty input gives no piece. A sequence is full or
    a power of two long.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = piece_encoder(tokenizer, end_id)
        packer = SequencePacker(size, TaskContext.get().partitionId() << 40)
        names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]

        def pieces() -> Iterator[pd.DataFrame]:
            for at in range(0, len(packer.done), _PIECES_AT_ONCE):
                rows = pd.DataFrame(packer.done[at : at + _PIECES_AT_ONCE], columns=names)
                yield rows.astype({"doc_id": "Int64"})
            packer.done = []

        for rows in batches:
            for doc_id, ids in zip(rows["doc_id"], encoder.encode(rows["text"])):
                packer.add(None if pd.isna(doc_id) else int(doc_id), ids)
                if len(packer.done) >= _PIECES_AT_ONCE:
                    yield from pieces()
        packer.finish()
        yield from pieces()

    return docs.select(F.col("doc_id").cast("long"), text_of().alias("text")).mapInPandas(pack, PIECE_SCHEMA)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Pieces with the length and checksum of their ids in place of the ids."""
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    docs = read_table(spark, tables_dir, "documents")
    return with_checksums(pack_documents(docs, tokenizer or tokenizer_path("word_bpe_49k.json")))
