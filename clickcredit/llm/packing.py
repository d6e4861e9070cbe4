"""Pack tokenized documents into training sequences by best-fit decreasing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.llm.tokens import encode, encoder, read_vocabulary

WINDOW = 2048
END_OF_DOCUMENT = 1
POOL_TOKENS = 1 << 23  # a task packs this many tokens of open pieces at a time: 32 MB of ids
BATCH_TOKENS = 1 << 21

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


class OpenWindows:
    """Open windows by remaining capacity, counted in a segment tree over capacities."""

    def __init__(self, window: int) -> None:
        self.leaves = 1 << window.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.members: dict[int, list[int]] = {}

    def _count(self, capacity: int, by: int) -> None:
        node = capacity + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1

    def add(self, number: int, capacity: int) -> None:
        self.members.setdefault(capacity, []).append(number)
        self._count(capacity, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the window with the least capacity that holds ``length``."""
        node = length + self.leaves
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._count(capacity, -1)
        return self.members[capacity].pop(), capacity


def best_fit_decreasing(lengths: list[int], window: int) -> list[int]:
    """The window of each piece; pieces are placed from the longest to the shortest."""
    tree, placed, opened = OpenWindows(window), [0] * len(lengths), 0
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        found = tree.take_tightest(lengths[i])
        number, capacity = found or (opened, window)
        opened += found is None
        placed[i] = number
        if capacity > lengths[i]:
            tree.add(number, capacity - lengths[i])
    return placed


def pack(documents: DataFrame, window: int = WINDOW, vocabulary_path: str | None = None) -> DataFrame:
    """Cut every document's ids into pieces and lay them into sequences.

    A document is its text's ids and then the end-of-document id; a null or
    empty text is that one id. Full windows are cut from a document's start
    first; what remains is placed by best-fit decreasing among the documents
    that the same task reads, so nothing is shuffled. Returns a row per piece:
    doc_id, its start in the document, length, ids (little-endian unsigned
    32-bit), doc_tokens (the document's length), sequence_id and offset. Rows
    with a null or repeated doc_id are packed like any other. Other columns are
    not read.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(vocabulary.value)
        sequence = TaskContext.get().partitionId() << 40
        full: list[tuple] = []
        open_pieces: list[tuple] = []
        full_tokens = open_tokens = 0

        def table(pieces: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*pieces, strict=True), _ARROW.types, strict=True)], schema=_ARROW)

        def closed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            placed = best_fit_decreasing([len(p[2]) // 4 for p in open_pieces], window)
            filled = [0] * (max(placed) + 1)
            rows = []
            for (doc_id, start, ids, total), number in zip(open_pieces, placed, strict=True):
                rows.append((doc_id, start, len(ids) // 4, ids, total, sequence + number, filled[number]))
                filled[number] += len(ids) // 4
            sequence += len(filled)
            for k in range(0, len(rows), 4096):
                yield table(rows[k : k + 4096])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(encode(encoding, text.as_py()), np.uint32(END_OF_DOCUMENT)).astype("<u4")
                whole = len(ids) // window * window
                for start in range(0, whole, window):
                    full.append((doc_id, start, window, ids[start : start + window].tobytes(), len(ids), sequence, 0))
                    sequence += 1
                full_tokens += whole
                if whole < len(ids):
                    open_pieces.append((doc_id, whole, ids[whole:].tobytes(), len(ids)))
                    open_tokens += len(ids) - whole
                if full_tokens >= BATCH_TOKENS:
                    yield table(full)
                    full, full_tokens = [], 0
                if open_tokens >= POOL_TOKENS:
                    yield from closed()
                    open_pieces, open_tokens = [], 0
        if full:
            yield table(full)
        if open_pieces:
            yield from closed()

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text")).mapInArrow(run, PIECE_SCHEMA)
