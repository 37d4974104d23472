"""Packing tokenised documents into sequences of one length, best fit decreasing.

Every document is encoded, closed with an end id and cut into full windows. The
tails that are left are sorted by length, longest first, and each goes into the
open window that it fills most tightly. A segment tree over the remaining capacity
finds that window.

Each task packs its own rows in pools of a fixed number of tails, so memory is
bounded, nothing is shuffled and a lost task is simply packed again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadframe.llm.storage import read_table
from leadframe.llm.tokens import ID_TYPE, encoder, read_vocabulary

WINDOW = 1024
END_ID = 0
# Tails packed together: at most this many times the window in tokens are held.
POOL_TAILS = 8_192
# Pieces handed on together, so that few wait beside the pool.
BATCH_PIECES = 1_024
# A window that stays open by more than this is cut into lengths that are powers of two, which need no padding.
MOST_PADDING = 16

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class OpenWindows:
    """Open windows by remaining capacity; a segment tree finds the tightest that fits."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._stacks: list[list[int]] = [[] for _ in range(self._leaves)]

    def _change(self, capacity: int, by: int) -> None:
        node = capacity + self._leaves
        while node:
            self._counts[node] += by
            node >>= 1

    def put(self, window: int, capacity: int) -> None:
        self._stacks[capacity].append(window)
        self._change(capacity, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """(window, capacity) of the smallest capacity that holds ``length``, or None."""
        node = length + self._leaves
        while not self._counts[node]:
            while node & 1:  # a right child: nothing larger below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node *= 2
            node += not self._counts[node]
        capacity = node - self._leaves
        self._change(capacity, -1)
        return self._stacks[capacity].pop(), capacity


def best_fit_decreasing(lengths: list[int], window: int) -> list[list[int]]:
    """Indices of the items of each window; every length is between 1 and ``window``."""
    windows: list[list[int]] = []
    opened = OpenWindows(window)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at, capacity = opened.take(lengths[i]) or (len(windows), window)
        if at == len(windows):
            windows.append([])
        windows[at].append(i)
        if capacity > lengths[i]:
            opened.put(at, capacity - lengths[i])
    return windows


def sequence_lengths(filled: int, window: int, most_padding: int = MOST_PADDING) -> list[int]:
    """One sequence for a window that is almost full, else powers of two that add up to what it holds."""
    if window - filled <= most_padding:
        return [filled]
    return [1 << bit for bit in range(filled.bit_length() - 1, -1, -1) if filled >> bit & 1]


class _Sequences:
    """Pieces in the order they are laid out, as record batches."""

    def __init__(self, first_id: int):
        self.next_id = first_id
        self._columns: list[list] = [[] for _ in range(7)]

    def add(self, items: list[tuple], lengths: list[int]) -> None:
        """Lay (doc_id, start, ids, doc_tokens) items one after another into sequences of these lengths."""
        left, offset = list(lengths), 0
        for doc_id, start, ids, doc_tokens in items:
            while len(ids):
                part = ids[: left[0] - offset]
                row = (doc_id, start, len(part), doc_tokens, self.next_id, offset, part.tobytes())
                for column, value in zip(self._columns, row):
                    column.append(value)
                ids, start, offset = ids[len(part) :], start + len(part), offset + len(part)
                if offset == left[0]:
                    left.pop(0)
                    self.next_id, offset = self.next_id + 1, 0

    def batches(self, least: int = BATCH_PIECES) -> Iterator[pa.RecordBatch]:
        if len(self._columns[0]) >= least:
            types = [pa.int64()] * 6 + [pa.binary()]
            names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(self._columns, types)], names)
            self._columns = [[] for _ in range(7)]


def pack_documents(docs: DataFrame, vocabulary: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row per piece: doc_id, start, length, doc_tokens, sequence_id, offset, ids.

    ``docs`` has doc_id and text; other columns are ignored. ``start`` counts the
    document's ids before the piece, ``offset`` those before it in its sequence, and
    ``ids`` holds little-endian unsigned 32-bit ids. A null or empty text is its end
    id alone. Repeated rows are packed as often as they occur; an empty table gives
    no rows. Sequence ids are unique but not consecutive.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = _Sequences(TaskContext.get().partitionId() << 40)
        tails: list[tuple] = []

        def close_pool() -> Iterator[pa.RecordBatch]:
            for members in best_fit_decreasing([len(t[2]) for t in tails], window):
                items = [tails[i] for i in members]
                out.add(items, sequence_lengths(sum(len(t[2]) for t in items), window))
                yield from out.batches()
            tails.clear()

        for batch in batches:
            doc_ids = iter(batch.column(0).to_pylist())
            for ids, ends in encoder(vocabulary).encode(batch.column(1)):
                for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()):
                    doc_id, tokens = next(doc_ids), np.append(ids[a:b], ID_TYPE.type(end_id))
                    full = len(tokens) // window * window
                    if full:
                        out.add([(doc_id, 0, tokens[:full], len(tokens))], [window] * (full // window))
                    if full < len(tokens):
                        tails.append((doc_id, full, tokens[full:].copy(), len(tokens)))
                    if len(tails) == POOL_TAILS:
                        yield from close_pool()
                    yield from out.batches()
        yield from close_pool()
        yield from out.batches(1)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECE_SCHEMA)


def pack_documents_job(spark: SparkSession, root: str, vocabulary: str = "byte_bpe_50k.json") -> DataFrame:
    """Every piece of the packed documents, with the CRC-32 of its ids in their place."""
    pieces = pack_documents(read_table(spark, root, "documents"), read_vocabulary(vocabulary))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
