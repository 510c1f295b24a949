"""Packing documents into fixed training windows, best fit decreasing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import END_ID, document_encoder

WINDOW = 2048
#: Windows packed together; a task holds this many windows of ids at most, whatever its input.
BLOCK_WINDOWS = 1024
#: A window with more free room than this share is opened again and filled by cutting.
SLACK = 1 / 64

SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary()),
])


class OpenWindows:
    """Open windows by remaining room, in a segment tree over the possible rooms."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.held: list[list] = [[] for _ in range(self.leaves)]
        self.filled = [False] * (2 * self.leaves)

    def put(self, window, room: int) -> None:
        self.held[room].append(window)
        node = self.leaves + room
        while node and not self.filled[node]:
            self.filled[node] = True
            node >>= 1

    def take(self, need: int):
        """The window with the least room that still holds ``need``, and its room; None if there is none."""
        node = self.leaves + need
        while not self.filled[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        window = self.held[room].pop()
        if not self.held[room]:
            self.filled[node] = False
            node >>= 1
            while node and not (self.filled[2 * node] or self.filled[2 * node + 1]):
                self.filled[node] = False
                node >>= 1
        return window, room


def best_fit(pieces: list[tuple], size: int) -> list[tuple[list[tuple], int]]:
    """Windows as (pieces, free room). A piece is (doc_id, start, ids, doc_tokens), its ids at most ``size``."""
    windows, open_windows = [], OpenWindows(size)
    room_left: list[int] = []
    for piece in sorted(pieces, key=lambda p: -len(p[2])):
        found = open_windows.take(len(piece[2]))
        if found is None:
            found = len(windows), size
            windows.append([])
            room_left.append(size)
        at, room = found
        windows[at].append(piece)
        room_left[at] = room - len(piece[2])
        if room_left[at]:
            open_windows.put(at, room_left[at])
    return list(zip(windows, room_left))


def cut_to_fill(pieces: list[tuple], size: int) -> list[list[tuple]]:
    """Fill windows one after another, cutting a piece where a window ends; only the last may have room."""
    windows, room = [[]], size
    for doc_id, start, ids, total in pieces:
        while len(ids):
            if not room:
                windows.append([])
                room = size
            part, ids = ids[:room], ids[room:]
            windows[-1].append((doc_id, start, part, total))
            start += len(part)
            room -= len(part)
    return windows


def pack_documents(documents: Iterator[tuple], size: int = WINDOW, block: int = BLOCK_WINDOWS) -> Iterator[list[tuple]]:
    """Windows (lists of pieces) of (doc_id, ids) documents; only the last one may have much free room."""
    loose, held = [], 0
    for doc_id, ids in documents:
        whole = len(ids) // size * size
        for start in range(0, whole, size):
            yield [(doc_id, start, ids[start:start + size], len(ids))]
        if whole < len(ids):
            loose.append((doc_id, whole, ids[whole:], len(ids)))
            held += len(ids) - whole
        if held >= block * size:
            *full, last = _packed(loose, size)
            yield from full
            loose, held = last, sum(len(p[2]) for p in last)
    if loose:
        yield from _packed(loose, size)


def _packed(loose: list[tuple], size: int) -> list[list[tuple]]:
    windows = best_fit(loose, size)
    tight = [pieces for pieces, room in windows if room <= size * SLACK]
    rest = [piece for pieces, room in windows if room > size * SLACK for piece in pieces]
    return tight + (cut_to_fill(rest, size) if rest else [[]])


def packed_sequences(docs: DataFrame, size: int = WINDOW, tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document, placed in a sequence of at most ``size`` tokens.

    Takes ``doc_id`` and ``text`` of ``docs`` and ignores other columns. Each
    text is encoded whole and ends with ``end_id``; a null or empty text is that
    id alone. Documents longer than a window are first cut into full windows.
    What remains goes, longest first, to the open window with the least room
    that fits. Windows that best fit leaves loose are filled by cutting, so
    that many documents of one length waste nothing. Every id lies in exactly
    one piece. Repeated rows are packed each for itself.

    Each task packs its own input without a shuffle, holds at most
    ``BLOCK_WINDOWS`` windows, and leaves at most one window partly empty.
    ``ids`` holds little-endian unsigned 32-bit ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = document_encoder(tokenizer, end_id)

        def documents():
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    yield doc_id, np.frombuffer(encoder.encode(text.as_py()), dtype="<u4")

        rows, held, first = [], 0, TaskContext.get().partitionId() << 40
        for number, window in enumerate(w for w in pack_documents(documents(), size) if w):
            offset = 0
            for doc_id, start, ids, total in window:
                rows.append((doc_id, start, len(ids), total, first + number, offset, ids.tobytes()))
                offset += len(ids)
            held += offset
            if held >= 1 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _ARROW.types)], schema=_ARROW)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _ARROW.types)], schema=_ARROW)

    source = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return source.mapInArrow(run, SCHEMA)
