"""Best-fit decreasing packing of tokenised documents into training windows that need no padding.

Every task works through its rows in groups of a few million ids. Documents longer than a window are first cut into
full windows. What remains of all documents is placed from the longest piece to the shortest, each in the open window
that it fills best; a segment tree over the room left finds that window. Few windows stay short of ids after that.
Only their pieces are laid end to end and cut anew, so that every window is full or as long as a power of two.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from .packing import token_encoder

#: Ids that a task packs together, and so holds in memory (4 bytes each).
GROUP_IDS = 1 << 22
#: Pieces of a batch that a task hands over.
BATCH_PIECES = 2000

SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(), "doc_tokens": pa.int64(),
     "sequence_id": pa.int64(), "offset": pa.int64()}
)
#: The same columns for Spark.
COLUMNS = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

#: A piece is (document, start, length); where it lies is (window, offset).
Piece = tuple[int, int, int]


class RoomTree:
    """Open windows by the room that they have left, in a segment tree that counts the windows below each node."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.below = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(self.leaves)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.below[node] += change
            node >>= 1

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        self._count(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room of at least ``length``, with that room."""
        node = length + self.leaves
        if not self.below[node]:
            while node & 1 or not self.below[node + 1]:  # up, until there are windows to the right
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.below[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.windows[room].pop(), room


def best_fit_decreasing(pieces: Iterable[Piece], capacity: int) -> list[list[Piece]]:
    """Windows with the pieces that they hold, none longer than ``capacity``."""
    windows: list[list[Piece]] = []
    tree = RoomTree(capacity)
    for piece in sorted(pieces, key=lambda piece: -piece[2]):
        window, room = tree.take_tightest(piece[2]) or (len(windows), capacity)
        if window == len(windows):
            windows.append([])
        windows[window].append(piece)
        if room > piece[2]:
            tree.add(room - piece[2], window)
    return windows


def cut_anew(pieces: list[Piece], capacity: int) -> Iterator[list[Piece]]:
    """The pieces end to end in full windows, then in windows as long as the powers of two that the rest adds up to."""
    waiting, left = deque(pieces), sum(length for _, _, length in pieces)
    while left:
        room = min(capacity, 1 << (left.bit_length() - 1))
        left -= room
        window = []
        while room:
            document, start, length = waiting.popleft()
            taken = min(length, room)
            window.append((document, start, taken))
            room -= taken
            if length > taken:
                waiting.appendleft((document, start + taken, length - taken))
        yield window


def fill_windows(lengths: list[int], capacity: int) -> Iterator[list[Piece]]:
    """Deal documents of the given lengths into windows; each is full or has a power of two as its length."""
    for document, length in enumerate(lengths):
        for start in range(0, length - capacity + 1, capacity):
            yield [(document, start, capacity)]
    rests = ((document, length - length % capacity, length % capacity) for document, length in enumerate(lengths))
    short = []
    for window in best_fit_decreasing((piece for piece in rests if piece[2]), capacity):
        filled = sum(length for _, _, length in window)
        if filled == capacity or filled & (filled - 1) == 0:
            yield window
        else:
            short += window
    yield from cut_anew(short, capacity)


def pack_windows(
    docs: DataFrame,
    tokenizer_folder: str | None = None,
    *,
    capacity: int = 2048,
    end_id: int = 1,
    control_ids: bool = False,
    group_ids: int = GROUP_IDS,
) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and pack all ids into windows of at most ``capacity`` ids.

    Each document ends with ``end_id``. A window shorter than ``capacity`` has a power of two as its length, so it can
    go to a batch of its own size and nothing is padded. Most documents stay whole; those longer than a window are cut
    at multiples of ``capacity``, and a few more to fill the last windows. ``tokenizer_folder`` holds the vocabulary's
    files on every worker; without it, ``TOKENIZER_DIR`` names it. ``control_ids`` is as in ``token_encoder``.

    Returns a row per piece: ``doc_id``, ``start`` (ids of its document before it), ``length``, ``ids`` (little-endian
    32-bit numbers), ``doc_tokens`` (the document's ids in all), ``sequence_id`` (its window) and ``offset``, its place
    there. The pieces of a window follow one another without gaps from 0.

    A null or empty text is a document of one id. Rows that repeat are packed each, also with a null ``doc_id``. An
    empty table gives no rows. Other columns of ``docs`` are not read. A task that runs again over the same rows gives
    the same packing.
    """

    def place(group: list[tuple[int | None, bytes]], first: int) -> Iterator[tuple]:
        for sequence, window in enumerate(fill_windows([len(ids) // 4 for _, ids in group], capacity), first):
            offset = 0
            for document, start, length in window:
                doc_id, ids = group[document]
                yield doc_id, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4, sequence, offset
                offset += length

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_encoder(tokenizer_folder or os.environ["TOKENIZER_DIR"], control_ids)
        end, sequence = end_id.to_bytes(4, "little"), TaskContext.get().partitionId() << 36

        def groups() -> Iterator[list[tuple[int | None, bytes]]]:
            group, size = [], 0
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                    group.append((doc_id, encode(text.as_py() or "").astype("<u4").tobytes() + end))
                    size += len(group[-1][1]) // 4
                    if size >= group_ids:
                        yield group
                        group, size = [], 0
            yield group

        for group in groups():
            placed = list(place(group, sequence))
            sequence = placed[-1][5] + 1 if placed else sequence
            for at in range(0, len(placed), BATCH_PIECES):
                columns = zip(*placed[at : at + BATCH_PIECES])
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, SCHEMA)], schema=SCHEMA)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, COLUMNS)


def run_pack_windows(spark, folder: str) -> DataFrame:
    """Where each piece of every document goes, with a checksum of its ids."""
    packed = pack_windows(spark.read.parquet(f"{folder}/documents.parquet"), control_ids=True)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
