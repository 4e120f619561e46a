"""Best-fit packing of tokenised documents into training sequences of one length.

Every task tokenises its rows and places the pieces as they come, so documents are neither shuffled nor gathered.
A task keeps a fixed number of sequences open. They stand in a bitset by their free space: the lowest set bit at or
above a piece's length is the sequence that it fills best. When too many are open, the fullest one closes.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

#: Sequences that a task keeps open.
OPEN_SEQUENCES = 32_768
#: How the vocabulary's tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The vocabulary's control string and its id.
CONTROL = {"<|endoftext|>": 50256}

SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


def token_encoder(folder: str, control_ids: bool = False) -> Callable[[str], np.ndarray]:
    """Turns a text into the ids of ``byte_bpe_50k.json``.

    A control string that stands in a text is ordinary text, so that no document can end early. With ``control_ids``
    it becomes its own single id, as the tokenizer file has it.

    The rank file of the same vocabulary gives the same ids several times as fast. Its reader refuses runs of a
    million white-space characters, which then take the slower way.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=CONTROL)
    allowed = set(CONTROL) if control_ids else set()

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special=allowed, disallowed_special=())
        except ValueError:
            slow = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
            slow.encode_special_tokens = not control_ids
            return np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


class OpenSequences:
    """Open sequences by free space, at most ``most`` of them."""

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most = capacity, most
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.rooms = self.open = self.started = 0

    def take(self, room: int) -> int:
        sequence = self.by_room[room].pop()
        self.rooms ^= (not self.by_room[room]) << room
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that a piece goes to and its place there."""
        fitting = self.rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self.take(room)
        else:
            room, sequence = self.capacity, self.started
            self.started += 1
        if left := room - length:
            self.by_room[left].append(sequence)
            self.rooms |= 1 << left
            self.open += 1
            if self.open > self.most:
                self.take((self.rooms & -self.rooms).bit_length() - 1)
        return sequence, self.capacity - room


def cut(n_ids: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: all but the first are full."""
    first = n_ids % capacity or capacity
    return [(0, first)] + [(start, capacity) for start in range(first, n_ids, capacity)]


def pack_documents(
    docs: DataFrame,
    tokenizer_folder: str | None = None,
    *,
    capacity: int = 1024,
    end_id: int = 2,
    control_ids: bool = False,
    open_sequences: int = OPEN_SEQUENCES,
) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and pack them into sequences of at most ``capacity`` ids.

    Each document ends with ``end_id``. Only documents longer than a sequence are cut. ``tokenizer_folder`` holds
    the vocabulary's files on every worker; without it, ``TOKENIZER_DIR`` names it. ``control_ids`` is as in
    ``token_encoder``.

    Returns a row per piece: ``doc_id``, ``piece`` from 0, ``start`` (ids of its document before it), ``length``,
    ``ids`` (little-endian 32-bit numbers), ``sequence_id`` and ``offset``, its place there. The pieces of a
    sequence follow one another without gaps from 0.

    A null or empty text is a document of one id. Rows that repeat are packed each. An empty table gives no rows.
    Other columns of ``docs`` are not read. A task that runs again over the same rows gives the same packing.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_encoder(tokenizer_folder or os.environ["TOKENIZER_DIR"], control_ids)
        bins, first = OpenSequences(capacity, open_sequences), TaskContext.get().partitionId() << 36
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            pieces = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py() or "").astype("<u4").tobytes() + end
                for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    pieces.append((doc_id, piece, start, length, ids[4 * start : 4 * (start + length)]))
            pieces.sort(key=lambda x: -x[3])  # what waits together goes in longest first, and short pieces fill the gaps
            placed = [bins.place(x[3]) for x in pieces]
            for at in range(0, len(pieces), 2000):
                columns = [*zip(*pieces[at : at + 2000]), *zip(*placed[at : at + 2000])]
                columns[5] = [first + sequence for sequence in columns[5]]
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
                names = [field.split()[0] for field in SCHEMA.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, SCHEMA)


def run_pack_documents(spark, folder: str) -> DataFrame:
    """Where each piece of every document goes, with a checksum of its ids."""
    packed = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), control_ids=True)
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
