"""Packing token sequences of documents into training sequences of a fixed length.

Each task packs the documents it reads, in order, with a bounded number of open sequences. A bitset has
one bit for each amount of free space that an open sequence has; the lowest bit at or above a piece's
length is the best fit. When too many sequences are open, the fullest is closed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import END_ID, default_tokenizer, encoder, slices

SEQUENCE_TOKENS = 1024
OPEN_SEQUENCES = 512
TASK_SHIFT = 33
PIECE_COLUMNS = ("piece", "start", "length", "ids", "sequence_id", "offset")
PIECE_TYPES = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())


class BestFit:
    """Online best fit into sequences of ``capacity`` tokens, at most ``limit`` of them open."""

    def __init__(self, capacity: int = SEQUENCE_TOKENS, limit: int = OPEN_SEQUENCES):
        self.capacity, self.limit = capacity, limit
        self.free_bits, self.open, self.made = 0, 0, 0
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, space: int) -> int:
        number = self.by_space[space].pop()
        if not self.by_space[space]:
            self.free_bits &= ~(1 << space)
        self.open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece of 1 to ``capacity`` tokens, and the piece's place in it."""
        fitting = self.free_bits >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            space, number = self.capacity, self.made
            self.made += 1
        left = space - length
        if left:
            if self.open == self.limit:
                self._take((self.free_bits & -self.free_bits).bit_length() - 1)
            self.by_space[left].append(number)
            self.free_bits |= 1 << left
            self.open += 1
        return number, self.capacity - space


def piece_lengths(tokens: int, capacity: int = SEQUENCE_TOKENS) -> list[int]:
    """Full pieces, after a first one that takes what is left over."""
    first = tokens % capacity
    return [first] * bool(first) + [capacity] * (tokens // capacity)


def pack_documents(
    docs: DataFrame, tokenizer_path: str | None = None, capacity: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES
) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids, sequence_id, offset``.

    A document is its tokens and an end id; a null or empty text is the end id alone. Only documents of
    more than ``capacity`` tokens are cut. ``ids`` holds the piece's ids as little-endian unsigned 32-bit
    numbers, ``start`` is its place in the document and ``offset`` its place in the sequence. Rows with a
    null or repeated id are packed like any other; other columns are ignored.
    """
    path = tokenizer_path or default_tokenizer()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, bins = encoder(path), BestFit(capacity, open_sequences)
        base = TaskContext.get().partitionId() << TASK_SHIFT
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for part in slices(batch):
                rows = []
                for row, ids in enumerate(encode([t or "" for t in part["text"].to_pylist()])):
                    ids, start = ids + end, 0
                    for piece, length in enumerate(piece_lengths(len(ids) // 4, capacity)):
                        number, offset = bins.place(length)
                        rows.append((row, piece, start, length, ids[4 * start : 4 * (start + length)], base + number, offset))
                        start += length
                taken, *rest = (pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), *PIECE_TYPES)))
                yield pa.RecordBatch.from_arrays([part["doc_id"].take(taken), *rest], ["doc_id", *PIECE_COLUMNS])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        pack, f"doc_id {kind}, piece int, start long, length long, ids binary, sequence_id long, offset long"
    )


def checksummed_pieces(pieces: DataFrame) -> DataFrame:
    """The pieces with the CRC-32 of their ids in place of the ids."""
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
