"""Token ids on disk in patched frame-of-reference blocks.

A segment holds the ids of consecutive documents in blocks of 256. Each block stores its minimum and the
differences from it, packed at a width that fits most of them; the high bits of the others are kept in an
exception list. An index of block starts lets a reader unpack any block without the ones before it.

Segments are rows of a Parquet table, so they are written and committed by Spark on any file system. They
follow one another in ascending ``doc_id`` order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tokens import END_ID, default_tokenizer, encoder, slices

BLOCK = 256
FITTING_SHARE = 0.98
SEGMENT_TOKENS = 1 << 19


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _word(width: int) -> np.dtype:
    """The smallest number type that holds ``width`` bits; packing passes through its bits."""
    return np.dtype("<u2" if width <= 16 else "<u4")


def encode_segment(ids: np.ndarray) -> bytes:
    """Pack unsigned 32-bit ``ids``; the last block is filled up with its own last id."""
    blocks = -(-len(ids) // BLOCK)
    filled = np.full(blocks * BLOCK, ids[-1] if len(ids) else 0, np.uint32)
    filled[: len(ids)] = ids
    rows = filled.reshape(blocks, BLOCK)
    low = rows.min(1) if blocks else np.zeros(0, np.uint32)
    rest = rows - low[:, None]
    rank = int(FITTING_SHARE * (BLOCK - 1))
    width = _bit_length(np.partition(rest, rank, axis=1)[:, rank]).astype(np.uint8) if blocks else np.zeros(0, np.uint8)
    high = (rest.astype(np.uint64) >> width[:, None].astype(np.uint64)).astype(np.uint32)
    where = np.nonzero(high)
    starts = np.concatenate([[0], np.cumsum(width.astype(np.int64) * (BLOCK // 8))])
    packed = np.empty(starts[-1], np.uint8)
    for w in np.unique(width[width > 0]).tolist():
        of = np.flatnonzero(width == w)
        kind = _word(w)
        bits = np.unpackbits(rest[of].astype(kind).ravel().view(np.uint8), bitorder="little").reshape(len(of), BLOCK, -1)[:, :, :w]
        packed[starts[of][:, None] + np.arange(w * BLOCK // 8)] = np.packbits(bits.reshape(len(of), -1), axis=1, bitorder="little")
    header = np.array([len(ids), blocks, len(where[0])], "<u8")
    exceptions = np.bincount(where[0], minlength=blocks).astype("<u2")
    parts = (header, starts.astype("<u8"), low.astype("<u4"), width, exceptions, where[1].astype(np.uint8), high[where].astype("<u4"), packed)
    return b"".join(p.tobytes() for p in parts)


def decode_segment(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of blocks ``first`` to ``last`` (exclusive; all by default) as unsigned 32-bit numbers."""
    count, blocks, patched = np.frombuffer(data, "<u8", 3).tolist()
    at = 24

    def read(kind: str, size: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(data, kind, size, at)
        at += found.nbytes
        return found

    starts, low, width = read("<u8", blocks + 1).astype(np.int64), read("<u4", blocks), read("u1", blocks)
    exceptions, places, high = read("<u2", blocks), read("u1", patched), read("<u4", patched)
    packed = np.frombuffer(data, np.uint8, -1, at)
    last = blocks if last is None else min(last, blocks)
    first = min(first, last)
    rows = np.zeros((last - first, BLOCK), np.uint32)
    for w in np.unique(width[first:last]).tolist():
        if w:
            of = np.flatnonzero(width[first:last] == w)
            raw = packed[starts[first + of][:, None] + np.arange(w * BLOCK // 8)]
            kind = _word(w)
            bits = np.zeros((len(of), BLOCK, 8 * kind.itemsize), np.uint8)
            bits[:, :, :w] = np.unpackbits(raw, axis=1, bitorder="little").reshape(len(of), BLOCK, w)
            rows[of] = np.packbits(bits.ravel(), bitorder="little").view(kind).reshape(len(of), BLOCK)
    before = np.concatenate([[0], np.cumsum(exceptions, dtype=np.int64)])
    mine = slice(before[first], before[last])
    of = np.repeat(np.arange(last - first), exceptions[first:last])
    rows[of, places[mine]] |= (high[mine].astype(np.uint64) << width[first + of].astype(np.uint64)).astype(np.uint32)
    return (rows + low[first:last, None]).ravel()[: count - first * BLOCK]


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str | None = None) -> None:
    """Encode every whole text, each followed by the end id, into segments under the new folder ``path``.

    Documents follow in ascending ``doc_id`` order, null ids first; rows with the same id keep the order of
    the input. A null text is empty. Rows are dealt out by ranges of id and row, so a repeated id is split too.
    """
    vocabulary = tokenizer_path or default_tokenizer()
    kind = dict(docs.dtypes)["doc_id"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(vocabulary), TaskContext.get().partitionId()
        end = np.array([END_ID], "<u4").tobytes()
        ids: list[pa.Array] = []
        texts: list[bytes] = []
        held = before = number = 0

        def segment() -> pa.RecordBatch:
            doc_ids = pa.concat_arrays(ids)
            lengths = pa.array([len(t) // 4 for t in texts], pa.int64())
            ends = pa.array([0, len(texts)], pa.int32())
            columns = {
                "task": pa.array([task], pa.int64()), "segment": pa.array([number], pa.int64()),
                "tokens": pa.array([held], pa.int64()), "tokens_before": pa.array([before], pa.int64()),
                "doc_ids": pa.ListArray.from_arrays(ends, doc_ids), "lengths": pa.ListArray.from_arrays(ends, lengths),
                "blocks": pa.array([encode_segment(np.frombuffer(b"".join(texts), "<u4"))], pa.binary()),
            }
            return pa.RecordBatch.from_arrays([*columns.values()], [*columns])

        for batch in batches:
            for part in slices(batch):
                found = [t + end for t in encode([t or "" for t in part["text"].to_pylist()])]
                ids.append(part["doc_id"])
                texts += found
                held += sum(map(len, found)) // 4
                if held >= SEGMENT_TOKENS:
                    yield segment()
                    before, number, held = before + held, number + 1, 0
                    ids.clear()
                    texts.clear()
        if texts:
            yield segment()

    keyed = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    ranged = keyed.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row")
    ranged.select("doc_id", "text").mapInArrow(
        write, f"task long, segment long, tokens long, tokens_before long, doc_ids array<{kind}>, lengths array<long>, blocks binary"
    ).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids before it in all files), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit numbers, the end id included.
    """
    files = spark.read.parquet(path)
    kind = dict(files.dtypes)["doc_ids"].removeprefix("array<").removesuffix(">")
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = files.groupBy("task").agg(F.sum("tokens").alias("tokens"))
    bases = tasks.select("task", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data = decode_segment(batch["blocks"][row].as_py()).astype("<u4").tobytes()
                lengths = np.array(batch["lengths"][row].as_py(), np.int64)
                ends = np.cumsum(lengths)
                texts = [data[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_ids"][row].values, pa.array(batch["start"][row].as_py() + ends - lengths), pa.array(lengths), pa.array(texts, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    # One short row for each task that wrote, so every reader can have them all.
    placed = files.join(F.broadcast(bases), "task").select("doc_ids", "lengths", "blocks", (F.col("base") + F.col("tokens_before")).alias("start"))
    return placed.mapInArrow(read, f"doc_id {kind}, start long, n_tokens long, ids binary")
