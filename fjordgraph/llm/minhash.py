"""Document fingerprints by one-permutation MinHash.

Every word shingle is hashed once; the top bits of the hash choose one of 512 bins and a bin keeps its
smallest hash. An empty bin copies the first filled one along its own random order of bins, which keeps
the estimate unbiased (optimal densification). Of each bin only the four lowest bits are stored. Two
fingerprints agree in a bin by chance once in sixteen times, which the estimate corrects for.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

SHINGLE_WORDS = 5
BIN_BITS = 9
BINS = 1 << BIN_BITS
STORED_BITS = 4
ORDERS = np.random.default_rng(11).permuted(np.tile(np.arange(BINS, dtype=np.int16), (BINS, 1)), axis=1)
_STEPS = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(SHINGLE_WORDS)], np.uint64)


def shingle_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per run of five words; a shorter text is one shingle, also one without words."""
    words = np.array([xxhash.xxh3_64_intdigest(w) for w in text.encode("utf-8", "replace").split()], np.uint64)
    count = max(1, len(words) - SHINGLE_WORDS + 1)
    mixed = np.full(count, len(words) if len(words) < SHINGLE_WORDS else SHINGLE_WORDS, np.uint64)
    for k in range(min(SHINGLE_WORDS, len(words))):
        mixed += words[k : k + count] * _STEPS[k]
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def bin_codes(text: str) -> np.ndarray:
    """The stored bits of each bin."""
    hashes = np.sort(shingle_hashes(text))
    bins = (hashes >> np.uint64(64 - BIN_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    codes = np.zeros(BINS, np.uint8)
    codes[bins[first]] = hashes[first] & np.uint64((1 << STORED_BITS) - 1)
    filled = np.zeros(BINS, bool)
    filled[bins[first]] = True
    empty = np.flatnonzero(~filled)
    source, seen = empty.copy(), 0
    while len(empty):
        tried = ORDERS[empty, seen : seen + 32]
        hits = filled[tried]
        found = hits.any(1)
        source = tried[found, hits[found].argmax(1)]
        codes[empty[found]] = codes[source]
        empty, seen = empty[~found], seen + 32
    return codes


def packed(codes: np.ndarray) -> bytes:
    """Two bins to a byte."""
    return (codes[::2] << 4 | codes[1::2]).tobytes()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common shingles, from 0 to 1."""
    chance = 1 / (1 << STORED_BITS)
    return float(min(1.0, max(0.0, (np.mean(a == b) - chance) / (1 - chance))))


def edited_text(text: str, following: str) -> str:
    """``text`` with the last half of its characters replaced by as many from the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


_RESULT = (
    ("doc_id", None), ("n_chars", pa.int64()), ("edited_sha256", pa.binary()), ("fingerprint", pa.binary()),
    ("edited_fingerprint", pa.binary()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
)
_RESULT_DDL = "n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"


def _compared(text: str, codes: np.ndarray, following: str, next_codes: np.ndarray) -> tuple:
    edited = edited_text(text, following)
    edited_codes = bin_codes(edited)
    digest = hashlib.sha256(edited.encode("utf-8", "replace")).digest()
    return len(text), digest, packed(codes), packed(edited_codes), likeness(codes, edited_codes), likeness(codes, next_codes)


def _record(ids: pa.Array, rows: list[tuple], more: dict[str, pa.Array]) -> pa.RecordBatch:
    columns = [pa.array(c, kind) for c, (_, kind) in zip(zip(*rows), _RESULT[1:])] if rows else [pa.array([], k) for _, k in _RESULT[1:]]
    return pa.RecordBatch.from_arrays([ids, *columns, *more.values()], [*(n for n, _ in _RESULT), *more])


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every whole text and of its edited text, one row per row of ``docs``.

    The edited text takes over the start of the next document in descending ``doc_id`` order (null ids
    last, rows with the same id in input order reversed); after the last one comes the first. Columns:
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and the likeness
    of the fingerprint to the edited text's (``near_edited``) and to the next document's (``near_next``).
    Null texts count as empty. Other columns are ignored.

    Texts are dealt out once, by ranges of the order. Only the last text of each range waits for the first
    text of the next one.
    """
    kind = dict(docs.dtypes)["doc_id"]

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, previous = TaskContext.get().partitionId(), None
        for batch in batches:
            rows, done = [], []
            for at, text in enumerate(batch["text"].to_pylist()):
                text = text or ""
                codes = bin_codes(text)
                one = batch["doc_id"].slice(at, 1)
                if previous is None:
                    yield edge(one, text, task, "first")
                else:
                    rows.append(_compared(previous[1], previous[2], text, codes))
                    done.append(previous[0])
                previous = one, text, codes
            if rows:
                none = pa.nulls(len(rows), pa.string())
                yield _record(pa.concat_arrays(done), rows, {"text": none, "task": pa.array([task] * len(rows), pa.int64()), "edge": none})
        if previous is not None:
            yield edge(previous[0], previous[1], task, "last")

    def edge(doc_id: pa.Array, text: str, task: int, which: str) -> pa.RecordBatch:
        return _record(doc_id, [(None,) * 6], {"text": pa.array([text]), "task": pa.array([task], pa.int64()), "edge": pa.array([which])})

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["text"].to_pylist(), batch["following"].to_pylist())
            yield _record(batch["doc_id"], [_compared(a, bin_codes(a), b, bin_codes(b)) for a, b in pairs], {})

    keyed = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    order = [F.col("doc_id").desc(), F.col("row").desc()]
    ranged = keyed.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    found = stored(ranged.mapInArrow(neighbours, f"doc_id {kind}, {_RESULT_DDL}, text string, task long, edge string"), "minhash")
    complete = found.where("edge IS NULL").drop("text", "task", "edge")
    firsts = found.where("edge = 'first'").select("task", F.col("text").alias("following"))
    tasks = firsts.select("task", F.lead("task").over(Window.orderBy("task")).alias("later"), F.min("task").over(Window.partitionBy()).alias("start"))
    chain = tasks.select("task", F.coalesce("later", "start").alias("next_task"))
    open_rows = (
        found.where("edge = 'last'").select("doc_id", "text", "task").join(chain, "task")
        .join(firsts.withColumnRenamed("task", "next_task"), "next_task").select("doc_id", "text", "following")
    )
    # Digests and fingerprints are stored as bytes, half as long as their text.
    texts = {c: F.lower(F.hex(c)) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")}
    return complete.union(open_rows.mapInArrow(close, f"doc_id {kind}, {_RESULT_DDL}")).withColumns(texts)
