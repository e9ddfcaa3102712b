"""Near-duplicate documents by SimHash, with candidates filtered by chains of segments.

A fingerprint has 64 bits; each bit says whether more than half of the hashes of the text's word
shingles have it set. Two documents are linked if their fingerprints differ in few bits.

Candidates come from the pigeonring principle. Arrange a fingerprint's segments in a ring. If two
fingerprints differ in at most ``distance`` bits, then some segment starts a chain in which, for every
length, the differences so far stay within that length's share of the distance. Segments start out equal
and the next one may differ in one bit, so documents meet on two whole segments instead of one, and
chance meetings are rare. The longer chains are compared before the full distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .components import connected_components
from .tables import stored

SHINGLE_WORDS = 4
DISTANCE = 4
BITS = 64
HASH_SEED = 42
# Groups with more than one in so many rows are named without a shuffle; there are at most as many of them.
HOT_SHARE = 256


def simhash(text: str, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit number; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case. Repeated shingles count
    each time. A text of fewer words than a shingle is one shingle.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.concatenate([[0], np.cumsum([len(w) + 1 for w in words])]).tolist()
    size = min(words_per_shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], HASH_SEED) for a, b in zip(starts, starts[size:])], np.uint64)
    total = np.zeros(BITS, np.int64)
    for block in np.array_split(hashes, len(hashes) // 65536 + 1):
        total += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, words_per_shingle: int = SHINGLE_WORDS) -> Column:
    """SimHash of each whole text; null counts as empty."""

    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t or "", words_per_shingle) for t in texts], dtype="int64")

    return F.pandas_udf(hashed, T.LongType())(text)


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _ring(distance: int) -> list[list[int]]:
    """For each start, the bit masks of its chains of length 1, 2, ...; one segment more than the distance."""
    count = distance + 1
    cuts = [BITS * k // count for k in range(count + 1)]
    segments = [(1 << cuts[k + 1]) - (1 << cuts[k]) for k in range(count)]
    chains = []
    for start in range(count):
        masks, mask = [], 0
        for step in range(count):
            mask |= segments[(start + step) % count]
            masks.append(mask)
        chains.append(masks)
    return chains


def linked_fingerprints(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Pairs ``(u, v)`` of distinct ``fingerprint`` values that differ in at most ``distance`` bits.

    ``prints`` holds each value once. A pair can appear once for each chain that finds it. ``distance``
    is 1 or more.
    """
    chains = _ring(distance)
    keys = F.explode(F.array(*[
        F.struct(F.lit(start).alias("start"), F.lit(_signed(masks[1])).alias("mask")) for start, masks in enumerate(chains)
    ]))
    flips = F.explode(F.array(*[
        F.struct(F.lit(start).alias("start"), F.lit(_signed(masks[1])).alias("mask"), F.lit(_signed(flip)).alias("flip"))
        for start, masks in enumerate(chains)
        for flip in [0, *(1 << b for b in range(BITS) if (masks[1] ^ masks[0]) >> b & 1)]
    ]))
    index = prints.select(F.col("fingerprint").alias("v"), keys.alias("k")).select(
        "v", "k.start", F.col("v").bitwiseAND(F.col("k.mask")).alias("part")
    )
    probes = prints.select(F.col("fingerprint").alias("u"), flips.alias("k")).select(
        "u", "k.start", F.col("u").bitwiseXOR(F.col("k.flip")).bitwiseAND(F.col("k.mask")).alias("part")
    )
    differs = F.col("u").bitwiseXOR(F.col("v"))
    within = F.col("u") < F.col("v")
    for length in range(3, len(chains) + 1):
        mask = F.element_at(F.array(*[F.lit(_signed(masks[length - 1])) for masks in chains]), F.col("index.start") + 1)
        budget = length * distance // len(chains)
        within = within & (F.bit_count(differs.bitwiseAND(mask)) <= budget if length < len(chains) else F.bit_count(differs) <= distance)
    same = (F.col("probes.start") == F.col("index.start")) & (F.col("probes.part") == F.col("index.part"))
    # Spark sizes the probes as if they were not multiplied, and would send them to every task.
    return probes.alias("probes").join(index.alias("index").hint("merge"), same & within).select("u", "v")


def near_duplicates(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """One row per row of ``docs``: ``row, doc_id, fingerprint, component, component_id``.

    ``component`` names the group of near-duplicates by one of its fingerprints. ``component_id`` is the
    smallest id among its documents, the document itself included; null only if none of them has an id.
    ``row`` is the row's place in ``docs`` by ``monotonically_increasing_id``. Rows with equal fingerprints
    are grouped before the search, so copies cost no pairs. An empty table gives an empty result; other
    columns are ignored.
    """
    return _grouped(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), words_per_shingle, distance)


def _grouped(numbered: DataFrame, words_per_shingle: int, distance: int) -> DataFrame:
    """``near_duplicates`` of documents that have their ``row`` already."""
    hashed = numbered.select("row", "doc_id", fingerprints(F.col("text"), words_per_shingle).alias("fingerprint"))
    prints = stored(hashed, "simhash")
    groups = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("held")), "simhash_groups")
    found = connected_components(linked_fingerprints(groups.select("fingerprint"), distance))
    linked = groups.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = linked.join(smallest, "component").select("fingerprint", "component", "component_id")
    names = groups.join(named, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"), F.coalesce("component_id", "first_id").alias("component_id"), "held"
    )
    total = groups.agg(F.sum("held")).first()[0] or 0
    hot = F.broadcast(names.where(F.col("held") > total / HOT_SHARE))
    rest = prints.join(hot.select("fingerprint"), "fingerprint", "left_anti").join(names.hint("merge"), "fingerprint")
    columns = ["row", "doc_id", "fingerprint", "component", "component_id"]
    return prints.join(hot, "fingerprint").select(*columns).union(rest.select(*columns))


def without_near_duplicates(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """The rows of ``docs`` that come first in their group of near-duplicates, by id (null last), then by place.

    Null and empty texts have the same fingerprint, so they are one group. All columns stay, whatever their
    names; an empty table stays empty. The documents are stored with their numbers first: numbered anew on a
    second reading, rows could get other numbers, since files are split by the number of cores present.
    """
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")), "numbered_documents")
    found = _grouped(numbered.select("row", "doc.doc_id", "doc.text"), words_per_shingle, distance)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = found.groupBy("component").agg(F.min_by("row", order).alias("row")).select("row")
    return numbered.join(first, "row", "left_semi").select("doc.*")
