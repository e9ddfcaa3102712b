"""Weighted rendezvous hashing of records over shards.

Each shard draws a number for a record from a hash of the record's key and the shard; the record goes to
the shard with the highest draw, scaled by weight. Adding a shard moves only the records that the new
shard wins, and no table of assignments is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

SHARDS = 16
SLOT_BUCKETS = 256


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0, 1, ...) of ``key``; a shard gets records in proportion to its weight.

    A null key is a key like any other.
    """

    def draw(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double") + 0.5) / F.lit(float(1 << 53))
        return F.struct((F.lit(-float(weight)) / F.log(uniform)).alias("draw"), F.lit(shard).alias("shard"))

    draws = [draw(shard, weight) for shard, weight in enumerate(weights)]
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def shard_documents(docs: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.

    ``size`` is the text's UTF-8 length plus 1 and ``text_crc32`` its checksum; a null text counts as empty.
    ``slot`` numbers a shard's records from 0 without gaps. ``grown_shard`` is the shard after one more
    shard of the last one's weight is added. Only id and shard count decide, hence ``law`` is ``key``.

    Slots come from counts of small buckets of each shard, so no task numbers a whole shard, and a repeated
    id is spread over all buckets. Other columns are ignored.
    """
    weights = tuple(weights)
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    placed = stored(
        docs.select(
            "doc_id", (F.octet_length(raw) + 1).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"),
            rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
            rendezvous_shard(F.col("doc_id"), (*weights, weights[-1])).alias("grown_shard"),
            F.pmod(F.monotonically_increasing_id(), F.lit(SLOT_BUCKETS)).alias("bucket"),
        ),
        "shards",
    )
    counts = placed.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("records"))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("shard", "bucket", F.coalesce(F.sum("records").over(earlier), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32", "size"))
    return placed.select("*", (place - 1).alias("place")).join(firsts, ["shard", "bucket"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        (F.col("first") + F.col("place")).alias("slot"), "grown_shard",
    )
