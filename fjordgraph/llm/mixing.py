"""Mixing sources to target weights by balanced sampling (the cube method).

Each source gets a target number of words. Dividing it by the source's words gives how often each of its
documents is taken on average: a whole number of times for sure, and once more with the fraction left as
its probability. The cube method draws who is taken once more. It moves the probabilities of three
documents at a time along the one direction that leaves both the expected words and the expected number
of documents unchanged, until one of them is 0 or 1. A dozen documents remain undecided in the end; of all
ways to decide them, the one that lands closest to the totals is chosen.

Large sources are drawn in parts. The undecided documents of the parts are drawn again, in ever fewer parts,
until those of a source fit into one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
PART_ROWS = 4_000
LANDING_ROWS = 12
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def flight(share: np.ndarray, size: np.ndarray, random: np.random.Generator, landing: int = LANDING_ROWS) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1 until at most ``landing`` are undecided.

    Every move keeps the sums of ``share`` and of ``share * size``.
    """
    p, s = share.tolist(), size.tolist()
    waiting = [i for i in random.permutation(len(p)).tolist() if 0 < p[i] < 1]
    draws = random.random(len(waiting)).tolist()
    moving: list[int] = []
    while len(waiting) + len(moving) > max(landing, 2):
        while len(moving) < 3:
            moving.append(waiting.pop())
        a, b, c = moving
        way = (s[c] - s[b], s[a] - s[c], s[b] - s[a])
        if not any(way):
            way = (1, -1, 0)
        ahead = min((1 - p[i]) / w if w > 0 else -p[i] / w for i, w in zip(moving, way) if w)
        back = min(p[i] / w if w > 0 else (p[i] - 1) / w for i, w in zip(moving, way) if w)
        step = ahead if draws.pop() * (ahead + back) < back else -back
        still = []
        for i, w in zip(moving, way):
            p[i] += step * w
            if p[i] < 1e-9 or p[i] > 1 - 1e-9:
                p[i] = round(p[i])
            else:
                still.append(i)
        if len(still) == 3:
            raise ArithmeticError("a move decided no document")
        moving = still
    return np.array(p)


def land(share: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Decide the last few documents: the choice closest to the expected words, then to the expected number."""
    open_rows = np.flatnonzero((share > 0) & (share < 1))
    choices = (np.arange(1 << len(open_rows))[:, None] >> np.arange(len(open_rows))) & 1
    words = np.abs(choices @ size[open_rows] - share[open_rows] @ size[open_rows])
    number = np.abs(choices.sum(1) - share[open_rows].sum())
    done = share.copy()
    done[open_rows] = choices[np.lexsort((number, words))[0]]
    return done


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """``(source, source_size, documents, target)`` for each source of ``sizes`` (``source``, ``size``).

    Sources in code point order, null last, weigh ``weights`` in turn and share the total size. A target
    stops at ``most`` times its source's size; the rest is shared out again by weight. Sources fill up in
    order of size for their weight, so one ordered pass finds which ones are full.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onwards = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1))
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    ranked = per_source.select("*", weight.cast("double").alias("weight"), F.sum("source_size").over(everything).alias("total"))
    level = (F.col("total") - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / F.sum("weight").over(onwards)
    levels = ranked.select("*", level.alias("level"))
    full = F.col("level") * F.col("weight") >= most * F.col("source_size")
    common = F.max(F.when(~full, F.col("level"))).over(everything)
    target = F.when(full, (most * F.col("source_size")).cast("double")).otherwise(common * F.col("weight"))
    return levels.select("source", "source_size", "documents", target.alias("target"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """How often each document is taken: one row per row of ``docs``.

    Columns: ``row`` (the row's place in ``docs``, from ``monotonically_increasing_id``), ``doc_id``,
    ``size`` (words), ``source_size``, ``target`` (both of its source) and ``repeats``. A null text has no
    words, a null source is a source. Other columns are ignored. The draw depends on ids and texts alone,
    so reruns agree however the table is split; places only tell exact copies with the same id apart.
    """
    return _mix(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", "text"), weights, most)


def _mix(numbered: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """``mix_documents`` of documents that have their ``row`` already."""
    key = F.xxhash64("doc_id", "text").alias("key")
    sizes = stored(numbered.select("row", "doc_id", "source", word_count(F.col("text")).alias("size"), key), "mix_sizes")
    targets = source_targets(sizes, weights, most).withColumnRenamed("source", "named")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rated = sizes.join(targets, F.col("source").eqNullSafe(F.col("named"))).select(
        *sizes.columns, "source_size", "target", F.floor(rate + 1e-9).alias("sure"), rate.alias("rate"), F.col("documents").alias("open"), F.lit(0).alias("part"),
    )
    shared = rated.select("*", F.greatest(F.lit(0.0), F.col("rate") - F.col("sure")).alias("share")).drop("rate")

    def draw(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["key", "row"], ignore_index=True)
        seed = np.random.default_rng([int(group["key"].iloc[0]) % 2**64, len(group)])
        group["share"] = flight(group["share"].to_numpy(), group["size"].to_numpy(), seed)
        return group

    def finish(group: pd.DataFrame) -> pd.DataFrame:
        group = draw(group)
        group["share"] = land(group["share"].to_numpy(), group["size"].to_numpy())
        return group

    undecided = (F.col("share") > 0) & (F.col("share") < 1)
    parts = F.ceil(F.col("open") / PART_ROWS)
    left, done = shared, []
    most_open = targets.agg(F.max("documents")).first()[0] or 0
    while most_open > PART_ROWS:
        dealt = left.withColumn("part", F.pmod(F.xxhash64("key", F.lit(len(done))), parts).cast("int"))
        drawn = stored(dealt.groupBy("source", "part").applyInPandas(draw, shared.schema), "mix_drawn").withColumn("open", parts * LANDING_ROWS)
        done.append(drawn.where(~undecided))
        left, most_open = drawn.where(undecided), -(-most_open // PART_ROWS) * LANDING_ROWS
    result = left.groupBy("source").applyInPandas(finish, shared.schema)
    for more in done:
        result = result.union(more)
    return result.select("row", "doc_id", "size", "source_size", "target", (F.col("sure") + F.round("share")).cast("long").alias("repeats"))


def mixed_corpus(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, with the columns of ``docs``.

    All columns stay, whatever their names; null texts and sources are handled as in ``mix_documents``. The
    documents are stored with their numbers first, so the draw and the texts share one numbering.
    """
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")), "numbered_documents")
    mix = _mix(numbered.select("row", "doc.doc_id", "doc.source", "doc.text"), weights, most)
    taken = numbered.join(mix.where("repeats > 0").select("row", "repeats"), "row")
    return taken.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), "repeats")).alias("copy")).select("doc.*")
