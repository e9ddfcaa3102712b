"""A Merkle manifest of a table: one digest for all rows, and for every row the proof that leads to it.

Every row is a leaf. The leaves of a group, in order, are hashed in runs of sixteen, their digests again,
and so on up to the group's root; the groups' roots are joined to one root in the same way. A proof is the
list of siblings on the way up: folding a row's digest with them must give the root, so a changed row is
found without reading any other.

Proofs come from pointer jumping. Each node starts with its siblings and a pointer to its parent. A
self-join of the nodes then adds the siblings that the ancestor pointed to holds and takes over its
pointer, which doubles the distance each time until every node points to the root. Leaves, fifteen of
sixteen nodes, take no part in these joins: they adopt the finished way of their run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

RUN = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
TOP = ""
# Descendants that meet an ancestor in one task: those four levels below it.
MEETING_LEVELS = 4


def record_digest(*values: Column) -> Column:
    """SHA-256 in hexadecimal of a row: each value as its UTF-8 length, a colon and its text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(digest: Column, path: Column) -> Column:
    """The root that ``digest`` leads to with the siblings in ``path``."""
    return F.aggregate(path, digest, lambda low, step: F.sha2(F.concat(step["before"], low, step["after"]), 256))


def siblings(path: Column) -> Column:
    """All siblings in ``path``, from the row up to the root, each level from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``pos``, their place in their ``tree`` by ``order``, and ``width``, the tree's number of rows.

    Rows are sorted in ranges; counts of each range give where it starts, so no task sees a whole tree.
    """
    keys = ["tree", *order]
    sorted_rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    numbered = stored(sorted_rows.select("*", F.monotonically_increasing_id().alias("number")), "merkle_order")
    part = F.shiftright("number", 33)
    counts = numbered.groupBy("tree", part.alias("part")).agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("held"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("held").over(before), F.lit(0)) - F.col("first")
    starts = counts.select("tree", "part", shift.alias("shift"), F.sum("held").over(tree).alias("width"))
    return numbered.withColumn("part", part).join(starts, ["tree", "part"]).select(
        *rows.columns, (F.col("number") + F.col("shift")).alias("pos"), "width"
    )


def _parents(nodes: DataFrame, name: str) -> DataFrame:
    """One node for each run of ``nodes``, with its ``members``. A tree's only node is its own parent, not hashed."""
    members = F.sort_array(F.collect_list(F.struct("pos", "digest", "row")))
    runs = nodes.groupBy("tree", F.expr(f"pos div {RUN}").alias("run"), "width").agg(members.alias("members"))
    digest = F.when(F.col("width") == 1, F.col("members")[0]["digest"]).otherwise(F.sha2(F.array_join("members.digest", ""), 256))
    return stored(
        runs.select(
            "tree", F.col("run").alias("pos"), F.ceil(F.col("width") / RUN).alias("width"), digest.alias("digest"),
            F.lit(None).cast("string").alias("row"), "members", (F.col("width") > 1).alias("hashed"),
        ),
        name,
    )


def _members(parents: DataFrame, *more: str) -> DataFrame:
    """The members of each run as ``member``, the run as ``up_tree, up_pos``, and ``step``: an array with the siblings."""
    at, digests = F.col("at"), F.col("members.digest")
    step = F.array(F.struct(
        F.array_join(F.slice(digests, F.lit(1), at), "").alias("before"),
        F.array_join(F.slice(digests, at + 2, F.lit(RUN)), "").alias("after"),
    ))
    exploded = parents.select("*", F.posexplode("members").alias("at", "member"))
    return exploded.select(
        "member", F.col("tree").alias("up_tree"), F.col("pos").alias("up_pos"),
        F.when(F.col("hashed"), step).otherwise(F.slice(step, 1, 0)).alias("step"), *more,
    )


def _climbed(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The levels above ``nodes`` (``tree, pos, width, digest, row``) until each tree has one node, and that last level."""
    levels = [_parents(nodes, "merkle_runs")]
    while not levels[-1].where("width > 1").isEmpty():
        levels.append(_parents(levels[-1].select(*nodes.columns), "merkle_runs"))
    return levels, levels[-1].select(*nodes.columns)


def _jumped(ways: DataFrame, height: int) -> DataFrame:
    """``ways`` (``level, tree, pos, up_tree, up_pos, subroot, path``) followed until all end at level ``height``."""
    reach = 1
    while reach < height - 1:
        # So that few nodes near the root don't draw all others into one task, they are copied.
        copies = RUN ** max(reach - MEETING_LEVELS, 0)
        waiting = ways.where(F.col("level") + reach < height).withColumn("copy", F.pmod(F.xxhash64("tree", "pos"), F.lit(copies)))
        ancestors = ways.where(F.col("level") > reach).select(
            (F.col("level") - reach).alias("level"), F.col("tree").alias("up_tree"), F.col("pos").alias("up_pos"),
            F.struct("up_tree", "up_pos", "subroot", "path").alias("far"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))).alias("copy"),
        )
        further = waiting.join(ancestors, ["level", "up_tree", "up_pos", "copy"]).select(
            "level", "tree", "pos", F.col("far.up_tree").alias("up_tree"), F.col("far.up_pos").alias("up_pos"),
            F.coalesce("subroot", "far.subroot").alias("subroot"), F.concat("path", "far.path").alias("path"),
        )
        ways = stored(ways.where(F.col("level") + reach >= height).union(further), "merkle_ways")
        reach *= 2
    return ways


def build_manifest(
    docs: DataFrame, fields: tuple[str, ...] = FIELDS, group: str = "source", order: str = "doc_id", keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """One row per row of ``docs``: the columns ``keep``, then ``leaf``, ``subroot``, ``root`` and ``path``.

    ``leaf`` is the digest of ``fields`` (``record_digest``), ``subroot`` that of the row's group, ``root``
    that of the table; ``path`` holds the siblings for ``folded`` and ``siblings``. Groups are ordered by
    their UTF-8 bytes, null first, and rows within a group by ``order``, null first; rows equal in it follow
    by their digests, so repeated rows always give the same root. An empty table has no root and gives no
    rows. Other columns are ignored.
    """
    tree = F.when(F.col(group).isNull(), F.lit("0")).otherwise(F.concat(F.lit("1"), F.col(group).cast("string")))
    leaves = stored(docs.select(
        tree.alias("tree"), F.col(order).alias("place"), record_digest(*(F.col(f) for f in fields)).alias("digest"), F.struct(*keep).alias("row"),
    ), "merkle_leaves")
    levels, subroots = _climbed(_placed(leaves, ["place", "digest"]).drop("place"))
    tops, last = _climbed(_placed(subroots.select(
        F.lit(TOP).alias("tree"), F.col("tree").alias("group"), "digest", F.col("tree").alias("row"),
    ), ["group"]).drop("group"))
    height, split = len(levels) + len(tops), len(levels)
    ways = []
    for level, parents in enumerate([*levels[1:], *tops], 1):
        own = level == split
        ways.append(_members(parents).select(
            F.lit(level).alias("level"), F.col("member.row" if own else "up_tree").alias("tree"),
            F.lit(0).cast("long").alias("pos") if own else F.col("member.pos").alias("pos"), "up_tree", "up_pos",
            (F.col("member.digest") if own else F.lit(None).cast("string")).alias("subroot"), F.col("step").alias("path"),
        ))
    first = _jumped(stored(reduce(DataFrame.union, ways), "merkle_ways"), height).where("level = 1").select("tree", "pos", "subroot", "path")
    root = last.select("digest").first()
    whole = _members(levels[0].join(first, ["tree", "pos"]), "subroot", "path")
    return whole.select(
        "member.row.*", F.col("member.digest").alias("leaf"), "subroot", F.lit(root and root["digest"]).cast("string").alias("root"),
        F.concat("step", "path").alias("path"),
    )
