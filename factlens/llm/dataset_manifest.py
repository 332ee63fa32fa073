"""Merkle manifest of a dataset: a digest for every row, one root, and a proof that ties each row to it.

The rows of a group (such as a language) are the leaves of one tree, in order.
A level of the tree is one aggregation: conditional aggregates spread each
parent's children into one column per slot. All columns joined give the
parent's digest; all but a child's own column give that child's siblings.

Rows are dealt to blocks of neighbouring leaves, so the levels inside a block
need no shuffle, and what moves on from a block is one digest. A tree over
billions of rows takes four such passes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factlens.session import checkpointed

#: Leaves of a block at most; a block's leaves and their proofs inside it are held in one row.
BLOCK = 256
_STEPS = "array<struct<left:string,right:string>>"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 (lowercase hex) of the values: each as its UTF-8 byte count, ``:`` and text, or ``-`` if NULL."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values)), 256)


def proof_digest(steps: Column) -> Column:
    """SHA-256 of all siblings in a proof, from the leaf's level to the root's."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded_root(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(steps, leaf, lambda below, s: F.sha2(F.concat(s["left"], below, s["right"]), 256))


def _placed(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``place`` (from 0, in ``order`` within a tree) and ``count`` (rows of the tree).

    Rows are sorted by ranges. A range's first place in a tree follows from the
    sizes of earlier ranges, a table with one row for each range and tree in it.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    tagged = checkpointed(ordered.withColumn("_id", F.monotonically_increasing_id())
                          .withColumn("_range", F.shiftright("_id", 33)))
    by_range = Window.partitionBy("tree").orderBy("_range")
    begins = (tagged.groupBy("tree", "_range").agg(F.count("*").alias("_n"), F.min("_id").alias("_first"))
              .select("tree", "_range", F.sum("_n").over(Window.partitionBy("tree")).alias("count"),
                      (F.sum("_n").over(by_range) - F.col("_n") - F.col("_first")).alias("_shift")))
    return (tagged.join(begins, ["tree", "_range"])
            .withColumn("place", F.col("_id") + F.col("_shift")).drop("_id", "_range", "_shift"))


def _raised(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """The nodes ``levels`` levels up, each with its ``members``: the names of ``nodes`` below it and their steps."""
    size = fanout ** levels
    start = F.array(F.struct("name", F.array().cast(_STEPS).alias("steps")))
    rows = (nodes.select("tree", "count", F.floor(F.col("place") / size).alias("block"), "place", "digest",
                         start.alias("members")).repartition("tree", "block"))
    for _ in range(levels):
        slot = F.pmod("place", F.lit(fanout))
        slots = [F.first(F.when(slot == s, F.struct("digest", "members")), ignorenulls=True).alias(f"slot_{s}")
                 for s in range(fanout)]
        rows = rows.groupBy("tree", "block", "count", F.floor(F.col("place") / fanout).alias("place")).agg(*slots)
        digests = [F.coalesce(F.col(f"slot_{s}.digest"), F.lit("")) for s in range(fanout)]
        unfinished = F.col("count") > 1  # else the tree's only node is its root already

        def with_siblings(s: int) -> Column:
            step = F.struct(F.concat(F.lit(""), *digests[:s]).alias("left"),
                            F.concat(F.lit(""), *digests[s + 1:]).alias("right"))
            return F.transform(f"slot_{s}.members", lambda m: F.struct(
                m["name"].alias("name"),
                F.when(unfinished, F.concat(m["steps"], F.array(step))).otherwise(m["steps"]).alias("steps")))

        rows = rows.select(
            "tree", "block", "place", "count",
            F.when(unfinished, F.sha2(F.concat(*digests), 256)).otherwise(digests[0]).alias("digest"),
            F.flatten(F.array_compact(F.array(*map(with_siblings, range(fanout))))).alias("members"))
        rows = rows.withColumn("count", F.ceil(F.col("count") / fanout))
    return rows.drop("block")


def _climbed(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """Passes from ``nodes`` up to one node for each tree; a later pass names the nodes of the one before by place."""
    most = max(1, int(math.log(BLOCK, fanout)))
    largest = nodes.agg(F.max("count")).first()[0] or 1
    passes: list[DataFrame] = []
    while largest > 1 or not passes:
        levels = 0
        while levels < most and largest > 1 or not levels:
            levels, largest = levels + 1, -(-largest // fanout)
        passes.append(checkpointed(_raised(nodes, fanout, levels)))
        nodes = passes[-1].withColumn("name", F.struct("place"))
    return passes


def _opened(passes: list[DataFrame], above: DataFrame) -> DataFrame:
    """Names of the lowest nodes with whole proofs. ``above`` has each tree's steps past its own root, and columns to keep."""
    kept = [c for c in above.columns if c not in ("tree", "steps")]
    above = above.withColumn("place", F.lit(0).cast("bigint"))
    for rows in reversed(passes):
        members = (rows.select("tree", "place", "members").join(above, ["tree", "place"])
                   .select("tree", F.col("steps").alias("_above"), *kept, F.inline("members")))
        opened = members.select("tree", *kept, F.concat("steps", "_above").alias("steps"), "name")
        above = opened if rows is passes[0] else opened.select("*", "name.place").drop("name")
    return above


def with_proofs(leaves: DataFrame, tree: str, order: Sequence[str], fanout: int = 2) -> DataFrame:
    """``leaves`` with subroot, root and steps, the proof of each row.

    ``leaf`` holds a row's digest. Rows with the same value of column ``tree``
    (NULL is a value too) make one tree, sorted by ``order`` and, where that ties,
    by leaf, so repeated rows are leaves of their own. On each level every
    ``fanout`` consecutive nodes, or fewer at the end, become one until one
    remains: the subroot. Subroots, in order of the column's values (NULL first),
    give the root in the same way. Each step of ``steps`` holds the siblings'
    digests on the left and on the right. An empty table has no rows and no root.

    Other columns of ``leaves`` stay; keep them small, since they move along.
    Columns that are named like the new ones are replaced.
    """
    if fanout < 2:
        raise ValueError("a parent needs at least two children")
    columns = [c for c in leaves.columns if c not in ("subroot", "root", "steps")]
    named = leaves.select(F.struct(F.col(tree).alias("value")).alias("tree"), F.col("leaf").alias("digest"),
                          *(F.col(c).alias(f"_order_{i}") for i, c in enumerate(order)), F.struct(*columns).alias("name"))
    by = [f"_order_{i}" for i in range(len(order))]
    lower = _climbed(_placed(checkpointed(named), [*by, "digest"]), fanout)
    subroots = lower[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("_value"), "digest",
                                F.struct(F.col("tree").alias("subtree"), F.col("digest").alias("subroot")).alias("name"))
    upper = _climbed(_placed(subroots, ["_value"]), fanout)
    root = upper[-1].select("tree", F.col("digest").alias("root"), F.array().cast(_STEPS).alias("steps"))
    tops = _opened(upper, root).select(F.col("name.subtree").alias("tree"), "name.subroot", "root", "steps")
    return _opened(lower, tops).select(*(F.col("name").getField(c).alias(c) for c in columns), "subroot", "root", "steps")
