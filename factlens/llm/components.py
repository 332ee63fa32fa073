"""Connected components of a graph of links between documents, at any size.

Links are redrawn until every member points at the smallest id of its
component: first each document's larger neighbours are linked to its smallest
neighbour, then its smaller ones. Both steps keep what is connected and turn
long chains into stars in few rounds. Each round is one aggregation and one
join, so the links of a single huge component are spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factlens.session import checkpointed


def _redrawn(links: DataFrame, every: bool) -> DataFrame:
    """Links (a > b), each moved to the smallest neighbour of the document they meet in.

    ``every`` looks at all neighbours and moves the larger ones; else only at
    the smaller neighbours, which are moved together with the document itself.
    """
    sides = links.select("a", "b")
    if every:
        sides = sides.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = sides.groupBy("a").agg(F.min("b").alias("least"))
    joined = sides.join(least, "a")
    if every:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
    else:
        moved = (joined.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", F.col("least").alias("b"))))
    return moved.distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) of every linked id, from links (a, b); component_id is the smallest id reachable.

    Ids without a link to another have no row. Direction and repeats of links don't matter.
    """
    links = checkpointed(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
                links.select(F.col("b"), F.col("b")).distinct())
        before = state
        links = checkpointed(_redrawn(_redrawn(links, every=True), every=False))
