"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shoplens.sources.workspace import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two non-null columns ``a`` and ``b`` of one orderable type;
    direction, repeats and self-links don't matter.  Returns ``node, root``
    for all nodes that differ from their root.  No links give no rows.

    Alternates two steps: each node hands its smallest neighbour to its larger
    neighbours, then to its smaller ones.  Chains shorten by a constant factor
    each time, so the number of passes grows with the logarithm of the longest
    chain.  Components in which all nodes link to the smallest one, and to
    nothing else, are set aside before each pass, so passes only move the links
    of those that still change.  Smallest neighbours come from a grouped
    minimum, which combines before the shuffle, so a node with very many
    neighbours is no burden for one task.
    """
    left = work.store(_oriented(links))
    found = None
    while True:
        centres = _unsettled_centres(left, work)
        settled = work.store(left.join(centres, "b", "left_anti").select("a", "b"))
        found = settled if found is None else found.unionByName(settled)
        if centres.isEmpty():
            break
        changed = work.store(_smaller_step(_larger_step(left.join(centres, "b", "left_semi").select("a", "b"))))
        work.release(left)
        left = changed
    return found.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _unsettled_centres(links: DataFrame, work: Workspace) -> DataFrame:
    """Every smaller end ``b`` whose links aren't a whole component.

    They are one if ``b`` has no smaller neighbour, and its larger neighbours have no other link.
    """
    ends = (links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
            .unionByName(links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))))
    joints = work.store(ends.groupBy("node").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
                        .where((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0))).select("node"))
    below = links.join(joints.withColumnRenamed("node", "a"), "a", "left_semi").select("b")
    return work.store(below.unionByName(joints.withColumnRenamed("node", "b")).distinct())


def _oriented(links: DataFrame) -> DataFrame:
    """Every link once, from its larger node ``a`` to its smaller node ``b``."""
    return (links.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _larger_step(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    return _oriented(both.join(lowest, "a").where(F.col("b") > F.col("a"))
                     .select(F.col("b").alias("a"), F.col("low").alias("b")))


def _smaller_step(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _oriented(moved.unionByName(lowest.select("a", F.col("low").alias("b"))))
