"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir


def saved(frame: DataFrame) -> DataFrame:
    """``frame`` computed and kept in the shared checkpoint folder, so a lost executor costs nothing."""
    checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every ``a`` has one ``b``, and no ``b`` is an ``a`` as well."""
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.agg(F.coalesce(F.max(F.col("up") + F.col("down")), F.lit(1))).first()[0] == 1


def components(links: DataFrame) -> DataFrame:
    """``a, b`` for every node ``a`` of ``links`` (columns ``a``, ``b``) that isn't the smallest of its component, ``b``.

    Every node's neighbours are linked to the smallest of them, in turns for the larger
    and the smaller neighbours, until each component is a star.  That takes about as
    many turns as the logarithm of the nodes, and no turn gathers a node's neighbours.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _are_stars(edges):
        both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        lowest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        larger = (both.join(lowest, F.col("a") == F.col("node")).where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "low").alias("b")))
        smallest = larger.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        edges = saved(larger.join(smallest, F.col("a") == F.col("node"))
                      .select(F.inline(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))))
                      .where("a <> b").distinct())
    return edges
