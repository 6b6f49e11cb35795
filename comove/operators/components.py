"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comove.session import shared_dir


def _shortened(edges: DataFrame) -> DataFrame:
    """The same components with fewer edges, in both directions.

    A node keeps the edge to its smallest neighbour, and its other smaller
    neighbours are tied to that one instead.  Members of a large group mostly
    share their neighbours, so about one edge for each is left.
    """
    low, high = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    first = F.min("low").over(Window.partitionBy("high")).alias("first")
    pairs = (("first", "high"), ("high", "first"), ("first", "low"), ("low", "first"))
    ends = F.array(*(F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs))
    return (edges.where("a <> b").select(low, high).select("low", "high", first)
            .select(F.inline(ends)).where("a <> b").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node of ``edges`` (``a``, ``b``).

    Nodes may be of any type with an order, structs included.  Each round a
    node takes the smallest label among its neighbours and then that label's
    own label, so long chains shrink by half or more.  Labels are written to
    the shared checkpoint folder after each round.
    """
    shared_dir(edges.sparkSession)
    links = _shortened(edges).checkpoint()
    labels = links.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")).checkpoint()
    while True:
        offered = (links.join(labels, links.b == labels.node).groupBy(F.col("a").alias("node"))
                   .agg(F.min("component").alias("offered")))
        nearer = labels.join(offered, "node").select("node", F.least("component", "offered").alias("nearer"),
                                                     F.col("component").alias("old"))
        beyond = labels.select(F.col("node").alias("nearer"), F.col("component").alias("beyond"))
        moved = nearer.join(beyond, "nearer").select("node", F.least("nearer", "beyond").alias("component"),
                                                     "old").checkpoint()
        labels = moved.select("node", "component")
        if moved.where("component <> old").isEmpty():
            return labels
