"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.storage import stored


def component_labels(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the smallest node it is connected to.

    Alternates two relinking steps until every node points straight at its
    smallest one: neighbours above a node, then those below it, are linked to
    the node's smallest neighbour. The number of passes grows with the
    logarithm of the longest path. Self-links and repeated links are ignored;
    no edges give no labels. Returns (node, component), without the smallest
    nodes themselves.
    """
    links = stored(_downward(edges), "links")
    before = None
    while (state := _state(links)) != before:
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        raised = _downward(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = raised.groupBy("a").agg(F.min("b").alias("least"))
        links = stored(_downward(raised.join(least, "a").select("b", F.col("least").alias("a"))
                                 .unionByName(least.select(F.col("a").alias("b"), F.col("least").alias("a")))), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _downward(edges: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
