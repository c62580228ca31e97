"""Connected components of a graph given by its edges, as repeated joins.

Alternates two steps that keep components intact and move every edge towards
the smallest node: each node links its larger neighbours to its smallest
neighbour, then its smaller neighbours and itself to the smallest one. The
edges end as one star around the smallest node of each component, after a
number of passes that grows with the logarithm of the component sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.tables import stored_for_merging as stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that is not the smallest of its component.

    ``edges`` has the columns ``a`` and ``b`` of one orderable type; loops, repeated
    edges and edges with a null end change nothing.
    """
    stars = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    while not _are_stars(stars):
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        upward = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = upward.groupBy("a").agg(F.min("b").alias("m"))
        downward = upward.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = stored(downward.union(least.select("a", F.col("m").alias("b"))).distinct(), "edges")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one edge to a smaller node or only edges to larger ones."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up")))).alias("e"))
    counts = ends.select("e.*").groupBy("node").agg(F.sum("down").alias("down"), F.sum("up").alias("up"))
    return counts.where("down > 1 OR down > 0 AND up > 0").isEmpty()
