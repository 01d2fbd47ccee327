"""Connected components of large graphs.

Links shrink to stars: in turn, every node hands its larger neighbours to
the smallest node it knows, then its smaller ones.  The number of rounds
grows with the logarithm of the longest chain, so there is no limit to set.
A node with very many neighbours only ever meets them in a ``min``
aggregation (reduced before the shuffle) and in a plain join that adaptive
execution can split.  Every round is written to the shared checkpoint
folder, so a lost executor costs a reread and not a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feewise.session import checkpoint_dir


def linked_components(spark: SparkSession, links: DataFrame, a: str, b: str) -> DataFrame:
    """Return ``(node, component)`` for every node with a link to another one.

    ``links`` holds one row per link in either direction; repeated links,
    links of a node to itself and links with a null end are allowed and add
    nothing.  ``component`` is the smallest node that can be reached.
    """
    checkpoint_dir(spark)
    hi, lo = F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")
    stars = links.filter(F.col(a) != F.col(b)).select(hi, lo).distinct().checkpoint()
    before = None
    while (state := _fingerprint(stars)) != before:
        before = state
        both = stars.select(F.col("hi").alias("n"), F.col("lo").alias("m")).unionByName(
            stars.select(F.col("lo").alias("n"), F.col("hi").alias("m"))
        )
        nearest = both.groupBy("n").agg(F.least(F.min("m"), F.col("n")).alias("least"))
        down = both.filter("m > n").join(nearest, "n").select(F.col("m").alias("hi"), F.col("least").alias("lo"))
        down = down.distinct()
        roots = down.groupBy("hi").agg(F.min("lo").alias("root"))
        moved = down.join(roots, "hi").filter("lo > root").select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
        stars = roots.select("hi", F.col("root").alias("lo")).unionByName(moved).distinct().checkpoint()
    centres = stars.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(centres)


def _fingerprint(stars: DataFrame) -> tuple:
    """Row count and an order-free sum over all rows: equal when a round has changed nothing."""
    total = F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))
    return tuple(stars.agg(F.count(F.lit(1)), total).first())


def connected_components(
    spark: SparkSession, nodes: DataFrame, links: DataFrame, node_col: str, attr_col: str
) -> DataFrame:
    """Return ``(node_col, component)`` for every node; nodes are linked when they share an attribute value.

    ``component`` is the smallest node in it.  A value shared by very many
    nodes costs one link per node, to the smallest node that has the value.
    """
    known = links.filter(F.col(attr_col).isNotNull() & F.col(node_col).isNotNull()).select(node_col, attr_col)
    first = known.groupBy(attr_col).agg(F.min(node_col).alias("first"))
    pairs = known.join(first, attr_col).select(node_col, "first")
    found = linked_components(spark, pairs, node_col, "first").withColumnRenamed("node", node_col)
    return nodes.select(node_col).distinct().join(found, node_col, "left").select(
        node_col, F.coalesce("component", node_col).alias("component")
    )
