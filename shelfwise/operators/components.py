"""Connected components of a graph given as a table of links.

The method alternates two local rewrites until nothing changes.  The *large*
step links every node's larger neighbours to the smallest node it knows; the
*small* step links its smaller neighbours (and itself) to the smallest of
them.  Both keep the components as they are and shrink every component toward
a star around its smallest node, so long chains need a number of rounds that
grows with the logarithm of their length.  There is no cap on the rounds.

A hub with very many links is never gathered into one list: each step is a
grouped minimum (combined before the shuffle) followed by a join, which
adaptive execution splits when a hub is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import work_root


def _large(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    best = (both.groupBy(F.col("hi").alias("node"))
            .agg(F.least(F.min("lo"), F.first("hi")).alias("root")))
    # Only neighbours above the node move; here the node is the lower end.
    return (links.join(best, links.lo == best.node)
            .select("hi", F.col("root").alias("lo")).distinct())


def _small(links: DataFrame) -> DataFrame:
    best = links.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("root"))
    moved = (links.join(best, links.hi == best.node).where(F.col("lo") != F.col("root"))
             .select(F.col("lo").alias("hi"), F.col("root").alias("lo")))
    return moved.union(best.select(F.col("node").alias("hi"), F.col("root").alias("lo"))).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node with a link to another node.

    ``links`` has columns ``a`` and ``b`` of one orderable type; ``component``
    is the smallest node of the component and also appears as a node of its
    own.  Repeated links, self links and links with a null end are allowed
    and change nothing.  An empty table gives an empty result.
    """
    work_root(links.sparkSession)
    stars = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
             .distinct().checkpoint())
    before = _fingerprint(stars)
    while before[0]:
        stars = _small(_large(stars)).checkpoint()
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    roots = stars.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)
