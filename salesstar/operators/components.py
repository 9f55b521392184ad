"""Connected components of a graph given as a table of links.

Alternates two steps until nothing changes.  The first links every node's
larger neighbours to the smallest node in its neighbourhood; the second does
the same for its smaller neighbours and itself.  Each pass shortens paths by
a constant factor, so a chain of n nodes settles in about log(n) passes and
there is no cap on their number.  No pass forms pairs of neighbours, and no
node's neighbourhood is gathered in one place: only its minimum is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every linked node; ``component`` is the smallest id reachable.

    ``links`` holds two id columns, in any order and direction.  Links with a
    null end and links from a node to itself are ignored.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    # each link points from its larger to its smaller end
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"), (a != b).alias("real"))
    links = links.filter("real").select("high", "low").distinct().checkpoint()
    seen = _fingerprint(links)
    while True:
        links = _link_lower(_link_higher(links)).checkpoint()
        now = _fingerprint(links)
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("id"), F.col("low").alias("component")).unionByName(roots)


def _link_higher(links: DataFrame) -> DataFrame:
    """Every neighbour above a node is linked to the smallest id around that node."""
    around = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    smallest = around.groupBy("node").agg(F.min("other").alias("least"))
    smallest = smallest.select("node", F.least("node", "least").alias("least"))
    return (
        links.select(F.col("low").alias("node"), F.col("high").alias("other"))
        .join(smallest, "node")
        .select(F.col("other").alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _link_lower(links: DataFrame) -> DataFrame:
    """Every node and its neighbours below are linked to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    below = links.join(smallest, "high").filter(F.col("low") != F.col("least"))
    return (
        below.select(F.col("low").alias("high"), F.col("least").alias("low"))
        .unionByName(smallest.select("high", F.col("least").alias("low")))
        .distinct()
    )


def _fingerprint(links: DataFrame) -> tuple:
    """Two passes over equal links give equal values: their number and the sum of their hashes."""
    row = links.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
    ).first()
    return tuple(row)
