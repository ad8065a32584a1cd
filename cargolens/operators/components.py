"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.sinks.files import stored


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("b", "a"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of one orderable type, ``a`` and ``b``; repeated links and
    links of a node to itself are fine.  Returns ``(node, root)``, one row per node that
    has a link to another; no links give no rows.

    Links are redrawn in two alternating ways until nothing changes: each node hands its
    larger neighbours to its smallest one, then its smaller neighbours.  Groups end as
    stars around their root after a number of rounds that grows with the logarithm of
    their size.  Each round is written to the shared folder, so a lost executor costs one
    round at most.  The smallest neighbour comes from an aggregate joined back to the
    links, so a node with very many links is spread over tasks.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    edges, before = stored(edges.distinct(), "components"), None
    while (now := _signature(edges)) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        handed = larger.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(handed.union(least.select("a", F.col("m").alias("b"))).distinct(), "components")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
