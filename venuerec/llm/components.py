"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuerec.llm.scratch import Scratch


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each node reaches, for all nodes but those smallest ones.

    ``links`` has two bigint columns; direction, repeats and self-links do not
    matter, and links with a null end are ignored.  A node that is absent from the
    result is its own component.

    Alternates the two star steps of Kiveris et al. (2014): each node hands its
    neighbours to the smallest node around it until only stars are left, which
    takes a number of steps logarithmic in the longest chain.  A step is an
    aggregate and a join on the node, so no neighbour list is ever gathered, and
    adaptive execution splits the join of a node with very many links.
    """
    scratch = Scratch(links.sparkSession, "components")
    a, b = (F.col(c) for c in links.columns[:2])
    edges = scratch.write(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                          .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        following = scratch.write(_small_star(_large_star(edges)))
        scratch.drop(edges)
        edges, before = following, state


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("v", "u"))
    smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return (edges.select(F.col("v").alias("u"), F.col("u").alias("larger")).join(smallest, "u")
            .select(F.col("larger").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    joined = edges.join(smallest, "u")
    return (smallest.select("u", F.col("m").alias("v"))
            .union(joined.where("v != m").select("v", "m")).distinct())
