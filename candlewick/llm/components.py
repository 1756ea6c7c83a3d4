"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns node and component.

    `links` has columns a and b. Each round points every node to its smallest neighbour, follows
    those pointers to their ends by doubling, and keeps the links between different ends. That at
    least halves the nodes, so rounds and doublings grow with the logarithm of the longest chain.
    Nodes without links to others don't appear.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a <> b").select("a", "b").distinct().checkpoint()
    found = None
    while links.take(1):
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent"))
        parents = _to_the_end(parents.select("node", F.least("node", "parent").alias("parent")).checkpoint())
        found = parents if found is None else _renamed(found, parents, "parent").checkpoint()
        links = _renamed(_renamed(links, parents, "a"), parents, "b").where("a <> b").distinct().checkpoint()
    if found is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.withColumnRenamed("parent", "component")


def _to_the_end(parents: DataFrame) -> DataFrame:
    """Point each node to the node from which no pointer leads on."""
    while True:
        further = _renamed(parents.withColumn("old", F.col("parent")), parents, "parent").checkpoint()
        parents = further.select("node", "parent")
        if not further.where("old <> parent").take(1):
            return parents


def _renamed(rows: DataFrame, parents: DataFrame, column: str) -> DataFrame:
    to = parents.select(F.col("node").alias("_node"), F.col("parent").alias("_parent"))
    joined = rows.join(to, F.col(column) == F.col("_node"), "left")
    return joined.withColumn(column, F.coalesce("_parent", column)).drop("_node", "_parent")
