"""Connected components of an edge table, labelled with their smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.tables import stored


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's larger (or else its smaller) neighbours on its smallest neighbour."""
    if larger:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    roots = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    hung = edges.join(roots, "a")
    if larger:
        hung = hung.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        hung = hung.select(F.col("b").alias("a"), F.col("root").alias("b")).union(
            roots.select("a", F.col("root").alias("b")))
    return hung.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Label the nodes of `edges` (columns a and b, both long) with their component's smallest node.

    Returns node and component for each node except a component's smallest, which labels
    itself. Alternates the large-star and small-star steps of Kiveris and others (2014), so
    the number of turns grows with the logarithm of a component's size, and no task ever
    holds a component. Self-loops and repeated edges don't matter.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), "components")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        edges = stored(_stars(_stars(edges, larger=True), larger=False), "components")
