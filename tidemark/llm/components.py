"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import shared_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the links `a`, `b`; a component is named by its least node.

    Alternates two steps, each of which keeps the components as they are: every node links its
    larger neighbours to the least node that it knows, then its smaller ones.  Links turn into
    stars around the least nodes after a number of rounds that grows with the logarithm of the
    component's size.  A node with very many links takes part in joins that can be split, never
    in one task.  Each round is written to the checkpoint folder.  Rows with a null end are left
    out; repeated links and links from a node to itself do no harm.
    """
    shared_root(edges.sparkSession)
    links = (
        edges.where("a is not null and b is not null")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    before = None
    while True:
        # Larger neighbours of each node link to the least node around it.
        both = links.union(links.select("b", "a")).where("a != b")
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Then each node and its smaller neighbours link to the least of these.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = small.where("a != b").distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    stars = links.groupBy("a").agg(F.min("b").alias("b"))
    return nodes.join(stars, nodes.node == stars.a, "left").select("node", F.coalesce("b", "node").alias("component"))
