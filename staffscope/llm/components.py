"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffscope.llm.storage import stored


def connected_components(edges: DataFrame, job: str = "components") -> DataFrame:
    """Map every node of an edge to the smallest node that it is connected to.

    ``edges`` has two columns of one orderable type; direction, repeated
    edges, loops and edges with a NULL end carry no weight. Returns (node,
    component) for every node that is not the smallest of its component.

    Each round ties the larger neighbours of a node to its smallest one, then
    does the same from the other side, until nothing changes. The smallest
    neighbour is a partial aggregate and the rest are joins, so a node with
    very many edges is never gathered in one task, and the number of edges
    never grows. Rounds are written to the shared folder.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    links = edges.where(a != b).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct()
    links = stored(links, job)
    before = _fingerprint(links)
    while before[0]:
        both = links.unionByName(links.select(
            F.col("component").alias("node"), F.col("node").alias("component")))
        low = both.groupBy("node").agg(F.min("component").alias("low"))
        larger = (links.select(F.col("node").alias("larger"), F.col("component").alias("node"))
                  .join(low, "node")
                  .select(F.col("larger").alias("node"), F.least("node", "low").alias("component")))
        smallest = larger.groupBy("node").agg(F.min("component").alias("low"))
        rest = (larger.join(smallest, "node").where(F.col("component") != F.col("low"))
                .select(F.col("component").alias("node"), F.col("low").alias("component")))
        links = stored(rest.unionByName(smallest.withColumnRenamed("low", "component")).distinct(),
                       job)
        now = _fingerprint(links)
        if now == before:
            break
        before = now
    return links


def _fingerprint(links: DataFrame) -> tuple:
    """Tells whether a round changed the set of links."""
    return tuple(links.agg(
        F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first())
