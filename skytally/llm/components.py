"""Connected components of an undirected graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.frames import settle


#: Links handled by one task; rounds over few links then leave few files.
LINKS_PER_TASK = 100_000


def _pull(edges: DataFrame, above: bool, tasks: int) -> DataFrame:
    """One star step: every node's neighbours on one side move to the least of its neighbourhood."""
    both = edges.select(F.col("u").alias("node"), F.col("v").alias("other"))
    if above:
        both = both.unionByName(edges.select(F.col("v").alias("node"), F.col("u").alias("other")))
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    moved = both.join(least, "node")
    if above:
        moved = moved.filter("other > node").select(F.col("other").alias("u"), F.col("least").alias("v"))
    else:
        own = least.select(F.col("node").alias("u"), F.col("least").alias("v"))
        moved = moved.select(F.col("other").alias("u"), F.col("least").alias("v")).unionByName(own)
    return moved.filter("u > v").coalesce(tasks).distinct().coalesce(tasks)


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """`node` and `component`, the least node reachable, for every node with a link to another.

    Alternates two star steps, after which each link ends at a smaller node, until nothing moves;
    the number of rounds grows with the logarithm of the longest chain.
    """
    links = settle(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u > v"))
    tasks = links.count() // LINKS_PER_TASK + 1
    edges = links.coalesce(tasks).distinct().coalesce(tasks)
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = settle(_pull(_pull(edges, True, tasks), False, tasks))
    roots = edges.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
