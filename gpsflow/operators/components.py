"""Connected components of a large link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gpsflow.sources.tracks import stored


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node next to it."""
    if larger:
        both = links.union(links.select("b", "a")).toDF("node", "other")
    else:
        both = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    joined = both.join(least, "node")
    if larger:
        moved = joined.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("other").alias("a"), F.col("least").alias("b")).union(least.select("node", "least"))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``links`` (a, b): root is the smallest node reachable.

    Every step aggregates before it shuffles and moves one row per link, so no
    node's neighbours are ever gathered in one place.  Each round's links are
    written to the shared folder; the number of rounds grows with the logarithm
    of the longest chain.  An empty link table gives an empty result.
    """
    links = stored(links.toDF("a", "b").where("a <> b").distinct(), "links")
    state = None
    while True:
        links = stored(_stars(_stars(links, True), False), "links")
        new = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct())
