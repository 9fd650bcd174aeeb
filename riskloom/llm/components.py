"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import work_root


def _star(links: DataFrame, nodes_above: bool) -> DataFrame:
    """Hang neighbours of each node on the smallest of them and the node itself.

    ``links`` has ``a`` > ``b``.  With ``nodes_above`` only neighbours above a node
    move, otherwise the node and those below it.  Either way the components stay.
    """
    if nodes_above:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select(
            "a", F.least("a", "least").alias("least"))
        moved = (both.join(least, "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = (links.join(least, "a").filter("b != least")
                 .select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b"))))
    return moved.filter("a != b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every linked node: the smallest id it can reach.

    ``links`` has integer columns ``a`` and ``b``; direction, repeats, self-links
    and links to null don't matter.  A root itself has no row.  Each step is a few
    joins and a checkpoint; their number grows with the logarithm of the graph's
    size, and no node's neighbours are gathered in one place.
    """
    work_root(links.sparkSession)
    links = (links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        links = _star(_star(links, True), False).checkpoint()
