"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.session import stored


def _towards_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point each node's neighbours at the least node among them and itself.

    With ``larger_only`` a node moves its larger neighbours; otherwise it moves its smaller
    ones and itself. Both steps keep components and shorten paths.
    """
    if larger_only:
        near = links.union(links.select("b", "a")).toDF("node", "other")
    else:
        near = links.select(F.col("b").alias("node"), F.col("a").alias("other"))
    least = near.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    moved = near.join(least, "node")
    if larger_only:
        moved = moved.where("other > node").select(F.col("least").alias("a"), F.col("other").alias("b"))
    else:
        moved = moved.select(F.col("least").alias("a"), F.col("other").alias("b")).union(
            least.select("least", "node")
        )
    return moved.where("a < b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)`` that has a smaller node in its
    component; ``component`` is the least node reachable. Nodes without such a row are their
    own component. Links are undirected; repeated and self links don't matter.

    Each round is written to the shared folder and compared with the one before by row count
    and checksum, so nothing but two numbers comes to the driver.
    """
    mark = (F.count(F.lit(1)), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0)))
    links = stored(
        links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while (now := tuple(links.agg(*mark).first())) != before:
        before = now
        links = stored(_towards_least(_towards_least(links, True), False), "links")
    return links.select(F.col("b").alias("node"), F.col("a").alias("component"))
