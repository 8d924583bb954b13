"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltframe.llm.common import staged


def components(edges: DataFrame) -> DataFrame:
    """node and component (its least reachable node) for every node of ``edges`` (a, b: long).

    Each round links the larger neighbours of every node, then the smaller
    ones, to its least neighbour.  The edges stay as many or fewer and end as
    stars; only their count and checksum reach the driver.
    """
    edges, seen = staged(edges.select("a", "b").where("a <> b").distinct(), "component-edges"), None
    while True:
        now = edges.select(F.count("*"), F.coalesce(F.sum(F.hash("a", "b").cast("long")),
                                                    F.lit(0))).first()
        if now == seen or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        down = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = (larger.join(down, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.*").where("a <> b").distinct())
        edges = staged(smaller, "component-edges")
