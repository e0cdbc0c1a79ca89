"""Connected components of an edge table, without holding the graph in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.rows import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node in ``edges`` (``a, b``; integers): ``node, root``, where the
    root is the component's smallest node.

    Alternates two steps until nothing changes: every node links its larger neighbours to
    its smallest one, then itself and its smaller neighbours to the smallest. Distances
    shrink by a constant factor each time, so long chains take few rounds."""
    edges = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "components")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = saved(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "components-low")
        large = saved(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "components-large")
        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(smallest, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("edge"))
        edges = saved(small.select("edge.a", F.col("edge.low").alias("b")).where("a <> b").distinct(), "components")
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
