"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockweave.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b), return (node, root): root is the smallest node connected to it.

    Every round hangs each node's larger neighbours, then its smaller ones, on the smallest
    neighbour it has; both steps keep the components. It ends when no link changes, with one
    star per component, after a number of rounds that grows with the logarithm of the
    longest path. Only minima are gathered per node, so a node with very many links is
    combined before the shuffle. Links with a null end and links of a node to itself are
    ignored; no links give no rows.
    """
    current = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a != b").distinct())
    before = None
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                current.select("b", "b").distinct())
        before = state
        both = current.union(current.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        hung = (both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                .where("a != b").distinct())
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        current = saved(hung.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
            .select("x.*").where("a != b").distinct())
