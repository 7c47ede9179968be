"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import stored


def component_labels(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (a, b: bigint, undirected) with one node of its component.

    Every round each node joins the neighbour (or itself) whose hash of node and
    round is smallest, and the graph of the joined nodes takes the place of the
    old one. The hash keeps long chains from shrinking one node at a time, so the
    rounds grow with the logarithm of the nodes. Each round is a stored table.
    Returns (node, label); an empty graph gives an empty table.
    """
    joined = []
    edges = stored(edges.select("a", "b").where("a <> b").distinct(), "edges")
    while not joined or not edges.isEmpty():
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda c: F.struct(F.xxhash64(F.lit(len(joined)), c).alias("h"), F.col(c).alias("node"))
        step = stored(near.groupBy("a").agg(F.min(rank("b")).alias("m")).select(
            F.col("a").alias("node"), F.least("m", rank("a"))["node"].alias("label")), "joined")
        joined.append(step)
        ends = [step.select(F.col("node").alias(c), F.col("label").alias(f"to_{c}")) for c in ("a", "b")]
        edges = stored(edges.join(ends[0], "a").join(ends[1], "b").where("to_a <> to_b").select(
            F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "edges")
    labels = joined.pop()
    while joined:
        onward = labels.select(F.col("node").alias("label"), F.col("label").alias("onward"))
        labels = joined.pop().join(onward, "label", "left").select("node", F.coalesce("onward", "label").alias("label"))
    return labels
