"""Connected components of a large, possibly skewed graph, as a loop of DataFrame jobs.

Uses the alternating large-star / small-star rounds of Kiveris et al. (SoCC 2014). Each round
is two group-bys and two joins on node id; a node shared by millions of edges is aggregated
map-side first, and the join against its single minimum is split by adaptive skew handling.
Every round is checkpointed to the shared checkpoint folder, so lineage stays short and a lost
executor only recomputes one round. Spark estimates the size of checkpointed edges from the files
they were derived from, which may be far smaller, so all joins here are merged, never broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


class ComponentsDidNotConverge(RuntimeError):
    """Raised when the rounds do not reach a fixed point within the allowed number."""


def _undirected(df: DataFrame, a: str, b: str) -> DataFrame:
    return (
        df.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    m = both.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("u", "mv").alias("m"))
    out = both.where(F.col("v") > F.col("u")).join(m.hint("merge"), "u").select(F.col("v").alias("x"), F.col("m").alias("y"))
    return _undirected(out, "x", "y")


def _small_star(e: DataFrame) -> DataFrame:
    # Each edge points from its larger end u to its smaller end v.
    d = e.select(F.col("b").alias("u"), F.col("a").alias("v"))
    m = d.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("u", "mv").alias("m"))
    out = d.join(m.hint("merge"), "u").select(F.col("v").alias("x"), F.col("m").alias("y")).unionByName(
        m.select(F.col("u").alias("x"), F.col("m").alias("y"))
    )
    return _undirected(out, "x", "y")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 60) -> DataFrame:
    """Label each node that appears in ``edges`` with the smallest node id of its component.

    Returns ``(node, component)``. Nodes without edges are not listed; callers give them their
    own id. Raises ``ComponentsDidNotConverge`` when ``max_rounds`` rounds are not enough.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    nodes = edges.select(F.col(src).alias("node")).unionByName(edges.select(F.col(dst).alias("node"))).distinct()
    e = _undirected(edges, src, dst).checkpoint()
    n = e.count()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(e)).checkpoint()
        m = nxt.count()
        if m == n and nxt.join(e.hint("merge"), ["a", "b"], "left_anti").isEmpty():
            e = nxt
            break
        e, n = nxt, m
    else:
        raise ComponentsDidNotConverge(f"no fixed point after {max_rounds} rounds")
    # At the fixed point every component is a star around its smallest node.
    label = e.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return (
        nodes.join(label.hint("merge"), "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )


def components_from_keys(keys: DataFrame, item: str, key_cols: list[str]) -> DataFrame:
    """Components of items that share any key, given rows ``(item, key...)``.

    Each item is first linked to the smallest item of every key it carries, which is one
    partial aggregation per key however many items share it, then the star edges are merged.
    Returns ``(item, component)`` for items that carry at least one key.
    """
    anchors = keys.groupBy(*key_cols).agg(F.min(item).alias("_anchor"))
    edges = keys.join(anchors.hint("merge"), key_cols).select(F.col(item).alias("src"), F.col("_anchor").alias("dst"))
    comp = connected_components(edges)
    return comp.select(F.col("node").alias(item), "component")


def oversized_keys(keys: DataFrame, item: str, key_cols: list[str], cap: int) -> DataFrame:
    """Keys shared by more than ``cap`` distinct items, with their item counts, for review."""
    return (
        keys.groupBy(*key_cols)
        .agg(F.countDistinct(item).alias("n_items"))
        .where(F.col("n_items") > cap)
    )
