"""Iterative graph algorithms on DataFrames: PageRank and connected components.

Edges stay a DataFrame in the checkpoint folder; each round joins the
current node values to the edges and aggregates the messages by target with
map-side combine.  Node values are checkpointed to the shared checkpoint
folder every few rounds, so the plan never grows without bound and a lost
executor recomputes at most a few rounds.  The driver only sees one number
per check (the largest change), never the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.session import enable_checkpoints

ROUNDS_PER_CHECK = 10


def _freeze(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-8) -> DataFrame:
    """Weighted PageRank of a directed graph ``edges(src, dst, weight)``.

    Nodes are the ends of the edges.  Rank leaving a node is split by edge
    weight; rank of nodes without out-edges is spread evenly over all nodes.

    Because that spread is uniform, like the teleport term, the ranks are the
    normalised solution of ``x = (1 - d) / N + d * P'x`` with the dangling
    rows of P left empty.  So each round is a join and an aggregation with no
    global term, and one sum at the end scales ``x`` to ranks summing to 1.
    Iterates until the largest relative change per round is below ``tol``;
    the distance to the fixed point is then at most about d / (1 - d) times
    that, so the default leaves ranks within 1e-7 relative of the fixed point.
    Returns ``(node, rank)``.
    """
    spark = edges.sparkSession
    enable_checkpoints(spark)
    edges = edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    norm = (
        edges.join(out_w, "src")
        .select("src", "dst", (F.col("weight") / F.col("out_w")).alias("share"))
    )
    norm = _freeze(norm)
    nodes = _freeze(
        norm.select(F.col("src").alias("node")).union(norm.select(F.col("dst").alias("node"))).distinct()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    teleport = (1.0 - damping) / n
    x = _freeze(nodes.select("node", F.lit(1.0 / n).alias("x")))

    zero = nodes.select("node", F.lit(0.0).alias("c"))

    def step(r: DataFrame) -> DataFrame:
        # Messages along edges plus a zero for every node, summed in one aggregation.
        msgs = norm.join(r, norm.src == r.node).select(
            F.col("dst").alias("node"), (F.col("x") * F.col("share")).alias("c")
        )
        return (
            msgs.unionByName(zero).groupBy("node")
            .agg((F.lit(teleport) + F.lit(damping) * F.sum("c")).alias("x"))
        )

    while True:
        previous = x
        current = x
        for _ in range(ROUNDS_PER_CHECK):
            current = step(current)
        current = _freeze(current)
        # Largest relative change over the whole block, an upper bound on its last round.
        change = (
            current.join(previous.withColumnRenamed("x", "old"), "node")
            .agg(F.max(F.abs(F.col("x") - F.col("old")) / F.col("x")))
            .first()[0]
        )
        x = current
        if change is not None and change < tol:
            break
    total = x.agg(F.sum("x")).first()[0]
    return x.select("node", (F.col("x") / F.lit(float(total))).alias("rank"))


def _star_digest(links: DataFrame) -> tuple:
    """A fingerprint of a set of links that changes when any link does."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _to_smallest(links: DataFrame) -> DataFrame:
    """Replace each link ``a > b`` by links to the smallest node that ``a`` is linked to."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    joined = links.join(lowest, "a")
    return joined.select("a", F.col("low").alias("b")).union(
        joined.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct()


def _hook_larger(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node in its neighbourhood."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    return (
        links.select(F.col("b").alias("a"), F.col("a").alias("larger")).join(lowest, "a", "left")
        .select(F.col("larger").alias("a"), F.coalesce("low", "a").alias("b")).distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes(node)``, undirected ``edges(a, b)``.  Two steps alternate until the
    links no longer change: every node's larger neighbours are linked to the
    smallest node around it, then its smaller ones are.  Each round shortens
    long chains by a factor, so the number of rounds grows with the logarithm
    of a component's length, and it always ends in one star per component.
    Returns ``(node, component)``.
    """
    enable_checkpoints(nodes.sparkSession)
    links = _freeze(edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _star_digest(links)
    while before[0]:
        links = _freeze(_to_smallest(_hook_larger(links)))
        after = _star_digest(links)
        if after == before:
            break
        before = after
    return (
        nodes.select("node").distinct().join(links.select(F.col("a").alias("node"), "b"), "node", "left")
        .select("node", F.coalesce("b", "node").alias("component"))
    )
