"""Structure of the repost network: communities and cores.

Both work in rounds over an edge table.  What nodes learn of their neighbours
is summed by key before it is shuffled, so a viral account with millions of
reposters is never one row or one task.  Every round is stored as a table: that cuts
lineage and tells the next round's joins its size.  The driver sees one number
a round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstream.session import stored

#: A level ends when a pair of rounds raises modularity by less than this.
LEAST_GAIN = 0.005


def repost_ties(raw: DataFrame) -> DataFrame:
    """``a, b, weight``: accounts where one reposted the other, each pair once, with its distinct reposts."""
    ends = F.col("user.id"), F.col("retweeted_status.user.id")
    return (raw.where(ends[0] != ends[1])
            .groupBy(F.least(*ends).alias("a"), F.greatest(*ends).alias("b"))
            .agg(F.count_distinct("id").cast("double").alias("weight")))


def both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b", "weight").union(edges.select("b", "a", "weight"))


def modularity(edges: DataFrame, labels: DataFrame) -> float:
    """Modularity of ``labels(node, community)`` on symmetric ``edges(a, b, weight)``, loops included."""
    side = lambda node, name: labels.select(F.col("node").alias(node), F.col("community").alias(name))
    joined = edges.join(side("a", "from"), "a").join(side("b", "to"), "b")
    per = joined.groupBy("from").agg(
        F.sum("weight").alias("degree"), F.sum(F.when(F.col("from") == F.col("to"), F.col("weight"))).alias("inner"))
    total = per.agg(F.sum("degree").alias("all"), F.sum("inner").alias("inner"),
                    F.sum(F.col("degree") * F.col("degree")).alias("squares")).first()
    return (total.inner or 0.0) / total.all - total.squares / total.all ** 2 if total.all else 0.0


def _moved(edges: DataFrame, labels: DataFrame, total: float, turn: Column) -> DataFrame:
    """Labels after every node whose turn it is joined the neighbouring community that gains most.

    Moving node i into community C changes modularity in proportion to
    ``weight(i, C) - degree(i) * degree(C) / total``, with C counted without i.
    """
    sizes = labels.groupBy("community").agg(F.sum("degree").alias("held"))
    links = (edges.where("a != b").join(labels.select(F.col("node").alias("b"), "community"), "b")
             .groupBy(F.col("a").alias("node"), "community").agg(F.sum("weight").alias("weight")))
    stay = labels.select("node", "community", F.lit(0.0).alias("weight"))
    options = links.unionByName(stay).groupBy("node", "community").agg(F.sum("weight").alias("weight"))
    own = F.col("community") == F.col("home")
    gain = F.col("weight") - F.col("degree") * (F.col("held") - F.when(own, F.col("degree")).otherwise(0.0)) / total
    best = (options.join(labels.select("node", "degree", F.col("community").alias("home")), "node")
            .join(sizes, "community")
            # Equal gains: stay, else take the smallest community.
            .groupBy("node").agg(
                F.first("degree").alias("degree"), F.first("home").alias("home"),
                F.max_by("community", F.struct(F.round(gain, 9), own, -F.col("community"))).alias("best")))
    return best.select("node", "degree", F.when(turn, F.col("best")).otherwise(F.col("home")).alias("community"))


def communities(edges: DataFrame, least_gain: float = LEAST_GAIN) -> DataFrame:
    """Split the nodes of undirected ``edges(a, b, weight)`` so that most weight stays inside communities.

    Modularity is optimised level by level: nodes move to the neighbouring
    community that gains most, a random half of them at a time so that two
    neighbours don't swap places for ever; when that gains no more, each
    community becomes one node and the moves start again.  Returns ``node,
    community``, named by the smallest node in it.  Loops and repeated edges
    are summed; no edges give no rows.
    """
    edges = stored(both_ways(edges).groupBy("a", "b").agg(F.sum("weight").alias("weight")), "edges")
    total = edges.agg(F.sum("weight")).first()[0]
    members = edges.select(F.col("a").alias("node")).distinct().withColumn("community", F.col("node"))
    reached, level = None, 0
    while total:
        level += 1
        labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.sum("weight").alias("degree")).withColumn(
            "community", F.col("node")), "labels")
        before = modularity(edges, labels) if reached is None else reached
        best, score, turns = labels, before, 0
        while True:
            half = F.xxhash64("node", F.lit(level), F.lit(turns)) % 2 == 0
            labels = stored(_moved(edges, labels, total, half), "labels")
            labels = stored(_moved(edges, labels, total, ~half), "labels")
            turns += 1
            found = modularity(edges, labels)
            gained, improved = found - score, found > score
            if improved:
                best, score = labels, found
            if gained < least_gain:
                break
        if score - before < least_gain:
            break
        reached = score
        members = stored(members.withColumnRenamed("community", "at").join(
            best.select(F.col("node").alias("at"), "community"), "at").select("node", "community"), "members")
        side = lambda node, name: best.select(F.col("node").alias(node), F.col("community").alias(name))
        edges = stored(edges.join(side("a", "from"), "a").join(side("b", "to"), "b")
                       .groupBy(F.col("from").alias("a"), F.col("to").alias("b")).agg(F.sum("weight").alias("weight")), "edges")
    smallest = members.groupBy("community").agg(F.min("node").alias("name"), F.count("*").alias("size"))
    return members.join(smallest, "community").select("node", F.col("name").alias("community"), "size")


def repost_communities(raw: DataFrame) -> DataFrame:
    """``user_id, community, size``: the camps of accounts that mostly repost each other."""
    return communities(repost_ties(raw)).withColumnRenamed("node", "user_id")


def supported_cores(links: DataFrame, state: DataFrame) -> DataFrame:
    """``node, ties, core, previous``: every node's estimate after a look at those of its neighbours.

    The stored estimates are small on disk and many times larger in memory, so
    the joins are told to shuffle instead of sending them through the driver.
    """
    above = Window.partitionBy("node").orderBy(F.desc("value"))
    offers = (links.join(state.select(F.col("node").alias("b"), F.col("core").alias("offer")).hint("merge"), "b")
              .groupBy(F.col("a").alias("node"), F.col("offer").alias("value")).agg(F.count("*").alias("times")))
    supported = offers.withColumn("reached", F.sum("times").over(above)).groupBy("node").agg(
        F.max(F.least("value", "reached")).alias("supported"))
    return state.join(supported.hint("merge"), "node").select(
        "node", "ties", F.least("core", "supported").alias("core"), F.col("core").alias("previous"))


def core_numbers(edges: DataFrame) -> DataFrame:
    """``node, ties, core`` of undirected ``edges(a, b)``, each pair once and without loops.

    A node's core number is the largest c for which it has c neighbours with a
    core number of at least c.  Starting from the number of ties, every node
    corrects its estimate by those of its neighbours until none changes.  The
    neighbours' estimates are counted by value, so a node with any number of
    ties stays small.
    """
    links = stored(edges.select("a", "b").union(edges.select("b", "a")), "ties")
    state = stored(links.groupBy(F.col("a").alias("node")).agg(F.count("*").alias("ties")).withColumn(
        "core", F.col("ties")), "cores")
    while True:
        after = stored(supported_cores(links, state), "cores")
        changed = after.where("core < previous").limit(1).count()
        state = after.drop("previous")
        if not changed:
            return state


def repost_rings(raw: DataFrame) -> DataFrame:
    """``user_id, ties, core``: how closely knit a group of reposters each account belongs to."""
    return core_numbers(repost_ties(raw)).withColumnRenamed("node", "user_id")
