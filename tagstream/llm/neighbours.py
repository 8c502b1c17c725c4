"""Nearest neighbours through learned partitions.

On a bounded sample, a graph links every vector to its nearest ones, and the
graph is cut into parts of equal size with few links between them.  A small
network then learns where a vector's neighbours lie.  It puts every vector of
the table into its most probable part, and sends a query to as many parts as
are needed to find most neighbours, which is measured on sample vectors it has
not seen.  There the query meets all vectors of the part and gets their exact
distances.  Clustered data need few parts; data without structure need many.

Equal vectors are searched once, with as many of their smallest ids as a
result can hold, so a vector that fills a third of the table costs no more
than another.  Parts are dealt out in chunks of bounded size.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstream.session import stored

SAMPLE = 8_192
LEVELS = 5
LINKS = 10
HIDDEN = 64
CHUNK = 20_000
FOUND_SHARE = 0.96


def neighbour_graph(x: np.ndarray, links: int = LINKS) -> np.ndarray:
    """For each vector, the positions of its nearest others."""
    links = min(links, len(x) - 1)
    norms, found = (x * x).sum(axis=1), []
    for i in range(0, len(x), 1024):
        away = norms[None, :] - 2 * x[i:i + 1024] @ x.T
        away[np.arange(len(away)), np.arange(i, i + len(away))] = np.inf
        found.append(np.argpartition(away, links - 1, axis=1)[:, :links])
    return np.concatenate(found)


def cut_in_half(graph: np.ndarray, members: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Whether each member goes right: equal halves with few links between them.

    Averaging a random value over the links again and again brings out the
    graph's slowest wave; its median gives the halves.  Then pairs of members
    that both have more links across than at home change sides.
    """
    place = np.full(len(graph), -1)
    place[members] = np.arange(len(members))
    to = place[graph[members]]
    source, target = np.nonzero(to >= 0)[0], to[to >= 0]
    a, b = np.concatenate([source, target]), np.concatenate([target, source])
    degree = np.bincount(a, minlength=len(members)) + 1.0
    value = rng.normal(size=len(members))
    for _ in range(40):
        value = (np.bincount(a, value[b], len(members)) + value) / degree
        value -= (value * degree).sum() / degree.sum()
        value /= np.abs(value).max() + 1e-300
    right = np.zeros(len(members), bool)
    right[np.argsort(value, kind="stable")[len(members) // 2:]] = True
    for _ in range(10):
        across = np.bincount(a, right[a] != right[b], len(members))
        gain = 2 * across - degree + 1
        sides = [np.flatnonzero(right == side) for side in (False, True)]
        sides = [s[np.argsort(-gain[s], kind="stable")][:len(members) // 20] for s in sides]
        pairs = min(map(len, sides))
        better = gain[sides[0][:pairs]] + gain[sides[1][:pairs]] > 2
        if not better.any():
            break
        for side in sides:
            right[side[:pairs][better]] ^= True
    return right


def balanced_parts(graph: np.ndarray, levels: int, seed: int = 0) -> np.ndarray:
    """Cut a graph into 2 ** levels parts of equal size."""
    parts, rng = np.zeros(len(graph), np.int64), np.random.default_rng(seed)
    for _ in range(levels):
        halves = [(m, cut_in_half(graph, m, rng)) for p in range(parts.max() + 1)
                  if len(m := np.flatnonzero(parts == p))]
        parts *= 2
        for members, right in halves:
            parts[members] += right
    return parts


@dataclass
class Router:
    """The trained network, and the probability a query's parts must add up to."""

    layers: list[np.ndarray]
    mass: float = 1.0

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        w, c, v, d = self.layers
        odds = np.maximum(x @ w + c, 0) @ v + d
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def home(self, x: np.ndarray) -> np.ndarray:
        return self.probabilities(x).argmax(axis=1)

    def route(self, x: np.ndarray) -> list[np.ndarray]:
        """The most probable parts of each vector, as many as add up to ``mass``."""
        odds = self.probabilities(x)
        order = np.argsort(-odds, axis=1)
        before = np.cumsum(np.take_along_axis(odds, order, axis=1), axis=1) - np.take_along_axis(odds, order, axis=1)
        return [o[b < self.mass] for o, b in zip(order, before)]


def train_router(x: np.ndarray, levels: int = LEVELS, found_share: float = FOUND_SHARE, seed: int = 0) -> Router:
    """Learn parts from sample vectors; every eighth only measures how many parts a query needs."""
    x = np.asarray(x, np.float64)
    size = x.shape[1] if x.ndim == 2 else 1
    if len(x) < 64:
        return Router([np.zeros((size, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)])
    graph = neighbour_graph(x)
    levels = min(levels, int(np.log2(len(x) / 32)))
    parts = balanced_parts(graph, levels, seed)
    count, rng = 1 << levels, np.random.default_rng(seed)
    goal = np.eye(count)[parts[graph]].mean(axis=1)
    aside = np.arange(len(x)) % 8 == 7
    layers = [rng.normal(0, 1 / np.sqrt((x * x).sum(axis=1).mean()), (size, HIDDEN)), np.zeros(HIDDEN),
              rng.normal(0, 0.05, (HIDDEN, count)), np.zeros(count)]
    router, first, second = Router(layers), [0 * p for p in layers], [0 * p for p in layers]
    train, step = np.flatnonzero(~aside), 0
    for _ in range(20):
        rng.shuffle(train)
        for i in range(0, len(train), 128):
            rows, step = train[i:i + 128], step + 1
            hidden = np.maximum(x[rows] @ layers[0] + layers[1], 0)
            pull = (router.probabilities(x[rows]) - goal[rows]) / len(rows)
            back = (pull @ layers[2].T) * (hidden > 0)
            for p, g, m, v in zip(layers, (x[rows].T @ back, back.sum(0), hidden.T @ pull, pull.sum(0)), first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8) + 1e-5 * p
    # Vectors are filed by the network, so its own choice of parts is what a query must meet.
    homes, odds = router.home(x), router.probabilities(x[aside])
    ranked = -np.sort(-odds, axis=1)
    before = np.cumsum(ranked, axis=1) - ranked
    rank = np.argsort(np.argsort(-odds, axis=1), axis=1)
    needed = np.take_along_axis(before, np.take_along_axis(rank, homes[graph[aside]], axis=1), axis=1)
    router.mass = float(np.nextafter(np.quantile(needed, found_share), 2))
    return router


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of rows that can be compared, as doubles.

    Null and all-zero vectors are left out, as are those with null or
    non-finite components or another length than most, and rows without id.
    """
    clean = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.exists("embedding", lambda v: v != 0)
        & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    sizes = clean.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return clean.where(F.size("embedding") == (sizes.n if sizes else 0))


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def learnt_router(sample: DataFrame, levels: int = LEVELS, found_share: float = FOUND_SHARE) -> Router:
    """Train a router on ``sample(embedding)`` in one task; only the network reaches the driver."""

    def learn(batches):
        parts = [_matrix(batch.column(0)) for batch in batches if len(batch)]
        router = train_router(np.concatenate(parts) if parts else np.empty((0, 1)), levels, found_share)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(router)])], ["router"])

    # Sorted, so that a sample always gives the same network.
    learnt = sample.repartition(1).sortWithinPartitions("embedding").mapInArrow(learn, "router binary").first()
    return pickle.loads(learnt.router) if learnt else train_router(np.empty((0, 1)))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, sample: int = SAMPLE,
                       levels: int = LEVELS, found_share: float = FOUND_SHARE, chunk: int = CHUNK) -> DataFrame:
    """For each query row of ``vectors(vec_id, embedding)``, its ``k`` nearest other rows found.

    Returns ``query_id, rank, vec_id, score``: the exact Euclidean distance,
    nearest first, ties to the smaller vec_id.  Rows that can't be compared
    (see ``usable_vectors``) take no part, other columns are ignored, and an
    empty table gives an empty result.  ``found_share`` is the share of
    neighbours that routing should reach.
    """
    spark = vectors.sparkSession
    clean = usable_vectors(vectors)
    first = Window.partitionBy("embedding").orderBy("vec_id")
    points = (clean.withColumn("n", F.dense_rank().over(first)).where(F.col("n") <= k + 1)
              .groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")))
    chosen = clean.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("embedding").distinct()
    shared = spark.sparkContext.broadcast(learnt_router(chosen, levels, found_share))

    def file(batches):
        for batch in batches:
            home = shared.value.home(_matrix(batch.column(0))) if len(batch) else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home, pa.int32())], ["embedding", "ids", "part"])

    def route(batches):
        for batch in batches:
            parts = [p.tolist() for p in shared.value.route(_matrix(batch.column(1)))] if len(batch) else []
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(parts, pa.list_(pa.int32()))], ["query_id", "query", "parts"])

    filed = stored(points.select("embedding", "ids").mapInArrow(
        file, "embedding array<double>, ids array<bigint>, part int"), "filed-vectors")
    asked = stored(clean.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"))
                   .mapInArrow(route, "query_id bigint, query array<double>, parts array<int>"), "routed-queries")
    sizes = dict(filed.groupBy("part").count().collect())  # a row for each part
    if not sizes:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    chunks = F.element_at(F.array(*[F.lit(-(-sizes.get(p, 0) // chunk)) for p in range(max(sizes) + 1)]),
                          F.col("part") + 1)
    query_chunks = -(-asked.count() // chunk) or 1
    there = filed.select("part", "embedding", "ids", F.pmod(F.xxhash64("embedding"), chunks).alias("chunk"),
                         F.explode(F.sequence(F.lit(0), F.lit(query_chunks - 1))).alias("batch"))
    here = (
        asked.select("query_id", "query", F.explode("parts").alias("part"),
                     F.pmod(F.xxhash64("query_id"), F.lit(query_chunks)).cast("int").alias("batch"))
        .where(F.col("part") <= max(sizes)).where(chunks > 0)
        .select("query_id", "query", "part", "batch",
                F.explode(F.sequence(F.lit(0).cast("bigint"), chunks.cast("bigint") - 1)).alias("chunk"))
    )
    keys = ("part", "chunk", "batch")
    near = here.groupBy(*keys).cogroup(there.groupBy(*keys)).applyInArrow(
        lambda queries, points: _nearest_in_chunk(queries, points, k), "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (near.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _nearest_in_chunk(queries: pa.Table, points: pa.Table, k: int) -> pa.Table:
    rows = []
    if len(queries) and len(points):
        x, ids = _matrix(points["embedding"]), points["ids"].to_pylist()
        norms, asked, all_q = (x * x).sum(axis=1), queries["query_id"].to_pylist(), _matrix(queries["query"])
        for i in range(0, len(asked), 256):
            q = all_q[i:i + 256]
            rough = norms[None, :] + (q * q).sum(axis=1)[:, None] - 2 * q @ x.T
            last = np.partition(rough, min(k, len(x) - 1), axis=1)[:, min(k, len(x) - 1)]
            slack = 1e-9 * (norms.max() + (q * q).sum(axis=1))
            for own, vector, away, limit in zip(asked[i:i + 256], q, rough, last + slack):
                at = np.flatnonzero(away <= limit)
                exact = np.sqrt(((x[at] - vector) ** 2).sum(axis=1)).tolist()
                found = sorted((d, v) for d, a in zip(exact, at.tolist()) for v in ids[a] if v != own)
                rows += [(own, v, d) for d, v in found[:k]]
    columns = list(zip(*rows)) if rows else [(), (), ()]
    return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                     "score": pa.array(columns[2], pa.float64())})
