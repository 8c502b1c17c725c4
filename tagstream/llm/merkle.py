"""A manifest of hash trees over a table, with an inclusion proof for every row.

Each group of rows (a language, say) is a tree of SHA-256 digests with up to
eight children a node; the groups' roots are the leaves of one more tree, whose
root stands for the whole table.

Trees are built by time-forward processing.  A node's label is the position of
its last leaf and its level, so children come before their parents.  One sweep
in label order lets every node take its children's digests from a priority
queue and send its own on to its parent; a second one, in reverse, hands every
node the part of the proof above it, and every leaf its whole proof.  Spark's
sort brings the nodes in label order, on disk where they are many.  A sweep
treats blocks of 4,096 leaves apart, so any number of tasks share a tree and a
queue holds few messages; the blocks' roots are the leaves of the next sweep.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstream.session import stored

FANOUT, SWEEP_LEVELS = 8, 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before: string, after: string>>"

_NODES = "tree string, block bigint, size bigint, last bigint, level int, children array<string>, top string"
_NODES_ARROW = pa.schema([
    ("tree", pa.string()), ("block", pa.int64()), ("size", pa.int64()), ("last", pa.int64()), ("level", pa.int32()),
    ("children", pa.list_(pa.string())), ("top", pa.string())])
_PATH_ARROW = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
_BATCH_ROWS = 2_000


def leaf_digest(fields: dict[str, Column]) -> Column:
    """SHA-256 of all fields in a row: ``-`` for a null, else the length in bytes, ``:`` and the value."""
    known = [F.col(name).cast("string") if value is None else value.cast("string") for name, value in fields.items()]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in known]), 256)


def proof_digest(path: Column) -> Column:
    """One digest of all sibling digests of a path, from the leaf up, each level from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def _last_leaf(level: int, index: int, size: int) -> int:
    return min((index + 1) * FANOUT ** level, size) - 1


def _rows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(i).to_pylist() for i in range(width)))


def _upward(sweep_levels: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes above the sorted leaves ``tree, block, size, position, digest``; each block's highest has ``top``."""
    queue: list[tuple[int, int, int, str]] = []  # last leaf and level of the parent, index and digest of the child
    out: list[tuple] = []
    for tree, block, size, position, digest in _rows(batches, 5):
        levels = next(n for n in range(sweep_levels + 1) if n == sweep_levels or FANOUT ** n >= size)
        if levels == 0:
            out.append((tree, block, size, position, 0, None, digest))
        else:
            heappush(queue, (_last_leaf(1, position // FANOUT, size), 1, position, digest))
        while queue and queue[0][0] == position:
            level, first, children = queue[0][1], queue[0][2], []
            while queue and queue[0][:2] == (position, level):
                children.append(heappop(queue)[3])
            own = hashlib.sha256("".join(children).encode()).hexdigest()
            out.append((tree, block, size, position, level, children, own if level == levels else None))
            if level < levels:
                index = first // FANOUT
                heappush(queue, (_last_leaf(level + 1, index // FANOUT, size), level + 1, index, own))
        if len(out) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _NODES_ARROW.types)],
                                             schema=_NODES_ARROW)
            out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), _NODES_ARROW.types)],
                                         schema=_NODES_ARROW)


def _downward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Paths of the leaves, from rows in reversed label order.

    Columns are ``tree, block, size, last, level, children, path, kept``.  A
    block may open with the path above it; nodes have children, leaves none.
    """
    queue: list[tuple[int, int, list]] = []
    above: list = []
    here = None
    for batch in batches:
        places, paths = [], []
        columns = [batch.column(i).to_pylist() for i in range(7)]
        for i, (tree, block, size, last, level, children, path) in enumerate(zip(*columns)):
            if (tree, block) != here:
                here, above = (tree, block), []
            if last is None:
                above = [(step["before"], step["after"]) for step in path]
                continue
            path = heappop(queue)[2] if queue else above
            if level == 0:
                places.append(i)
                paths.append(path)
                continue
            first = last // FANOUT ** level * FANOUT
            for j in range(len(children)):
                step = ("".join(children[:j]), "".join(children[j + 1:]))
                heappush(queue, (-_last_leaf(level - 1, first + j, size), 1 - level, [step, *path]))
        for low in range(0, len(places), _BATCH_ROWS):
            kept = batch.column(7).take(pa.array(places[low:low + _BATCH_ROWS], pa.int64()))
            steps = [[{"before": b, "after": a} for b, a in path] for path in paths[low:low + _BATCH_ROWS]]
            yield pa.RecordBatch.from_arrays([kept, pa.array(steps, _PATH_ARROW)], ["kept", "path"])


def _tree_name(group: Column) -> Column:
    """A name for each group that is never null and sorts like the group, null first."""
    return F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))


def _numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` of each ``tree`` with their ``position`` in the given order, and the tree's ``size``.

    Rows are sorted in ranges that may cut a tree anywhere, also among equal
    rows, and each range starts where those before it end.
    """
    keys = [F.col("tree"), *order, F.col("draw")]
    placed = stored(rows.withColumn("draw", F.monotonically_increasing_id()).repartitionByRange(*keys)
                    .sortWithinPartitions(*keys).drop("draw").withColumn("at", F.monotonically_increasing_id())
                    .withColumn("range", F.shiftright("at", 33)), "tree-leaves")
    whole = Window.partitionBy("tree")
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("rows")).select(
        "tree", "range", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(whole).alias("size"))
    return placed.join(ranges, ["tree", "range"]).withColumn("position", F.col("at") + F.col("shift")).drop(
        "range", "at", "shift")


def _sweep_up(leaves: DataFrame, levels: int) -> DataFrame:
    block = F.floor(F.col("position") / FANOUT ** levels).alias("block")
    return stored(leaves.select("tree", block, "size", "position", "digest").repartition("tree", "block")
                  .sortWithinPartitions("tree", "block", "position").mapInArrow(partial(_upward, levels), _NODES), "tree-nodes")


def _sweep_down(leaves: DataFrame, nodes: DataFrame, above: DataFrame | None, levels: int) -> DataFrame:
    kept = leaves.schema["kept"].dataType.simpleString()
    rows = leaves.select("tree", F.floor(F.col("position") / FANOUT ** levels).alias("block"), "size",
                         F.col("position").alias("last"), F.lit(0).alias("level"), "kept").unionByName(
        nodes.where("level > 0").drop("top"), allowMissingColumns=True)
    if above is not None:
        rows = rows.unionByName(above.select("kept.tree", "kept.block", "path"), allowMissingColumns=True)
    else:
        rows = rows.withColumn("path", F.lit(None).cast(PATH))
    return (rows.select("tree", "block", "size", "last", "level", "children", "path", "kept")
            .repartition("tree", "block")
            .sortWithinPartitions("tree", "block", F.desc_nulls_first("last"), F.desc("level"))
            .mapInArrow(_downward, f"kept {kept}, path {PATH}"))


def add_proofs(rows: DataFrame, group: str, order: Sequence[str], leaf: str = "leaf",
               sweep_levels: int = SWEEP_LEVELS) -> DataFrame:
    """Adds ``subroot, root`` and ``path`` to rows that carry their digest in the column ``leaf``.

    Rows of a group are ordered by ``order``, nulls first, and rows that tie by
    their digests; groups, too, are ordered by name with null first.  ``path``
    holds, from the leaf's level to the root, the digests before and after the
    own one.  An empty table stays empty.
    """
    leaves = _numbered(rows.select(_tree_name(F.col(group)).alias("tree"), F.col(leaf).alias("digest"), F.struct(*rows.columns).alias("kept")),
                       *[F.col(f"kept.{c}") for c in order], F.col("digest"))
    sweeps = []

    def climb(level: DataFrame) -> DataFrame:
        """Sweep until every tree has one node left."""
        while True:
            nodes = _sweep_up(level, sweep_levels)
            sweeps.append((level, nodes))
            level = nodes.where("top is not null").select(
                "tree", F.ceil(F.col("size") / FANOUT ** sweep_levels).alias("size"), F.col("block").alias("position"),
                F.col("top").alias("digest"), F.struct("tree", "block").alias("kept"))
            if (level.agg(F.max("size")).first()[0] or 0) <= 1:
                return level

    subroots = climb(leaves)
    groups = subroots.select(F.lit("").alias("tree"), "digest", F.struct("tree", F.col("position").alias("block")).alias("kept"))
    root = climb(_numbered(groups, F.col("kept.tree"))).select("digest").first()
    paths = None
    for level, nodes in reversed(sweeps):
        paths = _sweep_down(level, nodes, paths, sweep_levels)
    return (paths.select("kept.*", "path", _tree_name(F.col(f"kept.{group}")).alias("tree"))
            .join(subroots.select("tree", F.col("digest").alias("subroot")), "tree").drop("tree")
            .withColumn("root", F.lit(root and root.digest).cast("string")))


def audited_manifest(docs: DataFrame, received: str, fields: Sequence[str] = FIELDS,
                     sweep_levels: int = SWEEP_LEVELS) -> DataFrame:
    """The manifest of ``docs``, and whether the text received for each row still gives its root.

    ``received`` names the column with the received text; the other fields
    count as received unchanged.  Returns ``doc_id, leaf, subroot, root, path,
    folded_root, verified``.  Null fields have digests of their own; repeated
    rows are leaves side by side.  Columns that are no fields are ignored.
    """
    leaves = docs.select("doc_id", "lang", leaf_digest(dict.fromkeys(fields)).alias("leaf"),
                         leaf_digest({**dict.fromkeys(fields), "text": F.col(received)}).alias("received_leaf"))
    proven = add_proofs(leaves, "lang", ["doc_id"], sweep_levels=sweep_levels)
    return proven.withColumn("folded_root", folded(F.col("received_leaf"), F.col("path"))).select(
        "doc_id", "leaf", "subroot", "root", "path", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
