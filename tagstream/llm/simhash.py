"""Near-duplicate documents by SimHash and vantage-point search.

A document's fingerprint has 64 bits; documents whose fingerprints differ in
at most a few bits are linked, and links are followed to whole groups.

Only different fingerprints are compared, so exact copies cost nothing.  With
a distance of r, the 64 bits are cut into r + 1 blocks: two near
fingerprints agree on a whole block, so each visits one shard per block.  A
vantage-point tree finds the near ones of a shard: each node parts fingerprints
by their distance from one of them, and by the triangle bound only those at the
boundary can be near across it.  A shard too large for a task is first split in
the same way, and fingerprints at the boundary visit both halves.  Tasks return
the links that hold a shard's groups together, never all pairs.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.operators.graph import connected_components
from tagstream.session import stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
SHARD_FINGERPRINTS = 100_000
#: Pairs of fingerprints that are compared in one step.
BLOCK_PAIRS = 4_000_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, repeats included, as an unsigned integer.

    Only A-Z are lower-cased and only ASCII white space parts words.  A text
    with fewer words is one shingle; one without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) > shingle_words else [
        b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):
        part = hashes[i:i + 65_536]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, code`` for every row; code is the fingerprint as a signed integer."""

    def work(batches):
        for batch in batches:
            codes = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))], ["doc_id", "code"])

    return docs.select("doc_id", "text").mapInArrow(
        work, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, code bigint")


def bits_apart(codes: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes ^ others)


class _Forest:
    """Groups of positions, and the links that join them; a link inside a group is never kept."""

    def __init__(self, size: int):
        self.parent, self.links = list(range(size)), []

    def root(self, at: int) -> int:
        while self.parent[at] != at:
            self.parent[at] = at = self.parent[self.parent[at]]
        return at

    def connect(self, rows: np.ndarray, columns: np.ndarray, near: np.ndarray) -> None:
        """Put every row and column that are ``near`` into one group, whatever their number."""
        has_near, is_near = near.any(axis=1), near.any(axis=0)
        rows, columns, near = rows[has_near], columns[is_near], near[has_near][:, is_near]
        while len(rows):
            groups = np.array([self.root(i) for i in columns.tolist()])
            apart = near & (np.array([self.root(i) for i in rows.tolist()])[:, None] != groups)
            still = apart.any(axis=1)
            rows, near = rows[still], near[still]
            for i, j in zip(rows.tolist(), columns[apart[still].argmax(axis=1)].tolist()):
                a, b = self.root(i), self.root(j)
                if a != b:
                    self.parent[a] = b
                    self.links.append((i, j))


def shard_links(codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the near ones among some different codes, found by a vantage-point tree.

    Every node compares its vantage point with the codes below it and halves
    them by that distance.  By the triangle bound, codes of different halves
    can only be near if their distances from the vantage point differ by at
    most ``distance``, so just those meet; all other pairs are never compared.
    """
    forest, nodes = _Forest(len(codes)), [np.arange(len(codes))]
    while nodes:
        below = nodes.pop()
        if len(below) < 2:
            continue
        vantage, below = below[:1], below[1:]
        away = bits_apart(codes[below], codes[vantage]).astype(np.int64)
        if away.min() <= distance:
            forest.connect(below, vantage, (away <= distance)[:, None])
        middle = np.sort(away)[(len(away) - 1) // 2]
        inner = away <= middle
        nodes += [below[inner], below[~inner]]
        # Codes at two distances from the vantage point are at least their difference apart.
        for at in range(middle - distance + 1, middle + 1):
            inside, outside = below[away == at], below[~inner & (away <= at + distance)]
            step = max(1, BLOCK_PAIRS // max(1, len(outside)))
            for i in range(0, len(inside) if len(outside) else 0, step):
                near = bits_apart(codes[inside[i:i + step], None], codes[outside]) <= distance
                if near.any():
                    forest.connect(inside[i:i + step], outside, near)
    ends = np.array(forest.links, np.int64).reshape(-1, 2)
    return codes[ends[:, 0]], codes[ends[:, 1]]


def block_masks(distance: int) -> list[int]:
    """The 64 bits cut into ``distance + 1`` blocks, as signed masks."""
    cuts = [64 * i // (distance + 1) for i in range(distance + 2)]
    masks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def split_large_shards(members: DataFrame, distance: int, most: int) -> DataFrame:
    """Split shards of over ``most`` codes around vantage points, across tasks.

    Repeats while a split makes the largest shards smaller; near pairs always
    share a shard.  ``members`` has ``shard, code``.
    """
    largest = None
    while True:
        sizes = members.groupBy("shard").agg(F.count("*").alias("size"), F.min_by(
            "code", F.xxhash64("code")).alias("vantage")).where(F.col("size") > most)
        large = stored(sizes, "large-shards")
        size = large.agg(F.max("size")).first()[0]
        if size is None or (largest is not None and size > 0.9 * largest):
            return members
        largest = size
        away = F.bit_count(F.col("code").bitwiseXOR(F.col("vantage")))
        middle = stored(
            members.join(large, "shard").groupBy("shard", "vantage")
            .agg(F.percentile_approx(away, 0.5).alias("middle")), "shard-middles")
        near = F.col("middle") + distance // 2
        sides = F.when(F.col("middle").isNull(), F.array(F.lit(0))).otherwise(F.concat(
            F.when(away <= near, F.array(F.lit(1))).otherwise(F.array().cast("array<int>")),
            F.when(away > near - distance, F.array(F.lit(2))).otherwise(F.array().cast("array<int>"))))
        members = stored(
            members.join(middle, "shard", "left").select("shard", "code", F.explode(sides).alias("side"))
            .select(F.when(F.col("side") == 0, F.col("shard")).otherwise(F.xxhash64("shard", "side")).alias("shard"),
                    "code"), "split-shards")


def near_links(codes: DataFrame, distance: int = MAX_DISTANCE, shard_size: int = SHARD_FINGERPRINTS) -> DataFrame:
    """Links ``a, b`` between different ``codes(code)`` at most ``distance`` bits apart.

    Their connected components are exactly those of all near pairs.
    """
    shards = F.array(*[F.xxhash64(F.lit(i), F.col("code").bitwiseAND(F.lit(mask)))
                       for i, mask in enumerate(block_masks(distance))])
    members = split_large_shards(
        stored(codes.select(F.explode(shards).alias("shard"), "code"), "fingerprint-shards"), distance, shard_size)

    def search(batches):
        held_shard, held = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                held_shard = np.concatenate([held_shard, batch.column(0).to_numpy()])
                held = np.concatenate([held, batch.column(1).to_numpy()])
                if not len(held) or held_shard[0] == held_shard[-1]:
                    continue
            # The last shard may go on in the next batch.
            stop = len(held) if batch is None else int(np.flatnonzero(held_shard != held_shard[-1])[-1]) + 1
            yield _links_of(held_shard[:stop], held[:stop].view(np.uint64), distance)
            held_shard, held = held_shard[stop:], held[stop:]

    return (members.repartition("shard").sortWithinPartitions("shard")
            .mapInArrow(search, "a bigint, b bigint").distinct())


def _with_end(batches):
    yield from batches
    yield None


def _links_of(shards: np.ndarray, codes: np.ndarray, distance: int) -> pa.RecordBatch:
    cuts = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
    found = [shard_links(codes[a:b], distance) for a, b in zip(cuts, cuts[1:]) if b - a > 1]
    sides = [np.concatenate([x[i] for x in found]) if found else np.empty(0, np.uint64) for i in (0, 1)]
    return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in sides], ["a", "b"])


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          distance: int = MAX_DISTANCE, shard_size: int = SHARD_FINGERPRINTS) -> DataFrame:
    """Group ``docs(doc_id, text)`` whose fingerprints are linked, directly or through others.

    Returns ``doc_id, fingerprint, component_id``: 16 hexadecimal digits and
    the smallest doc_id of the group.  Null and empty texts have no words and
    form one group with whatever is near fingerprint zero.  A row with a null
    doc_id is grouped, but never names a group unless all its ids are null.
    Repeated rows come out repeated; other columns are ignored.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    codes = stored(marked.groupBy("code").agg(F.min("doc_id").alias("lowest")), "distinct-fingerprints")
    links = stored(near_links(codes.select("code"), distance, shard_size), "fingerprint-links")
    linked = links.select(F.col("a").alias("node")).union(links.select(F.col("b").alias("node")))
    groups = connected_components(linked, links).withColumnRenamed("node", "code")
    rooted = codes.join(groups, "code", "left").withColumn("root", F.coalesce("component", "code"))
    named = stored(rooted.select("code", "root", "lowest"), "fingerprint-groups")
    names = named.groupBy("root").agg(F.min("lowest").alias("component_id"))
    return (
        marked.join(named.join(names, "root").select("code", "component_id"), "code")
        .select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")
    )


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                      distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of every near-duplicate group, the one with the smallest doc_id.

    All columns stay.  Where rows repeat that doc_id and its text, one of them
    stays; different texts under one doc_id are judged each for itself.  Rows
    without a doc_id all stay, for nothing could name them.
    """
    def identity(doc_id: str, text: str) -> Column:
        return F.when(F.col(doc_id).isNotNull(), F.struct(
            F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash")))

    groups = near_duplicate_groups(
        docs.select(identity("doc_id", "text").alias("doc_id"), "text"), shingle_words, distance)
    gone = stored(groups.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.min(F.col("doc_id") == F.col("component_id")).alias("stays"))
        .where("doc_id is not null and (rows > 1 or not stays)")
        .select(F.col("doc_id").alias("gone_id"), "stays"), "near-duplicates")
    rows = docs.select(F.struct("*").alias("doc"))
    same = identity("doc.doc_id", "doc.text") == F.col("gone_id")
    once = rows.join(gone, same, "left_anti").select("doc.*")
    again = (rows.join(gone.where("stays"), same).groupBy("gone_id").agg(F.any_value("doc").alias("doc"))
             .select("doc.*"))
    return once.unionByName(again)
