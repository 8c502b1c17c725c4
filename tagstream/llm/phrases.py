"""Phrase collocations by set-oriented mining (SETM) over stored word relations.

The first relation holds every word occurrence in the order of the texts: one
row per run of texts of one language, with the run's different words and the
occurrences as numbers of these words, 0 standing between two pieces.  Groups
of k adjacent words come from joining each occurrence with its neighbours in
the piece.  Level by level the groups are counted, the relation is cut down to
the stretches of a piece whose groups are all frequent, and only those are
stored and extended to groups of k + 1 words.

Groups are counted twice.  First their hashes are, in a table of fixed size: a
group may only be frequent if its counter is.  The counters' verdicts reach the
tasks as a bitmap of 16 MB.  Then the groups that are left are counted by their
words, so results are exact at any size of the table.  Full counters (beyond
about 10 billion words) only leave more groups to the second count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagstream.session import stored

LONGEST = 5
MIN_COUNT = 100
TOP = 2_000
#: A run is closed when it holds this many words, or this many different ones.
RUN_WORDS, RUN_VOCABULARY = 2_000_000, 400_000
#: Counters of hashed groups, and how many of them one row speaks of.
COUNTERS, RANGE = 1 << 27, 1 << 17
UNKNOWN = "und"

_RELATION = "lang string, words array<binary>, codes binary"
_RELATION_ARROW = pa.schema([("lang", pa.string()), ("words", pa.list_(pa.binary())), ("codes", pa.binary())])
_COUNTS = "lang string, phrase binary, a bigint"
_COUNTS_ARROW = pa.schema([("lang", pa.string()), ("phrase", pa.binary()), ("a", pa.int64())])
_STOP = b"."
_RULES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz " + _STOP * 10)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class _Run:
    """Occurrences of one language, gathered until the run is full."""

    def __init__(self, lang: str):
        self.lang, self.codes, self.size = lang, [], 0
        self.numbers = {_STOP: 0}

    def add(self, text: bytes) -> None:
        numbers = self.numbers
        words = text.translate(_RULES).replace(_STOP, b" . ").split()
        codes = np.array([numbers.setdefault(w, len(numbers)) for w in words] + [0], np.int32)
        self.codes.append(codes)
        self.size += len(codes)

    def batch(self) -> pa.RecordBatch:
        return _relation_row(self.lang, pa.array(list(self.numbers), pa.binary()), np.concatenate(self.codes))


def _relation_row(lang: str, words: pa.Array, codes: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([lang]), pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words),
         pa.array([_squeezed(codes)], pa.binary())], schema=_RELATION_ARROW)


def _gather(run_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs: dict[str, _Run] = {}
    held = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            run = runs.get(lang) or runs.setdefault(lang, _Run(lang))
            before = run.size
            run.add(text.as_py())
            held += run.size - before
            if run.size >= run_words or len(run.numbers) >= RUN_VOCABULARY:
                held -= run.size
                yield runs.pop(lang).batch()
            elif held >= 2 * run_words or len(runs) > 1_000:
                yield from (r.batch() for r in runs.values())
                runs, held = {}, 0
    yield from (r.batch() for r in runs.values())


def word_relation(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """Every word occurrence of ``docs(lang, text)``, in the form that the module describes."""
    return docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"),
                       F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")
                       ).mapInArrow(partial(_gather, run_words), _RELATION)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.column(0)[i].as_py(), batch.column(1)[i].values, _restored(batch.column(2)[i].as_buffer())


def _starts(codes: np.ndarray, size: int) -> np.ndarray:
    """Positions from which ``size`` words follow each other within a piece."""
    if len(codes) < size:
        return np.empty(0, np.int64)
    inside = codes[:len(codes) - size + 1] > 0
    for i in range(1, size):
        inside &= codes[i:len(codes) - size + 1 + i] > 0
    return np.flatnonzero(inside)


def group_counts(relation: DataFrame, size: int, min_count: int) -> DataFrame:
    """``lang, phrase, a`` of all groups of ``size`` adjacent words that occur ``min_count`` times."""

    def count(batches):
        for lang, words, codes in _runs(batches):
            starts = _starts(codes, size)
            groups = codes[starts]
            for i in range(1, size):
                if i > 1:  # number the groups anew, so that products stay small
                    groups = np.unique(groups, return_inverse=True)[1]
                groups = groups * len(words) + codes[starts + i]
            _, first, counts = np.unique(groups, return_index=True, return_counts=True)
            for low in range(0, len(first), 100_000):
                at = starts[first[low:low + 100_000]]
                parts = [words.take(pa.array(codes[at + i])) for i in range(size)]
                phrases = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.binary())) if size > 1 else parts[0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(at), pa.string()), phrases, pa.array(counts[low:low + 100_000])],
                    schema=_COUNTS_ARROW)

    return (relation.mapInArrow(count, _COUNTS).groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
            .where(F.col("a") >= min_count))


def _word_hashes(words: pa.Array) -> np.ndarray:
    from xxhash import xxh64_intdigest

    return np.fromiter(map(xxh64_intdigest, words.to_pylist()), np.uint64, len(words))


def _counters(lang: str, hashes: np.ndarray, codes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Which counter the group at each start belongs to."""
    from xxhash import xxh64_intdigest

    mixed = np.full(len(starts), xxh64_intdigest(lang), np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[codes[starts + i]]) * _FACTOR
        mixed ^= mixed >> np.uint64(29)
    return (mixed % np.uint64(COUNTERS)).astype(np.int64)


def _count_hashes(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each run's counters in ranges: gaps between the used ones, and their counts, compressed."""
    for lang, words, codes in _runs(batches):
        used, counts = np.unique(_counters(lang, _word_hashes(words), codes, _starts(codes, size), size), return_counts=True)
        cuts = np.searchsorted(used, np.arange(0, COUNTERS + 1, RANGE))
        rows = [(i, _squeezed(np.diff(used[low:high], prepend=i * RANGE)), _squeezed(counts[low:high]))
                for i, (low, high) in enumerate(zip(cuts.tolist(), cuts[1:].tolist())) if low < high]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["range", "gaps", "counts"])


def _sum_hashes(min_count: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One bit for each counter of a range that reaches ``min_count``; rows come sorted by range."""
    here, sums = None, np.zeros(RANGE, np.int64)
    bits = lambda: pa.RecordBatch.from_arrays(
        [pa.array([here]), pa.array([np.packbits(sums >= min_count, bitorder="little").tobytes()])], ["range", "bits"])
    for batch in batches:
        for at, gaps, counts in zip(*(c.to_pylist() for c in batch.columns)):
            if at != here:
                if here is not None:
                    yield bits()
                here, sums = at, np.zeros(RANGE, np.int64)
            sums[np.cumsum(_restored(gaps))] += _restored(counts)
    if here is not None:
        yield bits()


def _squeezed(numbers: np.ndarray) -> bytes:
    from zstandard import ZstdCompressor

    return ZstdCompressor(level=1).compress(numbers.astype("<u4").tobytes())


def _restored(data: bytes) -> np.ndarray:
    from zstandard import ZstdDecompressor

    return np.frombuffer(ZstdDecompressor().decompress(data), "<u4").astype(np.int64)


def frequent_counters(relation: DataFrame, size: int, min_count: int) -> np.ndarray:
    """A bit for each counter that groups of ``size`` words raise to ``min_count``."""
    ranges = (relation.mapInArrow(partial(_count_hashes, size), "range bigint, gaps binary, counts binary")
              .repartition("range").sortWithinPartitions("range")
              .mapInArrow(partial(_sum_hashes, min_count), "range bigint, bits binary"))
    bitmap = np.zeros((COUNTERS // RANGE, RANGE // 8), np.uint8)
    for row in ranges.toLocalIterator():
        bitmap[row.range] = np.frombuffer(row.bits, np.uint8)
    return bitmap.reshape(-1)


def frequent_stretches(relation: DataFrame, size: int, bitmap: np.ndarray) -> DataFrame:
    """The relation cut down to stretches whose groups of ``size`` words all have a frequent counter."""
    shared = relation.sparkSession.sparkContext.broadcast(bitmap)

    def narrow(batches):
        for lang, words, codes in _runs(batches):
            starts = _starts(codes, size)
            counters = _counters(lang, _word_hashes(words), codes, starts, size)
            starts = starts[(shared.value[counters >> 3] >> (counters & 7).astype(np.uint8)) & 1 > 0]
            if not len(starts):
                continue
            # Each start gives its word; the last one of a stretch also the rest of its group and a stop.
            lengths = np.where(np.diff(starts, append=-9) == 1, 1, size + 1)
            offsets = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            at = np.minimum(np.repeat(starts, lengths) + offsets, len(codes) - 1)
            used, renamed = np.unique(np.append(np.where(offsets == size, 0, codes[at]), 0), return_inverse=True)
            yield _relation_row(lang, words.take(pa.array(used)), renamed)

    return relation.mapInArrow(narrow, _RELATION)


def frequent_groups(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT,
                    run_words: int = RUN_WORDS) -> tuple[DataFrame, DataFrame]:
    """All groups of up to ``longest`` words with ``min_count`` occurrences, and the words of each language.

    Returns ``lang, phrase, size, a`` and ``lang, n``.
    """
    relation = stored(word_relation(docs, run_words), "words")
    totals = _word_totals(relation)
    found = None
    for size in range(1, longest + 1):
        bitmap = frequent_counters(relation, size, min_count)
        relation = stored(frequent_stretches(relation, size, bitmap), f"words-{size}")
        groups = stored(group_counts(relation, size, min_count), f"groups-{size}")
        level = groups.withColumn("size", F.lit(size))
        found = level if found is None else found.unionByName(level)
    return found, totals


def _word_totals(relation: DataFrame) -> DataFrame:
    def count(batches):
        for lang, _, codes in _runs(batches):
            yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([int(np.count_nonzero(codes))])], ["lang", "n"])

    return relation.mapInArrow(count, "lang string, n bigint").groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT, top: int = TOP,
                 absorbed_percent: int = 100, run_words: int = RUN_WORDS) -> DataFrame:
    """The phrases of each language whose words occur together more often than apart.

    Words are parted by spaces and tabs, pieces by ``.,;:!?`` and line breaks;
    ASCII letters are lower-cased.  A phrase of 2 to ``longest`` words that
    occurs ``a >= min_count`` times is scored ``floor(1000 * a * n / (l * r))``
    at the cut, into parts that occur ``l`` and ``r`` times, where that is
    lowest; ``n`` counts the language's words.  A phrase goes if a longer one
    that holds it occurs at least ``absorbed_percent`` of its times.

    Null texts have no words, and a null language is ``und``.  Repeated rows
    count each time.  Other columns are ignored; an empty table gives no rows.
    """
    found, totals = frequent_groups(docs, longest, min_count, run_words)
    phrases = found.where("size > 1").withColumn("parts", F.split(F.col("phrase").cast("string"), " "))
    join = lambda start, length: F.array_join(F.slice("parts", start, length), " ").cast("binary")

    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.col("size") - length + 1), lambda start: join(start, length)))))
    absorbed = (phrases.where("size > 2").select("lang", inner.alias("phrase"), F.col("a").alias("longer"))
                .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    free = phrases.join(absorbed, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("a")))

    cuts = free.select("lang", "phrase", "size", "a", "parts", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias(
        "cut")).select("lang", "phrase", "a", "cut", join(F.lit(1), F.col("cut")).alias("left"),
                       join(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"))
    part = lambda side, name: found.select("lang", F.col("phrase").alias(side), F.col("a").alias(name))
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    scored = (cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
              .join(totals, "lang")
              .withColumns({"over": F.lit(1000).cast("decimal(4,0)") * wide("a") * wide("n"), "under": wide("l") * wide("r")})
              .withColumn("score", F.expr("over div under")))
    lowest = scored.groupBy("lang", "phrase").agg(
        F.first("a").alias("a"), F.first("n").alias("n"), F.min(F.struct("score", "cut", "l", "r")).alias("at"))
    best = Window.partitionBy("lang").orderBy(F.desc("at.score"), F.desc("a"), "phrase")
    return (lowest.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("bigint").alias("rank"), F.col("phrase").cast("string").alias("phrase"),
                    "a", "at.l", "at.r", "n", "at.score"))
