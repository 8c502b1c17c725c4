"""Mix sources to target weights by hash thresholds.

Every document has a fixed random draw, a 60-bit hash.  A source that should
give 2.3 times its words gives every document twice, and once more those whose
draw lies under a threshold.  The threshold comes from histograms: words are
summed by source and leading bits of the draw, the bucket in which the budget
runs out is found, and only that bucket is split by the next bits.
Nothing is sorted, and no document moves between tasks: the thresholds, one
row per source, are joined to the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstream.session import stored

WORD = "[^\\x20\\x09-\\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
DRAW_BITS = 60
LEVEL_BITS = 12
LEVELS = 3
STEPS = 3


def draw(doc_id: Column, text: Column) -> Column:
    """A document's fixed draw, below 2 ** 60; equal rows share it."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mixture"), doc_id, text), 64 - DRAW_BITS)


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size, draw`` of every document; size counts words."""
    return docs.select(
        "doc_id", "source",
        word_count(F.col("text")).alias("size"),
        draw(F.col("doc_id"), F.col("text")).alias("draw"))


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """``source, source_size, target``: each source's share of all words, in words.

    Sources in code point order, null last, take the weights in turn.  No
    target exceeds ``max_copies`` times its source; what is cut off goes to
    the others by weight.  With the level L (words per weight) that uses up
    all words, the target is min(cap, weight * L).  Going through the sources
    from the first to reach its cap, L is the largest value of
    (words left) / (weight left).
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_reach = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    before = by_reach.rowsBetween(Window.unboundedPreceding, -1)
    after = by_reach.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    return (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_copies)))
        .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                    / F.sum("weight").over(after))
        .select("source", "source_size",
                F.least("cap", F.col("weight") * F.max("level").over(everything)).alias("target"))
    )


def _cuts(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """``at, cut, rest``: how far each source's budget reaches, and what is left of it.

    ``budgets`` has ``source, start, most, rest``: only documents with a draw
    from ``start`` and at most ``most`` words count.  Each level reads the
    measured documents again, but sums only those in boundary buckets.
    """
    state = budgets.select(F.col("source").alias("at"), "start", "most", "rest", F.lit(0).cast("bigint").alias("cut"))
    end = state.select("at", "rest", F.lit(1 << LEVEL_BITS).cast("bigint").alias("bucket"),
                       F.lit(1 << 62).alias("words"))  # where all documents fit, their end is the boundary
    shift = DRAW_BITS
    for _ in range(LEVELS):
        above, shift = shift, shift - LEVEL_BITS
        inside = (F.col("at").eqNullSafe(F.col("source"))
                  & (F.shiftright("draw", above) == F.shiftright("cut", above))
                  & (F.col("draw") >= F.col("start")) & (F.col("size") <= F.col("most")))
        sums = (sized.join(state, inside).groupBy("at", "rest", F.shiftright("draw", shift).alias("bucket"))
                .agg(F.sum("size").alias("words")))
        if above == DRAW_BITS:
            sums = sums.unionByName(end)
        running = Window.partitionBy("at", "rest").orderBy("bucket")
        crossing = (
            sums.withColumn("upto", F.sum("words").over(running))
            .where("upto > rest and upto - words <= rest")
            .select(F.col("at").alias("crossed"), F.shiftleft("bucket", shift).alias("next_cut"),
                    (F.col("rest") - F.col("upto") + F.col("words")).alias("next_rest"))
        )
        state = stored(
            state.join(crossing, F.col("at").eqNullSafe(F.col("crossed")), "left")
            .select("at", "start", "most", F.coalesce("next_rest", "rest").alias("rest"),
                    F.coalesce("next_cut", "cut").alias("cut")), "mix-cuts")
    return state.select("at", "cut", "rest")


def thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, ``copies`` that every document gives, and ``steps`` that say which give one more.

    The first step takes all documents with a draw under its cut.  The next
    document would exceed the budget, so further steps go on behind it with
    documents that fit in what is left.  ``sized`` and ``targets`` should be
    stored tables.
    """
    size = F.nullif("source_size", F.lit(0))
    state = targets.withColumn("copies", F.coalesce(F.floor(F.col("target") / size), F.lit(0))).select(
        "source", "source_size", "target", "copies", F.lit(0).cast("bigint").alias("start"),
        F.lit(float("inf")).alias("most"), (F.col("target") - F.col("copies") * F.col("source_size")).alias("rest"),
        F.array().cast("array<struct<start: bigint, cut: bigint, most: double>>").alias("steps"))
    for _ in range(STEPS):
        found = _cuts(sized, state.select("source", "start", "most", "rest")).withColumnRenamed("rest", "next_rest")
        step = F.struct("start", "cut", "most")
        state = stored(
            state.join(found, F.col("at").eqNullSafe(F.col("source")))
            .select("source", "source_size", "target", "copies", F.col("cut").alias("start"),
                    F.col("next_rest").alias("most"), F.col("next_rest").alias("rest"),
                    F.concat("steps", F.array(step)).alias("steps")), "mix-thresholds")
    return state.select("source", "source_size", "target", "copies", "steps")


def copies_taken(draws: Column, size: Column) -> Column:
    """How often a document is taken, beside its source's row of ``thresholds``."""
    once_more = F.exists("steps", lambda s: (draws >= s["start"]) & (draws < s["cut"]) & (size <= s["most"]))
    return F.col("copies") + once_more.cast("bigint")


def mix_plan(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """How many words of each document the mix takes.

    Reads ``doc_id, text, source`` of ``docs`` and returns ``doc_id, size,
    source_size, target, taken``.  Documents without words take none, a null
    source is a source, rows equal in id and text are taken alike, and reruns
    agree.
    """
    sized = stored(measured(docs), "mix-sizes")
    cuts = thresholds(sized, stored(source_targets(sized, weights, max_copies), "mix-targets"))
    return sized.join(cuts.withColumnRenamed("source", "at"), F.col("at").eqNullSafe(F.col("source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies_taken(F.col("draw"), F.col("size"))).alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """The mix itself: every column of ``docs``, each row as often as the mix takes it."""
    sized = stored(measured(docs), "mix-sizes")
    cuts = thresholds(sized, stored(source_targets(sized, weights, max_copies), "mix-targets"))
    whole = docs.select(F.struct("*").alias("doc"))
    taken = copies_taken(draw(F.col("doc.doc_id"), F.col("doc.text")), word_count(F.col("doc.text")))
    return (
        whole.join(cuts, F.col("source").eqNullSafe(F.col("doc.source")))
        .select("doc", F.explode(F.array_repeat(F.lit(0), taken.cast("int"))))
        .select("doc.*")
    )
