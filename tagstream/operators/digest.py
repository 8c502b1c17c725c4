"""A few posts that together say what a day was about."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstream.functions.text import utc_day
from tagstream.session import stored

POSTS_A_DAY = 5
#: Posts with more different words are essays, no news for a briefing.
LONGEST_POST = 60
#: A post that shares more of its words with those chosen before repeats them.
MOST_KNOWN = 0.5
PROBED = 50


def _weighted(posts: DataFrame, longest: int) -> DataFrame:
    """Posts of ``longest`` words at most, each word weighed by the authors who use it that day."""
    posts = posts.where(F.col("created_at").isNotNull()).withColumn("day", utc_day(F.col("created_at")))
    used = posts.select("day", "post_id", "screen_name", F.explode(F.array_distinct("stems")).alias("word"))
    weights = used.groupBy("day", "word").agg(F.count_distinct("screen_name").alias("weight"))
    short = used.join(posts.where(F.size(F.array_distinct("stems")) <= longest).select("post_id"), "post_id", "left_semi")
    return short.join(weights, ["day", "word"]).groupBy("day", "post_id").agg(
        F.collect_list(F.struct("word", "weight")).alias("words"), F.sum("weight").alias("bound"))


def _scored(candidates: DataFrame, most_known: float) -> DataFrame:
    """What each candidate adds to the words in ``covered``; repeats of chosen posts are left out."""
    new: Column = F.filter("words", lambda w: ~F.array_contains("covered", w["word"]))
    return (candidates.withColumn("new", new).where(F.size("new") > (1 - most_known) * F.size("words"))
            .withColumn("gain", F.aggregate("new", F.lit(0).cast("bigint"), lambda total, w: total + w["weight"])))


def daily_digest(posts: DataFrame, k: int = POSTS_A_DAY, longest: int = LONGEST_POST,
                 most_known: float = MOST_KNOWN) -> DataFrame:
    """``day, rank, post_id, gain``: up to ``k`` posts per UTC day that cover its words best.

    ``posts(post_id, screen_name, created_at, stems)`` has each post once.  Posts
    are chosen one by one, for all days at once: the next is the one whose
    words not yet covered were used by most authors (ties: smallest id).  What
    a post adds only shrinks, so its first score is an upper bound: the
    best of a few promising posts is found first, and only those whose bound
    reaches it are scored again.
    """
    candidates = stored(_weighted(posts, longest), "digest-candidates")
    by_bound = Window.partitionBy("day").orderBy(F.desc("bound"), "post_id")
    likely = stored(candidates.withColumn("place", F.row_number().over(by_bound)).where(F.col("place") <= PROBED)
                    .drop("place"), "digest-likely")
    covered = candidates.select("day").distinct().withColumn("covered", F.array().cast("array<string>"))
    chosen = None
    for rank in range(1, k + 1):
        # One row per day, so the joins are by a small table.
        floor = _scored(likely.join(covered, "day"), most_known).groupBy("day").agg(F.max("gain").alias("floor"))
        able = candidates.join(covered.join(floor, "day", "left"), "day").where(
            F.col("floor").isNull() | (F.col("bound") >= F.col("floor")))
        best = stored(_scored(able, most_known).groupBy("day").agg(
            F.max_by(F.struct("post_id", "gain", "new", "covered"), F.struct("gain", -F.col("post_id"))).alias("best")
        ).select("day", F.lit(rank).alias("rank"), "best.*"), f"digest-{rank}")
        picks = best.select("day", "rank", "post_id", "gain")
        chosen = picks if chosen is None else chosen.union(picks)
        covered = best.select("day", F.concat("covered", F.transform("new", lambda w: w["word"])).alias("covered"))
    return chosen
