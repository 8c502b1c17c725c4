"""Approximate operators: distinct counts, heavy hitters, quantiles and sampling.

* Distinct counts use HyperLogLog: ``approx_count_distinct`` or DataSketches
  HLL sketches, which are built per post and unioned per group, so a hashtag
  used by most posts is combined map-side and never expands into
  (hashtag, word) rows.
* Heavy hitters use Spark's frequent-item sketches, merged in two steps.
* Quantiles use Spark's ``percentile_approx`` (a mergeable quantile sketch).
* Sampling keeps a post when a seeded 64-bit hash of its id falls below p,
  which is an independent Bernoulli draw per post that every delivery of the
  post agrees on, so it is applied before any shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.functions.text import utc_day, word_count_expr


def approx_distinct_authors_per_day(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (
        posts.where(F.col("created_at").isNotNull())
        .groupBy(utc_day(F.col("created_at")).alias("day"))
        .agg(F.approx_count_distinct("screen_name", rsd).cast("double").alias("authors"))
    )


def approx_distinct_words_per_hashtag(words: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per hashtag: estimated distinct plain words in the posts that carry it.

    One pass over the word rows: each post gets an HLL sketch of its plain
    words and the set of its hashtags; sketches are then unioned per hashtag.
    """
    plain_word = F.when(~F.col("is_hashtag"), F.col("word"))
    per_post = words.groupBy("post_id").agg(
        F.hll_sketch_agg(plain_word, lg_k).alias("sketch"),
        F.collect_set(F.when(F.col("is_hashtag"), F.col("word"))).alias("tags"),
    )
    return (
        per_post.select(F.explode("tags").alias("hashtag"), "sketch")
        .groupBy("hashtag")
        .agg(F.hll_union_agg("sketch").alias("u"))
        .select(
            "hashtag",
            F.coalesce(F.hll_sketch_estimate("u"), F.lit(0)).cast("double").alias("words"),
        )
    )


def approx_top_words(words: DataFrame, phi: float = 0.005, eps: float = 0.0005, merged: int = 64) -> DataFrame:
    """Words whose share of all word rows is at least ``phi``, with estimated counts.

    A sketch overcounts a word by at most ``eps`` of all rows, so none is
    missed and none below ``phi - eps`` is listed.  Sketches of ``merged``
    partitions at a time are joined before the last task joins the rest.
    Without any words nothing is listed.
    """
    tracked = math.ceil(4 / eps)  # the sketch's error is at most 3.5 / its counters
    most = math.ceil(1 / (phi - eps))
    parts = words.groupBy(F.floor(F.spark_partition_id() / merged).alias("part")).agg(
        F.count("word").alias("n"), F.expr(f"approx_top_k_accumulate(word, {tracked})").alias("sketch"))
    return (
        parts.groupBy(F.lit("all")).agg(F.sum("n").alias("n"), F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"))
        .select("n", F.expr(f"inline(approx_top_k_estimate(sketch, {most}))"))
        .where(F.col("count") >= phi * F.col("n"))
        .select(F.col("item").alias("word"), F.col("count").cast("double").alias("estimate"))
    )


def post_length_quantiles(normalized: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day: approximate p50, p90 and p99 of words per post row."""
    lengths = normalized.where(F.col("created_at").isNotNull()).select(
        utc_day(F.col("created_at")).alias("day"),
        word_count_expr(F.col("stems")).alias("length"),
    )
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return lengths.groupBy("day").agg(q.alias("q")).select(
        "day",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def bernoulli_keep(key, p: float, seed: int):
    """True for a pseudo-random share ``p`` of keys, the same for every row of a key."""
    scale = float(1 << 53)
    u = F.xxhash64(F.lit(seed), key).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(scale)
    return u < F.lit(p)


def stratified_post_sample(posts: DataFrame, p: float = 0.01, seed: int = 20260301) -> DataFrame:
    """An independent p-sample of distinct posts, with each post's (earliest) day."""
    kept = posts.where(F.col("created_at").isNotNull() & bernoulli_keep(F.col("post_id"), p, seed))
    return kept.groupBy("post_id").agg(F.min(utc_day(F.col("created_at"))).alias("day"))
