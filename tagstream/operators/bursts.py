"""Periods in which a word was used far more than usual."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.functions.text import utc_day

RESULT = "word string, first_day date, last_day date, posts bigint, strength double"


def burst_days(used: np.ndarray, posts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The burst days of many words at once, and what each day saves by being one.

    ``used[word, day]`` counts posts with the word and ``posts[day]`` all posts.
    A word's usual share of posts doubles in a burst; the days' states are
    those under which the counts are likeliest, at a price of ln(days) for each
    burst that begins.  Ties have the fewest burst days.
    """
    usual = used.sum(axis=1, keepdims=True) / posts.sum()
    can = usual[:, 0] * 2 < 1
    share = np.where(can[:, None], usual, 0.25)
    others = posts - used
    saved = used * math.log(2) + others * (np.log1p(-2 * share) - np.log1p(-share))
    begins = math.log(len(posts))
    # Cost and number of burst days of the best history that ends quiet or in a burst, against all quiet.
    quiet, burst = np.zeros((2, len(used))), np.full((2, len(used)), np.inf)
    stayed, ended = np.zeros((2, *used.shape), bool)
    better = lambda x, y: (x[0] < y[0] - 1e-9) | ((np.abs(x[0] - y[0]) <= 1e-9) & (x[1] < y[1]))
    for day in range(len(posts)):
        start = quiet + np.array([[begins], [0.0]])
        with np.errstate(invalid="ignore"):
            stayed[:, day], ended[:, day] = better(burst, start), better(burst, quiet)
        new_burst = np.where(stayed[:, day], burst, start) + np.stack([-saved[:, day], np.ones(len(used))])
        quiet, burst = np.where(ended[:, day], burst, quiet), new_burst
    state, found = better(burst, quiet), np.zeros(used.shape, bool)
    for day in range(len(posts) - 1, -1, -1):
        found[:, day] = state
        state = np.where(state, stayed[:, day], ended[:, day])
    return found & can[:, None], saved


def word_bursts(words: DataFrame) -> DataFrame:
    """``word, first_day, last_day, posts, strength`` of every burst in ``words(post_id, created_at, word, is_hashtag)``.

    Counts are distinct posts per UTC day; days without any post count too.
    Only one number per day reaches the driver.  Words without a time are left out.
    """
    used = words.where(~F.col("is_hashtag") & F.col("created_at").isNotNull()).select(
        "word", "post_id", utc_day(F.col("created_at")).alias("day"))
    posts = {r.day: r.posts for r in used.groupBy("day").agg(F.count_distinct("post_id").alias("posts")).collect()}
    if not posts:
        return words.sparkSession.createDataFrame([], RESULT)
    days = pd.date_range(min(posts), max(posts)).date
    daily = np.array([posts.get(day, 0) for day in days], float)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = np.zeros((len(batch), len(days)))
            for row, found in enumerate(batch["days"]):
                for entry in found:
                    counts[row, entry["day"]] = entry["posts"]
            burst, saved = burst_days(counts, daily)
            edges = np.diff(burst.astype(np.int8), axis=1, prepend=0, append=0)
            row, first = np.nonzero(edges == 1)
            last = np.nonzero(edges == -1)[1]
            yield pd.DataFrame({
                "word": batch["word"].to_numpy()[row], "first_day": days[first], "last_day": days[last - 1],
                "posts": [int(counts[r, a:b].sum()) for r, a, b in zip(row, first, last)],
                "strength": [float(saved[r, a:b].sum()) for r, a, b in zip(row, first, last)]})

    per_day = used.groupBy("word", F.datediff("day", F.lit(days[0])).alias("day")).agg(
        F.count_distinct("post_id").alias("posts"))
    return per_day.groupBy("word").agg(F.collect_list(F.struct("day", "posts")).alias("days")).mapInPandas(find, RESULT)
