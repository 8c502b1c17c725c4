"""Daily digests and word bursts against plain Python versions."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagstream.operators import bursts, digest
from tagstream.plans import batch


def best_states(used, posts):
    """The cheapest of all sequences of days, by trying every one."""
    usual = used.sum() / posts.sum()
    price = lambda r, d, p: -(r * math.log(p) + (d - r) * math.log(1 - p))
    options = []
    for states in itertools.product((0, 1), repeat=len(posts)):
        cost = sum(price(r, d, usual * (1 + s)) for r, d, s in zip(used, posts, states))
        cost += math.log(len(posts)) * sum(s and not before for before, s in zip((0, *states), states))
        options.append((round(cost, 8), sum(states), states))
    return min(options)[2]


def test_burst_states_equal_trying_all(spark):
    draw = np.random.default_rng(1)
    posts = draw.integers(0, 60, 9)
    used = np.minimum(draw.poisson(3, (40, 9)) * draw.choice([0, 1, 6], (40, 9), p=[0.3, 0.5, 0.2]), posts)
    used = used[(used.sum(axis=1) > 0) & (used.sum(axis=1) * 2 < posts.sum())]
    found, _ = bursts.burst_days(used.astype(float), posts.astype(float))
    assert found.any() and [tuple(map(int, row)) for row in found] == [best_states(row, posts) for row in used]


def test_planted_burst(spark):
    # Made-up words: "flood" is in every tenth post, and in most posts from the 5th to the 7th day.
    rows, start = [], dt.datetime(2026, 3, 1, 12)
    for post in range(2000):
        day = post // 100
        words = ["common"] + ["flood"] * (post % 10 == 0 or (4 <= day <= 6 and post % 5 > 0))
        rows += [(post, start + dt.timedelta(days=day), w, False) for w in words * 2]
    rows.append((1, None, "flood", False))
    frame = spark.createDataFrame(rows, "post_id long, created_at timestamp, word string, is_hashtag boolean")
    burst, = bursts.word_bursts(frame).collect()
    assert (burst.word, burst.first_day, burst.last_day) == ("flood", dt.date(2026, 3, 5), dt.date(2026, 3, 7))
    assert burst.posts == sum(r[2] == "flood" and r[1] is not None and 5 <= r[1].day <= 7 for r in rows) / 2
    assert burst.strength > math.log(20)
    assert bursts.word_bursts(frame.limit(0)).count() == 0


def greedy(posts, k):
    """``(day, rank, post_id, gain)`` by scoring every post again each time."""
    days, chosen = collections.defaultdict(dict), []
    users = collections.defaultdict(set)
    for post_id, name, at, stems in posts:
        if at is not None:
            days[at.date()][post_id] = set(stems)
            for stem in stems:
                users[at.date(), stem].add(name)
    for day, own in days.items():
        covered = set()
        for rank in range(1, k + 1):
            scores = [(-sum(len(users[day, w] - {None}) for w in words - covered), post_id) for post_id, words in own.items()
                      if words and len(words) <= 60 and 2 * len(words - covered) > len(words)]
            if not scores:
                break
            score, post_id = min(scores)
            covered |= own[post_id]
            chosen.append((day, rank, post_id, -score))
    return sorted(chosen)


def test_digest_equals_scoring_all_posts_again(spark, monkeypatch):
    monkeypatch.setattr(digest, "PROBED", 3)
    draw = np.random.default_rng(7)
    posts = [(i, f"u{i % 17}" if i % 19 else None, dt.datetime(2026, 3, 1 + i % 4, 5) if i % 23 else None,
              [f"w{int(x)}" for x in draw.zipf(1.4, draw.integers(0, 12)) if x < 200]) for i in range(400)]
    posts += [(1000 + i, f"bot{i}", dt.datetime(2026, 3, 9), ["same", "old", "text"]) for i in range(9)]
    frame = spark.createDataFrame(posts, "post_id long, screen_name string, created_at timestamp, stems array<string>")
    assert sorted(tuple(r) for r in digest.daily_digest(frame, 4).collect()) == greedy(posts, 4)
    assert digest.daily_digest(frame.limit(0), 2).count() == 0


def test_digest_covers_more_than_the_most_reposted_posts(spark, sf01):
    rows = batch.daily_digest(spark, sf01).collect()
    per_day = collections.Counter(r.day for r in rows)
    assert len(per_day) >= 28 and max(per_day.values()) == 5
    words = lambda ids: (batch.word_backfill(spark, sf01).join(ids, "post_id").groupBy(F.to_date("created_at").alias("day"))
                         .agg(F.count_distinct("word").alias("words")).agg(F.sum("words")).first()[0])
    frame = spark.createDataFrame([(r.post_id, r.day) for r in rows], "post_id long, day date")
    reposts = batch.repost_cascades(spark, sf01)
    column = next(c for c in reposts.columns if c.startswith("original") and c.endswith("id"))
    originals = batch.word_backfill(spark, sf01).where("kind = 'isTweet'").select("post_id", F.to_date("created_at").alias("day")).distinct()
    ranked = originals.join(reposts.select(F.col(column).alias("post_id"), "reposts"), "post_id").selectExpr(
        "post_id", "row_number() over (partition by day order by reposts desc, post_id) as place").where("place <= 5")
    assert words(frame.select("post_id")) > words(ranked.select("post_id"))
