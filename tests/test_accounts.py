"""Account relations, erasure, links, hashtag suggestions and search, against brute-force versions."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from tagstream.functions.text import normalize_text_tokens, parse_post_time
from tagstream.operators.merge import read_words_table
from tagstream.plans import batch

BOTH = pytest.mark.parametrize("which", ["sf001", "odd_dir"])


def lower(name):
    return re.sub("[A-Z]", lambda m: m[0].lower(), name)


def raw_rows(spark, folder):
    return spark.read.parquet(f"{folder}/raw_posts.parquet").withColumn(
        "at", F.unix_micros("received_at")).collect()


@BOTH
def test_mention_network(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = raw_rows(spark, folder)
    seen = {}
    for r in rows:
        for user in (r.user, r.retweeted_status and r.retweeted_status.user):
            if user and user.id is not None and user.screen_name is not None:
                name, key = lower(user.screen_name), (r["at"], -user.id)
                seen[name] = max(seen.get(name, key), key)
    expected = collections.defaultdict(set)
    for r in rows:
        if r.retweeted_status is None and r.text is not None and r.user.id is not None:
            for name in re.findall(r"(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)", r.text):
                if lower(name) in seen:
                    expected[r.user.id, -seen[lower(name)][1]].add(r.id)
    got = {(r.source_id, r.target_id): r.posts for r in batch.mention_network(spark, folder).collect()}
    assert got == {pair: len(ids) for pair, ids in expected.items()}


@BOTH
def test_coordinated_reposters(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = spark.read.parquet(f"{folder}/raw_posts.parquet").select(
        "user", F.col("retweeted_status.id").alias("original"), parse_post_time(F.col("created_at")).alias("created_at"))
    times = collections.defaultdict(set)
    for r in rows.select("user.id", "original", F.unix_seconds("created_at").alias("at")).dropna().distinct().collect():
        times[r.original].add((r.id, r["at"]))
    shared = collections.defaultdict(set)
    for original, found in times.items():
        for (a, s), (b, t) in itertools.combinations(sorted(found), 2):
            if a != b and abs(s - t) <= 60:
                shared[a, b].add(original)
    got = {(r.user_a, r.user_b): r.originals for r in batch.coordinated_reposters(spark, folder).collect()}
    assert got == {pair: len(x) for pair, x in shared.items() if len(x) >= 2}


@BOTH
def test_shared_links(spark, request, which):
    folder = request.getfixturevalue(which)
    posts, authors, first = (collections.defaultdict(set) for _ in range(3))
    for r in batch.track_filter(spark, folder).collect():
        for link in re.findall(r"(?i)https?://[^ \t\n\x0b\f\r]*", r.effective_text):
            scheme, rest = link.rstrip(".,;:!?)").split("://", 1)
            host = re.match("[^/?#]*", rest)[0]
            if host:
                key = f"{scheme.lower()}://{host.lower()}{rest[len(host):]}", host.lower()
                posts[key].add(r.post_id)
                authors[key].add(r.screen_name)
                first[key].add(r.created_at)
    got = {(r.link, r.host): (r.posts, r.authors, r.first_at) for r in batch.shared_links(spark, folder).collect()}
    assert got == {k: (len(posts[k]), len(authors[k] - {None}), min(first[k] - {None}, default=None)) for k in posts}


@BOTH
def test_track_expansion(spark, request, which):
    import regex

    folder = request.getfixturevalue(which)
    matched = {r.post_id for r in batch.track_filter(spark, folder).select("post_id").collect()}
    everyone, tags = set(), collections.defaultdict(set)
    for r in batch.posts_flatten(spark, folder).select("post_id", "effective_text").collect():
        everyone.add(r.post_id)
        for tag in regex.findall(r"(?<![\p{L}\p{Nd}_])#[\p{L}\p{M}\p{Nd}_]+", r.effective_text or ""):
            tags[tag.lower()].add(r.post_id)
    own = {r.term.strip().lower() for r in spark.read.parquet(f"{folder}/tracked_terms.parquet")
           .where("track = 'harbor'").collect()}
    expected = {t: (len(ids), len(ids & matched)) for t, ids in tags.items()
                if t not in own and ids & matched and ids - matched}
    got = {r.hashtag: r for r in batch.track_expansion(spark, folder).collect()}
    assert {t: (r.posts, r.matched) for t, r in got.items()} == expected
    for r in got.values():
        assert r.new_posts == r.posts - r.matched
        assert math.isclose(r.lift, r.matched / r.posts / (len(matched) / len(everyone)))


@BOTH
def test_post_search(spark, request, which):
    from tagstream.plans.feed import Feed

    folder = request.getfixturevalue(which)
    stops = Feed(spark, folder).stops
    first = {}
    for r in raw_rows(spark, folder):
        key = r["at"], r.text is None, r.text or "", r.retweeted_status is not None and r.retweeted_status.text is not None
        first[r.id] = min(first.get(r.id, key), key)
    texts = spark.createDataFrame([(i, None if k[1] else k[2]) for i, k in first.items() if not k[3]], "id long, t string")
    stems = {r.id: r.s for r in texts.select("id", normalize_text_tokens(F.col("t"), stops).alias("s")).collect()}
    queries = {r.term_id: set(r.s) for r in spark.read.parquet(f"{folder}/tracked_terms.parquet").select(
        "term_id", normalize_text_tokens(F.col("term"), stops).alias("s")).collect()}
    n, mean = len(stems), sum(map(len, stems.values())) / len(stems)
    holding = collections.Counter(s for x in stems.values() for s in set(x))
    expected = {}
    for term_id, wanted in queries.items():
        scores = []
        for post_id, own in stems.items():
            if wanted & set(own):
                scores.append((-round(sum(
                    math.log(1 + (n - holding[s] + 0.5) / (holding[s] + 0.5)) * 2.2 * own.count(s)
                    / (own.count(s) + 1.2 * (0.25 + 0.75 * len(own) / mean)) for s in wanted & set(own)), 6), post_id))
        for rank, (score, post_id) in enumerate(sorted(scores)[:10], 1):
            expected[term_id, rank] = post_id, -score
    got = {(r.term_id, r.rank): (r.post_id, r.score) for r in batch.post_search(spark, folder).collect()}
    assert got.keys() == expected.keys() and len(got) > 10
    assert all(got[k][0] == expected[k][0] and math.isclose(got[k][1], expected[k][1], abs_tol=2e-6) for k in got)
