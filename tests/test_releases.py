"""Archive, research release, hashtag words, track contrast and outreach, against brute-force versions."""

from __future__ import annotations

import collections
import hashlib
import hmac
import math
import re

import pytest
from pyspark.sql import functions as F

from tagstream.functions.text import parse_post_time
from tagstream.operators.hashtags import split_piece
from tagstream.operators.words import post_words
from tagstream.plans import batch
from tagstream.plans.feed import Feed

BOTH = pytest.mark.parametrize("which", ["sf001", "odd_dir"])


@BOTH
def test_archive_has_every_post_once_and_complete(spark, request, which):
    folder = request.getfixturevalue(which)
    original = F.col("retweeted_status")
    raw = spark.read.parquet(f"{folder}/raw_posts.parquet").select(
        "id", "user", "text", "retweeted_status", F.unix_micros("received_at").alias("at"),
        parse_post_time(F.col("created_at")).alias("made"), parse_post_time(original["created_at"]).alias("original_made")).collect()
    seen = collections.defaultdict(lambda: ([], [], []))
    for r in raw:
        again, user = r.retweeted_status, r.user
        seen[r.id][0].append((-r["at"], user.id, user.screen_name, r.made, r.text, again and again.text))
        if again and again.id is not None:
            seen[again.id][2].append((-r["at"], again.user and again.user.id, again.user and again.user.screen_name,
                                      r.original_made, again.text, None))
    lines = batch.landed_post_ingest(spark, folder).collect()
    for place, r in enumerate(sorted(lines, key=lambda r: (r.file_name, r.line_no), reverse=True)):
        seen[r.post_id][1].append((place, None, r.screen_name, r.created_at, r.text, r.reposted_text))
    expected = set()
    for post, ways in seen.items():
        values = [next((min((row[0], row[i]) for row in way if row[i] is not None)[1]
                        for way in ways if any(row[i] is not None for row in way)), None) for i in range(1, 6)]
        expected.add((post, *values, next(name for name, way in zip(("delivered", "landed", "reposted"), ways) if way)))
    got = list(map(tuple, batch.post_archive(spark, folder).collect()))
    assert len(got) == len(expected) and set(got) == expected


def test_archive_is_written_with_its_quarantine(spark, sf001, tmp_dir):
    batch.write_post_archive(spark, sf001, f"{tmp_dir}/posts", f"{tmp_dir}/rejected")
    assert spark.read.parquet(f"{tmp_dir}/posts").count() == batch.post_archive(spark, sf001).count()
    lines = spark.read.parquet(f"{sf001}/landed_lines.parquet").count()
    assert spark.read.parquet(f"{tmp_dir}/rejected").count() == lines - batch.landed_post_ingest(spark, sf001).count() > 0


@BOTH
def test_release_codes_ids_and_drops_rare_words(spark, request, which):
    folder = request.getfixturevalue(which)
    secret = b"made up for this test"
    feed = Feed(spark, folder)
    cut = F.udf(lambda text: re.sub(r"(?<![A-Za-z0-9_])@[A-Za-z0-9_]+", "", text))
    posts = feed.matched(keep=("user",)).select("*", "user.id").withColumn("effective_text", cut("effective_text"))
    words = [r for r in post_words(posts, feed.stops, ("id",)).collect() if r.id is not None]
    users = collections.defaultdict(set)
    for r in words:
        users[r.word, r.is_hashtag].add(r.id)

    def code(purpose, value):
        return hmac.new(secret, f"{purpose}:{value}".encode(), hashlib.sha256).hexdigest()

    for least in (2, 5):
        expected = {(code("author", r.id), code("post", r.post_id), r.created_at and r.created_at.date(), r.kind, r.pos,
                     r.word, r.is_hashtag) for r in words if len(users[r.word, r.is_hashtag]) >= least}
        got = list(map(tuple, batch.research_release(spark, folder, secret=secret, min_authors=least).collect()))
        assert len(got) == len(expected) and set(got) == expected


def test_split_piece_takes_the_likeliest_reading():
    spans = {(0, 5): 2, (5, 11): 3, (0, 11): 1, (0, 2): 4}
    assert split_piece("nightmarket", spans, 5) == ["night", "market"]
    assert split_piece("nightmarket", spans, 7) == ["nightmarket"]
    assert split_piece("nightmarket", spans, 6) == ["nightmarket"]  # 1/6 either way: fewer words
    assert split_piece("abc", {(0, 1): 1, (1, 3): 1, (0, 2): 1, (2, 3): 1}, 9) == ["ab", "c"]
    assert split_piece("abc", {(0, 1): 1}, 9) == ["abc"]


@BOTH
def test_hashtag_words(spark, request, which):
    folder = request.getfixturevalue(which)
    counts = collections.Counter(t for r in batch.tokenize_text(spark, folder).collect() for t in r.tokens)
    known = {t: n for t, n in counts.items() if "#" not in t}
    total = sum(known.values())
    tags = {t.replace("#", "") for t in counts if t.startswith("#")}

    def readings(piece):
        if not piece:
            yield ()
        for end in range(1, len(piece) + 1):
            if piece[:end] in known:
                yield from ((piece[:end], *rest) for rest in readings(piece[end:]))

    def read(piece):
        exact = lambda words: math.prod(known[w] for w in words) * total ** (len(piece) - len(words))
        return max(readings(piece), key=lambda w: (exact(w), -len(w), [len(x) for x in w]), default=(piece,))

    expected = {tag: [w for piece in tag.split("_") if piece for w in read(piece)]
                for tag in tags if tag and not tag.startswith("http")}
    rows = batch.hashtag_words(spark, folder).collect()
    assert len(rows) == len(expected) and {r.hashtag: r.words for r in rows} == expected


@BOTH
def test_track_contrast(spark, request, which):
    folder = request.getfixturevalue(which)
    feed = Feed(spark, folder)
    words = collections.defaultdict(set)
    for r in post_words(feed.posts(), feed.stops).where("not is_hashtag").select("post_id", "word").collect():
        words[r.word].add(r.post_id)
    expected = {}
    for track in {t.track for t in feed.all_terms}:
        members = {r.post_id for r in batch.track_filter(spark, folder, track).select("post_id").collect()}
        count = {w: (len(ids & members), len(ids - members)) for w, ids in words.items()}
        inside, outside = (sum(c[i] for c in count.values()) for i in (0, 1))
        for w, (a, b) in count.items():
            s, every = a + b, inside + outside
            expected[track, w] = a, b, (math.log((a + s) / (inside + every - a - s)) - math.log(
                (b + s) / (outside + every - b - s))) / math.sqrt(1 / (a + s) + 1 / (b + s))
    rows = batch.track_contrast(spark, folder).collect()
    assert len(rows) == len(expected)
    for r in rows:
        a, b, score = expected[r.track, r.word]
        assert (r.posts, r.other_posts) == (a, b) and math.isclose(r.score, score, rel_tol=1e-9, abs_tol=1e-9)


@BOTH
def test_outreach_accounts(spark, request, which):
    folder = request.getfixturevalue(which)
    reach = collections.defaultdict(set)
    for r in spark.read.parquet(f"{folder}/raw_posts.parquet").collect():
        author = r.retweeted_status and r.retweeted_status.user and r.retweeted_status.user.id
        if author is not None and r.user.id is not None and author != r.user.id:
            reach[author].add(r.user.id)
    expected, reached = [], set()
    for rank in range(1, 8):
        best = max(reach, key=lambda a: (len(reach[a] - reached), -a), default=None)
        if best is None or not reach[best] - reached:
            break
        expected.append((rank, best, len(reach[best]), len(reach[best] - reached)))
        reached |= reach[best]
    assert sorted(map(tuple, batch.outreach_accounts(spark, folder, 7).collect())) == expected
