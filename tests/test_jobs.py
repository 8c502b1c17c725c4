"""Job-level checks: plan shape, laws, and brute-force versions of the harder queries."""

from __future__ import annotations

import collections
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagstream.functions.porter import _STAGES
from tagstream.plans import batch
from tagstream.sources.stoplist import UnknownStopList


def test_word_plan_is_one_narrow_jvm_stage(spark, sf001):
    words = batch.word_backfill(spark, sf001)
    plan = words._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    optimized = words._jdf.queryExecution().optimizedPlan().toString()
    # One copy of the stemmer: one transform per stemming stage feeds a single explode.
    assert optimized.count("transform(") == len(_STAGES)
    assert optimized.count("posexplode") == 1
    assert "Exchange hashpartitioning" not in plan
    scan = words.select("word")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in scan and "lang" not in scan.split("ReadSchema")[1].split("\n")[0]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_word_laws(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    words = batch.word_backfill(spark, tables_dir)
    n = words.count()
    counts = batch.word_counts(spark, tables_dir)
    assert counts.agg(F.sum("occurrences")).first()[0] == n
    bad = words.where(
        (F.col("word") == "") | F.col("word").startswith("http")
        | (F.col("is_hashtag") & F.col("word").contains("#"))
    )
    assert bad.count() == 0
    matched_ids = batch.track_filter(spark, tables_dir).select("post_id").distinct()
    assert words.select("post_id").distinct().join(matched_ids, "post_id", "left_anti").count() == 0


def test_unknown_stop_list_fails(spark, sf001):
    with pytest.raises(UnknownStopList):
        batch.stop_list_load(spark, sf001, "no-such-list").collect()


def test_hashtag_rank_is_the_fixed_point(spark, sf001):
    ranks = {r.hashtag: r.rank for r in batch.hashtag_graph_rank(spark, sf001).collect()}
    pairs = batch.hashtag_cooccurrence(spark, sf001).collect()
    nodes = sorted(ranks)
    idx = {t: i for i, t in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for p in pairs:
        w[idx[p.tag_a], idx[p.tag_b]] = w[idx[p.tag_b], idx[p.tag_a]] = p.posts
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = 0.15 / n + 0.85 * (w / w.sum(axis=0)) @ r
    for t, i in idx.items():
        assert math.isclose(ranks[t], r[i], rel_tol=1e-6)


def test_hashtag_clusters_match_union_find(spark, sf001):
    got = {r.hashtag: (r.cluster, r.size) for r in batch.hashtag_clusters(spark, sf001).collect()}
    tags = {r.word for r in batch.word_backfill(spark, sf001).where("is_hashtag").select("word").distinct().collect()}
    parent = {t: t for t in tags}

    def find(t):
        while parent[t] != t:
            t = parent[t]
        return t

    for p in batch.hashtag_cooccurrence(spark, sf001).collect():
        a, b = find(p.tag_a), find(p.tag_b)
        parent[max(a, b)] = min(a, b)
    members = collections.defaultdict(list)
    for t in tags:
        members[find(t)].append(t)
    expected = {t: (min(ms), len(ms)) for ms in members.values() for t in ms}
    assert got == expected


def test_sketches_within_bounds(spark, sf01):
    words = batch.word_backfill(spark, sf01).cache()
    n = words.count()
    exact = {r.word: r.c for r in words.groupBy("word").agg(F.count(F.lit(1)).alias("c")).collect()}
    top = {r.word: r.estimate for r in batch.approx_top_words(spark, sf01).collect()}
    for word, c in exact.items():
        if c >= 0.005 * n:
            assert word in top
    for word, est in top.items():
        assert exact[word] >= 0.004 * n
        assert abs(est - exact[word]) <= 0.0005 * n
    tags = words.where("is_hashtag").select("post_id", F.col("word").alias("h")).distinct()
    plain = words.where(~F.col("is_hashtag")).select("post_id", "word").distinct()
    truth = {r.h: r.c for r in tags.join(plain, "post_id").groupBy("h").agg(F.count_distinct("word").alias("c")).collect()}
    for r in batch.approx_distinct_words_per_hashtag(spark, sf01).collect():
        assert abs(r.words - truth.get(r.hashtag, 0)) <= 0.05 * truth.get(r.hashtag, 0) + 1e-9


def test_burst_rate_matches_brute_force(spark, sf001):
    posts = batch.posts_flatten(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/raw_posts.parquet").select("id", F.col("user.id").alias("uid"))
    rows = (posts.where(F.col("created_at").isNotNull())
            .join(raw.dropDuplicates(["id"]), posts.post_id == raw.id)
            .select("uid", "post_id", F.unix_seconds("created_at").alias("t")).distinct().collect())
    per_user = collections.defaultdict(list)
    for r in rows:
        per_user[r.uid].append(r.t)
    got = {r.user_id: (r.burst, r.burst_start.timestamp(), r.total) for r in batch.author_burst_rate(spark, sf001).collect()}
    for uid, ts in per_user.items():
        ts.sort()
        best, start = 0, None
        for t in ts:
            c = sum(1 for u in ts if t <= u < t + 60)
            if c > best:
                best, start = c, t
        assert got[uid] == (best, float(start), len(ts))


def test_hashtag_affinity_stems_posts_once(spark, sf001):
    plan = batch.author_hashtag_affinity(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "transform(" not in plan


def test_author_hashtag_affinity_matches_brute_force(spark, sf001):
    posts = batch.track_filter(spark, sf001).select("post_id", "screen_name").distinct().collect()
    words = batch.word_backfill(spark, sf001).where("is_hashtag").select("post_id", "screen_name", "word").distinct().collect()
    author_posts = collections.defaultdict(set)
    for r in posts:
        author_posts[r.screen_name].add(r.post_id)
    total = len({r.post_id for r in posts})
    pair_posts, tag_posts = collections.defaultdict(set), collections.defaultdict(set)
    for r in words:
        pair_posts[(r.screen_name, r.word)].add(r.post_id)
        tag_posts[r.word].add(r.post_id)
    expected = {}
    for (a, h), ids in pair_posts.items():
        if len(ids) >= 3:
            share = len(ids) / len(author_posts[a])
            expected[(a, h)] = share / (len(tag_posts[h]) / total)
    got = {(r.screen_name, r.hashtag): r.lift for r in batch.author_hashtag_affinity(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    assert all(math.isclose(got[k], expected[k], rel_tol=1e-12) for k in got)


def test_stop_list_file_and_spark_default(spark, tmp_dir):
    import os

    from pyspark.errors import AnalysisException

    from tagstream.sources.stoplist import read_stop_list_file, spark_english_stop_words, stop_word_set

    path = os.path.join(tmp_dir, "stops.txt")
    # A made-up stop-list file with untrimmed, upper-case, empty and repeated lines.
    with open(path, "w") as fh:
        fh.write("the\n The\n\nAND\nthe\n")
    rows = [(r.line_no, r.word) for r in read_stop_list_file(spark, path).orderBy("line_no").collect()]
    assert rows == [(1, "the"), (2, " The"), (3, ""), (4, "AND"), (5, "the")]
    assert stop_word_set(read_stop_list_file(spark, path), "file") == ["", " The", "AND", "the"]
    with pytest.raises(AnalysisException):
        read_stop_list_file(spark, os.path.join(tmp_dir, "missing.txt")).collect()
    english = spark_english_stop_words()
    assert len(english) == 127 and english[0] == "i" and "the" in english
    assert not {"would", "could", "cannot", "ought"} & set(english)


def test_repost_rank_is_the_fixed_point(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_posts.parquet").where("retweeted_status.user.id is not null")
    edges = collections.defaultdict(set)
    for r in raw.select(F.col("user.id").alias("a"), F.col("retweeted_status.user.id").alias("b"), "id").collect():
        edges[(r.a, r.b)].add(r.id)
    nodes = sorted({n for e in edges for n in e})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (a, b), ids in edges.items():
        w[idx[b], idx[a]] = len(ids)
    out = w.sum(axis=0)
    dangling = out == 0
    p = np.divide(w, out, out=np.zeros_like(w), where=out > 0)
    r = np.full(n, 1.0 / n)
    for _ in range(3000):
        r = 0.15 / n + 0.85 * (p @ r + r[dangling].sum() / n)
    got = {row.user_id: row.rank for row in batch.repost_author_rank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for v, i in idx.items():
        assert math.isclose(got[v], r[i], rel_tol=1e-6)


@pytest.mark.parametrize("name", ["hourly_post_volume", "daily_active_authors", "format_record",
                                  "hashtag_spikes", "word_first_seen", "post_length_quantiles"])
def test_results_do_not_depend_on_session_time_zone(spark, sf001, name):
    def rows():
        return sorted(map(tuple, getattr(batch, name)(spark, sf001).collect()), key=repr)

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = rows()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        elsewhere = rows()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert in_utc == elsewhere
