"""Word-row aggregates checked against plain pandas over the same word rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from tagstream.plans import batch


@pytest.fixture(scope="module")
def words(spark, sf01):
    pdf = batch.word_backfill(spark, sf01).toPandas()
    pdf["day"] = pdf["created_at"].dt.date
    return pdf


def _rows(df, cols):
    return sorted(tuple(r) for r in df[cols].itertuples(index=False))


def test_word_day_over_day(spark, sf01, words):
    w = words[words["created_at"].notna()]
    daily = Counter(zip(w["word"], w["is_hashtag"], w["day"]))
    expected = []
    for (word, tag, day), n in daily.items():
        prev = daily.get((word, tag, day - pd.Timedelta(days=1)), 0)
        expected.append((word, tag, day, n, prev, n - prev))
    got = batch.word_day_over_day(spark, sf01).toPandas()
    assert sorted(expected) == _rows(got, ["word", "is_hashtag", "day", "occurrences", "previous", "change"])


def test_tfidf_by_day(spark, sf01, words):
    w = words[words["created_at"].notna() & ~words["is_hashtag"]]
    tf = Counter(zip(w["day"], w["word"]))
    df = Counter(word for (_, word) in tf)
    n_days = len({d for d, _ in tf})
    got = {(r.day, r.word): (r.tf, r.df, r.tfidf) for r in batch.tfidf_by_day(spark, sf01).collect()}
    assert got.keys() == tf.keys()
    for key, n in tf.items():
        g = got[key]
        assert g[0] == n and g[1] == df[key[1]]
        assert math.isclose(g[2], n * math.log(n_days / df[key[1]]), rel_tol=1e-12, abs_tol=1e-12)


def test_word_first_seen(spark, sf01, words):
    w = words[words["created_at"].notna()]
    expected = {}
    for (word, tag), g in w.groupby(["word", "is_hashtag"]):
        first = g["created_at"].min()
        at_first = g[g["created_at"] == first]
        pid = at_first["post_id"].min()
        expected[(word, tag)] = (first, pid, g["day"].nunique())
    got = {(r.word, r.is_hashtag): (pd.Timestamp(r.first_seen), r.first_post_id, r.days_seen)
           for r in batch.word_first_seen(spark, sf01).collect()}
    assert got == expected


def test_hashtag_spikes(spark, sf01, words):
    tags = words[words["is_hashtag"] & words["created_at"].notna()].copy()
    tags["hour"] = tags["created_at"].dt.floor("h")
    counts = tags.groupby(["word", "hour"])["post_id"].nunique()
    expected = set()
    for (tag, hour), n in counts.items():
        base = sum(counts.get((tag, hour - pd.Timedelta(hours=h)), 0) for h in range(1, 25)) / 24.0
        if n >= 20 and n >= 3 * base:
            expected.add((tag, hour, n, round(base, 9)))
    got = {(r.hashtag, pd.Timestamp(r.hour), r["count"], round(r.baseline, 9))
           for r in batch.hashtag_spikes(spark, sf01).collect()}
    assert got == expected


def test_cooccurrence_and_collocations(spark, sf01, words):
    tags = words[words["is_hashtag"]]
    per_post_tags = tags.groupby("post_id")["word"].apply(lambda s: sorted(set(s)))
    names = tags.groupby("post_id")["screen_name"].apply(lambda s: set(s.dropna()))
    posts, authors = Counter(), defaultdict(set)
    for pid, ts in per_post_tags.items():
        for a, b in itertools.combinations(ts, 2):
            posts[(a, b)] += 1
            authors[(a, b)] |= names[pid]
    got = {(r.tag_a, r.tag_b): (r.posts, r.authors) for r in batch.hashtag_cooccurrence(spark, sf01).collect()}
    assert got == {k: (v, len(authors[k])) for k, v in posts.items()}

    plain = words[~words["is_hashtag"]]
    sets = plain.groupby("post_id")["word"].apply(lambda s: sorted(set(s)))
    pair_posts = Counter(p for ws in sets for p in itertools.combinations(ws, 2))
    got = {(r.word_a, r.word_b): r.posts for r in batch.word_cooccurrence(spark, sf01).collect()}
    assert got == {k: v for k, v in pair_posts.items() if v >= 2}

    normalized = batch.normalize_posts(spark, sf01).toPandas()
    bigrams = Counter()
    for stems in normalized["stems"]:
        kept = [w for w in (x.replace("#", "") if x.startswith("#") else x for x in stems)
                if w and not w.startswith("http")]
        bigrams.update(zip(kept, kept[1:]))
    got_bi = {(r.first, r.second): r.occurrences for r in batch.bigram_counts(spark, sf01).collect()}
    assert got_bi == dict(bigrams)
    n = sum(got_bi.values())
    left, right = Counter(), Counter()
    for (a, b), c in got_bi.items():
        left[a] += c
        right[b] += c
    pmi = {(r.first, r.second): r.pmi for r in batch.collocations_pmi(spark, sf01).collect()}
    expected = {k: math.log(c * n / (left[k[0]] * right[k[1]])) for k, c in got_bi.items() if c >= 5}
    assert pmi.keys() == expected.keys()
    assert all(math.isclose(pmi[k], expected[k], rel_tol=1e-9, abs_tol=1e-12) for k in pmi)


def test_quantiles_and_sample(spark, sf01, words):
    normalized = batch.normalize_posts(spark, sf01).toPandas()
    normalized = normalized[normalized["created_at"].notna()]

    def length(stems):
        kept = [s.replace("#", "") if s.startswith("#") else s for s in stems]
        return sum(1 for w in kept if w and not w.startswith("http"))

    normalized["length"] = normalized["stems"].apply(length)
    normalized["day"] = normalized["created_at"].dt.date
    got = {r.day: (r.p50, r.p90, r.p99) for r in batch.post_length_quantiles(spark, sf01).collect()}
    for day, g in normalized.groupby("day"):
        lengths = np.sort(g["length"].to_numpy())
        for q, v in zip((0.5, 0.9, 0.99), got[day]):
            assert (lengths <= v).mean() >= q - 0.01
            assert (lengths < v).mean() <= q + 0.01

    matched = batch.track_filter(spark, sf01).toPandas()
    matched = matched[matched["created_at"].notna()]
    days = matched.groupby("post_id")["created_at"].min().dt.date
    sample = batch.stratified_post_sample(spark, sf01).toPandas()
    assert sample["post_id"].is_unique and set(sample["post_id"]) <= set(days.index)
    per_day = sample.groupby("day").size()
    for day, n in days.value_counts().items():
        k = per_day.get(day, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 2


def test_vocabulary_reports(spark, sf01):
    vocab = batch.stem_vocabulary(spark, sf01).toPandas()
    forms = vocab.groupby("stem")["token"].apply(sorted)
    occ = vocab.groupby("stem")["occurrences"].sum()
    expected = {s: (len(f), f, occ[s]) for s, f in forms.items() if len(f) >= 2}
    got = {r.stem: (r.n_forms, list(r.forms), r.occurrences) for r in batch.stem_collision_report(spark, sf01).collect()}
    assert got == expected
    normalized = batch.normalize_posts(spark, sf01).toPandas()
    originals = normalized[(normalized["kind"] == "isTweet") & (normalized["stems"].apply(len) > 0)].copy()
    originals["body"] = originals["stems"].apply(" ".join)
    g = originals.groupby("body")
    expected = {b: (grp["post_id"].nunique(), grp["screen_name"].nunique()) for b, grp in g
                if grp["post_id"].nunique() >= 3}
    got = {r.body: (r.posts, r.authors) for r in batch.copy_campaigns(spark, sf01).collect()}
    assert got == expected


def test_no_task_groups_the_words_of_a_whole_large_file(spark, tmp_dir, monkeypatch):
    from pyspark.sql import functions as F

    from tagstream.plans import feed
    from tagstream.sources.tables import RAW_POST_SCHEMA

    at = dt.datetime(2026, 3, 1)
    rows = [(i, "Sun Mar 01 00:00:00 +0000 2026", f"#harborvote ship{i % 7}", (1, "ann"), None, "en", at) for i in range(4000)]
    spark.createDataFrame(rows, RAW_POST_SCHEMA).coalesce(1).write.parquet(f"{tmp_dir}/raw_posts.parquet")
    spark.createDataFrame([("default", 1, "the")], "list_name string, line_no int, word string").write.parquet(
        f"{tmp_dir}/stop_words.parquet")
    spark.createDataFrame([(1, "harbor", "#harborvote", at, None)], "term_id int, track string, term string, "
                          "added_at timestamp, removed_at timestamp").write.parquet(f"{tmp_dir}/tracked_terms.parquet")
    monkeypatch.setattr(feed, "POSTS_A_TASK", 100)
    words = feed.Feed(spark, tmp_dir, stop_list="default").words_to_group()
    tasks = words.groupBy(F.spark_partition_id()).agg(F.count_distinct("post_id").alias("posts")).collect()
    assert sum(r.posts for r in tasks) == 4000 and max(r.posts for r in tasks) <= 200
