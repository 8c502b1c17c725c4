"""Cases at the edges of the rules: large counts, many terms, late and changed deliveries, long chains."""

from __future__ import annotations

import datetime as dt
import posixpath

import pytest
from pyspark.sql import functions as F

from tagstream.operators import graph, merge
from tagstream.operators.words import compat_line_words
from tagstream.sources.tables import RAW_POST_SCHEMA
from tagstream.sources.terms import Term, matches_terms

TERMS = [Term(1, "t", "#spark", "#spark", None, None)]


def test_body_of_one_newline_is_one_empty_word(spark):
    df = spark.createDataFrame([("\n",), ("",)], "text string")
    assert [r[0] for r in df.select(compat_line_words(F.col("text"), ["the"])).collect()] == [[""], []]


def test_ten_thousand_terms(spark):
    terms = [f"#tag{i}" for i in range(10_000)]
    df = spark.createDataFrame([("see #tag9999!",), ("see #tag10000",), (None,)], "text string")
    assert [r[0] for r in df.select(matches_terms(F.col("text"), terms)).collect()] == [True, False, None]


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 1500).select((F.col("id") * 7919 % 1500).alias("a"), ((F.col("id") - 1) * 7919 % 1500).alias("b"))
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b"))
    assert graph.connected_components(nodes, edges).select("component").distinct().collect() == [(0,)]


def test_merge_keeps_only_the_newest_delivery(spark, tmp_dir):
    table = posixpath.join(tmp_dir, "words")
    t0 = dt.datetime(2026, 3, 1, 12)

    def batch(text, hours, day="01"):
        # A made-up delivery of one post.
        return spark.createDataFrame([(1, f"Sun Mar {day} 10:00:00 +0000 2026", text, (1, "ann"), None, None,
                                       t0 + dt.timedelta(hours=hours))], RAW_POST_SCHEMA)

    def merged(*batches):
        for b in batches:
            merge.merge_words(spark, table, b, TERMS, [])
        return sorted((r.pos, r.word) for r in merge.read_words_table(spark, table).collect())

    old, unmatched, moved = batch("#spark cats", 0), batch("nothing", 1), batch("#spark dog", 2, day="02")
    assert merged(old, old) == [(0, "spark"), (1, "cat")]
    assert merged(unmatched, old) == []  # the old delivery stays replaced
    assert merged(batch("#spark cats", 1.5), moved, moved) == [(0, "spark"), (1, "dog")]


def test_merge_splits_posts_into_words_once(spark, tmp_dir, monkeypatch):
    table = posixpath.join(tmp_dir, "words")
    now = dt.datetime(2026, 3, 1, 12)
    # Made-up deliveries of two posts.
    post = lambda i: spark.createDataFrame(
        [(i, "Sun Mar 01 10:00:00 +0000 2026", "#spark cats", (1, "ann"), None, None, now)], RAW_POST_SCHEMA)
    merge.merge_words(spark, table, post(1), TERMS, [])
    made, post_words = spark.sparkContext.accumulator(0), merge.post_words

    def counted(time):
        made.add(1)
        return time

    count = F.udf(counted, "timestamp").asNondeterministic()
    monkeypatch.setattr(merge, "post_words", lambda *args, **more: post_words(*args, **more).withColumn(
        "created_at", count("created_at")))
    merge.merge_words(spark, table, post(2), TERMS, [])
    assert made.value == 2
    assert sorted((r.post_id, r.word) for r in merge.read_words_table(spark, table).collect()) == [
        (1, "cat"), (1, "spark"), (2, "cat"), (2, "spark")]
