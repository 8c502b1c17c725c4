"""Terms found all at once, topics and author groups, against plain versions of the same rules."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagstream.operators import posts
from tagstream.sources.terms import Term, found_terms

POSTS = ("post_id bigint, screen_name string, created_at timestamp, text string, reposted_text string, "
         "effective_text string, kind string")


def _mentions(text: str, term: str) -> bool:
    return re.search(f"(?<![A-Za-z0-9_]){re.escape(term)}(?![A-Za-z0-9_])", text.lower()) is not None


@settings(max_examples=25, deadline=None)
@given(st.sets(st.text("ab#_ .é", min_size=1, max_size=5), min_size=1, max_size=12),
       st.lists(st.text("abAB#_ .é", max_size=25), min_size=1, max_size=20))
def test_terms_found_at_once_are_those_found_one_by_one(spark, terms, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [sorted(r[0]) for r in df.select(found_terms(F.col("text"), list(terms))).collect()]
    assert got == [sorted(term for term in terms if _mentions(text, term)) for text in texts]


def test_ten_thousand_terms_with_times(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    terms = [Term(i, f"track{i % 3}", f"#Tag{i}", f"#tag{i}", day(2), day(4) if i % 2 else None) for i in range(10_000)]
    terms.append(Term(10_000, "track0", " #tag3 x ", "#tag3 x", day(2), None))
    rows = [(1, "ann", day(3), "see #tag3 x and #TAG9999"), (1, "ann", day(3), "see #tag3 x and #TAG9999"),
            (2, "bob", day(4), "#tag3, #tag4 and #tag7"), (3, "bob", day(1), "#tag4"), (4, None, None, "#tag4"),
            (5, "cat", day(3), None), (6, "cat", day(3), "#tag10000 #tag")]
    df = spark.createDataFrame([(i, name, at, text, None, text, "isTweet") for i, name, at, text in rows], POSTS)
    counts = {r.term_id: (r.posts, r.distinct_posts, r.authors) for r in posts.track_term_matches(df, terms).collect()}
    assert len(counts) == 10_001
    assert {i: c for i, c in counts.items() if c[0]} == {
        3: (3, 2, 2), 4: (3, 3, 1), 7: (1, 1, 1), 9999: (2, 1, 1), 10_000: (2, 1, 1)}
    active = sorted((r.post_id, r.track, r.terms) for r in posts.track_window_filter(df, terms).collect())
    assert active == [(1, "track0", 3), (1, "track0", 3), (2, "track1", 1)]


def test_frequent_words_are_found(spark):
    from tagstream.operators.sketches import approx_top_words

    rare = spark.range(20_000).select(F.concat(F.lit("w"), F.col("id")).alias("word"))
    often = spark.range(200).select(F.lit("often").alias("word"))
    (row,) = approx_top_words(rare.union(often)).collect()
    assert row.word == "often" and row.estimate == pytest.approx(200, abs=0.0005 * 20_200)
    assert approx_top_words(rare.limit(0)).collect() == []


@pytest.fixture()
def counted(spark):
    """Counts the rows for which a column is worked out."""
    made = spark.sparkContext.accumulator(0)

    def count(value):
        made.add(1)
        return value

    return made, lambda column, kind: F.udf(count, kind).asNondeterministic()(column)


def test_track_contrast_reads_texts_once(spark, counted):
    from tagstream.operators.discovery import track_contrast

    made, count = counted
    terms = [Term(1, "sea", "#port", "#port", None, None), Term(2, "town", "#vote", "#vote", None, None)]
    # The second post's track and one of its words come from different deliveries.
    rows = [(1, "#port ships"), (2, "#vote"), (2, "ships mayor"), (3, None)]
    df = spark.createDataFrame([(i, "ann", None, text, None, text, "isTweet") for i, text in rows], POSTS)
    found = track_contrast(df.withColumn("effective_text", count("effective_text", "string")), terms, []).collect()
    assert made.value == len(rows)
    assert {(r.track, r.word, r.posts, r.other_posts) for r in found} == {
        ("sea", "ship", 1, 1), ("sea", "mayor", 0, 1), ("town", "ship", 1, 1), ("town", "mayor", 1, 0)}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_hashtags_alone_are_those_among_all_words(spark, request, which):
    from tagstream.operators.words import post_hashtags
    from tagstream.plans.feed import Feed

    feed = Feed(spark, request.getfixturevalue(which))
    among_all = feed.words().where("is_hashtag").select("post_id", F.col("word").alias("hashtag"))
    alone = post_hashtags(feed.matched(), feed.stops)
    assert alone.count() > 0 and alone.exceptAll(among_all).isEmpty() and among_all.exceptAll(alone).isEmpty()
