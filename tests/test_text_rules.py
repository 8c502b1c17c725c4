"""Golden cases for the text rules: stems, words in both modes, terms and records."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from porter_paper import stem as paper_stem
from tagstream.functions.porter import _steps234, porter_stem
from tagstream.functions.records import format_records
from tagstream.functions.text import clean_text, tokenize
from tagstream.operators.words import words_for_posts
from tagstream.sources.terms import Term, matches_terms

STEMS = {
    "allies": "alli", "says": "sai", "congratulations": "congratul", "cats": "cat",
    "deleted": "delet", "delete": "delet", "deleting": "delet", "smart": "smart",
    "caresses": "caress", "ponies": "poni", "feed": "feed", "agreed": "agre",
    "hopping": "hop", "falling": "fall", "filing": "file", "happy": "happi", "sky": "sky",
    "relational": "relat", "generalizations": "gener", "agreement": "agreement",
    "controlling": "control", "possibly": "possibli", "apology": "apologi", "us": "u",
    "trekking": "trekk", "ice": "ic", "#ice": "#ice",
}

# A small English stop list for the word cases below.
STOPS = ["the", "and", "of", "a", "it", "its", "is", "to", "in"]


def _stem_all(spark, words):
    df = spark.createDataFrame([(w,) for w in words], "w string")
    return {r.w: r.s for r in df.select("w", porter_stem(F.col("w")).alias("s")).collect()}


def test_recorded_and_rule_stems(spark):
    assert _stem_all(spark, list(STEMS)) == STEMS


def test_paper_stemmer_agrees_on_cases():
    assert {w: paper_stem(w) for w in STEMS} == STEMS


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="abcdeilmnoprstuyz#_0", min_size=1, max_size=14), min_size=1, max_size=60))
def test_stemmer_matches_paper_on_random_words(spark, words):
    got = _stem_all(spark, words)
    assert got == {w: paper_stem(w) for w in words}


def _posts(spark, texts):
    rows = [(i + 1, "u", dt.datetime(2024, 1, 1), t, None, t, "isTweet") for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows,
        "post_id bigint, screen_name string, created_at timestamp, text string, "
        "reposted_text string, effective_text string, kind string",
    )


def _words(spark, text, compat):
    rows = words_for_posts(_posts(spark, [text]), STOPS, compat).orderBy("pos").collect()
    return [(r.word, r.is_hashtag) for r in rows]


def W(*ws):
    """Expected words; a trailing '*' marks a hashtag."""
    return [(w.rstrip("*"), w.endswith("*")) for w in ws]

# Made-up post texts covering each text rule: (text, compat words, default words).
CASES = [
    ("The cats deleted #Spark", W("cat", "delet", "spark*"), W("cat", "delet", "spark*")),
    ("cats cats the cats", W("cat", "cat", "cat"), W("cat", "cat", "cat")),
    ("smart cats\nallies", W("smart", "cats"), W("smart", "cat", "alli")),
    ("cats the\nsmart", W("cat", "the"), W("cat", "smart")),
    ("\ncats", W(""), W("cat")),
    ("cats\tsmart", W("cats\tsmart"), W("cat", "smart")),
    ("cats - smart", W("cat", "", "smart"), W("cat", "smart")),
    ("cats - the", W("cat"), W("cat")),
    ("cats #", W("cat", "*"), W("cat")),
    ("the and of", [], []),
    ("!!!", [], []),
    ("- the", [], []),
    ("", [], []),
    ("#the #a#b c#d", W("the*", "ab*", "c#d"), W("the*", "ab*", "c#d")),
    ("ice #ice #Elections", W("ic", "ice*", "elect*"), W("ic", "ice*", "elect*")),
    ("cats https://t.co/Ab1 httpd #http2", W("cat"), W("cat")),
    ("see:https://t.co/a1 www.x.com", W("seehttpstcoa1", "wwwxcom"), W("seehttpstcoa1", "wwwxcom")),
    ("Café 2018 a_b", W("caf", "2018", "a_b"), W("caf", "2018", "a_b")),
    ("@Cats &amp; don't it's", W("cat", "amp", "dont"), W("cat", "amp", "dont")),
    ("would could doings", W("would", "could", "do"), W("would", "could", "do")),
]


@pytest.mark.parametrize("text,compat_words,default_words", CASES)
def test_text_to_words(spark, text, compat_words, default_words):
    assert _words(spark, text, compat=True) == compat_words
    assert _words(spark, text, compat=False) == default_words


def test_null_text_gives_no_words(spark):
    for compat in (False, True):
        assert words_for_posts(_posts(spark, [None]), STOPS, compat).count() == 0


def test_clean_and_tokenize_laws(spark):
    # Made-up text mixing scripts, emoji and control characters.
    texts = ["Ωmega ПРИВЕТ café 😀 #Tag\t\x0bx\r\ny", "  lead  and trail  ", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(clean_text(F.col("t")).alias("c"), tokenize(clean_text(F.col("t"))).alias("k")).collect()
    assert rows[0].c == "mega  caf  #tag\t\x0bx\r\ny"
    assert rows[0].k == ["mega", "caf", "#tag", "x", "y"]
    assert rows[1].k == ["lead", "and", "trail"]
    assert rows[2].c is None and rows[2].k == []
    twice = df.select(clean_text(clean_text(F.col("t"))).alias("c2"), clean_text(F.col("t")).alias("c1"))
    assert all(r.c1 == r.c2 for r in twice.collect())


def _term(t):
    return Term(1, "x", t, t.strip().lower(), None, None)


@pytest.mark.parametrize("text,kept", [
    ("#Spark now", True), ("go #SPARK, go", True), ("(#spark)", True),
    ("#sparkling", False), ("#spark_1", False), ("a#spark", False), ("spark", False), (None, False),
])
def test_term_matching(spark, text, kept):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(F.coalesce(matches_terms(F.col("t"), ["#spark"]), F.lit(False)).alias("m")).first().m
    assert got is kept


def test_record_bytes(spark):
    # Made-up word rows; the first two are the golden record example.
    rows = [("cat", "User_1", dt.datetime(2024, 1, 1, 0, 0, 7), 1152921504606846977, "isTweet", False),
            ("spark", "User_1", dt.datetime(2024, 1, 1, 0, 0, 7), 1152921504606846977, "isTweet", True),
            (None, None, None, None, None, False)]
    df = spark.createDataFrame(
        rows, "word string, screen_name string, created_at timestamp, post_id bigint, kind string, is_hashtag boolean")
    got = [r.record for r in format_records(df).collect()]
    assert got[0] + "\n" == "cat\nUser_1\nMon Jan 01 00:00:07 UTC 2024\n1152921504606846977\nisTweet\n\n\n\n"
    assert got[1] + "\n" == "spark\nUser_1\nMon Jan 01 00:00:07 UTC 2024\n1152921504606846977\nisTweet\nisHashtag\n\n\n"
    assert got[2].count("\n") == 7


def test_suffixes_are_looked_for_at_one_place():
    # A regex that starts at the suffix reads a word once; one that looks for the stem first tries every position.
    steps = str(_steps234(F.lit("relational")))
    assert steps.count("(?s)^(?:") == steps.count("regexp_replace(") > 0


def test_cleaning_looks_characters_up():
    # Ranges are tried one by one for every character of a text.
    assert "a-z" not in str(clean_text(F.lit("Text")))
