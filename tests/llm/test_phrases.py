"""Phrase mining against counts of every phrase in plain Python.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tagstream.llm import phrases

SCHEMA = "doc_id bigint, text string, lang string, n bigint, phrase string, a string, tree string"


def every_phrase(rows, longest, min_count, top):
    counts, words_of = Counter(), Counter()
    for lang, text in rows:
        lang, text = "und" if lang is None else lang, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            words_of[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    frequent = {key: a for key, a in counts.items() if a >= min_count and len(key[1]) > 1}
    absorbed = {(lang, words[i:j]) for (lang, words), a in frequent.items() for i in range(len(words))
                for j in range(i + 2, len(words) + 1) if j - i < len(words) and a >= counts[lang, words[i:j]]}
    ranked: dict[str, list] = {}
    for (lang, words), a in frequent.items():
        if (lang, words) not in absorbed:
            n = words_of[lang]
            score, cut = min((1000 * a * n // (counts[lang, words[:k]] * counts[lang, words[k:]]), k)
                             for k in range(1, len(words)))
            ranked.setdefault(lang, []).append(
                (-score, -a, " ".join(words).encode(), counts[lang, words[:cut]], counts[lang, words[cut:]], n))
    return sorted((lang, i, p.decode(), -a, left, right, n, -score) for lang, found in ranked.items()
                  for i, (score, a, p, left, right, n) in enumerate(sorted(found)[:top], 1))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    words = ["The", "the", "of", "and", "été", "naïve", "x1", "東京", "\x1cq", "don't", "over", "there"]
    texts = ["".join(draw.choice(words) + draw.choice([" "] * 9 + ["\t", "  ", ". ", ",", "\n", "\r\n", "\v", "?"])
                     for _ in range(draw.randrange(120))) for _ in range(150)]
    rows = [(t, draw.choice(["en", "fr", None, ""])) for t in texts]
    return rows + rows[:20] + [(None, "en"), ("", None), ("once upon a time " * 3000, "en"), (" . , ", "de")]


def result(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("run_words", [phrases.RUN_WORDS, 700])
def test_equals_counting_every_phrase(spark, rows, run_words):
    docs = spark.createDataFrame([(i, t, lang, 1, "p", "a", "t") for i, (t, lang) in enumerate(rows)], SCHEMA)
    found = result(phrases.collocations(docs, min_count=12, top=40, run_words=run_words))
    assert len(found) > 100
    assert found == every_phrase([(lang, t) for t, lang in rows], 5, 12, 40)


def test_full_counters_change_nothing(spark, rows, monkeypatch):
    docs = spark.createDataFrame([(t, lang) for t, lang in rows], "text string, lang string")
    expected = result(phrases.collocations(docs, min_count=12))
    full = np.full(phrases.COUNTERS // 8, 255, np.uint8)
    monkeypatch.setattr(phrases, "frequent_counters", lambda relation, size, min_count: full)
    assert result(phrases.collocations(docs, min_count=12)) == expected


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
