"""Terms of the fingerprints: counted in Spark and looked up in Python by one rule."""

from __future__ import annotations

import sys

from pyspark.sql import functions as F

from tagstream.llm import imatch


def test_terms_are_parted_alike_on_both_sides(spark):
    spaces = [chr(c) for c in range(1, sys.maxunicode + 1) if chr(c).isspace()]
    texts = [f"One{s}tWo{s}{s}one" for s in spaces] + ["a​b", "ÉtÉ ΣΟΣ", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [set(r[0]) - {""} for r in df.select(imatch.terms(F.col("text"))).collect()]
    assert got == [set((t or "").lower().split()) for t in texts]


def test_fingerprints_of_equal_changed_and_odd_texts(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[i:i + 60]) for i in range(0, 340, 10)] + ["", None, "   "]
    docs = spark.createDataFrame([(t,) for t in texts + texts[:1]], "text string")
    lexicon = imatch.build_lexicon(docs)
    marks = [r[0] for r in docs.select(imatch.fingerprint_column(docs, F.col("text"), lexicon)).collect()]
    seen = [sum(w in (t or "").split() for t in texts + texts[:1]) for w in words]
    assert set(lexicon.index) == {w for w, n in zip(words, seen) if 2 <= n <= len(marks) / 5}
    assert marks[0] == marks[-1] and len(set(marks[:34])) == 34
    assert set(marks[34:37]) == {imatch.EMPTY * len(imatch.SHARES)}
    none = docs.limit(0)
    assert imatch.build_lexicon(none).index == {}
