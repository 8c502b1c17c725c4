"""The toxicity model from labels to scores, on texts made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tagstream.llm import toxicity

PLAIN = "the boat left port early and people on deck saw rain over low hills before noon came".split()


def _corpus():
    """Every second text holds an insult; one of the insults is in a single text of a hundred."""
    draw = random.Random(4)
    for i in range(600):
        words = [draw.choice(PLAIN) for _ in range(30)]
        if i % 2:
            words[draw.randrange(30)] = "zwagglepox" if i % 100 == 1 else draw.choice(["gribbelnit", "mulfrotten"])
        yield i, " ".join(words), i % 2


def test_scores_of_labelled_rare_misspelt_and_odd_texts(spark):
    rows = list(_corpus())
    docs = spark.createDataFrame([(i, text, 1) for i, text, _ in rows] + [(None, "x", 1), (3, None, 0)],
                                 "doc_id bigint, text string, toxic int")
    labels = spark.createDataFrame([(i, toxic, "extra") for i, _, toxic in rows] + [(None, 1, ""), (5, None, "")],
                                   "doc_id bigint, toxic bigint, text string")
    model = toxicity.fit_on_labels(docs, labels)
    texts = ["people saw rain", "people saw gribbelnitt rain", "people saw zwagglepox rain", "", None, "people saw rain"]
    asked = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    clean, misspelt, rare, empty, missing, again = [r.score for r in asked.select(
        "doc_id", toxicity.toxicity(asked, model).alias("score")).orderBy("doc_id").collect()]
    assert clean == again < 0.5 < misspelt
    assert rare > clean  # a single text of a hundred is enough to raise the score
    assert empty == missing <= clean
    right = docs.where("text != 'x'").select("doc_id", toxicity.toxicity(docs, model).alias("score"))
    assert right.where((F.col("score") >= 0.5) == (F.col("doc_id") % 2 == 1)).count() > 0.97 * len(rows)


def test_nothing_to_score_or_to_learn_from(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    model = toxicity.fit_on_labels(docs, spark.createDataFrame([], "doc_id bigint, toxic bigint"))
    assert docs.select(toxicity.toxicity(docs, model)).collect() == []
    some = spark.createDataFrame([(1, "any text")], "doc_id bigint, text string")
    assert some.select(toxicity.toxicity(some, model)).first()[0] < 0.01
