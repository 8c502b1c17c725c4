"""Hashtags read as the words they run together."""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.session import stored


def split_piece(piece: str, words: dict[tuple[int, int], int], total: int) -> list[str]:
    """The likeliest way to read ``piece`` as known words, or the whole piece where there is none.

    ``words`` maps (start, end) of each known word inside it to its count, out
    of ``total``.  Of equally likely readings the one with fewer words wins,
    then the one whose first different word is longer.
    """
    best: dict[int, tuple] = {len(piece): (Fraction(1), 0, ())}  # by start: likelihood, -words, their lengths
    starts: dict[int, list[int]] = {}
    for start, end in words:
        starts.setdefault(start, []).append(end)
    for start in sorted(starts, reverse=True):
        readings = [(best[end][0] * Fraction(words[start, end], total), best[end][1] - 1, (end - start, *best[end][2]))
                    for end in starts[start] if end in best]
        if readings:
            best[start] = max(readings)
    if 0 not in best:
        return [piece]
    found, at = [], 0
    for length in best[0][2]:
        found.append(piece[at:at + length])
        at += length
    return found


def hashtag_words(tokens: DataFrame) -> DataFrame:
    """Every different hashtag of ``tokens(tokens)`` with the words it is made of.

    Words come from the tokens without ``#``, weighed by how often they occur.
    Underscores part a hashtag as well and are dropped.  The vocabulary stays a
    table: parts of hashtags are joined with it, so no task holds it whole.
    """
    counted = stored(tokens.select(F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count("*").alias("uses")), "token-counts")
    vocabulary = counted.where("not contains(token, '#')").withColumnRenamed("token", "word")
    total, longest = vocabulary.agg(F.sum("uses"), F.max(F.length("word"))).first()
    hashtags = (counted.where("startswith(token, '#')").select(F.translate("token", "#", "").alias("hashtag"))
                .where("hashtag != '' and not startswith(hashtag, 'http')").distinct())
    pieces = hashtags.select("hashtag", F.posexplode(F.split("hashtag", "_")).alias("place", "piece")).where("piece != ''")

    spans = pieces.select("piece").distinct().select(
        "piece", F.explode(F.sequence(F.lit(0), F.length("piece") - 1)).alias("start")).select(
        "piece", "start", F.explode(F.sequence(F.col("start") + 1, F.least(
            F.length("piece"), F.col("start") + F.lit(longest or 1)))).alias("end"))
    known = (spans.withColumn("word", F.expr("substring(piece, start + 1, end - start)")).join(vocabulary, "word")
             .groupBy("piece").agg(F.collect_list(F.struct("start", "end", "uses")).alias("spans")))

    @F.pandas_udf("array<string>")
    def read(piece: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([split_piece(p, {(s["start"], s["end"]): s["uses"] for s in found}, total)
                          for p, found in zip(piece, spans)])

    parts = pieces.join(known.select("piece", read("piece", "spans").alias("parts")), "piece", "left").select(
        "hashtag", "place", F.coalesce("parts", F.array("piece")).alias("parts"))
    ordered = parts.groupBy("hashtag").agg(F.sort_array(F.collect_list(F.struct("place", "parts"))).alias("parts"))
    return hashtags.join(ordered, "hashtag", "left").select(
        "hashtag", F.coalesce(F.flatten("parts.parts"), F.array().cast("array<string>")).alias("words"))
