"""From matched posts to stem lists and word rows.

The order of the text rules matters: symbols go before stop words, stop words
before stemming, and stemming before '#' removal, which precedes the link test.

``normalize_posts`` gives one row per post with its ordered ``stems``;
``explode_words`` gives one row per surviving word.  The stemmer sits inside the
array expression and the explode is ``posexplode_outer``, which keeps a single
copy of the stemmer in the optimised plan (a plain ``posexplode`` followed by a
filter lets Catalyst duplicate it).  The whole path is one narrow stage:
scan, filter, project, generate, filter.

Two rule sets exist.  The default splits on any white space and drops empty
words.  ``compat=True`` switches to the legacy string handling of the word records: only
the first line of the rebuilt text, single-space splitting, empty words kept.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.functions.porter import TOKENS_COLUMN, stem_tokens, stem_tokens_column
from tagstream.functions.text import (
    clean_text, is_hashtag, remove_stopwords, split_single_space, tokenize,
)

WORD_COLUMNS = ["post_id", "screen_name", "created_at", "kind", "pos", "word", "is_hashtag"]
META_COLUMNS = ["post_id", "screen_name", "created_at", "kind"]


def with_stems(posts: DataFrame, stop_words: Iterable[str], keep: list[str], hashtags_only: bool = False) -> DataFrame:
    """``keep`` columns plus ``stems``: clean, tokenize, drop stop words, stem."""
    tokens = remove_stopwords(tokenize(clean_text(F.col("effective_text"))), list(stop_words))
    if hashtags_only:
        tokens = F.filter(tokens, is_hashtag)
    staged = posts.select(*keep, tokens.alias(TOKENS_COLUMN))
    return staged.select(*keep, stem_tokens_column().alias("stems"))


def normalize_posts(posts: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """One row per post row: its metadata and ``stems`` of the effective text."""
    return with_stems(posts, stop_words, META_COLUMNS)


def normalized_text(normalized: DataFrame) -> DataFrame:
    """Stems joined with single spaces; empty stems give the empty string."""
    return normalized.select("post_id", F.array_join("stems", " ").alias("body"))


def _explode(df: DataFrame, array_col: Column, extra: Iterable[str] = ()) -> DataFrame:
    """posexplode_outer the array, flag and strip hashtags, drop empty and link words."""
    exploded = df.select(*META_COLUMNS, *extra, F.posexplode_outer(array_col).alias("pos", "stem"))
    flagged = exploded.select(
        *META_COLUMNS, *extra, "pos",
        F.when(is_hashtag(F.col("stem")), F.translate("stem", "#", "")).otherwise(F.col("stem")).alias("word"),
        is_hashtag(F.col("stem")).alias("is_hashtag"),
    )
    return flagged


def explode_words(normalized: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """One row per kept word: not empty and not starting with 'http'; pos keeps gaps."""
    words = _explode(normalized, F.col("stems"), extra)
    kept = words.where(
        F.col("word").isNotNull() & (F.col("word") != "") & ~F.col("word").startswith("http")
    )
    return kept.select(*WORD_COLUMNS, *extra)


def post_words(posts: DataFrame, stop_words: Iterable[str], extra: Iterable[str] = ()) -> DataFrame:
    """Matched post rows -> word rows under the default rules, in one narrow stage."""
    extra = list(extra)
    normalized = with_stems(posts, stop_words, META_COLUMNS + extra)
    return explode_words(normalized, extra)


def post_hashtags(posts: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """``post_id, hashtag``: the hashtag rows of ``post_words``, without stemming the other words.

    Stemming changes only the end of a word, so it leaves the '#' that makes a hashtag.
    """
    tags = with_stems(posts, stop_words, META_COLUMNS, hashtags_only=True)
    return explode_words(tags).select("post_id", F.col("word").alias("hashtag"))


def compat_line_words(text: Column, stop_words: Iterable[str]) -> Column:
    """The compat word list for one post, as an array expression.

    Clean, split on single spaces, drop stop words, stem, join with spaces,
    keep the first line right-trimmed of spaces and split it on spaces.  A
    body that starts with a newline yields one empty word; an empty body yields
    none.
    """
    stems = stem_tokens(remove_stopwords(split_single_space(clean_text(text)), list(stop_words)))
    body = F.array_join(stems, " ")
    line = F.rtrim(F.substring_index(body, "\n", 1))
    leading_newline = body.startswith("\n")
    return (
        F.when(line != "", F.split(line, " "))
        .when(leading_newline, F.array(F.lit("")))
        .otherwise(F.array().cast("array<string>"))
    )


def post_words_compat(posts: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """Matched post rows -> word rows under the compat string rules."""
    words_arr = compat_line_words(F.col("effective_text"), stop_words)
    normalized = posts.select(*META_COLUMNS, words_arr.alias("stems"))
    words = _explode(normalized, F.col("stems"))
    kept = words.where(F.col("word").isNotNull() & ~F.col("word").startswith("http"))
    return kept.select(*WORD_COLUMNS)


def words_for_posts(posts: DataFrame, stop_words: Iterable[str], compat: bool = False) -> DataFrame:
    """Word rows of matched posts; ``compat`` switches to the compat string rules."""
    if compat:
        return post_words_compat(posts, stop_words)
    return post_words(posts, stop_words)
