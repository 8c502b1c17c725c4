"""Column expressions for post text: cleaning, tokens, stop words, words and times.

All functions build native Spark expressions (no Python UDFs), so they run
inside whole-stage code generation where Spark supports it and work the same
on batch and streaming DataFrames.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagstream.functions.porter import stem_tokens

# White space as Java's \s defines it: space, tab, newline, vertical tab, form feed, return.
NON_WHITESPACE_RUN = "[^ \\t\\n\\x0B\\f\\r]+"

# Characters that survive cleaning: ASCII letters, digits, '_', '#' and white space.
# Java looks single characters up in a table, but tries ranges one by one for each character.
_DELETE_CLASS = f"[^{string.ascii_lowercase}{string.digits}_# \\t\\n\\x0B\\f\\r]+"

REPOST = "isRetweet"
ORIGINAL = "isTweet"
HASHTAG_FLAG = "isHashtag"

# Raw post time as sent: 'EEE MMM dd HH:mm:ss Z yyyy' with English names.
_DAY_NAMES = "Mon|Tue|Wed|Thu|Fri|Sat|Sun"
_RAW_TIME_SHAPE = f"^({_DAY_NAMES}) [A-Z][a-z]{{2}} \\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}} [+-]\\d{{4}} \\d{{4}}$"


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only; every other character is left as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def clean_text(text: Column) -> Column:
    """Lower-case ASCII letters, then delete all but [a-z0-9_#] and white space.

    Deleted characters leave no gap: 'see:https://t.co/a1' becomes
    'seehttpstcoa1' and 'café' becomes 'caf'.  Null stays null.
    """
    return F.regexp_replace(ascii_lower(text), _DELETE_CLASS, "")


def tokenize(clean: Column) -> Column:
    """Maximal runs of non-white-space characters, in order; null gives []."""
    return F.coalesce(
        F.regexp_extract_all(clean, F.lit(NON_WHITESPACE_RUN), 0),
        F.array().cast("array<string>"),
    )


def split_single_space(clean: Column) -> Column:
    """Split on single spaces only, keeping empty tokens; null gives []."""
    return F.coalesce(F.split(clean, " "), F.array().cast("array<string>"))


def remove_stopwords(tokens: Column, stop_words: Iterable[str]) -> Column:
    """Drop tokens exactly equal to a stop word; order and repeats of the rest stay.

    The list becomes a literal hash set (Spark's InSet), so each test is O(1).
    """
    stops = sorted(set(stop_words))
    if not stops:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(stops))


def normalize_text_tokens(text: Column, stop_words: Iterable[str]) -> Column:
    """clean -> tokenize -> remove stop words -> stem, as one array expression."""
    return stem_tokens(remove_stopwords(tokenize(clean_text(text)), stop_words))


def is_hashtag(token: Column) -> Column:
    return token.startswith("#")


def strip_hashtag(token: Column) -> Column:
    """Remove every '#' from a flagged token; other tokens keep theirs."""
    return F.when(is_hashtag(token), F.translate(token, "#", "")).otherwise(token)


def is_kept_word(word: Column) -> Column:
    """A word is emitted unless it is empty or starts with 'http'."""
    return word.isNotNull() & (word != "") & ~word.startswith("http")


def word_count_expr(stems: Column) -> Column:
    """Number of words a stem list yields, without exploding it."""
    return F.size(F.filter(stems, lambda s: is_kept_word(strip_hashtag(s))))


def post_kind(reposted_text: Column) -> Column:
    return F.when(reposted_text.isNotNull(), F.lit(REPOST)).otherwise(F.lit(ORIGINAL))


def parse_post_time(raw: Column) -> Column:
    """Parse 'EEE MMM dd HH:mm:ss Z yyyy' (English names, offset honoured) to a timestamp.

    Spark can format but not parse 'EEE', so the day name is checked by a
    pattern and the rest is parsed.  Null, empty and other forms give null.
    """
    rest = F.substring(raw, 5, 1 << 20)
    parsed = F.try_to_timestamp(rest, F.lit("MMM dd HH:mm:ss Z yyyy"))
    return F.when(raw.rlike(_RAW_TIME_SHAPE), parsed)


def has_link(text: Column) -> Column:
    """True when the text contains 'http://' or 'https://', case ignored."""
    return F.coalesce(text.rlike("(?i)https?://"), F.lit(False))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def utc_hour(ts: Column) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    tz = F.current_timezone()
    return F.from_utc_timestamp(F.date_trunc("hour", F.to_utc_timestamp(ts, tz)), tz)
