"""Counting and ranking operators over post rows and word rows.

All of them are hash aggregations with map-side partial aggregation, so a hot
key (a relay account, a viral hashtag) is combined inside each task before
the shuffle.  Distinct counts are planned by Spark as a two-level aggregation
keyed on (group, value), which spreads a hot group over many tasks.  Per-group
top-k uses ``row_number() <= k``, which Spark turns into a partial group limit
before the shuffle; global top-k uses ``orderBy().limit()``, a distributed
take-ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagstream.functions.porter import porter_stem
from tagstream.functions.text import (
    REPOST, has_link, remove_stopwords, tokenize, clean_text, utc_day, utc_hour,
)
from tagstream.session import enable_checkpoints, stored


def _with_day(df: DataFrame) -> DataFrame:
    return df.where(F.col("created_at").isNotNull()).withColumn("day", utc_day(F.col("created_at")))


def _ranked_top(df: DataFrame, order: list, k: int) -> DataFrame:
    """Global top-k by a distributed take-ordered, then ranks over the k rows."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# ----- word rows -------------------------------------------------------------

def word_counts(words: DataFrame) -> DataFrame:
    return words.groupBy("word", "is_hashtag").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("post_id").alias("posts"),
        F.count_distinct("screen_name").alias("authors"),
    )


def hashtag_daily_counts(words: DataFrame) -> DataFrame:
    tags = _with_day(words.where(F.col("is_hashtag")))
    return tags.groupBy("day", F.col("word").alias("hashtag")).agg(
        F.count_distinct("post_id").alias("posts"),
        F.count_distinct("screen_name").alias("authors"),
        F.count(F.lit(1)).alias("occurrences"),
    )


def author_word_counts(words: DataFrame) -> DataFrame:
    return words.groupBy("screen_name", "word", "is_hashtag").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("post_id").alias("posts"),
    )


def top_words_per_day(words: DataFrame, k: int = 20) -> DataFrame:
    daily = (
        _with_day(words.where(~F.col("is_hashtag")))
        .groupBy("day", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    )
    by_day = Window.partitionBy("day").orderBy(F.col("occurrences").desc(), F.col("word").asc())
    return (
        daily.withColumn("rank", F.row_number().over(by_day).cast("int"))
        .where(F.col("rank") <= k)
        .select("day", "rank", "word", "occurrences")
    )


def word_day_over_day(words: DataFrame) -> DataFrame:
    daily = _with_day(words).groupBy("word", "is_hashtag", "day").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    before = daily.select(
        "word", "is_hashtag", F.date_add("day", 1).alias("day"), F.col("occurrences").alias("previous")
    )
    return (
        daily.join(before, ["word", "is_hashtag", "day"], "left")
        .select(
            "word", "is_hashtag", "day", "occurrences",
            F.coalesce("previous", F.lit(0)).cast("bigint").alias("previous"),
        )
        .withColumn("change", F.col("occurrences") - F.col("previous"))
    )


def word_first_seen(words: DataFrame) -> DataFrame:
    first = F.min(F.struct("created_at", "post_id", "screen_name"))
    return (
        _with_day(words)
        .groupBy("word", "is_hashtag")
        .agg(first.alias("f"), F.count_distinct("day").cast("int").alias("days_seen"))
        .select(
            "word", "is_hashtag",
            F.col("f.created_at").alias("first_seen"),
            F.col("f.post_id").alias("first_post_id"),
            F.col("f.screen_name").alias("first_author"),
            "days_seen",
        )
    )


def tfidf_by_day(words: DataFrame) -> DataFrame:
    """tf = rows of a word that day; idf = ln(days / days with the word)."""
    enable_checkpoints(words.sparkSession)
    daily = (
        _with_day(words.where(~F.col("is_hashtag")))
        .groupBy("day", "word").agg(F.count(F.lit(1)).alias("tf"))
    ).checkpoint(eager=True)
    n_days = daily.select("day").distinct().count()
    df = daily.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    return daily.join(df, "word").select(
        "day", "word", "tf", "df",
        (F.col("tf") * F.log(F.lit(float(max(n_days, 1))) / F.col("df"))).alias("tfidf"),
    )


def hashtag_spikes(words: DataFrame, factor: float = 3.0, minimum: int = 20) -> DataFrame:
    """Hours where a hashtag's distinct posts reach ``minimum`` and ``factor`` x its trailing day.

    The window runs over one hashtag's hourly counts, which grow with elapsed
    hours, not with data volume.
    """
    hourly = (
        words.where(F.col("is_hashtag") & F.col("created_at").isNotNull())
        .select(F.col("word").alias("hashtag"), utc_hour(F.col("created_at")).alias("hour"), "post_id")
        .groupBy("hashtag", "hour").agg(F.count_distinct("post_id").alias("count"))
    )
    trailing = (
        Window.partitionBy("hashtag")
        .orderBy(F.unix_seconds("hour"))
        .rangeBetween(-24 * 3600, -1)
    )
    with_base = hourly.withColumn(
        "baseline", F.coalesce(F.sum("count").over(trailing), F.lit(0)) / F.lit(24.0)
    )
    return with_base.where(
        (F.col("count") >= minimum) & (F.col("count") >= F.lit(factor) * F.col("baseline"))
    ).select("hashtag", "hour", "count", "baseline")


# ----- post rows -------------------------------------------------------------

def top_authors(posts: DataFrame, k: int = 100) -> DataFrame:
    per_author = posts.groupBy("screen_name").agg(
        F.count_distinct("post_id").alias("posts"),
        F.count_distinct(F.when(F.col("kind") == REPOST, F.col("post_id"))).alias("reposts"),
    )
    ranked = _ranked_top(per_author, [F.col("posts").desc(), F.col("screen_name").asc()], k)
    return ranked.select("rank", "screen_name", "posts", "reposts")


def hourly_post_volume(posts: DataFrame) -> DataFrame:
    return (
        posts.where(F.col("created_at").isNotNull())
        .groupBy(utc_hour(F.col("created_at")).alias("hour"), "kind")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("post_id").alias("posts"),
            F.count_distinct("screen_name").alias("authors"),
        )
    )


def repost_share_by_day(posts: DataFrame) -> DataFrame:
    return (
        _with_day(posts).groupBy("day").agg(
            F.count_distinct("post_id").alias("posts"),
            F.count_distinct(F.when(F.col("kind") == REPOST, F.col("post_id"))).alias("reposts"),
        )
        .withColumn("share", F.col("reposts").cast("double") / F.col("posts"))
    )


def link_share_by_day(posts: DataFrame) -> DataFrame:
    return (
        _with_day(posts).groupBy("day").agg(
            F.count_distinct("post_id").alias("posts"),
            F.count_distinct(F.when(has_link(F.col("effective_text")), F.col("post_id"))).alias("with_link"),
        )
        .withColumn("share", F.col("with_link").cast("double") / F.col("posts"))
    )


def daily_active_authors(posts: DataFrame) -> DataFrame:
    pairs = _with_day(posts).where(F.col("screen_name").isNotNull()).select("day", "screen_name")
    per_day = pairs.groupBy("day").agg(F.count_distinct("screen_name").alias("authors"))
    first_days = (
        pairs.groupBy("screen_name").agg(F.min("day").alias("day"))
        .groupBy("day").agg(F.count(F.lit(1)).alias("new_authors"))
    )
    return per_day.join(first_days, "day", "left").select(
        "day", "authors", F.coalesce("new_authors", F.lit(0)).cast("bigint").alias("new_authors")
    )


def copy_campaigns(normalized: DataFrame, min_posts: int = 3) -> DataFrame:
    """Bodies of original posts shared by at least ``min_posts`` distinct posts."""
    bodies = normalized.where((F.col("kind") != REPOST) & (F.size("stems") > 0)).select(
        F.array_join("stems", " ").alias("body"), "post_id", "screen_name", "created_at"
    )
    return (
        bodies.groupBy("body").agg(
            F.count_distinct("post_id").alias("posts"),
            F.count_distinct("screen_name").alias("authors"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
        .where(F.col("posts") >= min_posts)
    )


# ----- vocabulary ------------------------------------------------------------

def stem_vocabulary(posts: DataFrame, stop_words) -> DataFrame:
    """Every distinct token after stop-word removal, stemmed once, with its counts."""
    tokens = remove_stopwords(tokenize(clean_text(F.col("effective_text"))), list(stop_words))
    vocab = (
        posts.select("post_id", F.explode(tokens).alias("token"))
        .groupBy("token").agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct("post_id").alias("posts"),
        )
    )
    return vocab.select("token", porter_stem(F.col("token")).alias("stem"), "occurrences", "posts")


def stem_collision_report(vocabulary: DataFrame) -> DataFrame:
    return (
        vocabulary.groupBy("stem").agg(
            F.sort_array(F.collect_list("token")).alias("forms"),
            F.count(F.lit(1)).cast("int").alias("n_forms"),
            F.sum("occurrences").cast("bigint").alias("occurrences"),
        )
        .where(F.col("n_forms") >= 2)
        .select("stem", "n_forms", "forms", "occurrences")
    )


# ----- reposts and accounts --------------------------------------------------

def repost_cascades(raw: DataFrame) -> DataFrame:
    from tagstream.functions.text import parse_post_time

    reposts = raw.where(F.col("retweeted_status.id").isNotNull())
    created = parse_post_time(F.col("created_at"))
    return reposts.groupBy(F.col("retweeted_status.id").alias("original_id")).agg(
        F.max("retweeted_status.user.id").alias("original_author_id"),
        F.count_distinct("id").alias("reposts"),
        F.count_distinct("user.id").alias("reposters"),
        F.min(created).alias("first_repost_at"),
        F.max(created).alias("last_repost_at"),
    )


def viral_originals_top(cascades: DataFrame, k: int = 50) -> DataFrame:
    ranked = _ranked_top(cascades, [F.col("reposts").desc(), F.col("original_id").asc()], k)
    return ranked.select("rank", "original_id", "reposts", "reposters")


def author_burst_rate(posts_with_user: DataFrame, span_seconds: int = 60,
                      bucket_seconds: int = 3600) -> DataFrame:
    """Each account's most distinct posts inside any half-open span of ``span_seconds``.

    A busy account's timeline is cut into buckets of ``bucket_seconds``; the
    first ``span_seconds`` of each bucket are copied into the previous bucket
    as look-ahead rows, so every span is counted inside one bucket and no
    account's whole history has to sit in one task.
    """
    posts = (
        posts_with_user.where(F.col("created_at").isNotNull())
        .groupBy("post_id").agg(F.min("user_id").alias("user_id"), F.min("created_at").alias("created_at"))
        .select("user_id", "post_id", F.unix_seconds("created_at").alias("t"))
    )
    bucket = F.floor(F.col("t") / bucket_seconds)
    starts = posts.select("user_id", "t", bucket.alias("bucket"), F.lit(True).alias("is_start"))
    lookahead = posts.where(F.col("t") - bucket * bucket_seconds < span_seconds).select(
        "user_id", "t", (bucket - 1).alias("bucket"), F.lit(False).alias("is_start")
    )
    span = (
        Window.partitionBy("user_id", "bucket").orderBy("t")
        .rangeBetween(0, span_seconds - 1)
    )
    counted = (
        starts.unionByName(lookahead)
        .withColumn("n", F.count(F.lit(1)).over(span))
        .where(F.col("is_start"))
    )
    best = F.max(F.struct(F.col("n"), (-F.col("t")).alias("neg_t")))
    return counted.groupBy("user_id").agg(best.alias("b"), F.count(F.lit(1)).alias("total")).select(
        "user_id",
        F.col("b.n").cast("bigint").alias("burst"),
        F.timestamp_seconds(-F.col("b.neg_t")).alias("burst_start"),
        "total",
    )


# ----- labels ----------------------------------------------------------------

def label_consensus(labels: DataFrame) -> DataFrame:
    """One label per post: majority; on a tie the latest label, then 1."""
    agg = labels.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("n_labels"),
        F.count(F.when(F.col("label") == 1, 1)).alias("positives"),
        F.max(F.struct("labeled_at", "label")).alias("latest"),
        (F.min("label") == F.max("label")).alias("agreed"),
    )
    label = (
        F.when(F.col("positives") * 2 > F.col("n_labels"), F.lit(1))
        .when(F.col("positives") * 2 < F.col("n_labels"), F.lit(0))
        .otherwise(F.col("latest.label"))
    )
    return agg.select("post_id", label.cast("int").alias("label"), "n_labels", "positives", "agreed")


def author_hashtag_affinity(posts: DataFrame, words: DataFrame, min_posts: int = 3) -> DataFrame:
    """How much more often an author uses a hashtag than the matched stream does.

    share = the author's distinct posts with the tag / the author's distinct
    matched posts; stream_share = distinct posts with the tag / all distinct
    matched posts; lift = share / stream_share.  Pairs with fewer than
    ``min_posts`` posts are left out.
    """
    # Stored, as both counts read the uses and finding them means stemming every post.
    tags = stored(words.where(F.col("is_hashtag")).select(
        "post_id", "screen_name", F.col("word").alias("hashtag")), "hashtag-uses")
    per_pair = (
        tags.groupBy("screen_name", "hashtag").agg(F.count_distinct("post_id").alias("posts"))
        .where(F.col("posts") >= min_posts)
    )
    per_author = posts.groupBy("screen_name").agg(F.count_distinct("post_id").alias("author_posts"))
    per_tag = tags.groupBy("hashtag").agg(F.count_distinct("post_id").alias("tag_posts"))
    total = posts.select("post_id").distinct().count()
    share = F.col("posts") / F.col("author_posts")
    stream_share = F.col("tag_posts") / F.lit(float(max(total, 1)))
    return (
        per_pair.join(per_author, "screen_name").join(per_tag, "hashtag")
        .select(
            "screen_name", "hashtag", "posts", "author_posts",
            share.alias("share"), stream_share.alias("stream_share"),
            (share / stream_share).alias("lift"),
        )
    )
