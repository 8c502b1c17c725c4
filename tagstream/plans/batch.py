"""Batch jobs over the post tables.

Every public function takes ``(spark, tables_dir)`` plus optional parameters
and returns a lazy DataFrame; jobs documented as writing a table also take an
output location.  ``tables_dir`` holds ``raw_posts``, ``landed_lines``,
``stop_words``, ``tracked_terms`` and ``sentiment_labels`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.functions.records import format_records
from tagstream.functions.text import ORIGINAL, normalize_text_tokens, tokenize
from tagstream.functions.porter import stem_tokens
from tagstream.operators import (
    accounts, archive, bursts, communities, counts, digest, discovery, hashtags, pairs, passages, posts, release, sketches,
)
from tagstream.operators.models import earliest_delivery
from tagstream.operators.pairs import kept_words
from tagstream.operators.graph import connected_components, pagerank
from tagstream.operators.words import normalized_text as _normalized_text, explode_words as _explode_words
from tagstream.plans.feed import Feed
from tagstream.session import stored
from tagstream.sources import landed, tables
from tagstream.sources.stoplist import DEFAULT_LIST, stop_list_load as _stop_list_load
from tagstream.sources.terms import DEFAULT_TRACK


# ----- posts -----------------------------------------------------------------

def posts_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw deliveries as typed post rows (own author and time, effective text, kind)."""
    return Feed(spark, tables_dir).posts()


def track_filter(spark: SparkSession, tables_dir: str, track: str = DEFAULT_TRACK) -> DataFrame:
    """Post rows whose effective text mentions a term of the track."""
    return Feed(spark, tables_dir, track=track).matched()


def track_term_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every tracked term as entered: matching post rows, posts and authors."""
    feed = Feed(spark, tables_dir)
    return posts.track_term_matches(feed.posts(), feed.all_terms)


def track_window_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post rows assigned to every track with a matching term active at post time."""
    feed = Feed(spark, tables_dir)
    return posts.track_window_filter(feed.posts(), feed.all_terms)


def posts_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post id: its earliest-received delivery and the delivery count."""
    return posts.posts_dedup(Feed(spark, tables_dir).raw)


def late_posts(spark: SparkSession, tables_dir: str, threshold_seconds: float = 3600.0) -> DataFrame:
    """Deliveries that arrived long after the post was made, or before it."""
    return posts.late_posts(Feed(spark, tables_dir).raw, threshold_seconds)


def author_renames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts seen under more than one screen name, with when each was seen."""
    return posts.author_renames(Feed(spark, tables_dir).raw)


def author_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: distinct posts and reposts, active span and latest name."""
    return posts.author_activity_profile(Feed(spark, tables_dir).raw)


def repost_cascades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reposted original: distinct reposts and reposters, first and last repost."""
    return counts.repost_cascades(Feed(spark, tables_dir).raw)


def viral_originals_top(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The k most reposted originals."""
    return counts.viral_originals_top(counts.repost_cascades(Feed(spark, tables_dir).raw), k)


def author_burst_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's most distinct posts within any one-minute span."""
    feed = Feed(spark, tables_dir)
    return counts.author_burst_rate(feed.posts(keep=("user",)).withColumn("user_id", F.col("user.id")))


def repost_author_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of accounts on the who-reposts-whom graph."""
    raw = Feed(spark, tables_dir).raw
    edges = (
        raw.where(F.col("retweeted_status.user.id").isNotNull())
        .groupBy(F.col("user.id").alias("src"), F.col("retweeted_status.user.id").alias("dst"))
        .agg(F.count_distinct("id").cast("double").alias("weight"))
    )
    return pagerank(edges).select(F.col("node").alias("user_id"), "rank")


def mention_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many posts of each account mention each other account, whatever name it was called by."""
    return accounts.mention_network(Feed(spark, tables_dir).raw)


def coordinated_reposters(spark: SparkSession, tables_dir: str, window_seconds: int = 60,
                          min_originals: int = 2) -> DataFrame:
    """Pairs of accounts that repeatedly repost the same originals within a minute."""
    return accounts.coordinated_reposters(Feed(spark, tables_dir).raw, window_seconds, min_originals)


def outreach_accounts(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k accounts to contact to reach as many different reposting accounts as possible."""
    return accounts.outreach_accounts(Feed(spark, tables_dir).raw, k)


def lookalike_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different accounts whose screen names are equal or one character apart."""
    return accounts.lookalike_accounts(Feed(spark, tables_dir).raw)


def repost_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The camps of accounts that mostly repost each other."""
    return communities.repost_communities(Feed(spark, tables_dir).raw)


def repost_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account: how closely knit a group of reposters it belongs to."""
    return communities.repost_rings(Feed(spark, tables_dir).raw)


def quoted_passages(spark: SparkSession, tables_dir: str, n: int = 8) -> DataFrame:
    """Passages of n words or more that posts copied from earlier ones, with the first source."""
    return passages.quoted_passages(passages.first_originals(Feed(spark, tables_dir).raw), n)


def track_expansion(spark: SparkSession, tables_dir: str, track: str = DEFAULT_TRACK) -> DataFrame:
    """Hashtags to consider for a track: used in its posts and in posts it misses."""
    feed = Feed(spark, tables_dir, track=track)
    return discovery.track_expansion(feed.posts(), feed.terms)


def post_search(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k best-matching original posts for every tracked term."""
    feed = Feed(spark, tables_dir)
    return discovery.post_search(feed.raw, tables.tracked_terms(spark, tables_dir), feed.stops, k)


def track_contrast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that set the posts of each track apart from all others."""
    feed = Feed(spark, tables_dir)
    return discovery.track_contrast(feed.in_small_parts(feed.posts()), feed.all_terms, feed.stops)


# ----- matched posts ---------------------------------------------------------

def hourly_post_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched deliveries, posts and authors per UTC hour and kind."""
    return counts.hourly_post_volume(Feed(spark, tables_dir).matched())


def repost_share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of matched posts that are reposts."""
    return counts.repost_share_by_day(Feed(spark, tables_dir).matched())


def daily_active_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct and first-time authors per day."""
    return counts.daily_active_authors(Feed(spark, tables_dir).matched())


def link_share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count and share of matched posts carrying a link."""
    return counts.link_share_by_day(Feed(spark, tables_dir).matched())


def top_authors(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k authors with the most distinct matched posts."""
    return counts.top_authors(Feed(spark, tables_dir).matched(), k)


def daily_digest(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each day of the tracked conversation in k posts that cover its words without repeats."""
    feed = Feed(spark, tables_dir)
    originals = earliest_delivery(feed.matched(keep=("received_at",))).where(F.col("kind") == ORIGINAL)
    matched = stored(originals.select("post_id", "screen_name", "created_at", "effective_text"), "digest-posts")
    stems = kept_words(normalize_text_tokens(F.col("effective_text"), feed.stops))
    chosen = digest.daily_digest(matched.select("post_id", "screen_name", "created_at", stems.alias("stems")), k)
    return chosen.join(matched, "post_id").select(
        "day", "rank", "post_id", "screen_name", F.col("effective_text").alias("text"), "gain")


def recurring_phrases(spark: SparkSession, tables_dir: str, track: str = DEFAULT_TRACK, min_authors: int = 5) -> DataFrame:
    """Phrases of three words or more that many authors write in their own matched posts."""
    own = Feed(spark, tables_dir, track=track).matched().where(F.col("kind") == ORIGINAL)
    words = own.select("post_id", "screen_name", tokenize(clean_text_expr()).alias("words"))
    return passages.recurring_phrases(words, min_authors)


def word_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each plain word of the matched posts was used far more than usual."""
    return bursts.word_bursts(Feed(spark, tables_dir).words_to_group())


def shared_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that matched posts link to, with posts, authors and first time."""
    return discovery.shared_links(Feed(spark, tables_dir).matched())


def approx_distinct_authors_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct authors per day."""
    return sketches.approx_distinct_authors_per_day(Feed(spark, tables_dir).matched())


def stratified_post_sample(spark: SparkSession, tables_dir: str, p: float = 0.01) -> DataFrame:
    """An independent one-percent sample of matched posts from every day."""
    return sketches.stratified_post_sample(Feed(spark, tables_dir).matched(), p)


# ----- text stages -----------------------------------------------------------

def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned effective text of every post row."""
    return Feed(spark, tables_dir).posts().select("post_id", clean_text_expr().alias("clean"))


def clean_text_expr():
    from tagstream.functions.text import clean_text as clean

    return clean(F.col("effective_text"))


def tokenize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered white-space tokens of every post row's cleaned text."""
    return Feed(spark, tables_dir).posts().select("post_id", tokenize(clean_text_expr()).alias("tokens"))


def remove_stopwords(spark: SparkSession, tables_dir: str, stop_list: str = DEFAULT_LIST) -> DataFrame:
    """Tokens of every post row without stop words, order and repeats kept."""
    from tagstream.functions.text import remove_stopwords as drop

    feed = Feed(spark, tables_dir, stop_list=stop_list)
    return feed.posts().select("post_id", drop(tokenize(clean_text_expr()), feed.stops).alias("tokens"))


def stem_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Porter stems of every post row's remaining tokens, positions kept."""
    from tagstream.functions.text import remove_stopwords as drop

    feed = Feed(spark, tables_dir)
    tokens = drop(tokenize(clean_text_expr()), feed.stops)
    return feed.posts().select("post_id", stem_tokens(tokens).alias("stems"))


def stop_list_load(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> DataFrame:
    """A stop list's distinct words exactly as written, with first line and line count."""
    return _stop_list_load(tables.stop_words(spark, tables_dir), list_name)


def stem_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct token after stop-word removal, with its stem and counts."""
    feed = Feed(spark, tables_dir)
    return counts.stem_vocabulary(feed.posts(), feed.stops)


def stem_collision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stems shared by several surface tokens."""
    feed = Feed(spark, tables_dir)
    return counts.stem_collision_report(counts.stem_vocabulary(feed.posts(), feed.stops))


def normalize_posts(spark: SparkSession, tables_dir: str, track: str = DEFAULT_TRACK,
                    stop_list: str = DEFAULT_LIST) -> DataFrame:
    """One row per matched post row with its ordered stem list."""
    return Feed(spark, tables_dir, track=track, stop_list=stop_list).normalized()


def write_normalized_posts(spark: SparkSession, tables_dir: str, output: str,
                           track: str = DEFAULT_TRACK, stop_list: str = DEFAULT_LIST) -> None:
    """Write the normalized posts table as Parquet."""
    normalize_posts(spark, tables_dir, track, stop_list).write.mode("overwrite").parquet(output)


def normalized_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each matched post row's stems joined with single spaces."""
    return _normalized_text(Feed(spark, tables_dir).normalized())


def explode_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized posts as one row per kept word."""
    return _explode_words(Feed(spark, tables_dir).normalized())


# ----- word rows -------------------------------------------------------------

def word_backfill(spark: SparkSession, tables_dir: str, track: str = DEFAULT_TRACK,
                  stop_list: str = DEFAULT_LIST) -> DataFrame:
    """Every word of each matched post row, with its post's author, time, id and kind."""
    return Feed(spark, tables_dir, track=track, stop_list=stop_list).words()


def write_word_backfill(spark: SparkSession, tables_dir: str, output: str,
                        track: str = DEFAULT_TRACK, stop_list: str = DEFAULT_LIST) -> None:
    """Write the words table as Parquet, partitioned by the post's UTC day."""
    from tagstream.functions.text import utc_day

    words = word_backfill(spark, tables_dir, track, stop_list)
    (words.withColumn("day", utc_day(F.col("created_at")))
     .write.mode("overwrite").partitionBy("day").parquet(output))


def research_release(spark: SparkSession, tables_dir: str, track: str = DEFAULT_TRACK, stop_list: str = DEFAULT_LIST,
                     secret: bytes | None = None, min_authors: int = 5) -> DataFrame:
    """The words of matched posts for publication: coded authors and posts, no mentions, no rare words.

    Without a ``secret`` a new one is drawn and forgotten, so nobody can link
    the codes to ids or to another release.
    """
    feed = Feed(spark, tables_dir, track=track, stop_list=stop_list)
    matched = feed.matched(keep=("user",)).withColumn("user_id", F.col("user.id"))
    return release.research_release(matched, feed.stops, secret or os.urandom(32), min_authors)


def write_research_release(spark: SparkSession, tables_dir: str, output: str, secret: bytes, **options) -> None:
    """Write the release table, in an order that tells nothing about the order of its source."""
    research_release(spark, tables_dir, secret=secret, **options).orderBy("post", "pos").write.mode(
        "overwrite").parquet(output)


def word_stream_compat(spark: SparkSession, tables_dir: str, track: str = DEFAULT_TRACK,
                       stop_list: str = DEFAULT_LIST) -> DataFrame:
    """Word rows under the compat string rules (first line, single spaces, empty words kept)."""
    return Feed(spark, tables_dir, track=track, stop_list=stop_list).words_compat()


def format_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word rows rendered as eight-line text records."""
    return format_records(Feed(spark, tables_dir).words())


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences, posts and authors per (word, is_hashtag)."""
    return counts.word_counts(Feed(spark, tables_dir).words_to_group())


def hashtag_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and hashtag: distinct posts, distinct authors, occurrences."""
    return counts.hashtag_daily_counts(Feed(spark, tables_dir).words_to_group())


def author_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author and word: occurrences and distinct posts."""
    return counts.author_word_counts(Feed(spark, tables_dir).words_to_group())


def top_words_per_day(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent plain words of each day."""
    return counts.top_words_per_day(Feed(spark, tables_dir).words_to_group(), k)


def word_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily occurrences of each word beside the previous calendar day's."""
    return counts.word_day_over_day(Feed(spark, tables_dir).words_to_group())


def word_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When and in which post each word first appeared, and on how many days."""
    return counts.word_first_seen(Feed(spark, tables_dir).words_to_group())


def tfidf_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and plain word: tf x ln(days / days with the word)."""
    return counts.tfidf_by_day(Feed(spark, tables_dir).words_to_group())


def hashtag_spikes(spark: SparkSession, tables_dir: str, factor: float = 3.0, minimum: int = 20) -> DataFrame:
    """Hours where a hashtag's distinct posts jump above its trailing day average."""
    return counts.hashtag_spikes(Feed(spark, tables_dir).words_to_group(), factor, minimum)


def copy_campaigns(spark: SparkSession, tables_dir: str, min_posts: int = 3) -> DataFrame:
    """Normalized bodies shared by several distinct original posts."""
    return counts.copy_campaigns(Feed(spark, tables_dir).normalized(), min_posts)


def bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacent word pairs of matched post rows, counted."""
    return pairs.bigram_counts(Feed(spark, tables_dir).normalized())


def collocations_pmi(spark: SparkSession, tables_dir: str, min_count: int = 5) -> DataFrame:
    """Frequent word pairs scored by pointwise mutual information."""
    return pairs.collocations_pmi(pairs.bigram_counts(Feed(spark, tables_dir).normalized()), min_count)


def hashtag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of hashtags used together, with distinct posts and authors."""
    return pairs.hashtag_cooccurrence(Feed(spark, tables_dir).words_to_group())


def word_cooccurrence(spark: SparkSession, tables_dir: str, min_posts: int = 2) -> DataFrame:
    """Pairs of plain words found together in at least ``min_posts`` posts."""
    return pairs.word_cooccurrence(Feed(spark, tables_dir).words_to_group(), min_posts)


def hashtag_graph_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted PageRank of hashtags on their co-occurrence graph."""
    co = pairs.hashtag_cooccurrence(Feed(spark, tables_dir).words_to_group())
    edges = co.select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"),
                      F.col("posts").cast("double").alias("weight"))
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    return pagerank(both).select(F.col("node").alias("hashtag"), "rank")


def hashtag_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hashtag as the words that it runs together."""
    return hashtags.hashtag_words(tokenize_text(spark, tables_dir))


def hashtag_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected clusters of the hashtag co-occurrence graph."""
    words = Feed(spark, tables_dir).words()
    nodes = words.where(F.col("is_hashtag")).select(F.col("word").alias("node")).distinct()
    edges = pairs.hashtag_cooccurrence(words).select(F.col("tag_a").alias("a"), F.col("tag_b").alias("b"))
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("hashtag"), F.col("component").alias("cluster"), "size"
    )


def approx_distinct_words_per_hashtag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hashtag: estimated distinct plain words in the posts carrying it."""
    return sketches.approx_distinct_words_per_hashtag(Feed(spark, tables_dir).words_to_group())


def approx_top_words(spark: SparkSession, tables_dir: str, phi: float = 0.005) -> DataFrame:
    """Heavy-hitter words with estimated counts, from mergeable summaries."""
    return sketches.approx_top_words(Feed(spark, tables_dir).words(), phi)


def post_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: approximate median and high quantiles of words per post row."""
    return sketches.post_length_quantiles(Feed(spark, tables_dir).normalized())


# ----- labels and landed files -----------------------------------------------

def label_consensus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One consensus label per labelled post."""
    return counts.label_consensus(tables.sentiment_labels(spark, tables_dir))


def landed_post_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted landed lines as typed post rows."""
    return landed.accepted_posts(landed.parse_landed(tables.landed_lines(spark, tables_dir)))


def post_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post delivered, landed in files or known from reposts, once and as complete as possible."""
    parsed = landed.parse_landed(tables.landed_lines(spark, tables_dir))
    return archive.post_archive(tables.raw_posts(spark, tables_dir), landed.accepted_posts(parsed))


def write_post_archive(spark: SparkSession, tables_dir: str, output: str, quarantine_output: str) -> None:
    """Write the archive, and the landed lines that were rejected with their file and line number."""
    post_archive(spark, tables_dir).write.mode("overwrite").parquet(output)
    parsed = landed.parse_landed(tables.landed_lines(spark, tables_dir))
    landed.quarantined_lines(parsed).write.mode("overwrite").parquet(quarantine_output)


def write_landed_posts(lines: DataFrame, posts_output: str, quarantine_output: str) -> None:
    """Parse landed lines once, write the posts table and the quarantine table."""
    parsed = landed.parse_landed(lines).persist()
    try:
        landed.accepted_posts(parsed).write.mode("overwrite").parquet(posts_output)
        landed.quarantined_lines(parsed).write.mode("overwrite").parquet(quarantine_output)
    finally:
        parsed.unpersist()


def landed_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines read, accepted, rejected and with a bad time."""
    return landed.landed_file_audit(landed.parse_landed(tables.landed_lines(spark, tables_dir)))


def author_hashtag_affinity(spark: SparkSession, tables_dir: str, min_posts: int = 3) -> DataFrame:
    """Per author and hashtag: the author's share of posts with the tag against the stream's."""
    feed = Feed(spark, tables_dir)
    return counts.author_hashtag_affinity(feed.matched(), feed.words(), min_posts)
