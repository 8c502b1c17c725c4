"""Finding things in the conversation: shared links, hashtags worth tracking, posts by keyword, words that set tracks apart."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstream.functions.text import is_hashtag, is_kept_word, normalize_text_tokens
from tagstream.operators.words import with_stems
from tagstream.session import stored
from tagstream.sources.terms import Term, matches_terms

_LINK = "(?i)https?://[^ \\t\\n\\x0B\\f\\r]*"
_HASHTAG = "(?<![\\p{L}\\p{Nd}_])#[\\p{L}\\p{M}\\p{Nd}_]+"


def shared_links(posts: DataFrame) -> DataFrame:
    """Per link in the posts' effective texts: distinct posts, authors and first time.

    Marks that end a sentence are not part of a link.  Scheme and host are
    lower-cased; the rest of a link is kept as written.
    """
    found = posts.select("post_id", "screen_name", "created_at", F.explode(
        F.regexp_extract_all("effective_text", F.lit(_LINK), 0)).alias("written"))
    cut = found.withColumn("written", F.rtrim("written", F.lit(".,;:!?)")))
    parts = cut.withColumn("site", F.regexp_extract("written", "^[^:]*://[^/?#]*", 0))
    links = parts.select(
        "post_id", "screen_name", "created_at",
        F.concat(F.lower("site"), F.expr("substring(written, length(site) + 1)")).alias("link"),
        F.lower(F.regexp_extract("site", "://(.*)$", 1)).alias("host"))
    return links.where("host != ''").groupBy("link", "host").agg(
        F.count_distinct("post_id").alias("posts"), F.count_distinct("screen_name").alias("authors"),
        F.min("created_at").alias("first_at"))


def track_expansion(posts: DataFrame, terms: list[Term]) -> DataFrame:
    """Hashtags of matched posts that would bring in posts the track misses.

    ``lift`` compares the matched share of a hashtag's posts with that of all posts.
    """
    spellings = sorted({t.normalized for t in terms})
    tags = F.regexp_extract_all(F.lower("effective_text"), F.lit(_HASHTAG), 0)
    per_post = posts.groupBy("post_id").agg(
        F.max(F.coalesce(matches_terms(F.col("effective_text"), spellings), F.lit(False))).alias("matched"),
        F.array_distinct(F.flatten(F.collect_set(tags))).alias("tags"))
    # The row without a hashtag counts all posts, so one pass gives the totals too.
    counted = stored(
        per_post.select("matched", F.explode(F.array_append("tags", F.lit(None).cast("string"))).alias("hashtag"))
        .groupBy("hashtag").agg(F.count("*").alias("posts"), F.count_if("matched").alias("matched")), "hashtag-posts")
    total = counted.where("hashtag is null").first()
    share = total.matched / total.posts if total and total.matched else 1.0
    return (
        counted.where(F.col("hashtag").isNotNull() & ~F.col("hashtag").isin(spellings))
        .where("matched > 0 and posts > matched")
        .select("hashtag", "posts", "matched", (F.col("posts") - F.col("matched")).alias("new_posts"),
                (F.col("matched") / F.col("posts") / F.lit(share)).alias("lift"))
    )


def post_search(raw: DataFrame, queries: DataFrame, stop_words: Iterable[str], k: int = 10) -> DataFrame:
    """The k best original posts for each of ``queries(term_id, term)``, by BM25 over stems.

    A post is its earliest delivery.  Queries are a job parameter: their stems
    become literals, so only stems that are asked for leave the posts' rows.
    """
    stops = list(stop_words)
    asked = stored(queries.select("term_id", F.explode(F.array_distinct(
        normalize_text_tokens(F.col("term"), stops))).alias("stem")), "query-stems")
    wanted = [r.stem for r in asked.select("stem").distinct().collect()]
    first = F.min(F.struct("received_at", F.col("text").isNull().alias("no_text"), "text",
                           F.col("retweeted_status.text").isNotNull().alias("is_repost")))
    originals = raw.groupBy(F.col("id").alias("post_id")).agg(first.alias("d")).where("not d.is_repost")
    stems = originals.select("post_id", normalize_text_tokens(F.col("d.text"), stops).alias("stems"))
    docs = stored(stems.select("post_id", F.size("stems").alias("length"),
                               F.filter("stems", lambda s: s.isin(wanted)).alias("hits")), "search-posts")
    size = docs.agg(F.count("*").alias("posts"), F.avg("length").alias("length")).first()
    hits = docs.select("post_id", "length", "hits", F.explode(F.array_distinct("hits")).alias("stem")).select(
        "post_id", "length", "stem", F.expr("size(filter(hits, s -> s = stem))").alias("f"))
    in_posts = hits.groupBy("stem").agg(F.count("*").alias("n"))
    weight = F.log(1 + (size.posts - F.col("n") + 0.5) / (F.col("n") + 0.5))
    # One row for each stem of each query, so the table is as small as the queries are.
    weighted = F.broadcast(asked.join(in_posts, "stem").select("term_id", "stem", weight.alias("weight")))
    part = F.col("weight") * 2.2 * F.col("f") / (
        F.col("f") + 1.2 * (0.25 + 0.75 * F.col("length") / (size.length or 1.0)))
    best = Window.partitionBy("term_id").orderBy(F.desc("score"), "post_id")
    return (
        hits.join(weighted, "stem").groupBy("term_id", "post_id").agg(F.round(F.sum(part), 6).alias("score"))
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("term_id", "rank", "post_id", "score")
    )


def track_contrast(posts: DataFrame, terms: list[Term], stop_words: Iterable[str]) -> DataFrame:
    """Per track and plain word: in how many of its posts and of all others it occurs, and how telling that is.

    The score is the difference of the word's log odds inside and outside the
    track, in standard errors, with the word's use in all posts as prior; it
    is null where no other word was used.  Repeats and redeliveries of a post
    don't count again.
    """
    tracks = sorted({t.track for t in terms})
    if not tracks:
        return posts.sparkSession.createDataFrame(
            [], "track string, word string, posts bigint, other_posts bigint, score double")
    in_track = [f"in_{i}" for i in range(len(tracks))]
    # Texts are read once; each post then has its words and tracks in one row, whichever delivery they come from.
    plain = F.filter("stems", lambda s: ~is_hashtag(s) & is_kept_word(s))
    matches = [F.coalesce(matches_terms(F.col("effective_text"), [t.normalized for t in terms if t.track == track]),
                          F.lit(False)).alias(name) for track, name in zip(tracks, in_track)]
    read = with_stems(posts.select("post_id", "effective_text", *matches), stop_words, ["post_id", *in_track])
    members = read.groupBy("post_id").agg(
        F.array_distinct(F.flatten(F.collect_list(F.array_distinct(plain)))).alias("words"),
        *(F.max(name).alias(name) for name in in_track))
    counts = stored(members.select(F.explode("words").alias("word"), *in_track).groupBy("word").agg(
        F.count("*").alias("all_posts"), *(F.count_if(name).alias(name) for name in in_track)), "track-word-counts")
    everything, *inside = counts.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("all_posts", *in_track))).first()

    rows = counts.select("word", "all_posts", F.explode(F.array(*(
        F.struct(F.lit(track).alias("track"), F.col(name).alias("posts"), F.lit(total).cast("bigint").alias("total"))
        for track, name, total in zip(tracks, in_track, inside)))).alias("t")).select(
        "t.*", "word", "all_posts", (F.col("all_posts") - F.col("t.posts")).alias("other_posts"))

    def log_odds(uses: str, total: Column) -> Column:
        smoothed = F.col(uses) + F.col("all_posts")
        return F.ln(F.try_divide(smoothed, total + everything - smoothed))

    error = F.sqrt(1 / (F.col("posts") + F.col("all_posts")) + 1 / (F.col("other_posts") + F.col("all_posts")))
    score = (log_odds("posts", F.col("total")) - log_odds("other_posts", everything - F.col("total"))) / error
    return rows.select("track", "word", "posts", "other_posts", score.alias("score"))
