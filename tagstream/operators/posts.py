"""Post-level operators: flattening, track filters, redeliveries and lateness.

``flatten_posts`` turns raw deliveries into typed post rows.  A repost keeps
its own id, author and time; only its text is taken from the original, one
level deep.  All operators here are narrow or aggregate with map-side
combine, so a hot author or a viral original never lands whole in one task.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagstream.functions.text import parse_post_time, post_kind
from tagstream.sources.terms import Term, found_terms, matches_terms

POST_COLUMNS = [
    "post_id", "screen_name", "created_at", "text", "reposted_text", "effective_text", "kind",
]


def flatten_posts(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw deliveries -> typed post rows; redeliveries stay separate rows.

    ``keep`` names extra raw columns to carry along (for example ``received_at``).
    """
    reposted = F.col("retweeted_status.text")
    return raw.select(
        F.col("id").alias("post_id"),
        F.col("user.screen_name").alias("screen_name"),
        parse_post_time(F.col("created_at")).alias("created_at"),
        F.col("text"),
        reposted.alias("reposted_text"),
        F.coalesce(reposted, F.col("text")).alias("effective_text"),
        post_kind(reposted).alias("kind"),
        *[F.col(c) for c in keep],
    )


def track_filter(posts: DataFrame, terms: list[Term]) -> DataFrame:
    """Keep post rows whose effective text mentions any of the terms."""
    return posts.where(matches_terms(F.col("effective_text"), [t.normalized for t in terms]))


def track_term_matches(posts: DataFrame, terms: list[Term]) -> DataFrame:
    """For every term row: matching post rows, distinct posts and distinct authors.

    Every post is searched for all terms at once; the (spelling, post) pairs
    found are counted with partial aggregation.
    """
    spellings = [t.normalized for t in terms]
    per_spelling = (
        posts.select("post_id", "screen_name",
                     F.explode(found_terms(F.col("effective_text"), spellings)).alias("normalized"))
        .groupBy("normalized")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count_distinct("post_id").alias("distinct_posts"),
            F.count_distinct("screen_name").alias("authors"),
        )
    )
    term_rows = posts.sparkSession.createDataFrame(
        [(t.term_id, t.track, t.term, t.normalized) for t in terms],
        "term_id bigint, track string, term string, normalized string",
    )
    return (
        term_rows.join(F.broadcast(per_spelling), "normalized", "left")
        .select(
            "term_id", "track", "term",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
              for c in ("posts", "distinct_posts", "authors")],
        )
    )


def _micros(moment) -> int | None:
    return None if moment is None else round(moment.timestamp() * 1_000_000)


def track_window_filter(posts: DataFrame, terms: list[Term]) -> DataFrame:
    """One row per (post row, track) with at least one term active at the post's time.

    A term counts when ``added_at <= created_at`` and it was not removed by
    then.  ``terms`` is the number of distinct normalized counting terms.
    Everything is evaluated per row, with the terms' times as a constant: no shuffle.
    """
    times: dict[str, list[dict]] = {}
    for t in terms:
        times.setdefault(t.normalized, []).append(
            {"track": t.track, "term": t.normalized, "since": _micros(t.added_at), "until": _micros(t.removed_at)})
    known = F.from_json(F.lit(json.dumps(times)),
                        "map<string, array<struct<track: string, term: string, since: bigint, until: bigint>>>")
    created = F.unix_micros("created_at")
    found = F.transform(found_terms(F.col("effective_text"), list(times)), lambda s: F.element_at(known, s))
    active = F.filter(F.flatten(found), lambda t: (t["since"] <= created) & (
        t["until"].isNull() | (created < t["until"])))
    eligible = posts.where(F.col("created_at").isNotNull() & F.col("effective_text").isNotNull())
    per_track = eligible.select(*POST_COLUMNS, active.alias("active")).select(
        "*", F.explode(F.array_distinct("active.track")).alias("track"))
    own = F.filter("active", lambda t: t["track"] == F.col("track"))
    return per_track.select(
        *POST_COLUMNS, "track", F.size(F.array_distinct(F.transform(own, lambda t: t["term"]))).alias("terms"))


def posts_dedup(raw: DataFrame) -> DataFrame:
    """One row per id: the earliest-received delivery, plus the delivery count."""
    columns = raw.columns
    first = F.min_by(F.struct(*[F.col(c) for c in columns]), F.col("received_at"))
    return (
        raw.groupBy("id")
        .agg(first.alias("d"), F.count(F.lit(1)).alias("deliveries"))
        .select(*[F.col(f"d.{c}").alias(c) for c in columns], "deliveries")
    )


def late_posts(raw: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Deliveries received more than ``threshold_seconds`` after creation, or before it."""
    posts = flatten_posts(raw, keep=("received_at",))
    delay = (F.unix_micros("received_at") - F.unix_micros("created_at")) / F.lit(1e6)
    lateness = (
        F.when(delay > threshold_seconds, F.lit("late"))
        .when(delay < 0, F.lit("early"))
    )
    return (
        posts.where(F.col("created_at").isNotNull())
        .select("post_id", "screen_name", "created_at", "received_at",
                delay.alias("delay_seconds"), lateness.alias("lateness"))
        .where(F.col("lateness").isNotNull())
    )


def author_renames(raw: DataFrame) -> DataFrame:
    """Accounts seen under two or more exact screen names, with when each was seen."""
    names = raw.groupBy(F.col("user.id").alias("user_id"), F.col("user.screen_name").alias("screen_name")).agg(
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
        F.count(F.lit(1)).alias("rows"),
    )
    per_user = Window.partitionBy("user_id")
    return (
        names.where(F.col("screen_name").isNotNull())
        .withColumn("n_names", F.count(F.lit(1)).over(per_user))
        .where(F.col("n_names") > 1)
        .drop("n_names")
    )


def author_activity_profile(raw: DataFrame) -> DataFrame:
    """Per account: distinct posts and reposts, active span and latest screen name.

    Deliveries are first combined per (account, post id), so both distinct
    counts come from one cheap second aggregation.
    """
    created = parse_post_time(F.col("created_at"))
    name_key = F.struct(F.col("received_at"), F.col("user.screen_name"))
    per_post = raw.groupBy(F.col("user.id").alias("user_id"), F.col("id")).agg(
        F.max(F.col("retweeted_status").isNotNull()).alias("is_repost"),
        F.max(F.col("retweeted_status").isNull()).alias("is_post"),
        F.min(created).alias("first_at"),
        F.max(created).alias("last_at"),
        F.max_by(F.col("user.screen_name"), name_key).alias("name"),
        F.max(name_key).alias("name_key"),
    )
    return per_post.groupBy("user_id").agg(
        F.count(F.when(F.col("is_post"), 1)).alias("posts"),
        F.count(F.when(F.col("is_repost"), 1)).alias("reposts"),
        F.min("first_at").alias("first_post_at"),
        F.max("last_at").alias("last_post_at"),
        F.max_by(F.col("name"), F.col("name_key")).alias("latest_name"),
    )
