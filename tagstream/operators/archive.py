"""One archive of all posts, however each was collected.

A post can be known from its own deliveries, from landed files, or only from
reposts that quote it.  The archive has one row per post id, and fills every
column on its own from the best way that offers a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.functions.text import parse_post_time

VALUES = {"user_id": "bigint", "screen_name": "string", "created_at": "timestamp", "text": "string",
          "reposted_text": "string"}
#: Ways in which a post can be seen, best first.
WAYS = ("delivered", "landed", "reposted")


def _sightings(rows: DataFrame, way: int, **columns: Column) -> DataFrame:
    """``rows`` in one shape for all ways; columns that a way does not offer are null."""
    kinds = {"post_id": "bigint", "newest_first": "bigint", "file_name": "string", "line_no": "bigint", **VALUES}
    return rows.select(F.lit(way).alias("way"), *(
        columns.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in kinds.items())).where("post_id is not null")


def post_archive(raw: DataFrame, accepted: DataFrame) -> DataFrame:
    """One row per post id of ``raw`` deliveries, their originals and ``accepted`` landed posts.

    Deliveries come before landed lines, and these before what reposts tell.
    Within a way the newest row with a value gives it; of several at one time,
    the smallest value counts.  Adding the same input again changes nothing.
    """
    newest = -F.unix_micros("received_at")
    original = F.col("retweeted_status")
    seen = (
        _sightings(raw, 0, post_id=F.col("id"), newest_first=newest, user_id=F.col("user.id"),
                   screen_name=F.col("user.screen_name"), created_at=parse_post_time(F.col("created_at")),
                   text=F.col("text"), reposted_text=original["text"])
        .unionByName(_sightings(accepted, 1, **{c: F.col(c) for c in (
            "post_id", "file_name", "line_no", "screen_name", "created_at", "text", "reposted_text")}))
        .unionByName(_sightings(raw, 2, post_id=original["id"], newest_first=newest, user_id=original["user"]["id"],
                                screen_name=original["user"]["screen_name"],
                                created_at=parse_post_time(original["created_at"]), text=original["text"]))
    )

    def best(name: str) -> Column:
        known = F.col(name).isNotNull()
        newest_of = lambda way: F.min(F.when(known & (F.col("way") == way), F.struct("newest_first", name)))[name]
        last_line = F.max(F.when(known & (F.col("way") == 1), F.struct("file_name", "line_no", name)))[name]
        return F.coalesce(newest_of(0), last_line, newest_of(2)).alias(name)

    return seen.groupBy("post_id").agg(
        *map(best, VALUES), F.element_at(F.array(*map(F.lit, WAYS)), F.min("way") + 1).alias("source"))
