"""Keep a words table current as post deliveries arrive in batches.

The table is Parquet partitioned by the post's UTC day and keyed by post id.
A ledger beside it notes every delivery that was merged: post id,
``received_at`` and day, also for posts without words.  Merging a batch:

1. keeps each post id's newest delivery in the batch;
2. looks up in the ledger which of those are at least as new as what was
   merged before (the winners), and in which days their old rows may be;
3. rebuilds only the day partitions that hold a winner's old rows or receive
   its new rows: old rows of winners are dropped, their new word rows added;
4. writes those partitions with dynamic partition overwrite.

The rebuilt partitions are checkpointed to the shared folder before the
write, so the job never overwrites a path it is still reading.  Merging the
same batch twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from pyspark.sql.utils import AnalysisException

from tagstream.functions.text import parse_post_time, utc_day
from tagstream.operators.posts import flatten_posts, track_filter
from tagstream.operators.words import WORD_COLUMNS, post_words
from tagstream.session import enable_checkpoints, stored
from tagstream.sources.terms import Term

NO_DAY = "none"
WORDS_TABLE = ("post_id bigint, screen_name string, created_at timestamp, kind string, pos int, word string, "
               "is_hashtag boolean, received_at timestamp, day string")


def _day_key(ts) -> F.Column:
    # A letter prefix keeps partition discovery from reading the key as a date.
    return F.coalesce(F.concat(F.lit("d"), F.date_format(utc_day(ts), "yyyyMMdd")), F.lit(NO_DAY))


def open_words_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored words table; a folder in which no row was ever written is an empty one."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.createDataFrame([], WORDS_TABLE)


def _read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table, or None where its folder does not exist yet; other errors pass on."""
    try:
        return open_words_table(spark, path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def ledger_path(table: str) -> str:
    return table.rstrip("/") + "-ledger"


def merge_words(spark: SparkSession, table: str, batch_raw: DataFrame, terms: list[Term],
                stop_words: list[str]) -> None:
    """Upsert the word rows of one batch of raw deliveries into the words table at ``table``."""
    enable_checkpoints(spark)
    latest = (
        batch_raw.groupBy("id")
        .agg(F.max_by(F.struct(*[F.col(c) for c in batch_raw.columns]), F.col("received_at")).alias("r"))
        .select("r.*")
    )
    existing, ledger = _read_table(spark, table), _read_table(spark, ledger_path(table))
    days = []
    if ledger is None:
        winners = stored(latest, "newest-deliveries")
    else:
        known = (ledger.join(latest.select(F.col("id").alias("post_id")), "post_id", "left_semi")
                 .groupBy("post_id").agg(F.max("received_at").alias("held_at"), F.collect_set("day").alias("days")))
        winners = latest.join(known, latest.id == known.post_id, "left").where(
            F.col("held_at").isNull() | (F.col("received_at") >= F.col("held_at"))).checkpoint(eager=True)
        days = [r.day for r in winners.select(F.explode("days").alias("day")).distinct().collect()]
        winners = winners.drop("post_id", "held_at", "days")
    # Noted before the words are written: after a failure in between, the same
    # batch wins again and finds its old rows by any day noted for the post.
    winners.select(F.col("id").alias("post_id"), "received_at",
                   _day_key(parse_post_time(F.col("created_at"))).alias("day")).write.mode("append").parquet(
        ledger_path(table))
    new_words = post_words(
        track_filter(flatten_posts(winners, keep=("received_at",)), terms), stop_words, extra=("received_at",)
    ).withColumn("day", _day_key(F.col("created_at")))
    if existing is None:
        new_words.write.mode("overwrite").partitionBy("day").parquet(table)
        return
    # Splitting and stemming posts is the costly part, so it is done once for all uses below.
    new_words = stored(new_words, "new-words")
    winner_ids = winners.select(F.col("id").alias("post_id"))
    old_rows = existing.where(F.col("day").isin(days)).join(winner_ids, "post_id", "left_semi")
    touched = [r.day for r in old_rows.select("day").union(new_words.select("day")).distinct().collect()]
    kept = existing.where(F.col("day").isin(touched)).join(winner_ids, "post_id", "left_anti")
    # One empty marker row per touched day, so a day whose rows all went away
    # is still overwritten; readers skip rows without a post id.
    markers = spark.createDataFrame([(d,) for d in touched], "day string").select(
        *[F.lit(None).cast(existing.schema[c].dataType).alias(c) for c in WORD_COLUMNS + ["received_at"]],
        "day",
    )
    rebuilt = (
        kept.where(F.col("post_id").isNotNull())
        .unionByName(new_words.select(*WORD_COLUMNS, "received_at", "day"))
        .unionByName(markers)
        .checkpoint(eager=True)
    )
    (rebuilt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(table))


def overwrite_days(spark: SparkSession, table: str, rows: DataFrame, days: list) -> None:
    """Replace the partitions of ``days`` by those of ``rows``; a day without rows ends up empty.

    An emptied day keeps one row of nulls, which ``read_words_table`` skips.
    """
    enable_checkpoints(spark)
    in_days = F.col("day").isin([d for d in days if d is not None])
    if None in days:
        in_days = in_days | F.col("day").isNull()
    rebuilt = rows.where(in_days & F.col("post_id").isNotNull()).checkpoint(eager=True)
    filled = {r.day for r in rebuilt.select("day").distinct().collect()}
    emptied = spark.createDataFrame([(d,) for d in days if d not in filled],
                                    StructType([StructField("day", rows.schema["day"].dataType)]))
    (rebuilt.unionByName(emptied, allowMissingColumns=True).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(table))


def read_words_table(spark: SparkSession, table: str) -> DataFrame:
    return open_words_table(spark, table).where(F.col("post_id").isNotNull()).select(*WORD_COLUMNS)
