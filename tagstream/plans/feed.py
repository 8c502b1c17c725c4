"""One followed feed: its tables, track, stop list and the derived DataFrames.

``Feed`` reads the configuration tables (tracked terms, stop list) once,
and hands out lazy DataFrames for the stages every job
shares: flattened posts, matched posts, stem lists and word rows.
"""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tagstream.operators.posts import flatten_posts, track_filter
from tagstream.operators.words import normalize_posts, post_words, words_for_posts
from tagstream.sources import tables
from tagstream.sources.stoplist import DEFAULT_LIST, read_stop_list_file, stop_word_set
from tagstream.sources.terms import DEFAULT_TRACK, Term, load_terms


FEW_SPLITS = 5


def spread(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Give a scan that lands in very few splits enough partitions to use every core.

    Only scans of a handful of splits are dealt out again, which moves little
    on a cluster of any size; larger inputs keep the splits of the file reader.
    """
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, FEW_SPLITS):
        return df.repartition(cores)
    return df


#: Deliveries whose words one task counts.  A split of a packed file may hold ten times as many.
POSTS_A_TASK = 50_000


class Feed:
    def __init__(self, spark: SparkSession, tables_dir: str, track: str = DEFAULT_TRACK,
                 stop_list: str = DEFAULT_LIST, stop_file: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.track = track
        self.stop_list = stop_list
        self.stop_file = stop_file

    @cached_property
    def raw(self) -> DataFrame:
        return spread(tables.raw_posts(self.spark, self.tables_dir), self.spark)

    @cached_property
    def terms(self) -> list[Term]:
        return load_terms(tables.tracked_terms(self.spark, self.tables_dir), self.track)

    @cached_property
    def all_terms(self) -> list[Term]:
        return load_terms(tables.tracked_terms(self.spark, self.tables_dir))

    @cached_property
    def stops(self) -> list[str]:
        if self.stop_file:
            return stop_word_set(read_stop_list_file(self.spark, self.stop_file), "file")
        return stop_word_set(tables.stop_words(self.spark, self.tables_dir), self.stop_list)

    def posts(self, keep: tuple[str, ...] = ()) -> DataFrame:
        return flatten_posts(self.raw, keep)

    def matched(self, keep: tuple[str, ...] = ()) -> DataFrame:
        return track_filter(self.posts(keep), self.terms)

    def normalized(self) -> DataFrame:
        return normalize_posts(self.matched(), self.stops)

    def words(self, extra: tuple[str, ...] = ()) -> DataFrame:
        if extra:
            return post_words(self.matched(extra), self.stops, extra)
        return post_words(self.matched(), self.stops)

    def in_small_parts(self, posts: DataFrame) -> DataFrame:
        """``posts`` of this feed, dealt out by id so that no task gets many more than ``POSTS_A_TASK``.

        Grouping words takes memory for each word of a task, many times the
        size of the packed posts, so tasks must not grow with the file splits.
        """
        deliveries = tables.raw_posts(self.spark, self.tables_dir).count()
        if deliveries <= POSTS_A_TASK:
            return posts
        return posts.repartition(max(math.ceil(deliveries / POSTS_A_TASK), self.spark.sparkContext.defaultParallelism),
                                 "post_id")

    def words_to_group(self) -> DataFrame:
        """The rows of ``words`` for jobs that group them, in parts that fit a task however large the files are."""
        return post_words(self.in_small_parts(self.matched()), self.stops)

    def words_compat(self) -> DataFrame:
        return words_for_posts(self.matched(), self.stops, compat=True)
