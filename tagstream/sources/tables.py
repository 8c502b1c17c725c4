"""Table readers and the fixed schemas of the post feed.

Tables are Parquet files named ``<name>.parquet`` inside one folder.  Readers
return lazy DataFrames, so Catalyst prunes columns and pushes filters into the
scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

# One delivered post as the feed sends it.
RAW_POST_SCHEMA = (
    "id bigint, created_at string, text string, "
    "user struct<id: bigint, screen_name: string>, "
    "retweeted_status struct<id: bigint, created_at: string, text: string, "
    "user: struct<id: bigint, screen_name: string>>, "
    "lang string, received_at timestamp"
)

# The fields a landed JSON post line is read with; other fields are ignored.
LANDED_POST_SCHEMA = (
    "id bigint, created_at string, text string, "
    "user struct<screen_name: string>, retweeted_status struct<text: string>"
)


def table_path(tables_dir: str, name: str) -> str:
    return posixpath.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def raw_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_posts")


def landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_lines")


def stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stop_words")


def tracked_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tracked_terms")


def sentiment_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sentiment_labels")
