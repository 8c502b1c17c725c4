"""Eight-line text records: how word rows are written as plain text and read back.

A record is word, screen name, date, post id, kind and hashtag flag, each
followed by a newline, then one more newline; the text writer adds the last
newline, so every record is exactly eight lines on disk.  The date is the
post time in UTC as 'EEE MMM dd HH:mm:ss zzz yyyy' with English names.  A
null field is written as the empty string, never skipped.

Records cannot be split on blank lines (an empty flag shifts the boundary),
so readers take whole files and cut them every eight lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.functions.text import HASHTAG_FLAG

RECORD_LINES = 8
_DATE_FORMAT = "EEE MMM dd HH:mm:ss 'UTC' yyyy"


def record_date(ts: Column) -> Column:
    """Format a timestamp in UTC, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), _DATE_FORMAT)


def record_text(word: Column, screen_name: Column, created_at: Column, post_id: Column,
                kind: Column, is_hashtag: Column) -> Column:
    flag = F.when(is_hashtag, F.lit(HASHTAG_FLAG)).otherwise(F.lit(""))
    fields = [word, screen_name, record_date(created_at), post_id.cast("string"), kind, flag]
    return F.concat(*[F.concat(F.coalesce(f, F.lit("")), F.lit("\n")) for f in fields], F.lit("\n"))


def format_records(words: DataFrame) -> DataFrame:
    """Word rows -> ``record`` strings (without the writer's final newline)."""
    return words.select(
        record_text(F.col("word"), F.col("screen_name"), F.col("created_at"), F.col("post_id"),
                    F.col("kind"), F.col("is_hashtag")).alias("record")
    )


def cut_records(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``files(value, ...)`` with whole file texts -> one row per record, as its 8 lines.

    Each file is split once; records are slices of that one array.
    """
    split = files.select(*keep, F.split(F.col("value"), "\n").alias("all_lines"))
    lines = F.col("all_lines")
    n_records = F.floor(F.size(lines) / RECORD_LINES).cast("int")
    starts = F.sequence(F.lit(0), n_records - 1)
    records = F.transform(starts, lambda i: F.slice(lines, i * RECORD_LINES + 1, RECORD_LINES))
    return split.where(n_records > 0).select(*keep, F.explode(records).alias("lines"))


def records_as_text(cut: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cut records back to the record string the writer was given."""
    first_seven = F.slice(F.col("lines"), 1, RECORD_LINES - 1)
    return cut.select(*keep, F.concat(F.array_join(first_seven, "\n"), F.lit("\n")).alias("record"))


def parse_records(cut: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cut records -> typed word rows."""
    def line(i: int) -> Column:
        return F.col("lines")[i]

    date_text = line(2)
    created = F.try_to_timestamp(F.substring(date_text, 5, 1 << 20), F.lit("MMM dd HH:mm:ss zzz yyyy"))
    return cut.select(
        line(0).alias("word"),
        line(1).alias("screen_name"),
        F.when(date_text.rlike("^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "), created).alias("created_at"),
        F.when(line(3).rlike("^-?[0-9]+$"), line(3).cast("bigint")).alias("post_id"),
        line(4).alias("kind"),
        (line(5) == F.lit(HASHTAG_FLAG)).alias("is_hashtag"),
        *keep,
    )
