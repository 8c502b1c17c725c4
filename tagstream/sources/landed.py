"""Landed JSON-lines post files: parsing, quarantine and file-level audit.

A line is accepted when it is a JSON object whose ``id`` is a JSON integer
that fits 64 bits.  Blank lines, invalid or truncated JSON, and a missing,
null, quoted or fractional id are rejected with a reason.  A bad
``created_at`` does not reject a line; the time is just null.

Files can be read as a batch (``read_landed_files``) or as a stream
(``stream_landed_files``).  Lines are read with the splittable text reader and
numbered per file from their split and their order inside it, because line
numbers are part of the quarantine record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstream.functions.text import parse_post_time, post_kind
from tagstream.sources.tables import LANDED_POST_SCHEMA

ACCEPTED_COLUMNS = [
    "file_name", "line_no", "post_id", "screen_name", "created_at", "text", "reposted_text", "kind",
]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def _reason(line: Column, parsed: Column) -> Column:
    is_blank = line.isNull() | line.rlike("^[ \\t\\n\\x0B\\f\\r]*$")
    # The JSON functions ignore what follows a complete object.  Set inside another
    # object, such a line breaks it or adds keys.
    framed = F.concat(F.lit('{"line":'), line, F.lit(',"end":0}'))
    alone = F.try_parse_json(framed).isNotNull() & (
        F.json_object_keys(framed) == F.array(F.lit("line"), F.lit("end")))
    is_object = F.json_object_keys(line).isNotNull() & F.coalesce(alone, F.lit(False))
    id_text = F.get_json_object(line, "$.id")
    integer_text = id_text.rlike("^-?(0|[1-9][0-9]*)$")
    return (
        F.when(is_blank, F.lit("blank line"))
        .when(~is_object, F.lit("invalid json"))
        .when(id_text.isNull(), F.lit("missing id"))
        .when(~integer_text | parsed["id"].isNull(), F.lit("id not an integer"))
    )


def parse_landed(lines: DataFrame) -> DataFrame:
    """``lines(file_name, line_no, line)`` -> the same rows plus parsed fields and ``reason``.

    ``reason`` is null for accepted lines.
    """
    parsed = F.from_json(F.col("line"), LANDED_POST_SCHEMA, {"mode": "PERMISSIVE"})
    with_parsed = lines.select("file_name", "line_no", "line", parsed.alias("p"))
    reposted = F.col("p.retweeted_status.text")
    return with_parsed.select(
        "file_name", "line_no", "line",
        _reason(F.col("line"), F.col("p")).alias("reason"),
        F.col("p.id").alias("post_id"),
        F.col("p.user.screen_name").alias("screen_name"),
        parse_post_time(F.col("p.created_at")).alias("created_at"),
        F.col("p.text").alias("text"),
        reposted.alias("reposted_text"),
        post_kind(reposted).alias("kind"),
    )


def accepted_posts(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*ACCEPTED_COLUMNS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def as_post_rows(accepted: DataFrame) -> DataFrame:
    """Accepted landed posts in the flattened post shape the word jobs take."""
    return accepted.select(
        "post_id", "screen_name", "created_at", "text", "reposted_text",
        F.coalesce("reposted_text", "text").alias("effective_text"), "kind",
    )


def landed_file_audit(parsed: DataFrame) -> DataFrame:
    """Per file: lines read, accepted, rejected, accepted with a bad time, time span."""
    accepted = F.col("reason").isNull()
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(accepted, 1)).alias("accepted"),
        F.count(F.when(~accepted, 1)).alias("rejected"),
        F.count(F.when(accepted & F.col("created_at").isNull(), 1)).alias("bad_time"),
        F.min(F.when(accepted, F.col("created_at"))).alias("first_post_at"),
        F.max(F.when(accepted, F.col("created_at"))).alias("last_post_at"),
    )


def read_lines(reader) -> DataFrame:
    """Line rows of text files with where each came from: file, split start, read order."""
    return reader.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """``(file_name, block_start, line)`` rows in read order -> ``(file_name, line_no, line)``.

    A split's lines arrive in file order, so a line's number is its position in
    its split plus the lines of the file's earlier splits.  Each window covers
    one split (bounded by the reader's split size) or one file's list of
    splits, never a whole large file.
    """
    ordered = lines.withColumn("seq", F.monotonically_increasing_id())
    in_split = Window.partitionBy("file_name", "block_start").orderBy("seq")
    positioned = ordered.withColumn("pos", F.row_number().over(in_split))
    sizes = positioned.groupBy("file_name", "block_start").agg(F.max("pos").alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    return positioned.join(offsets, ["file_name", "block_start"]).select(
        "file_name", (F.col("offset") + F.col("pos")).cast("bigint").alias("line_no"), "line"
    )


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed JSON-lines files as numbered lines (batch)."""
    return number_lines(read_lines(spark.read.text(path)))


def stream_landed_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                        max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Landed JSON-lines files as a stream of ``(file_name, block_start, line)`` rows.

    Each micro-batch holds whole files; number them with ``number_lines``.  Its
    size can be bounded by files or by bytes, not by both.  Bytes suit many small files.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return read_lines(reader.text(path))
