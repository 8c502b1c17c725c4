"""The word stream: landed JSON post files in, word records out, one folder per micro-batch.

Files are read as a Structured Streaming file source and cut into numbered
lines.  Each micro-batch is handled in ``foreachBatch``:

* accepted lines go through the word rules (track filter, clean, tokenize,
  stop words, stem, explode) and are written as text records under
  ``<records>/batch_ms=<ms>`` and as typed rows under ``<words>/batch_id=<id>``;
* rejected lines go to ``<quarantine>/batch_id=<id>`` with file, line and reason.

The folder names come from the batch id and the batch timestamp, both of
which Spark records in the checkpoint before the batch runs, so a batch that
is re-run after a failure overwrites exactly its own folders: nothing is lost
and nothing is written twice.  A batch without words writes no record folder.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagstream.functions.records import cut_records, format_records, parse_records
from tagstream.operators.posts import track_filter
from tagstream.operators.words import words_for_posts
from tagstream.sources import landed
from tagstream.sources.terms import Term
from tagstream.streaming.text_sink import read_record_files, write_text_batch


@dataclass(frozen=True)
class WordStreamPaths:
    landing: str
    records: str
    words: str
    quarantine: str
    checkpoint: str


def word_batch(parsed: DataFrame, terms: list[Term], stop_words: list[str], compat: bool = False) -> DataFrame:
    """Word rows of one batch of parsed landed lines."""
    posts = landed.as_post_rows(landed.accepted_posts(parsed))
    return words_for_posts(track_filter(posts, terms), stop_words, compat)


def start_word_stream(spark: SparkSession, paths: WordStreamPaths, terms: list[Term],
                      stop_words: list[str], trigger_seconds: int = 30, backfill: bool = False,
                      max_files_per_trigger: int | None = None, compat: bool = False,
                      max_bytes_per_trigger: int | None = None) -> StreamingQuery:
    """Start the word stream; ``backfill=True`` processes what has landed and stops."""
    lines = landed.stream_landed_files(spark, paths.landing, max_files_per_trigger, max_bytes_per_trigger)
    stamped = lines.withColumn("batch_ms", F.unix_millis(F.current_timestamp()))

    def handle(batch: DataFrame, batch_id: int) -> None:
        stamp = batch.select("batch_ms").limit(1).collect()
        if not stamp:
            return
        batch_ms = int(stamp[0].batch_ms)
        parsed = landed.parse_landed(landed.number_lines(batch.drop("batch_ms"))).persist()
        try:
            words = word_batch(parsed, terms, stop_words, compat).persist()
            try:
                write_text_batch(format_records(words), paths.records, batch_ms=batch_ms)
                (words.withColumn("batch_ms", F.lit(batch_ms))
                 .write.mode("overwrite").parquet(posixpath.join(paths.words, f"batch_id={batch_id}")))
            finally:
                words.unpersist()
            (landed.quarantined_lines(parsed)
             .write.mode("overwrite").parquet(posixpath.join(paths.quarantine, f"batch_id={batch_id}")))
        finally:
            parsed.unpersist()

    writer = (
        stamped.writeStream.foreachBatch(handle)
        .option("checkpointLocation", paths.checkpoint)
    )
    if backfill:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def read_stream_words(spark: SparkSession, words_path: str) -> DataFrame:
    """All word rows the stream has written, without the batch columns."""
    return (
        spark.read.option("basePath", words_path).parquet(posixpath.join(words_path, "batch_id=*"))
        .drop("batch_id", "batch_ms")
    )


def read_stream_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return (
        spark.read.option("basePath", quarantine_path).parquet(posixpath.join(quarantine_path, "batch_id=*"))
        .drop("batch_id")
    )


def word_records_readback(spark: SparkSession, records_path: str) -> DataFrame:
    """Record folders read back into typed word rows, with each folder's batch_ms."""
    return parse_records(cut_records(read_record_files(spark, records_path), keep=("batch_ms",)), keep=("batch_ms",))
