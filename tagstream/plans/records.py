"""Text-record jobs: write word rows as eight-line records and read them back."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tagstream.functions.records import cut_records, format_records, records_as_text
from tagstream.plans.feed import Feed
from tagstream.session import work_dir
from tagstream.streaming.text_sink import read_record_files, write_text_batch


def batch_text_sink(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Write the word records as one batch folder and return the records read back."""
    out = location or posixpath.join(work_dir(spark, "records"), "out")
    records = format_records(Feed(spark, tables_dir).words())
    write_text_batch(records, out)
    return records_as_text(cut_records(read_record_files(spark, out)))
