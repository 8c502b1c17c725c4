"""Plain-text record folders: one folder per batch, named ``batch_ms=<epoch ms>``.

``write_text_batch`` writes one batch of records under ``<location>/batch_ms=<ms>``
where ms is the batch's wall-clock time; an empty batch writes nothing.  The
writer adds a newline after each record, completing its eight lines.
``read_record_files`` reads every folder back as whole files with the
``batch_ms`` partition column, ready to be cut every eight lines.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Bounds each written file, so a reader can take a file whole.
MAX_RECORDS_PER_FILE = 20_000


def write_text_batch(records: DataFrame, location: str, batch_ms: int | None = None) -> int | None:
    """Write ``records(record)`` as one batch folder; return its batch_ms, or None if empty."""
    if batch_ms is None:
        first = records.select(F.unix_millis(F.current_timestamp()).alias("ms")).limit(1).collect()
        if not first:
            return None
        batch_ms = int(first[0].ms)
    elif records.isEmpty():
        return None
    (records.select("record")
     .write.mode("overwrite")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .text(posixpath.join(location, f"batch_ms={batch_ms}")))
    return batch_ms


def read_record_files(spark: SparkSession, location: str) -> DataFrame:
    """Whole files of every batch folder: ``value`` and ``batch_ms``."""
    return (
        spark.read.option("basePath", location)
        .text(posixpath.join(location, "batch_ms=*"), wholetext=True)
        .select("value", F.col("batch_ms").cast("bigint"))
    )
