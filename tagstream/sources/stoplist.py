"""Stop-word lists, read line by line exactly as written.

A list is a set of table rows ``(list_name, line_no, word)``.  Words are not
trimmed, case-folded or normalised, so ``' the'`` or ``'The'`` never match a
cleaned token.  The word jobs turn a list into a literal hash set; lists are
a parameter of a job and are read to the driver.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_LIST = "default"


class UnknownStopList(ValueError):
    """The requested stop list has no rows."""


def _list_rows(stop_words: DataFrame, list_name: str) -> DataFrame:
    rows = stop_words.where(F.col("list_name") == F.lit(list_name))
    if rows.limit(1).count() == 0:
        raise UnknownStopList(f"stop list {list_name!r} does not exist")
    return rows


def stop_list_load(stop_words: DataFrame, list_name: str = DEFAULT_LIST) -> DataFrame:
    """One row per distinct word of a list: ``word, first_line, lines``."""
    return (
        _list_rows(stop_words, list_name)
        .groupBy("word")
        .agg(
            F.min("line_no").cast("int").alias("first_line"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def stop_word_set(stop_words: DataFrame, list_name: str = DEFAULT_LIST) -> list[str]:
    """The distinct words of a list, for building a literal set expression."""
    words = stop_words.where(F.col("list_name") == F.lit(list_name)).select("word").distinct()
    rows = words.collect()
    if not rows:
        raise UnknownStopList(f"stop list {list_name!r} does not exist")
    return sorted(r.word for r in rows)


def read_stop_list_file(spark: SparkSession, path: str, list_name: str = "file") -> DataFrame:
    """A stop-list text file as ``(list_name, line_no, word)`` rows, lines exactly as written.

    A missing file raises.  Stop-list files are small configuration files, so
    each is read whole and cut into numbered lines.
    """
    files = spark.read.text(path, wholetext=True)
    body = F.when(F.col("value").endswith("\n"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(
        F.col("value")
    )
    lines = files.where(F.col("value") != "").select(F.posexplode(F.split(body, "\n")).alias("pos", "word"))
    return lines.select(
        F.lit(list_name).alias("list_name"), (F.col("pos") + 1).cast("int").alias("line_no"), "word"
    )


def spark_english_stop_words(count: int = 127) -> list[str]:
    """The first ``count`` words of Spark ML's built-in English stop list.

    Its first 127 entries are the classic English list the word jobs were
    designed with; the full list adds 'cannot', 'could', 'ought', 'would' and
    forms with apostrophes, which cleaned text never contains.
    """
    return list(StopWordsRemover.loadDefaultStopWords("english"))[:count]
