"""tagstream: turn tables or streams of social posts into analysis-ready word rows.

The package follows tracked hashtags through a post feed, resolves reposts to
their original text, cleans and tokenises that text, removes stop words and
links, Porter-stems what is left and emits one typed row per word.  On top of
the word rows it offers the usual analyses of such a feed: counts, trends,
co-occurrence graphs, sketches, streaming windows and a few MLlib models.

Every operator is a function from Spark DataFrames (or Columns) to DataFrames,
so the same code runs as a batch job, inside ``foreachBatch`` or as a
Structured Streaming query.
"""

__version__ = "0.1.0"
