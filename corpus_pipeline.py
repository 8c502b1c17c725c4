"""From raw documents to packed training sequences, in five stages.

Toxic and unreadable documents go, one document of each near-duplicate group
stays, the sources are mixed to their weights, and what is left is packed.
Each stage is written as a table before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagstream.llm import language_model, mixture, packing, simhash, toxicity
from tagstream.llm.queries import tokenizer_file
from tagstream.session import stored
from tagstream.sources.tables import read_table


BATCH_BYTES = 4 << 20


def _bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of a few megabytes, however long the texts are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, does not reject."""
    _bound_batches(spark)
    model = toxicity.fit_on_labels(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(docs, model) < 0.5)


def keep_readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose perplexity under a model of trusted text is within their language's limit."""
    _bound_batches(spark)
    return language_model.readable_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked."""
    _bound_batches(spark)
    return simhash.one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them."""
    return mixture.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of the remaining documents, with their token ids."""
    _bound_batches(spark)
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_readable),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
