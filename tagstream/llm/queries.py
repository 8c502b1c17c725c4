"""Ready-to-run jobs over the corpus tables, each taking (spark, tables_dir).

``tables_dir`` holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as
``<name>.parquet``.  Tokenizer files come from the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.llm import mixture, neighbours, packing, phrases, secrets, simhash, token_store, toxicity
from tagstream.llm import url_filter, warc
from tagstream.session import work_dir
from tagstream.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"

#: Hosts and paths with a fixed verdict.
SITE_RULES = (
    ("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
    ("net/es/", "block"), ("net/fr/", "block"),
)


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to crawl: site rules first, then the URL vocabulary."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), SITE_RULES)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into the training mix."""
    return mixture.mix_plan(read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never sees a fifth of the labels."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = lambda doc_id: F.crc32(doc_id.cast("string")) % 5 == 0
    model = toxicity.fit_on_labels(docs, labels, ~held_out(F.col("doc_id")))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       toxicity.toxicity(docs, model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and list the records as read back from the files."""
    folder = work_dir(spark, "archives")
    files = warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    return warc.read_archives(spark, folder, files, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    return neighbours.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with nearly the same wording."""
    return simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as training sequences of power-of-two length, with checksums of the packed ids."""
    packed = packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file())
    return packed.withColumn("ids_crc32", packing.ids_checksum(F.col("ids"))).drop("ids")


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and list them as read back."""
    folder = work_dir(spark, "token-files")
    manifest = token_store.write_token_files(read_table(spark, tables_dir, "documents"), folder, tokenizer_file())
    return token_store.read_token_files(spark, folder, manifest)


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds credentials, keys or signed tokens."""
    scanned = read_table(spark, tables_dir, "documents").select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))
    count = lambda kind: F.size(secrets.of_kinds(F.col("found"), kind)).cast("bigint")
    by_pattern = secrets.written(secrets.of_kinds(F.col("found"), *secrets.PATTERN_KINDS))
    return scanned.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in secrets.PATTERN_KINDS],
        F.sha2(by_pattern, 256).alias("base_sha256"), secrets.written(F.col("found")).alias("spans"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's phrases whose words belong together most."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))
