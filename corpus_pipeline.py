"""Prepares a corpus for training: from raw documents to token ids.

``STAGES`` lists the steps; each takes the session, the documents that the step
before it kept, and the data folder.  ``run`` applies them to the folder's
``documents`` and writes the result of each step to shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm import bpe, contamination, near_duplicates, quality, secrets
from lanewise.llm.queries import table, tokenizer
from lanewise.llm.scratch import stored
from lanewise.session import output_location


def measured_again(docs: DataFrame) -> DataFrame:
    """``n_chars`` after a change of the text."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop repetitive documents and those that are mostly their host's boilerplate, and that boilerplate elsewhere."""
    return measured_again(quality.without_rejected(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return contamination.without_contaminated(docs, table(spark, root, "benchmark"))


def replace_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts."""
    return measured_again(secrets.without_secrets(docs, output_location(spark, "secret_ledger", root)))


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document: doc_id and ids."""
    return bpe.encode(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", replace_secrets),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
