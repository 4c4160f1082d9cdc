"""The corpus operators applied to the tables of a data folder.

Every function takes the session and the folder that holds ``documents``,
``pages`` and ``benchmark`` as Parquet, and covers the whole table.  The
functions that need a tokenizer find its file in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm.bpe import decode, encode
from lanewise.llm.contamination import contaminations
from lanewise.llm.copied_bytes import remove_copied_bytes
from lanewise.llm.main_text import extract
from lanewise.llm.near_duplicates import near_duplicates
from lanewise.llm.quality import judged
from lanewise.llm.repeats import remove_repeats
from lanewise.llm.scoring import score_documents
from lanewise.llm.secrets import find_secrets
from lanewise.llm.token_files import read_tokens, write_tokens
from lanewise.llm.warc import read_archives, write_archives
from lanewise.session import output_location


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives, read these back, and list each page's record."""
    records = read_archives(write_archives(table(spark, root, "pages")), payloads=False)
    page = lambda identity: F.regexp_extract(identity, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return records.where("record_type IN ('response', 'revisit')").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "intact")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures of every document, and whether the quality rules keep it."""
    return judged(table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with a byte-level vocabulary, decode it again, and give digests of both."""
    file = tokenizer("byte_bpe_50k.json")
    return decode(encode(table(spark, root, "documents"), file), file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in every document: counts of the basic kinds, their digest, and all spans."""
    basic = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda secrets: F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    found = find_secrets(table(spark, root, "documents"), output_location(spark, "secret_ledger", root))
    return found.select("doc_id", *map(count, basic), F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(*basic))), 256).alias(
        "base_sha256"), listed(F.col("secrets")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that every document belongs to, and its number of links."""
    return near_duplicates(table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The test items that stand in documents, with the share of each item that the document holds."""
    found = contaminations(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.withColumn("containment", F.col("n_shared") / F.col("n_shingles"))


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids to binary files, read these back, and give each document's place and checksum."""
    shards = write_tokens(table(spark, root, "documents"), tokenizer("word_bpe_49k.json"), end_id=1)
    return read_tokens(shards).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def repeat_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages of 50 words from earlier documents are gone."""
    return remove_repeats(table(spark, root, "documents")).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def copied_byte_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once all strings of 200 bytes that stand anywhere twice are gone."""
    return remove_copied_bytes(table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("data", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How probable each document is under word counts and under the mixing model, learned from nine documents in ten."""
    return score_documents(table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, and its length."""
    return extract(table(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
