"""The operators of this package over a folder of tables, each with its production settings.

Every function takes ``(spark, folder)``, where ``folder`` holds
``<table>.parquet``, and returns one row per document or vector, or one per
piece where documents are packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reviewhouse.llm import (
    bpe, language, licenses, manifest, markov, minhash, packing, personal, phrases, quality, repeats, secrets, vectors,
)
from reviewhouse.sources.tables import read_table


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures of every document and whether it is kept."""
    return quality.assess(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "boilerplate_words"
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's byte-level token ids and of the text decoded from them."""
    return bpe.round_trip(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut and packed into sequences of at most 2048 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=False)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return secrets.find_secrets(read_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal.find_personal(read_table(spark, folder, "documents"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.9."""
    return vectors.near_duplicates(read_table(spark, folder, "embeddings"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a hidden Markov model of the corpus."""
    return markov.score(read_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 85 percent of their five-word runs."""
    return minhash.near_duplicates(read_table(spark, folder, "documents")).drop("text_key")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages that an earlier document has."""
    return repeats.find_repeats(read_table(spark, folder, "documents")).drop("text_key", "spans")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return licenses.find_licenses(read_table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, folder, "documents"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Hash, root and proof of every document, and whether tampered documents are found out."""
    return manifest.audit(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from part of them."""
    return language.identify(read_table(spark, folder, "documents"))
