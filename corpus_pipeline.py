"""Corpus pipeline from raw documents to token ids: filter, deduplicate, pseudonymise, mix, encode.

Each stage takes the Spark session, the previous stage's output and the directory of the corpus
tables. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from rimeway.llm.dedup.near_copies import drop_near_duplicates
from rimeway.llm.mixing import assign_cyclic_weights, mix_documents
from rimeway.llm.privacy.pseudonyms import pseudonymise
from rimeway.llm.quality.rules import filter_by_quality, train_rules
from rimeway.llm.queries import get_pseudonym_key
from rimeway.llm.tables import read_quality_labels, read_table
from rimeway.llm.tokens.coding import encode_and_decode
from rimeway.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules trained on `sf_dir`, including null or empty text."""
    rules = train_rules(
        read_table(spark, sf_dir, "documents"), read_quality_labels(spark, sf_dir)
    )
    return filter_by_quality(docs, rules)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the lowest `doc_id`, nulls last."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms. All rows are kept; other text and nulls are unchanged."""
    return _update_char_counts(pseudonymise(docs, get_pseudonym_key(spark)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 1, 2, 3 (nulls last). A document appears up to three times."""
    return _update_char_counts(mix_documents(docs, assign_cyclic_weights(docs)))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `ids` (null for null text), `n_tokens` and `lossless`."""
    return encode_and_decode(docs).drop("decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", remove_near_copies),
    ("pii", replace_personal_data),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each intermediate result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    for _, stage in intermediate_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from `text` if the column exists. Rows with null text keep their value."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", coalesce(length("text"), "n_chars"))
