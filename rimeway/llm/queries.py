"""Queries that run each corpus operator, with production settings, on a directory's full tables."""

from __future__ import annotations

import inspect
import sys
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, length, lit, lower, lpad, size

from rimeway.llm.dedup.near_copies import group_near_duplicates
from rimeway.llm.mixing import assign_cyclic_weights, plan_mix
from rimeway.llm.privacy.pseudonyms import pseudonymise_text
from rimeway.llm.quality.classifier import score_quality, train_classifier
from rimeway.llm.quality.rules import evaluate_documents, train_rules
from rimeway.llm.search.top_k import quantise, top_inner_products
from rimeway.llm.sharding import shard_for_key, write_shards
from rimeway.llm.tables import read_quality_labels, read_table
from rimeway.llm.texts import word_count
from rimeway.llm.tokens.coding import encode_and_decode
from rimeway.llm.tokens.counts import count_tokens
from rimeway.scratch import materialize, new_scratch_path

PSEUDONYM_KEY_CONFIG = "spark.rimeway.pseudonyms.secret"
INSECURE_DEFAULT_KEY = "not a secret"


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's `PSEUDONYM_KEY_CONFIG` value.

    Always set it for real data: anyone can reverse pseudonyms made with `INSECURE_DEFAULT_KEY`.
    """
    return spark.conf.get(PSEUDONYM_KEY_CONFIG, INSECURE_DEFAULT_KEY)


def get_corpus_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return this module's query functions, which take `(spark, data_dir)`, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(
            sys.modules[__name__], inspect.isfunction
        )
        if function.__module__ == __name__
        and "data_dir" in inspect.signature(function).parameters
    }


def read_reference_sql(name: str) -> str:
    """Read the reference DuckDB SQL for query `name`, stored next to this module."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigram tokens in each document."""
    return count_tokens(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained with a quarter of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = train_classifier(
        docs, read_quality_labels(spark, data_dir).filter(~held_out)
    )
    predicted = (col("score") >= 0.7).cast("int")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words taken per document for a mix with source weights cycling through 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("words"))
    )
    plan = plan_mix(sizes, assign_cyclic_weights(sizes), col("words"))
    return plan.select(
        "document.doc_id", "size", "source_size", "target", "taken", "document.source"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and boosted trees."""
    docs = read_table(spark, data_dir, "documents")
    evaluated_df = evaluate_documents(
        docs, train_rules(docs, read_quality_labels(spark, data_dir))
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated_df.select("doc_id", *count_columns, "base_failed", "kept", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five inner-product matches for each embedding whose id is a multiple of 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding", 256).alias("vector"))
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and the text decoded from them."""
    return encode_and_decode(read_table(spark, data_dir, "documents"))


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms and return the text and replaced spans."""
    result = pseudonymise_text(col("text"), get_pseudonym_key(spark))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", result.alias("result")
    )
    return docs.select("doc_id", "result.*", size("result.spans").alias("n_replaced"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Write the documents to equally weighted shards and return each document's placement.

    `grown_shard` is the shard the document would be assigned to if one more shard were added.
    """
    docs = read_table(spark, data_dir, "documents")
    sharded_df = write_shards(docs, new_scratch_path(spark, "shards"), [1] * shards)
    content = coalesce("record.text", lit("")).cast("binary")
    return sharded_df.select(
        "record.doc_id",
        (length(content).cast("bigint") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key(col("record.doc_id"), [1] * (shards + 1)).alias("grown_shard"),
    )
