"""Schemas and readers for the corpus tables, stored as Parquet datasets in one directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rimeway.session import apply_defaults

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which has at least the columns in `CORPUS_SCHEMAS`."""
    return apply_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `doc_id` and `label`, which is 1 for a high-quality document."""
    return read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality as label"
    )
