"""Size-limited sampling of labelled documents for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from rimeway.llm.texts import valid_utf8_text
from rimeway.scratch import materialize


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` distinct documents as `doc_id`, `text`, `label` and a hash `key`.

    `labels` has columns `doc_id` and `label`. Labels other than 0 and 1 are ignored, as are documents
    with conflicting labels. The ids with the smallest hashes are selected, so the sample is
    deterministic.
    """
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .select("doc_id", "label", xxhash64("doc_id").alias("key"))
    )
    sampled_labels = materialize(
        valid_labels.orderBy("key", "doc_id").limit(max_examples)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return materialize(
        sampled_docs.groupBy(*sampled_labels.columns).agg(
            F.min(valid_utf8_text()).alias("text")
        )
    )
