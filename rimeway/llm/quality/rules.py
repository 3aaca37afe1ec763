"""Quality filtering with two fixed rules followed by boosted trees over document statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rimeway.llm.quality.boosting import BoostingParams, TreeEnsemble, fit_boosted_trees
from rimeway.llm.quality.statistics import (
    COUNT_COLUMNS,
    FEATURES,
    build_feature_matrix,
    text_counts,
)
from rimeway.llm.samples import sample_labelled_documents
from rimeway.llm.texts import filter_texts, map_texts
from rimeway.parallel import register_pickle_by_value
from rimeway.scratch import scratch_scope

register_pickle_by_value(__name__)

_COUNT_FIELDS = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)


@dataclass(frozen=True)
class QualityRules:
    """A tree ensemble plus the word count, repetition and score thresholds a document must meet."""

    forest: TreeEnsemble
    min_words: int = 20
    max_repeat_percent: int = 30
    min_score: float = 0.5

    def judge(self, texts: pa.Array) -> dict[str, np.ndarray]:
        counts = text_counts(texts)
        is_repetitive = (
            100 * counts["n_repeat_words"] > self.max_repeat_percent * counts["n_words"]
        )
        base_failed = (counts["n_words"] < self.min_words) | is_repetitive
        score = self.forest.probabilities(build_feature_matrix(counts))
        passed = ~base_failed & (score >= self.min_score)
        return {**counts, "base_failed": base_failed, "score": score, "kept": passed}


def train_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    params: BoostingParams = BoostingParams(),
) -> QualityRules:
    """Train the boosted trees on a sample of at most `max_examples` labelled documents.

    `labels` has columns `doc_id` and `label`, where 1 marks a good document. Only the sample's
    statistics are collected to the driver. If there are no valid labels, the trees accept every
    document and only the fixed rules filter.
    """
    with scratch_scope(docs.sparkSession):
        sample = sample_labelled_documents(docs, labels, max_examples)
        stats_df = map_texts(sample, text_counts, _COUNT_FIELDS).join(
            sample.drop("text"), "doc_id"
        )
        examples = stats_df.toArrow().sort_by("key")
    features = build_feature_matrix(
        {name: examples[name].to_numpy() for name in COUNT_COLUMNS}
    )
    monotone_constraints = [constraint for _, _, constraint in FEATURES.values()]
    return QualityRules(
        fit_boosted_trees(
            features, examples["label"].to_numpy(), monotone_constraints, params
        )
    )


def evaluate_documents(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return `doc_id`, full-text `COUNT_COLUMNS`, `base_failed`, the trees' `score` and `kept`.

    Produces one row per input row, including duplicates and null ids, without a shuffle. Null and
    empty texts have no words and fail the fixed rules. Other columns are ignored.
    """
    schema = f"{_COUNT_FIELDS}, base_failed boolean, score double, kept boolean"
    return map_texts(docs, lambda texts, rules: rules.judge(texts), schema, rules)


def filter_by_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the rows that `evaluate_documents` marks as `kept`, with all columns unchanged."""
    return filter_texts(docs, lambda texts, rules: rules.judge(texts)["kept"], rules)
