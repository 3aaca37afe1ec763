"""A quality classifier that averages learned embeddings of hashed word and character n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, zeroifnull

from rimeway.llm.quality.subwords import SubwordFeatures
from rimeway.llm.samples import sample_labelled_documents
from rimeway.llm.texts import iter_chunks, map_texts
from rimeway.parallel import register_pickle_by_value
from rimeway.scratch import scratch_scope

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class TrainingParams:
    """Training hyperparameters. `max_examples` and `max_bytes` cap the sample's total size."""

    max_examples: int = 4_000
    max_bytes: int = 16_000_000
    buckets: int = 1 << 17
    dimensions: int = 8
    epochs: int = 5
    min_steps: int = 4_000
    learning_rate: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """A binary classifier with probabilities `softmax(mean(vectors[features]) @ output)`."""

    vectors: np.ndarray
    output: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text.

        Mean pooling is linear, so the output layer can be applied before it.
        """
        # Avoid a matrix product, whose rounding would depend on each machine's thread count.
        margins = (self.vectors * (self.output[:, 1] - self.output[:, 0])).sum(axis=1)
        logits = SubwordFeatures.of_texts(texts, len(self.vectors)).means(margins)
        return np.exp(logits - np.logaddexp(0, logits))


def train_classifier(
    docs: DataFrame, labels: DataFrame, params: TrainingParams = TrainingParams()
) -> SubwordModel:
    """Train a classifier on the full texts selected by `sample_labelled_documents`.

    `labels` has columns `doc_id` and `label`. Features come from the text only, and training is
    deterministic. If there are no valid labels, the model scores every document 0.5.
    """
    with scratch_scope(docs.sparkSession):
        sample = sample_labelled_documents(docs, labels, params.max_examples)
        examples = (
            _limit_sample_bytes(sample, params.max_bytes).toArrow().sort_by("key")
        )
    feature_bags = []
    for batch in examples.to_batches():
        for chunk in iter_chunks(batch, "text"):
            features = SubwordFeatures.of_texts(chunk["text"], params.buckets)
            feature_bags += map(features.bag, range(chunk.num_rows))
    return descend(feature_bags, examples["label"].to_pylist(), params)


def score_quality(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Return `doc_id` and `score`, the probability of label 1 given the full text.

    Produces one row per input row, including duplicates and null ids, without a shuffle. Null text
    is treated as empty, and identical texts get identical scores. Other columns are ignored.
    """
    return map_texts(docs, _score_batch, "score double", model)


def descend(
    feature_bags: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: Sequence[int],
    params: TrainingParams,
) -> SubwordModel:
    """Minimise cross-entropy with SGD, decaying the learning rate linearly to zero.

    Steps alternate between the classes, oversampling the minority class to offset any imbalance.
    """
    rng = np.random.default_rng(params.seed)
    embeddings = np.zeros((params.buckets, params.dimensions), np.float32)
    output_weights = rng.normal(0, params.dimensions**-0.5, (params.dimensions, 2))
    steps_per_class = max(params.epochs * len(feature_bags), params.min_steps) // 2
    class_indices = (
        np.flatnonzero(np.equal(labels, label)) for label in sorted(set(labels))
    )
    order = np.ravel(
        [
            np.resize(rng.permutation(indices), steps_per_class)
            for indices in class_indices
        ],
        "F",
    )
    for example_idx, learning_rate in zip(
        order, np.linspace(params.learning_rate, 0, len(order))
    ):
        bucket_ids, weights = feature_bags[example_idx]
        bag_embeddings = embeddings.take(bucket_ids, axis=0)
        hidden = weights @ bag_embeddings
        logits = hidden @ output_weights
        error = np.exp(logits - np.logaddexp(*logits))
        error[labels[example_idx]] -= 1
        # Divide by the weights' squared norm so the update to the mean is independent of text length.
        step = (learning_rate / (weights @ weights) * (output_weights @ error)).astype(
            np.float32
        )
        embeddings[bucket_ids] = bag_embeddings - weights[:, None] * step
        output_weights -= learning_rate * np.outer(hidden, error)
    return SubwordModel(embeddings, output_weights.astype(np.float32))


def _limit_sample_bytes(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Select texts greedily in key order, skipping any that exceed the remaining byte budget."""
    excluded_keys = []
    for key, size in sorted(
        sample.select("key", zeroifnull(octet_length("text"))).collect()
    ):
        if size > max_bytes:
            excluded_keys.append(key)
        else:
            max_bytes -= size
    return sample.filter(~col("key").isin(excluded_keys))


def _score_batch(texts: pa.Array, model: SubwordModel) -> dict[str, np.ndarray]:
    return {"score": model.scores(texts)}
