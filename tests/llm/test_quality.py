"""Test text statistics against reference counts and both quality models against held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rimeway.llm import queries
from rimeway.llm.quality.boosting import fit_boosted_trees
from rimeway.llm.quality.classifier import (
    TrainingParams,
    score_quality,
    train_classifier,
)
from rimeway.llm.quality.rules import evaluate_documents, filter_by_quality, train_rules
from rimeway.llm.quality.statistics import COUNT_COLUMNS, text_counts
from rimeway.llm.quality.subwords import SubwordFeatures
from rimeway.llm.samples import sample_labelled_documents
from rimeway.llm.tables import read_quality_labels, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    plain_counts,
    generate_prose,
    write_corpus,
)
from tests.support.compare import (
    create_df,
    sort_rows,
    read_raw_rows,
    collect_sorted_rows,
)

BASE_COUNTS = COUNT_COLUMNS[:5]
LABELS_SCHEMA = "doc_id bigint, label int"


def make_labelled_corpus(size: int = 120) -> tuple[list[tuple], list[tuple]]:
    """Generate documents and labels, inserting symbols to make every third document low quality."""
    texts = [
        generate_prose(key, 40).replace(" ", " " if key % 3 else "%% | ")
        for key in range(size)
    ]
    return list(enumerate(texts)), [(key, int(key % 3 > 0)) for key in range(size)]


@pytest.fixture(scope="module")
def training(spark) -> tuple:
    docs, labels = make_labelled_corpus()
    return documents(spark, docs), create_df(spark, LABELS_SCHEMA, labels)


pieces = st.sampled_from(
    ["a ", "a ", "a a a a ", "b\n", "é# ", " \n", "\r", "a b c d e f g h "]
)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none() | st.lists(pieces, max_size=25).map("".join), min_size=1, max_size=6
    )
)
def test_counts_match_reference_and_respect_document_boundaries(texts):
    counts = text_counts(pa.array(texts, pa.string()))
    assert list(zip(*(counts[name] for name in BASE_COUNTS))) == list(
        map(plain_counts, texts)
    )


def test_boosted_trees_respect_monotonic_constraints():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    non_monotonic = features + 0.3 * np.sin(12 * features)
    labels = (
        non_monotonic[:, 0] - non_monotonic[:, 1] + np.cos(6 * features[:, 2]) > 0
    ).astype(int)
    constrained, unconstrained = (
        fit_boosted_trees(features, labels, signs) for signs in ([1, -1, 0], [0] * 3)
    )
    assert np.mean((constrained.probabilities(features) > 0.5) == labels) > 0.85

    def min_score_delta(model, feature: int, sign: int) -> float:
        grid = np.repeat(features[:100], 60, axis=0)
        grid[:, feature] = np.tile(np.linspace(-0.1, 1.1, 60), 100)
        return (sign * np.diff(model.probabilities(grid).reshape(100, 60))).min()

    assert (
        min(min_score_delta(constrained, 0, 1), min_score_delta(constrained, 1, -1))
        > -1e-12
    )
    assert min_score_delta(unconstrained, 0, 1) < -0.01


def test_rule_evaluation_and_filter_agree_on_edge_cases(spark, training):
    rows = [
        *make_edge_case_rows(),
        (50, generate_prose(500, 40)),
        (51, generate_prose(501, 40).replace(" ", "%% | ")),
    ]
    docs = documents(spark, rows)
    rules = train_rules(*training)
    evaluated = evaluate_documents(docs, rules)
    expected = sort_rows((key, *plain_counts(text)) for key, text in rows)
    assert collect_sorted_rows(evaluated, "doc_id", *BASE_COUNTS) == expected
    assert collect_sorted_rows(
        evaluated.filter("not base_failed"), "doc_id", "kept"
    ) == [
        (None, True),
        (len(EDGE_CASE_TEXTS) - 1, True),
        (50, True),
        (51, False),
    ]
    filtered = filter_by_quality(docs, rules)
    assert filtered.schema == docs.schema
    assert collect_sorted_rows(filtered, "doc_id") == collect_sorted_rows(
        evaluated.filter("kept"), "doc_id"
    )


def test_base_rules_at_threshold_boundaries(spark):
    phrase = "a b c d e f g h i"
    texts = [
        generate_prose(1, 19),
        generate_prose(1, 20),
        *(f"{phrase} {generate_prose(2, n)} {phrase}" for n in (41, 42)),
    ]
    docs = documents(spark, enumerate(texts))
    evaluated = evaluate_documents(
        docs, train_rules(docs, create_df(spark, LABELS_SCHEMA, []))
    )
    assert [kept for _, kept in collect_sorted_rows(evaluated, "doc_id", "kept")] == [
        False,
        True,
        False,
        True,
    ]


def test_boosted_trees_accuracy_on_held_out_labels(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    labels = read_quality_labels(spark, sample_dir)
    evaluated = evaluate_documents(
        docs, train_rules(docs, labels.filter("doc_id % 2 = 0"))
    )
    held_out = evaluated.filter("not base_failed and doc_id % 2 = 1").join(
        labels, "doc_id"
    )
    outcomes = collect_sorted_rows(held_out, "label", "kept")
    assert outcomes.count((0, False)) > 5
    assert np.mean([label == kept for label, kept in outcomes]) > 0.98


def test_quality_verdicts_on_sample_data(spark, sample_dir):
    texts = dict(read_raw_rows(sample_dir, "documents", "doc_id", "text"))
    verdicts = collect_sorted_rows(queries.quality_verdicts(spark, sample_dir))
    assert [row[:6] for row in verdicts] == [
        (k, *plain_counts(texts[k])) for k in sorted(texts)
    ]
    for _, words, *_, repeated, base_failed, kept, score in verdicts:
        assert base_failed == (words < 20 or 100 * repeated > 30 * words)
        assert kept == (not base_failed and score >= 0.5)


def test_sampling_respects_limit_and_skips_invalid_labels(spark):
    docs = documents(
        spark, [(key, "text") for key in [1, 1, 2, 3, 4, None]] + [(5, None)]
    )
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (5, 0),
        (6, 1),
        (None, 1),
    ]
    labels = create_df(spark, LABELS_SCHEMA, labels)
    sample = collect_sorted_rows(
        sample_labelled_documents(docs, labels, 10), "doc_id", "text", "label"
    )
    assert sample == [(1, "text", 1), (5, None, 0)]
    assert sample_labelled_documents(docs, labels, 1).count() == 1


def test_scoring_and_training_use_the_same_features():
    features = SubwordFeatures.of_texts(pa.array(EDGE_CASE_TEXTS), 1000)
    bucket_values = np.random.default_rng(0).normal(size=1000)
    bags = map(features.bag, range(len(EDGE_CASE_TEXTS)))
    expected = [weights @ bucket_values[buckets] for buckets, weights in bags]
    np.testing.assert_allclose(features.means(bucket_values), expected, atol=1e-6)
    # 12 features: the word, its bigram with EOS, its 4 + 3 + 2 character n-grams, and EOS itself.
    assert 1 / features.bag(EDGE_CASE_TEXTS.index("one"))[1].min() == pytest.approx(12)


def test_scores_are_independent_of_batching_and_partitioning(spark, training):
    model = train_classifier(*training)
    scores = collect_sorted_rows(
        score_quality(documents(spark, make_edge_case_rows()), model)
    )
    expected = [
        (key, model.scores(pa.array([text or ""]))[0])
        for key, text in make_edge_case_rows()
    ]
    assert scores == sort_rows(expected) and all(0 <= score <= 1 for _, score in scores)

    docs, labels = training
    retrained = train_classifier(docs.repartition(5), labels.repartition(3))
    assert np.array_equal(retrained.vectors, model.vectors)


def test_scores_are_neutral_when_no_example_fits_max_bytes(training):
    model = train_classifier(*training, TrainingParams(max_bytes=10))
    assert model.scores(pa.array(["some text", None])).tolist() == [0.5, 0.5]


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    docs, labels = make_labelled_corpus()
    flipped = [
        (key, label ^ (zlib.crc32(b"%d" % key) % 4 == 2)) for key, label in labels
    ]
    corpus_dirs = (
        write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=docs, labels=label_rows
        )
        for label_rows in (labels, flipped)
    )
    first, second = (
        collect_sorted_rows(queries.quality_scores(spark, path)) for path in corpus_dirs
    )
    assert flipped != labels and first == second


def test_classifier_recall_on_held_out_labels(spark, sample_dir):
    labels = dict(read_raw_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = collect_sorted_rows(queries.quality_scores(spark, sample_dir))
    assert [row[:1] for row in rows] == sorted(
        read_raw_rows(sample_dir, "documents", "doc_id")
    )
    for key, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(b"%d" % key) % 4 == 2) and predicted == (
            score >= 0.7
        )
    for label, min_recall in ((0, 0.85), (1, 0.98)):
        predictions = [row[3] for row in rows if row[1] and labels.get(row[0]) == label]
        assert predictions.count(label) >= min_recall * len(predictions) > 0
