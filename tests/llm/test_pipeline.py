"""Test the output of each corpus pipeline stage and of the end-to-end run."""

from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from rimeway.llm.__main__ import main
from rimeway.llm.queries import get_corpus_queries, token_counts
from rimeway.llm.tables import read_table
from rimeway.llm.tokens.coding import decode
from rimeway.scratch import materialize
from tests.llm.support import (
    generate_prose,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support.compare import collect_sorted_rows

# Synthetic address, not real PII.
EMAIL_ADDRESS = "someone@example.org"
GOOD_DOC_IDS = list(range(60))

QUERIES = get_corpus_queries().values()


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    """Write good documents (two with an email address) plus duplicate, low-quality and empty ones."""
    texts = {key: generate_prose(key, 3000 if key == 2 else 80) for key in GOOD_DOC_IDS}
    texts |= {key: f"{texts[key]} {EMAIL_ADDRESS}" for key in (0, 1)}
    texts |= {
        100: texts[3],
        101: f"{texts[2]} again",
        102: None,
        103: "",
        104: "too short",
    }
    texts |= {
        key: generate_prose(key, 80).replace(" ", "$$ | ") for key in range(200, 220)
    }
    rows = [
        (key, text, None, ["a", "b", None][key % 3], len(text or ""))
        for key, text in texts.items()
    ]
    labels = [
        (key, int(key < 100), None) for key in [*GOOD_DOC_IDS[::2], *range(200, 215)]
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=rows + rows[:5], labels=labels
    )


@pytest.fixture(scope="module")
def outputs(spark, corpus_dir) -> list:
    dfs = [with_conflicting_columns(read_table(spark, corpus_dir, "documents"))]
    for _, stage in corpus_pipeline.STAGES:
        dfs.append(materialize(stage(spark, dfs[-1], corpus_dir)))
    return dfs


def test_all_stages_except_last_preserve_schema(outputs):
    assert all(df.dtypes == outputs[0].dtypes for df in outputs[:-1])
    assert all(df.filter("n_chars != length(text)").isEmpty() for df in outputs[:-1])


def test_filters_low_quality_documents_then_deduplicates(outputs):
    filtered, unique = (
        [key for (key,) in collect_sorted_rows(df, "doc_id")] for df in outputs[1:3]
    )
    assert filtered == sorted([*GOOD_DOC_IDS, *GOOD_DOC_IDS[:5], 100, 101])
    assert unique == GOOD_DOC_IDS


def test_pseudonymization_is_consistent_and_only_changes_pii(outputs):
    before, after = (collect_sorted_rows(df, "doc_id", "text") for df in outputs[2:4])
    (pseudonym,) = {split_words(text)[-1] for _, text in after[:2]}
    assert pseudonym != EMAIL_ADDRESS and before[2:] == after[2:]


def test_mix_matches_weights_and_is_fully_encoded(outputs):
    total = sum(
        len(split_words(text)) for (text,) in collect_sorted_rows(outputs[3], "text")
    )
    word_counts = Counter()
    for source, text in collect_sorted_rows(outputs[4], "source", "text"):
        word_counts[source] += len(split_words(text))
    assert word_counts == pytest.approx(
        {"a": total / 6, "b": total / 3, None: total / 2}, abs=0.5
    )
    assert collect_sorted_rows(decode(outputs[5])) == collect_sorted_rows(
        outputs[4], "doc_id", "text"
    )


def test_output_is_unchanged_when_every_write_task_is_retried(
    spark, corpus_dir, outputs, monkeypatch
):
    original_write = DataFrameWriter.parquet

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    def write_with_task_failures(writer, path, **options):
        df = writer._df
        original_write(
            df.mapInArrow(fail_first_attempt, df.schema).write, path, **options
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_task_failures)
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, corpus_dir)
    ) == collect_sorted_rows(outputs[-1])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:])
def test_downstream_stages_accept_unfiltered_input(
    spark, corpus_dir, outputs, name, stage
):
    assert len(stage(spark, outputs[0], corpus_dir).collect()) >= len(GOOD_DOC_IDS)


def test_cli_runs_query_and_writes_output(spark, corpus_dir, tmp_path):
    main(["token_counts", f"--inputs={corpus_dir}", f"--output={tmp_path}/counts"])
    written = spark.read.parquet(f"{tmp_path}/counts")
    assert collect_sorted_rows(written) == collect_sorted_rows(
        token_counts(spark, corpus_dir)
    )


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda func: func.__name__
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
