"""Test that source mixing meets each source's word target without exceeding the epoch cap."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from rimeway.llm import queries
from rimeway.llm.mixing import assign_cyclic_weights, mix_documents, plan_mix
from rimeway.llm.texts import word_count
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_prose,
    split_words,
)
from tests.support.compare import (
    create_df,
    grouped,
    sort_rows,
    read_raw_rows,
    collect_sorted_rows,
)

SOURCE_COLUMN_DDL = ", source string"


def reference_targets(sizes: dict, weights: dict, share: float = 1.0) -> dict:
    capped: dict = {}
    while True:
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        budget = share * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            s: 3 * sizes[s] for s, target in targets.items() if target > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def cyclic_weight_targets(rows: list[tuple]) -> tuple[dict, dict]:
    sizes = {
        s: sum(n)
        for s, n in grouped((s, len(split_words(text))) for _, text, s in rows).items()
    }
    ordered = sorted(sizes, key=lambda source: (source is None, source))
    return sizes, reference_targets(
        sizes, {source: n % 3 + 1 for n, source in enumerate(ordered)}
    )


def make_skewed_corpus() -> list[tuple]:
    rng = random.Random(1)
    sources = ["hot"] * 12 + ["Z", "Z", "Z", "é", "￿", "🙂", "", None, None, None]
    rows = [
        (key, generate_prose(key, rng.randint(1, 90)), rng.choice(sources))
        for key in range(100, 500)
    ]
    edge_cases = [
        (key, text and text[:3000], "odd") for key, text in make_edge_case_rows()
    ]
    return [*rows, *edge_cases, *rows[:5], (900, " ", "wordless"), (901, "tiny", "a")]


def assert_plan(plan: list[tuple], rows: list[tuple]) -> None:
    """Check `plan` rows of (doc_id, source, size, source_size, target, taken) against the input."""
    assert [row[:3] for row in plan] == sort_rows(
        (k, s, len(split_words(t))) for k, t, s in rows
    )
    sizes, targets = cyclic_weight_targets(rows)
    for source, source_rows in grouped((row[1], row[2:]) for row in plan).items():
        ((source_size, target),) = {row[1:3] for row in source_rows}
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert abs(sum(sampled for *_, sampled in source_rows) - target) <= 0.5
        epochs = [
            sampled / size for size, *_, sampled in source_rows if size or sampled
        ] or [0]
        assert max(epochs) <= min(3, min(epochs) + 1)
        assert sum(epoch % 1 > 0 for epoch in epochs) <= 1


def test_targets_are_capped_redistributed_and_met_regardless_of_partitioning(
    spark, configure
):
    rows, plans = make_skewed_corpus(), []
    for partitions in (2, 13):
        configure({"spark.sql.shuffle.partitions": str(partitions)})
        docs = documents(spark, rows, SOURCE_COLUMN_DDL).repartition(partitions)
        plan = plan_mix(docs, assign_cyclic_weights(docs), word_count("text"))
        plans.append(
            collect_sorted_rows(
                plan, "document.doc_id", "document.source", *plan.columns[1:]
            )
        )
    assert plans[0] == plans[1]
    assert_plan(plans[0], rows)


def test_mixed_corpus_matches_planned_word_counts(spark):
    rows = make_skewed_corpus()
    docs = documents(spark, rows, SOURCE_COLUMN_DDL)
    mixed = mix_documents(docs, assign_cyclic_weights(docs))
    assert mixed.dtypes == docs.dtypes

    texts = {key: text for key, text, _ in rows}
    word_counts = Counter()
    for key, text, source in collect_sorted_rows(mixed, "doc_id", "text", "source"):
        assert (
            split_words(text) == split_words(texts[key])[: len(split_words(text))] != []
        )
        assert texts[key].startswith(text)
        word_counts[source] += len(split_words(text))
    for source, target in cyclic_weight_targets(rows)[1].items():
        assert abs(word_counts[source] - target) <= 0.5


def test_long_document_is_truncated_to_exact_word_count(spark):
    docs = documents(spark, [(1, generate_prose(0, 200_000), "a")], SOURCE_COLUMN_DDL)
    mixed = mix_documents(docs, assign_cyclic_weights(docs), share=1.75)
    assert collect_sorted_rows(mixed.select(word_count("text"))) == [
        (150_000,),
        (200_000,),
    ]


def test_respects_custom_share_and_weights(spark):
    docs = create_df(
        spark, "doc_id bigint, source string", [(n, "abcd"[n % 4]) for n in range(40)]
    )
    weights = create_df(
        spark, "source string, weight double", [("a", 1.0), ("b", 4.0), ("c", 0.0)]
    )

    def get_source_totals(**options) -> list[int]:
        plan = plan_mix(docs, weights, lit(10), **options)
        return [
            total
            for _, total in collect_sorted_rows(
                plan.groupBy("document.source").sum("taken")
            )
        ]

    assert get_source_totals(share=0.5) == [40, 160, 0, 0]
    assert get_source_totals(share=1.0) == [100, 300, 0, 0]
    assert get_source_totals(share=9.0, max_epochs=2) == [200, 200, 0, 0]


def test_skewed_source_is_spread_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = spark.range(20_000).selectExpr("id as doc_id", "'hot' as source")
    plan = plan_mix(docs, assign_cyclic_weights(docs), lit(1))
    partition_totals = collect_sorted_rows(
        plan.groupBy(spark_partition_id()).sum("taken")
    )
    assert max(total for _, total in partition_totals) < 10_000


def test_source_mix_on_sample_data(spark, sample_dir):
    plan = queries.source_mix(spark, sample_dir)
    assert_plan(
        collect_sorted_rows(
            plan, "doc_id", "source", "size", "source_size", "target", "taken"
        ),
        read_raw_rows(sample_dir, "documents", "doc_id", "text", "source"),
    )
