"""Test that sharding follows the weights, preserves all records and minimizes data movement."""

import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from rimeway.llm import queries
from rimeway.llm.sharding import (
    assign_shards,
    find_shard_moves,
    shard_for_key,
    write_shards,
)
from tests.llm.support import documents, make_edge_case_rows, write_corpus
from tests.support.compare import grouped, read_raw_rows, collect_sorted_rows

NUM_RECORDS = 30_000


def assert_contiguous_slots(assignments: list[tuple]) -> None:
    assert all(
        sorted(slots) == list(range(len(slots)))
        for slots in grouped(assignments).values()
    )


@pytest.fixture(scope="module")
def sharded(spark):
    return assign_shards(spark.range(NUM_RECORDS).toDF("doc_id"), [1, 2, 0, 3])


def test_shard_sizes_match_weights_and_slots_are_contiguous(sharded):
    assignments = collect_sorted_rows(sharded, "shard", "slot")
    shares = {
        shard: count / NUM_RECORDS
        for shard, count in Counter(s for s, _ in assignments).items()
    }
    assert shares == pytest.approx({0: 1 / 6, 1: 2 / 6, 3: 3 / 6}, abs=0.01)
    assert_contiguous_slots(assignments)


@pytest.mark.parametrize(
    "weights, sources, destinations, share",
    [
        ([1, 2, 0, 3, 1], {0, 1, 3}, {4}, 1 / 7),
        ([1, 4, 0, 3], {0, 3}, {1}, 4 / 8 - 2 / 6),
        ([0, 2, 0, 3], {0}, {1, 3}, 1 / 6),
    ],
)
def test_resharding_minimizes_data_movement(
    sharded, weights, sources, destinations, share
):
    moved = collect_sorted_rows(
        find_shard_moves(sharded, weights), "shard", "new_shard"
    )
    assert tuple(map(set, zip(*moved))) == (sources, destinations)
    assert len(moved) / NUM_RECORDS == pytest.approx(share, abs=0.01)


def test_assignments_are_independent_of_partitioning(spark, sharded, configure):
    expected = collect_sorted_rows(sharded)
    configure({"spark.sql.shuffle.partitions": "23"})
    records = spark.range(0, NUM_RECORDS, 1, 3).toDF("doc_id")
    assert collect_sorted_rows(assign_shards(records, [1, 2, 0, 3])) == expected


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    docs = documents(spark, make_edge_case_rows())
    written = write_shards(docs, str(tmp_path / "shards"), [1, 1, 1])
    assert collect_sorted_rows(written.select("record.*")) == collect_sorted_rows(docs)
    assert_contiguous_slots(collect_sorted_rows(written, "shard", "slot"))
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        shard_for_key(lit(1), weights)


def test_shard_manifest_matches_stored_documents(spark, sample_dir, tmp_path):
    rows = [
        *read_raw_rows(sample_dir, "documents", "doc_id", "text"),
        (-1, None),
        (-2, ""),
        (-3, "é"),
    ]
    corpus_dir = write_corpus(tmp_path, documents=rows)
    manifest = collect_sorted_rows(queries.document_shards(spark, corpus_dir))
    encoded = sorted((key, (text or "").encode()) for key, text in rows)
    assert [row[:4] for row in manifest] == [
        (key, len(data) + 1, zlib.crc32(data), "key") for key, data in encoded
    ]
    assert {row[4] for row in manifest} == set(range(16))
    assert_contiguous_slots([row[4:6] for row in manifest])
    resharded = collect_sorted_rows(
        queries.document_shards(spark, corpus_dir, shards=17), "doc_id", "shard"
    )
    assert [(row[0], row[6]) for row in manifest] == resharded
    assert all(row[6] in (row[4], 16) for row in manifest)
