"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from rimeway.llm import queries
from rimeway.llm.dedup.fingerprints import simhash
from rimeway.llm.dedup.gray_index import build_hamming_edges
from rimeway.llm.dedup.gray_tree import find_close_pairs
from rimeway.llm.dedup.near_copies import drop_near_duplicates, group_near_duplicates
from rimeway.operators.components import connected_components
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    reference_groups,
    reference_simhash,
    generate_prose,
)
from tests.support.compare import (
    create_df,
    grouped,
    sort_rows,
    read_raw_rows,
    collect_sorted_rows,
)


def signed(code: int) -> int:
    return code - (code >> 63 << 64)


def make_clustered_fingerprints(seed: int) -> set[int]:
    """Generate chains of nearby fingerprints, a dense cluster, a skewed band and boundary values."""
    rng = random.Random(seed)
    codes = {0, 7, 2**63, 2**64 - 1}

    def flip_bits(code: int, num_bits: int) -> int:
        return code ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    for _ in range(60):
        code = rng.getrandbits(64)
        for _ in range(8):
            codes.add(code := flip_bits(code, rng.randint(1, 5)))
    centre = rng.getrandbits(64)
    codes |= {flip_bits(centre, rng.randint(1, 4)) for _ in range(300)}
    return codes | {0xBEEF << 48 | rng.getrandbits(48) for _ in range(200)}


def expected_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(key, reference_simhash(text)) for key, text in rows]
    roots = reference_groups((code for _, code in fingerprints), 3)
    members = grouped(
        (roots[code], key) for key, code in fingerprints if key is not None
    )
    return sort_rows(
        (key, code, min(members[roots[code]], default=None))
        for key, code in fingerprints
    )


@pytest.mark.parametrize(
    "max_distance, block_size", [(3, 10_000), (3, 20), (5, 150), (0, 150)]
)
def test_connected_components_match_brute_force(spark, max_distance, block_size):
    codes = make_clustered_fingerprints(max_distance)
    fingerprints = create_df(spark, "fingerprint bigint", zip(map(signed, codes)))
    edges = build_hamming_edges(fingerprints, max_distance, block_size, fan_out=4)
    actual = grouped(
        collect_sorted_rows(connected_components(edges), "component", "node")
    )
    expected = grouped(
        (root, signed(c)) for c, root in reference_groups(codes, max_distance).items()
    )
    assert sorted(actual.values()) == sorted(
        sorted(g) for g in expected.values() if len(g) > 1
    )


def test_finds_each_close_pair_in_a_band_exactly_once():
    codes = np.array(sorted(make_clustered_fingerprints(9)), np.uint64)
    actual = [
        pair
        for left, right in find_close_pairs(codes, None, 3, 16)
        for pair in zip(left, right)
    ]
    diff_bits = codes[:, None] ^ codes
    is_close = (np.bitwise_count(diff_bits) <= 3) & (diff_bits >> 48 == 0)
    assert sorted(actual) == list(zip(*np.nonzero(np.triu(is_close, 1))))


def test_edge_count_is_linear_for_dense_cluster(spark):
    cluster = [
        sum(1 << bit for bit in bits)
        for n in range(4)
        for bits in combinations(range(20), n)
    ]
    edges = build_hamming_edges(create_df(spark, "fingerprint bigint", zip(cluster)), 3)
    assert len(cluster) - 1 <= edges.count() < 4 * len(cluster)


def test_single_shingle_simhash_matches_spark_xxhash64(spark):
    docs = documents(spark, [(1, " Three\tshort  WORDS\n")])
    expected = collect_sorted_rows(
        docs.select("doc_id", xxhash64(lit("three short words")))
    )
    assert (
        collect_sorted_rows(simhash(docs))
        == collect_sorted_rows(simhash(docs, shingle_words=5))
        == expected
    )


def test_groups_edge_case_rows_and_keeps_one_per_group(spark):
    original = generate_prose(7, 3000)
    rows = [
        *make_edge_case_rows(),
        (70, f"{original} more"),
        (71, original),
        (72, original.swapcase()),
    ]
    docs = documents(spark, rows)
    expected = expected_groups(rows)
    assert collect_sorted_rows(group_near_duplicates(docs)) == [
        (k, signed(code), c) for k, code, c in expected
    ]
    assert (71, reference_simhash(original), 70) in expected

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    canonical_ids = {component for *_, component in expected}
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == sort_rows(
        (key, dict(rows)[key]) for key in canonical_ids
    )


def test_null_and_duplicate_ids_do_not_drop_groups(spark):
    a, b, c, d, e = (generate_prose(seed, 60) for seed in range(5))
    expected = [(1, a, "x"), (1, b, "x"), (None, c, "x"), (None, d, "x"), (2, e, "x")]
    duplicates = [(1, a, "y"), (2, b, "x"), (None, c, "y"), (None, e, "a"), (2, e, "x")]
    deduplicated = drop_near_duplicates(
        documents(spark, duplicates + expected, ", source string")
    )
    assert collect_sorted_rows(deduplicated, "doc_id", "text", "source") == sort_rows(
        expected
    )


def test_deduplication_shuffles_text_only_once(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    drop_near_duplicates(documents(spark, [(1, "one"), (2, "two")])).explain(
        "formatted"
    )
    exchanges = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert (
        sum("document#" in columns or "text#" in columns for columns in exchanges) == 1
    )


def test_near_duplicates_on_sample_data(spark, sample_dir):
    expected = expected_groups(read_raw_rows(sample_dir, "documents", "doc_id", "text"))
    actual = collect_sorted_rows(queries.near_copies(spark, sample_dir))
    assert actual == [
        (key, f"{code:016x}", component) for key, code, component in expected
    ]
