"""Test the graph and set operators against textbook reference implementations."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from rimeway.operators import traversal
from rimeway.operators.components import connected_components
from rimeway.operators.overlap import find_overlapping_sets
from rimeway.operators.pagerank import pagerank
from rimeway.operators.traversal import shortest_path_lengths
from tests.support.compare import create_df, grouped, read_raw_rows, collect_sorted_rows
from tests.support.geometry import reference_connected_components, group_nodes_by_label
from tests.support.work import get_executed_plan


def test_connected_components_on_chain_star_and_sparse_graphs(spark):
    rng = random.Random(1)
    edges = [*pairwise(range(1500)), *[(-1, -leaf) for leaf in range(2, 1000)]]
    edges += [
        (rng.randrange(2000, 2600), rng.randrange(2000, 2600)) for _ in range(300)
    ]
    edges += [(2**63 - 1, -(2**63)), (5000, 5000), *edges[:50]]
    rng.shuffle(edges)
    labels = collect_sorted_rows(
        connected_components(create_df(spark, "a bigint, b bigint", edges), 200)
    )
    assert len(labels) == len({node for edge in edges for node in edge})
    assert group_nodes_by_label(labels) == reference_connected_components(edges)


def bfs_distances(memberships: set[tuple], start: int) -> dict[int, int]:
    distances = {start: 0}
    for depth in range(1, len(memberships) + 1):
        visited_groups = {group for group, member in memberships if member in distances}
        distances = {
            member: depth for group, member in memberships if group in visited_groups
        } | distances
    return distances


def test_shortest_path_lengths_match_bfs_over_shared_groups(spark):
    rng = random.Random(2)
    memberships = {(group, group + offset) for group in range(70) for offset in (0, 1)}
    memberships |= {
        (rng.randrange(100, 140), rng.randrange(65, 190)) for _ in range(130)
    }
    memberships |= {
        (200, 1000),
        (200, 1001),
        *[(3, leaf) for leaf in range(2000, 2100)],
    }
    memberships_df = create_df(spark, "line int, stop int", memberships)
    start_df = create_df(spark, "stop int", [(0,)])
    assert dict(
        collect_sorted_rows(
            shortest_path_lengths(memberships_df, "line", "stop", start_df)
        )
    ) == bfs_distances(memberships, 0)


def test_chain_traversal_prunes_partitions_and_shrinks_membership_table(
    spark, monkeypatch
):
    memberships = {(group, group + offset) for group in range(11) for offset in (0, 1)}
    table_sizes = []
    partition_filters = []
    original_touching = traversal.PartitionedMemberships.touching

    def spy_touching(table, values):
        df = original_touching(table, values)
        table_sizes.append(table.size)
        partition_filters.extend(
            re.findall(r"PartitionFilters: \[(.*?part.*?)\]", get_executed_plan(df))
        )
        return df

    monkeypatch.setattr(traversal.PartitionedMemberships, "touching", spy_touching)
    memberships_df = create_df(spark, "line int, stop int", memberships)
    start_df = create_df(spark, "stop int", [(0,)])
    distances = dict(
        collect_sorted_rows(
            shortest_path_lengths(
                memberships_df, "line", "stop", start_df, rows_per_part=4
            )
        )
    )
    assert distances == bfs_distances(memberships, 0)
    assert list(dict.fromkeys(table_sizes)) == [20, 9, 3]
    assert partition_filters and all(
        predicate.count(",") <= 1 for predicate in partition_filters
    )


def power_iteration(edges: list[tuple], iterations: int = 20) -> dict:
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(src for src, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_degree[node])
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (src, dst), weight in Counter(edges).items():
            contributions[dst] += scores[src] * weight / out_degree[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_pagerank_with_dangling_nodes_and_duplicate_edges(spark, iterations):
    rng = random.Random(3)
    edges = [(rng.randrange(20), rng.randrange(5, 30)) for _ in range(60)] + [
        (0, 1)
    ] * 30
    scores = dict(
        collect_sorted_rows(
            pagerank(create_df(spark, "source int, target int", edges), iterations)
        )
    )
    assert scores == pytest.approx(power_iteration(edges, iterations), rel=1e-11)


def test_stop_importance_matches_pagerank_over_trip_legs(results, data_dir):
    stop_times = read_raw_rows(
        data_dir, "feed_stop_times", "trip_id", "stop_sequence", "stop_id"
    )
    stops_by_position = grouped(
        (row[:2], row[2]) for row in stop_times if None not in row
    )
    paths = grouped(
        (trip, min(stops_by_position[trip, sequence]))
        for trip, sequence in sorted(stops_by_position)
    )
    legs = [
        (src, dst)
        for path in paths.values()
        for src, dst in pairwise(path)
        if src != dst
    ]
    scores = dict(results.rows("stop_importance", data_dir))
    assert scores == pytest.approx(power_iteration(legs), rel=1e-11)


@pytest.mark.parametrize("share", [Fraction(1, 2), Fraction(1, 5), Fraction(1)])
def test_overlap_finds_all_similar_pairs_despite_frequent_item(spark, share):
    rng = random.Random(4)
    sets = [{0, *rng.sample(range(n, n + 14), rng.randrange(12))} for n in range(150)]
    sets += [set(range(1000, 1900)), set(range(1300, 2200)), sets[7], {5000}]
    members = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    expected = [
        (left_id, right_id, len(left & right), len(left | right))
        for (left_id, left), (right_id, right) in combinations(enumerate(sets), 2)
        if len(left & right) >= share * len(left | right)
    ]
    pairs_df = find_overlapping_sets(
        create_df(spark, "set_id int, item int", members), share
    )
    assert collect_sorted_rows(pairs_df) == expected
