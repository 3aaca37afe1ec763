"""Test the dual-tree top-k search against brute-force scoring."""

import duckdb
import numpy as np
import pytest

from rimeway.llm import queries
from rimeway.llm.search.cells import CellIndex
from rimeway.llm.search.cover_tree import CoverTree, find_candidate_pairs
from rimeway.llm.search.top_k import top_inner_products
from tests.llm.support import with_conflicting_columns, write_corpus
from tests.support.compare import (
    assert_tables_equal,
    create_df,
    read_raw_rows,
    collect_sorted_rows,
)

NAN, INF = float("nan"), float("inf")


def make_clustered_vectors(count: int, seed: int, dim: int = 6) -> np.ndarray:
    """Generate tight clusters with widely varying norms, many ties and one third duplicates."""
    rng = np.random.default_rng(seed)
    centres = rng.integers(-9, 9, (12, dim)) * rng.integers(0, 40, (12, 1))
    points = centres[rng.integers(0, 12, count)] + rng.integers(-2, 3, (count, dim))
    points[::3] = points[0]
    return points.astype(float)


def run_top_k_search(
    spark, query_rows: list[tuple], corpus_rows: list[tuple], k: int, **sizes
) -> list[tuple]:
    ddl = "vec_id bigint, vector array<double>"
    input_dfs = (
        with_conflicting_columns(create_df(spark, ddl, rows))
        for rows in (query_rows, corpus_rows)
    )
    return collect_sorted_rows(top_inner_products(*input_dfs, k, **sizes))


@pytest.mark.parametrize(
    "k, sizes", [(1, {}), (5, {}), (7, {"tile_rows": 90, "tree_rows": 25})]
)
def test_matches_brute_force_and_breaks_ties_by_smaller_id(spark, k, sizes):
    points = np.vstack([make_clustered_vectors(500, k), np.zeros((1, 6))])
    rows = list(enumerate(points.tolist()))
    expected = []
    for query_id in range(0, len(points), 4):
        scores = enumerate((points @ points[query_id]).tolist())
        top_k = sorted(
            (-score, vec_id) for vec_id, score in scores if vec_id != query_id
        )[:k]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    assert run_top_k_search(spark, rows[::4], rows, k, **sizes) == expected


def test_handles_invalid_duplicate_ragged_and_empty_input(spark):
    invalid_rows = [
        (10, None),
        (11, [1.0, None]),
        (12, [NAN, 1.0]),
        (13, [INF, 1.0]),
        (None, [9.0]),
    ]
    valid_rows = [
        (1, [2.0, 3.0]),
        (1, [2.0, 3.0]),
        (2, [-1.0]),
        (3, []),
        (4, [1.0, 1.0, 5.0]),
    ]
    actual = run_top_k_search(
        spark, [*valid_rows[:2], *invalid_rows], [*valid_rows, *invalid_rows], 5
    )
    assert actual == [(1, 1, 4, 5), (1, 2, 3, 0), (1, 3, 2, -2)]
    assert (
        run_top_k_search(spark, valid_rows, [], 5)
        == run_top_k_search(spark, [], valid_rows, 5)
        == []
    )


def test_large_scores_keep_full_precision_and_clamp_to_int64(spark):
    corpus_rows = [
        (1, [2.0**30, 1.0]),
        (2, [2.0**30, 2.0]),
        (3, [1e30, 0.0]),
        (4, [-1e30, 0.0]),
    ]
    actual = run_top_k_search(spark, [(0, [2.0**31, 1.0])], corpus_rows, 4)
    assert [row[2:] for row in actual] == [
        (3, 2**63 - 1),
        (2, 2**61 + 2),
        (1, 2**61 + 1),
        (4, -(2**63)),
    ]


def test_cover_tree_satisfies_nesting_and_covering_invariants():
    points = make_clustered_vectors(300, 1)
    tree = CoverTree(points)
    assert sorted(tree.order) == list(range(300)) and len(tree.levels[-1].radii) == 300
    for level, child_level in zip(tree.levels, tree.levels[1:]):
        assert set(level.starts) < set(child_level.starts)
        for start, end, radius in zip(level.starts, level.starts[1:], level.radii):
            offsets = tree.points[start:end] - tree.points[start]
            assert np.linalg.norm(offsets, axis=1).max() == radius


def test_search_prunes_distant_clusters():
    class SpyCoverTree(CoverTree):
        def descend(self, depth, nodes):
            children, parents = super().descend(depth, nodes)
            visited.update(self.order[self.level(depth + 1).starts[children]])
            return children, parents

    rng, visited = np.random.default_rng(2), set()
    data = np.rint(
        rng.normal(0, 1000, (40, 16)).repeat(50, axis=0) + rng.normal(0, 9, (2000, 16))
    )
    candidates = list(
        find_candidate_pairs(
            CoverTree(data[:100]), SpyCoverTree(data), 5, np.full(100, -INF)
        )
    )
    assert sum(len(rows) for rows, _ in candidates) >= 500
    assert len(visited) < 300


def test_queries_are_routed_only_to_candidate_cells(spark, monkeypatch):
    rng = np.random.default_rng(3)
    routed_dfs = []
    original_with_rivals = CellIndex.with_rivals
    points = np.rint(1000 * np.eye(12).repeat(50, axis=0) + rng.normal(0, 9, (600, 12)))

    def spy_with_rivals(cell_index, queries_df):
        routed_dfs.append(original_with_rivals(cell_index, queries_df))
        return routed_dfs[0]

    monkeypatch.setattr(CellIndex, "with_rivals", spy_with_rivals)
    rows = list(enumerate(points.tolist()))
    actual = run_top_k_search(spark, rows[::10], rows, 5, tree_rows=50)
    assert len(actual) == 300 and all(
        query_id // 50 == vec_id // 50 for query_id, _, vec_id, _ in actual
    )
    assert routed_dfs[0].filter("size(rivals) > 0").isEmpty()


def test_duplicate_vectors_are_searched_once_and_match_each_other(spark, monkeypatch):
    search_sizes = []
    original_with_homes = CellIndex.with_homes

    def spy_with_homes(cell_index, queries_df):
        search_sizes.append((queries_df.count(), cell_index.sizes.sum()))
        return original_with_homes(cell_index, queries_df)

    monkeypatch.setattr(CellIndex, "with_homes", spy_with_homes)
    duplicates = [(vec_id, [3.0, 0.0 if vec_id % 2 else -0.0]) for vec_id in range(900)]
    actual = run_top_k_search(spark, duplicates, [*duplicates, (900, [4.0, 1.0])], 3)
    expected = []
    for query_id in range(900):
        first, second, *_ = (vec_id for vec_id in range(3) if vec_id != query_id)
        expected += [
            (query_id, 1, 900, 12),
            (query_id, 2, first, 9),
            (query_id, 3, second, 9),
        ]
    assert actual == expected and search_sizes == [(1, 5)]


def test_nearest_embeddings_matches_reference_sql(spark, sample_dir, tmp_path):
    rows = read_raw_rows(sample_dir, "embeddings", "vec_id", "embedding")
    rows += [(-50, rows[1][1]), (-100, None), (-150, [NAN] * 64), (-1, [None] * 64)]
    data_dir = write_corpus(tmp_path, embeddings=rows)
    with duckdb.connect() as conn:
        conn.execute(f"create view embeddings as from '{data_dir}/embeddings.parquet'")
        expected = conn.sql(
            queries.read_reference_sql("nearest_embeddings")
        ).to_arrow_table()
    assert_tables_equal(queries.nearest_embeddings(spark, data_dir).toArrow(), expected)
