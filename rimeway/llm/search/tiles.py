"""Per-task top-k search over a tile: one block of queries against one block of data."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rimeway.llm.search.cover_tree import CoverTree, find_candidate_pairs
from rimeway.parallel import register_pickle_by_value

register_pickle_by_value(__name__)

_INT64_INFO = np.iinfo(np.int64)
MAX_EXACT_DOUBLE_INT = 2.0**53


def max_vector_length(table: pa.Table | pa.RecordBatch) -> int:
    return pc.max(pc.list_value_length(table["vector"])).as_py() or 1


def to_padded_matrix(table: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    """Convert the `vector` column to a matrix, zero-padded to `width` columns."""
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    points = np.zeros((table.num_rows, width))
    points[np.arange(width) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return points


def search_tile(queries: pa.Table, data: pa.Table, k: int, tree_rows: int) -> pa.Table:
    """Return each query's top `k` rows of `data`, pruning those below its `known` score.

    Both sides are indexed in cover trees of up to `tree_rows` rows. Tree pairs are searched
    sequentially, each search using the scores found so far as lower bounds.
    """
    width = max(max_vector_length(queries), max_vector_length(data))
    data_trees = (
        list(_build_cover_trees(data, width, tree_rows)) if queries.num_rows else []
    )
    results = [np.empty((3, 0), np.int64)]
    for query_chunk, query_points, query_tree in _build_cover_trees(
        queries, width, tree_rows
    ):
        query_ids = query_chunk["vec_id"].to_numpy()
        min_scores = query_chunk["known"].to_numpy().copy()
        top_hits = np.empty((3, 0), np.int64)
        for data_chunk, data_points, data_tree in data_trees:
            candidates = [top_hits]
            data_ids = data_chunk["vec_id"].to_numpy()
            for query_idx, data_idx in find_candidate_pairs(
                query_tree, data_tree, k, min_scores
            ):
                scores = _exact_inner_products(
                    query_points[query_idx], data_points[data_idx]
                )
                candidates.append(
                    _select_top_k(np.stack([query_idx, data_ids[data_idx], scores]), k)[
                        0
                    ]
                )
            top_hits, ranks = _select_top_k(np.hstack(candidates), k)
            np.maximum.at(min_scores, top_hits[0, ranks == k], top_hits[2, ranks == k])
        results.append(np.stack([query_ids[top_hits[0]], top_hits[1], top_hits[2]]))
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _build_cover_trees(table: pa.Table, width: int, tree_rows: int) -> Iterator[tuple]:
    """Yield `(chunk, points, tree)` for each chunk of up to `tree_rows` rows."""
    for start in range(0, table.num_rows, tree_rows):
        chunk = table.slice(start, tree_rows)
        points = to_padded_matrix(chunk, width)
        yield chunk, points, CoverTree(points)


def _exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    terms = left * right
    may_lose_precision = np.abs(terms).sum(axis=1) >= MAX_EXACT_DOUBLE_INT
    scores = np.where(may_lose_precision, 0, terms.sum(axis=1)).astype(np.int64)
    for row in np.flatnonzero(may_lose_precision):
        exact_score = sum(int(a) * int(b) for a, b in zip(left[row], right[row]))
        scores[row] = min(max(exact_score, _INT64_INFO.min), _INT64_INFO.max)
    return scores


def _select_top_k(hits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top `k` hits and 1-based ranks. Each hit is a (query, id, score) column."""
    hits = hits[:, np.lexsort((hits[1], ~hits[2], hits[0]))]
    ranks = np.arange(1, hits.shape[1] + 1) - np.searchsorted(hits[0], hits[0])
    return hits[:, ranks <= k], ranks[ranks <= k]
