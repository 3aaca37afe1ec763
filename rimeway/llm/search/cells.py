"""Partition vectors into cells around centres: the cover tree's top level, shared by all tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from rimeway.llm.ragged import lengths_to_offsets
from rimeway.llm.search.cover_tree import TOLERANCE
from rimeway.llm.search.tiles import to_padded_matrix, max_vector_length
from rimeway.parallel import broadcast_to_tasks, register_pickle_by_value
from rimeway.scratch import materialize

register_pickle_by_value(__name__)

_SAMPLE_ROWS_PER_CELL = 8
_BATCH_ROWS = 2_048


class CellIndex:
    """An index that partitions non-empty `data` (`vec_id`, `vector`) into at most `max_cells` cells.

    Centres are selected by farthest-first traversal of a sample with a few rows per cell. They affect
    performance but not correctness, since the covering radii are computed over all rows.

    Attributes:
        rows: the materialized data, with each row's `cell` id.
        sizes: the row count of each cell.
    """

    def __init__(self, data: DataFrame, max_cells: int):
        sample = (
            data.orderBy(xxhash64("vec_id"))
            .limit(_SAMPLE_ROWS_PER_CELL * max_cells)
            .toArrow()
        )
        centres = _select_farthest_first(
            to_padded_matrix(sample, max_vector_length(sample)), max_cells
        )
        self._centres = broadcast_to_tasks(data.sparkSession, centres)
        self.rows = materialize(
            self._extended(data, _assign_nearest_cell, "cell int, distance double")
        )
        self.sizes = np.zeros(len(centres), np.int64)
        self._radii = np.zeros(len(centres))
        cell_stats = self.rows.groupBy("cell").agg(count("*"), F.max("distance"))
        for cell, size, radius in cell_stats.collect():
            self.sizes[cell], self._radii[cell] = size, radius

    def with_homes(self, queries: DataFrame) -> DataFrame:
        """Add `home`: the cell whose centre has the highest inner product with the query."""
        return self._extended(queries, _assign_max_product_cell, "home int")

    def with_rivals(self, queries: DataFrame) -> DataFrame:
        """Add `rivals`: the non-`home` cells whose upper bound is at least the `known` score."""
        radii = self._radii

        def find_candidate_cells(
            batch: pa.RecordBatch, points: np.ndarray, centres: np.ndarray
        ) -> list:
            padded_radii = (
                radii * (1 + TOLERANCE) + np.linalg.norm(centres, axis=1) * TOLERANCE
            )
            upper_bounds = points @ centres.T + np.outer(
                np.linalg.norm(points, axis=1), padded_radii
            )
            is_candidate = upper_bounds >= batch["known"].to_numpy()[:, None]
            is_candidate[np.arange(len(points)), batch["home"].to_numpy()] = False
            cells = np.nonzero(is_candidate)[1].astype(np.int32)
            return [
                pa.ListArray.from_arrays(
                    lengths_to_offsets(is_candidate.sum(axis=1)), cells
                )
            ]

        return self._extended(queries, find_candidate_cells, "rivals array<int>")

    def _extended(self, df: DataFrame, compute_columns, new_fields: str) -> DataFrame:
        """Append `new_fields` to `df`, computed by `compute_columns(batch, points, centres)`."""
        fetch_centres = self._centres
        schema = ", ".join([*map(" ".join, df.dtypes), new_fields])
        column_names = [field.split()[0] for field in schema.split(", ")]

        def append_columns(batches):
            centres = fetch_centres()
            for batch in batches:
                for start in range(0, batch.num_rows, _BATCH_ROWS):
                    chunk = batch.slice(start, _BATCH_ROWS)
                    width = max(max_vector_length(chunk), centres.shape[1])
                    padded_centres = np.pad(
                        centres, [(0, 0), (0, width - centres.shape[1])]
                    )
                    new_columns = compute_columns(
                        chunk, to_padded_matrix(chunk, width), padded_centres
                    )
                    yield pa.record_batch([*chunk.columns, *new_columns], column_names)

        return df.mapInArrow(append_columns, schema)


def _select_farthest_first(points: np.ndarray, max_centres: int) -> np.ndarray:
    centre_indices = []
    min_distances = np.full(len(points), np.inf)
    while len(centre_indices) < max_centres and min_distances.max() > 0:
        centre_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - points[centre_indices[-1]], axis=1)
        )
    return points[centre_indices]


def _assign_nearest_cell(
    _: pa.RecordBatch, points: np.ndarray, centres: np.ndarray
) -> list:
    cells = (2 * points @ centres.T - (centres**2).sum(axis=1)).argmax(axis=1)
    return [cells.astype(np.int32), np.linalg.norm(points - centres[cells], axis=1)]


def _assign_max_product_cell(
    _: pa.RecordBatch, points: np.ndarray, centres: np.ndarray
) -> list:
    return [(points @ centres.T).argmax(axis=1).astype(np.int32)]
