"""Task-local nearest-neighbour search of a batch of points against a set of sites."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, StructType

from rimeway.operators.nearest.boxtree import BoxTree, places
from rimeway.parallel import register_pickle_by_value

register_pickle_by_value(__name__)


class SiteIndex(NamedTuple):
    """Spatial index over sites; box indexes in `tree` are row indexes in `details`."""

    tree: BoxTree
    details: pa.Table


@dataclass(frozen=True)
class NearestSearch:
    """Search configuration for a single `nearest_join`.

    Attributes:
        details: the site columns that are appended to the points.
    """

    axes: tuple[str, ...]
    by: str | None
    ties: tuple[str, ...]
    details: tuple[str, ...]
    neighbours: int

    @property
    def columns(self) -> tuple[str, ...]:
        """The coordinate columns, preceded by the `by` column if set."""
        return (self.by, *self.axes) if self.by else self.axes

    def matched_schema(self, points: DataFrame, sites: DataFrame) -> StructType:
        """Return the output schema of `match`."""
        fields = StructType(
            [*points.schema, *(sites.schema[name] for name in self.details)]
        )
        return (
            fields.add("distance", DoubleType())
            .add("place", IntegerType())
            .toNullable()
        )

    def positions(self, table: pa.Table, prefix: str = "") -> np.ndarray:
        """Return coordinates, one row per axis. Nulls and infinities become NaN and never match."""
        positions = np.array(
            [table[prefix + name].to_numpy() for name in self.columns], float
        )
        return np.where(np.isfinite(positions), positions, np.nan)

    def index(self, sites: pa.Table) -> SiteIndex:
        """Index the sites in tiebreak order, since the tree breaks ties by lowest index."""
        sites = sites.sort_by([(column, "ascending") for column in self.ties])
        positions = self.positions(sites)
        tree = BoxTree(positions, positions, self.neighbours, grouped=bool(self.by))
        return SiteIndex(tree, sites.select(self.details))

    def match(self, points: pa.Table, site_index: SiteIndex) -> pa.Table:
        """Return one row per point and matched site, grouped by point and nearest first.

        An unmatched point gets one row with nulls.
        """
        point_idx, site_idx, distance = site_index.tree.nearest(self.positions(points))
        unmatched_idx = np.flatnonzero(
            np.bincount(point_idx, minlength=points.num_rows) == 0
        )
        is_unmatched = np.arange(len(point_idx) + len(unmatched_idx)) >= len(point_idx)

        def pad_with_nulls(values: np.ndarray) -> pa.Array:
            return pa.array(np.pad(values, (0, len(unmatched_idx))), mask=is_unmatched)

        columns = points.take(np.concatenate([point_idx, unmatched_idx])).columns
        columns += site_index.details.take(pad_with_nulls(site_idx)).columns
        columns += [
            pad_with_nulls(distance),
            pad_with_nulls(places(point_idx).astype(np.int32)),
        ]
        return pa.table(
            columns, [*points.column_names, *self.details, "distance", "place"]
        )
