"""Nearest-neighbour join: match each point to its closest sites, with no distance limit.

If the sites fit within the row and byte limits, they are broadcast and the points are not
shuffled. Otherwise both sides are shuffled by block. Both strategies give the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, struct, to_json, when

from rimeway.functions.numbers import is_finite
from rimeway.operators.nearest.blocks import JoinLimits, join_by_blocks
from rimeway.operators.nearest.search import NearestSearch
from rimeway.operators.skew import top_per_key
from rimeway.parallel import broadcast_to_tasks


def nearest_join(
    points: DataFrame,
    sites: DataFrame,
    axes: Sequence[str],
    tiebreak_cols: Sequence[str],
    *,
    neighbours: int = 1,
    by: str | None = None,
    sizes: JoinLimits = JoinLimits(),
) -> DataFrame:
    """Join each point to its nearest sites by squared Euclidean distance.

    Args:
        points, sites: both have the `axes` (and `by`) columns and share no other column name.
        tiebreak_cols: non-null site columns that order equidistant sites, ascending.
        neighbours: number of sites to match per point.
        by: an integer join key (below 2**53) that must be equal between a point and its sites.

    Returns the point's columns, the site's other columns, `distance` and `place` (1 is nearest).
    A point with non-finite coordinates or no matching site keeps one row, with nulls.
    """
    shared_cols = [by, *axes] if by else list(axes)
    detail_cols = tuple(column for column in sites.columns if column not in shared_cols)
    search = NearestSearch(
        tuple(axes), by, tuple(tiebreak_cols), detail_cols, neighbours
    )
    for column in shared_cols:
        sites = sites.filter(is_finite(column))
    # Among sites with identical coordinates, only the first `neighbours` can ever match.
    sites = top_per_key(sites, shared_cols, tiebreak_cols, neighbours, "_place").drop(
        "_place"
    )

    collected_sites = _collect_if_small(sites, sizes)
    if collected_sites is None:
        return join_by_blocks(points, sites, search, sizes)
    return _join_broadcast(points, sites, collected_sites, search)


def _collect_if_small(sites: DataFrame, sizes: JoinLimits) -> pa.Table | None:
    """Collect the sites, or return None if the row count or any row's size exceeds its limit.

    Both limits are applied before collection, so oversized data never reaches the driver.
    """
    site = struct("*")
    fits_byte_limit = octet_length(to_json(site)) <= sizes.broadcast_bytes_per_site
    (collected,) = (
        sites.select(when(fits_byte_limit, site))
        .limit(sizes.broadcast_sites + 1)
        .toArrow()
    )
    if len(collected) > sizes.broadcast_sites or collected.null_count:
        return None
    return pa.table(collected.flatten(), sites.columns)


def _join_broadcast(
    points: DataFrame,
    sites: DataFrame,
    collected_sites: pa.Table,
    search: NearestSearch,
) -> DataFrame:
    load_index = broadcast_to_tasks(points.sparkSession, search.index(collected_sites))

    def match_partition(batches):
        index = load_index()
        for batch in batches:
            yield from search.match(pa.table(batch), index).to_batches()

    return points.mapInArrow(match_partition, search.matched_schema(points, sites))
