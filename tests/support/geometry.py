"""Brute-force reference implementations of distances and connected components."""

from __future__ import annotations

import math
from collections.abc import Hashable, Iterable

from tests.support.compare import grouped


def great_circle_km(
    origin: tuple[float, float], destination: tuple[float, float]
) -> float:
    """Compute the great-circle distance from the chord length between two points."""

    def to_unit_vector(coords):
        lat, lon = map(math.radians, coords)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(
            min(math.dist(to_unit_vector(origin), to_unit_vector(destination)) / 2, 1)
        )
    )


def reference_connected_components(
    edges: Iterable[tuple[Hashable, Hashable]],
) -> set[frozenset]:
    """Find the connected components of an undirected graph by breadth-first search."""
    neighbours = grouped(pair for a, b in edges for pair in ((a, b), (b, a)))
    unvisited, components = set(neighbours), set()
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            discovered = unvisited.intersection(neighbours[node])
            unvisited -= discovered
            component.extend(discovered)
        components.add(frozenset(component))
    return components


def walkable_components(
    locations: dict[Hashable, tuple[float, float]], max_km: float
) -> set[frozenset]:
    pairs = ((a, b) for a in locations for b in locations)
    return reference_connected_components(
        (a, b)
        for a, b in pairs
        if great_circle_km(locations[a], locations[b]) <= max_km
    )


def group_nodes_by_label(
    node_labels: Iterable[tuple[Hashable, Hashable]],
) -> set[frozenset]:
    """Group (node, label) pairs into sets of nodes that share a label."""
    return set(
        map(frozenset, grouped((label, node) for node, label in node_labels).values())
    )
