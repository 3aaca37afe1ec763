"""Load the dimension tables, the route-stop bridge and the stop-station mapping.

Each `load_*` function overwrites its target and quarantine tables within a transaction. Nothing is
published until the transaction is validated and committed. `build` loads and validates all of the
tables together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from rimeway.operators.integrity import ValidationResult, union_all
from rimeway.operators.skew import lookup_join
from rimeway.parallel import run_concurrently
from rimeway.scratch import materialize
from rimeway.transforms.calendars import build_date_dimension, build_time_dimension
from rimeway.transforms.stations import assign_stations, merge_stations
from rimeway.transforms.transit import Network, merge_stops
from rimeway.warehouse import tables
from rimeway.warehouse.checks import enforce_constraints, enforce_restrict_on_delete
from rimeway.warehouse.facts import clear_facts
from rimeway.warehouse.store import Transaction, Snapshot
from rimeway.warehouse.tables import Table

FACT_PARENTS = (*tables.FACT_TEMPERATURE.parents.values(), tables.STOP_STATION)


def with_lineage(table: Table) -> Table:
    """Extend the table schema with the `archive_id` lineage column used for archive loads."""
    return table.with_columns("archive_id bigint")


def _load_with_quarantine(
    txn: Transaction, table: Table, quarantine: Table, result: ValidationResult
) -> None:
    target = with_lineage(table) if "archive_id" in result.accepted.columns else table
    run_concurrently(
        txn.spark,
        lambda: txn.replace(target, result.accepted),
        lambda: txn.replace(quarantine, result.rejected),
    )


def load_stations(txn: Transaction, stations: ValidationResult) -> None:
    """Load the station dimension, quarantining entries with no ID or coordinates."""
    _load_with_quarantine(txn, tables.DIM_STATION, tables.REJECTED_STATIONS, stations)


def load_stops(txn: Transaction, network: Network) -> None:
    """Load the stop dimension, quarantining null keys and conflicting duplicates."""
    _load_with_quarantine(txn, tables.DIM_STOP, tables.REJECTED_STOPS, network.stops())


def load_routes(txn: Transaction, network: Network) -> None:
    """Load the route dimension, quarantining null keys and conflicting duplicates."""
    _load_with_quarantine(
        txn, tables.DIM_ROUTE, tables.REJECTED_ROUTES, network.routes()
    )


def _build_bridge(network: Network) -> ValidationResult:
    """Build the accepted and rejected route-stop pairs with a single scan of `stop_times`."""
    return network.bridge(materialize(network.judged_pairs()))


def load_bridge(txn: Transaction, network: Network) -> None:
    """Load the route-stop bridge, quarantining pairs whose route or stop isn't loaded."""
    _load_with_quarantine(
        txn, tables.ROUTE_STOP, tables.REJECTED_ROUTE_STOPS, _build_bridge(network)
    )


def load_network(txn: Transaction, network: Network) -> None:
    """Load stops, routes and the route-stop bridge."""
    run_concurrently(
        txn.spark,
        lambda: load_bridge(txn, network),
        lambda: load_stops(txn, network),
        lambda: load_routes(txn, network),
    )


def load_assignments(txn: Transaction) -> DataFrame:
    """Assign each stop to its nearest station and return the assignments with distances."""
    assignments = assign_stations(
        txn.read(tables.DIM_STOP), txn.read(tables.DIM_STATION)
    )
    txn.replace(tables.STOP_STATION, assignments)
    return assignments.drop("place")


def load_stations_and_stops(
    txn: Transaction, stations: ValidationResult, network: Network
) -> DataFrame:
    """Load stations, stops and their assignments. Return the assignments with distances."""
    run_concurrently(
        txn.spark,
        lambda: load_stations(txn, stations),
        lambda: load_stops(txn, network),
    )
    return load_assignments(txn)


def load_fact_parents(
    txn: Transaction, stations: ValidationResult, network: Network
) -> None:
    """Load the four dimensions and assignments that fact loads need, and create the fact table."""
    run_concurrently(
        txn.spark,
        lambda: load_stations_and_stops(txn, stations, network),
        lambda: txn.replace(tables.DIM_DATE, build_date_dimension(txn.spark)),
        lambda: txn.replace(tables.DIM_TIME, build_time_dimension(txn.spark)),
    )
    txn.create(tables.FACT_TEMPERATURE)


def build(
    txn: Transaction, stations: ValidationResult, network: Network, reset: bool = False
) -> None:
    """Create or rebuild the full star schema from one snapshot of its inputs.

    Existing facts are kept, and the build fails if any would be orphaned from its stop or station.
    With `reset`, the facts, stops and bridge are cleared first.
    """
    if reset:
        txn.clear(tables.DIM_STOP)
        txn.clear(tables.ROUTE_STOP)
        clear_facts(txn)
    before = txn.frozen()
    run_concurrently(
        txn.spark,
        lambda: load_bridge(txn, network),
        lambda: load_fact_parents(txn, stations, network),
        lambda: load_routes(txn, network),
    )
    run_concurrently(
        txn.spark,
        lambda: enforce_constraints(
            txn, *FACT_PARENTS, tables.DIM_ROUTE, tables.ROUTE_STOP
        ),
        lambda: enforce_restrict_on_delete(before, txn, tables.FACT_TEMPERATURE),
    )


def upsert_stops(txn: Transaction, incoming: ValidationResult) -> DataFrame:
    """Upsert stops into the dimension. None are deleted, since facts may reference them.

    Returns all stops with the `action` taken. If no stop changes, nothing is written.
    """
    merged = materialize(merge_stops(txn.read(tables.DIM_STOP), incoming.accepted))
    if not merged.filter(col("action").isin("inserted", "updated")).isEmpty():
        _load_with_quarantine(
            txn,
            tables.DIM_STOP,
            tables.REJECTED_STOPS,
            ValidationResult(merged, incoming.rejected),
        )
        enforce_constraints(txn, tables.DIM_STOP)
        if txn.has(tables.STOP_STATION):
            load_assignments(txn)
    return merged


def upsert_network(txn: Transaction, network: Network) -> None:
    """Upsert stops and routes, replacing bridge rows only for the routes in `network`."""
    routes = network.routes()

    def replace_routes(
        table: Table, quarantine: Table, incoming: ValidationResult
    ) -> None:
        retained = lookup_join(
            txn.read(table), routes.accepted, "routekey", "left_anti"
        )
        merged = retained.unionByName(table.conform(incoming.accepted))
        _load_with_quarantine(
            txn, table, quarantine, ValidationResult(merged, incoming.rejected)
        )

    run_concurrently(
        txn.spark,
        lambda: replace_routes(
            tables.ROUTE_STOP, tables.REJECTED_ROUTE_STOPS, _build_bridge(network)
        ),
        lambda: replace_routes(tables.DIM_ROUTE, tables.REJECTED_ROUTES, routes),
        lambda: upsert_stops(txn, network.stops()),
    )
    enforce_constraints(txn, *tables.NETWORK_TABLES)


def refresh_stations(txn: Transaction, incoming: ValidationResult) -> DataFrame:
    """Upsert downloaded stations into the dimension and reassign all stops.

    Returns the new assignments with their distances.
    """
    merged = merge_stations(txn.read(tables.DIM_STATION), incoming.accepted)
    load_stations(txn, ValidationResult(merged, incoming.rejected))
    assignments = load_assignments(txn)
    enforce_constraints(txn, tables.DIM_STATION, tables.STOP_STATION)
    return assignments


def count_star_rows(snapshot: Snapshot) -> DataFrame:
    """Return `table_name` and `row_count` for each existing star schema table."""
    existing_tables = [table for table in tables.STAR_TABLES if snapshot.has(table)]
    table_names = explode(
        lit([table.name for table in existing_tables]).cast("array<string>")
    )
    zero_counts = snapshot.spark.range(1).select(
        table_names.alias("table_name"), lit(0).alias("n")
    )
    row_markers = [
        snapshot.read(t).selectExpr(f"'{t.name}' as table_name", "1 as n")
        for t in existing_tables
    ]
    return (
        union_all([zero_counts, *row_markers])
        .groupBy("table_name")
        .agg(F.sum("n").alias("row_count"))
    )
