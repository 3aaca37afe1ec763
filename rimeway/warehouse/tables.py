"""Table definitions and constraints for the star schema and its staging and quarantine tables.

A table maintained by a single job, such as streaming state, is defined in that job's module.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Table:
    """The schema, constraints and storage options of a warehouse table.

    Attributes:
        key: columns that must be non-null and unique in combination.
        required: additional non-null columns.
        surrogate: a non-null surrogate key column, used as the primary key in a database.
        parents: foreign keys, mapping a column to the table its non-null values must reference.
        day: the date key column the table is partitioned by, if any.
        prearranged: whether writers already cluster the rows by day. If not, each write rebalances
            by day, so that a partition doesn't get one small file from every task.
        optional: columns that a writer may omit; they default to null.
        revisable: whether rows can be upserted by key with `Transaction.revise`.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    surrogate: str | None = None
    parents: Mapping[str, Table] = field(default_factory=dict)
    day: str | None = None
    prearranged: bool = False
    optional: tuple[str, ...] = ()
    revisable: bool = False

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select exactly the schema's columns, in order, cast to their declared types."""
        missing_optional = set(self.optional) - set(df.columns) if self.optional else ()
        cast_exprs = []
        for column in self.schema:
            source_expr = (
                "null" if column.name in missing_optional else f"`{column.name}`"
            )
            cast_exprs.append(
                f"cast({source_expr} as {column.dataType.simpleString()}) as `{column.name}`"
            )
        return df.selectExpr(*cast_exprs)

    def with_columns(self, ddl: str) -> Table:
        """Return a copy with extra columns, which readers using the base schema don't see."""
        return replace(self, ddl=f"{self.ddl}, {ddl}")


DIM_TIME = Table(
    "dim_time",
    """timek int, time string, hour smallint, military_hour smallint, minute int, second int,
    minute_of_day int, second_of_day int, quarter_hour string, am_pm string, day_night string,
    day_night_abbrev string, time_period string, time_period_abbrev string""",
    key=("timek",),
)

_DATE_COLUMNS = """datek int, date_actual date, epoch bigint, day_suffix string, day_name string,
    day_of_week int, day_of_month int, day_of_quarter int, day_of_year int, week_of_month int,
    week_of_year int, week_of_year_iso string, month_actual int, month_name string,
    month_name_abbreviated string, quarter_actual int, quarter_name string, year_actual int,
    first_day_of_week date, last_day_of_week date, first_day_of_month date, last_day_of_month date,
    first_day_of_quarter date, last_day_of_quarter date, first_day_of_year date,
    last_day_of_year date, mmyyyy string, mmddyyyy string, weekend_indr boolean"""

DIM_DATE = Table(
    "dim_date",
    _DATE_COLUMNS,
    key=("datek",),
    required=tuple(column.split()[0] for column in _DATE_COLUMNS.split(",")),
)

DIM_STATION = Table(
    "dim_station",
    """weatherskey string, name string, latitude double, longitude double,
    list_no bigint, entry_no bigint""",
    key=("weatherskey",),
    required=("latitude", "longitude", "list_no", "entry_no"),
)

DIM_STOP = Table(
    "dim_stop",
    "bkey string, buss_stopp_id bigint, buss_stopp_name string, latitude double, longitude double",
    key=("bkey",),
    required=("buss_stopp_id", "buss_stopp_name"),
)

DIM_ROUTE = Table(
    "dim_route",
    "routekey bigint, route_long_name string, route_short_name string, type string",
    key=("routekey",),
)

ROUTE_STOP = Table(
    "route_stop",
    "routekey bigint, bkey string",
    key=("routekey", "bkey"),
    parents={"routekey": DIM_ROUTE, "bkey": DIM_STOP},
)

STOP_STATION = Table(
    "stop_station",
    "bkey string, sourceid string",
    key=("bkey",),
    parents={"bkey": DIM_STOP, "sourceid": DIM_STATION},
)

FACT_TEMPERATURE = Table(
    "fact_temperature",
    "skey bigint, bkey string, weatherskey string, ktime int, kdate int, temperatur double",
    key=("bkey", "weatherskey", "ktime", "kdate"),
    required=("skey",),
    surrogate="skey",
    parents={
        "bkey": DIM_STOP,
        "weatherskey": DIM_STATION,
        "ktime": DIM_TIME,
        "kdate": DIM_DATE,
    },
    day="kdate",
    prearranged=True,
)

NETWORK_TABLES = (DIM_ROUTE, DIM_STOP, ROUTE_STOP)

STAR_TABLES = (
    DIM_TIME,
    DIM_DATE,
    DIM_STATION,
    DIM_STOP,
    DIM_ROUTE,
    ROUTE_STOP,
    STOP_STATION,
    FACT_TEMPERATURE,
)

# Bitmask of the hours each load inserted per stop and day. Used for conflict detection.
LOADED_HOURS = Table("loaded_hours", "bkey string, kdate int, hours int", day="kdate")

STG_TEMPERATURE = Table(
    "stg_temperature",
    "sourceid string, timek int, datek int, value double, unit string",
    key=("sourceid", "datek", "timek"),
    parents={"timek": DIM_TIME, "datek": DIM_DATE},
)

REJECTED_STATIONS = Table(
    "rejected_stations",
    """list_no bigint, entry_no bigint, county string, weatherskey string, name string,
    geometry string, reason string""",
)

REJECTED_STOPS = Table(
    "rejected_stops",
    """archive_id bigint, stop_id string, bkey string, buss_stopp_name string, latitude double,
    longitude double, reason string""",
    optional=("archive_id",),
)

REJECTED_ROUTES = Table(
    "rejected_routes",
    """archive_id bigint, route_id string, routekey bigint, route_long_name string,
    route_short_name string, type string, reason string""",
    optional=("archive_id",),
)

REJECTED_ROUTE_STOPS = Table(
    "rejected_route_stops",
    """archive_id bigint, route_id string, stop_id string, routekey bigint, bkey string,
    reason string""",
    optional=("archive_id",),
)

REJECTED_ARCHIVES = Table(
    "rejected_archives",
    "archive_id bigint, feed_name string, member string, reason string",
)

_FAILED_RESPONSE_DDL = """file_id bigint, subject string, status_code int, problem string,
    message string, reason string, body string"""

FAILED_OBSERVATION_FILES = Table(
    "failed_observation_files", _FAILED_RESPONSE_DDL, key=("file_id",)
)
FAILED_STATION_FILES = Table(
    "failed_station_files", _FAILED_RESPONSE_DDL, key=("file_id",)
)

VALUE_VIOLATIONS = Table(
    "value_violations",
    "table_name string, column_name string, problem string, row_json string",
)

STOP_HISTORY = Table(
    "stop_history",
    """feed_name string, stop_id string, from_archive bigint, to_archive bigint, stop_name string,
    stop_lat double, stop_lon double""",
    key=("feed_name", "stop_id", "from_archive"),
)

FREEZING_STOP_SKETCH = Table(
    "freezing_stop_sketch",
    "kdate int, freezing_facts bigint, stops binary",
    key=("kdate",),
)


def _make_release_table(name: str, table: Table) -> Table:
    return Table(
        name, f"archive_id bigint, {table.ddl}", key=("archive_id", *table.key)
    )


RELEASE_STOP = _make_release_table("release_stop", DIM_STOP)
RELEASE_ROUTE = _make_release_table("release_route", DIM_ROUTE)
RELEASE_ROUTE_STOP = _make_release_table("release_route_stop", ROUTE_STOP)
