"""Validate, combine and compare successive GTFS releases from multiple operators."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    when,
)

from rimeway.functions.ids import parse_numeric_id
from rimeway.operators.bloom import apply_bloom_filter
from rimeway.operators.integrity import ValidationResult, repeated_keys, union_all
from rimeway.operators.runs import group_runs
from rimeway.operators.skew import first_per_key, lookup_join
from rimeway.scratch import materialize
from rimeway.sources.archives import (
    MEMBER_COLUMNS,
    STATUS_KIND,
    scan_archives,
    cast_feed_column,
)
from rimeway.transforms.transit import (
    Feed,
    Network,
    add_route_keys,
    add_stop_keys,
    served_stops,
)

KEY_VIOLATION_COLUMNS = ("bad_keys", "repeated_keys", "orphan_routes")


class Releases:
    """Downloaded feed archives. Records are loaded only from the files listed in `members`.

    With `only_current`, all archives are validated first and records are loaded only from the
    `current` ones, so storage doesn't grow with the number of superseded releases.
    """

    def __init__(
        self,
        downloads: DataFrame,
        members: Collection[str] = tuple(MEMBER_COLUMNS),
        only_current: bool = False,
    ):
        first_pass = scan_archives(downloads, () if only_current else members)
        self._judged = self._scanned = materialize(first_pass, partition_by="kind")
        if only_current and members:
            current_ids = self.current().select(col("archive_id").alias("file_id"))
            second_pass = scan_archives(
                apply_bloom_filter(downloads, current_ids), members
            )
            self._scanned = materialize(second_pass, partition_by="kind")

    def verdicts(self) -> DataFrame:
        """Return the validation `status` and `records` count per archive and required member."""
        statuses = self._judged.filter(col("kind") == STATUS_KIND)
        return statuses.select(
            "archive_id", "feed_name", "member", "status", "records", "usable"
        )

    def faults(self) -> DataFrame:
        """Return the members that make their archive unusable, with the failure `reason`."""
        return (
            self.verdicts()
            .filter("status != 'ok'")
            .withColumnRenamed("status", "reason")
        )

    def usable(self) -> DataFrame:
        """Return `archive_id` and `feed_name` of archives whose required members are readable."""
        one_per_archive = self.verdicts().filter("usable and member = 'stops.txt'")
        return one_per_archive.select("archive_id", "feed_name")

    def current(self) -> DataFrame:
        """Return each feed's latest usable archive, falling back past any broken releases."""
        return (
            self.usable()
            .groupBy("feed_name")
            .agg(F.max("archive_id").alias("archive_id"))
        )

    def succession(self) -> DataFrame:
        """Return usable archives with their release number and previous and next archive IDs.

        Each window partition holds one narrow row per release, regardless of release size.
        """
        feed_window = Window.partitionBy("feed_name").orderBy("archive_id")
        return self.usable().withColumns(
            {
                "release_no": row_number().over(feed_window),
                "previous_archive_id": lag("archive_id").over(feed_window),
                "next_archive_id": lead("archive_id").over(feed_window),
            }
        )

    def records(self, member: str, archives: DataFrame) -> DataFrame:
        """Return the typed records of one member file from the given archives."""
        columns = [cast_feed_column(name, col(name)) for name in MEMBER_COLUMNS[member]]
        records = self._scanned.filter(col("kind") == member)
        selected = lookup_join(
            records, archives.select("archive_id"), "archive_id", "left_semi"
        )
        return selected.select("archive_id", "record_no", *columns)

    def feed(self, archives: DataFrame) -> Feed:
        """Combine the given archives into one feed with IDs scoped by `archive_id`."""
        return Feed(
            *(self.records(member, archives) for member in MEMBER_COLUMNS),
            scope=("archive_id",),
        )


class CombinedNetwork(Network):
    """A network built from all feeds' current releases. Key conflicts use the latest archive."""

    def __init__(self, releases: Releases):
        super().__init__(releases.feed(releases.current()))

    def stops(self) -> ValidationResult:
        accepted, rejected = super().stops()
        return ValidationResult(
            first_per_key(accepted, ["bkey"], [desc("archive_id")]), rejected
        )

    def routes(self) -> ValidationResult:
        accepted, rejected = super().routes()
        return ValidationResult(
            first_per_key(accepted, ["routekey"], [desc("archive_id")]), rejected
        )

    def bridge(self, validated_pairs: DataFrame | None = None) -> ValidationResult:
        """Build the bridge, taking each route's pairs only from the same archive as the route."""
        accepted, rejected = super().bridge(validated_pairs)
        matched = accepted.join(
            self.routes().accepted, ["archive_id", "routekey"], "left_semi"
        )
        return ValidationResult(matched, rejected)


def _get_served_known_stops(feed: Feed) -> DataFrame:
    pairs = served_stops(feed).filter(col("route_id").isNotNull())
    return pairs.join(feed.stops, ["archive_id", "stop_id"], "left_semi")


def count_key_violations(releases: Releases) -> DataFrame:
    """Count violations of each key constraint per usable archive, before deduplication."""
    feed = releases.feed(releases.usable())
    stops = add_stop_keys(feed)
    routes = add_route_keys(feed)
    orphan_routes = (
        _get_served_known_stops(feed)
        .select("archive_id", "route_id")
        .distinct()
        .withColumn("routekey", parse_numeric_id("route_id"))
        .join(routes, ["archive_id", "routekey"], "left_anti")
    )
    violations = [
        ("none", releases.usable()),
        ("bad_keys", stops.filter(col("bkey").isNull())),
        ("bad_keys", routes.filter(col("routekey").isNull())),
        ("repeated_keys", repeated_keys(stops, ["archive_id", "bkey"])),
        ("repeated_keys", repeated_keys(routes, ["archive_id", "routekey"])),
        ("orphan_routes", orphan_routes),
    ]
    tagged = union_all(
        df.select("archive_id", lit(kind).alias("fault")) for kind, df in violations
    )
    counts = [
        count_if(col("fault") == kind).alias(kind) for kind in KEY_VIOLATION_COLUMNS
    ]
    return tagged.groupBy("archive_id").agg(*counts)


def build_stop_history(releases: Releases) -> DataFrame:
    """Build an SCD Type 2 history of stops.

    Each row covers a run of consecutive releases with the same stop name and coordinates.
    """
    tracked_columns = ["stop_name", "stop_lat", "stop_lon"]
    records = releases.records("stops.txt", releases.usable()).filter(
        col("stop_id").isNotNull()
    )
    stop_versions = first_per_key(
        records, ["archive_id", "stop_id"], ["record_no"]
    ).join(releases.succession(), "archive_id")
    runs = group_runs(
        stop_versions, ["feed_name", "stop_id"], "release_no", constant=tracked_columns
    )
    return runs.agg(
        F.min("archive_id").alias("from_archive"),
        max_by("next_archive_id", "release_no").alias("to_archive"),
        *[min_by(column, "release_no").alias(column) for column in tracked_columns],
    ).drop("run")


def diff_route_stop_pairs(releases: Releases) -> DataFrame:
    """Return the route-stop pairs each release adds or removes relative to the previous one.

    Each pair counts +1 in the diff against the previous release and -1 in the diff against the
    next; a nonzero sum marks a change. This takes one shuffle and avoids a self-join.
    """
    pairs = _get_served_known_stops(releases.feed(releases.usable()))
    deltas = pairs.join(releases.succession(), "archive_id").selectExpr(
        "feed_name",
        "route_id",
        "stop_id",
        """stack(2, archive_id, previous_archive_id, 1, next_archive_id, archive_id, -1)
            as (newer, older, vote)""",
    )
    return (
        deltas.dropna(subset=["newer", "older"])
        .withColumnsRenamed({"newer": "archive_id", "older": "previous_archive_id"})
        .groupBy(
            "feed_name", "archive_id", "previous_archive_id", "route_id", "stop_id"
        )
        .agg(F.sum("vote").alias("change"))
        .filter("change != 0")
        .withColumn("change", when(col("change") > 0, "added").otherwise("removed"))
    )
