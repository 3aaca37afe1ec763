"""Parsers for the weather service's JSON responses, which hold a `data` array or `error` object."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    make_valid_utf8,
    posexplode,
    sha2,
    size,
    to_json,
    when,
)

from rimeway.functions.numbers import finite_or_null
from rimeway.sources.landing import MISNAMED, is_misnamed
from rimeway.sources.raw import OBSERVATIONS_TYPE

OBSERVATION_ENTRY_TYPE = """struct<sourceId: string, referenceTime: string, observations:
    array<struct<elementId: string, value: double, unit: string, qualityCode: double>>>"""

STATION_ENTRY_TYPE = (
    "struct<id: string, name: string, geometry: struct<coordinates: array<double>>>"
)


def parse_responses(downloads: DataFrame, entry_type: str) -> DataFrame:
    """Parse each download once, setting `data` if it is valid and `problem` and `body` otherwise.

    A response is valid if its status is 200 and its body is exactly one JSON object with a `data`
    array. `from_json` stops after the first value and ignores trailing content, so the body is
    wrapped in an array, followed by a sentinel element, and accepted only if the sentinel is
    parsed. The sentinel holds the body's SHA-256 digest, so the body cannot forge it.
    """
    body = col("content").cast("string")
    digest = sha2("content", 256)
    wrapped_json = from_json(
        concat(lit("["), body, lit(', {"_end": "'), "digest", lit('"}]')),
        f"""array<struct<data: array<{entry_type}>,
            error: struct<message: string, reason: string>, _end: string>>""",
        {"allowSingleQuotes": "false"},
    )
    # Using a generator (explode) stops the optimizer from repeating the parse in later filters.
    parsed = downloads.withColumn("digest", digest).withColumn(
        "framed", explode(array(wrapped_json))
    )
    is_complete = (size("framed") == 2) & (get("framed", 1)["_end"] == col("digest"))
    response = when(is_complete, get("framed", 0))
    is_valid = col("status_code").eqNullSafe(200) & response["data"].isNotNull()
    failure_type = (
        when(is_misnamed(), MISNAMED)
        .when(response["error"].isNotNull(), "service_error")
        .otherwise("unreadable")
    )
    return parsed.select(
        "file_id",
        "subject",
        "status_code",
        when(is_valid, response["data"]).alias("data"),
        when(~is_valid, failure_type).alias("problem"),
        when(~is_valid, response["error"]["message"]).alias("message"),
        when(~is_valid, response["error"]["reason"]).alias("reason"),
        when(~is_valid, make_valid_utf8(body)).alias("body"),
    )


def filter_failed_responses(responses: DataFrame) -> DataFrame:
    """Return the failed or malformed responses."""
    return responses.filter(col("problem").isNotNull()).drop("data")


def observation_entries(responses: DataFrame) -> DataFrame:
    """Explode valid observation responses into rows shaped like the raw entries table."""
    entries = responses.select(
        "file_id", posexplode("data").alias("entry_pos", "entry")
    )
    return entries.select(
        col("file_id").alias("payload_id"),
        "entry_pos",
        col("entry.sourceId").alias("source_id"),
        col("entry.referenceTime").alias("reference_time"),
        col("entry.observations").cast(OBSERVATIONS_TYPE).alias("observations"),
    )


def extract_station_entries(responses: DataFrame) -> DataFrame:
    """Explode valid station lists into entries; `list_no` and `entry_no` define catalog order."""
    entries = responses.select(
        "file_id", "subject", posexplode("data").alias("pos", "entry")
    )
    return entries.select(
        col("file_id").alias("list_no"),
        col("pos").cast("bigint").alias("entry_no"),
        col("subject").alias("county"),
        col("entry.id").alias("weatherskey"),
        "entry.name",
        to_json("entry.geometry").alias("geometry"),
        finite_or_null(get("entry.geometry.coordinates", 1)).alias("latitude"),
        finite_or_null(get("entry.geometry.coordinates", 0)).alias("longitude"),
    )
