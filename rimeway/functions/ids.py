"""Warehouse keys derived from transit feed and weather service ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, get, lit, regexp_extract_all, substring_index

# The short id is an id's trailing sequence of letters, digits and underscores. It is a valid key
# only if it consists entirely of 1 to 18 ASCII digits, which always fit in a bigint.
_NUMERIC_SHORT_ID_PATTERN = r"(?:^|[^\p{L}\p{N}_])([0-9]{1,18})\z"


def short_id(full_id: Column | str) -> Column:
    """Extract the short id (`007` from `ZQ:Quay:007`), or null if it is missing or non-numeric."""
    return get(regexp_extract_all(full_id, lit(_NUMERIC_SHORT_ID_PATTERN), 1), 0)


def parse_numeric_id(full_id: Column | str) -> Column:
    """Parse the short id as a bigint, dropping the namespace and leading zeros."""
    return short_id(full_id).cast("bigint")


def stop_key(stop_name: Column | str, stop_id: Column | str) -> Column:
    """Build a stop's business key by concatenating its name and its unmodified short id."""
    return concat(stop_name, short_id(stop_id))


def station_of(source_id: Column | str) -> Column:
    """Extract the station id from a `station:sensor` source id."""
    return substring_index(source_id, ":", 1)
