"""Reader for zipped GTFS feeds.

Spark has no zip reader, so tasks stream the records out of each archive. They only extract records:
key generation, joins and validation run in Spark, across all archives at once.
"""

from __future__ import annotations

import csv
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Collection, Generator, Iterator
from itertools import islice
from typing import IO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from rimeway.functions.numbers import parse_decimal
from rimeway.parallel import register_pickle_by_value

register_pickle_by_value(__name__)

# The archive members and columns that the warehouse requires from a feed.
MEMBER_COLUMNS = {
    "stops.txt": ("stop_id", "stop_name", "stop_lat", "stop_lon"),
    "routes.txt": ("route_id", "route_short_name", "route_long_name", "route_type"),
    "trips.txt": ("trip_id", "route_id"),
    "stop_times.txt": ("trip_id", "stop_id"),
}
NUMERIC_COLUMNS = ("stop_lat", "stop_lon")

STATUS_KIND = "verdict"
RECORDS_PER_BATCH = 20_000

_SCAN_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "record_no": pa.int64(),
        **{
            column: pa.string()
            for columns in MEMBER_COLUMNS.values()
            for column in columns
        },
        "feed_name": pa.string(),
        "member": pa.string(),
        "status": pa.string(),
        "records": pa.int64(),
        "usable": pa.bool_(),
        "kind": pa.string(),
    }
)

# Exceptions that the standard library raises for corrupt, encrypted or wrongly encoded content.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    csv.Error,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def cast_feed_column(column_name: str, raw_value: Column) -> Column:
    """Cast a raw feed field to its declared type and alias it as `column_name`."""
    return (
        parse_decimal(raw_value) if column_name in NUMERIC_COLUMNS else raw_value
    ).alias(column_name)


def read_csv_records(stream: IO[bytes]) -> Iterator[list[str]]:
    """Iterate over the records of a UTF-8 CSV stream, header first, skipping blank lines."""
    csv.field_size_limit(2**31 - 1)
    return filter(
        None, csv.reader(io.TextIOWrapper(stream, encoding="utf-8-sig", newline=""))
    )


def _build_record_batch(
    archive_id: int, kind: str, num_rows: int, **columns
) -> pa.RecordBatch:
    """Build a record batch for one archive and kind, filling omitted columns with nulls."""
    columns.update(
        archive_id=pa.repeat(archive_id, num_rows), kind=pa.repeat(kind, num_rows)
    )
    arrays = [
        columns.get(field.name, pa.nulls(num_rows, field.type))
        for field in _SCAN_SCHEMA
    ]
    return pa.record_batch(arrays, schema=_SCAN_SCHEMA)


def _scan_member(
    archive: zipfile.ZipFile, archive_id: int, member: str, emit_records: bool
) -> Generator[pa.RecordBatch, None, tuple[str, int | None]]:
    """Yield the member's records if `emit_records` is set; return its status and record count."""
    if member not in archive.namelist():
        return "missing_member", None
    try:
        with archive.open(member) as stream:
            records = read_csv_records(stream)
            header = next(records, [])
            positions = {
                name: header.index(name)
                for name in MEMBER_COLUMNS[member]
                if name in header
            }
            has_all_columns = len(positions) == len(MEMBER_COLUMNS[member])
            count = 0
            while chunk := list(islice(records, RECORDS_PER_BATCH)):
                if emit_records and has_all_columns:
                    fields = {
                        name: _extract_column(chunk, index)
                        for name, index in positions.items()
                    }
                    record_numbers = pa.arange(count, count + len(chunk))
                    yield _build_record_batch(
                        archive_id,
                        member,
                        len(chunk),
                        record_no=record_numbers,
                        **fields,
                    )
                count += len(chunk)
    except _CORRUPT_ARCHIVE_ERRORS:
        return "unreadable", None
    return ("ok", count) if has_all_columns else ("missing_column", None)


def _extract_column(records: list[list[str]], index: int) -> list[str | None]:
    """Return the field at `index` from each record, or None where it is empty or missing."""
    return [
        (record[index] or None) if index < len(record) else None for record in records
    ]


def _scan_archive(download: dict, members: Collection[str]) -> Iterator[pa.RecordBatch]:
    archive_id = download["file_id"]
    member_results = dict.fromkeys(MEMBER_COLUMNS, ("bad_archive", None))
    try:
        archive = zipfile.ZipFile(io.BytesIO(download["content"] or b""))
    except _CORRUPT_ARCHIVE_ERRORS:
        pass
    else:
        for name in MEMBER_COLUMNS:
            member_results[name] = yield from _scan_member(
                archive, archive_id, name, name in members
            )
    statuses, counts = zip(*member_results.values())
    yield _build_record_batch(
        archive_id,
        STATUS_KIND,
        len(MEMBER_COLUMNS),
        feed_name=[download["subject"]] * len(MEMBER_COLUMNS),
        member=list(MEMBER_COLUMNS),
        status=list(statuses),
        records=list(counts),
        usable=[set(statuses) == {"ok"}] * len(MEMBER_COLUMNS),
    )


def is_usable(download: dict) -> bool:
    """Return whether all required members of a downloaded archive can be read."""
    (status_batch,) = _scan_archive(download, ())
    return status_batch["usable"][0].as_py()


def scan_archives(
    downloads: DataFrame, members: Collection[str] = tuple(MEMBER_COLUMNS)
) -> DataFrame:
    """Scan each archive once, in bounded batches, without failing on corrupt content.

    Data rows have one of `members` as their `kind`, a `record_no` and the required columns as
    strings. Status rows have `STATUS_KIND`; there is one per archive and required `member`, with
    a `status`, the number of `records`, the `feed_name` and whether the archive is `usable`.
    Corruption may be detected after some records are emitted, so keep only those of usable archives.
    """
    members = tuple(members)

    def scan_partition(batches):
        for batch in batches:
            for download in batch.to_pylist():
                yield from _scan_archive(download, members)

    archives_df = downloads.select("file_id", "subject", "content")
    return archives_df.mapInArrow(scan_partition, from_arrow_schema(_SCAN_SCHEMA))
