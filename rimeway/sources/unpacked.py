"""GTFS feeds extracted to directories of CSV files, which unlike a zip can be read in parallel.

    <root>/<archive id>/stops.txt, routes.txt, trips.txt, stop_times.txt

A large member is split into further part files (`stop_times.1.txt`, ...), each with its own header.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator
from itertools import count, islice
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, get, size, substring_index

from rimeway.folders import Folder
from rimeway.parallel import register_pickle_by_value
from rimeway.scratch import materialize
from rimeway.sources.archives import (
    MEMBER_COLUMNS,
    read_csv_records,
    is_usable,
    cast_feed_column,
)
from rimeway.sources.taskfiles import TaskFolder

register_pickle_by_value(__name__)

RECORDS_PER_PART = 1_000_000

_MEMBER_READ_OPTIONS = {"pathGlobFilter": "*.txt", "recursiveFileLookup": True}


def _split_csv_member(
    stream: IO[bytes], member: str, records_per_part: int
) -> Iterator[tuple[str, bytes]]:
    records = read_csv_records(stream)
    header = next(records)
    for part_index in count():
        buffer = io.StringIO()
        writer = csv.writer(buffer, quoting=csv.QUOTE_ALL, lineterminator="\n")
        header_length = writer.writerow(header)
        writer.writerows(islice(records, records_per_part))
        if part_index and buffer.tell() == header_length:
            return
        yield (
            member.replace(".", f".{part_index}.") if part_index else member
        ), buffer.getvalue().encode()


def unpack_archives(
    downloads: DataFrame, location: str, records_per_part: int = RECORDS_PER_PART
) -> None:
    """Extract each usable archive into its own directory, leaving its columns unchanged.

    Multiline CSV is not splittable at read time, so members are split into part files here.
    """
    folder = Folder(downloads.sparkSession, location)
    folder.create()
    root = folder.location

    def unpack_partition(batches):
        target = TaskFolder(root)
        for batch in batches:
            for download in filter(is_usable, batch.to_pylist()):
                archive = zipfile.ZipFile(io.BytesIO(download["content"]))
                for member in MEMBER_COLUMNS:
                    for name, content in _split_csv_member(
                        archive.open(member), member, records_per_part
                    ):
                        target.write(f"{download['file_id']}/{name}", content)
            yield pa.record_batch({"archives": [batch.num_rows]})

    downloads.mapInArrow(unpack_partition, "archives bigint").write.format("noop").mode(
        "append"
    ).save()


class UnpackedFeeds:
    """Reads all feed directories under `location` as one table per archive member.

    Spark's CSV reader binds columns by position, but column order varies between feeds. The
    headers are therefore read first and used to map each file's positional fields to column names.
    """

    def __init__(self, spark: SparkSession, location: str):
        root = Folder(spark, location).location
        self._headers = materialize(_headers(spark, root))
        (max_columns,) = self._headers.agg(F.max(size("header"))).first()
        fields = [f"_c{position}" for position in range(max_columns or 1)]
        self._records = (
            spark.read.schema(", ".join(f"{name} string" for name in fields))
            .csv(root, header=True, multiLine=True, escape='"', **_MEMBER_READ_OPTIONS)
            .select(
                "_metadata.file_name",
                substring_index("_metadata.file_path", "/", -2).alias("file"),
                array(*fields).alias("fields"),
            )
        )

    def member(self, member: str) -> DataFrame:
        """Return `archive_id` and the member's required columns, pruning other members' files."""
        columns = MEMBER_COLUMNS[member]
        records = self._records.filter(
            col("file_name").startswith(member.removesuffix("txt"))
        )
        column_positions = self._headers.select(
            "file",
            *[(array_position("header", c) - 1).cast("int").alias(c) for c in columns],
        )
        return records.join(column_positions, "file").select(
            substring_index("file", "/", 1).cast("bigint").alias("archive_id"),
            *[cast_feed_column(column, get("fields", column)) for column in columns],
        )


def _headers(spark: SparkSession, root: str) -> DataFrame:
    """Return each `file` under `root` with its `header`, reading only the first record."""

    def read_headers(batches):
        source = TaskFolder(root)
        for batch in batches:
            headers = []
            for name in batch["file"].to_pylist():
                with source.open(name) as stream:
                    headers.append(next(read_csv_records(stream), []))
            yield batch.append_column(
                "header", pa.array(headers, pa.list_(pa.string()))
            )

    listing = spark.read.load(root, format="binaryFile", **_MEMBER_READ_OPTIONS)
    files = listing.select(substring_index("path", "/", -2).alias("file"))
    return files.mapInArrow(read_headers, "file string, header array<string>")
