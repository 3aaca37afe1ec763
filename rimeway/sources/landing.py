"""The landing zone, where downloads are stored as files for ingestion.

    <root>/observations/<file id>_<HTTP status>_<station id>.json
    <root>/stations/<file id>_<HTTP status>_<county>.json
    <root>/feeds/<archive id>_<HTTP status>_<feed name>.zip
    <root>/allowlist/*.json                 one {"station_id": ...} per line

IDs increase in download order. The last part of a file name, the request subject, is URL-encoded.
A subject too long for a file name is written as `@<n>` and stored in the first n bytes of the file.
Files may be in subfolders. Write each one under a dot-prefixed temporary name, then rename it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substr,
    substring,
    try_url_decode,
    when,
    xxhash64,
    zeroifnull,
)

from rimeway.folders import Folder
from rimeway.parallel import register_pickle_by_value
from rimeway.scratch import new_scratch_path
from rimeway.session import get_shuffle_partitions
from rimeway.sources.raw import RAW_SCHEMAS
from rimeway.sources.taskfiles import TaskFolder

register_pickle_by_value(__name__)

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_FILE_NAME_PATTERN = r"/(-?[0-9]+)_(-?[0-9]+)_(@([0-9]+)|[^/]*)\.{extension}\z"
_MAX_SUBJECT_LENGTH = 180
_FILES_PER_TASK = 500

MISNAMED = "misnamed"


@dataclass(frozen=True)
class Endpoint:
    """A download type: its landing folder, and the raw table and columns that archive it."""

    name: str
    extension: str
    table: str
    subject: str
    file_id: str = "file_id"
    status_code: str = "status_code"
    content: str = "body"


OBSERVATIONS = Endpoint(
    "observations", "json", "observation_files", subject="station_id"
)
STATIONS = Endpoint("stations", "json", "catalog_files", subject="county")
FEEDS = Endpoint(
    "feeds",
    "zip",
    "feed_archives",
    subject="feed_name",
    file_id="archive_id",
    status_code="200",
    content="content",
)


def to_downloads(raw_df: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Project a raw table of downloads to the schema returned by `Landing.read`."""
    return raw_df.selectExpr(
        f"{endpoint.file_id} as file_id",
        f"{endpoint.status_code} as status_code",
        f"{endpoint.subject} as subject",
        f"cast({endpoint.content} as binary) as content",
    )


def is_misnamed() -> Column:
    """Return a predicate for downloads whose file name doesn't follow the naming convention."""
    return col("status_code").isNull()


def _to_landing_file(download: dict) -> tuple[str, bytes]:
    """Return the landing file name (without extension) and content for a download."""
    subject = quote(download["subject"], safe="")
    content = download["content"] or b""
    if len(subject) > _MAX_SUBJECT_LENGTH:
        subject, content = f"@{len(subject)}", subject.encode() + content
    return f"{download['file_id']}_{download['status_code']}_{subject}", content


def write_downloads(downloads: DataFrame, endpoint: Endpoint, location: str) -> None:
    """Write each download to its own file. Task retries are idempotent: they write the same files."""
    folder = Folder(downloads.sparkSession, location)
    folder.create()
    root = folder.location
    extension = endpoint.extension

    def write_partition(batches):
        target = TaskFolder(root)
        for batch in batches:
            for name, content in map(_to_landing_file, batch.to_pylist()):
                target.write(f"{name}.{extension}", content)
            yield pa.record_batch({"files": [batch.num_rows]})

    downloads.mapInArrow(write_partition, "files bigint").write.format("noop").mode(
        "append"
    ).save()


class Landing:
    """Reads and writes the landing zone at `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Landing:
        """Create an empty landing zone that lasts until the application ends."""
        return cls(spark, new_scratch_path(spark, "landing"))

    def location(self, endpoint: Endpoint) -> str:
        return f"{self.root}/{endpoint.name}"

    def has(self, endpoint: Endpoint) -> bool:
        """Return whether the endpoint's folder exists."""
        return Folder(self.spark, self.root).exists(endpoint.name)

    def land(self, endpoint: Endpoint, downloads: DataFrame) -> Landing:
        """Restore archived downloads, as returned by `to_downloads`, to files."""
        write_downloads(downloads, endpoint, self.location(endpoint))
        return self

    def land_allowlist(self, allowlist: DataFrame) -> None:
        allowlist.write.mode("append").json(f"{self.root}/allowlist")

    def read(self, endpoint: Endpoint) -> DataFrame:
        """Return one row per file: `file_id`, `status_code`, `subject` and `content` (null if empty).

        A misnamed file has a null status, its path as the subject and a negative ID hashed from it.
        """
        files = self._landed(endpoint)
        return _files_to_downloads(files.union(_list_empty_files(files)), endpoint)

    def watch(self, endpoint: Endpoint, files_per_batch: int = 100_000) -> DataFrame:
        """Streaming `read`. An empty file triggers a micro-batch but yields no row; see `empty_files`."""
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        return _files_to_downloads(self._files(reader, endpoint), endpoint)

    def empty_files(self, endpoint: Endpoint) -> DataFrame:
        """Return the rows of `read` for zero-byte files, without opening any file."""
        return _files_to_downloads(_list_empty_files(self._landed(endpoint)), endpoint)

    def allowlist(self) -> DataFrame:
        """Read the allowlist. A malformed line fails the read rather than silently dropping a station."""
        reader = self.spark.read.schema(RAW_SCHEMAS["station_allowlist"])
        return reader.json(f"{self.root}/allowlist", mode="FAILFAST")

    def _landed(self, endpoint: Endpoint) -> DataFrame:
        """Read the files currently present, coalescing partitions to limit per-task overhead.

        Splits that are sized for observation entries hold only a few dozen downloads, which take
        less time to parse than a task takes to start and to write its own Parquet file.
        """
        files = self._files(self.spark.read, endpoint)
        num_partitions = math.ceil(len(files._jdf.inputFiles()) / _FILES_PER_TASK)
        return files.coalesce(max(num_partitions, get_shuffle_partitions(self.spark)))

    def _files(self, reader, endpoint: Endpoint) -> DataFrame:
        location = self.location(endpoint)
        files = reader.load(
            location, "binaryFile", _FILE_SCHEMA, recursiveFileLookup=True
        )
        return files.select(_path_without_scheme().alias("path"), "content")


def _list_empty_files(files: DataFrame) -> DataFrame:
    """Return the zero-byte files that Spark lists but skips in a scan. Paths stay inside the JVM."""
    spark = files.sparkSession
    jvm = files.sparkSession._jvm
    input_files = jvm.scala.Predef.genericWrapArray(files._jdf.inputFiles()).toSeq()
    java_dataset = spark._jsparkSession.createDataset(
        input_files, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    paths = DataFrame(java_dataset.toDF(), spark).selectExpr(
        "url_decode(replace(value, '+', '%2B')) as path", "binary(null) as content"
    )
    return paths.withColumn("path", _path_without_scheme()).join(
        files.select("path"), "path", "left_anti"
    )


def _path_without_scheme() -> Column:
    return regexp_replace("path", "^[^:/]+:(//[^/]*)?", "")


def _files_to_downloads(files: DataFrame, endpoint: Endpoint) -> DataFrame:
    pattern = _FILE_NAME_PATTERN.format(extension=endpoint.extension)
    file_id, status, subject, inline_length = (
        regexp_extract("path", pattern, n) for n in (1, 2, 3, 4)
    )
    file_id = file_id.try_cast("bigint")
    status = status.try_cast("int")
    content_offset = zeroifnull(inline_length.try_cast("int"))
    inline_subject = substring("content", 1, content_offset).cast("string")
    has_valid_name = (
        file_id.isNotNull() & status.isNotNull() & try_url_decode(subject).isNotNull()
    )
    subject = try_url_decode(
        when(content_offset > 0, inline_subject).otherwise(subject)
    )
    synthetic_id = xxhash64("path").bitwiseOR(-(2**63))
    return files.select(
        when(has_valid_name, file_id).otherwise(synthetic_id).alias("file_id"),
        when(has_valid_name, status).alias("status_code"),
        coalesce(when(has_valid_name, subject), "path").alias("subject"),
        nullif(substr("content", content_offset + 1), lit(b"")).alias("content"),
    )
