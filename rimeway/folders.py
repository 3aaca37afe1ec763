"""Lightweight metadata operations on any file system accessible to the Spark session."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder resolved through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._fs.makeQualified(path).toString()

    def _at(self, name: str = ""):
        return self._path(f"{self.location}/{name}")

    def create(self) -> None:
        self._fs.mkdirs(self._at())

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names of this folder or of the given subfolder."""
        if not self.exists(subfolder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._at(subfolder))
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the location, which may be a glob."""
        matches = self._fs.globStatus(self._at()) or ()
        return sum(
            self._fs.getContentSummary(match.getPath()).getLength() for match in matches
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a text file, failing if it already exists.

        Only one concurrent writer succeeds on a local or mounted file system, or on one whose
        rename does not overwrite, such as HDFS. Object stores give no such guarantee.
        """
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            if self.location.startswith("file:"):
                # A local rename would overwrite the target, whereas a hard link fails if it exists.
                os.link(
                    *(
                        self._at(filename).toUri().getPath()
                        for filename in (temp_name, name)
                    )
                )
            else:
                self.publish(temp_name, name)
        finally:
            self._fs.delete(self._at(temp_name), False)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a staged file or subfolder to its final name, failing if that already exists."""
        if self.exists(name) or not self._fs.rename(
            self._at(temp_name), self._at(name)
        ):
            raise FileExistsError(f"{self.location}/{name}")


class TemporaryFolder(Folder):
    """A new, uniquely named folder under `parent`, deleted on application exit or by `remove`.

    This is the only kind of folder that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.create()
        self._fs.deleteOnExit(self._at())

    def remove(self) -> None:
        self._fs.delete(self._at(), True)
        self._fs.cancelDeleteOnExit(self._at())
