"""File I/O from inside Spark tasks, for formats that have no Spark writer."""

from __future__ import annotations

import posixpath
import uuid

from pyarrow import NativeFile, fs

from rimeway.parallel import register_pickle_by_value

register_pickle_by_value(__name__)


class TaskFolder:
    """A directory on shared storage, identified by its fully qualified Hadoop path."""

    def __init__(self, location: str):
        if location.startswith("file:"):
            self._fs = fs.LocalFileSystem()
            self._root = location.removeprefix("file:")
        else:
            self._fs, self._root = fs.FileSystem.from_uri(
                location.replace("s3a://", "s3://", 1)
            )

    def open(self, name: str) -> NativeFile:
        return self._fs.open_input_stream(f"{self._root}/{name}", compression=None)

    def write(self, name: str, content: bytes) -> None:
        """Write to a hidden temp file, then rename it, so a failed task exposes no partial file."""
        target_path = f"{self._root}/{name}"
        parent_dir = posixpath.dirname(target_path)
        temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
        self._fs.create_dir(parent_dir)
        with self._fs.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        self._fs.move(temp_path, target_path)
