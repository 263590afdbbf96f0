"""File operations for table storage on any file system accessible to Spark."""

from __future__ import annotations

from uuid import uuid4

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root_path = self._hadoop_path(str(path))
        self._fs = root_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._fs.makeQualified(root_path).toString()

    def resolve(self, name: str) -> str:
        """Return the full path of `name`, which may be relative or absolute."""
        return self._child(name).toString()

    def exists(self, name: str) -> bool:
        """Return whether the file or directory `name` exists."""
        return self._fs.exists(self._child(name))

    def names(self, subdir: str = ".") -> list[str]:
        """Return the sorted entry names in `subdir`, or an empty list if it doesn't exist."""
        if not self.exists(subdir):
            return []
        entries = self._fs.listStatus(self._child(subdir))
        return sorted(entry.getPath().getName() for entry in entries)

    def last_name(self, pattern: str) -> str | None:
        """Return the last file name, in sorted order, that matches the glob `pattern`, if any."""
        matches = self._fs.globStatus(self._child(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically. Raise FileExistsError if it already exists."""
        temp_path = self._child(f"{name}.{uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())

    def delete(self, name: str) -> None:
        """Recursively delete the directory `name`."""
        self._fs.delete(self._child(name), True)

    def modified_millis(self, name: str) -> int:
        """Return a file's modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._child(name)).getModificationTime()

    def _child(self, name: str):
        return self._hadoop_path(self.path, name)


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Convert a Hadoop path to a PyArrow file system and path for use in Python workers."""
    scheme, separator, rest = path.partition(":/")
    if not separator or scheme == "file":
        return LocalFileSystem(), f"/{rest.lstrip('/')}" if separator else path
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:/{rest}")
