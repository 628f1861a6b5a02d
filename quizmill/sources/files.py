"""File operations missing from Spark's API, for any Hadoop-compatible file system."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop ``FileSystem`` wrapper for the directory at ``path``, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._as_path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def address(self) -> str:
        """The fully qualified URI, for readers that do not share Spark's default file system."""
        return self._file_system.makeQualified(self._path).toString()

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._file_system.exists(self._as_path(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted names of all directory entries."""
        if not self._file_system.exists(self._path):
            return []
        entries = self._file_system.listStatus(self._path)
        return sorted(entry.getPath().getName() for entry in entries)

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._file_system.getContentSummary(
            self._as_path(self._path, name)
        ).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        with closing(self._file_system.open(self._as_path(self._path, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file; raise ``FileExistsError`` if it already exists."""
        tmp_path = self._as_path(self._path, f".{uuid.uuid4().hex}")
        with closing(self._file_system.create(tmp_path)) as stream:
            stream.write(text.encode())
        if self.has(name) or not self._file_system.rename(
            tmp_path, self._as_path(self._path, name)
        ):
            raise FileExistsError(f"{self.address}/{name}")
