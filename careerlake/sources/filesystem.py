"""Directory operations that the DataFrame API lacks, built on the Hadoop FileSystem API.

The path scheme (`file:`, `hdfs:`, `s3a:`, etc.) selects the backend.
"""

import fnmatch
import os
import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _list_local_names(path: str, pattern: str) -> list[str]:
    """List matching names without a stat call per entry or buffering the whole directory.

    Checksum files are excluded, as in Hadoop's own listing.
    """
    with os.scandir(path) as entries:
        names = fnmatch.filter((entry.name for entry in entries), pattern)
    return [
        name for name in names if not (name.startswith(".") and name.endswith(".crc"))
    ]


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._to_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._to_filter = getattr(sc._jvm, "org.apache.hadoop.fs.GlobFilter")
        hadoop_path = self._to_path(str(path))
        self._files = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.uri: str = self._path.toString().rstrip("/")
        self._claimed: set[str] = set()

    def child(self, name: str) -> str:
        """Return the fully qualified path of an entry in this directory."""
        return f"{self.uri}/{name}"

    def depth(self) -> int:
        """Return the number of segments in this directory's absolute path."""
        return self._path.depth()

    def contains(self, name: str) -> bool:
        return self._files.exists(self._to_path(self.child(name)))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of direct children matching a glob pattern.

        A missing directory returns an empty list. Entries are filtered in the JVM because fetching
        each name takes several Py4J calls.
        """
        scheme, _, local_path = self.uri.partition(":")
        if scheme == "file" and os.path.isdir(local_path):
            return sorted(_list_local_names(local_path, pattern))
        if not self._files.exists(self._path):
            return []
        statuses = self._files.listStatus(self._path, self._to_filter(pattern))
        return sorted(status.getPath().getName() for status in statuses)

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subdirectories."""
        return self._files.getContentSummary(self._path).getLength()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._files.create(self._to_path(self.child(name)), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def claim(self, name: str) -> str:
        """Reserve and return a subdirectory path for the caller to create. It must not exist."""
        if self.contains(name):
            raise FileExistsError(self.child(name))
        self._claimed.add(self.child(name))
        return self.child(name)

    def remove_if_claimed(self, path: str) -> None:
        """Delete a subdirectory claimed by this instance. Any other path is ignored."""
        if path in self._claimed:
            self._files.delete(self._to_path(path), True)
            self._claimed.remove(path)

    def make_temporary_child(self, name: str) -> str:
        """Create a subdirectory that is deleted when the application exits."""
        path = self._to_path(self.claim(name))
        self._files.mkdirs(path)
        self._files.deleteOnExit(path)
        return self.child(name)
