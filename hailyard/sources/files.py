"""File operations that DataFrame readers and writers don't provide, for any Hadoop-compatible file system."""

import re

from pyspark import SparkContext
from pyspark.sql import SparkSession


class Folder:
    def __init__(self, spark: SparkSession | SparkContext, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def size(self, name: str) -> int:
        return self._files.getFileStatus(self._at(name)).getLen()

    def exists(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it doesn't exist."""
        entries = (
            self._files.listStatus(self._at(subfolder))
            if self.exists(subfolder)
            else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def largest_file(self) -> int:
        """Return the size in bytes of the largest file directly in the folder. The path may also be a file or glob."""
        matches = self._files.globStatus(self._hadoop_path(self.path)) or []
        return max(
            (
                file.getLen()
                for match in matches
                for file in self._files.listStatus(match.getPath())
            ),
            default=0,
        )

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths, relative to the folder, that match a glob pattern."""
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        matches = (
            self._files.globStatus(self._hadoop_path(f"{escaped_path}/{pattern}")) or []
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def touch(self, name: str) -> None:
        """Create an empty file, which must not exist yet."""
        self._files.create(self._at(name), False).close()

    def fill(self, name: str, text: str) -> None:
        """Write a short string to a file, overwriting any existing content."""
        stream = self._files.create(self._at(name), True)
        stream.write(bytearray(text.encode()))
        stream.close()

    def rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._at(name), self._at(new_name)):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")

    def make_temporary(self, name: str) -> None:
        """Create a subfolder, which must not exist yet, and mark it for deletion when the application exits."""
        if self.exists(name) or not self._files.mkdirs(self._at(name)):
            raise OSError(f"Could not make {name} in {self.path}")
        self._files.deleteOnExit(self._at(name))
