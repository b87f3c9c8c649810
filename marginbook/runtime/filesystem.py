"""File and directory operations on any Hadoop-compatible file system configured for Spark."""

import re
from collections.abc import Sequence
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def literal(path: str) -> str:
    """Escape glob characters in `path` so that Spark readers and glob patterns match it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def depth(self, path: str) -> int:
        """Return the number of components in `path`, counted from the file system root."""
        return self._fs.makeQualified(self._path(path)).depth()

    def names(self, folder: str, pattern: str) -> list[str]:
        """List the entry names in `folder` that match a glob pattern, in ascending order."""
        return [match.getPath().getName() for match in self._glob(folder, pattern)]

    def last_name(self, folder: str, pattern: str) -> str | None:
        """Return the last matching name in sort order, or None, without fetching the others from the JVM."""
        matches = self._glob(folder, pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write `text` to a new file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if `target` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def temporary_folder(self, parent: str, prefix: str) -> "TemporaryFolder":
        """Create a uniquely named folder that is deleted on application exit."""
        return TemporaryFolder(self._fs, self._path(parent, f"{prefix}-{uuid4().hex}"))

    def _glob(self, folder: str, pattern: str) -> Sequence[JavaObject]:
        return self._fs.globStatus(self._path(f"{literal(folder)}/{pattern}")) or []


class TemporaryFolder:
    """A temporary folder owned by this application, which never deletes any other kind of path."""

    def __init__(self, hadoop_fs: JavaObject, hadoop_path: JavaObject) -> None:
        self._fs = hadoop_fs
        self._path = hadoop_path
        self.path: str = hadoop_path.toString()
        hadoop_fs.mkdirs(hadoop_path)
        hadoop_fs.deleteOnExit(hadoop_path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
