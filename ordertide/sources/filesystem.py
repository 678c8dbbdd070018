"""Basic file operations for any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from typing import TYPE_CHECKING

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, replace, url_decode

if TYPE_CHECKING:
    from pyarrow.fs import FileSystem


def to_scala_seq(spark: SparkSession, array: JavaObject) -> JavaObject:
    """Wrap a Java array as a Scala sequence, so it can be passed on without leaving the JVM."""
    return getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        array
    )


def percent_decode_path(path: Column) -> Column:
    """Percent-decode a path, preserving plus signs instead of decoding them as spaces."""
    return url_decode(replace(path, lit("+"), lit("%2B")))


class Location:
    """A local path or a file system URI such as ``hdfs://...``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/") or "/"
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        """Return the child with this name, or ``name`` itself if it is an absolute path or URI."""
        has_scheme = ":/" in name
        return Location(
            self.spark, name if has_scheme else posixpath.join(self.path, name)
        )

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def in_pyarrow(self) -> tuple[FileSystem, str]:
        """Return the file system and path for access from Python tasks. Requires PyArrow."""
        from pyarrow import fs

        scheme, _, rest = self.absolute().partition(":")
        if scheme == "file":
            return fs.LocalFileSystem(), "/" + rest.lstrip("/")
        return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of this folder's direct children, or [] if it doesn't exist."""
        if not self.exists():
            return []
        # Fetch the names as one string to avoid several Py4J calls per name.
        file_util = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil")
        paths = to_scala_seq(
            self.spark, file_util.stat2Paths(self._system.listStatus(self._path))
        )
        return sorted(
            posixpath.basename(path)
            for path in paths.mkString("\0").split("\0")
            if path
        )

    def values_of(self, column: str) -> list[str]:
        """Return the partition values of the ``column=value`` folders directly under this one."""
        prefix = f"{column}="
        return [
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        ]

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def make_temporary_folder(self) -> Callable[[], object]:
        """Create a folder that is deleted when the application exits. It must not already exist.

        Returns a cleanup function that deletes it earlier.
        """
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()
        self._system.deleteOnExit(self._path)
        return lambda: self._system.delete(self._path, True)

    def rename_to(self, target: Location) -> None:
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"Could not rename {self.path} to {target.path}")

    def write_text(self, text: str) -> None:
        """Write text to a new file. An existing file is never overwritten."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
