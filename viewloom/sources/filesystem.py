"""File operations on any Hadoop-compatible file system."""

import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, posixpath.join(self.path, name))

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped for Spark's readers."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves consistently on every node."""
        fs, path = self._resolve(self.path)
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        fs, path = self._resolve(self.path)
        return fs.exists(path)

    def is_folder(self) -> bool:
        fs, path = self._resolve(self.path)
        return fs.getFileStatus(path).isDirectory()

    def holds_data(self) -> bool:
        """Return whether this is a file, or a directory with an entry that Spark does not treat as hidden."""
        fs, visible_glob = self._resolve(posixpath.join(self.pattern, "[^._]*"))
        return self.exists() and (
            not self.is_folder() or len(fs.globStatus(visible_glob)) > 0
        )

    def touch(self) -> None:
        """Create an empty file and its parent directories if the file does not exist."""
        fs, path = self._resolve(self.path)
        fs.createNewFile(path)

    def folders_holding(self, file_name: str) -> list[str]:
        """Return the names of the immediate subdirectories that contain ``file_name``."""
        fs, pattern = self._resolve(posixpath.join(self.pattern, "*", file_name))
        return [
            status.getPath().getParent().getName()
            for status in fs.globStatus(pattern) or ()
        ]

    def create_for_this_run(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        fs, path = self._create()
        fs.deleteOnExit(path)

    @contextmanager
    def created_for_a_while(self) -> Iterator[None]:
        """Create a temporary directory that is deleted when the context exits."""
        fs, path = self._create()
        try:
            yield
        finally:
            fs.delete(path, True)

    @contextmanager
    def created_unless_failing(self) -> Iterator[None]:
        """Create a new directory and delete it if the block raises."""
        fs, path = self._create()
        try:
            yield
        except BaseException:
            fs.delete(path, True)
            raise

    def _create(self):
        fs, path = self._resolve(self.path)
        if fs.exists(path):
            raise FileExistsError(self.path)
        fs.mkdirs(path)
        return fs, path

    def _resolve(self, path_str: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path_str)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
