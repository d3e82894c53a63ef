"""Basic file operations on any file system that Spark is configured to use."""

import re
from datetime import datetime, timezone
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession

_URI = re.compile(r"([^:/]+):(//[^/]*)?(.*)", re.DOTALL)


class Location:
    """A file or folder, identified by a local path or a URI such as `s3a://bucket/folder`."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._path.getFileSystem(hadoop_conf)

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, with its scheme and without percent-encoding."""
        return self._file_system.makeQualified(self._path).toString()

    def child_names(self) -> list[str]:
        """Return the sorted names of a folder's direct children, or `[]` if it does not exist."""
        if not self.exists():
            return []
        file_util = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil")
        paths = file_util.stat2Paths(self._file_system.listStatus(self._path))
        listing = _to_scala_seq(self._spark, paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def modified_at(self) -> datetime:
        millis = self._file_system.getFileStatus(self._path).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, timezone.utc)

    def touch(self) -> None:
        """Create an empty file, which must not exist yet."""
        self._file_system.create(self._path, False).close()

    def take_back(self) -> None:
        """Recursively delete the path. Use only on new paths the caller created in this run."""
        self._file_system.delete(self._path, True)

    def make_temporary_folder(self) -> None:
        """Create a folder, which must not exist yet, and delete it when the application exits."""
        if self.exists():
            raise FileExistsError(self.qualified())
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)


def arrow_file_system(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path that Python tasks use to access a location."""
    scheme, host, fs_path = _URI.fullmatch(
        Location(spark, path).qualified().rstrip("/")
    ).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), fs_path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{host}{quote(fs_path)}"
    )


def escape_glob(path: str) -> str:
    """Escape characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def _to_scala_seq(spark: SparkSession, java_array: JavaObject) -> JavaObject:
    """Wrap a Java array in a Scala sequence to avoid one Py4J call per element."""
    return getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        java_array
    )
