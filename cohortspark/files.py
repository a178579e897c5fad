"""File utilities for any file system configured in Spark (HDFS, object stores, local)."""

import uuid

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class Location:
    """A path on one of Spark's Hadoop file systems."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        unqualified = self._java("org.apache.hadoop.fs.Path")(str(path))
        self._fs = unqualified.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(unqualified)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetch the paths from the JVM as one string; a Py4J call per path would take seconds for a large folder.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path)
        )
        listing = (
            self._java("scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(paths)
            .mkString("\0")
        )
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write a file atomically by renaming a temporary file. Never overwrite an existing file."""
        temp_file = Location(self._spark, f"{self.uri}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(target.uri)

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self._spark._jvm, class_name)


class ManagedFolder(Location):
    """A folder created and owned by this run. Only managed folders are ever deleted."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.uri)
        self.make_folder()

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
