"""Basic folder operations for any file system that Spark can access."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
# Some clusters disable the success marker. Writers that rely on it pass this option.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class Folder:
    """A folder identified by a local path or a Hadoop-compatible URI. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._path).toString()

    def child(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self._path.toString()}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_finished(self) -> bool:
        """Return whether the folder contains the success marker of a completed Spark write."""
        return self.child(SUCCESS_MARKER).exists()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self.child(pattern)._path) or []
        paths = (match.getPath().toString() for match in matches)
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def create(self) -> None:
        if not self._fs.mkdirs(self._path):
            raise OSError(f"could not create {self.uri}")

    def create_temporary(self) -> None:
        """Create the folder and mark it for deletion on application exit. Fail if it exists."""
        if self.exists():
            raise FileExistsError(self.uri)
        self.create()
        self._fs.deleteOnExit(self._path)

    @contextmanager
    def while_needed(self) -> Iterator["Folder"]:
        """Create the folder and delete it when the context exits. Fail if it already exists."""
        self.create_temporary()
        try:
            yield self
        finally:
            self._fs.delete(self._path, True)

    def move_to(self, target: "Folder") -> None:
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")
