"""Folder operations on whichever file system Spark is configured for."""

from collections.abc import Iterator
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A path on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> "Folder":
        return Folder(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, independent of the working directory."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def size(self) -> int:
        """Return the total size in bytes of the files under the path."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return sorted entry names, excluding those Spark ignores (`_` or `.` prefix)."""
        return sorted(self._entries())

    def holds_data(self) -> bool:
        """Return whether the path is a file, or a folder with an entry that Spark would read."""
        return any(self._entries())

    def read_text(self) -> str:
        """Read a small file as text."""
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Create a small text file. Never overwrites an existing file."""
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(text.encode())

    def _entries(self) -> Iterator[str]:
        for status in self._fs.listStatus(self._path) if self.exists() else ():
            if not (name := status.getPath().getName()).startswith(("_", ".")):
                yield name


class ManagedFolder(Folder):
    """A uniquely named folder owned by this run. Only managed folders are moved or deleted."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid4().hex}")

    def publish(self, target: Folder) -> None:
        """Atomically rename the folder to `target`, so readers never see a partial write."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot publish {self.path} as {target.path}")
        self.path, self._path = target.path, target._path

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)

    def remove_entry(self, name: str) -> None:
        """Delete a file or subfolder that this run wrote to the folder."""
        if name in self.names():
            self._fs.delete((self / name)._path, True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self.create()
        self._fs.deleteOnExit(self._path)
