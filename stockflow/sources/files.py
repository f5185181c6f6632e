"""File operations that the DataFrame API lacks, on any Hadoop-compatible file system.

PySpark has no public API for Hadoop file systems, so this is the only module that calls the JVM
directly.
"""

from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A file or folder on any file system that Spark can read, local or shared."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, child: str) -> "Location":
        return Location(self.spark, f"{self.path}/{child}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this folder that match a pattern such as ``*/a=1``."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus((self / pattern)._path) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(text.encode())

    def rename(self, target: "Location") -> None:
        """Rename this file or folder, failing if ``target`` already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)


class OwnedFolder(Location):
    """A folder that this run created under a unique name. Only these folders are ever deleted."""

    def remove(self) -> None:
        self._fs.delete(self._path, True)


class TemporaryFolder(OwnedFolder):
    """A folder that is deleted when the application exits, unless it is removed earlier."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder now rather than when the application exits."""
        super().remove()
        self._fs.cancelDeleteOnExit(self._path)
