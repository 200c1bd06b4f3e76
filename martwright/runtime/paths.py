"""Path utilities for any file system that Spark can access: local disk, HDFS or object stores."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


def child(folder: str, name: str) -> str:
    """Return the path of `name` inside `folder`."""
    return f"{str(folder).rstrip('/')}/{name}"


def list_visible_names(
    spark: SparkSession, location: str, files_only: bool = False
) -> Iterator[str]:
    """Yield the names of a folder's entries, or a file's own name, skipping hidden names as Spark does."""
    file_system, path = _resolve_hadoop_path(spark, location)
    for entry in file_system.listStatus(path) if file_system.exists(path) else ():
        if not (name := entry.getPath().getName()).startswith(("_", ".")) and (
            not files_only or entry.isFile()
        ):
            yield name


def has_data(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a file or a non-empty folder, ignoring hidden entries left by failed writes."""
    return any(list_visible_names(spark, location))


def get_size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


class TemporaryFolder:
    """A folder that is deleted on application exit, or earlier by `remove`. It must not already exist."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._file_system, self._path = _resolve_hadoop_path(spark, location)
        if self._file_system.exists(self._path):
            raise FileExistsError(location)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
