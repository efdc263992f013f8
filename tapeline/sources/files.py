"""Directory listing and small-file I/O via the Hadoop FileSystem API, supporting any URI that Spark can read."""

import time

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or None if `path` is a directory or does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen() if fs.isFile(hadoop_path) else None


def total_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names directly under `directory`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def list_partitions(spark: SparkSession, directory: str) -> list[tuple[str, str]]:
    """Return the column and value of each `column=value` partition directly under `directory`."""
    return [
        tuple(name.split("=", 1))
        for name in list_names(spark, directory)
        if "=" in name
    ]


def partition_values(spark: SparkSession, directory: str, column: str) -> list[str]:
    """Return the partition values for `column` directly under `directory`."""
    return [
        value for name, value in list_partitions(spark, directory) if name == column
    ]


def partition_values_containing(
    spark: SparkSession, directory: str, column: str, child: str
) -> list[str]:
    """Return the values of the `column=value` partitions under `directory` that contain `child`."""
    fs, pattern = _get_fs_and_path(spark, f"{directory}/{column}=*/{child}")
    partition_names = (
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or []
    )
    return [name.removeprefix(f"{column}=") for name in partition_names]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, using the session's default file system if it has no scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the entire contents of a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a fully written file or directory, failing if the destination exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if exists(spark, new_path) or not fs.rename(
        hadoop_path, _get_fs_and_path(spark, new_path)[1]
    ):
        raise OSError(f"Could not move {path} to {new_path}.")


def set_mtimes_in_name_order(spark: SparkSession, directory: str) -> None:
    """Set increasing modification times in file name order, so a streaming source reads the files in that order."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    mtime_ms = 0
    for file in sorted(
        (status.getPath() for status in fs.listStatus(hadoop_path)),
        key=lambda file: file.getName(),
    ):
        mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
        fs.setTimes(file, mtime_ms, -1)
        if fs.getFileStatus(file).getModificationTime() != mtime_ms:
            raise OSError(
                f"Ordered files need a file system that keeps their times to the millisecond: {directory}"
            )


class ManagedFolders:
    """Tracks directories created by this run. The library never deletes any others."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._paths: set[str] = set()

    def record(self, *paths: str) -> None:
        """Register directories newly created by the caller."""
        self._paths.update(paths)

    def remove(self, path: str) -> bool:
        """Delete a directory if it is tracked, and return whether it was deleted."""
        if path not in self._paths:
            return False
        self._paths.remove(path)
        fs, hadoop_path = _get_fs_and_path(self.spark, path)
        return fs.delete(hadoop_path, True)
