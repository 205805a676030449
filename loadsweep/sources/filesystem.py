"""Helpers that call the Hadoop FileSystem API directly, resolving the file system from each path."""

from __future__ import annotations

from fnmatch import fnmatchcase

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    filesystem, hadoop_path = _open(spark, path)
    return filesystem.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a folder. The path must exist."""
    filesystem, hadoop_path = _open(spark, path)
    return filesystem.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names in `folder` that match a glob pattern, or an empty list if the folder does not exist."""
    filesystem, hadoop_path = _open(spark, folder)
    statuses = (
        filesystem.listStatus(hadoop_path) if filesystem.exists(hadoop_path) else []
    )
    return sorted(
        name
        for name in (status.getPath().getName() for status in statuses)
        if fnmatchcase(name, pattern)
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    filesystem, hadoop_path = _open(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file. Fails if `path` already exists."""
    filesystem, hadoop_path = _open(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder within the same file system. Fails if `new_path` already exists."""
    filesystem, source = _open(spark, path)
    _, destination = _open(spark, new_path)
    filesystem.mkdirs(destination.getParent())
    if filesystem.exists(destination) or not filesystem.rename(source, destination):
        raise OSError(f"cannot move {path} to {new_path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` fully qualified (absolute, with a scheme), as Spark reports it for input files."""
    filesystem, hadoop_path = _open(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def list_committed_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subfolders that contain a `_SUCCESS` marker."""
    filesystem, marker_glob = _open(spark, f"{folder}/*/_SUCCESS")
    return sorted(
        marker.getPath().getParent().getName()
        for marker in filesystem.globStatus(marker_glob) or []
    )
