"""Distributed listing, reading and writing of folders with many small text files.

Spark's built-in file source lists in one process, skips empty files, does not detect overwrites, and gives no control
over output file names. This module keeps paths in DataFrames, and tasks access storage through Arrow file systems
(mounted folders, HDFS, S3, GCS or Azure) using the credentials that Arrow finds on the executors.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import partial, reduce
from itertools import batched
from pathlib import Path, PurePosixPath
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from loadsweep.frames import aggregate_by
from loadsweep.session import materialize
from loadsweep.shipping import distribute_library
from loadsweep.sources.filesystem import qualify_path

logger = logging.getLogger(__name__)

# Entry kinds. HIDDEN and LINKED mark skipped folders; `_SKIP_REASONS` holds the warning text for each.
FILE = "file"
FOLDER = "folder"
HIDDEN = "hidden"
LINKED = "linked"
_SKIP_REASONS = {
    HIDDEN: "whose names begin with '_' or '.'",
    LINKED: "that are further names of other folders",
}

ENTRY_SCHEMA = "path string, kind string, size bigint, modified_ns bigint"
ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "kind": pa.string(),
        "size": pa.int64(),
        "modified_ns": pa.int64(),
    }
)

_URI_PATTERN = re.compile(
    r"(?P<scheme>[^:/]+):(?://(?P<authority>[^/]*))?(?P<path>/.*)", re.DOTALL
)


class Entry(NamedTuple):
    """A file or folder. Only files have a size and a modification time."""

    path: str
    kind: str | None
    size: int | None = None
    modified_ns: int | None = None


def warn_skipped_folders(entries_df: DataFrame, folder: str) -> None:
    """Log how many subfolders of `folder` were skipped, with one warning per reason."""
    skipped_df = entries_df.filter(entries_df["kind"].isin(*_SKIP_REASONS))
    for kind, count, example in sorted(
        aggregate_by(skipped_df, ["kind"], n="count(*)", example="min(path)").collect()
    ):
        logger.warning(
            "%s: passed over %d folders %s, such as %s",
            folder,
            count,
            _SKIP_REASONS[kind],
            example,
        )


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))


def _repartition_for_io(df: DataFrame) -> DataFrame:
    """Repartition by path with an explicit partition count, so that AQE does not coalesce the partitions.

    The rows are tiny, but each one costs a storage request.
    """
    distribute_library(df.sparkSession)
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, "path")


@dataclass(frozen=True)
class FileTree:
    """A directory tree whose files are identified by their `path` relative to the root."""

    location: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> FileTree:
        """Create a tree rooted at `folder`, resolving the path as Spark does."""
        return cls(qualify_path(spark, folder))

    @property
    def name(self) -> str:
        """The base name of the root folder."""
        return self.location.rpartition("/")[2]

    def walk(self, spark: SparkSession, name_pattern: str) -> DataFrame:
        """Return the `entries` of all non-skipped folders, walking breadth-first and listing each level in parallel."""
        folders_df = spark.range(1, numPartitions=1).selectExpr("'' AS path")
        level_dfs = []
        while not level_dfs or not folders_df.isEmpty():
            level_dfs.append(
                materialize(
                    _repartition_for_io(folders_df).mapInArrow(
                        partial(self._list, name_pattern), ENTRY_SCHEMA
                    )
                )
            )
            folders_df = (
                level_dfs[-1]
                .filter(f"kind = '{FOLDER}'")
                .selectExpr("concat(path, '/') AS path")
            )
        return reduce(lambda acc, df: acc.union(df), level_dfs)

    def list(self, spark: SparkSession, name_pattern: str) -> DataFrame:
        """Return the `path`, `size` and `modified_ns` of the files found by `walk`, and warn about skipped folders."""
        entries_df = self.walk(spark, name_pattern)
        warn_skipped_folders(entries_df, self.location)
        return entries_df.filter(f"kind = '{FILE}'").drop("kind")

    def read(self, files_df: DataFrame) -> DataFrame:
        """Add a `content` column by reading each `path` that has a non-null `size`.

        The content is null if the file is empty, missing or not UTF-8, or if permission is denied. Any other storage
        error fails the task so that Spark retries it.
        """
        return _repartition_for_io(files_df).mapInArrow(
            self._read,
            StructType([*files_df.schema, StructField("content", StringType())]),
        )

    def write(self, files_df: DataFrame) -> None:
        """Write each `content` to its `path`. Each file is written atomically, and task retries are idempotent."""
        written_df = _repartition_for_io(files_df.select("path", "content")).mapInArrow(
            self._write, "path string"
        )
        written_df.write.format("noop").mode("append").save()

    def open(self) -> fs.FileSystem:
        """Return an Arrow file system rooted at this tree, for use within a task."""
        scheme, authority, path = _URI_PATTERN.fullmatch(self.location).groups("")
        filesystem, root = fs.FileSystem.from_uri(
            f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"
        )
        return fs.SubTreeFileSystem(root, filesystem)

    def entries(
        self, filesystem: fs.FileSystem, folder: str, name_pattern: str
    ) -> Iterator[Entry]:
        """Yield a folder's immediate subfolders, and its files whose names match a glob pattern.

        Folders starting with `_` or `.` are marked `HIDDEN`, and such files are omitted. A symlink is marked `LINKED`
        if its target is already covered: a folder within the tree, an ancestor of the link, or the target of a sibling
        link that sorts earlier.
        """
        seen_targets: set[Path] = set()
        file_infos = filesystem.get_file_info(
            fs.FileSelector(folder, allow_not_found=bool(folder))
        )
        for info in sorted(file_infos, key=lambda info: info.base_name):
            path = folder + info.base_name
            is_hidden = _is_hidden(info.base_name)
            if info.type == fs.FileType.Directory:
                yield Entry(
                    path,
                    (
                        HIDDEN
                        if is_hidden
                        else (
                            LINKED
                            if self._is_read_anyway(path, seen_targets)
                            else FOLDER
                        )
                    ),
                )
            elif not is_hidden and fnmatchcase(info.base_name, name_pattern):
                yield Entry(path, FILE, info.size, info.mtime_ns)

    def put(
        self, filesystem: fs.FileSystem, path: str, content: bytes | pa.Buffer
    ) -> None:
        """Write one file atomically by moving a temporary file into place."""
        target_path = PurePosixPath(path)
        if target_path.is_absolute() or ".." in target_path.parts:
            raise ValueError(f"{path} leads out of {self.location}")
        filesystem.base_fs.create_dir(str(filesystem.base_path / target_path.parent))
        temp_path = str(target_path.with_name(f".{uuid.uuid4().hex}"))
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        filesystem.move(temp_path, path)

    def _is_read_anyway(self, path: str, seen_targets: set[Path]) -> bool:
        uri = _URI_PATTERN.fullmatch(self.location)
        link = Path(uri["path"], path)
        if uri["scheme"] != "file" or not link.is_symlink():
            return False
        target = link.resolve()
        for ancestor in (
            Path(uri["path"], parent).resolve()
            for parent in PurePosixPath(path).parents
        ):
            is_visible_descendant = target.is_relative_to(ancestor) and not any(
                map(_is_hidden, target.relative_to(ancestor).parts)
            )
            if is_visible_descendant or ancestor.is_relative_to(target):
                return True
        is_duplicate = target in seen_targets
        seen_targets.add(target)
        return is_duplicate

    def _list(
        self, name_pattern: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        filesystem = self.open()
        folders = (folder for batch in batches for folder in batch["path"].to_pylist())
        entries = (
            entry
            for folder in folders
            for entry in self.entries(filesystem, folder, name_pattern)
        )
        for chunk in batched(entries, 4096):
            yield pa.record_batch(
                list(map(list, zip(*chunk))), schema=ENTRY_ARROW_SCHEMA
            )

    def _read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = self.open()

        def read_content(path: str, size: int | None) -> str | None:
            if size is None:
                return None
            try:
                with filesystem.open_input_stream(path, compression=None) as stream:
                    return stream.readall().decode() or None
            except (FileNotFoundError, PermissionError, UnicodeDecodeError):
                return None

        for batch in batches:
            for start in range(0, len(batch), 64):
                chunk = batch.slice(start, 64)
                contents = map(
                    read_content, chunk["path"].to_pylist(), chunk["size"].to_pylist()
                )
                yield chunk.append_column("content", pa.array(contents, pa.string()))

    def _write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = self.open()
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"].to_pylist()
            ):
                self.put(filesystem, path, content.encode())
            yield batch.select(["path"])
