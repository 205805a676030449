"""A streaming data source that reports files created, modified or deleted in a directory tree.

Spark's built-in file stream processes each path only once. In this source, each offset identifies a *poll*. During a
poll, every task recursively lists its shard of the tree and compares sizes and modification times with a journal of
previously reported entries. Changes are appended to the journal and emitted. A replayed batch finds its poll in the
journal and emits the same changes again. File listings never pass through the driver.
"""

from __future__ import annotations

import time
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from loadsweep.shipping import distribute_library_for_streaming
from loadsweep.sources.file_tree import (
    ENTRY_SCHEMA,
    ENTRY_ARROW_SCHEMA,
    FOLDER,
    Entry,
    FileTree,
)
from loadsweep.sources.filesystem import list_names

# Journal pages per full snapshot of the current files. This bounds how far back a poll has to read.
_PAGES_PER_SNAPSHOT = 16
_PAGE_ARROW_SCHEMA = ENTRY_ARROW_SCHEMA.append(pa.field("is_change", pa.bool_()))


@dataclass(frozen=True)
class ShardingConfig:
    """Sharding for a poll: entries at `depth`, with their subtrees, are hash-partitioned across `shards` tasks.

    Every shard lists the folders above that level. Choose the first level with many entries, such as 3 for
    `YEAR/MONTH/RUN`, so that no large folder is assigned to a single task.
    """

    shards: int = 16
    depth: int = 1

    def __post_init__(self) -> None:
        if min(self.shards, self.depth) < 1:
            raise ValueError("shards and depth must be at least 1")

    def concerns(self, shard: int, entry: Entry) -> bool:
        """Return whether `shard` should traverse or report an entry that it encounters."""
        level = entry.path.count("/") + 1
        is_sharded = level == self.depth or (
            level < self.depth and entry.kind != FOLDER
        )
        return not is_sharded or crc32(entry.path.encode()) % self.shards == shard

    def journal_of(self, shard: int) -> str:
        """Return the name of a shard's journal folder."""
        return f"{shard}-of-{self.shards}-at-{self.depth}"


class _JournalPage(NamedTuple):
    """The journal record of one poll that found changes. `seen` is a strictly increasing timestamp in microseconds."""

    seen: int
    poll: int
    is_full: int

    @property
    def name(self) -> str:
        return f"{self.seen:020d}-{self.poll}-{self.is_full:d}.parquet"


class _Journal:
    """An append-only log of the entries that one shard has reported."""

    def __init__(self, location: str) -> None:
        self._tree = FileTree(location)
        self._store = self._tree.open()
        names = (
            info.base_name
            for info in self._store.get_file_info(
                fs.FileSelector("", allow_not_found=True)
            )
        )
        stems = sorted(
            name.removesuffix(".parquet") for name in names if name.endswith(".parquet")
        )
        pages = [_JournalPage(*map(int, stem.split("-"))) for stem in stems]
        self._pages = pages[
            max((i for i, page in enumerate(pages) if page.is_full), default=0) :
        ]

    def page_of(self, poll: int) -> _JournalPage | None:
        return next((page for page in self._pages if page.poll == poll), None)

    def read(self, page: _JournalPage) -> pa.Table:
        with self._store.open_input_file(page.name) as stream:
            return pq.ParquetFile(stream).read()

    def record(
        self, poll: int, current_entries: Mapping[str, Entry]
    ) -> _JournalPage | None:
        """Diff `current_entries` against the journal and append a page of changes. Return None if nothing changed."""
        journal_entries = (
            Entry(*row[:-1])
            for page in self._pages
            for row in zip(*self.read(page).to_pydict().values())
        )
        previous_entries = {
            path: entry
            for path, entry in {entry.path: entry for entry in journal_entries}.items()
            if entry.kind
        }
        changes = {
            path: entry
            for path, entry in current_entries.items()
            if previous_entries.get(path) != entry
        }
        changes |= {
            path: Entry(path, None)
            for path in previous_entries.keys() - current_entries.keys()
        }
        if not changes:
            return None
        seen_micros = max(
            [poll // 1000, *(previous_page.seen + 1 for previous_page in self._pages)]
        )
        page = _JournalPage(
            seen_micros, poll, len(self._pages) % _PAGES_PER_SNAPSHOT == 0
        )
        page_entries = {**current_entries, **changes} if page.is_full else changes
        rows = [(*entry, path in changes) for path, entry in page_entries.items()]
        buffer = pa.BufferOutputStream()
        pq.write_table(
            pa.table(list(map(list, zip(*rows))), schema=_PAGE_ARROW_SCHEMA), buffer
        )
        self._tree.put(self._store, page.name, buffer.getvalue())
        return page


class _FolderChangesReader(DataSourceStreamReader):
    def __init__(self, options: Mapping[str, str]) -> None:
        self._tree = FileTree(options["folder"])
        self._journal = options["journal"]
        self._pattern = options["pattern"]
        self._sharding = ShardingConfig(
            **{
                name: int(options[name])
                for name in ("shards", "depth")
                if name in options
            }
        )

    def initialOffset(self) -> dict:
        return {"poll": 0}

    def latestOffset(self) -> dict:
        return {"poll": time.time_ns()}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        return [
            InputPartition((shard, end["poll"]))
            for shard in range(self._sharding.shards)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        shard, poll = partition.value
        journal = _Journal(f"{self._journal}/{self._sharding.journal_of(shard)}")
        if page := journal.page_of(poll) or journal.record(
            poll, {entry.path: entry for entry in self._list(shard)}
        ):
            page_table = journal.read(page)
            changes = page_table.filter(page_table["is_change"]).drop_columns(
                "is_change"
            )
            seen_at = pa.array([page.seen] * len(changes), pa.timestamp("us", "UTC"))
            yield from changes.append_column("seen_at", seen_at).to_batches()

    def _list(self, shard: int) -> Iterator[Entry]:
        filesystem = self._tree.open()
        pending_folders = [""]
        while pending_folders:
            entries = self._tree.entries(
                filesystem, pending_folders.pop(), self._pattern
            )
            shard_entries = [
                entry for entry in entries if self._sharding.concerns(shard, entry)
            ]
            pending_folders += (
                f"{entry.path}/" for entry in shard_entries if entry.kind == FOLDER
            )
            yield from (entry for entry in shard_entries if entry.kind != FOLDER)


class FolderChangesDataSource(DataSource):
    """The `folder_changes` format. Options are `folder`, `journal`, `pattern` and the fields of `ShardingConfig`."""

    @classmethod
    def name(cls) -> str:
        return "folder_changes"

    def schema(self) -> str:
        return f"{ENTRY_SCHEMA}, seen_at timestamp"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _FolderChangesReader(self.options)


def follow(
    spark: SparkSession,
    tree: FileTree,
    name_pattern: str,
    journal_dir: str,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Stream changes to the entries of `tree`, each with its `content` and detection time, `seen_at`.

    Deleted entries have a null `kind`. Order a file's versions by `seen_at`, because a replacement file can have an
    earlier modification time. `journal_dir` must be accessible to all executors and used by only one streaming query,
    which must keep the same `sharding` and run with speculative execution disabled.
    """
    if mismatched_journals := set(list_names(spark, journal_dir, "*-of-*")).difference(
        map(sharding.journal_of, range(sharding.shards))
    ):
        raise ValueError(
            f"{journal_dir} was begun with another sharding, as its folder {min(mismatched_journals)} shows"
        )
    distribute_library_for_streaming(spark)
    spark.dataSource.register(FolderChangesDataSource)
    path_options = {
        "folder": tree.location,
        "journal": FileTree.at(spark, journal_dir).location,
    }
    reader = spark.readStream.format(FolderChangesDataSource.name()).options(
        **path_options, **asdict(sharding), pattern=name_pattern
    )
    return tree.read(reader.load())
