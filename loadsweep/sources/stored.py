"""Parquet tables that are updated incrementally in small, atomic steps.

Each step is a regular Spark write to a new subfolder, and is committed only once Spark writes the
folder's success marker. Data is never modified or deleted, so a job that fails midway leaves the
table unchanged. Each step has a label, which lets a restarted job identify what it has committed.

To keep reads cheap, folders at the same level are periodically compacted into one at the next
level. Each row is therefore rewritten only a logarithmic number of times over the table's lifetime.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadsweep.frames import derive, skew_join, aggregate_by
from loadsweep.session import materialize
from loadsweep.sources.filesystem import list_committed_folders
from loadsweep.sources.pruning import RowFilter, everything

FOLDERS_PER_MERGE = 16
ROWS_PER_PAGE = 1024

_LABEL_PATTERN = re.compile(r"[\w.-]+", re.ASCII)


class _StepFolder(NamedTuple):
    """A subfolder named `LAST-FIRST-RANDOM-LABEL` that holds the rows of steps `first` through `last`."""

    first: int
    last: int
    label: str
    name: str

    @classmethod
    def named(cls, name: str) -> _StepFolder:
        last, first, _, label = name.split("-", 3)
        return cls(int(first), int(last), label, name)


class AppendTable:
    """An append-only table with one writer at a time. Readers see a snapshot as of when they opened it.

    Files are sorted by `order`, use small pages and have Bloom filters on those columns. Point lookups therefore
    read only a few pages, regardless of table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        order: Sequence[str],
        folders_per_merge: int = FOLDERS_PER_MERGE,
    ) -> None:
        self._spark = spark
        self._path = path
        self._order = list(order)
        self._folders_per_merge = folders_per_merge
        self._schema: StructType | None = None
        self._steps: dict[str, _StepFolder] = {}
        self._current: list[_StepFolder] = []
        self._superseded: list[_StepFolder] = []
        for folder in sorted(
            map(_StepFolder.named, list_committed_folders(spark, path)),
            key=lambda f: (f.last, -f.first),
        ):
            self._register(folder)

    @property
    def exists(self) -> bool:
        """Whether any step has been committed."""
        return bool(self._current)

    @property
    def steps(self) -> int:
        """The number of committed steps."""
        return self._current[-1].last + 1 if self._current else 0

    @property
    def labels(self) -> list[str]:
        """The labels of the committed steps whose folders have not been expired, oldest first."""
        return list(self._steps)

    @property
    def superseded_folders(self) -> list[str]:
        """The paths of folders superseded by compaction, which the table's owner may expire."""
        return [f"{self._path}/{folder.name}" for folder in self._superseded]

    def append(self, label: str, df: DataFrame) -> None:
        """Append `df` as one step. Idempotent: does nothing if a step with this label is already committed."""
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label may have only letters, digits, '_', '.' and '-': {label!r}"
            )
        if label not in self._steps:
            self._merge_if_due()
            self._write(self.steps, self.steps, label, df)

    def read(self, row_filter: RowFilter = everything) -> DataFrame:
        """Read the table, optionally filtered by `row_filter`."""
        return self._rows_of(self._current, row_filter)

    def read_step(self, label: str) -> DataFrame:
        """Read the rows written by the step with this label."""
        return self._rows_of([self._steps[label]])

    def read_since(self, step: int) -> DataFrame:
        """Read rows from a committed `step` onward. May include earlier rows if those steps' folders have expired."""
        folders = [folder for folder in self._steps.values() if folder.first >= step]
        return self._rows_of(
            folders
            if len(folders) == self.steps - step
            else [f for f in self._current if f.last >= step]
        )

    def read_before(self, step: int) -> DataFrame:
        """Read rows written before `step`, which must not be the first, plus any later rows compacted with them."""
        return self._rows_of(
            [folder for folder in self._current if folder.first < step]
        )

    def _rows_of(
        self, folders: Sequence[_StepFolder], row_filter: RowFilter = everything
    ) -> DataFrame:
        if not folders:
            raise FileNotFoundError(f"nothing has been written to {self._path}")
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        return row_filter(
            reader.parquet(*(f"{self._path}/{folder.name}" for folder in folders))
        )

    def _merge_if_due(self) -> None:
        latest = self._current[-self._folders_per_merge :]
        if (
            len(latest) == self._folders_per_merge
            and len({folder.last - folder.first for folder in latest}) == 1
        ):
            self._write(
                latest[0].first,
                latest[-1].last,
                "merged",
                self._rows_of(latest).orderBy(*self._order),
            )
            self._merge_if_due()

    def _write(
        self, first_step: int, last_step: int, label: str, df: DataFrame
    ) -> None:
        # The random component gives each retry of a step its own folder.
        name = f"{last_step:010d}-{first_step:010d}-{uuid.uuid4().hex[:8]}-{label}"
        options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
            "parquet.page.row.count.limit": ROWS_PER_PAGE,
            "parquet.bloom.filter.adaptive.enabled": True,
        }
        for column, dtype in df.select(self._order).dtypes:
            if dtype != "timestamp":
                options[f"parquet.bloom.filter.enabled#{column}"] = True
                options[f"parquet.bloom.filter.candidates.number#{column}"] = 8
        df.sortWithinPartitions(self._order).write.options(**options).parquet(
            f"{self._path}/{name}"
        )
        self._register(_StepFolder.named(name))
        self._schema = df.schema

    def _register(self, folder: _StepFolder) -> None:
        while self._current and self._current[-1].first >= folder.first:
            self._superseded.append(self._current.pop())
        self._current.append(folder)
        if folder.first == folder.last:
            self._steps[folder.label] = folder


class SnapshotStore(AppendTable):
    """Stores small, self-contained state snapshots that are read by label and never compacted."""

    @property
    def superseded_folders(self) -> list[str]:
        """The paths of all snapshots except the latest few, which a failed job may still need for recovery."""
        return [
            f"{self._path}/{folder.name}"
            for folder in self._current[: -self._folders_per_merge]
        ]

    def _merge_if_due(self) -> None:
        pass


class KeyedTable(AppendTable):
    """A merge-on-read table with one row per key. Steps store only changes; reads return the latest row per key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        folders_per_merge: int = FOLDERS_PER_MERGE,
    ) -> None:
        super().__init__(spark, path, keys, folders_per_merge)
        self._keys = list(keys)

    def read(self, row_filter: RowFilter = everything) -> DataFrame:
        """Read the current rows. `row_filter` may reference only key columns, and is applied before any shuffle."""
        return super().read(row_filter).filter("NOT _deleted").drop("_step", "_deleted")

    def keys_ever_written(self, row_filter: RowFilter = everything) -> DataFrame:
        """Return the keys of both current and deleted rows."""
        return super().read(row_filter).select(*self._keys)

    def refresh(self, label: str, row_filter: RowFilter, df: DataFrame) -> None:
        """Replace the rows matching `row_filter` with `df`."""
        self.replace(label, self.read(row_filter) if self.exists else None, df)

    def replace(self, label: str, old_df: DataFrame | None, new_df: DataFrame) -> None:
        """Replace `old_df`, a subset of the current rows, with `new_df`, writing upserts and deletes as needed."""
        if old_df is None:
            changes = derive(new_df, _deleted="false")
        else:
            combined = derive(old_df, _is_new="false").unionByName(
                derive(new_df, _is_new="true")
            )
            compared = aggregate_by(
                combined,
                self._keys,
                _old=f"any_value({self._values(new_df)}) FILTER (WHERE NOT _is_new)",
                _new=f"any_value({self._values(new_df)}) FILTER (WHERE _is_new)",
            )
            changes = compared.filter("NOT _old <=> _new").selectExpr(
                *self._keys, "_new.*", "_new IS NULL AS _deleted"
            )
        self.append(
            label,
            changes.selectExpr(*new_df.columns, "_deleted", f"{self.steps}L AS _step"),
        )

    def _values(self, df: DataFrame) -> str:
        return f"struct({', '.join(column for column in df.columns if column not in self._keys)})"

    def _rows_of(
        self, folders: Sequence[_StepFolder], row_filter: RowFilter = everything
    ) -> DataFrame:
        """Return the latest change for each key, including tombstones."""
        changes = super()._rows_of(folders, row_filter)
        if len(folders) == 1:
            return changes
        latest = aggregate_by(
            changes, self._keys, _change=f"max_by({self._values(changes)}, _step)"
        )
        return latest.select(*self._keys, "_change.*").select(*changes.columns)


class OutboxTable:
    """A table that is append-only because downstream consumers act on its rows, such as alerts.

    The first row for each key is published to `announced` exactly once and never modified. Later updates, retractions
    and reinstatements are appended to `corrections`. Reads return the rows with all corrections applied.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        self.announced = AppendTable(spark, f"{path}/announced", keys)
        self.corrections = KeyedTable(spark, f"{path}/corrections", keys)
        self._keys = list(keys)

    @property
    def exists(self) -> bool:
        """Whether any step has been committed."""
        return self.announced.exists

    @property
    def labels(self) -> list[str]:
        """The labels of the committed steps, oldest first."""
        return self.announced.labels

    def read(self, row_filter: RowFilter = everything) -> DataFrame:
        """Read the rows with corrections applied. `row_filter` may reference only key columns."""
        published = self.announced.read(row_filter)
        if not self.corrections.exists:
            return published
        unchanged = skew_join(
            published,
            self.corrections.keys_ever_written(row_filter),
            self._keys,
            "left_anti",
        )
        return unchanged.unionByName(self.corrections.read(row_filter))

    def refresh(self, label: str, row_filter: RowFilter, df: DataFrame) -> None:
        """Replace the rows matching `row_filter` with `df`.

        Publishing runs last and commits the step. If the job fails just before it, the retry finds nothing to correct.
        """
        if (
            self.exists
            and not (
                existing_keys := self.announced.read(row_filter).select(*self._keys)
            ).isEmpty()
        ):
            df = materialize(df)
            self.corrections.replace(
                label,
                self.read(row_filter),
                skew_join(df, existing_keys, self._keys, "left_semi"),
            )
            df = skew_join(df, existing_keys, self._keys, "left_anti")
        self.announced.append(label, df)
