"""Log line storage, partitioned into Parquet folders by UTC day so that readers scan only the days they need.

Every write creates new folders and is committed by a small manifest listing the active folders. Appends, deletes and
compactions are therefore atomic, and a job that fails midway leaves the archive unchanged. Folders dropped from the
manifest are not deleted, because a reader may still be using them.

Each write also stores a stream index with line counts per stream and day, so that jobs can find streams and count
lines without scanning the logs.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Hashable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsweep.frames import derive, aggregate_by
from loadsweep.functions import clock
from loadsweep.functions.text import literal
from loadsweep.session import one_file_per_task, limit_split_size
from loadsweep.sources import filesystem
from loadsweep.sources.schemas import TABLE_SCHEMAS

DEFAULT_SORT_ORDER = ("log_group", "log_stream", "ts", "line_no")

# Target in-memory size of the range partition that one task sorts and writes.
RANGE_BYTES = 128 * 1024 * 1024

_LINE_BYTES_EXPR = "96L + octet_length(concat_ws('', log_group, log_stream, message))"
_LINE_SCHEMA = f"{TABLE_SCHEMAS['log_lines']}, step string, log_day date"
_STREAM_DAY_SCHEMA = "log_group string, log_stream string, log_day date, ts timestamp, lines bigint, step string"
_STREAM_DAY_KEY = ["log_group", "log_stream", "log_day"]

# The partition value of `log_day`, as Spark formats it in folder names.
_DAY_PARTITION_EXPR = "coalesce(string(log_day), '__HIVE_DEFAULT_PARTITION__')"


class DayFolder(NamedTuple):
    """The partition folder written for one `day` by one `step`. `rank` is its compaction level.

    `is_counted` is false for folders written by older releases, whose stream indexes had no line counts.
    """

    day: str
    rank: int
    step: str
    is_counted: bool = False

    @property
    def name(self) -> str:
        """The folder's path relative to the archive root."""
        return f"step={self.step}/log_day={self.day}"


class LogArchive:
    """A snapshot of the archive at `path`, as of when it was opened or last written through this object.

    A new archive sorts each day by `order`. The sort order cannot be changed afterwards.
    """

    def __init__(
        self, spark: SparkSession, path: str, order: Sequence[str] = DEFAULT_SORT_ORDER
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.order = list(order)
        self.folders: list[DayFolder] = []
        self.version = 0
        self.reopen()

    @property
    def days(self) -> list[str]:
        """The days that have log lines, in ascending order."""
        return sorted({folder.day for folder in self.folders})

    def reopen(self) -> None:
        """Load the latest manifest to pick up commits from other writers."""
        if versions := filesystem.list_names(
            self.spark, f"{self.path}/_versions", "*.json"
        ):
            manifest = json.loads(
                filesystem.read_bytes(
                    self.spark, f"{self.path}/_versions/{versions[-1]}"
                )
            )
            self.version, self.order = manifest["version"], manifest["order"]
            self.folders = [DayFolder(*folder) for folder in manifest["folders"]]

    def folders_of(self, days: Collection[str]) -> list[DayFolder]:
        """Return the active folders for the given days."""
        return [folder for folder in self.folders if folder.day in days]

    def read(self, folders: Iterable[DayFolder] | None = None) -> DataFrame:
        """Read log lines, including `log_day`, from the given folders (all active folders by default)."""
        paths = [
            f"{self.path}/{folder.name}"
            for folder in (self.folders if folders is None else folders)
        ]
        return self._parquet(paths, _LINE_SCHEMA, basePath=self.path).drop("step")

    def during(self, intervals: DataFrame, start_col: str, end_col: str) -> DataFrame:
        """Read only the day partitions that overlap the intervals, with both bounds inclusive."""
        min_day, max_day = (
            f"DATE '{agg_fn(self.days, default='1970-01-01')}'" for agg_fn in (min, max)
        )
        day_ranges = derive(
            intervals.filter(f"{start_col} IS NOT NULL AND {end_col} IS NOT NULL"),
            first_day=f"greatest({clock.utc_date(start_col)}, {min_day})",
            last_day=f"least({clock.utc_date(end_col)}, {max_day})",
        )
        longest_ranges = aggregate_by(
            day_ranges.filter("first_day <= last_day"),
            ["first_day"],
            last_day="max(last_day)",
        )
        return self._on_days(
            longest_ranges.selectExpr(
                "explode(sequence(first_day, last_day)) AS log_day"
            )
        )

    def around_streams(self, streams: DataFrame) -> DataFrame:
        """Read only the day partitions that contain lines from any `log_stream` in `streams`."""
        stream_days = self._stream_days(self.folders)
        return self._on_days(
            stream_days.join(streams.select("log_stream"), "log_stream", "left_semi")
        )

    def line_counts(self, apart_on: Collection[str] = ()) -> DataFrame:
        """Return the line count (`lines`) and earliest `ts` per group, stream and `log_day`, as partial aggregates.

        Days in `apart_on` yield one row per line. For other days, folders with indexed counts are not scanned.
        """
        indexed = {
            folder
            for folder in self.folders
            if folder.is_counted and folder.day not in apart_on
        }
        is_active = _in_list_expr(
            f"concat(step, '/', {_DAY_PARTITION_EXPR})",
            (f"{f.step}/{f.day}" for f in indexed),
        )
        per_line = self.read(sorted(set(self.folders) - indexed)).selectExpr(
            *_STREAM_DAY_KEY, "ts", "1L AS lines"
        )
        return (
            self._stream_days(indexed)
            .filter(is_active)
            .drop("step")
            .unionByName(per_line)
        )

    def write(
        self,
        lines: DataFrame,
        replacing: Collection[DayFolder] = (),
        distinct: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None,
    ) -> None:
        """Append `lines` and drop the folders in `replacing` from the manifest, in one atomic commit.

        The lines are shuffled once. `distinct` is then called with the shuffled lines and the sort columns, so that
        it can deduplicate using the same sort as the write.
        """
        step = uuid.uuid4().hex[:16]
        self._store_in_ranges(step, lines, distinct)
        written = self._parquet([f"{self.path}/step={step}"], _LINE_SCHEMA)
        self._finish(
            step,
            aggregate_by(written, _STREAM_DAY_KEY, ts="min(ts)", lines="count(*)"),
            replacing,
        )

    def thin_out(
        self,
        row_filter: Callable[[DataFrame], DataFrame],
        retained_fractions: Mapping[DayFolder, float],
        retained_counts: DataFrame,
    ) -> None:
        """Atomically rewrite all folders of the selected days, retaining only the lines that pass `row_filter`.

        `retained_fractions` maps each folder to rewrite to the fraction of its day's lines that is retained.
        `retained_counts` holds the `line_counts` of those lines. A day stored in a single folder is already sorted,
        so it is copied file by file, in one scan and without a shuffle. A day that spans several folders, or loses
        most of its lines, is re-sorted, which compacts its small files.
        """
        step = uuid.uuid4().hex[:16]
        fragmented = set(self.fragments())
        retained = {
            folder for folder, fraction in retained_fractions.items() if fraction
        }
        to_compact = {
            folder
            for folder in retained
            if folder in fragmented or retained_fractions[folder] < 0.5
        }
        if to_compact:
            self._store_in_ranges(step, row_filter(self.read(sorted(to_compact))))
        if to_copy := retained - to_compact:
            # Each file holds at most one range partition, which bounds the size of each task's sort.
            with one_file_per_task(self.spark):
                self._store(step, row_filter(self.read(sorted(to_copy))))
        self._finish(step, retained_counts, list(retained_fractions))

    def fragments(self, min_folders: int = 2) -> list[DayFolder]:
        """Return the folders of every day that has at least `min_folders` folders."""
        return _filter_by_group_size(
            self.folders, lambda folder: folder.day, min_folders
        )

    def merge_peers(self, folders_per_merge: int) -> None:
        """Compact a day's same-rank folders once there are `folders_per_merge`, which limits write amplification."""
        while eligible := _filter_by_group_size(
            self.folders, lambda f: (f.day, f.rank), folders_per_merge
        ):
            min_rank = min(folder.rank for folder in eligible)
            to_compact = [folder for folder in eligible if folder.rank == min_rank]
            self.write(self.read(to_compact), replacing=to_compact)

    def superseded_folders(self) -> list[str]:
        """Return the paths of unreferenced data folders, which the owner may expire while no job is running."""
        active_names = {folder.name for folder in self.folders}
        all_names = (
            f"{step}/{day}"
            for step in filesystem.list_names(self.spark, self.path, "step=*")
            for day in filesystem.list_names(
                self.spark, f"{self.path}/{step}", "log_day=*"
            )
        )
        return [f"{self.path}/{name}" for name in all_names if name not in active_names]

    def _on_days(self, days: DataFrame) -> DataFrame:
        """Read the given days using dynamic partition pruning: Spark evaluates `days` first and pushes it to the scan.

        The filter limits the broadcast to the archive's date range. It is also needed for Spark to attempt pruning.
        """
        if not self.folders:
            return self.read()
        in_range = days.select("log_day").filter(
            f"log_day >= DATE '{self.days[0]}' AND log_day <= DATE '{self.days[-1]}'"
        )
        return self.read().join(
            F.broadcast(in_range.distinct()), "log_day", "left_semi"
        )

    def _parquet(self, paths: Sequence[str], schema: str, **options: str) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).options(**options).parquet(*paths)

    def _stream_days(self, folders: Iterable[DayFolder]) -> DataFrame:
        """Read the stream indexes of the steps that wrote `folders`. These include days that were replaced later."""
        steps = sorted({folder.step for folder in folders})
        return self._parquet(
            [f"{self.path}/streams/{step}" for step in steps], _STREAM_DAY_SCHEMA
        )

    def _store_in_ranges(
        self,
        step: str,
        lines: DataFrame,
        distinct: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None,
    ) -> None:
        columns = self.read([]).columns
        order = ["log_day", *self.order]
        with limit_split_size(lines.sparkSession):
            partitioned = _repartition_by_range(
                derive(lines, log_day=clock.utc_date("ts")).select(columns), order
            )
            self._store(step, distinct(partitioned, order) if distinct else partitioned)

    def _store(self, step: str, lines: DataFrame) -> None:
        sorted_lines = lines.select(self.read([]).columns).sortWithinPartitions(
            "log_day", *self.order
        )
        sorted_lines.write.parquet(
            f"{self.path}/step={step}",
            "append",
            partitionBy="log_day",
            compression="zstd",
        )

    def _finish(
        self, step: str, counts: DataFrame, replacing: Collection[DayFolder]
    ) -> None:
        """Write the stream index for the days that `step` wrote, then commit its folders in place of `replacing`."""
        partition_names = filesystem.list_names(
            self.spark, f"{self.path}/step={step}", "log_day=*"
        )
        days = [name.removeprefix("log_day=") for name in partition_names]
        stream_days = derive(
            counts.filter(_in_list_expr(_DAY_PARTITION_EXPR, days)), step=literal(step)
        )
        stream_days.sortWithinPartitions("log_stream").write.parquet(
            f"{self.path}/streams/{step}"
        )
        rank = max((folder.rank + 1 for folder in replacing), default=0)
        self._commit(
            [DayFolder(day, rank, step, is_counted=True) for day in days], replacing
        )

    def _commit(
        self, added: Sequence[DayFolder], removed: Collection[DayFolder]
    ) -> None:
        """Commit a change on top of the latest manifest, preserving concurrent appends from other jobs."""
        self.reopen()
        if not set(removed) <= set(self.folders):
            raise RuntimeError(
                f"another job has rewritten the same days of {self.path}; run this one again"
            )
        folders = sorted({*self.folders, *added} - set(removed))
        version = self.version + 1
        temp_path = f"{self.path}/_versions/{uuid.uuid4().hex}.draft"
        manifest = {"version": version, "order": self.order, "folders": folders}
        filesystem.write_bytes(self.spark, temp_path, json.dumps(manifest).encode())
        filesystem.move(
            self.spark, temp_path, f"{self.path}/_versions/{version:010d}.json"
        )
        self.folders, self.version = folders, version


def _repartition_by_range(lines: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition by `order`, using more partitions than the session default if they would exceed `RANGE_BYTES`."""
    num_partitions = (
        lines.selectExpr(f"sum({_LINE_BYTES_EXPR})").first()[0] or 0
    ) // RANGE_BYTES + 1
    if num_partitions > int(
        lines.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        return lines.repartitionByRange(num_partitions, *order)
    return lines.repartitionByRange(*order)


def _in_list_expr(expr: str, values: Iterable[str]) -> str:
    return f"{expr} IN ({', '.join(map(literal, sorted(values))) or 'NULL'})"


def _filter_by_group_size(
    folders: Iterable[DayFolder], key: Callable[[DayFolder], Hashable], min_size: int
) -> list[DayFolder]:
    groups = defaultdict(list)
    for folder in folders:
        groups[key(folder)].append(folder)
    return [
        folder
        for group in groups.values()
        if len(group) >= min_size
        for folder in group
    ]
