"""Access to the input tables in a data folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loadsweep.session import apply_tuning_defaults
from loadsweep.sources.filesystem import exists, is_folder
from loadsweep.sources.log_archive import LogArchive
from loadsweep.sources.schemas import TABLE_SCHEMAS


class Tables:
    """Reads `FOLDER/NAME.parquet`, a file or a folder of files, with its declared schema.

    A DataFrame passed under a table's name overrides that table, so inputs can come from
    any Spark data source, or be filtered beforehand::

        Tables(spark, folder, executions=spark.table("sweeps").where("status = 'SUCCEEDED'"))

    `execution_ids` restricts executions, their updates and their jobs to those IDs. If `archive`
    is set, log lines are read from it, and the analysis scans only the day partitions it needs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        execution_ids: Sequence[int] | None = None,
        archive: LogArchive | None = None,
        **given: DataFrame,
    ) -> None:
        unknown = sorted(given.keys() - TABLE_SCHEMAS.keys())
        if unknown:
            raise ValueError(f"unknown tables: {', '.join(unknown)}")
        apply_tuning_defaults(spark)
        self.spark = spark
        self._folder = folder
        self.execution_ids = execution_ids
        self.archive = archive
        self._given = given
        self._tables = dict(given)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._read(name)
        df = self._tables[name]
        if self.execution_ids is not None and "execution_id" in df.columns:
            return df.filter(df["execution_id"].isin(*self.execution_ids))
        return df

    def __contains__(self, name: str) -> bool:
        return name in self._tables or (
            self._folder is not None
            and exists(self.spark, self._path(f"{name}.parquet"))
        )

    def reopened(self, **overrides: DataFrame) -> Tables:
        """Return a copy with `overrides` applied that picks up files added or removed since the first read."""
        archive = self.archive and LogArchive(self.spark, self.archive.path)
        return Tables(
            self.spark,
            self._folder,
            self.execution_ids,
            archive,
            **{**self._given, **overrides},
        )

    def version(self, names: Sequence[str]) -> str | None:
        """Return a fingerprint that changes whenever a file in these tables changes, using only file metadata.

        Return None if any of the tables is overridden by a DataFrame.
        """
        if self._given.keys() & set(names):
            return None
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files = reader.load([self._path(f"{name}.parquet") for name in names])
        return f"{files.selectExpr('bit_xor(xxhash64(path, length, modificationTime))').first()[0]}{self.execution_ids}"

    def empty(self, name: str) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self.spark.createDataFrame([], TABLE_SCHEMAS[name])

    def feed(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read the table as a streaming DataFrame that picks up new files as they arrive."""
        path = self._path(f"{name}.parquet")
        if not exists(self.spark, path):
            raise FileNotFoundError(f"there is no table {name} in {self._folder}")
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # Accept files of any age, because backfilled files keep their original modification times.
        reader = reader.option("maxFileAge", "36500d")
        # The file source accepts a single file only if its path is a glob pattern.
        return reader.parquet(
            path if is_folder(self.spark, path) else self._path(f"{{{name}.parquet}}")
        )

    def _read(self, name: str) -> DataFrame:
        if name == "log_lines" and self.archive:
            return self.archive.read().drop("log_day")
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            self._path(f"{name}.parquet")
        )

    def _path(self, relative_path: str) -> str:
        if self._folder is None:
            raise ValueError(f"no data folder to read {relative_path} from")
        return f"{self._folder}/{relative_path}"
