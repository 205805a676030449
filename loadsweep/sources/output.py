"""Writes the results of a batch job to its output folder."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from loadsweep.sources import filesystem
from loadsweep.sources.file_tree import FileTree

logger = logging.getLogger(__name__)

PREVIOUS_RESULTS_FOLDER = "_earlier"
STAGING_FOLDER = "_unfinished"


class OutputWriter:
    """Writes each result to its own subfolder, replacing any previous result with the same name.

    A result is staged under `_unfinished` and moved into place only once it is complete, so a failed run leaves the
    previous result readable at its path. Nothing is deleted: replaced results are moved to `_earlier/TIME/NAME`.
    """

    def __init__(self, folder: str) -> None:
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        """Return the output path of the result `name`."""
        return f"{self.folder}/{name}"

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back, so that downstream steps do not recompute it."""
        self._replace(df.sparkSession, name, df.write.parquet)
        return df.sparkSession.read.schema(df.schema).parquet(self.path(name))

    def set_aside(self, name: str, df: DataFrame, by: str | None = "problem") -> None:
        """Write rows that need review, and log a warning with the count per value of `by`, a low-cardinality column."""
        written = self.table(name, df)
        counts = (
            written.groupBy(by).count().collect() if by else [(name, written.count())]
        )
        for category, count in sorted(counts):
            if count:
                logger.warning("%s: %d, listed in %s", category, count, self.path(name))

    def partition(self, name: str, column: str, value: str, df: DataFrame) -> None:
        """Overwrite one partition of a Parquet table, even if `df` is empty, leaving the others unchanged."""
        self._replace(
            df.sparkSession, f"{name}/{column}={value}", df.drop(column).write.parquet
        )

    def json(self, name: str, df: DataFrame) -> None:
        """Write the rows in JSON Lines format."""
        self._replace(df.sparkSession, name, df.write.json)

    def text(self, name: str, df: DataFrame, column: str) -> None:
        """Write the values of `column`, one per line."""
        self._replace(df.sparkSession, name, df.select(column).write.text)

    def files(self, name: str, files: DataFrame) -> None:
        """Write each row's `content` to a separate file, at its `path` relative to the result folder."""
        spark = files.sparkSession

        def write_files(folder: str) -> None:
            FileTree.at(spark, folder).write(files)
            filesystem.write_bytes(spark, f"{folder}/_SUCCESS", b"")

        self._replace(spark, name, write_files)

    def _replace(
        self, spark: SparkSession, name: str, write_fn: Callable[[str], None]
    ) -> None:
        target_path = self.path(name)
        staging_path = self.path(f"{STAGING_FOLDER}/{uuid.uuid4().hex}")
        write_fn(staging_path)
        if filesystem.exists(spark, target_path):
            now = datetime.now(timezone.utc)
            filesystem.move(
                spark,
                target_path,
                self.path(f"{PREVIOUS_RESULTS_FOLDER}/{now:%Y%m%dT%H%M%S.%f}/{name}"),
            )
        filesystem.move(spark, staging_path, target_path)
