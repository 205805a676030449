"""Base classes for live tables: reading the feed, staging rows, and recomputing results incrementally.

A live table works in two phases. `collect` appends each batch of the feed to a staging table (`evidence`), and
`settle` refreshes the results from all staged rows that have not been processed yet. Both phases are idempotent.
"""

from __future__ import annotations

import re
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loadsweep.analysis import Analysis
from loadsweep.session import materialize
from loadsweep.sources.pruning import RowFilter, everything, build_key_filter
from loadsweep.sources.stored import OutboxTable, AppendTable, KeyedTable


class Progress(NamedTuple):
    """The number of staging and dimension steps processed into the results, and whether the feed had ended.

    Progress is encoded in the label of the results step, so it is committed in the same atomic write.
    """

    evidence: int = 0
    listing: int = 0
    end_of_feed: bool = False

    @property
    def label(self) -> str:
        """The progress encoded as a step label."""
        return f"upto_{self.evidence}_{self.listing}" + ".end" * self.end_of_feed

    @classmethod
    def of(cls, labels: Sequence[str]) -> Progress:
        """Parse the progress from the last label, or return zero progress if there are no labels."""
        if not labels:
            return cls()
        staging_steps, dimension_steps = re.match(
            r"upto_(\d+)_(\d+)", labels[-1]
        ).groups()
        return cls(
            int(staging_steps), int(dimension_steps), labels[-1].endswith(".end")
        )


class Watcher(ABC):
    """Base class for results stored in `folder` and updated as the input tables grow.

    The stream's checkpoint is in the same folder, so a new instance resumes where the last one stopped.
    """

    def __init__(self, analysis: Analysis, folder: str) -> None:
        self.analysis = analysis
        self.spark = analysis.tables.spark
        self.folder = folder

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the most recently stored result."""

    @abstractmethod
    def catch_up(
        self, files_per_batch: int | None = None, end_of_feed: bool = False
    ) -> DataFrame:
        """Process all available files and return the result.

        If `end_of_feed` is set, emit pending results without waiting for more rows.
        """

    def keep_up(
        self, interval_seconds: float, files_per_batch: int | None = None
    ) -> None:
        """Process new input every `interval_seconds` until the process is stopped."""
        while True:
            time.sleep(interval_seconds)
            self.catch_up(files_per_batch)

    def _run(
        self,
        feed: DataFrame,
        process_batch: Callable[[DataFrame, str], None],
        interval: str | None = None,
    ) -> StreamingQuery:
        def on_batch(batch: DataFrame, batch_id: int) -> None:
            # Batch IDs restart at 0 with a new checkpoint; the query ID keeps them from being skipped as replays.
            process_batch(
                batch,
                f"batch{batch_id}-{self.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}",
            )

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = feed.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.trigger(**trigger).foreachBatch(on_batch).start()


class LiveTable(Watcher):
    """A table maintained from the input table named by `source`, whose rows may arrive out of order."""

    source: str

    @abstractmethod
    def collect(self, batch: DataFrame, label: str) -> None:
        """Idempotently store the relevant data from one batch of source rows."""

    def settle(self, end_of_feed: bool = False) -> None:
        """Refresh the results. If `end_of_feed` is set, emit pending results without waiting for more rows."""

    def apply(self, batch: DataFrame, label: str) -> None:
        """Ingest one batch and refresh the results."""
        self.collect(batch, label)
        self.settle()

    def flush(self) -> DataFrame:
        """Run an end-of-feed refresh and return the result."""
        self.settle(end_of_feed=True)
        return self.read()

    def follow(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Apply any stream of source rows, one batch per `interval`; if unset, stop after the available rows."""
        return self._run(feed, self.apply, interval)

    def catch_up(
        self, files_per_batch: int | None = None, end_of_feed: bool = False
    ) -> DataFrame:
        """Ingest all available source files, then refresh and return the result.

        Refreshing once, at the end, ensures that file order never causes a correction.
        """
        self._run(
            self.analysis.tables.feed(self.source, files_per_batch), self.collect
        ).awaitTermination()
        self.settle(end_of_feed)
        return self.read()


class CompactingLiveTable(LiveTable):
    """A live table that reduces each batch to the rows that must be staged, and has one result row per `keys`.

    Staged rows depend only on the batch, never on other tables, and may be split across batches or duplicated.
    """

    keys: Sequence[str]
    evidence_order: Sequence[str]
    result_store: type[KeyedTable | OutboxTable] = KeyedTable

    def __init__(self, analysis: Analysis, folder: str) -> None:
        super().__init__(analysis, folder)
        self.evidence = AppendTable(
            self.spark, f"{folder}/evidence", self.evidence_order
        )
        self.results = self.result_store(self.spark, f"{folder}/results", self.keys)

    @abstractmethod
    def reduce(self, batch: DataFrame) -> DataFrame:
        """Reduce a batch of source rows to the rows to stage."""

    @abstractmethod
    def no_results(self) -> DataFrame:
        """Return an empty DataFrame with the result schema."""

    @property
    def progress(self) -> Progress:
        """The progress committed with the latest results."""
        return Progress.of(self.results.labels)

    def collect(self, batch: DataFrame, label: str) -> None:
        self.evidence.append(label, self.reduce(batch))

    def all_evidence(self) -> DataFrame:
        """Return all staged rows, or an empty DataFrame before the first batch."""
        return (
            self.evidence.read()
            if self.evidence.exists
            else self.reduce(self.no_rows())
        )

    def new_evidence(self) -> DataFrame:
        """Return the staged rows not yet processed into the results."""
        offset = self.progress.evidence
        return (
            self.evidence.read_since(offset)
            if offset < self.evidence.steps
            else self.all_evidence().limit(0)
        )

    def settled_evidence(self) -> DataFrame:
        """Return the staged rows already processed. These and `new_evidence` cover all rows, but may overlap."""
        offset = self.progress.evidence
        return (
            self.evidence.read_before(offset)
            if offset
            else self.all_evidence().limit(0)
        )

    def no_rows(self) -> DataFrame:
        """Return an empty batch with the source schema."""
        return self.analysis.tables.empty(self.source)

    def read(self) -> DataFrame:
        return self.results.read() if self.results.exists else self.no_results()


class IncrementalTable(CompactingLiveTable):
    """A table whose rows depend only on staged rows with the same `scope` key. Only affected keys are recomputed."""

    scope: Sequence[str]

    @property
    def evidence_order(self) -> Sequence[str]:
        """The staging table's sort columns: `scope`, which is its lookup key."""
        return self.scope

    @abstractmethod
    def compute(self, staged_rows: DataFrame) -> DataFrame:
        """Compute the result rows for the `scope` keys in `staged_rows`."""

    def no_results(self) -> DataFrame:
        return self.compute(self.all_evidence()).limit(0)

    def settle(self, end_of_feed: bool = False) -> None:
        offset = self.progress.evidence
        if offset == self.evidence.steps:
            return
        row_filter = (
            build_key_filter(self.new_evidence().select(*self.scope))
            if offset
            else everything
        )
        self.results.refresh(
            Progress(self.evidence.steps).label,
            row_filter,
            self.compute(self.evidence.read(row_filter)),
        )


def format_version_label(version: str) -> str:
    """Return a step label suffix containing a hash of the input version."""
    return "." + sha256(version.encode()).hexdigest()[:16]


class DimensionTrackingTable(CompactingLiveTable):
    """A table of results per owner: a dimension entity, such as a job, that can change while the feed runs.

    A copy of the dimension is stored in `listing` and compared with the `listed_in` tables whenever their files change.
    An owner is therefore recomputed both when it gets new staged rows and when it is inserted, updated or deleted, in
    either order. The `link` column is the join key between staged rows and their owners.
    """

    owner: str
    link: str
    listed_in: Sequence[str]

    def __init__(self, analysis: Analysis, folder: str) -> None:
        super().__init__(analysis, folder)
        self.listing = KeyedTable(
            self.spark, f"{folder}/owners", [self.owner, self.link]
        )

    @abstractmethod
    def list_owners(self) -> DataFrame:
        """Build the dimension: one row per `owner` and `link`, with every owner attribute that the results need."""

    @abstractmethod
    def assign(self, staged_rows: DataFrame, owners: DataFrame) -> DataFrame:
        """Return the staged rows that belong to `owners`, with the `owner` column added."""

    @abstractmethod
    def compute(self, assigned_rows: DataFrame, owners: DataFrame) -> DataFrame:
        """Compute the result rows for `owners`."""

    def no_results(self) -> DataFrame:
        owners = self.list_owners().limit(0)
        return self.compute(self.assign(self.all_evidence(), owners), owners)

    def settle(self, end_of_feed: bool = False) -> None:
        self.relist()
        self.settle_as_listed()

    def inputs_version(self) -> str | None:
        """Return a version string for detecting dimension changes, or None if there is no cheap way to get one."""
        return self.analysis.tables.version(self.listed_in)

    def relist(self) -> None:
        """Refresh the stored dimension if it has changed."""
        version = self.inputs_version()
        self.analysis = self.analysis.reopened()
        version = version or str(
            self.list_owners()
            .selectExpr("bit_xor(xxhash64(string(struct(*))))")
            .first()
        )
        if not (
            self.listing.labels
            and self.listing.labels[-1].endswith(format_version_label(version))
        ):
            self.listing.refresh(
                f"listing{self.listing.steps}{format_version_label(version)}",
                everything,
                self.list_owners(),
            )

    def settle_as_listed(self) -> None:
        """Refresh the results using the stored dimension."""
        new_progress = Progress(self.evidence.steps, self.listing.steps)
        if not self.results.exists:
            owners = self.listing.read()
            rows = self.compute(self.assign(self.all_evidence(), owners), owners)
            self.results.refresh(new_progress.label, everything, rows)
        elif new_progress != self.progress:
            self.results.refresh(new_progress.label, *self.recompute())

    def recompute(self) -> tuple[RowFilter, DataFrame]:
        """Return a filter for the stale results, and the rows that replace them."""
        row_filter = build_key_filter(self.unsettled())
        owners = materialize(self.listing.read(row_filter))
        return row_filter, self.compute(
            self.assign(self.evidence_of(owners), owners), owners
        )

    def unsettled(self) -> DataFrame:
        """Return the IDs of owners that have changed or received staged rows since the last refresh."""
        new_rows = self.new_evidence()
        affected_ids = self.assign(new_rows, self.owners_of(new_rows)).select(
            self.owner
        )
        return materialize(affected_ids.union(self.relisted()).distinct())

    def relisted(self) -> DataFrame:
        """Return the IDs of owners inserted, updated or deleted since the last refresh. May contain duplicates."""
        offset = self.progress.listing
        changes = (
            self.listing.read_since(offset)
            if offset < self.listing.steps
            else self.listing.read().limit(0)
        )
        return changes.select(self.owner)

    def owners_of(self, staged_rows: DataFrame) -> DataFrame:
        """Look up the candidate dimension rows for `staged_rows` by join key."""
        return self.listing.read(build_key_filter(staged_rows.select(self.link)))

    def evidence_of(self, owners: DataFrame) -> DataFrame:
        """Look up the candidate staged rows for `owners` by join key."""
        return build_key_filter(owners.select(self.link))(self.all_evidence())
