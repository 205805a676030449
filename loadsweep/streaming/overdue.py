"""Alarms for finished tests whose producers have not all reported by their deadline.

A test is registered in `enrolled` once all its workers have stopped. It then has a small state value and an event-time
timer in Spark's state store, even if it never logs a line. The timer fires when the log feed passes the deadline,
raises the alarm if records are missing, and clears the state. State is therefore held only until a test's deadline.

A worker may be retried or listed late. Its test is then registered again under a higher *revision*, which replaces the
state and resets the timer. While such a worker runs, the test's revision expects no records, and so raises no alarm.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from loadsweep.analysis import Analysis
from loadsweep.frames import derive, aggregate_by
from loadsweep.operators import completion, job_results
from loadsweep.session import materialize
from loadsweep.shipping import distribute_library_for_streaming
from loadsweep.sources.pruning import build_key_filter
from loadsweep.sources.stored import AppendTable
from loadsweep.streaming.live_table import format_version_label
from loadsweep.streaming.stateful import StatefulStream, with_heartbeat_watermark

logger = logging.getLogger(__name__)

# Spark timers have millisecond precision. Treat each microsecond of ingestion time as a millisecond to keep them exact.
_CLOCK_EXPR = f"timestamp_millis(greatest(0, least(unix_micros(ingested_at), {(2**63 - 1) // 1000}))) AS clock"
_IS_ON_TIME = "unix_micros(ingested_at) <= deadline"

_RECORD_SCHEMA = "log_stream string, line_no bigint, ingested_at timestamp"
_SHORTFALL_SCHEMA = "job_id bigint, execution_id bigint, deadline bigint, expected int, found bigint, reported array<int>"


@dataclass
class _TestState:
    """State for one revision of a test: its distinct on-time records, capped at `expected`, and their producers."""

    SCHEMA: ClassVar[
        str
    ] = """revision int, execution_id bigint, deadline bigint, expected int, enrolled boolean,
        records array<string>, reported array<int>, timer bigint"""

    revision: int
    execution_id: int | None
    deadline: int
    expected: int
    enrolled: bool = False
    records: Sequence[str] = ()
    reported: Sequence[int] = ()
    timer: int | None = None

    def take(self, row: Row) -> None:
        self.enrolled |= row.enrols
        record_key = f"{row.line_no} {row.log_stream}"
        if (
            row.line_no is not None
            and len(self.records) < self.expected
            and record_key not in self.records
        ):
            self.records, self.reported = [*self.records, record_key], sorted(
                {*self.reported, *row.producers}
            )


class _DeadlineProcessor(StatefulProcessor):
    """Tracks the latest revision of each test, with one deadline timer per test."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._test = handle.getValueState("test", _TestState.SCHEMA)

    def handleInputRows(
        self, key: tuple[int], rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        state = self._known()
        old_timer = state and state.timer
        for row in rows:
            if not state or row.revision > state.revision:
                state = _TestState(
                    row.revision, row.execution_id, row.deadline, row.expected
                )
            if row.revision == state.revision:
                state.take(row)
        # A record can arrive one batch before its registration or after its timer. Keep it until the watermark moves.
        state.timer = (
            max(
                state.deadline,
                0 if state.enrolled else timerValues.getCurrentWatermarkInMs(),
            )
            + 1
        )
        self._test.update(astuple(state))
        if state.timer != old_timer:
            self._handle.registerTimer(state.timer)
            if old_timer:
                self._handle.deleteTimer(old_timer)
        return iter(())

    def handleExpiredTimer(
        self,
        key: tuple[int],
        timerValues: TimerValues,
        expiredTimerInfo: ExpiredTimerInfo,
    ) -> Iterator[Row]:
        state = self._known()
        self._test.clear()
        if state and state.enrolled and len(state.records) < state.expected:
            fields = {
                "execution_id": state.execution_id,
                "deadline": state.deadline,
                "expected": state.expected,
            }
            yield Row(
                job_id=key[0],
                **fields,
                found=len(state.records),
                reported=list(state.reported),
            )

    def _known(self) -> _TestState | None:
        return _TestState(*stored_state) if (stored_state := self._test.get()) else None


class OverdueTests(StatefulStream):
    """Appends one alarm to `alarms` as soon as any log line arrives after the deadline of a test with missing records.

    The log feed must be in ingestion order. Alarms are never updated, duplicated or retracted by later data.
    All summary records are kept in `records`, so a test may be listed after its records were consumed. Its deadline is
    `grace_seconds` after its last worker stopped, based on the workers listed when the stream starts.
    """

    listed_in = ("test_jobs", "job_attempts")

    def __init__(
        self,
        analysis: Analysis,
        folder: str,
        grace_seconds: int = completion.GRACE_SECONDS,
    ) -> None:
        if grace_seconds < 0:
            raise ValueError("grace_seconds must not be negative")
        super().__init__(analysis, folder)
        self.grace_seconds = grace_seconds
        self.enrolled = AppendTable(self.spark, f"{folder}/enrolled", ["deadline"])
        self.records = AppendTable(self.spark, f"{folder}/records", ["log_stream"])
        self.alarms = AppendTable(self.spark, f"{folder}/alarms", ["job_id"])

    def read(self) -> DataFrame:
        return (
            self.alarms.read()
            if self.alarms.exists
            else self._as_alarms(self._no_rows(_SHORTFALL_SCHEMA))
        )

    def catch_up(
        self, files_per_batch: int | None = None, end_of_feed: bool = False
    ) -> DataFrame:
        """Process all available tests and log lines. No alarm is raised for a deadline that the feed never passes."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        return self.read()

    def enrol(self) -> None:
        """Register the tests that have finished or changed since the last call, along with their records so far."""
        input_version = self.analysis.tables.version(self.listed_in)
        version_suffix = format_version_label(f"{input_version} {self.grace_seconds}")
        if (
            input_version
            and self.enrolled.labels
            and self.enrolled.labels[-1].endswith(version_suffix)
        ):
            return
        self.analysis = self.analysis.reopened()
        tests = derive(self._revised_tests(), revision=str(self.enrolled.steps))
        records = self._no_rows(_RECORD_SCHEMA)
        if self.records.exists:
            records = self.records.read(build_key_filter(tests.select("log_stream")))
        on_time_records = (
            tests.join(records, "log_stream").filter(_IS_ON_TIME).drop("ingested_at")
        )
        label = f"enrolment{self.enrolled.steps}{version_suffix}"
        self.enrolled.append(
            label, tests.unionByName(on_time_records, allowMissingColumns=True)
        )

    def stream(self, files_per_batch: int | None) -> DataFrame:
        distribute_library_for_streaming(self.spark)
        self.enrol()
        feed = self.analysis.tables.feed("log_lines", files_per_batch)
        records = job_results.parse_summary_records(feed).select(
            "log_stream", "line_no", "ingested_at"
        )
        reader = self.spark.readStream.schema(self.enrolled.read().schema).option(
            "maxFileAge", "36500d"
        )
        registrations = derive(
            reader.parquet(f"{self.folder}/enrolled/*-enrolment*"), enrols="true"
        )
        arrivals = derive(
            records.join(self._open_streams(), "log_stream").filter(_IS_ON_TIME),
            enrols="false",
        )
        events = with_heartbeat_watermark(
            registrations.unionByName(arrivals.drop("ingested_at")),
            feed.selectExpr(_CLOCK_EXPR),
            "0 seconds",
        )
        # Remove the event-time column so that Spark does not drop rows behind the watermark.
        per_test = events.drop("clock").groupBy("job_id")
        overdue_tests = per_test.transformWithState(
            _DeadlineProcessor(), _SHORTFALL_SCHEMA, "Append", "EventTime"
        )
        return overdue_tests.unionByName(records, allowMissingColumns=True)

    def store(self, batch: DataFrame, label: str) -> None:
        alarm_count, record_count = batch.selectExpr(
            "count(job_id)", "count(line_no)"
        ).first()
        if record_count:
            self.records.append(
                label,
                batch.filter("job_id IS NULL").select(
                    "log_stream", "line_no", "ingested_at"
                ),
            )
        overdue_tests = batch.filter("job_id IS NOT NULL")
        if alarm_count and self.alarms.exists:
            existing_alarms = self.alarms.read(
                build_key_filter(overdue_tests.select("job_id"))
            )
            overdue_tests = materialize(
                overdue_tests.join(existing_alarms, "job_id", "left_anti")
            )
            alarm_count = overdue_tests.count()
        if alarm_count:
            self.alarms.append(label, self._as_alarms(overdue_tests))
            logger.warning("%d tests are overdue", alarm_count)

    def _revised_tests(self) -> DataFrame:
        """Return the expected log streams of tests with a new or changed `terms` hash, plus a row per reopened test."""
        job_tables = (self.analysis.tables[name] for name in self.listed_in)
        expected_streams = derive(
            completion.get_expected_streams(*job_tables, self.grace_seconds),
            deadline="unix_micros(deadline)",
        )
        tests = derive(
            expected_streams, terms="bit_xor(xxhash64(*)) OVER (PARTITION BY job_id)"
        )
        if not self.enrolled.exists:
            return tests
        latest = aggregate_by(
            self.enrolled.read(), ["job_id"], terms="max_by(terms, revision)"
        ).filter("terms IS NOT NULL")
        reopened = latest.join(tests, "job_id", "left_anti").selectExpr(
            "job_id", "0L AS deadline", "0 AS expected"
        )
        changed = tests.join(latest, ["job_id", "terms"], "left_anti")
        return materialize(changed.unionByName(reopened, allowMissingColumns=True))

    def _open_streams(self) -> DataFrame:
        """Return the producer log streams of registered tests whose timer may not have fired yet."""
        streams = self.enrolled.read().filter("line_no IS NULL").drop("line_no")
        # The last stored batch may be replayed, so only the one before it gives a safe lower bound on feed progress.
        for label in self.records.labels[-2:-1]:
            watermark_micros = (
                self.records.read_step(label)
                .selectExpr("unix_micros(max(ingested_at))")
                .first()[0]
            )
            streams = streams.filter(f"deadline >= {watermark_micros}")
        return streams

    def _no_rows(self, schema: str) -> DataFrame:
        return self.spark.createDataFrame([], schema).limit(0)

    @staticmethod
    def _as_alarms(overdue_tests: DataFrame) -> DataFrame:
        return overdue_tests.selectExpr(
            "job_id",
            "execution_id",
            "timestamp_micros(deadline) AS deadline",
            "expected",
            "found",
            "array_except(sequence(0, expected - 1), reported) AS missing_producers",
        )
