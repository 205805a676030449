"""Identify stored log lines that are older than their log group's retention period."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadsweep.frames import broadcast_if_small, derive, aggregate_by
from loadsweep.functions import clock

TEST_OUTPUT_RETENTION_DAYS = 365
DEFAULT_RETENTION_DAYS = 7

_GROUP_KEY = ["as_of", "log_group", "retention_days"]
_RETENTION_CUTOFF = clock.add_seconds("as_of", f"-{clock.DAY}L * retention_days")


@dataclass(frozen=True)
class RetentionPolicy:
    """Retention periods in 24-hour days before `as_of`: `test_days` for `test_groups`, `other_days` for the rest."""

    test_groups: DataFrame
    as_of: datetime
    test_days: int
    other_days: int

    @classmethod
    def of(
        cls,
        stacks: DataFrame,
        as_of: datetime,
        test_days: int = TEST_OUTPUT_RETENTION_DAYS,
        other_days: int = DEFAULT_RETENTION_DAYS,
    ) -> RetentionPolicy:
        """Create a policy that treats the log groups in `stacks` as test output."""
        if min(test_days, other_days) < 0:
            raise ValueError("a retention must not be negative")
        test_groups = derive(
            stacks.select("log_group").distinct(), is_test_output="true"
        )
        return cls(broadcast_if_small(test_groups), as_of, test_days, other_days)

    def judge(self, lines: DataFrame) -> DataFrame:
        """Add `as_of`, `retention_days` and `is_expired`. Each line expires independently, based on its timestamp."""
        lines_with_retention = derive(
            lines.join(self.test_groups, "log_group", "left").withColumn(
                "as_of", F.lit(self.as_of)
            ),
            retention_days=f"IF(is_test_output, {self.test_days}, {self.other_days})",
        )
        return derive(
            lines_with_retention, is_expired=f"ts < {_RETENTION_CUTOFF}"
        ).drop("is_test_output")

    def unexpired(self, lines: DataFrame) -> DataFrame:
        """Return the lines that are still within their retention period."""
        return self.judge(lines).filter("NOT is_expired").select(lines.columns)

    def cut_days(self) -> list[str]:
        """Return the UTC dates of the retention cutoffs. On any other day, a log group retains all lines or none."""
        periods = self.test_groups.sparkSession.sql(
            f"SELECT * FROM VALUES ({self.test_days}), ({self.other_days}) AS periods(retention_days)"
        )
        cutoff_days = periods.withColumn("as_of", F.lit(self.as_of)).selectExpr(
            f"string({clock.utc_date(_RETENTION_CUTOFF)})"
        )
        return [day for (day,) in cutoff_days.collect()]

    def tally(self, lines: DataFrame, weight: str = "1") -> DataFrame:
        """Count `expired` and `kept` lines and find the oldest retained timestamp per stream and `log_day`.

        Outside `cut_days`, input may be pre-aggregated by stream and day: each row then represents `weight` lines
        and holds their earliest timestamp.
        """
        return aggregate_by(
            self.judge(lines),
            [*_GROUP_KEY, "log_stream", "log_day"],
            expired=f"sum(IF(is_expired, {weight}, 0))",
            kept=f"sum(IF(NOT is_expired, {weight}, 0))",
            oldest_ts="min(ts) FILTER (WHERE NOT is_expired)",
        )


def find_affected_days(line_counts: DataFrame) -> dict[str, float]:
    """Map each day that has expired lines to the fraction of its lines retained."""
    daily_counts = aggregate_by(
        line_counts, ["log_day"], expired="sum(expired)", kept="sum(kept)"
    )
    return dict(
        daily_counts.filter("expired > 0")
        .selectExpr("string(log_day)", "kept / (kept + expired)")
        .collect()
    )


def count_retained_lines(line_counts: DataFrame) -> DataFrame:
    """Return the retained `lines` count and earliest `ts` for each stream and `log_day` that retains any lines."""
    retained = line_counts.filter("kept > 0")
    return retained.selectExpr(
        "log_group", "log_stream", "log_day", "oldest_ts AS ts", "kept AS lines"
    )


def build_retention_report(line_counts: DataFrame) -> DataFrame:
    """Report expired and retained line counts and the oldest retained timestamp per log group.

    `cut_streams` counts partially expired streams.
    """
    stream_aggregates = {
        "expired": "sum(expired)",
        "kept": "sum(kept)",
        "oldest_ts": "min(oldest_ts)",
    }
    return aggregate_by(
        aggregate_by(line_counts, [*_GROUP_KEY, "log_stream"], **stream_aggregates),
        _GROUP_KEY,
        expired_lines="sum(expired)",
        kept_lines="sum(kept)",
        cut_streams="count_if(expired > 0 AND kept > 0)",
        oldest_ts="min(oldest_ts)",
    )
