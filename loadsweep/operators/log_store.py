"""Maintenance and summary statistics for the entire log store, across all executions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loadsweep.frames import derive, aggregate_by
from loadsweep.functions import clock, lines, topics
from loadsweep.functions.line_sets import block_index, count_lines, collect_line_set
from loadsweep.operators.brokers import QUANTILE_ACCURACY
from loadsweep.operators.job_results import parse_progress_reports
from loadsweep.session import materialize, limit_split_size

LINE_KEY = ("log_stream", "line_no")

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14
_TOPIC = (
    f"IF({lines.is_command('message')}, {lines.extract_command_topic('message')}, NULL)"
)


def distinct_lines(
    log_lines: DataFrame, partitioned_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate log lines.

    Duplicates match in every column, so the input's `partitioned_by` columns can be added to the key to avoid a shuffle.
    """
    return log_lines.dropDuplicates(list(dict.fromkeys([*partitioned_by, *LINE_KEY])))


def stream_index(log_lines: DataFrame) -> DataFrame:
    """Return each stream's line count, number of lines missing before its last one, and first and last line.

    Retaining messages requires a sort-based aggregation. The index is therefore materialized eagerly, using
    input splits that stay small regardless of the size of the log store.
    """
    stream_key = ["log_group", "log_stream"]
    per_block = aggregate_by(
        derive(log_lines, block=block_index("line_no")),
        [*stream_key, "block"],
        seen=collect_line_set("line_no"),
        highest="max(line_no)",
        first_line="min(struct(ts, line_no, message))",
        last_line="max(struct(ts, line_no, message))",
    )
    index = aggregate_by(
        per_block,
        stream_key,
        line_count=count_lines("seen"),
        missing_lines=f"max(highest) - {count_lines('seen')}",
        first_ts="min(first_line).ts",
        last_ts="max(last_line).ts",
        first_message="min(first_line).message",
        last_message="max(last_line).message",
    )
    with limit_split_size(log_lines.sparkSession):
        return materialize(index)


def find_used_topics(log_lines: DataFrame) -> DataFrame:
    """Find topics referenced by commands and classify them as managed (deleted by the cleanup step) or foreign."""
    commands = derive(
        log_lines.filter(lines.is_command("message")),
        topic=lines.extract_command_topic("message"),
    )
    topic_usage = aggregate_by(
        commands.filter("topic IS NOT NULL"),
        ["log_group", "topic"],
        streams="count(DISTINCT log_stream)",
        last_used_ts="max(ts)",
    )
    return derive(topic_usage, managed=topics.is_managed("topic")).selectExpr(
        "log_group",
        "topic",
        "managed",
        f"""CASE WHEN NOT managed THEN 'foreign'
                 WHEN endswith(topic, '{topics.DEPLETION_SUFFIX}') THEN 'depletion'
                 ELSE 'test' END AS kind""",
        "streams",
        "last_used_ts",
    )


def compute_daily_ingestion_stats(stored_lines: DataFrame) -> DataFrame:
    """Compute distinct line, stream, null message and late line counts, and max delay, per log group and UTC day."""
    per_stream = aggregate_by(
        derive(stored_lines, log_day=clock.utc_date("ts")),
        ["log_group", "log_day", "log_stream"],
        line_count="count(*)",
        null_messages="count_if(message IS NULL)",
        late_lines=f"count_if({clock.is_late('ts', 'ingested_at')})",
        max_delay_ms=f"max({clock.millis_between('ts', 'ingested_at')})",
    )
    return aggregate_by(
        per_stream,
        ["log_group", "log_day"],
        line_count="sum(line_count)",
        stream_count="count(*)",
        null_messages="sum(null_messages)",
        late_lines="sum(late_lines)",
        max_delay_ms="max(max_delay_ms)",
    )


def compute_latency_quantiles(log_lines: DataFrame) -> DataFrame:
    """Estimate quantiles of the average latencies in progress reports per log group, using mergeable sketches."""
    reports = (
        parse_progress_reports(log_lines)
        .select("log_group", *LINE_KEY, "latency_ms_avg")
        .distinct()
    )
    quantiles = f"percentile_approx(latency_ms_avg, array(0.5, 0.95, 0.99), {QUANTILE_ACCURACY})"
    return aggregate_by(
        reports,
        ["log_group"],
        n="count(*)",
        latency_q50=f"{quantiles}[0]",
        latency_q95=f"{quantiles}[1]",
        latency_q99=f"{quantiles}[2]",
        latency_max="max(latency_ms_avg)",
    )


def estimate_distinct_workers(log_lines: DataFrame) -> DataFrame:
    """Estimate distinct workers and topics per UTC month, plus an `all` row from the merged monthly HLL sketches."""
    sketches = aggregate_by(
        derive(log_lines, month=f"trunc({clock.utc_date('ts')}, 'month')"),
        ["month"],
        workers=f"hll_sketch_agg(log_stream, {_SKETCH_BITS})",
        topics=f"hll_sketch_agg({_TOPIC}, {_SKETCH_BITS})",
    )
    monthly = sketches.selectExpr(
        "date_format(month, 'yyyy-MM') AS period", "workers", "topics"
    )
    overall = sketches.selectExpr(
        "'all' AS period",
        "hll_union_agg(workers) AS workers",
        "hll_union_agg(topics) AS topics",
    )
    return monthly.unionByName(overall).selectExpr(
        "period",
        "hll_sketch_estimate(workers) AS workers",
        "hll_sketch_estimate(topics) AS topics",
    )
