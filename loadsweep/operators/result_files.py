"""Archived results: `FLAVOR-results.json` files that each hold a JSON array of processed tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loadsweep.frames import derive, with_columns_evaluated_once, aggregate_by
from loadsweep.functions import strict_json
from loadsweep.functions.numbers import format_fixed

FILE_SUFFIX = "-results.json"
ARCHIVE_KEY = ("campaign_id", "flavor")
ELEMENT_KEY = (*ARCHIVE_KEY, "element_no")

# Archives do not include a test plan. They came from a grid of nine loads, in steps of 8 MB/s, for each of
# 0, 1 and 2 consumer groups, so the settings are inferred from the test ID.
ASSUMED_STEP_MB = 8
_ASSUMED_GROUPS = "CASE WHEN test_id BETWEEN 10 AND 18 THEN 1 WHEN test_id BETWEEN 19 AND 27 THEN 2 ELSE 0 END"

_FIELD_READERS = {
    "test_id": strict_json.as_integer,
    "num_producers": strict_json.as_integer,
    "total_mb_per_sec": strict_json.as_number,
    "avg_latency_ms_p50": strict_json.as_number,
    "avg_latency_ms_p99": strict_json.as_number,
    "max_latency_ms": strict_json.as_number,
    "consumer_total_mb_per_sec": strict_json.as_number,
}
_REQUIRED_FIELDS = (
    "test_id",
    "total_mb_per_sec",
    "avg_latency_ms_p50",
    "avg_latency_ms_p99",
)
_SUMMARY_METRICS = {
    "throughput": "total_mb_per_sec",
    "p50_latency": "avg_latency_ms_p50",
    "p99_latency": "avg_latency_ms_p99",
}

HISTORY_COLUMNS = {
    "run_id": "bigint",
    "campaign_id": "bigint",
    "flavor": "string",
    "element_no": "int",
    "test_id": "bigint",
    "num_producers": "bigint",
    "total_mb_per_sec": "double",
    "avg_latency_ms_p50": "double",
    "avg_latency_ms_p99": "double",
    "max_latency_ms": "double",
    "consumer_total_mb_per_sec": "double",
}


def to_json_documents(results: DataFrame) -> DataFrame:
    """Serialize the tests of each `run_id` into `content`, a JSON array sorted by test ID with null fields omitted.

    Each document is held as a single value, which is also how every reader loads these files.
    """
    fields = ", ".join(
        [
            "test_id",
            *(name for name in results.columns if name not in ("run_id", "test_id")),
        ]
    )
    return aggregate_by(
        results,
        ["run_id"],
        content=f"to_json(sort_array(collect_list(struct({fields}))))",
    )


def _parse_elements(result_files: DataFrame) -> DataFrame:
    """Return one row per array element with its typed fields and any `problem`, plus one row per unreadable file."""
    files = with_columns_evaluated_once(
        result_files.filter(f"endswith(file_name, '{FILE_SUFFIX}')"),
        tests=f"try_cast({strict_json.parse('content')} AS array<variant>)",
    )
    elements = files.filter("tests IS NULL OR size(tests) > 0").selectExpr(
        "campaign_id",
        "file_name",
        "posexplode_outer(tests) AS (element_no, test)",
    )
    parsed = with_columns_evaluated_once(
        elements,
        **{
            name: reader(strict_json.field("test", name))
            for name, reader in _FIELD_READERS.items()
        },
    )
    required_field_checks = " ".join(
        f"WHEN {name} IS NULL THEN 'bad_{name}'" for name in _REQUIRED_FIELDS
    )
    return derive(
        parsed,
        flavor=f"left(file_name, length(file_name) - {len(FILE_SUFFIX)})",
        problem=f"CASE WHEN element_no IS NULL THEN 'unreadable_file' {required_field_checks} END",
    )


def load(result_files: DataFrame) -> DataFrame:
    """Return one typed row per archived test. Invalid elements and files are skipped without affecting the rest."""
    return (
        _parse_elements(result_files)
        .filter("problem IS NULL")
        .select(*ELEMENT_KEY, *_FIELD_READERS)
    )


def get_rejected_records(result_files: DataFrame) -> DataFrame:
    """Return the records `load` rejects: unreadable files, and elements labeled by first invalid required field."""
    return (
        _parse_elements(result_files)
        .filter("problem IS NOT NULL")
        .select("campaign_id", "file_name", "element_no", "problem")
    )


def summary(results: DataFrame, keys: Sequence[str] = ARCHIVE_KEY) -> DataFrame:
    """Compute the test count and the min, max and mean of throughput, p50 latency and p99 latency by `keys`."""
    return aggregate_by(
        results,
        keys,
        total_tests="count(*)",
        **{
            f"{agg}_{name}": f"{agg}({column})"
            for name, column in _SUMMARY_METRICS.items()
            for agg in ("min", "max", "avg")
        },
    )


def with_assumed_settings(results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the chart columns for results without a test plan, inferring settings from the test ID."""
    return results.selectExpr(
        *keys,
        "test_id",
        f"{_ASSUMED_GROUPS} AS consumer_groups",
        *_SUMMARY_METRICS.values(),
        f"IF(test_id > 0, total_mb_per_sec / (test_id * {ASSUMED_STEP_MB}D), 0) AS efficiency",
    )


def chart_points(archived_results: DataFrame) -> DataFrame:
    """Build latency and efficiency points for archived tests, numbered along each curve."""
    # Each curve comes from a single file that already fit in one task as one value, so the window is bounded.
    curve_window = "PARTITION BY campaign_id, flavor, consumer_groups ORDER BY total_mb_per_sec, element_no"
    points = derive(
        with_assumed_settings(archived_results, ELEMENT_KEY),
        point_no=f"row_number() OVER ({curve_window})",
    )
    return points.select(
        *ELEMENT_KEY,
        "test_id",
        "consumer_groups",
        "point_no",
        *_SUMMARY_METRICS.values(),
        "efficiency",
    )


def report_lines(results: DataFrame, keys: Sequence[str] = ELEMENT_KEY) -> DataFrame:
    """Format one report line per test, including consumer throughput only if that column is present."""
    throughput = f"{format_fixed('total_mb_per_sec', 2)}, ' MB/s'"
    if "consumer_total_mb_per_sec" in results.columns:
        throughput += f", ' (producers), ', {format_fixed('coalesce(consumer_total_mb_per_sec, 0)', 2)}, ' MB/s (consumers)'"
    return results.selectExpr(
        *keys,
        f"""concat('Test ', test_id, ': ', {throughput},
                   ', P50 latency: ', {format_fixed("avg_latency_ms_p50", 1)},
                   'ms, P99 latency: ', {format_fixed("avg_latency_ms_p99", 1)}, 'ms') AS report_line""",
    )


def to_history_schema(results: DataFrame, origin: str) -> DataFrame:
    """Align results of any origin to the history table schema, filling missing columns with nulls."""
    existing_cols = set(results.columns)
    columns = (
        name if name in existing_cols else f"cast(NULL AS {data_type}) AS {name}"
        for name, data_type in HISTORY_COLUMNS.items()
    )
    return results.selectExpr(f"'{origin}' AS origin", *columns)
