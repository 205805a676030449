"""Command-line interface. Run with `python -m loadsweep COMMAND` or through spark-submit."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from loadsweep.analysis import HISTORY_ORIGINS, Analysis
from loadsweep.jobs import archives, grid, local_runs, operations, sweeps
from loadsweep.operators.bursts import GAP_SECONDS
from loadsweep.operators.charts import ChartLayout
from loadsweep.operators.completion import GRACE_SECONDS
from loadsweep.operators.configurations import PARAMETERS
from loadsweep.operators.worker_files import REPORT_SELECTORS
from loadsweep.queries import QUERIES
from loadsweep.session import build_session
from loadsweep.sources.folder_changes import ShardingConfig
from loadsweep.sources.folders import read_spec_files
from loadsweep.sources.log_archive import LogArchive
from loadsweep.sources.output import OutputWriter
from loadsweep.sources.tables import Tables
from loadsweep.streaming.broker_windows import BrokerSkewAlerts, ClusterThroughput
from loadsweep.streaming.control_loop import (
    CompletedTests,
    DepletionWatch,
    SaturationAlerts,
)
from loadsweep.streaming.load_latency import LoadAndLatency
from loadsweep.streaming.log_ingest import LogIngest
from loadsweep.streaming.overdue import OverdueTests
from loadsweep.streaming.results_folder import ResultsFolder
from loadsweep.streaming.workers import (
    ErrorBursts,
    LocalResults,
    ProducerStats,
    ScrubCounters,
)

LIVE_TABLES = {
    "log-ingest": LogIngest,
    "scrub-counters": ScrubCounters,
    "error-bursts": ErrorBursts,
    "load-and-latency": LoadAndLatency,
    "cluster-throughput": ClusterThroughput,
    "broker-skew-alerts": BrokerSkewAlerts,
    "depletions": DepletionWatch,
    "completed-tests": CompletedTests,
    "overdue-tests": OverdueTests,
    "saturation-alerts": SaturationAlerts,
    "local-results": LocalResults,
    "producer-stats": ProducerStats,
}


def query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str | None = None
) -> None:
    """Run a predefined query, and write its result or show its first rows."""
    result = QUERIES[name](spark, data_dir)
    if output_dir:
        OutputWriter(output_dir).table(name, result)
    else:
        result.show(truncate=60)


def watch(
    tables: Tables,
    live_table: str,
    output_dir: str,
    results_dir: str | None = None,
    interval: float | None = None,
    files_per_batch: int | None = None,
    end_of_feed: bool = False,
    as_of: datetime | None = None,
    gap_seconds: int = GAP_SECONDS,
    grace_seconds: int = GRACE_SECONDS,
    shards: int = ShardingConfig.shards,
    shard_depth: int = ShardingConfig.depth,
) -> None:
    """Update a live table incrementally, resuming where it last stopped.

    The source is a table in --data. With --results instead, local-results monitors directories of log files.
    """
    analysis = Analysis(tables, as_of)
    table_dir = OutputWriter(output_dir).path(live_table)
    if results_dir and LIVE_TABLES[live_table] is not LocalResults:
        raise ValueError("only local-results can follow a results folder")
    if results_dir:
        table = ResultsFolder(
            analysis,
            f"{table_dir}-folder",
            results_dir,
            ShardingConfig(shards, shard_depth),
        )
    elif LIVE_TABLES[live_table] is ErrorBursts:
        table = ErrorBursts(analysis, table_dir, gap_seconds)
    elif LIVE_TABLES[live_table] is OverdueTests:
        table = OverdueTests(analysis, table_dir, grace_seconds)
    else:
        table = LIVE_TABLES[live_table](analysis, table_dir)
    table.catch_up(files_per_batch, end_of_feed).show(truncate=60)
    if interval:
        table.keep_up(interval, files_per_batch)


def list_queries() -> None:
    """List the predefined queries."""
    for name, function in QUERIES.items():
        print(f"{name:28} {_get_docstring_summary(function)}")


COMMANDS: dict[str, Callable[..., object]] = {
    "plan-sweeps": sweeps.plan_sweeps,
    "track-sweeps": sweeps.track_sweeps,
    "track-depletions": sweeps.track_depletions,
    "report-sweeps": sweeps.report_sweeps,
    "report-grid": grid.report_grid,
    "study-tests": sweeps.study_tests,
    "study-latency": sweeps.study_latency,
    "propose-sweeps": sweeps.propose_sweeps,
    "save-details": sweeps.save_details,
    "refresh-executions": sweeps.refresh_executions,
    "refresh-producers": sweeps.refresh_producers,
    "plan-local-runs": local_runs.plan_local_runs,
    "chart-local-runs": local_runs.chart_local_runs,
    "process-results": local_runs.process_results_folder,
    "report-suites": local_runs.report_suite_folders,
    "report-campaigns": archives.report_campaign_folders,
    "load-history": archives.load_history,
    "archive-logs": operations.archive_logs,
    "bundle-logs": operations.bundle_logs,
    "expire-logs": operations.expire_logs,
    "scrub-output": operations.scrub_output,
    "build-dashboards": operations.build_dashboards,
    "watch": watch,
    "query": query,
    "list-queries": list_queries,
}


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _parse_layout(text: str) -> ChartLayout:
    return ChartLayout(**json.loads(text))


_PARAMETER_LIST_OPTIONS = {"nargs": "+", "metavar": "PARAMETER"}

# Maps each command function parameter to its CLI flag and argparse options. Defaults come from the function signature.
_ARGUMENTS: dict[str, tuple[str, dict]] = {
    "name": (
        "name",
        {"choices": QUERIES, "metavar": "QUERY", "help": "see list-queries"},
    ),
    "live_table": ("live_table", {"choices": LIVE_TABLES}),
    "data_dir": ("--data", {"help": "folder of the input tables"}),
    "results_dir": (
        "--results",
        {"help": "folder of the files to read, subfolders included"},
    ),
    "output_dir": ("--output", {"help": "folder under which the results are written"}),
    "as_of": (
        "--as-of",
        {
            "type": _parse_timestamp,
            "help": "the time to take for the present, in ISO 8601",
        },
    ),
    "ignored": (
        "--ignore",
        {
            "nargs": "*",
            "choices": PARAMETERS,
            "metavar": "PARAMETER",
            "help": "do not group by these",
        },
    ),
    "also_by": (
        "--also-by",
        {
            **_PARAMETER_LIST_OPTIONS,
            "help": "extra spec keys and client settings to group by",
        },
    ),
    "ignored_parameters": (
        "--ignore",
        {**_PARAMETER_LIST_OPTIONS, "nargs": "*", "help": "do not group by these"},
    ),
    "row_parameters": (
        "--rows",
        {**_PARAMETER_LIST_OPTIONS, "help": "what chooses a chart's row"},
    ),
    "column_parameters": (
        "--columns",
        {**_PARAMETER_LIST_OPTIONS, "help": "what chooses a chart's column"},
    ),
    "color_parameters": (
        "--colors",
        {**_PARAMETER_LIST_OPTIONS, "help": "what chooses a line's colour"},
    ),
    "targets_mb": (
        "--targets-mb",
        {"nargs": "+", "type": int, "help": "loads to size clusters for"},
    ),
    "layout": (
        "--layout",
        {
            "type": _parse_layout,
            "help": 'chart keys as JSON: {"row_keys": ["num_groups"], ...}',
        },
    ),
    "before": (
        "--before",
        {"help": "SQL condition on workers' parameters, applied before aggregation"},
    ),
    "after": (
        "--after",
        {"help": "SQL condition on configurations, applied after aggregation"},
    ),
    "excluded": (
        "--exclude",
        {
            "type": json.loads,
            "action": "append",
            "help": "parameter set not to chart, as JSON",
        },
    ),
    "pick": (
        "--pick",
        {"choices": REPORT_SELECTORS, "help": "which of a producer's reports counts"},
    ),
    "containers": (
        "--containers",
        {"action": "store_true", "help": "read test-N-job-M.log files"},
    ),
    "baseline_mb": (
        "--baseline-mb",
        {"type": float, "help": "throughput expected of the smallest flavor"},
    ),
    "origins": ("--origins", {"nargs": "+", "choices": HISTORY_ORIGINS}),
    "marker_interval": (
        "--marker-interval",
        {"type": int, "help": "timeout lines per progress marker"},
    ),
    "chosen": (
        "--chosen",
        {"help": "SQL condition on the details of the executions to bundle"},
    ),
    "test_days": (
        "--test-days",
        {"type": int, "help": "how long log groups of stacks keep their lines"},
    ),
    "other_days": (
        "--other-days",
        {"type": int, "help": "how long all other log groups keep theirs"},
    ),
    "steps": ("--steps", {"type": int, "help": "throughputs per new spec"}),
    "pooled_by": (
        "--pooled-by",
        {"nargs": "+", "metavar": "COLUMN", "help": "columns of the test facts"},
    ),
    "max_age_seconds": (
        "--max-age",
        {"type": float, "metavar": "SECONDS", "help": "oldest broker sample to take"},
    ),
    "gap_seconds": (
        "--gap",
        {
            "type": int,
            "metavar": "SECONDS",
            "help": "longest pause within a burst of errors",
        },
    ),
    "grace_seconds": (
        "--grace",
        {
            "type": int,
            "metavar": "SECONDS",
            "help": "how long overdue-tests awaits records",
        },
    ),
    "grace_choices": (
        "--graces",
        {"nargs": "+", "type": int, "metavar": "SECONDS", "help": "waits to compare"},
    ),
    "shards": (
        "--shards",
        {"type": int, "help": "tasks that share each poll of --results"},
    ),
    "shard_depth": (
        "--shard-depth",
        {"type": int, "help": "level of --results whose entries are dealt out to them"},
    ),
    "interval": (
        "--interval",
        {
            "type": float,
            "metavar": "SECONDS",
            "help": "keep running, and poll this often",
        },
    ),
    "files_per_batch": ("--files-per-batch", {"type": int}),
    "end_of_feed": (
        "--end-of-feed",
        {
            "action": "store_true",
            "help": "also write windows and jobs that are still open",
        },
    ),
}


def _get_docstring_summary(function: Callable[..., object]) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _add_table_arguments(parser: argparse.ArgumentParser, command: str) -> None:
    source_group = parser.add_mutually_exclusive_group(required=command != "watch")
    source_group.add_argument(
        "--data", dest="data_dir", help="folder of the input tables"
    )
    if command.startswith("plan-"):
        source_group.add_argument(
            "--specs", dest="specs_dir", help="folder of JSON spec files"
        )
    parser.add_argument(
        "--executions",
        nargs="+",
        type=int,
        metavar="ID",
        help="look at these executions only",
    )
    if command != "watch":
        parser.add_argument(
            "--where",
            help="look only at the executions whose details meet this SQL condition",
        )
        parser.add_argument(
            "--archive",
            help="take the log lines from this archive, opening only the days needed",
        )


def _tables(spark: SparkSession, args: dict) -> Tables:
    """Pop the input options from `args` and use them to load the input tables."""
    execution_ids, condition, archive_dir = (
        args.pop(name, None) for name in ("executions", "where", "archive")
    )
    if "specs_dir" in args:
        return read_spec_files(spark, args.pop("specs_dir"))
    archive = LogArchive(spark, archive_dir) if archive_dir else None
    if archive and not archive.version:
        raise FileNotFoundError(f"there is no log archive in {archive_dir}")
    tables = Tables(spark, args.pop("data_dir", None), execution_ids, archive)
    return (
        Analysis(tables, args.get("as_of")).narrowed(condition).tables
        if condition
        else tables
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per `COMMANDS` entry and one argument per function parameter."""
    parser = argparse.ArgumentParser(
        prog="loadsweep", description="Plan, follow and analyse broker load tests."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(function),
            description=inspect.getdoc(function),
            argument_default=argparse.SUPPRESS,
        )
        for parameter in inspect.signature(function).parameters.values():
            if parameter.name == "tables":
                _add_table_arguments(subparser, name)
            elif parameter.name != "spark":
                flag, options = _ARGUMENTS[parameter.name]
                if flag.startswith("--"):
                    options = {
                        **options,
                        "dest": parameter.name,
                        "required": parameter.default is parameter.empty,
                    }
                subparser.add_argument(flag, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command specified in `argv`, which defaults to the command-line arguments."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    args = vars(build_parser().parse_args(argv))
    function = COMMANDS[args.pop("command")]
    parameters = inspect.signature(function).parameters
    if "spark" in parameters:
        args["spark"] = build_session()
    if "tables" in parameters:
        args["tables"] = _tables(build_session(), args)
    function(**args)
