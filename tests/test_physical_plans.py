"""Tests for the physical plan properties that the queries need in order to scale."""

import re

import pytest

from loadsweep.analysis import Analysis
from loadsweep.frames import skew_join, aggregate_by
from loadsweep.jobs.operations import archive_log_lines
from loadsweep.operators import post_mortem
from loadsweep.queries import QUERIES, live
from loadsweep.session import TUNING_DEFAULTS, apply_tuning_defaults
from loadsweep.sources.tables import Tables
from loadsweep.streaming.log_ingest import LogIngest
from tests.builders import at, make_df, make_log_line, generate_log_lines
from tests.support import collect_tuples, collect_task_metrics

# Live tables and these queries have to write files before they can be read, so they cannot be planned without running.
WRITE_QUERIES = {
    "suite_results_export",
    "sweep_post_mortem",
    "log_retention",
    "follow_up_sweeps",
}
BATCH_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__ != live.__name__ and name not in WRITE_QUERIES
]
FORBIDDEN_OPERATORS = (
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow"
)


@pytest.fixture
def session(spark):
    """Return a session with isolated config and auto-broadcast joins disabled to simulate large tables."""
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return isolated_session


def get_physical_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_queries_avoid_python_udfs_use_equi_joins_and_scan_logs_at_most_once(
    session, tiny_data_dir, monkeypatch, capsys, name
):
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plans = []

    def fake_checkpoint(df):
        plans.append(get_physical_plan(df, capsys))
        typed_nulls = (
            f"cast(NULL AS {dtype}) AS {column}" for column, dtype in df.dtypes
        )
        return original_checkpoint(session.range(0).selectExpr(*typed_nulls))

    df_class = type(session.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(df_class, "checkpoint", fake_checkpoint)
    result_df = QUERIES[name](session, tiny_data_dir)
    combined_plan = "\n".join([*plans, get_physical_plan(result_df, capsys)])
    assert not re.search(FORBIDDEN_OPERATORS, combined_plan)
    assert combined_plan.count("log_lines.parquet") <= 1

    # Nested column pruning through multiple generators can produce a plan that references missing columns.
    session.conf.set("spark.sql.planChangeValidation", "true")
    for columns in (result_df.columns, [], result_df.columns[-1:]):
        assert get_physical_plan(result_df.select(columns), capsys)


def test_broker_scan_uses_predicate_pushdown_and_column_pruning(
    session, tiny_data_dir, capsys
):
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(
        QUERIES["broker_skew_episodes"](session, tiny_data_dir), capsys
    )
    assert re.search(r"PushedFilters: .*EqualTo\(metric,BytesInPerSec\)", plan)
    assert "ingested_at" not in plan


def test_execution_filter_is_pushed_down_to_log_scan(session, tiny_data_dir, capsys):
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    all_producers_df = Analysis.of(session, tiny_data_dir).producers
    execution_id = all_producers_df.first().execution_id
    producers_df = Analysis(
        Tables(session, tiny_data_dir, execution_ids=[execution_id])
    ).producers
    assert re.search(
        r"PushedFilters: .*EqualTo\(log_group,.*LessThan\(ts,",
        get_physical_plan(producers_df, capsys),
    )
    columns = ["execution_id", "log_stream", "sent_mb_sec"]
    assert collect_tuples(producers_df, *columns) == collect_tuples(
        all_producers_df.where(f"execution_id = {execution_id}"), *columns
    )
    assert Analysis(
        Tables(session, tiny_data_dir, execution_ids=[-1])
    ).producers.isEmpty()


def test_execution_filter_semi_joins_streams_before_parsing(
    session, tiny_data_dir, capsys
):
    all_tests_df = Analysis.of(session, tiny_data_dir).measured_tests
    execution_id = all_tests_df.where("state = 'complete'").first().execution_id
    tests_df = Analysis(
        Tables(session, tiny_data_dir, execution_ids=[execution_id])
    ).measured_tests
    assert re.search(
        r"(?s)parseJson.*BroadcastHashJoin \[log_stream[^\n]*LeftSemi",
        get_physical_plan(tests_df, capsys),
    )
    columns = ["job_id", "state", "sent_ratio"]
    assert collect_tuples(tests_df, *columns) == collect_tuples(
        all_tests_df.where(f"execution_id = {execution_id}"), *columns
    )


def test_ingest_lookup_prunes_partitions_and_pushes_down_time_range(
    session, tmp_path, capsys
):
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    table = LogIngest(Analysis(Tables(session)), str(tmp_path))
    batch_df = make_df(session, "log_lines", [make_log_line("s", 1, "x")])
    table.apply(batch_df, "first")
    pushdown_pattern = r"\(1 paths\)\S*log_day=2025-03-01.*PushedFilters: .*GreaterThanOrEqual\(ts,.*LessThan\(ts,"
    assert re.search(
        pushdown_pattern, get_physical_plan(table.lines_around(batch_df), capsys)
    )


def test_log_bundles_shuffle_only_matching_lines(session, tmp_path):
    archive = archive_log_lines(
        Tables(session, log_lines=generate_log_lines(session, 10_000)),
        str(tmp_path / "archive"),
    )
    schema = (
        "execution_id bigint, log_group string, start_ts timestamp, end_ts timestamp"
    )
    details_df = make_df(session, schema, [(1, "logs", at(100), at(199))])
    rows = []
    task_metrics = collect_task_metrics(
        session,
        tmp_path / "events",
        lambda: rows.extend(
            post_mortem.build_log_bundles(archive, details_df).collect()
        ),
    )
    assert sorted(row.message for row in rows) == [f"line {n}" for n in range(100, 200)]
    assert task_metrics["rows_shuffled"] < 200


def test_summary_documents_scan_result_files_once(session, tiny_data_dir, capsys):
    assert (
        get_physical_plan(
            QUERIES["flavor_summary_documents"](session, tiny_data_dir), capsys
        ).count("FileScan")
        == 1
    )


def test_chart_facet_rankings_share_one_sort(session, tiny_data_dir, capsys):
    assert (
        get_physical_plan(
            QUERIES["chart_facets"](session, tiny_data_dir), capsys
        ).count("Exchange")
        <= 8
    )


def test_spec_is_parsed_only_once(session, tiny_data_dir, capsys):
    assert (
        get_physical_plan(
            QUERIES["plan_workers"](session, tiny_data_dir), capsys
        ).count("parseJson")
        == 1
    )


@pytest.mark.parametrize("name", ["top_configurations", "execution_log_head"])
def test_top_n_queries_apply_window_group_limit_before_shuffle(
    session, tiny_data_dir, capsys, name
):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(QUERIES[name](session, tiny_data_dir), capsys),
    )


def test_skew_join_splits_hot_key_when_joined_to_its_aggregate(session, capsys):
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    skewed_df = session.range(200000, numPartitions=8).selectExpr(
        "IF(id % 3 > 0, -1, id % 1000) AS key", "id"
    )
    joined_df = skew_join(
        skewed_df, aggregate_by(skewed_df, ["key"], first_id="min(id)"), ["key"]
    ).where("id <= first_id")
    assert len(joined_df.collect()) == 1001
    assert "skew=true" in get_physical_plan(joined_df, capsys)


def test_tuning_defaults_do_not_override_explicit_settings(session):
    explicit_key, *_, unset_key = TUNING_DEFAULTS
    session.conf.set(explicit_key, "false")
    apply_tuning_defaults(session)
    assert (session.conf.get(explicit_key), session.conf.get(unset_key)) == (
        "false",
        TUNING_DEFAULTS[unset_key],
    )
