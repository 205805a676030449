"""Tests for job results, stop conditions, sweep progress and analysis of finished load tests."""

import pytest

from loadsweep.operators import control_loop, facts, job_results
from tests.builders import (
    BELOW_99_PERCENT,
    PARAMETERS,
    make_analysis,
    at,
    attempt,
    make_final_record,
    make_execution,
    make_full_report,
    job,
    make_log_line,
    make_spec,
    make_summary,
)
from tests.support import collect_tuples


def test_totals_require_readable_summaries_from_all_first_attempts(spark):
    jobs = [job(n, num_producers=2) for n in range(1, 7)] + [
        job(7, command="deplete-credits")
    ]
    attempts = [attempt(n, idx) for n in range(1, 8) for idx in range(3)] + [
        attempt(2, 1, attempt=1, log_stream="retry")
    ]
    lines = [
        make_log_line(f"s{n}-0", 1, make_final_record(6.0, error_count="2"))
        for n in (1, 1, 2, 2, 3, 4, 5, 7)
    ] + [
        make_log_line("s1-1", 1, make_final_record(4.0, error_count="3")),
        make_log_line("retry", 1, make_final_record()),
        make_log_line("s2-2", 1, make_final_record()),
        make_log_line("s3-1", 1, make_final_record(error_count="n/a")),
        make_log_line("s4-1", 1, make_final_record(test_summary="crashed")),
        make_log_line("s5-1", 1, make_final_record()[:-1]),
    ]
    measured = make_analysis(
        spark, test_jobs=jobs, job_attempts=attempts, log_lines=lines
    ).measured_tests
    assert collect_tuples(
        measured, "job_id", "summaries", "state", "error_count_sum", "sent_ratio"
    ) == [
        (1, 2, "complete", 5, 1),
        (2, 1, "incomplete", None, None),
        (3, 2, "unreadable", None, None),
        (4, 2, "unreadable", None, None),
        (5, 1, "incomplete", None, None),
        (6, 0, "incomplete", None, None),
    ]
    assert collect_tuples(
        job_results.classify_saturation_or_straggler(measured), "*"
    ) == [(1, 1, 0.8, "straggler")]


def test_timeline_weights_latency_by_record_count(spark):
    lines = [
        make_log_line("s1-0", 1, make_full_report(2.0, records=100, avg=10)),
        make_log_line("s1-0", 1, make_full_report(2.0, records=100, avg=10)),
        make_log_line("s1-0", 2, make_full_report(4.0, records=100, avg=20)),
        make_log_line("s1-1", 1, make_full_report(5.0, records=200, avg=1)),
        make_log_line("s1-1", 2, make_summary()),
        make_log_line("s1-1", 3, make_full_report(0.0, records=0), seconds=60),
    ]
    tables = make_analysis(
        spark,
        test_jobs=[job(1, num_producers=2)],
        job_attempts=[attempt(1, 0), attempt(1, 1)],
        log_lines=lines,
    ).tables
    timeline = job_results.throughput_timeline(
        tables["test_jobs"], tables["job_attempts"], tables["log_lines"]
    )
    assert collect_tuples(
        timeline,
        "minute_ts",
        "producers_reporting",
        "records_sent",
        "mb_per_sec",
        "latency_ms_avg",
    ) == [
        (at(0), 2, 400, 8, 8),
        (at(60), 1, 0, 0, None),
    ]


def make_sweep(spark, sent_ratios):
    """Build a two-series sweep with loads 10, 30 and 20, and one job per (ordinal, sent ratio) pair."""
    loads = [10, 30, 20]
    parameters = {
        **PARAMETERS,
        "cluster_throughput_mb_per_sec": loads,
        "num_producers": [1, 1],
    }
    tests = [
        (n, ordinal, loads[ordinal % 3], ratio)
        for n, (ordinal, ratio) in enumerate(sent_ratios)
    ]
    return make_analysis(
        spark,
        executions=[
            make_execution(
                input=make_spec(parameters, skip_remaining_throughput=BELOW_99_PERCENT)
            )
        ],
        test_jobs=[
            job(
                n,
                (ordinal % 3, ordinal // 3),
                requested_mb_per_sec=load,
                created_at=at(n),
            )
            for n, ordinal, load, _ in tests
        ],
        job_attempts=[attempt(n) for n, *_ in tests],
        log_lines=[
            make_log_line(f"s{n}-0", 1, make_final_record(load * ratio))
            for n, _, load, ratio in tests
            if ratio
        ],
    )


@pytest.mark.parametrize(
    ("sent_shares", "states", "resume"),
    [
        ([], "pppppp", (False, 0, 0, 0, 6, 360)),
        ([(0, 0.5), (1, 1), (3, 1), (5, 1)], "essepe", (False, 4, 2, 2, 2, 120)),
        (
            [(0, 1), (1, 1), (2, 1), (3, 1), (4, 0.5)],
            "eeeees",
            (True, None, 5, 1, 0, 0),
        ),
        ([(0, 0.5), (0, None), (3, 0.5)], "eppess", (False, 0, 0, 0, 6, 360)),
    ],
    ids=[
        "not started",
        "gap after a skip",
        "finished by a skip",
        "rerun without result",
    ],
)
def test_progress_and_resume_point(spark, sent_shares, states, resume):
    progress = make_sweep(spark, sent_shares).progress
    assert (
        "".join(state[0] for _, state in collect_tuples(progress, "ordinal", "state"))
        == states
    )
    assert collect_tuples(
        control_loop.resume_points(progress).drop("execution_id", "next_test_index"),
        "*",
    ) == [resume]


def test_sustainable_throughput_ignores_recovery_after_saturation(spark):
    analysis = make_sweep(spark, [(0, 1), (1, 0.5), (2, 1), (3, 0.5)])
    analysis.keep("facts")
    limits = facts.sustainable_throughput(analysis.facts)
    assert collect_tuples(
        limits,
        "series_no",
        "tests",
        "peak_sent_mb",
        "first_saturated_mb",
        "sustainable_mb",
    ) == [
        (0, 3, 20, 30, 10),
        (1, 1, 5, 10, None),
    ]
    assert collect_tuples(facts.compare_with_previous_runs(analysis.facts), "*") == [
        (3, 0, 1, 0.5, True)
    ]


def test_stop_conditions_support_nesting_beyond_json_parser_limit(spark):
    def make_nested_spec(depth, innermost):
        condition = '{"less-than": [' * depth + innermost + ", 0.5]}" * depth
        return make_spec(skip_remaining_throughput="here", note='"[{').replace(
            '"here"', condition
        )

    specs = [
        make_nested_spec(600, "1"),
        make_nested_spec(601, "1"),
        make_nested_spec(1500, "1"),
        make_nested_spec(600, '"x"'),
        make_nested_spec(600, "1 1"),
    ]
    ids = range(len(specs))
    analysis = make_analysis(
        spark,
        executions=[make_execution(n, input=specs[n]) for n in ids],
        test_jobs=[job(n, execution_id=n) for n in ids],
        job_attempts=[attempt(n) for n in ids],
        log_lines=[make_log_line(f"s{n}-0", 1, make_final_record()) for n in ids],
    )
    decisions = dict(
        collect_tuples(
            control_loop.get_skip_decisions(analysis.decided_tests),
            "job_id",
            "decision",
        )
    )
    assert decisions == {
        0: "skip",
        1: "continue",
        2: "skip",
        3: "invalid",
        4: "continue",
    }
    assert collect_tuples(
        analysis.specs.filter("problem IS NOT NULL"), "execution_id", "problem"
    ) == [(4, "bad_json")]
    assert analysis.plan.count() == 8
