"""Tests for local run logs, archived results and flavor comparisons. All files are synthetic."""

import json

import pytest

from loadsweep.operators import flavors, result_files, worker_files
from loadsweep.queries import archives
from tests.builders import (
    at,
    make_final_record,
    make_df,
    make_full_report,
    make_short_report,
    make_summary,
)
from tests.support import collect_tuples


def log_files(spark, contents, *extra_rows):
    return make_df(
        spark,
        "log_files",
        [*((1, name, at(0), text) for name, text in contents.items()), *extra_rows],
    )


def test_full_reports_take_precedence_over_short_reports(spark):
    contents = {
        "test-1-producer-0.log": "\r\n".join(
            [
                make_short_report(1),
                make_full_report(2) + ", 7ms 95th",
                make_summary(3),
                make_short_report(4),
            ]
        ),
        "test-1-producer-1.log": "\n".join(
            [make_short_report(1), make_short_report(2) + " 9 ms 50th", "done"]
        ),
        "test-1-producer-2.log": None,
        "test-1-producer-3.log.bak": make_summary(),
    }
    metrics_df = worker_files.parse_producer_metrics(log_files(spark, contents))
    assert collect_tuples(
        metrics_df,
        "producer_id",
        "pick",
        "line_no",
        "mb_per_sec",
        "latency_ms_p50",
        "latency_ms_p95",
    ) == [
        (0, "first", 2, 2, None, 7),
        (0, "last", 3, 3, 3, 10),
        (1, "first", 2, 2, None, None),
        (1, "last", 2, 2, None, None),
        (2, "first", None, None, None, None),
        (2, "last", None, None, None, None),
    ]


def test_consumer_metrics_preserve_fractional_rates_and_require_timings_on_one_line(
    spark,
):
    contents = {
        "test-1-consumer-0-0.log": "start.ms=1\nend.ms=2\n20000.5 records/sec (1.5 MB/sec)\nend.ms=30 start.ms=10",
        "test-1-consumer-0-1.log": "time, MB.sec\n10:00, 8.6",
    }
    metrics_df = worker_files.parse_consumer_metrics(log_files(spark, contents))
    assert collect_tuples(
        metrics_df, "consumer_id", "parsed", "records_per_sec", "duration_ms"
    ) == [
        (0, True, 20000.5, 20),
        (1, False, None, None),
    ]


def test_local_results_use_latest_file_versions_and_require_parsed_producer(spark):
    contents = {
        "test-1-producer-0.log": make_summary(1.0),
        "test-1-producer-1.log": make_short_report(2.0),
        "test-1-producer-2.log": "",
        "test-1-producer-3.log": make_summary(9.0),
        "test-1-consumer-0-0.log": "10 records/sec (3.0 MB/sec)",
        "test-1-consumer-0-1.log": "start.ms=1 end.ms=2",
        "test-2-consumer-0-0.log": "10 records/sec (3.0 MB/sec)",
    }
    files_df = log_files(
        spark,
        contents,
        (1, "test-1-producer-3.log", at(1), None),
        (1, "test-1-producer-0.log", at(-1), make_summary(7.0)),
    )
    columns = [
        "test_id",
        "total_mb_per_sec",
        "avg_latency_ms_p99",
        "producer_success_rate",
        "consumer_avg_mb_per_sec",
    ]
    assert collect_tuples(worker_files.local_results(files_df), *columns) == [
        (1, 3, 20, 0.5, 1.5)
    ]
    with pytest.raises(ValueError, match="middle"):
        worker_files.local_results(files_df, pick="middle")


def test_job_log_results_use_last_complete_producer_record(spark):
    contents = {
        "test-1-job-0.log": "\n".join(
            [
                make_final_record(1.0),
                make_final_record(2.0),
                make_final_record(4.0)[:-1],
                " " + make_final_record(8.0),
            ]
        ),
        "test-1-job-1.log": "\n".join(
            [
                make_final_record(16.0),
                make_final_record(test_summary=make_full_report()),
            ]
        ),
        "test-1-job-2.log": '{"type": "consumer"}',
        "test-1-job-3.log": make_final_record(
            test_summary=f"{make_full_report()}, 3 ms 50th " * 3000
        ),
    }
    results_df = worker_files.job_log_results(log_files(spark, contents))
    assert collect_tuples(results_df, "num_producers", "total_mb_per_sec") == [(1, 2)]


def make_result(mb_per_sec, **overrides):
    return {
        "test_id": 1,
        "total_mb_per_sec": mb_per_sec,
        "avg_latency_ms_p50": 5.25,
        "avg_latency_ms_p99": 5.35,
        **overrides,
    }


def test_rejects_invalid_elements_and_unreadable_files(spark):
    elements = [
        make_result(1),
        None,
        make_result("2"),
        make_result(3, test_id=1.0),
        make_result(4, num_producers="6", max_latency_ms=9),
        [make_result(5)],
    ]
    contents = {
        "a": json.dumps(elements),
        "cut": json.dumps(elements)[:-1],
        "wrapped": '{"tests": []}',
        "none": None,
        "empty": "[]",
    }
    files_df = make_df(
        spark,
        "result_files",
        [(1, f"{name}-results.json", text) for name, text in contents.items()],
    )
    valid_df = result_files.load(files_df)
    assert collect_tuples(
        valid_df, "element_no", "total_mb_per_sec", "num_producers", "max_latency_ms"
    ) == [
        (0, 1, None, None),
        (4, 4, None, 9),
    ]
    assert collect_tuples(
        result_files.get_rejected_records(files_df), "element_no", "problem"
    ) == [
        *[(None, "unreadable_file")] * 3,
        (1, "bad_test_id"),
        (2, "bad_total_mb_per_sec"),
        (3, "bad_test_id"),
        (5, "bad_test_id"),
    ]
    first_line = "Test 1: 1.00 MB/s (producers), 0.00 MB/s (consumers), P50 latency: 5.2ms, P99 latency: 5.3ms"
    assert collect_tuples(result_files.report_lines(valid_df), "report_line")[0] == (
        first_line,
    )


@pytest.fixture(scope="module")
def comparison(spark):
    throughputs = {
        (1, "small"): 40,
        (1, "large"): 100,
        (1, "xlarge"): 100,
        (1, "Medium"): 500,
        (2, "small"): 0,
        (2, "medium"): 0,
    }
    files = [
        (campaign_id, f"{flavor}-results.json", json.dumps([make_result(mb_per_sec)]))
        for (campaign_id, flavor), mb_per_sec in throughputs.items()
    ]
    return flavors.compare_campaigns(
        result_files.load(make_df(spark, "result_files", files))
    )


def test_flavors_are_compared_with_next_smaller_available_flavor(comparison):
    assert collect_tuples(flavors.scaling_insights(comparison), "description") == [
        ("large is 2.50x faster than small",),
        ("xlarge is 1.00x faster than large",),
    ]
    assert collect_tuples(
        flavors.build_recommendations(comparison), "campaign_id", "best_flavor"
    ) == [(1, "large"), (2, "small")]


def test_summary_documents_nest_analysis_insights_and_recommendations(comparison):
    first, second = (
        json.loads(text)
        for text in flavors.build_summary_documents(comparison)
        .orderBy("campaign_id")
        .toJSON()
        .collect()
    )
    assert first["flavor_analysis"]["large"]["config"] == {
        "producers": 12,
        "partitions": 48,
        "replication": 3,
    }
    assert first["scaling_insights"]["small_to_large"]["scaling_factor"] == 2.5
    assert (
        first["recommendations"]["latency_characteristics"]["p50_range"]
        == "5.2 - 5.2 ms"
    )
    assert second["scaling_insights"] == {}


def test_parsed_summary_documents_match_comparison(spark, data_dir):
    parsed_rows = [
        (campaign_id, flavor, analysis["total_tests"], analysis["max_throughput"])
        for campaign_id, document in archives.flavor_summary_documents(
            spark, data_dir
        ).collect()
        for flavor, analysis in json.loads(document)["flavor_analysis"].items()
    ]
    comparison_df = archives.flavor_comparison(spark, data_dir)
    assert sorted(parsed_rows) == collect_tuples(
        comparison_df, "campaign_id", "flavor", "total_tests", "max_throughput"
    )


def test_formats_one_report_line_per_flavor(comparison):
    lines_df = flavors.format_report_lines(comparison).filter(
        "campaign_id = 1 AND flavor = 'small'"
    )
    assert collect_tuples(lines_df, "report_line") == [
        (
            "SMALL cluster: max 40.0 MB/s, avg 40.0 MB/s, P50 latency 5.2 ms, tests completed: 1",
        )
    ]
