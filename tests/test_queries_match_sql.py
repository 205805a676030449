"""Tests that every query with a SQL equivalent matches it on both the original and corrupted tables."""

import pytest

from loadsweep.queries import QUERIES, sql
from tests.damage import write_corrupted_copy
from tests.support import assert_matches_sql

SQL_QUERIES = [name for name in QUERIES if sql.has_sql(name)]

# Queries that parse strings, numbers or timestamps directly from the inputs; all others are downstream of these.
PARSING_QUERIES = [
    "spec_validation",
    "sweep_plan",
    "local_plan",
    "stack_names",
    "execution_details",
    "producer_stats",
    "consumer_stats",
    "skipped_streams",
    "sweep_resume",
    "load_test_facts",
    "throughput_timeline",
    "depletion_polls",
    "broker_load_per_test",
    "progress_broker_state",
    "exact_latency_percentiles",
    "tail_latency_sources",
    "latency_shifts",
    "burst_credit_drain",
    "sweep_resource_usage",
    "sweep_post_mortem",
    "stream_overdue_tests",
    "stream_load_and_latency",
    "stream_error_bursts",
    "error_incidents",
    "grace_period_tradeoff",
    "topic_cleanup",
    "worker_summary_records",
    "producer_file_metrics",
    "consumer_file_metrics",
    "results_union",
]


@pytest.fixture(scope="module")
def damaged_dir(data_dir, tmp_path_factory):
    return write_corrupted_copy(data_dir, tmp_path_factory.mktemp("damaged"))


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_query_matches_sql(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize("name", PARSING_QUERIES)
def test_query_matches_sql_on_corrupted_tables(spark, damaged_dir, name):
    assert_matches_sql(QUERIES[name](spark, damaged_dir), name, damaged_dir)
