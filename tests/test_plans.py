"""Tests for spec validation, plan expansion and cluster capacity planning."""

from itertools import product

from loadsweep.functions import stacks, topics
from loadsweep.operators import worker_files
from loadsweep.plans import capacity, clients, local, specs, sweep
from tests.builders import (
    PARAMETERS,
    make_analysis,
    at,
    make_execution,
    make_df,
    make_spec,
    make_spec_with_overrides,
    make_summary,
)
from tests.support import assert_same_rows, collect_tuples


def make_sweep_analysis(spark, *spec_jsons):
    return make_analysis(
        spark,
        executions=[
            make_execution(n, input=spec_json) for n, spec_json in enumerate(spec_jsons)
        ],
    )


def make_local_analysis(spark, *spec_jsons, **host_columns):
    return make_analysis(
        spark,
        local_runs=[
            {"run_id": n, "spec": spec_json, **host_columns}
            for n, spec_json in enumerate(spec_jsons)
        ],
    )


def test_validation_reports_first_problem_per_spec(spark):
    cases = [
        (make_spec(), None),
        (
            make_spec_with_overrides(
                extra=["a", None], cluster_throughput_mb_per_sec=[-1, 0.5]
            ),
            None,
        ),
        (None, "bad_json"),
        (make_spec() + make_spec(), "bad_json"),
        ("null", "missing_key"),
        (make_spec({"num_producers": 3}), "missing_key"),
        (make_spec().replace("duration_sec", "Duration_sec"), "missing_key"),
        (make_spec_with_overrides(extra=[], num_producers=[0]), "bad_list"),
        (make_spec_with_overrides(duration_sec="[60]"), "bad_list"),
        (make_spec_with_overrides(num_partitions=None), "bad_list"),
        (make_spec_with_overrides(num_producers=[2, 0]), "bad_option"),
        (make_spec_with_overrides(num_producers=[2.0]), "bad_option"),
        (make_spec_with_overrides(duration_sec=[2**31]), "bad_option"),
        (make_spec_with_overrides(cluster_throughput_mb_per_sec=["10"]), "bad_option"),
        (make_spec_with_overrides(consumer_groups=[{"size": 1}]), "bad_option"),
        (
            make_spec_with_overrides(client_props=[{"producer": "", "consumer": 1}]),
            "bad_option",
        ),
    ]
    report = specs.build_validation_report(
        make_sweep_analysis(spark, *(spec_json for spec_json, _ in cases)).specs
    )
    assert collect_tuples(report, "execution_id", "problem") == [
        (n, problem) for n, (_, problem) in enumerate(cases)
    ]
    assert collect_tuples(
        report.filter("plan_size IS NOT NULL"), "plan_size", "depletion_required"
    ) == [(2, False), (4, False)]


def test_first_key_varies_fastest_and_keys_after_throughput_define_series(spark):
    parameters = {"replication_factor": None, **PARAMETERS, "a.b c": ["x", "y"]}
    parameters.update(replication_factor=[1, 2, 3])
    plan = make_sweep_analysis(spark, make_spec(parameters)).plan
    expected = [
        (n, series, load, factor)
        for n, (series, load, factor) in enumerate(product([0, 1], [10, 20], [1, 2, 3]))
    ]
    assert (
        collect_tuples(
            plan, "ordinal", "series_no", "requested_mb_per_sec", "replication_factor"
        )
        == expected
    )


def test_duplicate_key_keeps_first_position_and_last_value(spark):
    spec_json = make_spec().replace(
        '"parameters": {',
        '"parameters": {"duration_sec": [1], "num_producers": "overridden",',
    )
    plan = make_sweep_analysis(spark, spec_json).plan
    assert collect_tuples(plan, "test_index", "duration_sec") == [
        ([0] * 8, 60),
        ([0, 0, 1, 0, 0, 0, 0, 0], 60),
    ]


def test_index_lookup_matches_expanded_plan(spark):
    analysis = make_sweep_analysis(
        spark, make_spec_with_overrides(num_producers=[1, 2, 3], duration_sec=[5, 6])
    )
    invalid_indexes_df = make_df(
        spark,
        "execution_id bigint, test_index array<int>",
        [(0, index) for index in ([], [0] * 7, [0] * 9, [2] + [0] * 7, [None] * 8)],
    )
    actual_df = sweep.lookup_plan_columns(
        analysis.plan.select("execution_id", "test_index").union(invalid_indexes_df),
        analysis.specs,
    )
    assert_same_rows(
        actual_df.select(*sweep.PLAN_COLUMNS), analysis.plan.select(*sweep.PLAN_COLUMNS)
    )


def test_load_is_split_across_producers_and_unthrottled_when_not_positive(spark):
    spec_json = make_spec_with_overrides(
        cluster_throughput_mb_per_sec=[16, 0],
        num_producers=[6],
        consumer_groups=[{"num_groups": 2, "size": 6}],
        duration_sec=[300],
    )
    assert collect_tuples(
        sweep.load_params(make_sweep_analysis(spark, spec_json).plan).drop(
            "execution_id"
        ),
        "*",
    ) == [
        (0, 2796202, 2796202, 2730, 819199, 819199, 18),
        (1, -1, -1, 1, 2147483647, 2147483647, 18),
    ]


def test_workers_are_ordered_producers_first_then_by_consumer_group(spark):
    groups = [{"num_groups": 2, "size": 2}, {"num_groups": 3, "size": 0}]
    plan = make_sweep_analysis(
        spark,
        make_spec_with_overrides(
            cluster_throughput_mb_per_sec=[1], num_producers=[1], consumer_groups=groups
        ),
    ).plan
    assert collect_tuples(sweep.workers(plan), "ordinal", "idx", "consumer_group") == [
        (0, 0, None),
        (0, 1, 0),
        (0, 2, 0),
        (0, 3, 1),
        (0, 4, 1),
        (1, 0, None),
    ]


def test_topic_names_decode_to_their_option_positions(spark):
    plan = make_sweep_analysis(
        spark,
        make_spec({"_num_producers": [1, 2, 3], **PARAMETERS, "num_producers": [1, 2]}),
    ).plan
    topics_df = sweep.topic_names(plan).join(plan, list(sweep.PLAN_KEY))
    positions_expr = topics.decode_positions("topic_name", list(PARAMETERS))
    matched_df = topics_df.filter(
        f"{positions_expr} = slice(test_index, 2, 8) AND {topics.is_managed('topic_name')}"
    )
    assert matched_df.count() == 12


def test_client_security_is_case_sensitive(spark):
    options = [
        {"producer": "a=SSL b=SASL_SSL", "consumer": " x=1  p=SSL ssl.y=2 x=1"},
        {"producer": "ssl", "consumer": "p=SSL"},
    ]
    assert collect_tuples(
        clients.get_security_settings(
            make_sweep_analysis(
                spark, make_spec_with_overrides(client_props=options)
            ).specs
        ).drop("execution_id"),
        "*",
    ) == [
        (0, "SASL_SSL", "SSL", "x=1 ssl.y=2 x=1"),
        (1, "PLAINTEXT", "SSL", ""),
    ]


CONSUMER_GROUPS = [{"num_groups": 0, "size": 1}, {"num_groups": 2, "size": 1}]


def test_local_plans_use_defaults_and_keep_throughput_outermost(spark):
    spec_json = make_spec(
        {
            "consumer_groups": CONSUMER_GROUPS,
            "extra": [],
            "duration_sec": [5, 9],
            "cluster_throughput_mb_per_sec": [8, 4],
        }
    )
    plan = make_local_analysis(spark, spec_json).local_plan
    assert collect_tuples(plan, "test_id", "requested_mb_per_sec", "num_groups") == [
        (1, 8, 0),
        (2, 8, 2),
        (3, 4, 0),
        (4, 4, 2),
    ]
    fixed_options = set(
        collect_tuples(
            plan, "num_producers", "duration_sec", "consumer_props", "buffer_memory"
        )
    )
    assert fixed_options == {(6, 5, "", 2147483648)}


def test_defaults_apply_only_to_missing_keys(spark):
    spec_jsons = [
        make_spec({"consumer_groups": CONSUMER_GROUPS}),
        make_spec_with_overrides(num_producers=None),
        make_spec_with_overrides(client_props=[{"producer": None}]),
        make_spec_with_overrides(client_props=["x"]),
        make_spec_with_overrides(client_props=[{}]),
    ]
    rejected_df = local.rejected_specs(
        make_local_analysis(spark, *spec_jsons).local_specs
    )
    assert collect_tuples(rejected_df, "*") == [
        (0, "missing_key"),
        (1, "bad_list"),
        (2, "bad_option"),
        (3, "bad_option"),
    ]


def test_local_load_params_are_floored_including_negative_values(spark):
    plan = make_local_analysis(
        spark,
        make_spec_with_overrides(
            cluster_throughput_mb_per_sec=[12.5, -1],
            record_size_byte=[1000],
            num_producers=[7],
        ),
    ).local_plan
    columns = [
        "test_id",
        "records_per_sec",
        "consumer_messages",
        "num_jobs",
        "topic_name",
    ]
    assert collect_tuples(local.load_params(plan), *columns) == [
        (1, 13107, 112345, 13, "perf-test-1-throughput-12.5-consumers-1"),
        (2, -1049, -8992, 13, "perf-test-2-throughput--1-consumers-1"),
    ]


def test_files_are_reconciled_with_the_planned_workers(spark):
    no_consumers = [{"num_groups": 0, "size": 1}]
    spec_json = make_spec_with_overrides(
        cluster_throughput_mb_per_sec=[16],
        num_producers=[3],
        consumer_groups=no_consumers,
    )
    analysis = make_local_analysis(spark, spec_json, spec_json)
    files = [
        (0, "test-1-producer-0.log", at(0), "still starting"),
        (0, "test-1-producer-0.log", at(1), make_summary()),
        (0, "test-1-producer-1.log", at(0), "crashed"),
        (0, "test-2-producer-0.log", at(0), make_summary()),
        (0, "notes.txt", at(0), ""),
        (1, "test-1-job-0.log", at(0), ""),
    ]
    planned_workers = local.expand_workers(analysis.local_plan)
    problems = worker_files.reconcile(
        planned_workers,
        analysis.tables["local_runs"],
        make_df(spark, "log_files", files),
    )
    assert collect_tuples(problems, "run_id", "file_name", "problem") == [
        (0, "test-1-producer-1.log", "unparsed"),
        (0, "test-1-producer-2.log", "missing"),
        (0, "test-2-producer-0.log", "unexpected"),
    ]


def test_rejects_grid_whose_size_overflows(spark):
    analysis = make_sweep_analysis(
        spark,
        make_spec(),
        make_spec_with_overrides(**{f"switch_{n}": [0, 1] for n in range(63)}),
        "[",
    )
    assert collect_tuples(
        specs.rejected_specs(analysis.specs, "execution_id"), "*"
    ) == [(1, "too_many_tests"), (2, "bad_json")]


def make_request(request_id, **overrides):
    defaults = {
        "name_prefix": "trial--",
        "instance_type": "m5.2xlarge",
        "brokers_per_zone": 4,
        "volume_gb": 800,
        "broker_version": "3.6.0",
    }
    return {"request_id": request_id, **defaults, **overrides}


def test_stack_names_decode_to_the_requested_properties(spark):
    requests = [
        make_request(1, private_subnets=2),
        make_request(2, bootstrap_brokers="b-1.invalid"),
        make_request(3, volume_gb=None),
    ]
    stack_names_df = capacity.stack_names(make_df(spark, "cluster_requests", requests))
    assert collect_tuples(stack_names_df, "*") == [
        (1, 12, "trial--12-m52xlarge-800-f-360"),
        (2, None, "trial--"),
        (3, 12, None),
    ]
    decoded_df = stack_names_df.filter("request_id = 1").selectExpr(
        *stacks.cluster_properties("stack_name").values()
    )
    assert decoded_df.first() == ("trial", 12, "m52xlarge", 800, "f", "360", 0)


def test_estimates_capacity_for_twelve_brokers(spark):
    requests = make_df(spark, "cluster_requests", [make_request(1)])
    assert collect_tuples(
        capacity.estimate_capacity(requests), "max_mb", "recommended_mb"
    ) == [(4200, 42 * pct) for pct in range(30, 90, 10)]
    steps = [
        step
        for (step,) in collect_tuples(
            capacity.build_throughput_steps(requests), "step_mb"
        )
    ]
    assert steps == [340, 670, 1010, 1340, 1680, 2020, 2350, 2690, 3020, 3360]


def test_throughput_steps_round_half_to_even(spark):
    requests = make_df(
        spark, "cluster_requests", [make_request(1, brokers_per_zone=5, disk_mb_s=125)]
    )
    assert collect_tuples(capacity.build_throughput_steps(requests), "step_mb")[:3] == [
        (100,),
        (210,),
        (320,),
    ]
