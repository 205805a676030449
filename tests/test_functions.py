"""Tests for the SQL expression builders, using synthetic and deliberately malformed input."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from loadsweep.functions import (
    client_props,
    lines,
    numbers,
    stacks,
    stop_conditions,
    strict_json,
    topics,
)
from tests.builders import make_df, make_full_report, make_summary

few_large_examples = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def apply(spark, expression, values, schema="x string"):
    rows = [
        (n, *(value if isinstance(value, tuple) else (value,)))
        for n, value in enumerate(values)
    ]
    results = (
        make_df(spark, f"n int, {schema}", rows).selectExpr("n", expression).collect()
    )
    return [result for _, result in sorted(results)]


def test_parses_only_complete_strict_json(spark):
    valid = ['{"a": 1}', ' {"a": 1}\r\n', "null", "[]", '"text"']
    malformed = [
        None,
        "",
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"a": 1}',
        '{"a": 1}]',
        '{"a": 1},2',
        "{'a': 1}",
        "[NaN]",
        '["\t"]',
    ]
    parsed = apply(spark, f"{strict_json.parse('x')} IS NOT NULL", valid + malformed)
    assert parsed == [True] * len(valid) + [False] * len(malformed)


def test_json_accessors_distinguish_types(spark):
    value = strict_json.parse("x")
    accessors = [
        strict_json.as_number(value),
        strict_json.as_integer(value, "int"),
        strict_json.as_string(value),
    ]
    struct_expr = f"struct({', '.join(accessors)})"
    assert apply(
        spark,
        struct_expr,
        ["36", "36.0", "3.6e1", '"36"', "true", "null", '"NaN"', "2147483648"],
    ) == [
        (36, 36, None),
        (36, None, None),
        (36, None, None),
        (None, None, "36"),
        (None, None, None),
        (None, None, None),
        (None, None, "NaN"),
        (2147483648, None, None),
    ]


@few_large_examples
@given(
    st.lists(
        st.one_of(
            st.floats(-1e12, 1e12), st.integers(0, 99999).map(lambda n: n / 1000)
        ),
        min_size=50,
    )
)
def test_format_fixed_rounds_like_printf(spark, values):
    values += [5.25, 5.15, 5.35, 0.05, 0.005, 0.125, 0.0]
    formatted = apply(
        spark,
        f"concat({numbers.format_fixed('x', 1)}, ' ', {numbers.format_fixed('x', 2)})",
        values,
        "x double",
    )
    assert formatted == [f"{value:.1f} {value:.2f}" for value in values]


def test_format_plain_omits_exponent_and_padding(spark):
    values = [12.0, 12.5, 0.1, -1.0, 0.0, 2e7, 0.00001]
    assert apply(spark, numbers.format_plain("x"), values, "x double") == [
        "12",
        "12.5",
        "0.1",
        "-1",
        "0",
        "20000000",
        "0.00001",
    ]


def test_floor_div_rounds_negative_numbers_down(spark):
    values = [-7, -6, -1, 0, 5, 2**62 + 1]
    assert apply(spark, numbers.floor_div("x", 3), values, "x bigint") == [
        value // 3 for value in values
    ]


def test_summary_parsing_allows_any_whitespace_after_commas_and_missing_space_before_ms(
    spark,
):
    p99 = lines.extract_report_metric(lines.extract_summary("x"), "latency_ms_p99")
    summary = make_summary(p99=20.5)
    valid = [
        summary,
        summary.replace(", ", ","),
        summary.replace(", ", ",\t "),
        summary.replace(" ms 9", "ms 9"),
        f"[INFO] {summary} {make_summary()}",
    ]
    invalid = [
        summary.replace(".5", ",5"),
        make_full_report(),
        summary.upper(),
        "9" * 40000,
        None,
    ]
    assert apply(spark, p99, valid + invalid) == [20.5] * len(valid) + [None] * len(
        invalid
    )


def test_duplicate_settings_use_last_value(spark):
    props = ["acks=1 \t acks=all", "xacks=1 ACKS=1", "acks=", "acks=a=b", ""]
    assert apply(spark, client_props.get_setting("x", "acks"), props) == [
        "all",
        None,
        "",
        "a=b",
        None,
    ]
    assert apply(
        spark, client_props.settings_map("x"), ["a=1 flag b=x=y a=2 =3", " "]
    ) == [
        {"a": "2", "b": "x=y", "": "3"},
        {},
    ]


def test_managed_topic_matching_avoids_catastrophic_backtracking(spark):
    prefix = "test-id-1--throughput-series-id-2"
    names = [
        f"{prefix}--a-0--b-12",
        f"{prefix}--depletion",
        prefix,
        f"copy-{prefix}--a-0",
        prefix + "--a-1" * 5000 + "x",
    ]
    assert apply(spark, topics.is_managed("x"), names) == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_extracts_stack_name_from_second_to_last_arn_field(spark):
    arns = [
        " arn:x:trial-main:run ",
        "arn:x:trial-maint--3-main:run",
        "\ttrial:run",
        "no-colon",
        "a::b",
    ]
    assert apply(spark, stacks.stack_name_from_arn("x"), arns) == [
        "trial",
        "trial",
        "trial",
        None,
        "",
    ]


def test_broker_size_rank_orders_m5_family(spark):
    broker_types = ["m5large", "m5xlarge", "m512xlarge", "t3small", None]
    assert apply(spark, stacks.size_rank("x"), broker_types) == [0, 1, 12, None, None]


def reference_evaluate(condition, ratio):
    """Evaluate a stop condition recursively in plain Python, raising if it cannot be evaluated."""
    if isinstance(condition, dict):
        operator = "greater-than" if "greater-than" in condition else "less-than"
        left, right = (
            reference_evaluate(operand, ratio) for operand in condition[operator][:2]
        )
        return float(left > right if operator == "greater-than" else left < right)
    if type(condition) in (int, float):
        return condition
    return float({stop_conditions.SENT_RATIO_NAME: ratio}[condition])


def reference_decision(condition, ratio):
    if condition is None:
        return "continue"
    try:
        return "skip" if reference_evaluate(condition, ratio) else "continue"
    except (KeyError, TypeError, ValueError):
        return "invalid"


def assert_decisions(spark, conditions):
    cases = [
        (condition, ratio)
        for condition in conditions
        for ratio in (0.4, 0.5, 1.0, None)
    ]
    flattened = stop_conditions.flatten(strict_json.parse_fragments("pieces"), "pieces")
    terms = f"transform(array({strict_json.split_into_fragments('x')}), pieces -> {flattened})[0]"
    decision = f"transform(array({terms}), terms -> {stop_conditions.evaluate_stop_condition('terms', 'ratio')})[0]"
    rows = [(json.dumps(condition), ratio) for condition, ratio in cases]
    assert apply(spark, decision, rows, "x string, ratio double") == [
        reference_decision(*case) for case in cases
    ]


conditions = st.recursive(
    st.sampled_from([0, 1, 0.5, stop_conditions.SENT_RATIO_NAME]),
    lambda children: st.builds(
        lambda operator, *operands: {operator: list(operands)},
        st.sampled_from(["less-than", "greater-than"]),
        children,
        children,
    ),
    max_leaves=12,
)


@few_large_examples
@given(st.lists(conditions, min_size=25, max_size=25))
def test_stop_conditions_match_recursive_reference(spark, generated_conditions):
    assert_decisions(spark, generated_conditions)


def test_stop_conditions_handle_edge_cases_and_deep_nesting(spark):
    deeply_nested = stop_conditions.SENT_RATIO_NAME
    for _ in range(200):
        deeply_nested = {"less-than": [deeply_nested, 0.5]}
    malformed = [
        True,
        "ratio",
        [],
        {},
        {"at-most": [1, 2]},
        {"less-than": [1]},
        {"less-than": None},
        {"less-than": [None, 1]},
    ]
    tolerated = [
        None,
        {"less-than": [1, 2, "ignored"]},
        {"less-than": [1, 2], "greater-than": [1, 2]},
    ]
    assert_decisions(spark, [deeply_nested, *malformed, *tolerated])
