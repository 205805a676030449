"""Parse and validate sweep specifications.

A spec lists options per key; its tests are the Cartesian product of those lists::

    {"test_specification": {
        "parameters": {"cluster_throughput_mb_per_sec": [8, 16], "num_producers": [6], ...},
        "skip_remaining_throughput": CONDITION,
        "depletion_configuration": {"upper_threshold": {"mb_per_sec": 200}, ...}}}

Specs are processed as DataFrame rows, so an invalid spec is flagged instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from loadsweep.frames import derive, with_columns_evaluated_once
from loadsweep.functions import stop_conditions, strict_json, topics

THROUGHPUT_KEY = "cluster_throughput_mb_per_sec"
PARAMETERS_PATH = "test_specification.parameters"
OPTION_LISTS_TYPE = "map<string, array<variant>>"

# VARIANT sorts object keys, so their original order has to be read from the raw JSON.
RAW_PARAMETERS_EXPR = (
    f"get_json_object(try_element_at(pieces, -1), '$.{PARAMETERS_PATH}')"
)

_WORKING_COLUMNS = ("pieces", "document", "option_lists", "problem")
_CONDITION_PATH = "test_specification.skip_remaining_throughput"
_DEPLETION_PATH = "test_specification.depletion_configuration"

# Maps each test option column to its spec key and, for object-valued options, its nested field.
OPTION_SOURCES = {
    "requested_mb_per_sec": (THROUGHPUT_KEY, None),
    "num_producers": ("num_producers", None),
    "num_groups": ("consumer_groups", "num_groups"),
    "group_size": ("consumer_groups", "size"),
    "producer_props": ("client_props", "producer"),
    "consumer_props": ("client_props", "consumer"),
    "num_partitions": ("num_partitions", None),
    "record_size_byte": ("record_size_byte", None),
    "replication_factor": ("replication_factor", None),
    "duration_sec": ("duration_sec", None),
}
OPTION_COLUMNS = tuple(OPTION_SOURCES)
TYPED_LIST_COLUMNS = {column: f"{column}_options" for column in OPTION_COLUMNS}
STANDARD_KEYS = tuple(dict.fromkeys(key for key, _ in OPTION_SOURCES.values()))


def build_option_parsers() -> dict[str, str]:
    """Map each option column to an expression that casts the variant `option` to its type, or to null if invalid."""
    parsers = {}
    for column, (key, field) in OPTION_SOURCES.items():
        value = strict_json.field("option", field) if field else "option"
        if key == THROUGHPUT_KEY:
            parsers[column] = strict_json.as_number(value)
        elif key == "client_props":
            parsers[column] = strict_json.as_string(value)
        else:
            parsers[column] = strict_json.as_integer(
                value, "int", minimum=0 if key == "consumer_groups" else 1
            )
    return parsers


def validate_options(specs: DataFrame, parsers: Mapping[str, str]) -> DataFrame:
    """Cast the raw `option_lists` of each parsed `document` and record the first validation error in `problem`.

    Adds `TYPED_LIST_COLUMNS`, one array per option column.
    """
    typed_lists = {
        TYPED_LIST_COLUMNS[
            column
        ]: f"transform(option_lists['{key}'], option -> {parsers[column]})"
        for column, (key, _) in OPTION_SOURCES.items()
    }
    has_all_keys = " AND ".join(
        f"map_contains_key(option_lists, '{key}')" for key in STANDARD_KEYS
    )
    has_invalid_option = " OR ".join(
        f"exists({list_column}, x -> x IS NULL)" for list_column in typed_lists
    )
    return with_columns_evaluated_once(
        with_columns_evaluated_once(specs, **typed_lists),
        problem=f"""CASE
            WHEN document IS NULL THEN 'bad_json'
            WHEN option_lists IS NULL OR NOT ({has_all_keys}) THEN 'missing_key'
            WHEN exists(map_values(option_lists), x -> x IS NULL OR size(x) = 0) THEN 'bad_list'
            WHEN {has_invalid_option} THEN 'bad_option' END""",
    )


def build_option_exprs(position_expr: Callable[[str], str]) -> dict[str, str]:
    """Build a test's option column expressions from each key's position expression. Out-of-range positions yield null."""
    return {
        column: f"get({TYPED_LIST_COLUMNS[column]}, {position_expr(key)})"
        for column, (key, _) in OPTION_SOURCES.items()
    }


def with_grid(specs: DataFrame) -> DataFrame:
    """Add the size and strides of the parameter grid defined by `grid_keys`, with the first key varying fastest.

    A key's entry in `strides` is the number of tests between its consecutive options, so a test's
    ordinal can be converted to and from its option positions arithmetically. `KEY_no` is the index
    of each standard key in `grid_keys`, or -1 if it is absent.
    """
    product_expr = (
        "aggregate({}, 1L, (product, count) -> try_multiply(product, count))".format
    )
    return with_columns_evaluated_once(
        derive(
            specs, option_counts="transform(grid_keys, key -> size(option_lists[key]))"
        ),
        **{
            f"{key}_no": f"int(array_position(grid_keys, '{key}')) - 1"
            for key in STANDARD_KEYS
        },
        strides=f"transform(option_counts, (ignored, i) -> {product_expr('slice(option_counts, 1, i)')})",
        plan_size=f"IF(problem IS NULL, {product_expr('option_counts')}, NULL)",
    )


def with_parsed_document(df: DataFrame, json_column: str) -> DataFrame:
    """Replace `json_column` with its fragments (`pieces`) and the parsed `document`, which is null for invalid JSON."""
    with_fragments = with_columns_evaluated_once(
        df, pieces=strict_json.split_into_fragments(json_column)
    ).drop(json_column)
    return with_columns_evaluated_once(
        with_fragments, document=strict_json.parse_fragments("pieces")
    )


def _parse_execution_inputs(
    executions: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    return with_parsed_document(
        executions.select("execution_id", "input", *passthrough_columns), "input"
    )


def read_specs(
    executions: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per execution with its typed option lists, `grid_keys` in declaration order, and any `problem`.

    `passthrough_columns` are propagated with the options to every test and worker, which avoids a join.
    """
    specs = derive(
        _parse_execution_inputs(executions, passthrough_columns),
        option_lists=strict_json.field("document", PARAMETERS_PATH, OPTION_LISTS_TYPE),
    )
    source_keys = f"json_object_keys({RAW_PARAMETERS_EXPR})"
    with_grid_keys = derive(
        specs,
        grid_keys=f"array_intersect(concat({source_keys}, map_keys(option_lists)), map_keys(option_lists))",
    )
    return validate_options(with_grid_keys, build_option_parsers())


def get_valid_options(specs: DataFrame) -> DataFrame:
    """Return the ID, passthrough columns and typed option lists of each valid spec."""
    return specs.filter("problem IS NULL").drop(*_WORKING_COLUMNS, "grid_keys")


def get_valid_grids(specs: DataFrame) -> DataFrame:
    """Return the `get_valid_options` columns plus the grid columns needed to enumerate the tests."""
    return with_grid(specs.filter("problem IS NULL")).drop(*_WORKING_COLUMNS)


def get_extra_options(specs: DataFrame) -> DataFrame:
    """Return one row per valid spec and non-standard `spec_key`, with its `topic_part` and its `options` as JSON."""
    spec_keys = specs.filter("problem IS NULL").selectExpr(
        "*", "posexplode(grid_keys) AS (key_no, spec_key)"
    )
    return spec_keys.filter(~spec_keys["spec_key"].isin(*STANDARD_KEYS)).selectExpr(
        "execution_id",
        "spec_key",
        f"{topics.locate_key_part('grid_keys', 'key_no')} AS topic_part",
        "transform(option_lists[spec_key], option -> to_json(option)) AS options",
    )


def build_validation_report(specs: DataFrame) -> DataFrame:
    """Report whether each spec is valid and, if so, its test count and whether it requires credit depletion first."""
    requires_depletion = strict_json.is_set(
        strict_json.field("document", _DEPLETION_PATH)
    )
    return with_grid(specs).selectExpr(
        "execution_id",
        "problem IS NULL AS is_valid",
        "problem",
        "plan_size",
        f"IF(problem IS NULL, {requires_depletion}, NULL) AS depletion_required",
    )


def rejected_specs(specs: DataFrame, id_column: str) -> DataFrame:
    """Return the specs that cannot be planned, with their first error. Includes valid specs whose test count overflows."""
    rejected = with_grid(specs).filter("plan_size IS NULL")
    return rejected.selectExpr(
        id_column, "coalesce(problem, 'too_many_tests') AS problem"
    )


def parse_stop_conditions(executions: DataFrame) -> DataFrame:
    """Parse each execution's stop condition into `terms`, even if the rest of its spec is invalid."""
    conditions = derive(
        _parse_execution_inputs(executions),
        condition=strict_json.field("document", _CONDITION_PATH),
    )
    return conditions.selectExpr(
        "execution_id", f"{stop_conditions.flatten('condition', 'pieces')} AS terms"
    )


def depletion_settings(executions: DataFrame) -> DataFrame:
    """Return the credit depletion thresholds and timeout of each execution with a numeric upper threshold."""

    def extract_number(path: str) -> str:
        return strict_json.as_number(
            strict_json.field("document", f"{_DEPLETION_PATH}.{path}")
        )

    settings = derive(
        _parse_execution_inputs(executions),
        upper_mb=extract_number("upper_threshold.mb_per_sec"),
        lower_mb=extract_number("lower_threshold.mb_per_sec"),
        timeout_hours=extract_number("approximate_timeout_hours"),
    )
    return settings.filter("upper_mb IS NOT NULL").select(
        "execution_id", "upper_mb", "lower_mb", "timeout_hours"
    )
