"""Generate follow-up specs that refine or extend each series' load range to find its throughput limit."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadsweep.frames import derive, with_columns_evaluated_once
from loadsweep.functions import strict_json
from loadsweep.functions.numbers import is_finite, format_plain
from loadsweep.plans.specs import THROUGHPUT_KEY, TYPED_LIST_COLUMNS, with_grid

DEFAULT_STEPS = 4

_THROUGHPUT_INDEX_COLUMN = f"{THROUGHPUT_KEY}_no"
# Placeholder for the parameters in a spec template. Valid JSON cannot contain this character unescaped.
_PLACEHOLDER_EXPR = "chr(1)"


def compute_next_loads(limits: DataFrame, steps: int = DEFAULT_STEPS) -> DataFrame:
    """Compute up to `steps` whole-number `throughputs` above each series' sustainable load.

    `limits` is the output of `facts.sustainable_throughput`. The new loads either `refine` the range up to the
    first saturated load, or `extend` a series that never saturated to twice its sustainable load. Series whose range
    contains no whole number are dropped.
    """
    if steps < 1:
        raise ValueError("steps must be at least 1")
    ranges = limits.selectExpr(
        "execution_id",
        "series_no",
        "IF(first_saturated_mb IS NULL, 'extend', 'refine') AS action",
        "coalesce(sustainable_mb, 0) AS lower_mb",
        "coalesce(first_saturated_mb, 2 * sustainable_mb, 0) AS upper_mb",
    )
    candidates = f"transform(sequence(1, {steps}), i -> lower_mb + (upper_mb - lower_mb) * i / {steps})"
    floored = f"filter(transform({candidates}, mb -> mb - pmod(mb, 1)), mb -> mb > lower_mb AND {is_finite('mb')})"
    return with_columns_evaluated_once(
        ranges, throughputs=f"array_sort(array_distinct({floored}))"
    ).filter("size(throughputs) > 0")


def _set_json_member_expr(path: str, key: str, value_expr: str) -> str:
    """Build an expression serializing the spec's object at JSON `path` with `key` set to `value_expr`, keeping key order."""
    members = f"variant_get(document, '{path}', 'map<string, variant>')"
    source_keys = (
        f"json_object_keys(get_json_object(try_element_at(pieces, -1), '{path}'))"
    )
    ordered_keys = f"array_intersect(concat({source_keys}, map_keys({members})), map_keys({members}))"
    return strict_json.build_object_json(
        ordered_keys, f"IF(key = '{key}', {value_expr}, to_json({members}[key]))"
    )


def build_follow_up_specs(loads: DataFrame, specs: DataFrame) -> DataFrame:
    """Add a ready-to-submit `spec_json`, its test count and its total duration to the output of `compute_next_loads`.

    Each spec is the series' original spec with the new throughputs. Keys declared after the throughput key are constant
    within a series, so they list only that series' option. Keys declared before it vary within the series and are left
    unchanged, as is the rest of the spec.
    """
    grids = derive(
        with_grid(specs),
        section=_set_json_member_expr(
            "$.test_specification", "parameters", _PLACEHOLDER_EXPR
        ),
    )
    templates = derive(
        grids,
        template=strict_json.inline_fragments(
            _set_json_member_expr("$", "test_specification", "section"), "pieces"
        ),
        options="transform(grid_keys, key -> transform(option_lists[key], option -> to_json(option)))",
    )
    spec_columns = [
        "template",
        "options",
        "grid_keys",
        "strides",
        "option_counts",
        _THROUGHPUT_INDEX_COLUMN,
        "duration_sec_no",
    ]
    series = derive(
        loads.join(
            templates.select(
                "execution_id", *spec_columns, TYPED_LIST_COLUMNS["duration_sec"]
            ),
            "execution_id",
        ),
        first_ordinal=f"series_no * strides[{_THROUGHPUT_INDEX_COLUMN}] * option_counts[{_THROUGHPUT_INDEX_COLUMN}]",
        tests=f"try_multiply(strides[{_THROUGHPUT_INDEX_COLUMN}], size(throughputs))",
    )
    position_expr = "int(first_ordinal div strides[{0}] % option_counts[{0}])".format
    values = f"""CASE WHEN key_no < {_THROUGHPUT_INDEX_COLUMN} THEN options[key_no]
                      WHEN key_no = {_THROUGHPUT_INDEX_COLUMN} THEN transform(throughputs, mb -> {format_plain("mb")})
                      ELSE array(options[key_no][{position_expr("key_no")}]) END"""
    parameters = strict_json.build_object_json(
        "grid_keys", f"concat('[', array_join({values}, ','), ']')"
    )
    durations = TYPED_LIST_COLUMNS["duration_sec"]
    total_sec = f"""IF(duration_sec_no < {_THROUGHPUT_INDEX_COLUMN},
        try_multiply(tests div size({durations}), aggregate({durations}, 0L, (total, seconds) -> total + seconds)),
        try_multiply(tests, {durations}[{position_expr("duration_sec_no")}]))"""
    return series.selectExpr(
        *loads.columns,
        "tests",
        f"{total_sec} AS test_seconds",
        f"replace(template, {_PLACEHOLDER_EXPR}, {parameters}) AS spec_json",
    )
