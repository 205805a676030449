"""Expose every test parameter as a named value for grouping, filtering and charting results.

Spec options are flattened to dotted names such as `consumer_groups.size`, and client settings become `producer.NAME`
and `consumer.NAME`. Test IDs and cluster properties are also included. Names vary between sweeps, so they are stored
as map keys rather than columns: filters access them as `numbers['num_producers']` and `texts['producer.acks']`.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from loadsweep.frames import derive, with_columns_evaluated_once
from loadsweep.functions import client_props, stacks, strict_json, topics
from loadsweep.functions.numbers import format_plain
from loadsweep.functions.text import literal
from loadsweep.operators.configurations import Condition, Measure, aggregate_workers
from loadsweep.plans.specs import THROUGHPUT_KEY, RAW_PARAMETERS_EXPR

# Parameters that vary between repetitions of a configuration or duplicate individual settings.
DEFAULT_IGNORED = (
    "test_id",
    "throughput_series_id",
    "cluster_id",
    "duration_sec",
    "client_props.consumer",
)


def _parameter_struct(name: str, number: str = "NULL", text: str = "NULL") -> str:
    return f"struct({name} AS parameter, double({number}) AS number_value, string({text}) AS text_value)"


def _deduplicate_keep_last(items: str, name: str) -> str:
    """Build SQL that deduplicates the struct array `items` by the field `name`, keeping the last occurrence."""
    is_last = (
        f"NOT array_contains(slice(own.names, i + 2, size(own.names)), item.{name})"
    )
    items_with_keys = (
        f"transform(array({items}), items -> struct(items, items.{name} AS names))"
    )
    return f"transform({items_with_keys}, own -> filter(own.items, (item, i) -> {is_last}))[0]"


def _parse_json_members(text: str) -> str:
    """Parse a JSON object into (`key`, `value`, `is_string`) structs in source order. Non-string values stay JSON."""
    members = _deduplicate_keep_last(
        f"map_entries(from_json({text}, 'map<string, string>'))", "key"
    )
    member_struct = f"struct(m.key, m.value, {strict_json.as_string('typed[m.key]')} IS NOT NULL AS is_string)"
    variant_map = f"try_cast(try_parse_json({text}) AS map<string, variant>)"
    return f"transform(array({variant_map}), typed -> transform({members}, m -> {member_struct}))[0]"


def _flatten_option(name: str, text: str, is_string: str) -> str:
    """Flatten one option into parameters. Each pass expands objects in place, which preserves source order."""
    is_object = "NOT node.is_string AND startswith(node.text, '{')"
    resolved_json = f"coalesce({strict_json.get_fragment('try_parse_json(node.text)', 'pieces')}, node.text)"
    child = "struct(concat(node.name, '.', member.key) AS name, member.value AS text, member.is_string)"
    leaves = f"""aggregate(
        sequence(0, regexp_count(concat({text}, array_join(slice(pieces, 1, size(pieces) - 1), '')), '[{{]')),
        array(struct({name} AS name, {text} AS text, {is_string} AS is_string)),
        (nodes, pass) -> flatten(transform(nodes, node ->
            IF({is_object}, coalesce(transform({_parse_json_members(resolved_json)}, member -> {child}), array()), array(node)))))"""
    number = "IF(leaf.is_string, NULL, try_cast(leaf.text AS double))"
    leaf_parameter = _parameter_struct(
        "leaf.name", number, f"IF({number} IS NULL, leaf.text, NULL)"
    )
    return f"coalesce(transform({leaves}, leaf -> {leaf_parameter}), array())"


def flatten_options(specs: DataFrame) -> DataFrame:
    """Return `flat_keys` for each valid spec: every key's `topic_part` and its `options` as parameter arrays."""
    valid_specs = specs.filter("problem IS NULL").select(
        "execution_id", "pieces", "grid_keys", "option_lists"
    )
    is_string = (
        f"{strict_json.as_string('get(option_lists[key], option_no)')} IS NOT NULL"
    )
    options = f"""transform(from_json(written[array_position(written.key, key) - 1].value, 'array<string>'),
                            (option, option_no) -> {_flatten_option("key", "option", is_string)})"""
    key_struct = f"struct({topics.locate_key_part('grid_keys', 'key_no')} AS topic_part, {options} AS options)"
    return with_columns_evaluated_once(
        valid_specs, written=_parse_json_members(RAW_PARAMETERS_EXPR)
    ).selectExpr(
        "execution_id",
        f"transform(grid_keys, (key, key_no) -> {key_struct}) AS flat_keys",
    )


def with_parameters(workers: DataFrame, specs: DataFrame) -> DataFrame:
    """Add `parameters`, sorted by name, and the `numbers` and `texts` maps. `workers` must include cluster properties.

    Nulls, empty objects and keys for which the topic encodes no option are omitted. On a name collision, precedence
    from highest to lowest is: cluster properties, IDs, client settings, spec options.
    """
    position = topics.decode_position("topic", "key.topic_part")
    options = f"flatten(transform(flat_keys, key -> coalesce(get(key.options, {position}), array())))"
    settings = [
        f"""transform(map_entries({client_props.settings_map(f"{client_type}_props")}),
                      setting -> {_parameter_struct(f"concat('{client_type}.', setting.key)", text="setting.value")})"""
        for client_type in ("producer", "consumer")
    ]
    metadata_params = [
        _parameter_struct("'test_id'", "test_id"),
        _parameter_struct("'throughput_series_id'", "series_id"),
    ] + [
        _parameter_struct(
            f"'{name}'", **{"text" if data_type == "string" else "number": name}
        )
        for name, data_type in stacks.CLUSTER_PROPERTIES.items()
    ]
    non_null_params = f"""filter(concat({options}, {", ".join(settings)}, array({", ".join(metadata_params)})),
                       p -> p.number_value IS NOT NULL OR p.text_value IS NOT NULL)"""
    joined = workers.join(flatten_options(specs), "execution_id")
    enriched = with_columns_evaluated_once(
        joined,
        parameters=f"sort_array({_deduplicate_keep_last(non_null_params, 'parameter')})",
    )
    return _with_parameter_maps(enriched.drop("flat_keys"))


def _with_parameter_maps(df: DataFrame) -> DataFrame:
    map_template = "map_filter(map_from_arrays(parameters.parameter, parameters.{}), (name, value) -> value IS NOT NULL)"
    return derive(
        df,
        numbers=map_template.format("number_value"),
        texts=map_template.format("text_value"),
    )


def column_name(parameter: str) -> str:
    """Return a parameter's output column name, e.g. `by_producer_linger_ms` for `producer.linger.ms`."""
    return "by_" + re.sub(r"[^A-Za-z0-9]", "_", parameter)


def with_parameter_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add a struct column per named parameter, with `number` as the primary sort key and `text` for display."""
    if len({column_name(name).lower() for name in names}) < len(set(names)):
        raise ValueError(f"these parameters would share a column: {', '.join(names)}")

    def build_value_struct(name: str) -> str:
        number = f"numbers[{literal(name)}]"
        return f"struct({number} AS number, coalesce(texts[{literal(name)}], {format_plain(number)}) AS text)"

    return derive(df, **{column_name(name): build_value_struct(name) for name in names})


def aggregate_by_configuration(
    workers: DataFrame,
    measures: Sequence[Measure],
    ignored: Sequence[str] = DEFAULT_IGNORED,
    pre_filter: Condition = "true",
    post_filter: Condition = "true",
    per: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the output of `with_parameters` by the `per` columns and all parameters except those in `ignored`.

    Workers missing a parameter are grouped separately. A configuration is identified by the `execution_id` and
    `log_stream` of its worker with the smallest stream name. `pre_filter` applies to the workers before aggregation,
    and `post_filter` to the resulting configurations.
    """
    ignored_array = f"cast(array({', '.join(map(literal, ignored))}) AS array<string>)"
    grouping_params = (
        f"filter(parameters, p -> NOT array_contains({ignored_array}, p.parameter))"
    )
    aggregated = aggregate_workers(
        derive(workers.filter(pre_filter), parameters=grouping_params),
        [*per, "parameters"],
        measures,
        ["execution_id", "log_stream"],
    )
    configurations = derive(
        _with_parameter_maps(aggregated),
        requested_mb_per_sec=f"numbers['{THROUGHPUT_KEY}']",
    )
    return configurations.drop("parameters").filter(post_filter)
