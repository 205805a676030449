"""Encode and decode topic names, which record a test's option positions in its workers' logs.

test-id-7--throughput-series-id-2--cluster-through-3--num-producers-0--...
test-id-7--throughput-series-id-2--depletion
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from loadsweep.functions.text import all_matches, extract, literal, matches

DEPLETION_SUFFIX = "--depletion"

_SHORT_NAME_LENGTH = 15
_FORBIDDEN_CHARACTER = "[^A-Za-z0-9-]"
_STEM = r"\Atest-id-\d++--throughput-series-id-\d++"
# One or more `--NAME-POSITION` parts. A name may contain anything, so no repetition is needed,
# and nested quantifiers would cause catastrophic backtracking on near matches.
_PARTS = r"--\S+-\d++"
# The patterns before and after the name in a single part.
_PART_START = r"--(?<=\d--)"
_PART_END = r"-(\d++)(?=--|\z)"


def _topic_prefix(test_id: str, series_id: str) -> str:
    return f"concat('test-id-', {test_id}, '--throughput-series-id-', {series_id})"


def _short_name(key: str) -> str:
    return f"left(regexp_replace({key}, '{_FORBIDDEN_CHARACTER}', '-'), {_SHORT_NAME_LENGTH})"


def short_names(keys: str) -> str:
    """Convert an array of spec keys to the sanitized, truncated names used in topics."""
    return f"transform({keys}, key -> {_short_name('key')})"


def encode(test_id: str, series_id: str, names: str, positions: str) -> str:
    """Build a test's topic name from its spec's `short_names` and its option positions."""
    parts = f"zip_with({names}, {positions}, (name, position) -> concat(name, '-', position))"
    return f"concat_ws('--', {_topic_prefix(test_id, series_id)}, {parts})"


def encode_depletion(test_id: str, series_id: str) -> str:
    """Build the name of the topic used to deplete burst credits before a test."""
    return f"concat({_topic_prefix(test_id, series_id)}, '{DEPLETION_SUFFIX}')"


def is_test_topic(topic: str) -> str:
    """Check whether the entire topic name matches the format produced by `encode`."""
    return matches(topic, rf"{_STEM}{_PARTS}\z")


def decode_test_id(topic: str) -> str:
    """Extract the test id from a test topic."""
    return extract(topic, r"\Atest-id-(\d++)", "bigint")


def decode_series_id(topic: str) -> str:
    """Extract the series id from a test topic."""
    return extract(topic, r"--throughput-series-id-(\d++)", "bigint")


def decode_positions(topic: str, keys: Sequence[str]) -> str:
    """Extract the first option position for each spec key in `keys` from a test topic; null for missing keys."""
    names = [
        re.sub(_FORBIDDEN_CHARACTER, "-", key)[:_SHORT_NAME_LENGTH] for key in keys
    ]
    part_pattern = f"{_PART_START}({'|'.join(names)}){_PART_END}"
    matched_parts = f"struct({all_matches(topic, part_pattern, 1)} AS names, {all_matches(topic, part_pattern, 2)} AS positions)"
    position = "try_cast(get(found.positions, int(array_position(found.names, name)) - 1) AS int)"
    requested_names = f"array({', '.join(map(literal, names))})"
    return f"flatten(transform(array({matched_parts}), found -> transform({requested_names}, name -> {position})))"


def locate_key_part(keys: str, key_index: str) -> str:
    """Identify a spec key's topic part by short name and occurrence index, since short names can collide."""
    name = _short_name(f"{keys}[{key_index}]")
    prior_occurrences = f"filter({short_names(f'slice({keys}, 1, {key_index})')}, earlier -> earlier = {name})"
    return f"struct({name} AS name, size({prior_occurrences}) AS occurrence)"


def decode_position(topic: str, part: str) -> str:
    """Extract a test topic's option position at `part` (see `locate_key_part`), or null. Both may vary by row."""
    pattern = f"concat({literal(_PART_START)}, {part}.name, {literal(_PART_END)})"
    return f"try_cast(get(regexp_extract_all({topic}, {pattern}, 1), {part}.occurrence) AS int)"


def is_managed(topic: str) -> str:
    """Check whether the test harness created the topic and may therefore delete it during cleanup."""
    return matches(topic, rf"{_STEM}(?:{_PARTS}|{DEPLETION_SUFFIX})\z")
