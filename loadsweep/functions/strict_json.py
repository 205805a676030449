"""Strict, type-aware JSON parsing using Spark's variant type.

Parsing specs and results requires distinguishing 36 from "36" and 36.0, and detecting truncated or
concatenated documents. `from_json` and `get_json_object` are too permissive for this.
"""

from __future__ import annotations

from loadsweep.functions.text import all_matches

# Spark's parser is limited to 1000 nesting levels, so deeply nested documents are split into shallower fragments.
_FRAGMENT_DEPTH = 400
_FRAGMENT_KEY = "__piece__"
# Matches a string literal, a bracket, or the text between them.
_TOKEN = r'(?s)"(?:[^"\\]++|\\.)*+"?|[\[\]{}]|[^"\[\]{}]++'


def parse(text: str) -> str:
    """Parse `text` as a variant; null unless the entire text is a single JSON value.

    Spark stops reading after the first value. To detect trailing content, the text is parsed as
    the first element of an array whose second element, a sentinel, must equal the text's hash.
    """
    parsed_pair = f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"
    sentinel_matches = f"try_variant_get(pair, '$[1]', 'bigint') = xxhash64({text})"
    return element(
        f"get(filter(array({parsed_pair}), pair -> {sentinel_matches}), 0)", 0
    )


def split_into_fragments(text: str) -> str:
    """Split a document of any depth into an array of fragments shallow enough to parse, outermost last.

    Each extracted value is replaced with a reference that `get_fragment` looks up. Most documents have one fragment.
    """

    def build_state(
        depth: str,
        start: str,
        unfinished: str,
        finished: str,
        position: str = "s.at + length(token)",
    ) -> str:
        return f"""struct({depth} AS depth, {position} AS at, {start} AS start,
                          {unfinished} AS unfinished, {finished} AS finished)"""

    is_opening = "token IN ('[', '{')"
    is_closing = "token IN (']', '}')"
    current_fragment = (
        f"concat(s.unfinished[0], substring({text}, s.start, s.at - s.start))"
    )
    pushed_stack = f"concat(array('', {current_fragment}), slice(s.unfinished, 2, size(s.unfinished)))"
    parent_fragment = (
        f"""concat(s.unfinished[1], '{{"{_FRAGMENT_KEY}":', size(s.finished), '}}')"""
    )
    popped_stack = (
        f"concat(array({parent_fragment}), slice(s.unfinished, 3, size(s.unfinished)))"
    )
    return f"""aggregate(
        {all_matches(text, _TOKEN)},
        {build_state("0", "1", "array('')", "cast(array() AS array<string>)", position="1")},
        (s, token) -> CASE
            WHEN {is_opening} AND s.depth > 0 AND s.depth % {_FRAGMENT_DEPTH} = 0
            THEN {build_state("s.depth + 1", "s.at", pushed_stack, "s.finished")}
            WHEN {is_closing} AND s.depth > 1 AND s.depth % {_FRAGMENT_DEPTH} = 1
            THEN {build_state("s.depth - 1", "s.at + 1", popped_stack, f"array_append(s.finished, concat({current_fragment}, token))")}
            ELSE {build_state(f"s.depth + int({is_opening}) - int({is_closing})", "s.start", "s.unfinished", "s.finished")} END,
        s -> IF(s.depth = 0, array_append(s.finished, concat(s.unfinished[0], substring({text}, s.start))), NULL))"""


def parse_fragments(fragments: str) -> str:
    """Return the outermost fragment as a variant; null unless every fragment, and thus the document, is valid JSON."""
    parsed = f"array(transform({fragments}, piece -> {parse('piece')}))"
    return f"try_element_at(flatten(filter({parsed}, parsed -> forall(parsed, piece -> piece IS NOT NULL))), -1)"


def get_fragment(value: str, fragments: str) -> str:
    """Return the text of the fragment that the variant `value` references; null if it is not a reference."""
    return f"get(slice({fragments}, 1, size({fragments}) - 1), {field(value, _FRAGMENT_KEY, 'int')})"


def resolve_fragment(value: str, fragments: str) -> str:
    """Return the parsed fragment that `value` references, or `value` itself if it is not a reference."""
    return f"transform(array({value}), own -> coalesce(try_parse_json({get_fragment('own', fragments)}), own))[0]"


def inline_fragments(text: str, fragments: str) -> str:
    """Inline all referenced fragments into JSON text serialized from the outermost of `fragments`."""
    inner_fragments = f"reverse(transform(slice({fragments}, 1, size({fragments}) - 1), (piece, n) -> struct(piece, n)))"
    reference = f"""concat('{{"{_FRAGMENT_KEY}":', cut.n, '}}')"""
    return f"aggregate({inner_fragments}, {text}, (whole, cut) -> replace(whole, {reference}, cut.piece))"


def build_object_json(keys: str, member_json: str) -> str:
    """Serialize an object with `keys` in order; `member_json` gives the JSON text for each `key` and `key_no`."""
    members = f"transform({keys}, (key, key_no) -> concat(to_json(cast(key AS variant)), ':', {member_json}))"
    return f"concat('{{', array_join({members}, ','), '}}')"


def field(value: str, path: str, sql_type: str = "variant") -> str:
    """Return the field at a dotted `path`; null if absent. As a variant, a JSON null is not SQL null."""
    return f"try_variant_get({value}, '$.{path}', '{sql_type}')"


def element(value: str, index: int) -> str:
    """Return the array element at 0-based `index`; null if absent."""
    return f"try_variant_get({value}, '$[{index}]', 'variant')"


def is_set(value: str) -> str:
    """Check whether `value` is neither absent nor a JSON null."""
    return f"({value} IS NOT NULL AND NOT is_variant_null({value}))"


def is_object(value: str) -> str:
    """Check whether `value` is a JSON object."""
    return f"(try_cast({value} AS map<string, variant>) IS NOT NULL)"


def as_number(value: str) -> str:
    """Cast a JSON number to a double; null for other types, since none of them serializes as a bare number."""
    return f"try_cast(to_json({value}) AS double)"


def as_integer(value: str, sql_type: str = "bigint", minimum: int | None = None) -> str:
    """Cast a JSON number without a fraction or exponent to `sql_type`; null for other types or if out of range."""
    number = f"try_cast({value} AS {sql_type})"
    range_check = "" if minimum is None else f" AND {number} >= {minimum}"
    return f"IF(schema_of_variant({value}) = 'BIGINT'{range_check}, {number}, NULL)"


def as_string(value: str) -> str:
    """Cast a JSON string to a SQL string; null for other types."""
    return (
        f"IF(schema_of_variant({value}) = 'STRING', try_cast({value} AS string), NULL)"
    )
