"""Stop conditions that determine when a sweep stops increasing the load.

A condition is a number, the name of the sent ratio, or a comparison of two conditions that
evaluates to 1 or 0::

    {"less-than": ["sent_div_requested_mb_per_sec", 0.995]}

Each sweep defines its own condition, so conditions are handled as data. Each is flattened once
into an array of terms, which is joined to the sweep's tests and evaluated per test.
"""

from __future__ import annotations

from loadsweep.functions import strict_json

SENT_RATIO_NAME = "sent_div_requested_mb_per_sec"


def flatten(condition: str, fragments: str) -> str:
    """Flatten a condition of any depth into terms in breadth-first order; null if no condition is set.

    `condition` is a variant from the outermost of its document's `fragments`. An invalid term
    becomes a null constant, which makes the whole condition evaluate to null.
    """
    max_comparisons = f"regexp_count(array_join({fragments}, ''), '[{{]')"
    current_node = "get(nodes, position)"
    operands = f"coalesce({strict_json.field(current_node, 'greater-than')}, {strict_json.field(current_node, 'less-than')})"
    operand_exprs = ", ".join(
        strict_json.resolve_fragment(strict_json.element("list", index), fragments)
        for index in (0, 1)
    )
    operand_pair = f"transform(array({strict_json.resolve_fragment(operands, fragments)}), list -> array({operand_exprs}))[0]"
    nodes = f"""aggregate(
        sequence(0, 2 * {max_comparisons}),
        array({condition}),
        (nodes, position) -> IF({operands} IS NULL, nodes, concat(nodes, {operand_pair})))"""
    kind = f"""CASE WHEN {strict_json.field("node", "greater-than")} IS NOT NULL THEN '>'
                    WHEN {strict_json.field("node", "less-than")} IS NOT NULL THEN '<'
                    WHEN {strict_json.as_string("node")} = '{SENT_RATIO_NAME}' THEN 'ratio'
                    ELSE 'constant' END"""
    terms = f"transform({nodes}, node -> struct({kind} AS kind, {strict_json.as_number('node')} AS number))"
    return f"IF({strict_json.is_set(condition)}, {terms}, NULL)"


def evaluate_stop_condition(terms: str, sent_ratio: str) -> str:
    """Evaluate flattened terms to `skip` if the result is nonzero, or `continue` if it is 0 or no terms are set.

    Terms that are malformed or depend on a null ratio yield `invalid`. Terms are processed in
    reverse, so each comparison takes its two operands from the front of a FIFO queue.
    """
    remaining_queue = "slice(queue, 3, size(queue))"
    return f"""IF({terms} IS NULL, 'continue', aggregate(
        reverse({terms}),
        cast(array() AS array<double>),
        (queue, term) -> CASE term.kind
            WHEN '>' THEN concat({remaining_queue}, array(double(queue[1] > queue[0])))
            WHEN '<' THEN concat({remaining_queue}, array(double(queue[1] < queue[0])))
            WHEN 'ratio' THEN concat(queue, array(double({sent_ratio})))
            ELSE concat(queue, array(term.number)) END,
        queue -> CASE WHEN queue[0] = 0 THEN 'continue' WHEN queue[0] != 0 THEN 'skip' ELSE 'invalid' END))"""
