"""Parse client settings, which specs store as strings of whitespace-separated `name=value` tokens."""

from __future__ import annotations

import re

from loadsweep.functions.text import all_matches, contains, tokens

# Maps output column names to the producer settings used as grouping keys.
PRODUCER_SETTINGS = {
    "acks": "acks",
    "batch_size": "batch.size",
    "linger_ms": "linger.ms",
    "security_protocol": "security.protocol",
}


def get_setting(props: str, name: str) -> str:
    """Return the last value of the setting `name`, or null if it is not set."""
    values = all_matches(props, rf"(?<!\S){re.escape(name)}=(\S*)", 1)
    return f"try_element_at({values}, -1)"


def producer_settings(props: str) -> dict[str, str]:
    """Build an expression for each column in `PRODUCER_SETTINGS`."""
    return {
        column: get_setting(props, name) for column, name in PRODUCER_SETTINGS.items()
    }


def settings_map(props: str) -> str:
    """Parse all settings into a map. Duplicate keys keep their last value, and values may contain `=`."""
    key_expr = "substring_index(token, '=', 1)"
    return f"""aggregate(
        filter({tokens(props)}, token -> contains(token, '=')),
        cast(map() AS map<string, string>),
        (earlier, token) -> map_concat(
            map_filter(earlier, (name, value) -> name != {key_expr}),
            map({key_expr}, substring(token, instr(token, '=') + 1))))"""


def normalize_whitespace(props: str) -> str:
    """Join the tokens with single spaces."""
    return f"array_join({tokens(props)}, ' ')"


def security_protocol(props: str) -> str:
    """Return the strongest security protocol found in `props`, defaulting to PLAINTEXT."""
    return f"""CASE WHEN {contains(props, "SASL_SSL")} THEN 'SASL_SSL'
                    WHEN {contains(props, "SSL")} THEN 'SSL'
                    ELSE 'PLAINTEXT' END"""


def remove_ssl_settings(props: str) -> str:
    """Remove tokens containing `SSL`, since consumers read those settings from a file."""
    return f"array_join(filter({tokens(props)}, token -> NOT {contains('token', 'SSL')}), ' ')"
