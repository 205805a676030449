"""SQL expression builders for pattern matching on text."""

from __future__ import annotations


def literal(value: str) -> str:
    """Escape and quote `value` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def contains(text: str, substring: str) -> str:
    """Check whether `text` contains the literal `substring`."""
    return f"contains({text}, {literal(substring)})"


def matches(text: str, pattern: str) -> str:
    """Check whether `pattern` matches anywhere in `text`."""
    return f"regexp_like({text}, {literal(pattern)})"


def all_matches(text: str, pattern: str, group: int = 0) -> str:
    """Return every match of `pattern` in `text`, or one capture group of each, from left to right."""
    return f"regexp_extract_all({text}, {literal(pattern)}, {group})"


def first_match(text: str, pattern: str, group: int = 0) -> str:
    """Return the first match, or one of its capture groups; null if there is no match.

    Unlike `regexp_substr`, this evaluates the pattern once even inside a conditional expression.
    """
    return f"get({all_matches(text, pattern, group)}, 0)"


def extract(text: str, pattern: str, sql_type: str) -> str:
    """Extract the first capture group of the first match as `sql_type`; null if there is no match."""
    return f"try_cast({first_match(text, pattern, 1)} AS {sql_type})"


def tokens(text: str) -> str:
    """Split `text` into whitespace-separated tokens."""
    return all_matches(text, r"\S+")
