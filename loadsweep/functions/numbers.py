"""Unit conversion, exact integer division and number formatting."""

from __future__ import annotations

BYTES_PER_MB = 1048576


def bytes_to_mb(byte_count: str) -> str:
    """Convert bytes to MB."""
    return f"(({byte_count}) / {BYTES_PER_MB})"


def is_finite(value: str) -> str:
    """Check that a double is neither infinite nor NaN. Spark orders NaN above infinity."""
    return f"({value} > double('-inf') AND {value} < double('inf'))"


def floor_div(dividend: str, divisor: str | int) -> str:
    """Floor-divide an integer by a positive divisor. Spark's `div` rounds towards zero instead."""
    return f"(({dividend}) div {divisor} - int(({dividend}) % {divisor} < 0))"


def format_fixed(value: str, decimals: int) -> str:
    """Format a double with exactly `decimals` decimal places, independent of the locale.

    The exact binary value is rounded half to even. `format_string` would round the shortest
    decimal representation half up instead, and print 5.35 as 5.4.
    """
    return f"format_number({value}, '0.{'0' * decimals}')"


def format_plain(value: str) -> str:
    """Format a double as its shortest decimal string, without scientific notation: 12, 12.5."""
    return f"format_number({value}, concat('0.', repeat('#', 340)))"
